"""tillroll: a PySpark retail sales warehouse.

Raw weekly sales, store and external-factor feeds are landed, typed and
deduplicated, modelled as a date dimension, a Type 1 store dimension and a
Type 2 versioned sales fact, checked, and reported on.  Every operator is a
``DataFrame -> DataFrame`` transformation that Spark plans and runs; only the
modules in ``tillroll.sources`` and ``tillroll.plans`` touch storage.
"""

__version__ = "0.1.0"
