"""Every job equals its reference SQL, on the small feeds and on the odd ones
(nulls, repeated rows and keys)."""

import pytest

from tests.compare import duck, first_difference, same_rows, spark_rows, sql_rows
from tillroll.plans import jobs
from tillroll.plans.jobs_sql import ORACLE

ORDERED = {
    "store_options": None, "dept_options": None, "store_size_options": None,
    "fact_history": None,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, name, folder):
    import os
    feed = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(getattr(jobs, name)(spark, feed))
    want = sql_rows(duck(feed), ORACLE[name])
    if name in ORDERED:
        assert got == want, first_difference(got, want)
    else:
        assert same_rows(got, want), first_difference(got, want)
