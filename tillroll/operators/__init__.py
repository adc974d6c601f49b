"""DataFrame operators.  Each takes and returns DataFrames and takes column
names as arguments where that makes it reusable on other tables."""
