"""Properties of the one-shuffle versioning against the step-by-step form."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import record_hash
from tillroll.operators import scd2

RUN1, RUN2 = "2024-01-01 00:00:00", "2024-01-02 00:00:00"


def random_source(spark, rng, n):
    rows = []
    for _ in range(n):
        key = [rng.choice([1, 2, 3, None]), rng.choice([1, 2, None]),
               rng.choice([20200103, 20200110, None])]
        sales = rng.choice([None, decimal.Decimal(rng.randint(-5, 5))])
        rows.append(tuple(key) + (sales,) + tuple(
            rng.choice([None, decimal.Decimal("1.5000000")]) for _ in schemas.FACT_MEASURES))
    schema = ("store_id bigint, dept_id bigint, date_id bigint, weekly_sales decimal(18,0), "
              + ", ".join(f"{m} decimal(18,7)" for m in schemas.FACT_MEASURES))
    df = spark.createDataFrame(rows, schema).dropDuplicates(schemas.FACT_KEY)
    return df.withColumn("record_hash", record_hash(scd2.HASHED))


def step_by_step(current, source, run_ts):
    complete = scd2.key_is_complete()
    changed = scd2.detect_changes(source.where(complete), current.where(complete))
    changed = changed.unionByName(source.where(~complete))
    opened = scd2.open_versions(changed, run_ts)
    expired = scd2.expire_versions(current.where(complete), changed.where(complete), run_ts)
    kept = current.join(expired.select("fact_row_id"), "fact_row_id", "left_anti")
    kept = kept.unionByName(current.where(~complete))
    kept = kept.dropDuplicates()
    return opened.unionByName(expired).unionByName(kept.where(F.col("fact_row_id").isNotNull())
                                                   ).unionByName(current.where(~complete))


def rows(df):
    return sorted(map(tuple, df.select(*schemas.FACT_COLUMNS).collect()), key=repr)


def test_matches_step_by_step_and_rerun_is_stable(spark):
    rng = random.Random(3)
    for trial in range(3):
        first = random_source(spark, rng, 40)
        second = random_source(spark, rng, 40)
        fact1 = scd2.scd2_initial(first, RUN1)
        planned = scd2.plan_versions(fact1, second, RUN2)
        assert rows(planned) == rows(step_by_step(fact1, second, RUN2)), trial

        current = planned.where("is_current")
        again = scd2.plan_versions(current, second, "2024-01-03 00:00:00")
        complete = scd2.key_is_complete()
        assert rows(again.where(complete)) == rows(current.where(complete))
        added = again.where(~complete).where(F.col("vrsn_start_date") ==
                                             F.lit("2024-01-03 00:00:00").cast("timestamp_ntz"))
        assert added.count() == second.where(~complete).count()


def test_one_current_row_per_key(spark):
    rng = random.Random(5)
    first = random_source(spark, rng, 60)
    fact = scd2.plan_versions(scd2.scd2_initial(first, RUN1), random_source(spark, rng, 60), RUN2)
    counts = (fact.where(scd2.key_is_complete()).groupBy(*schemas.FACT_KEY)
              .agg(F.count_if("is_current").alias("n")).where("n <> 1"))
    assert counts.count() == 0
    assert fact.where(~F.col("is_current")).where(
        F.col("vrsn_end_date") != F.lit(RUN2).cast("timestamp_ntz")).count() == 0


def test_merge_upsert_replaces_and_adds(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "fact_row_id string, v int")
    c = spark.createDataFrame([("b", 20), ("c", 30), (None, 40)], "fact_row_id string, v int")
    got = sorted(map(tuple, scd2.merge_upsert(t, c).collect()), key=repr)
    assert got == sorted([("a", 1), (None, 3), ("b", 20), ("c", 30), (None, 40)], key=repr)
    assert dt.date(2020, 1, 3)


def test_incremental_keeps_history_and_matches_two_part_storage(spark):
    rng = random.Random(11)
    fact1 = scd2.scd2_initial(random_source(spark, rng, 40), RUN1)
    second, third = random_source(spark, rng, 40), random_source(spark, rng, 40)
    fact2 = scd2.scd2_incremental(fact1, second, RUN2)
    fact3 = scd2.scd2_incremental(fact2, third, "2024-01-03 00:00:00")
    closed2 = rows(fact2.where("NOT is_current"))
    assert set(closed2) <= set(rows(fact3))
    live = scd2.plan_versions(fact2.where("is_current"), third, "2024-01-03 00:00:00")
    assert rows(fact3) == sorted(closed2 + rows(live), key=repr)


def test_integrity_checks_group_the_fact_by_key_once(spark):
    from tillroll.operators.quality import check_scd2_integrity
    checks = check_scd2_integrity(spark.createDataFrame([], schemas.SALES_FACT))
    text = checks._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Aggregate [store_id") == 2  # the other one finds the distinct starts
    assert {r.rule: r.violations for r in checks.collect()} == dict.fromkeys(
        ["one_current_per_key", "unique_row_id", "open_iff_current", "end_after_start", "chained"], 0)
