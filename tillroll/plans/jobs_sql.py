"""Reference SQL of the jobs, for DuckDB over the raw tables as views.

Each constant states in plain SQL what one job of :mod:`tillroll.plans.jobs`
returns, from the raw tables up (staging, deduplication with
``row_number``, the versioned runs as set logic), independently of the Spark
operators.  Tests compare every job with its statement.
"""

from __future__ import annotations

RUN1 = "2024-01-01 00:00:00"
RUN2 = "2024-01-02 00:00:00"
RUN3 = "2024-01-03 00:00:00"
CUTOFF1 = "2022-09-01 00:00:00"

_MEASURES = ["fuel_price", "temperature", "unemployment", "cpi",
             "markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
_FEED_MEASURES = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
                  "markdown4", "markdown5", "cpi", "unemployment"]
_M = ", ".join(_MEASURES)


def _int(c):
    return f"try_cast(try_cast({c} AS DECIMAL(38,0)) AS BIGINT)"


def _staging(n: str, where: str) -> str:
    """CTEs of staged sales, stores and the one factors row per store-week."""
    feed = ", ".join(f"try_cast({m} AS DECIMAL(18,7)) AS {m}" for m in _FEED_MEASURES)
    feed_order = ", ".join(f"{m} DESC NULLS LAST" for m in _FEED_MEASURES)
    return f"""
typed_sales{n} AS (
  SELECT {_int('store_id')} AS store_id, {_int('dept_id')} AS dept_id,
         CAST(store_date AS DATE) AS sales_date,
         try_cast(try_cast(weekly_sales AS DECIMAL(38,0)) AS DECIMAL(18,0)) AS weekly_sales,
         coalesce(upper(is_holiday) = 'TRUE', false) AS is_holiday,
         source_file_name, load_ts
  FROM dept_sales_raw {where}),
dedup_sales{n} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, dept_id, sales_date
      ORDER BY load_ts DESC, source_file_name DESC, weekly_sales DESC NULLS LAST,
               is_holiday DESC) AS rn
    FROM typed_sales{n}) WHERE rn = 1),
sales{n} AS (
  SELECT s.store_id, s.dept_id, s.sales_date,
         CAST(s.weekly_sales + coalesce(a.d, 0) AS DECIMAL(18,0)) AS weekly_sales,
         s.is_holiday, s.source_file_name, s.load_ts
  FROM dedup_sales{n} s LEFT JOIN adj a
    ON s.store_id = a.store_id AND s.dept_id = a.dept_id AND s.sales_date = a.sales_date),
stores{n} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY load_ts DESC, source_file_name DESC, store_type DESC NULLS LAST,
               store_size DESC NULLS LAST) AS rn
    FROM (SELECT {_int('store_id')} AS store_id, trim(store_type) AS store_type,
                 {_int('store_size')} AS store_size, source_file_name, load_ts
          FROM store_raw {where})) WHERE rn = 1),
features{n} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sales_date
      ORDER BY load_ts DESC, source_file_name DESC, {feed_order}) AS rn
    FROM (SELECT {_int('store_id')} AS store_id, CAST(store_date AS DATE) AS sales_date,
                 {feed}, source_file_name, load_ts FROM factor_raw {where})
    WHERE store_id IS NOT NULL AND sales_date IS NOT NULL) WHERE rn = 1),
date_dim{n} AS (
  SELECT DISTINCT CAST(year(sales_date) * 10000 + month(sales_date) * 100 + day(sales_date)
                       AS BIGINT) AS date_id,
         sales_date AS store_date, is_holiday FROM sales{n}),
store_dim{n} AS (
  SELECT p.store_id, p.dept_id, st.store_type, st.store_size
  FROM (SELECT DISTINCT store_id, dept_id FROM sales{n}) p
  LEFT JOIN stores{n} st ON p.store_id = st.store_id),
src{n} AS (
  SELECT s.store_id, s.dept_id, d.date_id, s.weekly_sales,
         {", ".join("f." + m for m in _MEASURES)},
         md5(concat_ws('|', {", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in
                                         ["s.store_id", "s.dept_id", "d.date_id",
                                          "s.weekly_sales"] + ["f." + m for m in _MEASURES])}))
           AS record_hash
  FROM sales{n} s JOIN date_dim{n} d ON s.sales_date = d.store_date
  LEFT JOIN features{n} f ON s.store_id = f.store_id AND s.sales_date = f.sales_date),"""


def _opened(src: str, ts: str) -> str:
    return f"""
  SELECT md5(CAST(store_id AS VARCHAR) || '|' || CAST(dept_id AS VARCHAR) || '|'
             || CAST(date_id AS VARCHAR) || '|' || '{ts}.000000') AS fact_row_id,
         store_id, dept_id, date_id, weekly_sales, {_M},
         TIMESTAMP '{ts}' AS insert_ts, TIMESTAMP '{ts}' AS update_ts,
         TIMESTAMP '{ts}' AS vrsn_start_date, CAST(NULL AS TIMESTAMP) AS vrsn_end_date,
         true AS is_current, record_hash
  FROM {src}"""


def _next_run(prev: str, src: str, ts: str, out: str) -> str:
    """The versioned fact ``out`` after versioning ``src`` against ``prev``."""
    return f"""
cur_{out} AS (SELECT * FROM {prev} WHERE is_current),
new_{out} AS (
  SELECT s.* FROM {src} s
  WHERE s.store_id IS NULL OR s.dept_id IS NULL OR s.date_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM cur_{out} c WHERE c.store_id = s.store_id AND c.dept_id = s.dept_id
      AND c.date_id = s.date_id AND c.record_hash = s.record_hash)),
hit_{out} AS (
  SELECT c.*, EXISTS (SELECT 1 FROM new_{out} n WHERE n.store_id = c.store_id
                        AND n.dept_id = c.dept_id AND n.date_id = c.date_id) AS hit
  FROM cur_{out} c),
{out} AS (
  SELECT * FROM {prev} WHERE NOT is_current
  UNION ALL
  SELECT fact_row_id, store_id, dept_id, date_id, weekly_sales, {_M}, insert_ts,
         CASE WHEN hit THEN TIMESTAMP '{ts}' ELSE update_ts END AS update_ts,
         vrsn_start_date,
         CASE WHEN hit THEN TIMESTAMP '{ts}' ELSE vrsn_end_date END AS vrsn_end_date,
         NOT hit AS is_current, record_hash
  FROM hit_{out}
  UNION ALL {_opened(f"new_{out}", ts)}),"""


_ADJ = """
adj AS (
  SELECT store_id, dept_id, sales_date, sum(delta) AS d FROM sales_adjustment
  WHERE delta IS NOT NULL AND store_id IS NOT NULL AND dept_id IS NOT NULL
    AND sales_date IS NOT NULL
  GROUP BY store_id, dept_id, sales_date),"""

_FIRST = f"fact1 AS ({_opened('src1', RUN1)}),"

# The marts after the standard two runs: ``fact2``, ``date_dim2``, ``store_dim2``.
MARTS_AFTER_TWO_RUNS = (
    "WITH" + _ADJ + _staging("1", f"WHERE load_ts < TIMESTAMP '{CUTOFF1}'")
    + _staging("2", "") + _FIRST + _next_run("fact1", "src2", RUN2, "fact2"))

_RPT = """
rpt AS (
  SELECT f.store_id, f.dept_id, f.date_id, d.store_date, d.is_holiday, f.weekly_sales,
         {m}, s.store_type, s.store_size,
         CAST(year(d.store_date) AS INTEGER) AS year,
         CAST(month(d.store_date) AS INTEGER) AS month_num,
         strftime(d.store_date, '%b') AS month_name,
         strftime(d.store_date, '%Y-%m') AS year_month,
         CASE WHEN d.is_holiday IS NULL THEN 'Unknown' WHEN d.is_holiday THEN 'Holiday'
              ELSE 'Non-Holiday' END AS is_holiday_label
  FROM fact2 f JOIN date_dim2 d ON f.date_id = d.date_id
  LEFT JOIN store_dim2 s ON f.store_id = s.store_id AND f.dept_id = s.dept_id
  WHERE f.is_current),
""".format(m=", ".join("f." + m for m in _MEASURES))

REPORT_DATASET = MARTS_AFTER_TWO_RUNS + _RPT + "done AS (SELECT 1)\n"

_TOTAL = "CAST(coalesce(sum(weekly_sales), 0) AS BIGINT) AS weekly_sales"


def _stamp(ts, *names):
    return ", ".join(f"TIMESTAMP '{ts}' AS {n}" for n in names)


ORACLE: dict[str, str] = {}

ORACLE["stage_sales"] = ("WITH" + _ADJ + _staging("2", "")
                         + " done AS (SELECT 1) SELECT * FROM sales2")
ORACLE["stage_stores"] = ("WITH" + _ADJ + _staging("2", "")
                          + " done AS (SELECT 1) SELECT * FROM stores2")
ORACLE["stage_features"] = f"""
SELECT {_int('store_id')} AS store_id, CAST(store_date AS DATE) AS sales_date,
       {", ".join(f"try_cast({m} AS DECIMAL(18,7)) AS {m}" for m in _FEED_MEASURES)},
       coalesce(upper(is_holiday) = 'TRUE', false) AS is_holiday, source_file_name, load_ts
FROM factor_raw"""
ORACLE["date_dim"] = (MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT date_id, store_date, "
                      f"is_holiday, {_stamp(RUN2, 'insert_date', 'update_date')} FROM date_dim2")
ORACLE["store_dim"] = (MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT store_id, dept_id, "
                       f"store_type, store_size, {_stamp(RUN2, 'insert_date', 'update_date')} "
                       "FROM store_dim2")
ORACLE["build_marts_initial"] = ("WITH" + _ADJ + _staging("1", "") + _FIRST
                                 + " done AS (SELECT 1) SELECT * FROM fact1")
ORACLE["build_marts_incremental"] = MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT * FROM fact2"
ORACLE["rerun_marts_unchanged"] = (MARTS_AFTER_TWO_RUNS + _next_run("fact2", "src2", RUN3, "fact3")
                                   + " done AS (SELECT 1) SELECT * FROM fact3")
ORACLE["current_fact_rows"] = (MARTS_AFTER_TWO_RUNS
                               + " done AS (SELECT 1) SELECT * FROM fact2 WHERE is_current")
ORACLE["historical_fact_rows"] = (MARTS_AFTER_TWO_RUNS
                                  + " done AS (SELECT 1) SELECT * FROM fact2 WHERE NOT is_current")
ORACLE["null_key_facts"] = (MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT * FROM fact2 "
                            "WHERE store_id IS NULL OR dept_id IS NULL OR date_id IS NULL")
ORACLE["duplicate_date_keys"] = (MARTS_AFTER_TWO_RUNS + """ done AS (SELECT 1)
SELECT date_id, count(*) AS n_records FROM date_dim2 WHERE date_id IS NOT NULL
GROUP BY date_id HAVING count(*) > 1""")
ORACLE["run_mart_checks"] = MARTS_AFTER_TWO_RUNS + """ done AS (SELECT 1)
SELECT 'date_dim' AS table_name, 'date_id' AS column_name, 'not_null' AS test,
       (SELECT count(*) FROM date_dim2 WHERE date_id IS NULL) AS failures
UNION ALL SELECT 'date_dim', 'date_id', 'unique', (SELECT count(*) FROM (
  SELECT date_id FROM date_dim2 WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1))
UNION ALL SELECT 'date_dim', 'store_date', 'not_null',
  (SELECT count(*) FROM date_dim2 WHERE store_date IS NULL)
UNION ALL SELECT 'store_dim', 'store_id', 'not_null',
  (SELECT count(*) FROM store_dim2 WHERE store_id IS NULL)
UNION ALL SELECT 'store_dim', 'dept_id', 'not_null',
  (SELECT count(*) FROM store_dim2 WHERE dept_id IS NULL)
UNION ALL SELECT 'sales_fact', 'store_id', 'not_null',
  (SELECT count(*) FROM fact2 WHERE store_id IS NULL)
UNION ALL SELECT 'sales_fact', 'dept_id', 'not_null',
  (SELECT count(*) FROM fact2 WHERE dept_id IS NULL)
UNION ALL SELECT 'sales_fact', 'date_id', 'not_null',
  (SELECT count(*) FROM fact2 WHERE date_id IS NULL)"""
ORACLE["check_scd2_integrity"] = MARTS_AFTER_TWO_RUNS + """
k AS (SELECT * FROM fact2 WHERE store_id IS NOT NULL AND dept_id IS NOT NULL
      AND date_id IS NOT NULL)
SELECT 'one_current_per_key' AS rule, (SELECT count(*) FROM (
  SELECT store_id, dept_id, date_id FROM k GROUP BY ALL
  HAVING count(*) FILTER (WHERE is_current) <> 1)) AS violations
UNION ALL SELECT 'unique_row_id', (SELECT count(*) FROM (
  SELECT fact_row_id FROM k WHERE fact_row_id IS NOT NULL GROUP BY fact_row_id
  HAVING count(*) > 1))
UNION ALL SELECT 'open_iff_current', (SELECT count(*) FROM k WHERE
  (is_current AND vrsn_end_date IS NOT NULL) OR (NOT is_current AND vrsn_end_date IS NULL))
UNION ALL SELECT 'end_after_start', (SELECT count(*) FROM k WHERE
  vrsn_end_date IS NOT NULL AND vrsn_end_date <= vrsn_start_date)
UNION ALL SELECT 'chained', (SELECT count(*) FROM k c WHERE NOT c.is_current
  AND c.vrsn_end_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM k n
  WHERE n.store_id = c.store_id AND n.dept_id = c.dept_id AND n.date_id = c.date_id
    AND n.vrsn_start_date = c.vrsn_end_date))"""
ORACLE["feature_key_repeats"] = f"""
WITH t AS ({ORACLE["stage_features"]})
SELECT store_id, sales_date, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT ({", ".join(_FEED_MEASURES)})) AS BIGINT) AS n_distinct
FROM t WHERE store_id IS NOT NULL AND sales_date IS NOT NULL
GROUP BY store_id, sales_date HAVING count(*) > 1"""
ORACLE["raw_duplicate_rows"] = """
SELECT store_id, dept_id, store_date, weekly_sales, is_holiday, source_file_name, load_ts,
       count(*) AS copies
FROM dept_sales_raw GROUP BY ALL HAVING count(*) > 1"""
ORACLE["raw_load_audit"] = f"""
SELECT source_file_name, load_ts, count(*) AS rows,
       count(*) FILTER (WHERE {_int('store_id')} IS NULL) AS bad_store_rows,
       count(*) FILTER (WHERE {_int('dept_id')} IS NULL) AS bad_dept_rows,
       count(*) FILTER (WHERE store_date IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE try_cast(weekly_sales AS DECIMAL(38,0)) IS NULL) AS null_sales_rows,
       count(*) - count(DISTINCT (store_id, dept_id, store_date, weekly_sales, is_holiday,
                                  source_file_name, load_ts)) AS repeated_rows
FROM dept_sales_raw GROUP BY source_file_name, load_ts"""
ORACLE["scd_summary"] = MARTS_AFTER_TWO_RUNS + """ done AS (SELECT 1)
SELECT (SELECT count(*) FROM store_dim2) AS store_dim_rows,
       (SELECT count(*) FROM fact2 WHERE is_current) AS current_fact_rows,
       (SELECT count(*) FROM fact2 WHERE NOT is_current) AS historical_fact_rows"""
ORACLE["fact_history"] = MARTS_AFTER_TWO_RUNS + """ done AS (SELECT 1)
SELECT store_id, dept_id, date_id, weekly_sales,
       coalesce('$' || format('{:,.2f}', weekly_sales), '') AS weekly_sales_text,
       vrsn_start_date, vrsn_end_date, is_current
FROM fact2 WHERE store_id = 1 AND dept_id = 1
ORDER BY date_id, vrsn_start_date LIMIT 50"""

ORACLE["reporting_dataset"] = REPORT_DATASET + "SELECT * FROM rpt"
ORACLE["ordered_report"] = REPORT_DATASET + "SELECT * FROM rpt ORDER BY store_date NULLS LAST"
ORACLE["filter_report"] = REPORT_DATASET + "SELECT * FROM rpt WHERE store_id = 1 AND is_holiday"
ORACLE["report_has_rows"] = REPORT_DATASET + """
SELECT 'a' AS filter_set, EXISTS (SELECT 1 FROM rpt WHERE store_id = 1 AND is_holiday) AS has_rows
UNION ALL SELECT 'b', EXISTS (SELECT 1 FROM rpt WHERE dept_id = 100)
UNION ALL SELECT 'c', EXISTS (SELECT 1 FROM rpt WHERE store_size = 0)"""
ORACLE["store_options"] = (MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT DISTINCT store_id "
                           "FROM fact2 WHERE is_current ORDER BY store_id NULLS LAST")
ORACLE["dept_options"] = (MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT DISTINCT dept_id "
                          "FROM fact2 WHERE is_current ORDER BY dept_id NULLS LAST")
ORACLE["store_size_options"] = (MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) SELECT DISTINCT "
                                "store_size FROM store_dim2 WHERE store_size IS NOT NULL "
                                "ORDER BY store_size")


def _short(v: str, prefix: str, null_text: str, small: str) -> str:
    units = "".join(f" WHEN abs({v}) >= {size} THEN '{prefix}' || format('{{:.2f}}', {v} / {size}) "
                    f"|| '{u}'" for size, u in (("1e9", "B"), ("1e6", "M"), ("1e3", "K")))
    return f"CASE WHEN {v} IS NULL THEN '{null_text}'{units} ELSE {small} END"


ORACLE["kpis"] = REPORT_DATASET + """,
k AS (SELECT CAST(coalesce(sum(weekly_sales), 0) AS BIGINT) AS total_sales,
             CAST(sum(weekly_sales) AS DOUBLE) / count(weekly_sales) AS avg_sales,
             CAST(count(DISTINCT store_id) AS BIGINT) AS num_stores,
             CAST(count(DISTINCT dept_id) AS BIGINT) AS num_departments FROM rpt)
SELECT *, {t} AS total_label, {a} AS avg_label, {s} AS stores_label, {d} AS departments_label
FROM k""".format(
    t=_short("CAST(total_sales AS DOUBLE)", "$", "$0",
             "'$' || format('{:,.2f}', CAST(total_sales AS DOUBLE))"),
    a=_short("avg_sales", "$", "$0", "'$' || format('{:,.2f}', avg_sales)"),
    s=_short("CAST(num_stores AS DOUBLE)", "", "0", "format('{:,.0f}', CAST(num_stores AS DOUBLE))"),
    d=_short("CAST(num_departments AS DOUBLE)", "", "0",
             "format('{:,.0f}', CAST(num_departments AS DOUBLE))"))
ORACLE["kpis"] = ORACLE["kpis"].replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")


def _grouped(keys: str, order: str = "") -> str:
    nn = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    tail = f" ORDER BY {order}" if order else ""
    return (REPORT_DATASET + f"SELECT {keys}, {_TOTAL} FROM rpt WHERE {nn} GROUP BY {keys}{tail}")


ORACLE["sales_trend"] = _grouped("store_date, is_holiday_label", "store_date")
ORACLE["sales_by_store"] = _grouped("store_id", "weekly_sales DESC")
ORACLE["sales_by_dept"] = _grouped("dept_id", "weekly_sales DESC")
ORACLE["sales_by_holiday"] = _grouped("is_holiday_label")
ORACLE["sales_by_year"] = _grouped("year", "year")
ORACLE["sales_by_month"] = _grouped("month_num, month_name", "month_num")
ORACLE["sales_by_date"] = _grouped("store_date", "store_date")
ORACLE["sales_by_type_month"] = _grouped("year_month, store_type", "year_month")
ORACLE["sales_by_store_size"] = _grouped("store_size, store_type", "store_size")
ORACLE["sales_by_store_type"] = REPORT_DATASET + f""",
g AS (SELECT store_type, {_TOTAL} FROM rpt WHERE store_type IS NOT NULL GROUP BY store_type)
SELECT store_type, weekly_sales,
       CASE WHEN sum(weekly_sales) OVER () = 0 THEN NULL
            ELSE CAST(weekly_sales AS DOUBLE) / sum(weekly_sales) OVER () END AS share
FROM g""".replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")
ORACLE["fuel_by_year_type"] = REPORT_DATASET + """
SELECT year, store_type, CAST(sum(fuel_price) AS DOUBLE) / count(fuel_price) AS fuel_price
FROM rpt WHERE year IS NOT NULL AND store_type IS NOT NULL GROUP BY year, store_type ORDER BY year"""
ORACLE["markdown_impact"] = REPORT_DATASET + " " + " UNION ALL ".join(
    f"SELECT 'markdown{i}' AS markdown, markdown{i} AS amount, weekly_sales, store_type "
    f"FROM rpt WHERE markdown{i} IS NOT NULL" for i in range(1, 6))
ORACLE["sales_vs_fuel_price"] = REPORT_DATASET + "SELECT fuel_price, weekly_sales, store_type FROM rpt"
ORACLE["sales_vs_temperature"] = (REPORT_DATASET + "SELECT temperature, weekly_sales, "
                                  "CAST(year AS VARCHAR) AS year FROM rpt")
ORACLE["sales_vs_cpi"] = REPORT_DATASET + "SELECT cpi, weekly_sales, store_type FROM rpt"
ORACLE["sales_vs_unemployment"] = (REPORT_DATASET
                                   + "SELECT unemployment, weekly_sales, store_type FROM rpt")

AS_OF = "2024-01-01 12:00:00"
_FACT2 = MARTS_AFTER_TWO_RUNS + " done AS (SELECT 1) "
_STAGED = "WITH" + _ADJ + _staging("2", "") + " done AS (SELECT 1) "

ORACLE["fact_as_of"] = _FACT2 + f"""SELECT * FROM fact2
WHERE vrsn_start_date <= TIMESTAMP '{AS_OF}'
  AND (vrsn_end_date IS NULL OR vrsn_end_date > TIMESTAMP '{AS_OF}')"""
ORACLE["version_change_log"] = _FACT2 + """
SELECT c.store_id, c.dept_id, c.date_id, c.vrsn_end_date AS changed_at,
       c.weekly_sales AS old_sales, n.weekly_sales AS new_sales,
       c.weekly_sales IS DISTINCT FROM n.weekly_sales AS sales_changed
FROM fact2 c JOIN (SELECT store_id, dept_id, date_id, vrsn_start_date, max(weekly_sales) AS weekly_sales
                   FROM fact2 GROUP BY ALL) n
  ON c.store_id = n.store_id AND c.dept_id = n.dept_id AND c.date_id = n.date_id AND n.vrsn_start_date = c.vrsn_end_date
WHERE NOT c.is_current"""
ORACLE["features_coverage"] = _FACT2 + """
SELECT store_id, count(*) AS fact_rows,
       count(*) FILTER (WHERE {none}) AS rows_without_factors,
       CAST(count(*) FILTER (WHERE {none}) AS DOUBLE) / count(*) AS share_without
FROM fact2 WHERE is_current AND store_id IS NOT NULL GROUP BY store_id""".format(
    none=" AND ".join(f"{m} IS NULL" for m in _MEASURES))
ORACLE["holiday_uplift"] = REPORT_DATASET + """,
g AS (SELECT store_type,
        CAST(sum(weekly_sales) FILTER (WHERE is_holiday) AS DOUBLE)
          / count(weekly_sales) FILTER (WHERE is_holiday) AS holiday_mean,
        CAST(sum(weekly_sales) FILTER (WHERE NOT is_holiday) AS DOUBLE)
          / count(weekly_sales) FILTER (WHERE NOT is_holiday) AS other_mean
      FROM rpt WHERE store_type IS NOT NULL AND weekly_sales IS NOT NULL GROUP BY store_type)
SELECT store_type, holiday_mean, other_mean,
       CASE WHEN other_mean = 0 THEN NULL ELSE holiday_mean / other_mean - 1 END AS uplift
FROM g""".replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")
ORACLE["store_attribute_changes"] = f"""
WITH t AS (SELECT {_int('store_id')} AS store_id, trim(store_type) AS store_type,
                  {_int('store_size')} AS store_size, source_file_name, load_ts FROM store_raw),
o AS (SELECT *, lag(store_type) OVER w AS old_type, lag(store_size) OVER w AS old_size,
             row_number() OVER w AS n
      FROM t WHERE store_id IS NOT NULL
      WINDOW w AS (PARTITION BY store_id ORDER BY load_ts, source_file_name,
                   store_type NULLS FIRST, store_size NULLS FIRST))
SELECT store_id, load_ts AS changed_at, old_type, store_type AS new_type, old_size,
       store_size AS new_size
FROM o WHERE n > 1 AND (store_type IS DISTINCT FROM old_type OR store_size IS DISTINCT FROM old_size)"""
ORACLE["late_arrivals"] = f"""
WITH t AS (SELECT {_int('store_id')} AS store_id, {_int('dept_id')} AS dept_id,
                  CAST(store_date AS DATE) AS sales_date, load_ts FROM dept_sales_raw),
f AS (SELECT min(CAST(load_ts AS DATE)) AS first_day FROM dept_sales_raw),
l AS (SELECT t.* FROM t, f WHERE t.sales_date IS NOT NULL
        AND CAST(t.load_ts AS DATE) <> f.first_day
        AND t.load_ts > CAST(t.sales_date AS TIMESTAMP) + INTERVAL 10 DAY)
SELECT sales_date, count(*) AS late_rows, count(DISTINCT (store_id, dept_id))
         FILTER (WHERE store_id IS NOT NULL AND dept_id IS NOT NULL) AS late_keys,
       CAST(max(date_diff('day', sales_date, CAST(load_ts AS DATE))) AS INTEGER) AS max_delay_days
FROM l GROUP BY sales_date"""
ORACLE["sales_week_over_week"] = _STAGED + """
SELECT s.store_id, s.dept_id, s.sales_date, s.weekly_sales, p.weekly_sales AS prev_sales,
       CAST(s.weekly_sales - p.weekly_sales AS DECIMAL(19,0)) AS change
FROM sales2 s LEFT JOIN sales2 p ON p.store_id = s.store_id AND p.dept_id = s.dept_id
  AND p.sales_date = s.sales_date - INTERVAL 7 DAY
WHERE s.store_id IS NOT NULL AND s.dept_id IS NOT NULL AND s.sales_date IS NOT NULL"""
ORACLE["rolling_sales_4wk"] = _STAGED + """
SELECT s.store_id, s.dept_id, s.sales_date,
       CAST(coalesce(sum(p.weekly_sales), 0) AS BIGINT) AS sales_4wk,
       count(*) AS weeks_present
FROM sales2 s JOIN sales2 p ON p.store_id = s.store_id AND p.dept_id = s.dept_id
  AND p.sales_date BETWEEN s.sales_date - INTERVAL 21 DAY AND s.sales_date
WHERE s.store_id IS NOT NULL AND s.dept_id IS NOT NULL AND s.sales_date IS NOT NULL
GROUP BY s.store_id, s.dept_id, s.sales_date"""
ORACLE["store_rank_by_year"] = REPORT_DATASET + f""",
y AS (SELECT year, store_id, {_TOTAL} FROM rpt WHERE store_id IS NOT NULL GROUP BY year, store_id)
SELECT year, store_id, weekly_sales,
       CAST(rank() OVER (PARTITION BY year ORDER BY weekly_sales DESC) AS INTEGER) AS sales_rank
FROM y""".replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")
ORACLE["dept_share_of_store"] = REPORT_DATASET + f""",
g AS (SELECT store_id, dept_id, {_TOTAL} FROM rpt
      WHERE store_id IS NOT NULL AND dept_id IS NOT NULL GROUP BY store_id, dept_id)
SELECT store_id, dept_id, weekly_sales,
       CASE WHEN sum(weekly_sales) OVER (PARTITION BY store_id) = 0 THEN NULL
            ELSE CAST(weekly_sales AS DOUBLE) / sum(weekly_sales) OVER (PARTITION BY store_id)
       END AS share
FROM g""".replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")
ORACLE["sales_rollup"] = REPORT_DATASET + f""",
r AS (SELECT * FROM rpt WHERE store_type IS NOT NULL AND store_id IS NOT NULL
      AND dept_id IS NOT NULL)
SELECT 'dept' AS level, store_type, store_id, dept_id, {_TOTAL} FROM r GROUP BY ALL
UNION ALL SELECT 'store', store_type, store_id, NULL, {_TOTAL} FROM r GROUP BY store_type, store_id
UNION ALL SELECT 'type', store_type, NULL, NULL, {_TOTAL} FROM r GROUP BY store_type
UNION ALL SELECT 'all', NULL, NULL, NULL, {_TOTAL} FROM r""".replace(
    "done AS (SELECT 1)\n,", "done AS (SELECT 1),")
ORACLE["sales_anomalies"] = _STAGED + """,
s AS (SELECT store_id, dept_id, sales_date, weekly_sales,
        count(*) OVER w AS n, CAST(sum(weekly_sales) OVER w AS DOUBLE) / count(*) OVER w AS m,
        stddev_pop(CAST(weekly_sales AS DOUBLE)) OVER w AS sd
      FROM sales2 WHERE store_id IS NOT NULL AND dept_id IS NOT NULL
        AND sales_date IS NOT NULL AND weekly_sales IS NOT NULL
      WINDOW w AS (PARTITION BY store_id, dept_id))
SELECT store_id, dept_id, sales_date, weekly_sales, (CAST(weekly_sales AS DOUBLE) - m) / sd AS z
FROM s WHERE n >= 8 AND sd > 0 AND abs(CAST(weekly_sales AS DOUBLE) - m) > 3 * sd""".replace(
    "done AS (SELECT 1) ,", "done AS (SELECT 1),")
ORACLE["factor_correlation"] = REPORT_DATASET + " " + " UNION ALL ".join(f"""
SELECT store_type, '{f}' AS factor,
       count(*) FILTER (WHERE {f} IS NOT NULL AND weekly_sales IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {f} IS NOT NULL AND weekly_sales IS NOT NULL) < 2
              OR var_pop(CASE WHEN weekly_sales IS NOT NULL THEN CAST({f} AS DOUBLE) END) = 0
              OR var_pop(CASE WHEN {f} IS NOT NULL THEN CAST(weekly_sales AS DOUBLE) END) = 0
            THEN NULL
            ELSE corr(CAST({f} AS DOUBLE), CAST(weekly_sales AS DOUBLE)) END AS pearson_r
FROM rpt WHERE store_type IS NOT NULL GROUP BY store_type""" for f in
    ["fuel_price", "temperature", "cpi", "unemployment"])
ORACLE["approx_top_departments"] = REPORT_DATASET + """,
g AS (SELECT dept_id, sum(weekly_sales) AS s FROM rpt
      WHERE dept_id IS NOT NULL AND weekly_sales > 0 GROUP BY dept_id),
sh AS (SELECT dept_id, CAST(s AS DOUBLE) / CAST(sum(s) OVER () AS DOUBLE) AS est_share FROM g)
SELECT * FROM sh WHERE est_share >= 0.03""".replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")

# Store-week totals over staged sales (what the streaming totals converge to).
STORE_WEEK_TOTALS = _STAGED + f"""
SELECT store_id, sales_date, {_TOTAL}, count(*) AS dept_count FROM sales2
WHERE store_id IS NOT NULL AND sales_date IS NOT NULL GROUP BY store_id, sales_date"""
ORACLE["store_week_totals"] = STORE_WEEK_TOTALS
ORACLE["sales_year_over_year"] = _STAGED + """
SELECT s.store_id, s.dept_id, s.sales_date, s.weekly_sales, p.weekly_sales AS prev_year_sales,
       CAST(s.weekly_sales - p.weekly_sales AS DECIMAL(19,0)) AS change,
       CASE WHEN p.weekly_sales = 0 THEN NULL
            ELSE CAST(s.weekly_sales - p.weekly_sales AS DOUBLE) / abs(CAST(p.weekly_sales AS DOUBLE))
       END AS pct_change
FROM sales2 s LEFT JOIN sales2 p ON p.store_id = s.store_id AND p.dept_id = s.dept_id
  AND p.sales_date = s.sales_date - INTERVAL 364 DAY
WHERE s.store_id IS NOT NULL AND s.dept_id IS NOT NULL AND s.sales_date IS NOT NULL"""
ORACLE["markdown_lift"] = REPORT_DATASET + ",\nr AS (SELECT * FROM rpt WHERE store_type IS NOT NULL AND weekly_sales IS NOT NULL)\n" + \
    " UNION ALL ".join(f"""
SELECT store_type, 'markdown{i}' AS markdown,
       count(*) FILTER (WHERE markdown{i} IS NOT NULL) AS weeks_with,
       CAST(sum(weekly_sales) FILTER (WHERE markdown{i} IS NOT NULL) AS DOUBLE)
         / count(*) FILTER (WHERE markdown{i} IS NOT NULL) AS mean_with,
       CAST(sum(weekly_sales) FILTER (WHERE markdown{i} IS NULL) AS DOUBLE)
         / count(*) FILTER (WHERE markdown{i} IS NULL) AS mean_without,
       CASE WHEN sum(weekly_sales) FILTER (WHERE markdown{i} IS NULL) = 0 THEN NULL
            ELSE (CAST(sum(weekly_sales) FILTER (WHERE markdown{i} IS NOT NULL) AS DOUBLE)
                  / count(*) FILTER (WHERE markdown{i} IS NOT NULL))
               / (CAST(sum(weekly_sales) FILTER (WHERE markdown{i} IS NULL) AS DOUBLE)
                  / count(*) FILTER (WHERE markdown{i} IS NULL)) - 1 END AS lift
FROM r GROUP BY store_type""" for i in range(1, 6))
ORACLE["markdown_lift"] = ORACLE["markdown_lift"].replace("done AS (SELECT 1)\n,", "done AS (SELECT 1),")
ORACLE["store_feed_gaps"] = _STAGED + """,
sold AS (SELECT store_id, count(*) AS sales_rows FROM sales2 WHERE store_id IS NOT NULL
         GROUP BY store_id),
known AS (SELECT DISTINCT store_id FROM stores2 WHERE store_id IS NOT NULL)
SELECT store_id, 'no_sales' AS issue, CAST(0 AS BIGINT) AS sales_rows FROM known
WHERE store_id NOT IN (SELECT store_id FROM sold)
UNION ALL
SELECT store_id, 'no_attributes', sales_rows FROM sold
WHERE store_id NOT IN (SELECT store_id FROM known)""".replace("done AS (SELECT 1) ,", "done AS (SELECT 1),")

ORACLE["kpis_by_selection"] = REPORT_DATASET + """
SELECT store_id, dept_id, is_holiday, store_size, total_sales, avg_sales, num_stores, num_departments FROM (
  SELECT store_id, dept_id, is_holiday, store_size,
         CAST(coalesce(sum(weekly_sales), 0) AS BIGINT) AS total_sales,
         CASE WHEN count(weekly_sales) > 0 THEN CAST(sum(weekly_sales) AS DOUBLE) / count(weekly_sales) END AS avg_sales,
         count(DISTINCT s) AS num_stores, count(DISTINCT d) AS num_departments,
         (grouping(store_id) = 1 OR store_id IS NOT NULL) AND (grouping(dept_id) = 1 OR dept_id IS NOT NULL)
         AND (grouping(is_holiday) = 1 OR is_holiday IS NOT NULL) AND (grouping(store_size) = 1 OR store_size IS NOT NULL) AS chosen
  FROM (SELECT *, store_id AS s, dept_id AS d FROM rpt)
  GROUP BY CUBE (store_id, dept_id, is_holiday, store_size)) WHERE chosen"""

# Every load date's state is staged anew from all rows loaded by then.
ORACLE["sales_revision_history"] = _STAGED.replace(" done AS (SELECT 1) ", """
dates AS (SELECT DISTINCT CAST(load_ts AS DATE) AS load_date FROM dept_sales_raw),
as_of AS (
  SELECT d.load_date, s.*, row_number() OVER (PARTITION BY d.load_date, store_id, dept_id, sales_date
    ORDER BY load_ts DESC, source_file_name DESC, weekly_sales DESC NULLS LAST) AS rn
  FROM dates d JOIN typed_sales2 s ON CAST(s.load_ts AS DATE) <= d.load_date WHERE sales_date IS NOT NULL),
totals AS (
  SELECT t.sales_date, t.load_date, count(*) AS dept_rows,
         CAST(coalesce(sum(t.weekly_sales + coalesce(a.d, 0)), 0) AS BIGINT) AS weekly_sales
  FROM as_of t LEFT JOIN adj a ON t.store_id = a.store_id AND t.dept_id = a.dept_id AND t.sales_date = a.sales_date
  WHERE rn = 1 GROUP BY t.sales_date, t.load_date),
changes AS (
  SELECT *, lag(dept_rows) OVER w AS old_rows, lag(weekly_sales) OVER w AS old_sales FROM totals
  WINDOW w AS (PARTITION BY sales_date ORDER BY load_date))
SELECT sales_date, load_date, dept_rows, weekly_sales, weekly_sales - old_sales AS change FROM changes
WHERE old_rows IS NULL OR old_rows <> dept_rows OR old_sales <> weekly_sales""")

ORACLE["fill_factor_gaps"] = _STAGED.replace(" done AS (SELECT 1) ", """
weeks AS (SELECT DISTINCT store_id, sales_date FROM sales2 WHERE store_id IS NOT NULL AND sales_date IS NOT NULL) """) + """
SELECT w.store_id, w.sales_date, """ + ", ".join(
    f"arg_max(f.{x}, f.sales_date) FILTER (WHERE f.{x} IS NOT NULL) AS {x}, max(f.sales_date) FILTER (WHERE f.{x} IS NOT NULL) AS {x}_date"
    for x in ["fuel_price", "temperature", "cpi", "unemployment"]) + """
FROM weeks w LEFT JOIN features2 f ON f.store_id = w.store_id AND f.sales_date <= w.sales_date
GROUP BY w.store_id, w.sales_date"""

_LEFT_ROWS = _staging("3", "").replace("FROM dept_sales_raw", """FROM (SELECT * FROM dept_sales_raw
    WHERE CAST(load_ts AS DATE) < (SELECT max(CAST(load_ts AS DATE)) FROM dept_sales_raw))""")
ORACLE["withdraw_sales_load"] = MARTS_AFTER_TWO_RUNS + _LEFT_ROWS + _next_run("fact2", "src3", RUN3, "fact3") + f"""
gone AS (SELECT *, is_current AND insert_ts < TIMESTAMP '{RUN3}' AND NOT EXISTS (
           SELECT 1 FROM src3 s WHERE s.store_id = f.store_id AND s.dept_id = f.dept_id AND s.date_id = f.date_id) AS gone FROM fact3 f)
SELECT * EXCLUDE (gone) REPLACE (
  CASE WHEN gone THEN TIMESTAMP '{RUN3}' ELSE update_ts END AS update_ts,
  CASE WHEN gone THEN TIMESTAMP '{RUN3}' ELSE vrsn_end_date END AS vrsn_end_date, is_current AND NOT gone AS is_current) FROM gone"""
