"""Portfolio jobs: totals, bounds, shares, rankings, model usage, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.jobs.common import clean_readings, meter_hours, raw, recent_readings, with_readings
from loadcast.jobs.ingest import ASSIGNMENT_SQL
from loadcast.operators import aggregates as agg
from loadcast.operators import ranking as rk
from loadcast.operators.panel import K, meters
from loadcast.session import new_run_dir
from loadcast.sources.assignment import assignment_shares, resolve_assignment
from loadcast.sources.readings import normalise_deliveries, version_key
from loadcast.sources.store import in_parts_by_meter, save_csv, save_table


def portfolio_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total consumption of all meters per portfolio and hour."""
    return agg.portfolio_total(clean_readings(spark, data_dir))


PORTFOLIO_TOTAL_SQL = with_readings("""
SELECT portfolio, ts, coalesce(sum(y), 0) AS total_y, count(*) AS n_meters, count(*) FILTER (WHERE y IS NULL) AS n_null
FROM readings GROUP BY portfolio, ts
""")


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's first and last metered hour."""
    return agg.series_bounds(clean_readings(spark, data_dir))


SERIES_BOUNDS_SQL = with_readings("""
SELECT portfolio, min(ts) FILTER (WHERE y IS NOT NULL) AS first_ts, max(ts) FILTER (WHERE y IS NOT NULL) AS last_ts,
       min(ts) AS first_any_ts, max(ts) AS last_any_ts
FROM readings GROUP BY portfolio
""")


def revision_report(spark: SparkSession, data_dir: str, days_after=(0, 7, 30)) -> DataFrame:
    """How far each month's consumption still changed after month-end through late readings and corrections.

    One row per portfolio, month and number of days after month-end: the total
    known by then, the final total, and the meter hours still absent or changed later.
    """
    delivered = raw(spark, data_dir, "meter_readings")
    deliveries = in_parts_by_meter(normalise_deliveries(delivered).where(
        "portfolio is not null and ts is not null and meter_id != ''"), delivered.count()).withColumn("version", version_key())
    month_end = F.add_months(F.trunc(F.col("ts").cast("date"), "month"), 1)
    in_time = {d: F.col("received_at") <= F.date_add(month_end, d).cast("timestamp_ntz") for d in days_after}
    states = deliveries.groupBy(*K, "ts").agg(
        F.max_by("y", "version").alias("y"),
        *[F.max_by("y", F.when(c, F.col("version"))).alias(f"y_{d}") for d, c in in_time.items()],
        *[F.count_if(c).alias(f"n_{d}") for d, c in in_time.items()])
    total = lambda y: F.coalesce(F.sum(y), F.lit(0.0))
    is_open = {d: (F.col(f"n_{d}") == 0) | ~F.col(f"y_{d}").eqNullSafe(F.col("y")) for d in days_after}
    months = states.groupBy("portfolio", F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(
        total("y").alias("final_y"), F.array(*[
            F.struct(F.lit(d).alias("days_after"), total(f"y_{d}").alias("known_y"), F.count_if(is_open[d]).alias("n_open"))
            for d in days_after]).alias("states"))
    return months.select("portfolio", "month", "final_y", F.explode("states").alias("s")).select(
        "portfolio", "month", "s.days_after", "s.known_y", "final_y", "s.n_open")


REVISION_REPORT_SQL = with_readings("""
SELECT portfolio, CAST(date_trunc('month', ts) AS DATE) AS month, CAST(days_after AS INTEGER) AS days_after,
       coalesce(sum(k.y), 0) AS known_y, coalesce(sum(r.y), 0) AS final_y,
       count(*) FILTER (WHERE k.present IS NULL OR k.y IS DISTINCT FROM r.y) AS n_open
FROM readings r CROSS JOIN days d LEFT JOIN known k USING (days_after, portfolio, meter_id, ts) GROUP BY ALL
""", "days AS (SELECT unnest([0, 7, 30]) AS days_after)", """
known AS (
  SELECT *, true AS present FROM (
    SELECT days_after, portfolio, meter_id, ts, y,
           row_number() OVER (PARTITION BY days_after, portfolio, meter_id, ts
                              ORDER BY received_at DESC, reading_id DESC) AS rn
    FROM readings_raw CROSS JOIN days
    WHERE received_at <= date_trunc('month', ts) + INTERVAL 1 MONTH + days_after * INTERVAL 1 DAY)
  WHERE rn = 1)""")


def _latest_shares(spark, data_dir, n) -> DataFrame:
    recent = save_table(recent_readings(spark, data_dir, n), f"{new_run_dir(spark, 'recent_readings')}/readings")
    return agg.contribution_share(recent, n, meters(meter_hours(spark, data_dir)))


def contribution_share(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """Each meter's percentage of its portfolio's use in the last n hours."""
    return _latest_shares(spark, data_dir, n)


SHARES_SQL = """
last_hours AS (
  SELECT portfolio, ts FROM (
    SELECT portfolio, ts, row_number() OVER (PARTITION BY portfolio ORDER BY ts DESC) AS rn
    FROM (SELECT DISTINCT portfolio, ts FROM readings)) WHERE rn <= 168),
meter_tot AS (
  SELECT m.portfolio, m.meter_id, coalesce(t.total_y, 0) AS total_y
  FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
  LEFT JOIN (SELECT portfolio, meter_id, sum(y) AS total_y FROM readings JOIN last_hours USING (portfolio, ts)
             GROUP BY ALL) t USING (portfolio, meter_id)),
shares AS (
  SELECT portfolio, meter_id, total_y,
         CASE WHEN sum(total_y) OVER (PARTITION BY portfolio) = 0 THEN 0
              ELSE 100 * total_y / sum(total_y) OVER (PARTITION BY portfolio) END AS share_pct
  FROM meter_tot)"""

CONTRIBUTION_SHARE_SQL = with_readings("SELECT * FROM shares", SHARES_SQL)


def priority_report(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """Meters ranked by share of the last week's use, with cumulative share;
    the shares are exported as one CSV folder per portfolio."""
    shares = _latest_shares(spark, data_dir, n)
    ranked = rk.rank_meters(shares).select(*K, "total_y", "share_pct", "rank", "cumulative_pct")
    out = new_run_dir(spark, "priority_report")
    save_csv(ranked.select("portfolio", F.col("meter_id").alias("customer"),
                           F.col("share_pct").alias("contribution"), "rank"),
             f"{out}/shares", partition_by=["portfolio"])
    return save_table(ranked, f"{out}/report")


PRIORITY_REPORT_SQL = with_readings("""
SELECT portfolio, meter_id, total_y, share_pct,
       CAST(row_number() OVER w AS INTEGER) AS rank,
       sum(share_pct) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM shares WINDOW w AS (PARTITION BY portfolio ORDER BY share_pct DESC, meter_id ASC)
""", SHARES_SQL)


def _assignment(spark, data_dir):
    return resolve_assignment(raw(spark, data_dir, "model_assignment"))


def model_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters per assigned model in each portfolio, largest first."""
    return agg.model_usage_counts(_assignment(spark, data_dir))


MODEL_USAGE_COUNTS_SQL = "WITH " + ASSIGNMENT_SQL.strip() + """
SELECT portfolio, model, count(*) AS n_meters FROM assignment GROUP BY ALL ORDER BY portfolio, n_meters DESC, model
"""


def model_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed contribution per assigned model in each portfolio, largest first."""
    return agg.model_usage_share(_assignment(spark, data_dir))


MODEL_USAGE_SHARE_SQL = "WITH " + ASSIGNMENT_SQL.strip() + """
SELECT portfolio, model, sum(share_pct) AS share_pct FROM assignment GROUP BY ALL
ORDER BY portfolio, share_pct DESC, model
"""


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of meter size (share / 7) per portfolio."""
    return agg.size_distribution(_assignment(spark, data_dir), F.col("share_pct") / 7)


SIZE_DISTRIBUTION_SQL = "WITH " + ASSIGNMENT_SQL.strip() + """,
v AS (SELECT portfolio, share_pct / 7 AS v FROM assignment),
q AS (SELECT portfolio, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY portfolio)
SELECT q.portfolio, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (portfolio) GROUP BY q.portfolio, q1, median, q3
"""


def rank_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto table of assigned meters by share within each portfolio."""
    return rk.rank_meters(_assignment(spark, data_dir)).select(
        *K, "share_pct", "rank", "cumulative_pct")


RANK_METERS_SQL = "WITH " + ASSIGNMENT_SQL.strip() + """
SELECT portfolio, meter_id, share_pct, CAST(row_number() OVER w AS INTEGER) AS rank,
       sum(share_pct) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM assignment WINDOW w AS (PARTITION BY portfolio ORDER BY share_pct DESC, meter_id ASC)
"""


def top_meters(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n meters with the largest share in each portfolio."""
    return rk.top_meters(_assignment(spark, data_dir), n).select(*K, "share_pct", "rank")


TOP_METERS_SQL = "WITH " + ASSIGNMENT_SQL.strip() + """
SELECT * FROM (
  SELECT portfolio, meter_id, share_pct,
         CAST(row_number() OVER (PARTITION BY portfolio ORDER BY share_pct DESC, meter_id ASC) AS INTEGER) AS rank
  FROM assignment) WHERE rank <= 20
"""


def cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto curve: running total of contribution in descending order."""
    shares = assignment_shares(raw(spark, data_dir, "model_assignment"))
    return rk.cumulative_share(shares).select("portfolio", "customer", "contribution", "cumulative")


CUMULATIVE_SHARE_SQL = r"""
WITH s AS (
  SELECT portfolio, regexp_replace(customer, '^\s+|\s+$', '', 'g') AS customer,
         max(CASE WHEN (CAST(contribution AS VARCHAR) ILIKE '%nan') THEN NULL ELSE contribution END) AS contribution
  FROM model_assignment WHERE contribution IS NOT NULL AND NOT (CAST(contribution AS VARCHAR) ILIKE '%nan') AND portfolio IS NOT NULL
  GROUP BY ALL)
SELECT portfolio, customer, contribution,
       sum(contribution) OVER (PARTITION BY portfolio ORDER BY contribution DESC, customer ASC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM s
"""
