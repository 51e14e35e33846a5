"""Cleaning jobs: interpolation, moving statistics, outliers, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.jobs.common import clean_readings, with_readings
from loadcast.operators import aggregates as agg
from loadcast.operators import cleaning as cl
from loadcast.operators.panel import K
from loadcast.session import new_run_dir
from loadcast.sources.store import save_table


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's nulls filled linearly by row position."""
    return cl.interpolate_linear(clean_readings(spark, data_dir)).select(*K, "ts", "y", "y_filled")


INTERPOLATE_LINEAR_SQL = with_readings("""
SELECT q.portfolio, q.meter_id, q.ts, q.y,
       CASE WHEN q.y IS NOT NULL THEN q.y
            WHEN q.pp IS NOT NULL AND q.np IS NOT NULL THEN a.y + (b.y - a.y) * (q.pos - q.pp) / (q.np - q.pp)
            WHEN q.pp IS NOT NULL THEN a.y END AS y_filled
FROM q
LEFT JOIN p a ON a.portfolio = q.portfolio AND a.meter_id = q.meter_id AND a.pos = q.pp
LEFT JOIN p b ON b.portfolio = q.portfolio AND b.meter_id = q.meter_id AND b.pos = q.np
""", "p AS (SELECT *, row_number() OVER (PARTITION BY portfolio, meter_id ORDER BY ts) AS pos FROM readings)", """
q AS (
  SELECT *,
    max(CASE WHEN y IS NOT NULL THEN pos END) OVER (PARTITION BY portfolio, meter_id ORDER BY pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    min(CASE WHEN y IS NOT NULL THEN pos END) OVER (PARTITION BY portfolio, meter_id ORDER BY pos
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM p)""")


def rolling_stats(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Trailing moving mean and sample deviation over the last ``window`` rows."""
    return cl.rolling_stats(clean_readings(spark, data_dir), window).select(*K, "ts", "y", "mean", "std")


ROLLING_STATS_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y, CASE WHEN c = 10 THEN m END AS mean, CASE WHEN c = 10 THEN s END AS std
FROM (SELECT *,
        count(y) OVER w AS c, avg(y) OVER w AS m, stddev_samp(y) OVER w AS s
      FROM readings WINDOW w AS (PARTITION BY portfolio, meter_id ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
""")


def flag_outliers(spark: SparkSession, data_dir: str, window: int = 10, threshold: float = 1.7) -> DataFrame:
    """Readings flagged when far from their trailing moving mean."""
    return cl.flag_outliers(clean_readings(spark, data_dir), window, threshold).select(
        *K, "ts", "y", "is_outlier")


OUTLIER_FLAGS_SQL = """
flags AS (
  SELECT portfolio, meter_id, ts, y,
         coalesce(c = 10 AND s > 0 AND abs(y - m) > 1.7 * s, false) AS is_outlier
  FROM (SELECT *, count(y) OVER w AS c, avg(y) OVER w AS m, stddev_samp(y) OVER w AS s
        FROM readings WINDOW w AS (PARTITION BY portfolio, meter_id ORDER BY ts
                                   ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)))"""

FLAG_OUTLIERS_SQL = with_readings("SELECT * FROM flags", OUTLIER_FLAGS_SQL)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and moving-window outliers per meter."""
    flags = cl.flag_outliers(clean_readings(spark, data_dir))
    return flags.groupBy(*K).agg(F.count("*").alias("n_rows"), F.count_if("is_outlier").alias("n_outliers"))


OUTLIER_COUNTS_SQL = with_readings("""
SELECT portfolio, meter_id, count(*) AS n_rows, count(*) FILTER (WHERE is_outlier) AS n_outliers
FROM flags GROUP BY ALL
""", OUTLIER_FLAGS_SQL)


def clean_series(spark: SparkSession, data_dir: str, window: int = 10, threshold: float = 1.7) -> DataFrame:
    """Cleaned series per meter, written with per-meter outlier and fill counts."""
    cleaned = cl.clean_series(clean_readings(spark, data_dir), window, threshold)
    out = new_run_dir(spark, "clean_series")
    table = save_table(cleaned, f"{out}/cleaned", partition_by=["portfolio"])
    save_table(table.groupBy(*K).agg(F.count_if("was_outlier").alias("n_outliers"),
                                     F.count_if("was_filled").alias("n_filled")), f"{out}/counts")
    return table.select(*K, "ts", "y", "was_outlier", "was_filled")


def coverage_report(spark: SparkSession, data_dir: str, range_start=None, range_end=None) -> DataFrame:
    """Per meter: data start, gap flags and missing-hour counts over the grid."""
    return agg.coverage_report(clean_readings(spark, data_dir, stage=True), range_start, range_end)


COVERAGE_REPORT_SQL = with_readings("""
SELECT m.portfolio, m.meter_id,
       min(CASE WHEN r.y IS NOT NULL THEN g.ts END) AS first_ts,
       count(*) FILTER (WHERE r.y IS NULL) > 0 AS has_missing,
       coalesce(max(CASE WHEN r.y IS NULL THEN g.ts END) > min(CASE WHEN r.y IS NOT NULL THEN g.ts END), false)
         AS has_gap_after_start,
       count(*) AS n_hours, count(*) FILTER (WHERE r.y IS NULL) AS n_missing
FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series((SELECT min(ts) FROM readings),
                                                         (SELECT max(ts) FROM readings), INTERVAL 1 HOUR)) AS ts)
            WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g
LEFT JOIN readings r ON r.portfolio = m.portfolio AND r.meter_id = m.meter_id AND r.ts = g.ts
GROUP BY m.portfolio, m.meter_id
""")
