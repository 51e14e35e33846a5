"""Shared loaders and SQL fragments for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.timegrid import ts_lit
from loadcast.operators.panel import latest_hours
from loadcast.sources.readings import delivered_keys, resolve_readings
from loadcast.sources.tables import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def meter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """(portfolio, meter_id, ts) of every delivery, repeats included; reads only these columns."""
    return delivered_keys(raw(spark, data_dir, "meter_readings"))


def recent_readings(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Clean readings that hold every portfolio's ``n`` latest hours.

    The first of these hours comes from the keys alone; the scan then skips
    all older deliveries.
    """
    start = latest_hours(meter_hours(spark, data_dir), n).agg(F.min("ts")).first()[0]
    resolved = clean_readings(spark, data_dir)
    return resolved if start is None else resolved.where(F.col("ts") >= ts_lit(start))


def clean_readings(spark: SparkSession, data_dir: str, with_counts: bool = False,
                   stage: bool = False, between: tuple | None = None) -> DataFrame:
    """meter_readings resolved to one current row per meter and hour.

    With ``stage`` the resolved table is written once under the session's
    output root and read back, so a job that uses the readings in several
    branches shuffles the raw deliveries only once and a lost executor never
    forces the resolution to rerun.  ``between`` keeps an inclusive time range
    and is applied by the scan.
    """
    resolved = resolve_readings(raw(spark, data_dir, "meter_readings"), with_counts=with_counts)
    if between:
        resolved = resolved.where(F.col("ts").between(ts_lit(between[0]), ts_lit(between[1])))
    if not stage:
        return resolved
    from loadcast.session import new_run_dir
    from loadcast.sources.store import save_table
    return save_table(resolved, f"{new_run_dir(spark, 'resolved_readings')}/readings", partition_by=["portfolio"])


# SQL of the resolved readings: trimmed ids, NaN as null, latest version per key.
READINGS_SQL = r"""
readings_raw AS (
  SELECT reading_id, portfolio, regexp_replace(meter_id, '^\s+|\s+$', '', 'g') AS meter_id, ts,
         CASE WHEN (CAST(y AS VARCHAR) ILIKE '%nan') THEN NULL ELSE y END AS y, received_at
  FROM meter_readings
),
readings_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio, meter_id, ts
                               ORDER BY received_at DESC, reading_id DESC) AS rn,
         count(DISTINCT reading_id) OVER (PARTITION BY portfolio, meter_id, ts) AS n_versions
  FROM readings_raw
  WHERE portfolio IS NOT NULL AND ts IS NOT NULL AND meter_id IS NOT NULL AND meter_id <> ''
),
readings AS (
  SELECT portfolio, meter_id, ts, y, received_at, CAST(n_versions AS INTEGER) AS n_versions
  FROM readings_ranked WHERE rn = 1
)"""


def with_readings(body: str, *ctes: str) -> str:
    """``WITH`` the resolved readings and further CTEs, then ``body``."""
    parts = [READINGS_SQL.strip()] + [c.strip() for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body.strip()


def hours_sql(start: str, end: str) -> str:
    """SQL table ``(ts)`` of the existing local hours from start to end inclusive."""
    return f"""(SELECT generate_series AS ts FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR)
      WHERE NOT (month(generate_series) = 3 AND day(generate_series) >= 25
                 AND dayofweek(generate_series) = 0 AND hour(generate_series) = 2))"""


def hours_between_sql(start_expr: str, end_expr: str) -> str:
    """As ``hours_sql`` with SQL expressions as bounds."""
    return f"""(SELECT unnest(generate_series(({start_expr}), ({end_expr}), INTERVAL 1 HOUR)) AS ts)"""


SKIPPED_HOUR_SQL = "(month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)"
