"""Ingest jobs: raw deliveries and downloads to clean typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.jobs.common import clean_readings, raw, with_readings
from loadcast.operators.panel import hourly_grid_panel as grid_panel
from loadcast.session import new_run_dir
from loadcast.sources import assignment, error_logs, holidays, market, readings, rollout, weather, wide
from loadcast.sources.store import save_table


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long readings table (written partitioned by portfolio and
    month), with quarantine and repeat/supersede counts beside it."""
    out = readings.ingest_readings(raw(spark, data_dir, "meter_readings"),
                                   new_run_dir(spark, "ingest_readings"))
    return out["readings"]


INGEST_READINGS_SQL = with_readings(
    "SELECT portfolio, meter_id, ts, y, received_at, n_versions FROM readings")


def hourly_grid_panel(spark: SparkSession, data_dir: str, range_start=None, range_end=None) -> DataFrame:
    """Every meter on the regular hourly grid; missing hours as null rows."""
    return grid_panel(clean_readings(spark, data_dir, stage=True),
                      range_start, range_end)


HOURLY_GRID_PANEL_SQL = with_readings("""
SELECT m.portfolio, m.meter_id, g.ts, r.y, r.ts IS NOT NULL AS has_reading
FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series((SELECT min(ts) FROM readings),
                                                         (SELECT max(ts) FROM readings), INTERVAL 1 HOUR)) AS ts)
            WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g
LEFT JOIN readings r ON r.portfolio = m.portfolio AND r.meter_id = m.meter_id AND r.ts = g.ts
""")


def ingest_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean long rollout table (partitioned by portfolio) and a report of
    keys delivered with conflicting values."""
    out = rollout.ingest_rollout(raw(spark, data_dir, "meter_rollout"), new_run_dir(spark, "ingest_rollout"))
    return out["rollout"]


INGEST_ROLLOUT_SQL = r"""
SELECT portfolio, regexp_replace(meter_id, '^\s+|\s+$', '', 'g') AS meter_id, ts,
       max(CASE WHEN (CAST(rollout AS VARCHAR) ILIKE '%nan') THEN NULL ELSE rollout END) AS rollout
FROM meter_rollout
WHERE portfolio IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def load_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of wide metering and rollout exports, all portfolios at once, and write one long table."""
    out = new_run_dir(spark, "load_export_folder")
    cells = wide.read_exports(spark, folder, out)
    value = lambda kind: F.max(F.when(F.col("kind") == kind, F.nanvl("value", F.lit(None))))
    table = cells.groupBy("portfolio", "meter_id", "ts").agg(
        value(wide.VALUE_PREFIX).alias("y"), value(wide.ROLLOUT_PREFIX).alias("rollout"))
    return save_table(table, f"{out}/readings", partition_by=["portfolio"])


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weather: one row per portfolio and hour."""
    return weather.ingest_weather(raw(spark, data_dir, "weather_hourly"), new_run_dir(spark, "ingest_weather"))


INGEST_WEATHER_SQL = """
SELECT portfolio, ts, avg(spv) AS spv, avg(temp) AS temp FROM (
  SELECT DISTINCT portfolio, ts, CASE WHEN (CAST(spv AS VARCHAR) ILIKE '%nan') THEN NULL ELSE spv END AS spv,
         CASE WHEN (CAST(temp AS VARCHAR) ILIKE '%nan') THEN NULL ELSE temp END AS temp
  FROM weather_hourly WHERE portfolio IS NOT NULL AND ts IS NOT NULL)
GROUP BY portfolio, ts
"""


def ingest_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct holiday calendar per portfolio."""
    return holidays.resolve_holidays(raw(spark, data_dir, "holidays"))


INGEST_HOLIDAYS_SQL = """
SELECT DISTINCT portfolio, holiday_date FROM holidays
WHERE portfolio IS NOT NULL AND holiday_date IS NOT NULL
"""


def ingest_oil_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily oil opening prices; header lines and junk quarantined."""
    out = market.ingest_oil(raw(spark, data_dir, "oil_quotes"), new_run_dir(spark, "ingest_oil_quotes"))
    return out["oil"]


OIL_SQL = r"""
oil AS (
  SELECT d AS day, max(CASE WHEN (CAST(open_price AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open_price END) AS oil_open FROM (
    SELECT CASE WHEN regexp_matches(trim(quote_date), '^\d{4}-\d{2}-\d{2}$')
                THEN TRY_CAST(trim(quote_date) AS DATE) END AS d, open_price
    FROM oil_quotes) WHERE d IS NOT NULL GROUP BY d)"""

INGEST_OIL_QUOTES_SQL = "WITH " + OIL_SQL.strip() + "\nSELECT day, oil_open FROM oil"


def ingest_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both equity-index layouts unified by portfolio and local trading date."""
    out = market.ingest_index(raw(spark, data_dir, "index_quotes"), new_run_dir(spark, "ingest_index_quotes"))
    return out["index"]


INDEX_NORMALISED_SQL = r"""
idx_norm AS (
  SELECT portfolio, quoted_at, index_level, volume_text,
         CASE WHEN is_instant THEN utc_ts WHEN is_date THEN utc_ts END AS naive_ts,
         CASE WHEN is_instant
              THEN CAST(timezone(CASE portfolio WHEN 'IT' THEN 'Europe/Rome' WHEN 'ES' THEN 'Europe/Madrid' END,
                                 timezone('UTC', utc_ts)) AS DATE)
              WHEN is_date THEN CAST(utc_ts AS DATE) END AS quote_day
  FROM (
    SELECT portfolio, quoted_at, CASE WHEN (CAST(index_level AS VARCHAR) ILIKE '%nan') THEN NULL ELSE index_level END AS index_level,
           volume AS volume_text,
           regexp_matches(trim(quoted_at), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$') AS is_instant,
           regexp_matches(trim(quoted_at), '^\d{4}-\d{2}-\d{2}$') AS is_date,
           TRY_CAST(regexp_replace(trim(quoted_at), 'Z$', '') AS TIMESTAMP) AS utc_ts
    FROM index_quotes))"""

INGEST_INDEX_QUOTES_SQL = "WITH " + INDEX_NORMALISED_SQL.strip() + r""",
parsed AS (
  SELECT portfolio, quote_day AS day, index_level,
         CASE WHEN regexp_matches(replace(trim(volume_text), ',', ''), '^[+-]?(\d+\.?\d*|\.\d+)$')
              THEN TRY_CAST(replace(trim(volume_text), ',', '') AS DOUBLE) END AS volume
  FROM idx_norm WHERE quote_day IS NOT NULL AND portfolio IS NOT NULL)
SELECT portfolio, day, index_level, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio, day
      ORDER BY index_level IS NOT NULL DESC, index_level DESC NULLS LAST,
               volume IS NOT NULL DESC, volume DESC NULLS LAST) AS rn
  FROM parsed) WHERE rn = 1
"""


def ingest_model_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete meter-to-model assignment rows, one per meter."""
    return assignment.resolve_assignment(raw(spark, data_dir, "model_assignment"))


ASSIGNMENT_SQL = r"""
assignment AS (
  SELECT portfolio, meter_id, share_pct, model FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, meter_id ORDER BY share_pct DESC, model ASC) AS rn
    FROM (SELECT portfolio, regexp_replace(customer, '^\s+|\s+$', '', 'g') AS meter_id,
                 CASE WHEN (CAST(contribution AS VARCHAR) ILIKE '%nan') THEN NULL ELSE contribution END AS share_pct,
                 lower(regexp_replace(model_type, '^\s+|\s+$', '', 'g')) AS model
          FROM model_assignment)
    WHERE portfolio IS NOT NULL AND meter_id IS NOT NULL AND share_pct IS NOT NULL AND model IS NOT NULL)
  WHERE rn = 1)"""

INGEST_MODEL_ASSIGNMENT_SQL = "WITH " + ASSIGNMENT_SQL.strip() + "\nSELECT * FROM assignment"


def parse_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error per model, portfolio and meter from raw log lines;
    writes the junk-line count per log file."""
    logs = raw(spark, data_dir, "model_error_log")
    save_table(error_logs.junk_line_counts(logs), f"{new_run_dir(spark, 'parse_error_logs')}/junk_counts")
    return error_logs.resolve_error_logs(logs)


ERROR_LOGS_SQL = r"""
log_fields AS (
  SELECT log_line_id, regexp_replace(regexp_replace(log_name, '^logger_', ''), '\.txt$', '') AS model,
         string_split(line, chr(9)) AS f FROM model_error_log),
log_parsed AS (
  SELECT log_line_id, model, trim(f[1]) AS portfolio, trim(f[2]) AS meter_id, lower(trim(f[3])) AS err,
         len(f) AS n, CASE WHEN len(f) = 4 THEN trim(f[4]) END AS tail FROM log_fields),
log_ok AS (
  SELECT log_line_id, model, portfolio, meter_id,
         CASE WHEN err = 'nan' THEN NULL ELSE TRY_CAST(err AS DOUBLE) END AS error
  FROM log_parsed
  WHERE (n = 3 OR (n = 4 AND tail = ''))
    AND (err = 'nan' OR regexp_matches(err, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
    AND portfolio <> '' AND meter_id <> ''),
parsed_logs AS (
  SELECT model, portfolio, meter_id, error FROM (
    SELECT *, row_number() OVER (PARTITION BY model, portfolio, meter_id ORDER BY log_line_id DESC) AS rn
    FROM log_ok) WHERE rn = 1)"""

PARSE_ERROR_LOGS_SQL = "WITH " + ERROR_LOGS_SQL.strip() + "\nSELECT * FROM parsed_logs"


def parse_timestamps(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Quote-file date texts parsed to wall-clock timestamps (null for bad
    text, or a failed job with ``strict``); writes unparsable counts."""
    parsed = market.parse_quote_times(raw(spark, data_dir, "oil_quotes"), raw(spark, data_dir, "index_quotes"))
    bad = parsed.where(F.col("raw").isNotNull() & F.col("parsed").isNull())
    counts = save_table(bad.groupBy("source").agg(F.count("*").alias("n_unparsable")),
                        f"{new_run_dir(spark, 'parse_timestamps')}/unparsable_counts")
    if strict:
        n_bad = counts.select(F.coalesce(F.sum("n_unparsable"), F.lit(0))).scalar()
        checked = parsed.withColumn("_n_bad", n_bad)
        return checked.select(
            "source", "raw",
            F.when(F.col("_n_bad") == 0, F.col("parsed"))
             .otherwise(F.raise_error(F.lit("unparsable quote times present"))).cast("timestamp_ntz")
             .alias("parsed"))
    return parsed


PARSE_TIMESTAMPS_SQL = r"""
SELECT source, raw,
       CASE WHEN regexp_matches(trim(raw), '^\d{4}-\d{2}-\d{2}$')
              OR regexp_matches(trim(raw), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$')
            THEN TRY_CAST(regexp_replace(trim(raw), 'Z$', '') AS TIMESTAMP) END AS parsed
FROM (SELECT 'oil' AS source, quote_date AS raw FROM oil_quotes
      UNION ALL SELECT 'index', quoted_at FROM index_quotes)
"""


def normalize_dates(spark: SparkSession, data_dir: str, zones: dict | None = None) -> DataFrame:
    """Quote times reduced to naive UTC time and local quote date."""
    df = market.normalise_index(raw(spark, data_dir, "index_quotes"), zones)
    return df.where(F.col("quote_day").isNotNull()).select(
        "portfolio", "quoted_at", "naive_ts", "quote_day", "index_level")


NORMALIZE_DATES_SQL = "WITH " + INDEX_NORMALISED_SQL.strip() + """
SELECT portfolio, quoted_at, naive_ts, quote_day, index_level FROM idx_norm WHERE quote_day IS NOT NULL
"""

