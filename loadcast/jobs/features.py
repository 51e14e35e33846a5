"""Feature jobs: calendar encodings, weather/rollout/market joins and the
full modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.calendar import (
    calendar_columns, datetime_text_columns, dst_columns, one_hot_columns)
from loadcast.jobs.common import clean_readings, raw, with_readings
from loadcast.operators import features as feat
from loadcast.operators.panel import K, data_range, hourly_grid_panel, meters, with_row_index
from loadcast.operators.ranking import distributed_rank
from loadcast.session import new_run_dir
from loadcast.sources.holidays import resolve_holidays
from loadcast.sources.market import resolve_index, resolve_oil
from loadcast.sources.rollout import resolve_rollout
from loadcast.sources.store import save_table
from loadcast.sources.weather import resolve_weather

ORIGIN = "2022-01-01"


def _select(readings: DataFrame, cols: dict) -> DataFrame:
    return readings.select(*K, "ts", *[c.alias(n) for n, c in cols.items()])


def calendar_features(spark: SparkSession, data_dir: str, origin=ORIGIN) -> DataFrame:
    """The seven calendar model features of every reading hour."""
    return _select(clean_readings(spark, data_dir), calendar_columns(F.col("ts"), origin))


CALENDAR_FEATURES_SQL = with_readings(f"""
SELECT portfolio, meter_id, ts,
       CAST(date_diff('day', DATE '{ORIGIN}', CAST(ts AS DATE)) AS INTEGER) AS day_nr_inc,
       isodow(ts) >= 6 AS is_weekend, CAST(month(ts) AS INTEGER) AS month, CAST(weekofyear(ts) AS INTEGER) AS week,
       CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(year(ts) AS INTEGER) AS year, CAST(hour(ts) AS INTEGER) AS hour
FROM readings
""")


def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and month of every reading hour as nineteen 0/1 columns."""
    return _select(clean_readings(spark, data_dir), one_hot_columns(F.col("ts")))


ONE_HOT_CALENDAR_SQL = with_readings(
    "SELECT portfolio, meter_id, ts, "
    + ", ".join(f"CAST(isodow(ts) = {k} AS INTEGER) AS day_{k}" for k in range(1, 8)) + ", "
    + ", ".join(f"CAST(month(ts) = {k} AS INTEGER) AS month_{k}" for k in range(1, 13))
    + " FROM readings")


def dst_flags(spark: SparkSession, data_dir: str, mode: str = "reference") -> DataFrame:
    """Clock-change day, clock-change hour and summer-time flags per reading hour."""
    return _select(clean_readings(spark, data_dir), dst_columns(F.col("ts"), mode))


_LAST_SUN = ("(CAST(make_date(year(ts), {m}, 31) AS DATE) - CAST(((isodow(make_date(year(ts), {m}, 31)) % 7)) AS INTEGER))")
DST_DATES_SQL = f"""
dst_days AS (
  SELECT portfolio, meter_id, ts, {_LAST_SUN.format(m=3)} AS mar, {_LAST_SUN.format(m=10)} AS oct
  FROM readings)"""

DST_FLAGS_SQL = with_readings("""
SELECT portfolio, meter_id, ts,
       CAST(year(ts) BETWEEN 2021 AND 2025 AND CAST(ts AS DATE) IN (mar, oct) AND ts = CAST(CAST(ts AS DATE) AS TIMESTAMP) AS INTEGER) AS dst_change_day,
       CAST(year(ts) BETWEEN 2021 AND 2025 AND CAST(ts AS DATE) IN (mar, oct) AND ts = CAST(CAST(ts AS DATE) AS TIMESTAMP) AS INTEGER) AS dst_change_hour,
       CAST(year(ts) BETWEEN 2021 AND 2025 AND ts >= CAST(mar AS TIMESTAMP) AND ts <= CAST(oct AS TIMESTAMP) AS INTEGER) AS is_summer_time
FROM dst_days
""", DST_DATES_SQL)


def decompose_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded text year, month, day and clock time of every reading."""
    return _select(clean_readings(spark, data_dir), datetime_text_columns(F.col("ts")))


DECOMPOSE_DATETIME_SQL = with_readings("""
SELECT portfolio, meter_id, ts, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
       strftime(ts, '%d') AS day, strftime(ts, '%H:%M:%S') AS time
FROM readings
""")


def _weather_max(spark, data_dir):
    return resolve_weather(raw(spark, data_dir, "weather_hourly"), "max_temp")


def _hourly_features(spark, data_dir):
    return feat.join_hourly_features(
        clean_readings(spark, data_dir), _weather_max(spark, data_dir),
        resolve_rollout(raw(spark, data_dir, "meter_rollout")))


def join_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and declared rollout attached to every reading hour."""
    return _hourly_features(spark, data_dir).select(*K, "ts", "y", "spv", "temp", "rollout")


WEATHER_MAX_SQL = """
wx AS (
  SELECT portfolio, ts, spv, temp FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, ts ORDER BY temp IS NOT NULL DESC, temp DESC NULLS LAST,
                                 spv IS NOT NULL DESC, spv DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT portfolio, ts, CASE WHEN (CAST(spv AS VARCHAR) ILIKE '%nan') THEN NULL ELSE spv END AS spv,
                 CASE WHEN (CAST(temp AS VARCHAR) ILIKE '%nan') THEN NULL ELSE temp END AS temp
          FROM weather_hourly WHERE portfolio IS NOT NULL AND ts IS NOT NULL))
  WHERE rn = 1)"""

ROLLOUT_SQL = r"""
ro AS (
  SELECT portfolio, regexp_replace(meter_id, '^\s+|\s+$', '', 'g') AS meter_id, ts,
         max(CASE WHEN (CAST(rollout AS VARCHAR) ILIKE '%nan') THEN NULL ELSE rollout END) AS rollout
  FROM meter_rollout GROUP BY ALL)"""

HOURLY_FEATURES_SQL = """
hf AS (
  SELECT r.portfolio, r.meter_id, r.ts, r.y, wx.spv, wx.temp, ro.rollout
  FROM readings r LEFT JOIN wx USING (portfolio, ts) LEFT JOIN ro USING (portfolio, meter_id, ts))"""

JOIN_HOURLY_FEATURES_SQL = with_readings("SELECT * FROM hf", WEATHER_MAX_SQL, ROLLOUT_SQL, HOURLY_FEATURES_SQL)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with all of y, spv, temp and rollout present."""
    return feat.drop_incomplete(join_hourly_features(spark, data_dir), ["y", "spv", "temp", "rollout"])


DROP_INCOMPLETE_SQL = with_readings(
    "SELECT * FROM hf WHERE y IS NOT NULL AND spv IS NOT NULL AND temp IS NOT NULL AND rollout IS NOT NULL",
    WEATHER_MAX_SQL, ROLLOUT_SQL, HOURLY_FEATURES_SQL)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing targets and features set to zero, with the fill count per row."""
    return feat.fill_zero(join_hourly_features(spark, data_dir), ["y", "spv", "temp", "rollout"])


FILL_ZERO_SQL = with_readings("""
SELECT portfolio, meter_id, ts, coalesce(y, 0) AS y, coalesce(spv, 0) AS spv, coalesce(temp, 0) AS temp,
       coalesce(rollout, 0) AS rollout,
       CAST((y IS NULL)::INT + (spv IS NULL)::INT + (temp IS NULL)::INT + (rollout IS NULL)::INT AS INTEGER) AS n_filled
FROM hf""", WEATHER_MAX_SQL, ROLLOUT_SQL, HOURLY_FEATURES_SQL)


def select_meters(spark: SparkSession, data_dir: str, meters=None, features=("temp", "spv")) -> DataFrame:
    """Target and a named feature set for the listed meters."""
    rows = feat.select_meters(_hourly_features(spark, data_dir), meters)
    return rows.select(*K, "ts", "y", *features)


SELECT_METERS_SQL = with_readings("SELECT portfolio, meter_id, ts, y, temp, spv FROM hf",
                                  WEATHER_MAX_SQL, ROLLOUT_SQL, HOURLY_FEATURES_SQL)


def rollout_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual minus declared rollout for every matched meter hour."""
    readings = clean_readings(spark, data_dir)
    ro = resolve_rollout(raw(spark, data_dir, "meter_rollout"))
    joined = readings.join(ro, [*K, "ts"])
    return joined.select(*K, "ts", "y", "rollout", (F.col("y") - F.col("rollout")).alias("deviation"))


ROLLOUT_DEVIATION_SQL = with_readings("""
SELECT r.portfolio, r.meter_id, r.ts, r.y, ro.rollout, r.y - ro.rollout AS deviation
FROM readings r JOIN ro USING (portfolio, meter_id, ts)
""", ROLLOUT_SQL)


def rollout_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters of each portfolio ranked by how well their declared rollout matches their use.

    ``deviation`` and ``bias`` are the absolute and the signed gap as shares of
    consumption.  A forecast may lean on the rollout of the first meters.
    """
    readings = clean_readings(spark, data_dir, stage=True)
    rollout = resolve_rollout(raw(spark, data_dir, "meter_rollout")).where(F.col("rollout").isNotNull())
    gap, used = F.col("rollout") - F.col("y"), F.sum(F.abs("y"))
    varies = (F.min("y") < F.max("y")) & (F.min("rollout") < F.max("rollout"))
    pairs = readings.where(F.col("y").isNotNull()).join(rollout, [*K, "ts"]).groupBy(*K).agg(
        F.count("*").alias("n_pairs"), F.when(used > 0, F.sum(F.abs(gap)) / used).alias("deviation"),
        F.when(used > 0, F.sum(gap) / used).alias("bias"), F.when(varies, F.try_divide(F.covar_pop("y", "rollout"), F.stddev_pop("y") * F.stddev_pop("rollout"))).alias(
            "correlation"))
    rows = meters(readings).join(pairs, K, "left").withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)))
    return distributed_rank(rows, "portfolio", [F.col("deviation").asc_nulls_last(), F.col("meter_id").asc()])


ROLLOUT_CONCORDANCE_SQL = with_readings("""
SELECT portfolio, meter_id, n_pairs, deviation, bias, correlation,
       CAST(row_number() OVER (PARTITION BY portfolio ORDER BY deviation ASC NULLS LAST, meter_id) AS INTEGER) AS rank
FROM (SELECT portfolio, meter_id, count(ro.rollout) AS n_pairs,
             sum(abs(ro.rollout - y)) / nullif(sum(abs(y)) FILTER (WHERE ro.rollout IS NOT NULL), 0) AS deviation,
             sum(ro.rollout - y) / nullif(sum(abs(y)) FILTER (WHERE ro.rollout IS NOT NULL), 0) AS bias,
             CASE WHEN min(y) FILTER (WHERE ro.rollout IS NOT NULL) < max(y) FILTER (WHERE ro.rollout IS NOT NULL)
                   AND min(ro.rollout) FILTER (WHERE y IS NOT NULL) < max(ro.rollout) FILTER (WHERE y IS NOT NULL)
                  THEN corr(y, ro.rollout) END AS correlation
      FROM (SELECT * FROM readings WHERE y IS NOT NULL) r
      RIGHT JOIN (SELECT DISTINCT portfolio, meter_id FROM readings) m USING (portfolio, meter_id)
      LEFT JOIN ro USING (portfolio, meter_id, ts) GROUP BY ALL)
""", ROLLOUT_SQL)


def daylight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours whose solar forecast is not zero (unknown is kept)."""
    w = resolve_weather(raw(spark, data_dir, "weather_hourly"), "mean")
    return w.where(~F.col("spv").eqNullSafe(0.0)).select("portfolio", "ts", "spv", "temp")


DAYLIGHT_WEATHER_SQL = """
SELECT portfolio, ts, spv, temp FROM (
  SELECT portfolio, ts, avg(spv) AS spv, avg(temp) AS temp FROM (
    SELECT DISTINCT portfolio, ts, CASE WHEN (CAST(spv AS VARCHAR) ILIKE '%nan') THEN NULL ELSE spv END AS spv,
           CASE WHEN (CAST(temp AS VARCHAR) ILIKE '%nan') THEN NULL ELSE temp END AS temp
    FROM weather_hourly WHERE portfolio IS NOT NULL AND ts IS NOT NULL)
  GROUP BY portfolio, ts)
WHERE spv IS DISTINCT FROM 0
"""


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each reading's date is a holiday of its portfolio."""
    out = feat.flag_holidays(clean_readings(spark, data_dir), resolve_holidays(raw(spark, data_dir, "holidays")))
    return out.select(*K, "ts", "is_holiday")


FLAG_HOLIDAYS_SQL = with_readings("""
SELECT r.portfolio, r.meter_id, r.ts,
       EXISTS (SELECT 1 FROM holidays h WHERE h.portfolio = r.portfolio AND h.holiday_date = CAST(r.ts AS DATE)) AS is_holiday
FROM readings r
""")


def _market_inputs(spark, data_dir):
    return (resolve_weather(raw(spark, data_dir, "weather_hourly"), "mean"),
            resolve_oil(raw(spark, data_dir, "oil_quotes")),
            resolve_index(raw(spark, data_dir, "index_quotes")))


def join_market(spark: SparkSession, data_dir: str, asof: bool = False) -> DataFrame:
    """Daily oil price and equity index attached to each weather hour."""
    weather, oil, index = _market_inputs(spark, data_dir)
    return feat.join_market(weather.select("portfolio", "ts"), oil, index, asof).select(
        "portfolio", "ts", "oil_open", "index_level")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each reading within its meter."""
    return with_row_index(clean_readings(spark, data_dir)).select(*K, "ts", "row_index")


ROW_INDEX_SQL = with_readings("""
SELECT portfolio, meter_id, ts, row_number() OVER (PARTITION BY portfolio, meter_id ORDER BY ts) - 1 AS row_index
FROM readings
""")


def sequence_windows(spark: SparkSession, data_dir: str, timesteps: int = 10) -> DataFrame:
    """Each target reading with [temp, spv] of the preceding rows."""
    readings = clean_readings(spark, data_dir)
    weather = resolve_weather(raw(spark, data_dir, "weather_hourly"), "max_temp")
    rows = readings.join(weather, ["portfolio", "ts"], "left")
    return feat.sequence_windows(rows, ["temp", "spv"], timesteps)


def minmax_scale(spark: SparkSession, data_dir: str, train_end="2024-05-31 23:00:00") -> DataFrame:
    """Each meter's readings scaled by its training min and max."""
    out = feat.minmax_scale(clean_readings(spark, data_dir), train_end)
    return out.select(*K, "ts", "y", "scaled", "lo", "hi")


MINMAX_SCALE_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y,
       CASE WHEN y IS NULL OR lo IS NULL THEN NULL WHEN hi = lo THEN 0 ELSE (y - lo) / (hi - lo) END AS scaled, lo, hi
FROM (SELECT *, min(CASE WHEN ts <= TIMESTAMP '2024-05-31 23:00:00' THEN y END) OVER (PARTITION BY portfolio, meter_id) AS lo,
             max(CASE WHEN ts <= TIMESTAMP '2024-05-31 23:00:00' THEN y END) OVER (PARTITION BY portfolio, meter_id) AS hi
      FROM readings)
""")


def build_feature_table(spark: SparkSession, data_dir: str, range_start=None,
                        range_end="2024-08-31 23:00:00") -> DataFrame:
    """The full hourly modelling table, written partitioned by portfolio.

    Rows are the hourly grid of every meter from the first reading (or
    ``range_start``) to ``range_end``, so horizon hours carry a null y.
    Every join is a left lookup on a key-unique table, so the row count
    equals the grid's.
    """
    readings = clean_readings(spark, data_dir, stage=True)
    start, end = data_range(readings, range_start, range_end)
    panel = hourly_grid_panel(readings, start, end).drop("has_reading")
    weather, oil, index = _market_inputs(spark, data_dir)
    ro = resolve_rollout(raw(spark, data_dir, "meter_rollout"))
    table = feat.join_hourly_features(panel, weather, ro)
    table = feat.flag_holidays(table, resolve_holidays(raw(spark, data_dir, "holidays")), as_int=True)
    table = feat.join_market(table, oil, index, asof=False)
    table = feat.add_calendar_and_dst(table, F.to_date(start), dst_mode="clock")
    cols = [*K, "ts", "y", "spv", "temp", "rollout", "is_holiday", "oil_open", "index_level",
            "day_nr_inc", "is_weekend", "month", "week", "day_of_week", "year", "hour",
            "dst_change_day", "dst_change_hour", "is_summer_time"]
    return save_table(table.select(*cols), f"{new_run_dir(spark, 'build_feature_table')}/features",
                      partition_by=["portfolio"])



def _market_ctes():
    from loadcast.jobs.ingest import INGEST_INDEX_QUOTES_SQL, OIL_SQL
    return [OIL_SQL, "idx AS (" + INGEST_INDEX_QUOTES_SQL.strip() + ")"]


JOIN_MARKET_SQL = "WITH " + ",\n".join(c.strip() for c in _market_ctes()) + """,
wh AS (SELECT DISTINCT portfolio, ts FROM weather_hourly WHERE portfolio IS NOT NULL AND ts IS NOT NULL)
SELECT w.portfolio, w.ts, o.oil_open, i.index_level
FROM wh w LEFT JOIN oil o ON o.day = CAST(w.ts AS DATE)
LEFT JOIN idx i ON i.portfolio = w.portfolio AND i.day = CAST(w.ts AS DATE)
"""

SEQUENCE_WINDOWS_SQL = with_readings("""
SELECT portfolio, meter_id, ts,
       list([temp, spv]) OVER (PARTITION BY portfolio, meter_id ORDER BY ts
                               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS window,
       y AS target
FROM sr QUALIFY row_number() OVER (PARTITION BY portfolio, meter_id ORDER BY ts) > 10
""", WEATHER_MAX_SQL, "sr AS (SELECT r.*, wx.temp, wx.spv FROM readings r LEFT JOIN wx USING (portfolio, ts))")

_LAST_SUNDAY_TS = "CAST(CAST(make_date(year(ts), {m}, 31) AS DATE) - CAST(isodow(make_date(year(ts), {m}, 31)) % 7 AS INTEGER) AS DATE)"

BUILD_FEATURE_TABLE_SQL = with_readings("""
SELECT p.portfolio, p.meter_id, p.ts, p.y, wm.spv, wm.temp, ro.rollout,
       CAST(EXISTS (SELECT 1 FROM holidays h WHERE h.portfolio = p.portfolio AND h.holiday_date = CAST(p.ts AS DATE)) AS INTEGER)
         AS is_holiday,
       o.oil_open, i.index_level,
       CAST(date_diff('day', (SELECT CAST(min(ts) AS DATE) FROM readings), CAST(p.ts AS DATE)) AS INTEGER) AS day_nr_inc,
       CAST(isodow(p.ts) >= 6 AS INTEGER) AS is_weekend, CAST(month(p.ts) AS INTEGER) AS month,
       CAST(weekofyear(p.ts) AS INTEGER) AS week, CAST(isodow(p.ts) AS INTEGER) AS day_of_week,
       CAST(year(p.ts) AS INTEGER) AS year, CAST(hour(p.ts) AS INTEGER) AS hour,
       CAST(CAST(p.ts AS DATE) IN (p.mar, p.oct) AS INTEGER) AS dst_change_day,
       CAST(CAST(p.ts AS DATE) IN (p.mar, p.oct) AND hour(p.ts) = 2 AS INTEGER) AS dst_change_hour,
       CAST(p.ts >= CAST(p.mar AS TIMESTAMP) + INTERVAL 2 HOUR AND p.ts < CAST(p.oct AS TIMESTAMP) + INTERVAL 2 HOUR
            AS INTEGER) AS is_summer_time
FROM panel p
LEFT JOIN wm USING (portfolio, ts)
LEFT JOIN ro USING (portfolio, meter_id, ts)
LEFT JOIN oil o ON o.day = CAST(p.ts AS DATE)
LEFT JOIN idx i ON i.portfolio = p.portfolio AND i.day = CAST(p.ts AS DATE)
""", ROLLOUT_SQL, *_market_ctes(), """
wm AS (
  SELECT portfolio, ts, avg(spv) AS spv, avg(temp) AS temp FROM (
    SELECT DISTINCT portfolio, ts, CASE WHEN CAST(spv AS VARCHAR) ILIKE '%nan' THEN NULL ELSE spv END AS spv,
           CASE WHEN CAST(temp AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temp END AS temp
    FROM weather_hourly WHERE portfolio IS NOT NULL AND ts IS NOT NULL) GROUP BY ALL)""", f"""
panel AS (
  SELECT m.portfolio, m.meter_id, g.ts, r.y,
         {_LAST_SUNDAY_TS.format(m=3).replace('ts', 'g.ts')} AS mar, {_LAST_SUNDAY_TS.format(m=10).replace('ts', 'g.ts')} AS oct
  FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
  CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series((SELECT min(ts) FROM readings),
                                                           TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR)) AS ts)
              WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g
  LEFT JOIN readings r ON r.portfolio = m.portfolio AND r.meter_id = m.meter_id AND r.ts = g.ts)""")
