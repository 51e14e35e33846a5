"""Panel jobs: time filters, splits, trims, horizons and wide/long layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.timegrid import explode_hours, ts_lit
from loadcast.jobs.common import clean_readings, meter_hours, raw, recent_readings, with_readings
from loadcast.models import profiles as pm
from loadcast.operators import panel as pn
from loadcast.operators.panel import K
from loadcast.sources.weather import resolve_weather


def filter_time_range(spark: SparkSession, data_dir: str, range_from="2024-01-01 00:00:00",
                      range_to="2024-06-30 23:00:00") -> DataFrame:
    """Readings inside an inclusive time range."""
    return pn.filter_time_range(clean_readings(spark, data_dir), range_from, range_to)


FILTER_TIME_RANGE_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y FROM readings
WHERE ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 23:00:00'
""")


def split_by_time(spark: SparkSession, data_dir: str, train_start="2022-01-01 00:00:00",
                  train_end="2024-05-31 23:00:00", test_start="2024-06-01 00:00:00",
                  test_end="2024-07-31 23:00:00") -> DataFrame:
    """Each reading labelled train, test or none by two inclusive ranges."""
    return pn.split_by_time(clean_readings(spark, data_dir), train_start, train_end, test_start, test_end)


SPLIT_BY_TIME_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y,
       CASE WHEN ts BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2024-05-31 23:00:00' THEN 'train'
            WHEN ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-07-31 23:00:00' THEN 'test'
            ELSE 'none' END AS split
FROM readings
""")


def split_by_position(spark: SparkSession, data_dir: str, n: int = 19000) -> DataFrame:
    """Each meter's first n readings in time order as train, the rest test."""
    return pn.split_by_position(clean_readings(spark, data_dir), n)


SPLIT_BY_POSITION_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y, position, CASE WHEN position <= 19000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY portfolio, meter_id ORDER BY ts) AS position FROM readings)
""")


def trim_leading_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from each meter's first non-null value on."""
    return pn.trim_leading_nulls(clean_readings(spark, data_dir))


TRIM_LEADING_NULLS_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y FROM (
  SELECT *, min(CASE WHEN y IS NOT NULL THEN ts END) OVER (PARTITION BY portfolio, meter_id) AS first_ts FROM readings)
WHERE ts >= first_ts
""")


def exclude_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 7) -> DataFrame:
    """Readings outside one calendar month."""
    return pn.exclude_month(clean_readings(spark, data_dir), year, month)


EXCLUDE_MONTH_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y FROM readings WHERE NOT (year(ts) = 2024 AND month(ts) = 7)
""")


def last_periods(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """Readings at each portfolio's n latest distinct hours."""
    return pn.last_periods(recent_readings(spark, data_dir, n), n).select(*K, "ts", "y")


LAST_PERIODS_SQL = with_readings("""
SELECT r.portfolio, r.meter_id, r.ts, r.y FROM readings r
JOIN (SELECT portfolio, ts FROM (
        SELECT portfolio, ts, row_number() OVER (PARTITION BY portfolio ORDER BY ts DESC) AS rn
        FROM (SELECT DISTINCT portfolio, ts FROM readings)) WHERE rn <= 168) l USING (portfolio, ts)
""")


def forecast_horizon(spark: SparkSession, data_dir: str, horizon_start="2024-08-01 00:00:00",
                     horizon_end="2024-08-31 23:00:00", steps: int | None = None) -> DataFrame:
    """Hourly forecast grid of every meter (a range, or steps after each meter's last row)."""
    return pn.forecast_horizon(meter_hours(spark, data_dir), horizon_start, horizon_end, steps)


FORECAST_HORIZON_SQL = with_readings("""
SELECT m.portfolio, m.meter_id, g.ts
FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series(TIMESTAMP '2024-08-01 00:00:00',
                                                         TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR)) AS ts)
            WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g
""")


def split_past_future(spark: SparkSession, data_dir: str, end_training="2024-07-31 23:00:00",
                      start_forecast="2024-08-01 00:00:00", end_forecast="2024-08-31 23:00:00") -> DataFrame:
    """Past rows with a target up to end of training, and horizon rows, each
    with the temperature feature."""
    readings = clean_readings(spark, data_dir, stage=True)
    weather = resolve_weather(raw(spark, data_dir, "weather_hourly"), "mean").select("portfolio", "ts", "temp")
    past = (readings.where((F.col("ts") <= ts_lit(end_training)) & F.col("y").isNotNull())
            .select(*K, "ts", F.lit("past").alias("role"), "y"))
    future = pn.forecast_horizon(readings, start_forecast, end_forecast).select(
        *K, "ts", F.lit("future").alias("role"), F.lit(None).cast("double").alias("y"))
    both = past.unionByName(future)
    return both.join(weather, ["portfolio", "ts"], "left").select(*K, "ts", "role", "y", "temp")


SPLIT_PAST_FUTURE_SQL = with_readings("""
SELECT b.portfolio, b.meter_id, b.ts, b.role, b.y, w.temp FROM (
  SELECT portfolio, meter_id, ts, 'past' AS role, y FROM readings
  WHERE ts <= TIMESTAMP '2024-07-31 23:00:00' AND y IS NOT NULL
  UNION ALL
  SELECT m.portfolio, m.meter_id, g.ts, 'future', CAST(NULL AS DOUBLE)
  FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
  CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series(TIMESTAMP '2024-08-01 00:00:00',
                                                           TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR)) AS ts)
              WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g) b
LEFT JOIN (SELECT portfolio, ts, avg(temp) AS temp FROM (
             SELECT DISTINCT portfolio, ts, CASE WHEN (CAST(spv AS VARCHAR) ILIKE '%nan') THEN NULL ELSE spv END AS spv,
                    CASE WHEN (CAST(temp AS VARCHAR) ILIKE '%nan') THEN NULL ELSE temp END AS temp FROM weather_hourly)
           GROUP BY ALL) w USING (portfolio, ts)
""")


def extend_with_forecast(spark: SparkSession, data_dir: str, train_end="2024-05-31 23:00:00") -> DataFrame:
    """Training actuals followed by the weekly profile's forecast of the
    hours after ``train_end`` up to the last reading, tagged by split."""
    readings = clean_readings(spark, data_dir, stage=True)
    history = readings.where(F.col("ts") <= ts_lit(train_end))
    levels = pm.fit_levels(history, "hourlymean7")
    end = readings.select(F.max("ts")).scalar()
    first = ts_lit(train_end) + F.expr("INTERVAL 1 HOUR")
    fitted = pn.meters(readings).join(pm.profile_maps(levels), K, "left")
    rows = explode_hours(fitted, first, end)
    fc = rows.select(*K, "ts", F.try_element_at("profile", pm.slot_of("hourlymean7", F.col("ts")))
                     .cast("double").alias("yhat"))
    return pn.extend_with_forecast(history, fc)


EXTEND_WITH_FORECAST_SQL = with_readings("""
SELECT portfolio, meter_id, ts, y AS value, 'train' AS split FROM readings WHERE ts <= TIMESTAMP '2024-05-31 23:00:00'
UNION ALL
SELECT m.portfolio, m.meter_id, g.ts, l.level, 'test'
FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00',
                                                         (SELECT max(ts) FROM readings), INTERVAL 1 HOUR)) AS ts)
            WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g
LEFT JOIN (SELECT portfolio, meter_id, isodow(ts) AS dow, hour(ts) AS h, avg(y) AS level
           FROM readings WHERE y IS NOT NULL AND ts <= TIMESTAMP '2024-05-31 23:00:00' GROUP BY ALL) l
  ON l.portfolio = m.portfolio AND l.meter_id = m.meter_id AND l.dow = isodow(g.ts) AND l.h = hour(g.ts)
""")
