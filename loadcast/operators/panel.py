"""Panel reshaping: grids, horizons, splits, trims and simple filters.

``K`` is the meter key (portfolio, meter_id).  Per-meter windows are bounded:
resolved readings hold at most one row per meter and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from loadcast.functions.timegrid import explode_hours, hours_after, ts_lit

K = ["portfolio", "meter_id"]


def by_meter() -> Window:
    return Window.partitionBy(*K).orderBy("ts")


def meters(readings: DataFrame) -> DataFrame:
    """Distinct meters (portfolio, meter_id) of a readings table."""
    return readings.select(*K).distinct()


def range_bound(df: DataFrame, value, agg) -> Column:
    """``value`` as a timestamp literal, or the aggregate of ``ts`` as a scalar subquery."""
    if value is None:
        return df.select(agg(F.col("ts"))).scalar()
    return ts_lit(value)


def data_range(df: DataFrame, range_start=None, range_end=None) -> tuple[Column, Column]:
    """Both bounds as literals; missing ones are taken from the data in one
    small aggregate (two timestamps reach the driver)."""
    if range_start is None or range_end is None:
        lo, hi = df.agg(F.min("ts"), F.max("ts")).first()
        range_start = lo if range_start is None else range_start
        range_end = hi if range_end is None else range_end
    if range_start is None or range_end is None:
        return F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz")
    return ts_lit(range_start), ts_lit(range_end)


def hourly_grid(readings: DataFrame, range_start=None, range_end=None) -> DataFrame:
    """Every meter times every existing local hour of the range (K, ts).

    Bounds default to the smallest and largest ``ts`` of ``readings``.
    """
    start = range_bound(readings, range_start, F.min)
    end = range_bound(readings, range_end, F.max)
    return explode_hours(meters(readings), start, end)


def hourly_grid_panel(readings: DataFrame, range_start=None, range_end=None) -> DataFrame:
    """Lay every meter onto the regular hourly grid.

    Missing hours become explicit rows with null ``y``; ``has_reading`` is
    true where a readings row exists, even with a null value.
    """
    start, end = data_range(readings, range_start, range_end)
    grid = explode_hours(meters(readings), start, end)
    present = (readings.where(F.col("ts").between(start, end))
               .select(*K, "ts", "y", F.lit(True).alias("has_reading")))
    joined = grid.join(present, [*K, "ts"], "left")
    return joined.select(*K, "ts", "y", F.coalesce("has_reading", F.lit(False)).alias("has_reading"))


def forecast_horizon(readings: DataFrame, horizon_start=None, horizon_end=None,
                     steps: int | None = None) -> DataFrame:
    """The hourly forecast grid (K, ts) for every meter of ``readings``.

    Either an inclusive ``horizon_start``..``horizon_end``, or ``steps``
    existing hours starting one hour after each meter's last readings row
    (null values included).
    """
    if steps is not None:
        last = readings.groupBy(*K).agg(F.max("ts").alias("last_ts"))
        return last.select(*K, F.explode(hours_after(F.col("last_ts"), steps)).alias("ts"))
    if horizon_start is None or horizon_end is None:
        raise ValueError("give horizon_start and horizon_end, or steps")
    return explode_hours(meters(readings), ts_lit(horizon_start), ts_lit(horizon_end))


def filter_time_range(df: DataFrame, range_from, range_to) -> DataFrame:
    """Rows with range_from <= ts <= range_to (a pushed-down range filter)."""
    return df.where(F.col("ts").between(ts_lit(range_from), ts_lit(range_to)))


def split_by_time(df: DataFrame, train_start, train_end, test_start, test_end) -> DataFrame:
    """Add ``split``: 'train', 'test' or 'none' by two inclusive ranges
    (train wins where they overlap)."""
    ts = F.col("ts")
    split = (F.when(ts.between(ts_lit(train_start), ts_lit(train_end)), "train")
             .when(ts.between(ts_lit(test_start), ts_lit(test_end)), "test").otherwise("none"))
    return df.withColumn("split", split)


def split_by_position(df: DataFrame, n: int) -> DataFrame:
    """Number each meter's rows from 1 by time (``position``) and mark the
    first ``n`` as 'train', the rest 'test'."""
    pos = F.row_number().over(by_meter()).cast("long")
    return (df.withColumn("position", pos)
            .withColumn("split", F.when(F.col("position") <= n, "train").otherwise("test")))


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Zero-based position of each row within its meter, by time."""
    return df.withColumn(name, (F.row_number().over(by_meter()) - 1).cast("long"))


def trim_leading_nulls(df: DataFrame, value: str = "y") -> DataFrame:
    """Drop each meter's rows before its first non-null value; later nulls stay."""
    first = F.min(F.when(F.col(value).isNotNull(), F.col("ts"))).over(Window.partitionBy(*K))
    return df.withColumn("_first", first).where(F.col("ts") >= F.col("_first")).drop("_first")


def exclude_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Remove one calendar month (a negated half-open range, pushed down)."""
    start = ts_lit(f"{year:04d}-{month:02d}-01 00:00:00")
    nxt = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01 00:00:00"
    ts = F.col("ts")
    return df.where((ts < start) | (ts >= ts_lit(nxt)))


def latest_hours(readings: DataFrame, n: int = 168) -> DataFrame:
    """Each portfolio's ``n`` latest distinct time points.

    The distinct (portfolio, ts) table is bounded by the number of hours;
    its top-n per portfolio is planned as a partial group limit before the
    shuffle.
    """
    hours = readings.select("portfolio", "ts").distinct()
    rank = F.row_number().over(Window.partitionBy("portfolio").orderBy(F.col("ts").desc()))
    return hours.withColumn("_r", rank).where(F.col("_r") <= n).drop("_r")


def last_periods(readings: DataFrame, n: int = 168) -> DataFrame:
    """Readings at each portfolio's ``n`` latest distinct time points."""
    return readings.join(latest_hours(readings, n), ["portfolio", "ts"], "left_semi").select(*readings.columns)


def extend_with_forecast(history: DataFrame, forecast: DataFrame,
                         value_cols: Sequence[str] = ("y", "yhat")) -> DataFrame:
    """Training actuals followed by forecast rows, tagged by ``split``."""
    actual, predicted = value_cols
    hist = history.select(*K, "ts", F.col(actual).alias("value"), F.lit("train").alias("split"))
    fut = forecast.select(*K, "ts", F.col(predicted).alias("value"), F.lit("test").alias("split"))
    return hist.unionByName(fut)
