"""Series cleaning per meter: linear interpolation, moving statistics,
outlier flags and the combined clean-up.

All windows are partitioned by meter and ordered by time, so they share one
exchange; a meter's series holds at most one row per hour.  Looking ahead
(the next known value) uses a running window in descending order rather
than an unbounded-following frame, which would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loadcast.operators.panel import K

_POS = "_pos"


def _asc() -> Window:
    return Window.partitionBy(*K).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)


def _desc() -> Window:
    return Window.partitionBy(*K).orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, 0)


def interpolate_linear(df: DataFrame, value: str = "y", out: str = "y_filled") -> DataFrame:
    """Fill null ``value`` linearly by row position within each meter.

    A null between known values at positions i < j gets
    y_i + (y_j - y_i) * (p - i) / (j - i); leading nulls stay null and
    trailing nulls repeat the last known value.  Known values never change.
    """
    pos = F.row_number().over(Window.partitionBy(*K).orderBy("ts"))
    known = F.when(F.col(value).isNotNull(), F.struct(F.col(_POS).alias("p"), F.col(value).alias("v")))
    staged = (df.withColumn(_POS, pos)
              .withColumn("_prev", F.last(known, ignorenulls=True).over(_asc()))
              .withColumn("_next", F.last(known, ignorenulls=True).over(_desc())))
    prev_v, prev_p = F.col("_prev.v"), F.col("_prev.p")
    next_v, next_p = F.col("_next.v"), F.col("_next.p")
    inner = prev_v + (next_v - prev_v) * (F.col(_POS) - prev_p) / (next_p - prev_p)
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), inner)
              .when(F.col("_prev").isNotNull(), prev_v))
    return staged.withColumn(out, filled).drop(_POS, "_prev", "_next")


def rolling_stats(df: DataFrame, window: int = 10, value: str = "y") -> DataFrame:
    """Trailing mean and sample standard deviation over the current row and
    the ``window - 1`` rows before it; null unless all of them have a value."""
    w = Window.partitionBy(*K).orderBy("ts").rowsBetween(-(window - 1), 0)
    full = F.count(F.col(value)).over(w) == window
    return (df.withColumn("mean", F.when(full, F.avg(value).over(w)))
            .withColumn("std", F.when(full, F.stddev_samp(value).over(w))))


def flag_outliers(df: DataFrame, window: int = 10, threshold: float = 1.7, value: str = "y",
                  name: str = "is_outlier", keep_stats: bool = False) -> DataFrame:
    """Flag rows with |value - mean| > threshold * std of the trailing window.

    The tested row is inside its own window; a flat window (std = 0) and the
    first ``window - 1`` rows are never flagged.  Never null.
    """
    stats = rolling_stats(df, window, value)
    flag = (F.col("mean").isNotNull() & F.col("std").isNotNull() & (F.col("std") > 0)
            & (F.abs(F.col(value) - F.col("mean")) > threshold * F.col("std")))
    out = stats.withColumn(name, F.coalesce(flag, F.lit(False)))
    return out if keep_stats else out.drop("mean", "std")


def clean_series(df: DataFrame, window: int = 10, threshold: float = 1.7) -> DataFrame:
    """Trim leading gaps, interpolate, blank outliers, interpolate again.

    Returns K, ts, y (cleaned), was_outlier and was_filled (null on input).
    A meter without any value gives no rows.
    """
    first = F.min(F.when(F.col("y").isNotNull(), F.col("ts"))).over(Window.partitionBy(*K))
    trimmed = (df.select(*K, "ts", "y").withColumn("_first", first)
               .where(F.col("ts") >= F.col("_first")).drop("_first"))
    filled = interpolate_linear(trimmed, "y", "_y1")
    flagged = flag_outliers(filled, window, threshold, value="_y1", name="was_outlier")
    blanked = flagged.withColumn("_y2", F.when(~F.col("was_outlier"), F.col("_y1")))
    cleaned = interpolate_linear(blanked, "_y2", "_y3")
    return cleaned.select(*K, "ts", F.col("_y3").alias("y"), "was_outlier",
                          F.col("y").isNull().alias("was_filled"))
