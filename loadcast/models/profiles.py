"""Profile models: a meter's mean load overall, per hour of day, or per
weekday and hour.

Fitting is one grouped mean per (meter, slot).  The fitted levels of a meter
are folded into one map, joined to the meter list (both one row per meter)
and only then exploded over the horizon, so forecast rows are generated in
place and the large side is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loadcast.functions.timegrid import explode_hours, ts_lit
from loadcast.operators.panel import K, meters

PROFILE_MODELS = ("mean", "hourlymean", "hourlymean7")


def slot_of(model: str, ts: Column) -> Column:
    """The profile slot of a time: 0, hour of day, or weekday (Monday = 0) * 24 + hour."""
    if model == "mean":
        return F.lit(0)
    if model == "hourlymean":
        return F.hour(ts)
    if model == "hourlymean7":
        return F.weekday(ts) * 24 + F.hour(ts)
    raise ValueError(f"unknown profile model {model!r}")


def training_rows(readings: DataFrame, train_end=None, train_start=None) -> DataFrame:
    """Rows with non-null y inside the (inclusive) training range."""
    cond = F.col("y").isNotNull()
    if train_start is not None:
        cond &= F.col("ts") >= ts_lit(train_start)
    if train_end is not None:
        cond &= F.col("ts") <= ts_lit(train_end)
    return readings.where(cond)


def fit_levels(train: DataFrame, model: str) -> DataFrame:
    """Mean of non-null y per (meter, slot): columns K, slot, level."""
    return (train.where(F.col("y").isNotNull())
            .groupBy(*K, slot_of(model, F.col("ts")).alias("slot"))
            .agg(F.avg("y").alias("level")))


def fit_levels_zero_filled(readings: DataFrame, model: str, train_start, train_end) -> DataFrame:
    """Slot means where every null or absent hour of the range counts as 0.

    The number of grid hours per slot depends only on the range, so it is
    computed once from a single hour sequence (at most 168 slots) rather than
    from a meters x hours grid; each meter is then expanded over those slots.
    """
    start, end = ts_lit(train_start), ts_lit(train_end)
    spark = readings.sparkSession
    hours = (explode_hours(spark.range(1), start, end)
             .groupBy(slot_of(model, F.col("ts")).alias("slot")).agg(F.count("*").alias("n_hours")))
    slots = hours.agg(F.collect_list(F.struct("slot", "n_hours"))).scalar()
    sums = (readings.where(F.col("ts").between(start, end))
            .groupBy(*K, slot_of(model, F.col("ts")).alias("slot"))
            .agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("total")))
    per_meter = (meters(readings).select(*K, F.explode(slots).alias("s"))
                 .select(*K, F.col("s.slot").alias("slot"), F.col("s.n_hours").alias("n_hours")))
    joined = per_meter.join(sums, [*K, "slot"], "left")
    return joined.select(*K, "slot", (F.coalesce("total", F.lit(0.0)) / F.col("n_hours")).alias("level"))


def profile_maps(levels: DataFrame) -> DataFrame:
    """One row per meter: K and ``profile``, a map slot -> level."""
    return (levels.groupBy(*K)
            .agg(F.map_from_entries(F.collect_list(F.struct("slot", "level"))).alias("profile")))


def forecast_profile(meter_list: DataFrame, levels: DataFrame, model: str,
                     horizon_start, horizon_end) -> DataFrame:
    """Forecast (K, ts, yhat) for every meter of ``meter_list`` and hour of
    the horizon; an unseen slot gives null."""
    fitted = meter_list.join(profile_maps(levels), K, "left")
    rows = explode_hours(fitted, ts_lit(horizon_start), ts_lit(horizon_end))
    yhat = F.try_element_at(F.col("profile"), slot_of(model, F.col("ts")))
    return rows.select(*K, "ts", yhat.cast("double").alias("yhat"))


def predict_at(rows: DataFrame, levels: DataFrame, model: str) -> DataFrame:
    """Attach ``yhat`` to existing rows (K, ts, ...) by their slot's level."""
    joined = rows.join(profile_maps(levels), K, "left")
    yhat = F.try_element_at(F.col("profile"), slot_of(model, F.col("ts"))).cast("double")
    return joined.withColumn("yhat", yhat).drop("profile")


def fitted_residuals(readings: DataFrame, model: str, train_end=None) -> DataFrame:
    """In-sample fit of a profile model for every training row.

    Training rows are those with ``ts <= train_end`` (nulls included).  The
    fitted value is the mean of the slot's non-null y, the row itself
    included; residual = y - fitted (null when y is null).
    """
    rows = readings if train_end is None else readings.where(F.col("ts") <= ts_lit(train_end))
    levels = fit_levels(rows, model)
    slotted = rows.withColumn("slot", slot_of(model, F.col("ts")))
    joined = slotted.join(levels, [*K, "slot"], "left")
    return joined.select(*K, "ts", "y", F.col("level").alias("fitted"),
                         (F.col("y") - F.col("level")).alias("residual"))


def levels_long(levels: DataFrame, model: str) -> DataFrame:
    """Fitted levels in a readable layout: (K, level), (K, hour, level) or
    (K, weekday, hour, level)."""
    if model == "mean":
        return levels.select(*K, "level")
    if model == "hourlymean":
        return levels.select(*K, F.col("slot").alias("hour"), "level")
    return levels.select(*K, (F.col("slot") / 24).cast("int").alias("weekday"),
                         (F.col("slot") % 24).alias("hour"), "level")
