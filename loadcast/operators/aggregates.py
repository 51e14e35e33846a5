"""Aggregations over meters and portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loadcast.functions.timegrid import explode_hours
from loadcast.operators.panel import K, data_range, last_periods, meters


def portfolio_total(readings: DataFrame) -> DataFrame:
    """Per (portfolio, ts): total_y (0 when all are null), n_meters, n_null."""
    return readings.groupBy("portfolio", "ts").agg(
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("total_y"),
        F.count("*").alias("n_meters"),
        F.count_if(F.col("y").isNull()).alias("n_null"))


def series_bounds(readings: DataFrame) -> DataFrame:
    """Per portfolio: first and last hour with a value, and over all rows."""
    has = F.col("y").isNotNull()
    return readings.groupBy("portfolio").agg(
        F.min(F.when(has, F.col("ts"))).alias("first_ts"),
        F.max(F.when(has, F.col("ts"))).alias("last_ts"),
        F.min("ts").alias("first_any_ts"), F.max("ts").alias("last_any_ts"))


def coverage_report(readings: DataFrame, range_start=None, range_end=None) -> DataFrame:
    """Per meter over the regular hourly grid of the range: first hour with
    a value, whether any hour (or any hour after the start) lacks one, and
    the grid and missing hour counts.

    The meters x hours grid is never built: grid hours are counted on one
    small (hour, index) table of the range, and the readings only supply
    counts of their non-null values.
    """
    start, end = data_range(readings, range_start, range_end)
    spark = readings.sparkSession
    hours = explode_hours(spark.range(1), start, end).select("ts")
    n_hours = hours.count()
    index = hours.select("ts", F.row_number().over(Window.orderBy("ts")).alias("idx"))
    in_range = readings.where(F.col("ts").between(start, end))
    per_meter = in_range.groupBy(*K).agg(
        F.min(F.when(F.col("y").isNotNull(), F.col("ts"))).alias("first_ts"),
        F.count("y").alias("n_values"))
    with_idx = per_meter.join(index.withColumnRenamed("ts", "first_ts"), "first_ts", "left")
    out = meters(readings).join(with_idx, K, "left")
    n_values = F.coalesce("n_values", F.lit(0))
    hours_after_first = F.lit(n_hours) - F.col("idx")
    return out.select(
        *K, "first_ts",
        (F.lit(n_hours) - n_values > 0).alias("has_missing"),
        F.coalesce(hours_after_first > n_values - 1, F.lit(False)).alias("has_gap_after_start"),
        F.lit(n_hours).cast("long").alias("n_hours"),
        (F.lit(n_hours) - n_values).cast("long").alias("n_missing"))


def contribution_share(readings: DataFrame, n: int = 168, all_meters: DataFrame | None = None) -> DataFrame:
    """Each meter's share of its portfolio's use in the portfolio's ``n``
    latest distinct hours.  Every meter gets a row (0 without readings there);
    give ``all_meters`` if ``readings`` holds only the latest hours."""
    window = last_periods(readings, n)
    totals = window.groupBy(*K).agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("total_y"))
    per_meter = (meters(readings) if all_meters is None else all_meters).join(totals, K, "left").select(
        *K, F.coalesce("total_y", F.lit(0.0)).alias("total_y"))
    port = per_meter.groupBy("portfolio").agg(F.sum("total_y").alias("_port"))
    out = per_meter.join(port, "portfolio")
    share = F.when(F.col("_port") == 0, F.lit(0.0)).otherwise(100 * F.col("total_y") / F.col("_port"))
    return out.select(*K, "total_y", share.alias("share_pct"))


def model_usage_counts(assignment: DataFrame) -> DataFrame:
    """Meters per (portfolio, model), most used first."""
    return (assignment.groupBy("portfolio", "model").agg(F.count("*").alias("n_meters"))
            .orderBy("portfolio", F.col("n_meters").desc(), "model"))


def model_usage_share(assignment: DataFrame) -> DataFrame:
    """Summed share of meters per (portfolio, model), largest first."""
    return (assignment.groupBy("portfolio", "model").agg(F.sum("share_pct").alias("share_pct"))
            .orderBy("portfolio", F.col("share_pct").desc(), "model"))


def exact_quartiles(values: DataFrame, group: str = "portfolio", value: str = "v") -> DataFrame:
    """Quartiles per group by linear interpolation between order statistics
    (position p * (n - 1)), without gathering a group into one task: values
    are ranked with ``distributed_rank`` and only the rows at the needed
    positions are kept."""
    from loadcast.operators.ranking import distributed_rank
    ranked = distributed_rank(values, group, [F.col(value).asc()], rank_col="_r")
    counts = values.groupBy(group).agg(F.count("*").alias("_n"))
    probs = [0.25, 0.5, 0.75]
    pos = counts.select(group, "_n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("_p"))
    pos = pos.withColumn("_h", F.col("_p") * (F.col("_n") - 1))
    pos = pos.select(group, "_p", "_h", F.floor("_h").cast("int").alias("_lo"),
                     F.ceil("_h").cast("int").alias("_hi"))
    lo = ranked.select(group, (F.col("_r") - 1).alias("_lo"), F.col(value).alias("_vlo"))
    hi = ranked.select(group, (F.col("_r") - 1).alias("_hi"), F.col(value).alias("_vhi"))
    q = pos.join(lo, [group, "_lo"]).join(hi, [group, "_hi"])
    interp = F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    wide = q.groupBy(group).agg(*[F.max(F.when(F.col("_p") == p, interp)).alias(n)
                                  for p, n in zip(probs, ["q1", "median", "q3"])])
    return wide


def size_distribution(df: DataFrame, value) -> DataFrame:
    """Box-plot statistics of ``value`` per portfolio.

    Quartiles interpolate linearly between order statistics; whiskers are
    the most extreme values within 1.5 IQR of the quartiles; n_outliers
    counts values outside those fences.
    """
    v = df.select("portfolio", value.alias("v")).where(F.col("v").isNotNull())
    q = exact_quartiles(v)
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = v.join(q, "portfolio")
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    stats = joined.groupBy("portfolio").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"))
    return q.join(stats, "portfolio").select("portfolio", "q1", "median", "q3", "whisker_low",
                                             "whisker_high", "n_outliers")


def cluster_members(labels: DataFrame) -> DataFrame:
    """Per (portfolio, cluster): the sorted distinct member meter ids."""
    return (labels.groupBy("portfolio", "cluster")
            .agg(F.array_sort(F.collect_set("meter_id")).alias("members"))
            .select("portfolio", "cluster", F.size("members").alias("n_members"), "members"))


def cluster_mean_load(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean non-null load of each cluster's members per hour."""
    joined = readings.join(labels.select(*K, "cluster"), K)
    return joined.groupBy("portfolio", "cluster", "ts").agg(
        F.avg("y").alias("mean_y"), F.count("y").alias("n_meters"))
