"""Hourly solar and temperature forecasts per portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import nan_to_null
from loadcast.sources.store import save_table

KEY = ["portfolio", "ts"]


def normalise_weather(raw: DataFrame) -> DataFrame:
    return (raw.select("portfolio", "ts", nan_to_null(F.col("spv")).alias("spv"),
                       nan_to_null(F.col("temp")).alias("temp"))
            .where(F.col("portfolio").isNotNull() & F.col("ts").isNotNull()))


def resolve_weather(raw: DataFrame, rule: str = "mean") -> DataFrame:
    """One row per (portfolio, ts).  Exact repeated rows count once.

    ``rule="mean"``: a key that still repeats takes, per column, the mean of
    its non-null values.  ``rule="max_temp"``: it keeps the row with the
    larger temperature, then the larger solar value.
    """
    rows = normalise_weather(raw).distinct()
    if rule == "mean":
        return rows.groupBy(*KEY).agg(F.avg("spv").alias("spv"), F.avg("temp").alias("temp"))
    if rule == "max_temp":
        order = F.struct(F.col("temp").isNotNull(), F.col("temp"), F.col("spv").isNotNull(), F.col("spv"))
        kept = rows.groupBy(*KEY).agg(F.max_by(F.struct("spv", "temp"), order).alias("w"))
        return kept.select(*KEY, "w.spv", "w.temp")
    raise ValueError(f"unknown weather rule {rule!r}")


def ingest_weather(raw: DataFrame, out_dir: str) -> DataFrame:
    """Persist the clean weather table and return it."""
    return save_table(resolve_weather(raw, "mean"), f"{out_dir}/weather", partition_by=["portfolio"])


def read_weather_csv(spark, path: str, portfolio: str, sep: str = ";", time_col: str = "date") -> DataFrame:
    """A weather export (time, spv, temp; ``;``-separated) as raw weather rows
    of one portfolio, ready for ``resolve_weather``."""
    from loadcast.functions.parsing import parse_number, parse_wall_clock
    df = spark.read.option("header", True).option("sep", sep).csv(path)
    return df.select(F.lit(portfolio).alias("portfolio"),
                     F.coalesce(parse_wall_clock(F.col(time_col)),
                                F.col(time_col).try_cast("timestamp_ntz")).alias("ts"),
                     parse_number(F.col("spv")).alias("spv"), parse_number(F.col("temp")).alias("temp"))
