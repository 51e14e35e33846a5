"""Long-format forecasts uploaded by teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import nan_to_null, strip_ws

CELL = ["team", "portfolio", "meter_id", "ts"]


def normalise_submissions(raw: DataFrame) -> DataFrame:
    """Trimmed meter ids, NaN as null, exact repeated rows once."""
    return raw.select("team", "portfolio", strip_ws(F.col("meter_id")).alias("meter_id"), "ts",
                      nan_to_null(F.col("yhat")).alias("yhat")).distinct()


def resolve_submissions(raw: DataFrame) -> DataFrame:
    """One row per (team, portfolio, meter_id, ts); a cell uploaded with
    several values keeps the largest non-null one."""
    return (raw.select("team", "portfolio", strip_ws(F.col("meter_id")).alias("meter_id"), "ts",
                       nan_to_null(F.col("yhat")).alias("yhat"))
            .groupBy(*CELL).agg(F.max("yhat").alias("yhat")))


def submission_cells(raw: DataFrame) -> DataFrame:
    """Per cell: whether any row has a null yhat and how many distinct
    non-null values were uploaded (exact repeats count once)."""
    df = raw.select("team", "portfolio", strip_ws(F.col("meter_id")).alias("meter_id"), "ts",
                    nan_to_null(F.col("yhat")).alias("yhat"))
    return df.groupBy(*CELL).agg(
        F.max("yhat").alias("yhat"),
        F.count_if(F.col("yhat").isNull()).alias("n_null_rows"),
        F.count_distinct("yhat").cast("int").alias("n_values"))
