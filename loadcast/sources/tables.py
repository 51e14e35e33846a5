"""Access to the raw input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "meter_readings", "meter_rollout", "forecast_submissions", "model_assignment",
    "model_error_log", "weather_hourly", "holidays", "oil_quotes", "index_quotes",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
