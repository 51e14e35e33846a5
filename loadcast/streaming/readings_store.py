"""A clean readings table maintained by merging delivery batches.

State is a Parquet table partitioned by (portfolio, month) holding the
current version of every (portfolio, meter_id, ts) with its received_at and
reading_id.  A batch is merged partition by partition: only the partitions
its keys fall in are read, merged with the batch (latest received_at wins,
ties to the larger reading_id) and overwritten.  Portfolio totals per hour
are recomputed for the same partitions and overwritten likewise.

Merging is idempotent and order-independent: applying a batch twice, or the
batches in any grouping and order, gives the same state.  Each batch is
first staged completely under its own folder; a rerun after a crash applies
the staged result instead of recomputing, and a log of applied batches makes
a replay a no-op.  A merge removes the folder that it staged once the batch is
logged; one left by an earlier run stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from loadcast.sources.readings import normalise_deliveries, resolve_versions
from loadcast.sources.store import in_parts_by_meter

STATE_SCHEMA = T.StructType([
    T.StructField("portfolio", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("month", T.StringType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("portfolio", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("n_meters", T.LongType()),
    T.StructField("month", T.StringType()),
])
LOG_SCHEMA = "batch_id string, n_rows long"
PARTS = ["portfolio", "month"]


def _month(col="ts"):
    return F.date_format(F.col(col), "yyyy-MM")


class ReadingsStore:
    """Clean readings plus hourly portfolio totals under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_path = f"{self.root}/readings"
        self.totals_path = f"{self.root}/totals"
        self.log_path = f"{self.root}/batches"
        self.staging_path = f"{self.root}/staging"

    # -- file-system helpers ---------------------------------------------
    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _remove(self, path: str) -> None:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def _read(self, path: str, schema) -> DataFrame:
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    # -- public reads ----------------------------------------------------
    def readings(self) -> DataFrame:
        """Current readings: portfolio, meter_id, ts, y, received_at."""
        return self._read(self.state_path, STATE_SCHEMA).select("portfolio", "meter_id", "ts", "y", "received_at")

    def totals(self) -> DataFrame:
        """Hourly portfolio totals: portfolio, ts, total, n_meters."""
        return self._read(self.totals_path, TOTALS_SCHEMA).select("portfolio", "ts", "total", "n_meters")

    def applied_batches(self) -> DataFrame:
        return self._read(self.log_path, LOG_SCHEMA)

    def is_applied(self, batch_id: str) -> bool:
        if not self._exists(self.log_path):
            return False
        return self.applied_batches().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _state_in(self, path: str, schema, touched: list) -> DataFrame:
        """Rows of the table at ``path`` in the touched partitions.

        The touched (portfolio, month) pairs are few (portfolios times the
        months a batch spans), so they become a literal filter on the
        partition columns and the scan lists only those folders, instead of
        reading the whole history and semi-joining it.
        """
        table = self._read(path, schema)
        by_portfolio: dict = {}
        for r in touched:
            by_portfolio.setdefault(r["portfolio"], set()).add(r["month"])
        cond = F.lit(False)
        for portfolio, months in sorted(by_portfolio.items()):
            cond = cond | ((F.col("portfolio") == F.lit(portfolio)) & F.col("month").isin(sorted(months)))
        return table.where(cond)

    # -- merging ---------------------------------------------------------
    def merge(self, deliveries: DataFrame, batch_id: str) -> bool:
        """Merge raw delivery rows as batch ``batch_id``; False if already applied."""
        if self.is_applied(batch_id):
            return False
        stage = f"{self.staging_path}/batch={batch_id}"
        is_new = not self._exists(stage)
        if not self._exists(f"{stage}/state/_SUCCESS"):
            self._stage(deliveries, stage)
        staged = self.spark.read.schema(STATE_SCHEMA).parquet(f"{stage}/state")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTS).parquet(self.state_path))
        touched = self.spark.read.parquet(f"{stage}/partitions").collect()
        current = self._state_in(self.state_path, STATE_SCHEMA, touched)
        totals = current.groupBy("portfolio", "ts", "month").agg(
            F.coalesce(F.sum("y"), F.lit(0.0)).alias("total"), F.count("y").alias("n_meters"))
        totals.select(*[f.name for f in TOTALS_SCHEMA.fields]).write.mode("overwrite").parquet(f"{stage}/totals")
        (self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{stage}/totals")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTS).parquet(self.totals_path))
        (self.spark.createDataFrame([(batch_id, sum(r["n"] for r in touched))], LOG_SCHEMA)
         .write.mode("append").parquet(self.log_path))
        if is_new:
            self._remove(stage)
        return True

    def _stage(self, deliveries: DataFrame, stage: str) -> None:
        df = normalise_deliveries(deliveries)
        df = df.where(F.col("portfolio").isNotNull() & F.col("ts").isNotNull() & (F.col("meter_id") != ""))
        incoming = resolve_versions(in_parts_by_meter(df, deliveries.count()), with_counts=False).withColumn("month", _month())
        incoming.write.mode("overwrite").parquet(f"{stage}/incoming")
        incoming = self.spark.read.schema(STATE_SCHEMA).parquet(f"{stage}/incoming")
        touched = incoming.groupBy(*PARTS).agg(F.count("*").alias("n"))
        touched.write.mode("overwrite").parquet(f"{stage}/partitions")
        touched = self.spark.read.parquet(f"{stage}/partitions").collect()
        existing = self._state_in(self.state_path, STATE_SCHEMA, touched)
        merged = incoming
        if not existing.isEmpty():
            both = existing.unionByName(incoming)
            merged = resolve_versions(in_parts_by_meter(both, both.count()), with_counts=False).withColumn("month", _month())
        # Staged files grouped by partition, so applying them writes few files per folder.
        (merged.select(*[f.name for f in STATE_SCHEMA.fields]).hint("rebalance", *PARTS)
         .write.mode("overwrite").parquet(f"{stage}/state"))
