"""Structured Streaming: keep hourly portfolio totals current while meter
deliveries stream in.

Deliveries are read as a file stream; every micro-batch is merged into a
``ReadingsStore`` through ``foreachBatch``, which upserts the affected
readings and totals partitions.  The stream's checkpoint records source
progress, and the store's batch log makes a replayed micro-batch (after a
restart between merge and commit) a no-op, so a restart resumes without
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.streaming.readings_store import ReadingsStore


def run_portfolio_load_stream(spark: SparkSession, source: str, schema, root: str,
                              max_files_per_trigger: int = 64, query_name: str | None = None) -> ReadingsStore:
    """Stream all deliveries in ``source``, one file or a folder of part
    files, into the store at ``root`` and stop when all available input is
    processed.  Every micro-batch rewrites the months it touches, so it takes
    many files at once."""
    store = ReadingsStore(spark, root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"stream-{batch_id}")

    # A stream takes a plain path only for a folder; a pattern also matches a single file.
    pattern = f"{source[:-1]}[{source[-1]}]"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)
    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return store
