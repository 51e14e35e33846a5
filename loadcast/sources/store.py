"""Persisting results: write a table, then continue from what was written.

Reading the written files back cuts the lineage (a lost executor never forces
a recompute of the upstream shuffle) and makes the returned DataFrame exactly
the persisted table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

ROWS_PER_TASK = 400_000


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               extra_partitions: dict | None = None, rebalance: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return it read back.

    ``extra_partitions`` maps a new partition column name to an expression;
    such columns lay out the files (for pruning) but are not returned.

    With ``rebalance`` the rows are first regrouped by the partition columns
    (Spark's rebalance hint), so each task writes into one or a few folders
    instead of every task writing a small file into every folder; adaptive
    execution splits a hot folder over several tasks and merges small ones.
    Use it for large, long-lived tables with many partition values.
    """
    columns = df.columns
    out = df
    for name, expr in (extra_partitions or {}).items():
        out = out.withColumn(name, expr)
    parts = list(partition_by) + list((extra_partitions or {}).keys())
    if rebalance and parts:
        out = out.hint("rebalance", *parts)
    writer = out.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return out.sparkSession.read.schema(out.schema).parquet(path).select(*columns)


def in_parts_by_meter(rows: DataFrame, n_rows: int) -> DataFrame:
    """Bring each meter's rows into one task, for about ``ROWS_PER_TASK`` of the ``n_rows`` rows at a time.

    Readings pack so well that one split of a file can hold tens of millions of rows,
    too many for the hash map or the sorts of one task.  What follows by meter, or by
    meter and hour, needs no further shuffle.  Small tables stay as they are.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    parts = max(n_rows // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, "portfolio", "meter_id")


def save_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
             partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV folders (one folder per partition value)."""
    writer = df.write.mode("errorifexists").option("header", header).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def month_partition(ts_col: str = "ts"):
    """Partition value ``yyyy-MM`` of a timestamp column."""
    return F.date_format(F.col(ts_col), "yyyy-MM")
