"""Ranking meters by share: Pareto table, top-n and cumulative shares.

A per-portfolio window would sort all of a portfolio's meters in one task.
Instead rows are range-partitioned on the full sort key (portfolio, share,
meter id), which also splits a run of equal shares across partitions by
meter id, and sorted within each partition.  One small pass counts rows and
sums shares per (partition, portfolio); the prefix of those totals gives
each partition its starting rank and running share, a table bounded by the
number of partitions.  A second pass numbers the rows locally and adds the
offsets.  The partitioned rows are checkpointed between the passes, so both
see the same partitions.

Every ordering has a full tie-break (share descending, meter id ascending),
so equal shares never share a rank or a running total.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from loadcast.session import ensure_checkpoint_dir


def _sorted_partitions(df: DataFrame, group: str, order: Sequence, n_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    keyed = df.repartitionByRange(n, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    return keyed.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)


def distributed_rank(df: DataFrame, group: str, order: Sequence, value: str | None = None,
                     rank_col: str = "rank", running_col: str | None = None,
                     n_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` within ``group`` by ``order`` (Column sort
    expressions forming a total order) and, with ``value``, the running sum
    of ``value`` in that order."""
    parts = _sorted_partitions(df, group, order, n_partitions)
    stats = parts.groupBy("_pid", group).agg(
        F.count("*").alias("_n"), F.sum(F.col(value) if value else F.lit(0.0)).alias("_s"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_pid", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank0"),
                           F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_sum0")).collect()
    table = {(r["_pid"], r[group]): (int(r["_rank0"]), float(r["_sum0"])) for r in offsets}
    out_fields = parts.schema.fields + [T.StructField(rank_col, T.IntegerType())]
    if value and running_col:
        out_fields.append(T.StructField(running_col, T.DoubleType()))
    schema = T.StructType(out_fields)

    def number(batches):
        # Batches of one partition arrive in order; carry counters across them.
        seen = {}
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.copy()
            ranks = pd.Series(0, index=pdf.index, dtype="int64")
            runs = pd.Series(0.0, index=pdf.index)
            for g, idx in pdf.groupby(group, sort=False).groups.items():
                pid = int(pdf.loc[idx[0], "_pid"])
                r0, s0 = seen.get((pid, g), table.get((pid, g), (0, 0.0)))
                block = pdf.loc[idx]
                ranks.loc[idx] = r0 + pd.RangeIndex(1, len(block) + 1)
                if value:
                    runs.loc[idx] = s0 + block[value].astype(float).cumsum().to_numpy()
                seen[(pid, g)] = (r0 + len(block), float(runs.loc[idx].iloc[-1]) if value else 0.0)
            pdf[rank_col] = ranks.astype("int32")
            if value and running_col:
                pdf[running_col] = runs
            yield pdf

    return parts.mapInPandas(number, schema).drop("_pid")


def _share_order(share: str, name: str):
    return [F.col(share).desc(), F.col(name).asc()]


def rank_meters(shares: DataFrame, share: str = "share_pct", name: str = "meter_id",
                cumulative: str = "cumulative_pct") -> DataFrame:
    """Number meters 1..n by share within each portfolio, with the running
    cumulative share."""
    return distributed_rank(shares, "portfolio", _share_order(share, name), value=share, running_col=cumulative)


def top_meters(shares: DataFrame, n: int = 20, share: str = "share_pct", name: str = "meter_id") -> DataFrame:
    """The ``n`` largest meters per portfolio (planned as a group limit that
    keeps only n rows per portfolio from each partition before the shuffle)."""
    w = Window.partitionBy("portfolio").orderBy(*_share_order(share, name))
    ranked = shares.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def cumulative_share(shares: DataFrame, share: str = "contribution", name: str = "customer") -> DataFrame:
    """Running total of shares in descending share order per portfolio."""
    out = distributed_rank(shares, "portfolio", _share_order(share, name), value=share,
                           rank_col="_rank", running_col="cumulative")
    return out.drop("_rank")
