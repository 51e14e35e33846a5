"""The customers' declared hourly forecast (rollout), as a clean long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import nan_to_null, strip_ws
from loadcast.sources.store import in_parts_by_meter, save_table

KEY = ["portfolio", "meter_id", "ts"]


def normalise_rollout(raw: DataFrame) -> DataFrame:
    return raw.select("portfolio", strip_ws(F.col("meter_id")).alias("meter_id"), "ts",
                      nan_to_null(F.col("rollout")).alias("rollout"))


def resolve_rollout(raw: DataFrame, with_conflicts: bool = False) -> DataFrame:
    """One row per (portfolio, meter_id, ts); a repeated key keeps its largest
    non-null value.  With ``with_conflicts`` adds ``n_values``, the number of
    distinct non-null values the key was delivered with."""
    df = normalise_rollout(raw).where(F.col("portfolio").isNotNull() & F.col("ts").isNotNull()
                                      & (F.col("meter_id") != ""))
    aggs = [F.max("rollout").alias("rollout")]
    if with_conflicts:
        aggs.append(F.count_distinct("rollout").cast("int").alias("n_values"))
    return in_parts_by_meter(df, raw.count()).groupBy(*KEY).agg(*aggs)


def ingest_rollout(raw: DataFrame, out_dir: str) -> dict:
    """Persist the clean rollout (partitioned by portfolio) and a report of
    keys delivered with conflicting values."""
    resolved = resolve_rollout(raw, with_conflicts=True)
    table = save_table(resolved, f"{out_dir}/rollout", partition_by=["portfolio"])
    conflicts = save_table(table.where(F.col("n_values") > 1), f"{out_dir}/conflicts")
    return {"rollout": table.select(*KEY, "rollout"), "conflicts": conflicts}
