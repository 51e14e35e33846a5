"""Raw meter deliveries to one clean row per meter and hour.

Deliveries arrive late, twice, or corrected under a new ``reading_id``.  The
current value of a (portfolio, meter_id, ts) is the version with the latest
``received_at``, ties going to the larger ``reading_id``; a later null does
supersede an earlier value.  Resolution is a single aggregation on the key, in
tasks of bounded size however large the table is.  A flood of copies of one
delivery only passes through its task, which keeps one row per key.

After resolution the key is unique and ``ts`` is hourly, so a meter's series
is bounded by its time span, not by the data volume: per-meter windows and
grouped functions downstream see at most one row per hour.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import nan_to_null, strip_ws
from loadcast.sources.store import in_parts_by_meter, month_partition, save_table

KEY = ["portfolio", "meter_id", "ts"]
READING_COLUMNS = ["portfolio", "meter_id", "ts", "y"]


def normalise_deliveries(raw: DataFrame) -> DataFrame:
    """Trim meter ids and turn NaN into null, keeping all delivery columns."""
    return raw.select(
        "reading_id", "portfolio", strip_ws(F.col("meter_id")).alias("meter_id"), "ts",
        nan_to_null(F.col("y")).alias("y"), "received_at")


def _valid(df: DataFrame):
    return (F.col("portfolio").isNotNull() & F.col("ts").isNotNull()
            & F.col("meter_id").isNotNull() & (F.col("meter_id") != ""))


def delivered_keys(raw: DataFrame) -> DataFrame:
    """Keys of all deliveries that can be keyed, repeats included: enough to find meters and hours without resolving values."""
    df = normalise_deliveries(raw)
    return df.where(_valid(df)).select(*KEY)


def quarantine_deliveries(raw: DataFrame) -> DataFrame:
    """Rows that cannot be keyed: null portfolio or ts, or an empty meter id."""
    df = normalise_deliveries(raw)
    return df.where(~F.coalesce(_valid(df), F.lit(False)))


def version_key(received_at: str = "received_at", reading_id: str = "reading_id"):
    """One orderable number per delivery: received_at in microseconds, then
    reading_id, as ``micros * 10^20 + reading_id`` in a 38-digit decimal.

    A single fixed-width key keeps the resolution in a hash aggregation (a
    struct-valued ordering would force a sort-based one).
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {received_at})")
    scale = F.lit(Decimal(10) ** 20).cast("decimal(38,0)")
    return (micros.cast("decimal(38,0)") * scale
            + F.col(reading_id).cast("decimal(38,0)")).cast("decimal(38,0)")


def resolve_versions(deliveries: DataFrame, with_counts: bool = True) -> DataFrame:
    """Latest version per key from already-normalised deliveries.

    Returns portfolio, meter_id, ts, y, received_at, reading_id and, with
    ``with_counts``, n_versions (distinct reading ids of the key) and
    n_delivered (rows delivered for the key, copies included).  A later null
    value supersedes an earlier one.
    """
    keyed = deliveries.withColumn("_v", version_key())
    aggs = [F.max_by("y", "_v").alias("y"), F.max_by("received_at", "_v").alias("received_at"),
            F.max_by("reading_id", "_v").alias("reading_id")]
    if with_counts:
        aggs += [F.count_distinct("reading_id").cast("int").alias("n_versions"),
                 F.count("*").alias("n_delivered")]
    return keyed.groupBy(*KEY).agg(*aggs)


def resolve_readings(raw: DataFrame, with_counts: bool = False) -> DataFrame:
    """Clean readings: one row per (portfolio, meter_id, ts) present in ``raw``.

    Columns portfolio, meter_id, ts, y (plus received_at and n_versions with
    ``with_counts``).  Negative, zero and spike values are kept as delivered.
    """
    df = normalise_deliveries(raw)
    resolved = resolve_versions(in_parts_by_meter(df.where(_valid(df)), raw.count()), with_counts=with_counts)
    if with_counts:
        return resolved.select(*KEY, "y", "received_at", "n_versions")
    return resolved.select(*KEY, "y")


def ingest_readings(raw: DataFrame, out_dir: str) -> dict:
    """Resolve ``raw`` and persist the clean table, quarantine and counts.

    The clean table is written partitioned by portfolio and month.  Returns a
    dict of DataFrames read back from ``out_dir``: ``readings``,
    ``quarantine`` and ``report`` (one row of repeat and supersede counts).
    """
    df = normalise_deliveries(raw)
    clean = resolve_versions(in_parts_by_meter(df.where(_valid(df)), raw.count()), with_counts=True).drop("reading_id")
    table = save_table(clean, f"{out_dir}/readings", partition_by=["portfolio"],
                       extra_partitions={"month": month_partition("ts")}, rebalance=True)
    quarantine = save_table(quarantine_deliveries(raw), f"{out_dir}/quarantine")
    counts = table.agg(
        F.count("*").alias("clean_rows"),
        F.coalesce(F.sum(F.col("n_delivered") - F.col("n_versions")), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.col("n_versions") - 1), F.lit(0)).alias("superseded_versions"))
    counts = counts.withColumn("quarantined_rows", quarantine.select(F.count("*")).scalar())
    report = save_table(counts, f"{out_dir}/report")
    readings = table.select(*KEY, "y", "received_at", "n_versions")
    return {"readings": readings, "quarantine": quarantine, "report": report}
