"""Incremental jobs: batch upserts of readings and live portfolio totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.timegrid import ts_lit
from loadcast.jobs.common import raw, with_readings
from loadcast.session import new_run_dir
from loadcast.streaming.portfolio_load import run_portfolio_load_stream
from loadcast.streaming.readings_store import ReadingsStore


def arrival_batches(deliveries: DataFrame, n_batches: int) -> list:
    """Split deliveries into ``n_batches`` consecutive arrival windows by
    received_at quantiles; returns (batch_id, DataFrame) pairs.

    The windows compare ``received_at`` itself, so that the scan can skip other
    windows' rows.  Rows without an arrival time come with the first one.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)").cast("double")
    cuts = deliveries.select(micros.alias("micros")).approxQuantile(
        "micros", [i / n_batches for i in range(1, n_batches)], 0.001) if n_batches > 1 else []
    bounds = [None, *[dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(c)) for c in cuts], None]
    out = []
    for i in range(n_batches):
        lo, hi = bounds[i], bounds[i + 1]
        arrived = F.col("received_at")
        cond = arrived.isNull() if lo is None else arrived > ts_lit(lo.isoformat(" "))
        if hi is not None:
            in_time = arrived <= ts_lit(hi.isoformat(" "))
            cond = cond | in_time if lo is None else cond & in_time
        elif lo is None:
            cond = F.lit(True)
        out.append((f"arrival-{i:04d}-of-{n_batches:04d}", deliveries.where(cond)))
    return out


def upsert_readings(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Merge the deliveries in arrival-ordered batches into a clean readings
    table, then replay the last batch to show that a rerun changes nothing."""
    deliveries = raw(spark, data_dir, "meter_readings")
    store = ReadingsStore(spark, new_run_dir(spark, "upsert_readings"))
    batches = arrival_batches(deliveries, n_batches)
    for batch_id, batch in batches:
        store.merge(batch, batch_id)
    store.merge(batches[-1][1], batches[-1][0])
    return store.readings()


UPSERT_READINGS_SQL = with_readings("SELECT portfolio, meter_id, ts, y, received_at FROM readings")


def stream_portfolio_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly portfolio totals kept current by a checkpointed stream of
    deliveries; the result equals totals over the fully resolved readings."""
    schema = raw(spark, data_dir, "meter_readings").schema
    store = run_portfolio_load_stream(spark, f"{data_dir.rstrip('/')}/meter_readings.parquet", schema,
                                      new_run_dir(spark, "stream_portfolio_load"))
    return store.totals()


STREAM_PORTFOLIO_LOAD_SQL = with_readings("""
SELECT portfolio, ts, coalesce(sum(y), 0) AS total, count(y) AS n_meters FROM readings GROUP BY portfolio, ts
""")
