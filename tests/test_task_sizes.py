"""Tables of any size are worked on in tasks of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from loadcast.jobs.cleaning import interpolate_linear
from loadcast.sources import store


@pytest.mark.parametrize("rows_per_task", [400_000, 20])
def test_large_tables_are_resolved_in_many_small_tasks(spark, data_root, monkeypatch, rows_per_task):
    monkeypatch.setattr(store, "ROWS_PER_TASK", rows_per_task)
    raw = spark.read.parquet(f"{data_root}/sf0.001/meter_readings.parquet")
    parts = store.in_parts_by_meter(raw, raw.count()).rdd.getNumPartitions()
    assert parts == (raw.rdd.getNumPartitions() if rows_per_task > raw.count() else max(
        raw.count() // rows_per_task + 1, spark.sparkContext.defaultParallelism))
    got = interpolate_linear(spark, f"{data_root}/sf0.001")
    latest = Window.partitionBy("portfolio", F.trim("meter_id"), "ts").orderBy(F.desc("received_at"), F.desc("reading_id"))
    kept = raw.where("trim(meter_id) != ''").withColumn("n", F.row_number().over(latest)).where("n = 1")
    count = lambda df: df.agg(F.count("*"), F.round(F.sum(F.nanvl("y", F.lit(0.0))), 6)).first()
    assert count(got) == count(kept)
