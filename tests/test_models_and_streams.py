"""Model tests on planted series, and merge laws of the incremental store."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadcast.models.recursive import recursive_forecast
from loadcast.session import new_run_dir
from loadcast.sources.readings import resolve_readings
from loadcast.streaming.readings_store import ReadingsStore

T0 = dt.datetime(2024, 1, 1)


def planted(spark, n_days=42, meters=("a", "b")):
    """Daily-shaped load with noise from a fixed generator; meter b stops early."""
    rng = np.random.default_rng(7)
    rows = []
    for k, m in enumerate(meters):
        for h in range(24 * n_days):
            ts = T0 + dt.timedelta(hours=h)
            y = 5 + k + 2 * np.sin(2 * np.pi * h / 24) + rng.normal(0, 0.2)
            rows.append(("IT", m, ts, float(y)))
    return spark.createDataFrame(rows, "portfolio string, meter_id string, ts timestamp_ntz, y double")


@pytest.mark.parametrize("method,params", [("sarima", {}), ("two_stage", {}), ("holt_winters", {"period": 24})])
def test_recursive_models_beat_the_mean(spark, method, params):
    df = planted(spark)
    cut = T0 + dt.timedelta(days=35) - dt.timedelta(hours=1)
    train = df.where(F.col("ts") <= cut)
    out = recursive_forecast(train, T0 + dt.timedelta(days=42) - dt.timedelta(hours=1), method, **params)
    fc = out.where(F.col("status").isNull()).join(df, ["portfolio", "meter_id", "ts"])
    mae = fc.select(F.avg(F.abs(F.col("yhat") - F.col("y")))).first()[0]
    means = train.groupBy("meter_id").agg(F.avg("y").alias("m"))
    base = df.where(F.col("ts") > cut).join(means, "meter_id").select(F.avg(F.abs(F.col("m") - F.col("y")))).first()[0]
    assert fc.count() == 2 * 7 * 24
    assert mae < 0.5 * base


def test_short_series_fail_as_status_rows(spark):
    df = planted(spark, n_days=2, meters=("short",))
    out = recursive_forecast(df, T0 + dt.timedelta(days=3), "holt_winters", period=336).collect()
    assert len(out) == 1 and out[0]["status"] == "failed" and "shorter" in out[0]["message"]


def _deliveries(spark):
    # Made-up deliveries with copies, corrections and late rows.
    rng = np.random.default_rng(3)
    rows, rid = [], 0
    for h in range(60):
        for m in ("a", "b", " c"):
            ts = T0 + dt.timedelta(hours=h)
            for v in range(1 + int(rng.integers(0, 3))):
                rid += 1
                rec = ts + dt.timedelta(hours=int(rng.integers(1, 200)))
                y = None if rng.random() < 0.05 else float(rng.normal(3, 1))
                rows.append((rid, "IT", m, ts, y, rec))
                if rng.random() < 0.1:
                    rows.append((rid, "IT", m, ts, y, rec))
    return spark.createDataFrame(rows, "reading_id long, portfolio string, meter_id string, ts timestamp_ntz, "
                                       "y double, received_at timestamp_ntz")


def test_store_equals_full_resolution_for_any_batching(spark):
    raw = _deliveries(spark)
    expected = sorted(tuple(r) for r in resolve_readings(raw, with_counts=True)
                      .select("portfolio", "meter_id", "ts", "y", "received_at").collect())
    store = ReadingsStore(spark, new_run_dir(spark, "test_store"))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=11)
    for i in (2, 0, 1):
        assert store.merge(parts[i], f"b{i}")
    assert not store.merge(parts[0], "b0")
    got = sorted(tuple(r) for r in store.readings().collect())
    assert got == expected
    totals = {(r["ts"]): (r["total"], r["n_meters"]) for r in store.totals().collect()}
    full = resolve_readings(raw).groupBy("ts").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("t"),
                                                  F.count("y").alias("n")).collect()
    for r in full:
        assert totals[r["ts"]][0] == pytest.approx(r["t"]) and totals[r["ts"]][1] == r["n"]


def test_arrival_windows_hold_every_delivery_once_and_filter_at_the_scan(spark):
    """Deliveries without an arrival time are part of the first window."""
    from loadcast.jobs.streaming import arrival_batches
    path = f"{new_run_dir(spark, 'arrivals_test')}/deliveries"
    made = _deliveries(spark)
    made.unionByName(made.limit(3).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))).write.parquet(path)
    stored = spark.read.parquet(path)
    for n in (1, 4):
        batches = [batch for _, batch in arrival_batches(stored, n)]
        assert sorted(map(str, (r for b in batches for r in b.collect()))) == sorted(map(str, stored.collect()))
    for batch in batches:
        plan = batch._jdf.queryExecution().executedPlan().toString()
        assert "Than" in plan.split("PushedFilters: ")[1].split("ReadSchema")[0]


def test_a_merged_batch_leaves_no_staged_copy(spark):
    store = ReadingsStore(spark, new_run_dir(spark, "staging_test"))
    assert store.merge(_deliveries(spark), "b0")
    assert not store._exists(f"{store.staging_path}/batch=b0") and store.readings().count() > 0


def test_recent_readings_skip_older_deliveries_at_the_scan(spark, data_root):
    from loadcast.jobs.common import clean_readings, recent_readings
    for readings in (recent_readings(spark, f"{data_root}/sf0.001", 168),
                     clean_readings(spark, f"{data_root}/sf0.001", between=("2024-06-01 00:00:00", "2024-07-31 23:00:00"))):
        plan = readings._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(ts" in plan.split("PushedFilters: ")[1].split("ReadSchema")[0]


def test_selection_with_one_model_equals_the_backtest(spark, data_root):
    from loadcast.jobs.common import clean_readings
    from loadcast.plans.backtest import backtest_profiles, select_and_score_profiles
    readings = clean_readings(spark, f"{data_root}/sf0.01")
    chosen = {r["portfolio"]: r for r in select_and_score_profiles(readings, models=("hourlymean7",)).collect()}
    plain = {r["portfolio"]: r for r in backtest_profiles(readings, models=("hourlymean7",)).collect()}
    assert set(chosen) == set(plain)
    for p in plain:
        assert chosen[p]["abs_error"] == pytest.approx(plain[p]["abs_error"])
        assert chosen[p]["portfolio_error"] == pytest.approx(plain[p]["portfolio_error"])
        assert chosen[p]["score"] == plain[p]["score"]


def test_score_log_round_trip(spark):
    from loadcast.plans.backtest import write_score_log
    from loadcast.sources.error_logs import read_score_logs
    errors = spark.createDataFrame(
        [("mean", "IT", "customerIT_1", 3.25), ("mean", "ES", "customerES_7", None),
         ("hourlymean", "IT", "customerIT_1", 1.5e-7), ("hourlymean", "IT", "customerIT_2", 12345.678)],
        "model string, portfolio string, meter_id string, error double")
    path = f"{new_run_dir(spark, 'score_log_test')}/score_log"
    write_score_log(errors, path)
    back = read_score_logs(spark, path).select("model", "portfolio", "meter_id", "error")
    assert sorted(back.collect()) == sorted(errors.collect())


def test_flat_score_logs_keep_the_last_line(spark, tmp_path):
    from loadcast.sources.error_logs import read_score_logs
    # Made-up log lines: a repeated meter, a NaN error and two junk lines.
    (tmp_path / "logger_mean.txt").write_text(
        "IT\tm1\t1.0\t\nIT\tm2\tnan\t\nnot a log line\nIT\tm1\t2.5\t\nES\tm9\tabc\n")
    (tmp_path / "logger_hourlymean7.txt").write_text("ES\tm9\t0.5\n")
    got = {(r["model"], r["portfolio"], r["meter_id"]): r["error"]
           for r in read_score_logs(spark, str(tmp_path)).collect()}
    assert got == {("mean", "IT", "m1"): 2.5, ("mean", "IT", "m2"): None, ("hourlymean7", "ES", "m9"): 0.5}


def test_store_reads_only_touched_partitions(spark, capsys):
    import loadcast.streaming.readings_store as rs
    # Made-up deliveries over three months of two portfolios.
    rows = [(i, p, f"m{i % 3}", dt.datetime(2024, month, 1 + i % 20, i % 24), float(i), dt.datetime(2024, 8, 1))
            for i, (p, month) in enumerate([(p, m) for p in ("IT", "ES") for m in (3, 4, 5)] * 10)]
    raw = spark.createDataFrame(rows, "reading_id long, portfolio string, meter_id string, ts timestamp_ntz, "
                                      "y double, received_at timestamp_ntz")
    store = ReadingsStore(spark, new_run_dir(spark, "store_partitions_test"))
    store.merge(raw, "all")
    touched = spark.createDataFrame([("IT", "2024-04", 1), ("ES", "2024-05", 1)],
                                    "portfolio string, month string, n long")
    filtered = store._state_in(store.state_path, rs.STATE_SCHEMA, touched.collect())
    filtered.explain("formatted")
    scan = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert scan and "2024-04" in scan[0] and "2024-05" in scan[0]
    got = filtered.collect()
    assert {(r["portfolio"], r["month"]) for r in got} == {("IT", "2024-04"), ("ES", "2024-05")}
    assert len(got) == 20


def test_backtest_logs_every_meter_and_skipped_hours_do_not_win(spark, tmp_path):
    """Meter a is trained on midnight only, so the hourly mean cannot forecast its 01:00; meter b has no test hours."""
    from loadcast.plans.backtest import backtest_profiles, select_and_score_profiles

    made = [("IT", "a", "2024-01-01 00:00:00", 1.0), ("IT", "a", "2024-01-02 00:00:00", 1.0),
            ("IT", "a", "2024-01-02 01:00:00", 5.0), ("IT", "b", "2024-01-01 00:00:00", 2.0)]
    readings = spark.createDataFrame(made, "portfolio string, meter_id string, ts string, y double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz"))
    first, second = (("2024-01-0%d 00:00:00" % day, "2024-01-0%d 23:00:00" % day) for day in (1, 2))
    models = ("hourlymean", "mean")
    backtest_profiles(readings, models, first, second, str(tmp_path / "log")).collect()
    lines = {(r.model, *r.value.split("\t")) for r in spark.read.text(str(tmp_path / "log/score_log")).collect()}
    assert lines == {("mean", "IT", "a", "4.0"), ("hourlymean", "IT", "a", "0.0"),
                     ("mean", "IT", "b", "nan"), ("hourlymean", "IT", "b", "nan")}
    select_and_score_profiles(readings, second, ("2024-01-03 00:00:00", "2024-01-03 23:00:00"), models,
                              out_dir=str(tmp_path / "choice")).collect()
    chosen = spark.read.parquet(str(tmp_path / "choice/choice")).where("meter_id = 'a'").first()
    assert chosen.model == "mean"
