"""Multi-file streams, small meters, spiky series and pruned scoring reads."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.jobs import scoring
from loadcast.jobs.ingest import parse_error_logs
from loadcast.jobs.portfolio import portfolio_total
from loadcast.jobs.streaming import stream_portfolio_load
from loadcast.models.recursive import without_lone_spikes, holt_winters_forecast, sarima_fit_forecast, two_stage_forecast


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_folder_of_part_files(spark, data_root, tmp_path, parts):
    deliveries = spark.read.parquet(f"{data_root}/sf0.001/meter_readings.parquet").where("ts < '2024-07-15'")
    deliveries.repartition(parts).write.parquet(f"{tmp_path}/meter_readings.parquet")
    row = lambda r: (r[0], r[1], round(r[2], 6))
    got = {row(r) for r in stream_portfolio_load(spark, str(tmp_path)).collect()}
    assert got and got == {row(r) for r in portfolio_total(spark, str(tmp_path)).collect()}


def test_stream_reads_a_single_file(spark, data_root):
    assert stream_portfolio_load(spark, f"{data_root}/sf0.001").count() == portfolio_total(
        spark, f"{data_root}/sf0.001").count() > 0


def test_log_lines_with_too_few_fields_are_junk(spark, tmp_path):
    made = ["IT\tm1\t2.5", "IT\tm1\t3.5\t", "ES\tm2\tnan", "stopped", "", "IT\tm3", "IT\tm4\t1\tx", "IT\tm5\t1\t\t"]
    rows = [(i, "logger_mean.txt", line) for i, line in enumerate(made)]
    spark.createDataFrame(rows, "log_line_id long, log_name string, line string").write.parquet(
        f"{tmp_path}/model_error_log.parquet")
    got = parse_error_logs(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {("mean", "IT", "m1", 3.5), ("mean", "ES", "m2", None)}


@pytest.mark.parametrize("forecast", [lambda y, n: sarima_fit_forecast(y, n)[0], two_stage_forecast,
                                      holt_winters_forecast])
def test_spiky_series_forecast_a_month_better_than_the_mean(forecast):
    """A made-up meter with a daily shape, noise, and rare spikes of ten times its load."""
    rng = np.random.default_rng(11)
    hours = np.arange(24 * 120)
    clean = 5 + 2 * np.sin(2 * np.pi * hours / 24)
    y = clean + rng.normal(0, 0.3, len(hours))
    y[rng.choice(len(hours) - 800, 12)] *= 10
    train, test = y[:-744], clean[-744:]
    assert np.abs(forecast(without_lone_spikes(train), 744) - test).mean() < np.abs(train.mean() - test).mean()


def test_scoring_reads_only_the_submitted_hours(spark, sf_small, capsys):
    scoring.meter_error(spark, sf_small).explain("formatted")
    assert "GreaterThanOrEqual(ts," in capsys.readouterr().out
    first = spark.read.parquet(f"{sf_small}/forecast_submissions.parquet").agg(F.min("ts")).first()[0]
    assert scoring.align_actuals(spark, sf_small).agg(F.min("ts")).first()[0] >= first
