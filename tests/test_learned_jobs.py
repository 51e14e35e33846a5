"""Learned models from readings to scores and deliveries, and the ARIMA fit inside the history."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadcast.jobs import forecasting, scoring
from loadcast.models import recursive as rc
from loadcast.operators.panel import K

FORECASTS = {
    "seasonal": lambda y: rc.sarima_fit_forecast(y, 744)[0],
    "two_stage": lambda y: rc.two_stage_forecast(y, 744),
    "holt_winters": lambda y: rc.holt_winters_forecast(y, 744),
}


@pytest.mark.parametrize("name", FORECASTS)
def test_rare_peaks_that_come_back_are_forecast(name):
    load = np.where(np.arange(24 * 120) % 96 == 18, 10.0, 0.0)
    assert (rc.without_lone_spikes(load) == load).all()
    assert FORECASTS[name](load).max() > 5


def test_a_lone_spike_is_replaced():
    usual = 2 + np.sin(np.arange(24 * 60) * np.pi / 12)
    spiked = usual.copy()
    spiked[700] = 40
    assert rc.without_lone_spikes(spiked) == pytest.approx(usual, abs=1e-9)


def test_fits_run_over_gaps_and_use_earlier_hours_only():
    rng = np.random.default_rng(0)
    load = 5 + 2 * np.sin(np.arange(1500) * np.pi / 12) + rng.normal(0, 0.1, 1500)
    load[600:936] = np.nan
    fits = rc.one_step_fits(load)
    assert np.isnan(fits).sum() < 100 and np.isfinite(fits[100:]).all()
    assert np.nanmean(np.abs(load - fits)[1000:]) < 0.2


def test_seasonal_residuals_beat_yesterday_and_keep_short_meters(spark, sf_small):
    rows = forecasting.seasonal_arima_residuals(spark, sf_small).toPandas()
    before = rows[[*K, "ts", "y"]].assign(ts=rows["ts"] + pd.Timedelta(hours=24))
    both = rows.merge(before, on=[*K, "ts"], suffixes=("", "_before")).dropna(subset=["residual", "y_before"])
    assert both["residual"].abs().sum() < (both["y"] - both["y_before"]).abs().sum()
    assert len(rows) == forecasting.clean_readings(spark, sf_small).count()
    short = spark.createDataFrame([("IT", "m", datetime(2024, 1, 1), 1.0)], "portfolio string, meter_id string, "
                                  "ts timestamp_ntz, y double")
    assert {r.status for r in rc.seasonal_arima_fits(short).collect()} == {None, "failed"}


def test_learned_backtest_keeps_the_profile_rows(spark, sf_small):
    got = scoring.backtest_learned_models(spark, sf_small, max_iter=3)
    columns = ["portfolio", "abs_error", "portfolio_error", "score"]
    profile = got.where("model = 'hourlymean7'").select(*columns).orderBy("portfolio").toPandas()
    expected = scoring.backtest_models(spark, sf_small).where("model = 'hourlymean7'").select(*columns)
    pd.testing.assert_frame_equal(profile, expected.orderBy("portfolio").toPandas())
    cells = {r.model: r.n for r in got.groupBy("model").agg(F.sum("n_cells").alias("n")).collect()}
    assert cells["gradboost"] == cells["hourlymean7_gb"] >= cells["hourlymean7"] > 0


def test_a_complete_team_is_scored_and_a_broken_one_is_not(spark, tmp_path):
    hours = [datetime(2024, 7, 31, hour) for hour in range(20, 24)]
    meters = [("IT", "a"), ("ES", "b")]
    readings = [(i, p, m, t, 2.0, t + timedelta(hours=1)) for i, ((p, m), t) in
                enumerate((pm, t) for pm in meters for t in hours)]
    spark.createDataFrame(readings, "reading_id long, portfolio string, meter_id string, ts timestamp_ntz, y double, "
                          "received_at timestamp_ntz").write.parquet(f"{tmp_path}/meter_readings.parquet")
    cells = [("whole", p, m, t, 2.0 + (1 if p == "IT" else -0.5)) for p, m in meters for t in hours]
    cells += [("broken", *c[1:]) for c in cells[1:]]
    spark.createDataFrame(cells, "team string, portfolio string, meter_id string, ts timestamp_ntz, yhat double"
                          ).write.parquet(f"{tmp_path}/forecast_submissions.parquet")
    got = {r.team: r for r in scoring.score_submissions(spark, str(tmp_path)).collect()}
    # IT is off by 1 in 4 hours, ES by 0.5: 1 * 4 + 5 * 2 + 10 * 4 + 50 * 2.
    assert (got["whole"].status, got["whole"].abs_it, got["whole"].port_es, got["whole"].score) == ("ok", 4.0, 2.0, 154)
    assert (got["broken"].status, got["broken"].n_missing, got["broken"].score) == ("invalid", 1, None)
