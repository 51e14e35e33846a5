"""Small worked cases built in the tests, with expected values derived by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadcast.functions.parsing import local_quote_day, parse_wall_clock
from loadcast.functions.timegrid import hour_sequence, ts_lit
from loadcast.models import profiles as pm
from loadcast.operators import aggregates as agg
from loadcast.operators import cleaning as cl
from loadcast.operators import evaluation as ev
from loadcast.operators import ranking as rk
from loadcast.sources.readings import resolve_readings

T0 = dt.datetime(2024, 1, 1)
READING_SCHEMA = "portfolio string, meter_id string, ts timestamp_ntz, y double"


def series(spark, values, meter="m1", portfolio="IT", start=T0):
    rows = [(portfolio, meter, start + dt.timedelta(hours=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READING_SCHEMA)


def col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_interpolation_by_position(spark):
    out = cl.interpolate_linear(series(spark, [None, 1, None, None, 4, None]))
    assert col(out, "y_filled") == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_moving_window_outlier_and_cleaning(spark):
    df = series(spark, [1] * 9 + [11, 1])
    stats = cl.rolling_stats(df)
    means, stds = col(stats, "mean"), col(stats, "std")
    assert means[:9] == [None] * 9
    assert means[9:] == pytest.approx([2.0, 2.0])
    assert stds[9:] == pytest.approx([3.16227766, 3.16227766])
    assert col(cl.flag_outliers(df), "is_outlier") == [False] * 9 + [True, False]
    assert col(cl.clean_series(df), "y") == [1.0] * 11


def test_flat_window_is_never_an_outlier(spark):
    assert not any(col(cl.flag_outliers(series(spark, [5] * 15)), "is_outlier"))


def test_coverage_of_a_late_start(spark):
    rep = agg.coverage_report(series(spark, [None, 1, 2])).first()
    assert rep["first_ts"] == T0 + dt.timedelta(hours=1)
    assert rep["has_missing"] is True and rep["has_gap_after_start"] is False
    assert (rep["n_hours"], rep["n_missing"]) == (3, 1)


def test_profile_models_and_unseen_slot(spark):
    monday = dt.datetime(2024, 1, 1)
    rows = [("IT", "m", monday, 2.0), ("IT", "m", monday + dt.timedelta(days=7), 4.0),
            ("IT", "m", monday + dt.timedelta(days=14), None), ("IT", "m", monday + dt.timedelta(hours=1), 10.0),
            ("IT", "m", monday + dt.timedelta(days=1), 12.0)]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    lv = {m: {(r["slot"]): r["level"] for r in pm.fit_levels(df, m).collect()} for m in pm.PROFILE_MODELS}
    assert lv["mean"][0] == pytest.approx(7.0)
    assert lv["hourlymean"][0] == pytest.approx(6.0)
    assert lv["hourlymean7"][0] == pytest.approx(3.0)
    zero = pm.fit_levels_zero_filled(df, "hourlymean7", "2024-01-01 00:00:00", "2024-01-21 23:00:00")
    assert {r["slot"]: r["level"] for r in zero.collect()}[0] == pytest.approx(2.0)
    fc = pm.forecast_profile(df.select("portfolio", "meter_id").distinct(), pm.fit_levels(df, "hourlymean7"),
                             "hourlymean7", "2024-01-22 00:00:00", "2024-01-24 00:00:00")
    wednesday = fc.where(F.col("ts") == dt.datetime(2024, 1, 24)).first()
    assert wednesday["yhat"] is None
    assert fc.where(F.col("ts") == dt.datetime(2024, 1, 22)).first()["yhat"] == pytest.approx(3.0)


def _pairs(spark):
    t1, t2 = dt.datetime(2024, 6, 1, 0), dt.datetime(2024, 6, 1, 1)
    rows = [("t", "ES", "a", t1, 12.0, 10.0), ("t", "ES", "a", t2, 9.0, 10.0),
            ("t", "ES", "b", t1, 3.0, 5.0), ("t", "ES", "b", t2, 4.0, None)]
    return spark.createDataFrame(rows, "team string, portfolio string, meter_id string, ts timestamp_ntz, "
                                       "yhat double, y double")


def test_errors_and_score_with_both_nettings(spark):
    pairs = _pairs(spark)
    assert ev.absolute_error(pairs).first()["abs_error"] == pytest.approx(5.0)
    paired = ev.portfolio_error(pairs, "paired")
    independent = ev.portfolio_error(pairs, "independent")
    assert paired.first()["portfolio_error"] == pytest.approx(1.0)
    assert independent.first()["portfolio_error"] == pytest.approx(3.0)
    w = ev.weights_table(spark)
    for port, expected in ((paired, 75), (independent, 175)):
        errors = ev.absolute_error(pairs).join(port, ["team", "portfolio"])
        assert ev.weighted_score(errors, w).first()["score"] == expected


def test_both_errors_equal_the_separate_aggregates(spark):
    pairs = _pairs(spark).unionByName(spark.createDataFrame(
        [("t", "IT", "c", dt.datetime(2024, 6, 1, 0), None, 2.0), ("u", "IT", "c", dt.datetime(2024, 6, 1, 0), 1.0, 2.0)],
        "team string, portfolio string, meter_id string, ts timestamp_ntz, yhat double, y double"))
    for netting in ("paired", "independent"):
        want = {(r["team"], r["portfolio"]): (r["abs_error"], r["n_pairs"], r["portfolio_error"])
                for r in ev.absolute_error(pairs).join(ev.portfolio_error(pairs, netting), ["team", "portfolio"]).collect()}
        got = {(r["team"], r["portfolio"]): (r["abs_error"], r["n_pairs"], r["portfolio_error"])
               for r in ev.both_errors(pairs, netting).collect()}
        assert got.keys() == want.keys()
        for key, (a, n, p) in want.items():
            assert got[key][0] == pytest.approx(a) and got[key][1] == n and got[key][2] == pytest.approx(p)
    missing = {r["portfolio"]: r["n_missing"] for r in ev.both_errors(pairs, group=()).collect()}
    assert missing == {"ES": 1, "IT": 1}


def test_score_rounds_half_to_even(spark):
    errors = spark.createDataFrame([("t", "IT", 2.5, 0.0)],
                                   "team string, portfolio string, abs_error double, portfolio_error double")
    assert ev.weighted_score(errors, ev.weights_table(spark)).first()["score"] == 2


def test_spring_hour_is_skipped(spark):
    hours = spark.range(1).select(F.explode(hour_sequence(ts_lit("2024-03-31 00:00:00"),
                                                          ts_lit("2024-03-31 04:00:00"))).alias("ts"))
    assert [r["ts"].hour for r in hours.collect()] == [0, 1, 3, 4]


def test_utc_quote_maps_to_local_day(spark):
    df = spark.createDataFrame([("2022-01-02T23:00:00.000Z",), ("Price",), ("2024-02-30",)], "s string")
    out = df.select(local_quote_day(F.col("s"), F.lit("Europe/Rome")).alias("d"),
                    parse_wall_clock(F.col("s")).alias("t")).collect()
    assert out[0]["d"] == dt.date(2022, 1, 3) and out[0]["t"] == dt.datetime(2022, 1, 2, 23)
    assert out[1]["d"] is None and out[2]["t"] is None


def test_shares_and_pareto_ties(spark):
    shares = spark.createDataFrame([("IT", "a", 50.0), ("IT", "c", 25.0), ("IT", "b", 25.0)],
                                   "portfolio string, meter_id string, share_pct double")
    ranked = rk.rank_meters(shares).orderBy("rank").collect()
    assert [r["meter_id"] for r in ranked] == ["a", "b", "c"]
    assert [r["cumulative_pct"] for r in ranked] == [50.0, 75.0, 100.0]


def test_contribution_shares_sum_to_100(spark):
    df = series(spark, [2, 2], "a").unionByName(series(spark, [1, 1], "b")).unionByName(series(spark, [1, 1], "c"))
    shares = {r["meter_id"]: r["share_pct"] for r in agg.contribution_share(df, 168).collect()}
    assert shares == pytest.approx({"a": 50.0, "b": 25.0, "c": 25.0})


def test_box_plot_quartiles(spark):
    df = spark.createDataFrame([("IT", float(v)) for v in (1, 2, 4, 8)], "portfolio string, v double")
    row = agg.size_distribution(df, F.col("v")).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 3.0, 5.0)


def test_violation_kinds(spark):
    t1, t2, t3 = (dt.datetime(2024, 8, 1, h) for h in (0, 1, 2))
    readings = spark.createDataFrame([("IT", "a", t1, 1.0), ("IT", "b", t1, 1.0)], READING_SCHEMA)
    template = ev.template_cells(readings, t1, t2)
    cells = spark.createDataFrame(
        [("t", "IT", "a", t1, 1.0, 0, 1), ("t", "IT", "a", t2, None, 1, 0), ("t", "IT", "a", t3, 2.0, 0, 1),
         ("t", "IT", "b", t1, 3.0, 0, 1)],
        "team string, portfolio string, meter_id string, ts timestamp_ntz, yhat double, n_null_rows long, "
        "n_values int")
    kinds = sorted((r["kind"], r["meter_id"], r["ts"].hour) for r in ev.forecast_violations(cells, template).collect())
    assert kinds == [("extra", "a", 2), ("missing", "b", 1), ("null", "a", 1)]


def test_readings_resolution(spark):
    # Made-up deliveries: a copy, a correction, a later null and padded ids.
    r0 = dt.datetime(2024, 1, 2)
    rows = [(1, "IT", "m1", T0, 1.0, r0), (1, "IT", "m1", T0, 1.0, r0),
            (2, "IT", " m1\t", T0, 5.0, r0 + dt.timedelta(days=3)),
            (3, "IT", "m1", T0 + dt.timedelta(hours=1), 2.0, r0),
            (4, "IT", "m1", T0 + dt.timedelta(hours=1), float("nan"), r0 + dt.timedelta(days=1)),
            (5, None, "m1", T0, 9.0, r0), (6, "IT", "  ", T0, 9.0, r0)]
    raw = spark.createDataFrame(rows, "reading_id long, portfolio string, meter_id string, ts timestamp_ntz, "
                                      "y double, received_at timestamp_ntz")
    out = resolve_readings(raw, with_counts=True).orderBy("ts").collect()
    assert [(r["meter_id"], r["y"], r["n_versions"]) for r in out] == [("m1", 5.0, 2), ("m1", None, 2)]


def test_distributed_rank_matches_a_window_with_hot_ties(spark):
    from pyspark.sql import Window
    from loadcast.operators.ranking import distributed_rank
    rng = np.random.default_rng(5)
    # A third of the rows share one value, to split a hot tie across partitions.
    vals = [0.0 if i % 3 == 0 else float(rng.integers(0, 50)) for i in range(600)]
    rows = [("IT" if i % 4 else "ES", f"m{i:04d}", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "portfolio string, meter_id string, share double")
    order = [F.col("share").desc(), F.col("meter_id").asc()]
    got = distributed_rank(df, "portfolio", order, value="share", running_col="cum", n_partitions=7)
    w = Window.partitionBy("portfolio").orderBy(*order)
    want = df.select("*", F.row_number().over(w).alias("rank"),
                     F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    g = sorted((r["meter_id"], r["rank"], r["cum"]) for r in got.collect())
    e = sorted((r["meter_id"], r["rank"], r["cum"]) for r in want.collect())
    assert [x[:2] for x in g] == [x[:2] for x in e]
    assert np.allclose([x[2] for x in g], [x[2] for x in e])


def test_semicolon_weather_export(spark, tmp_path):
    from loadcast.sources.weather import read_weather_csv, resolve_weather
    path = tmp_path / "w.csv"
    path.write_text("date;spv;temp\n2024-01-01 00:00:00;0;5.5\n2024-01-01 01:00:00;0.25;\n")
    out = resolve_weather(read_weather_csv(spark, str(path), "IT")).orderBy("ts").collect()
    assert [(r["spv"], r["temp"]) for r in out] == [(0.0, 5.5), (0.25, None)]
