"""Holdout backtest of the profile models over every meter at once.

One aggregation of the training rows per (meter, weekday, hour) feeds all
three profile models: the hourly and overall means are re-aggregations of
those (sum, count) cells, so the readings are scanned and shuffled once.

Scores:

* abs_error per (model, portfolio): sum of |yhat - y| over test cells where
  both sides exist;
* portfolio_error: per test hour, the sum of all meters' forecasts against
  the sum of the actuals (the backtest's independent netting), as absolute
  values summed over the hours of the test range.  The forecast side of an
  hour only depends on its slot, so it is the per-portfolio sum of levels of
  that slot: no meters x hours table is needed for the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.timegrid import explode_hours, ts_lit
from loadcast.models.profiles import PROFILE_MODELS, forecast_profile, slot_of
from loadcast.operators.evaluation import weighted_score, weights_table
from loadcast.operators.panel import K, meters
from loadcast.sources.store import save_csv, save_table

TRAIN_RANGE = ("2022-01-01 00:00:00", "2024-05-31 23:00:00")
TEST_RANGE = ("2024-06-01 00:00:00", "2024-07-31 23:00:00")


def profile_cells(train: DataFrame) -> DataFrame:
    """(K, weekday, hour) -> sum and count of non-null y."""
    return (train.where(F.col("y").isNotNull())
            .groupBy(*K, F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour"))
            .agg(F.sum("y").alias("s"), F.count("y").alias("c")))


def levels_from_cells(cells: DataFrame, model: str) -> DataFrame:
    """Profile levels (K, slot, level) of ``model`` from weekly cells."""
    if model == "mean":
        slot = F.lit(0)
    elif model == "hourlymean":
        slot = F.col("hour")
    elif model == "hourlymean7":
        slot = F.col("weekday") * 24 + F.col("hour")
    else:
        raise ValueError(f"unknown profile model {model!r}")
    return (cells.groupBy(*K, slot.alias("slot"))
            .agg((F.sum("s") / F.sum("c")).alias("level")))


def all_levels(cells: DataFrame, models=PROFILE_MODELS) -> DataFrame:
    out = None
    for m in models:
        lv = levels_from_cells(cells, m).withColumn("model", F.lit(m))
        out = lv if out is None else out.unionByName(lv)
    return out


def _slot_by_model(ts):
    return (F.when(F.col("model") == "mean", slot_of("mean", ts))
            .when(F.col("model") == "hourlymean", slot_of("hourlymean", ts))
            .otherwise(slot_of("hourlymean7", ts)))


def holdout_meter_errors(levels: DataFrame, test: DataFrame) -> DataFrame:
    """(model, K, error, n_pairs): holdout error per model and meter."""
    maps = (levels.groupBy("model", *K)
            .agg(F.map_from_entries(F.collect_list(F.struct("slot", "level"))).alias("profile")))
    scored = test.where(F.col("y").isNotNull()).join(maps, K)
    yhat = F.try_element_at("profile", _slot_by_model(F.col("ts")))
    err = F.abs(yhat - F.col("y"))
    return scored.groupBy("model", *K).agg(F.sum(err).alias("error"), F.count(err).alias("n_pairs"))


def holdout_portfolio_errors(levels: DataFrame, test: DataFrame, readings: DataFrame,
                             test_start, test_end, models=PROFILE_MODELS) -> DataFrame:
    """(model, portfolio, portfolio_error) with independent netting per hour.

    Every requested model gets a row per portfolio, even without training
    rows (its forecasts are then all missing)."""
    slot_sums = levels.groupBy("model", "portfolio", "slot").agg(F.sum("level").alias("f"))
    portfolios = readings.select("portfolio").distinct()
    hours = explode_hours(portfolios, ts_lit(test_start), ts_lit(test_end))
    actual = test.groupBy("portfolio", "ts").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("a"))
    per_hour = hours.join(actual, ["portfolio", "ts"], "left")
    model_names = F.array(*[F.lit(m) for m in models])
    per_model_hour = per_hour.select("*", F.explode(model_names).alias("model"))
    with_f = (per_model_hour.withColumn("slot", _slot_by_model(F.col("ts")))
              .join(slot_sums, ["model", "portfolio", "slot"], "left"))
    diff = F.abs(F.coalesce("f", F.lit(0.0)) - F.coalesce("a", F.lit(0.0)))
    return with_f.groupBy("model", "portfolio").agg(F.sum(diff).alias("portfolio_error"))


def write_score_log(errors: DataFrame, path: str) -> None:
    """Headerless tab-separated lines ``portfolio, meter_id, error`` in one
    folder per model, the layout of the per-model error logs."""
    lines = errors.select("model", "portfolio", "meter_id",
                          F.coalesce(F.col("error").cast("string"), F.lit("nan")).alias("error"))
    save_csv(lines, path, header=False, sep="\t", partition_by=["model"])


def backtest_profiles(readings: DataFrame, models=PROFILE_MODELS, train_range=TRAIN_RANGE,
                      test_range=TEST_RANGE, out_dir: str | None = None,
                      weights: DataFrame | None = None) -> DataFrame:
    """Weighted holdout score per (model, portfolio) of the profile models.

    With ``out_dir``, the per-meter error log and the test-range forecasts of
    every model are written there (partitioned by model).  The log has a line
    for every meter; one without a comparable hour has the error ``nan``.
    """
    train_start, train_end = train_range
    test_start, test_end = test_range
    train = readings.where(F.col("ts").between(ts_lit(train_start), ts_lit(train_end)))
    test = readings.where(F.col("ts").between(ts_lit(test_start), ts_lit(test_end)))
    levels = all_levels(profile_cells(train), models)
    if out_dir:
        levels = save_table(levels, f"{out_dir}/levels", partition_by=["model"])
    meter_err = holdout_meter_errors(levels, test)
    if out_dir:
        meter_err = save_table(meter_err.select("model", *K, "error", "n_pairs"),
                               f"{out_dir}/meter_errors", partition_by=["model"])
        every = meters(readings).select(*K, F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
        write_score_log(every.join(meter_err, ["model", *K], "left"), f"{out_dir}/score_log")
        for m in models:
            lv = levels.where(F.col("model") == m).drop("model")
            fc = forecast_profile(meters(readings), lv, m, test_start, test_end)
            save_table(fc, f"{out_dir}/forecasts/model={m}")
    abs_err = meter_err.groupBy("model", "portfolio").agg(F.coalesce(F.sum("error"), F.lit(0.0)).alias("abs_error"))
    port_err = holdout_portfolio_errors(levels, test, readings, test_start, test_end, models)
    errors = port_err.join(abs_err, ["model", "portfolio"], "left").select(
        "model", "portfolio", F.coalesce("abs_error", F.lit(0.0)).alias("abs_error"), "portfolio_error")
    weights = weights if weights is not None else weights_table(readings.sparkSession)
    score = weighted_score(errors, weights, group=("model",)).select("model", "score")
    return errors.join(score, "model").select("model", "portfolio", "abs_error", "portfolio_error", "score")


def backtest_forecasts(forecasts: DataFrame, readings: DataFrame, models, test_range=TEST_RANGE,
                       out_dir: str | None = None, weights: DataFrame | None = None) -> DataFrame:
    """Weighted holdout score per (model, portfolio) of ready-made forecasts (model, K, ts, yhat).

    The rules are those of :func:`backtest_profiles`.  Every model gets a row per
    portfolio, with ``n_cells`` hours compared.  With ``out_dir``, an error log per
    model is written there, with a line for every meter.
    """
    start, end = ts_lit(test_range[0]), ts_lit(test_range[1])
    test = readings.where(F.col("ts").between(start, end))
    gap = F.abs(F.col("yhat") - F.col("y"))
    errors = forecasts.join(test, [*K, "ts"]).groupBy("model", *K).agg(
        F.sum(gap).alias("error"), F.count(gap).alias("n_pairs"))
    names = F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    errors = meters(readings).select(*K, names).join(errors, ["model", *K], "left")
    if out_dir:
        errors = save_table(errors, f"{out_dir}/meter_errors", partition_by=["model"])
        write_score_log(errors, f"{out_dir}/score_log")
    totals = errors.groupBy("model", "portfolio").agg(
        F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n_cells"), F.coalesce(F.sum("error"), F.lit(0.0)).alias("abs_error"))
    hours = explode_hours(readings.select("portfolio").distinct(), start, end).select("*", names)
    ahead = forecasts.groupBy("model", "portfolio", "ts").agg(F.sum("yhat").alias("f"))
    actual = test.groupBy("portfolio", "ts").agg(F.sum("y").alias("a"))
    net = F.abs(F.coalesce("f", F.lit(0.0)) - F.coalesce("a", F.lit(0.0)))
    netted = (hours.join(ahead, ["model", "portfolio", "ts"], "left").join(actual, ["portfolio", "ts"], "left")
              .groupBy("model", "portfolio").agg(F.sum(net).alias("portfolio_error")))
    out = totals.join(netted, ["model", "portfolio"])
    weights = weights if weights is not None else weights_table(readings.sparkSession)
    return out.join(weighted_score(out, weights, group=("model",)).select("model", "score"), "model").select(
        "model", "portfolio", "n_cells", "abs_error", "portfolio_error", "score")


def compare_profiles(readings: DataFrame, train_range=TRAIN_RANGE, test_range=TEST_RANGE) -> DataFrame:
    """Holdout error of each profile model per portfolio beside the test volume."""
    train = readings.where(F.col("ts").between(ts_lit(train_range[0]), ts_lit(train_range[1])))
    test = readings.where(F.col("ts").between(ts_lit(test_range[0]), ts_lit(test_range[1])))
    levels = all_levels(profile_cells(train))
    errs = holdout_meter_errors(levels, test)
    wide = (errs.groupBy("portfolio").pivot("model", list(PROFILE_MODELS))
            .agg(F.coalesce(F.sum("error"), F.lit(0.0))))
    volume = test.groupBy("portfolio").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("volume"))
    out = volume.join(wide, "portfolio", "left")
    return out.select("portfolio", *[F.coalesce(m, F.lit(0.0)).alias(m) for m in PROFILE_MODELS], "volume")


SELECTION_RANGE = ("2024-05-01 00:00:00", "2024-05-31 23:00:00")


def _chosen_portfolio_error(levels, test, readings, test_start, test_end, models) -> DataFrame:
    slot_sums = levels.groupBy("model", "portfolio", "slot").agg(F.sum("level").alias("f"))
    hours = explode_hours(readings.select("portfolio").distinct(), ts_lit(test_start), ts_lit(test_end))
    actual = test.groupBy("portfolio", "ts").agg(F.coalesce(F.sum("y"), F.lit(0.0)).alias("a"))
    per_model_hour = hours.select("*", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))
    fc = (per_model_hour.withColumn("slot", _slot_by_model(F.col("ts")))
          .join(slot_sums, ["model", "portfolio", "slot"], "left")
          .groupBy("portfolio", "ts").agg(F.coalesce(F.sum("f"), F.lit(0.0)).alias("f")))
    per_hour = hours.join(fc, ["portfolio", "ts"], "left").join(actual, ["portfolio", "ts"], "left")
    diff = F.abs(F.coalesce("f", F.lit(0.0)) - F.coalesce("a", F.lit(0.0)))
    return per_hour.groupBy("portfolio").agg(F.sum(diff).alias("portfolio_error"))


def select_and_score_profiles(readings: DataFrame, selection_range=SELECTION_RANGE, test_range=TEST_RANGE,
                              models=PROFILE_MODELS, weights: DataFrame | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Choose a profile model per meter on a selection range, then score the
    chosen models on a later test range.

    Choosing and scoring on the same holdout flatters the choice; here the
    models are fitted on the rows before the selection range and compared on
    it (most hours forecast, then lowest error, ties by model name; a meter
    without any comparable error takes the first model), then refitted on everything before the
    test range and scored there with the competition score.  Returns one
    row per portfolio: abs_error, portfolio_error (independent netting),
    score and the number of meters per chosen model.
    """
    sel_start, sel_end = selection_range
    test_start, test_end = test_range
    ts = F.col("ts")
    sel_levels = all_levels(profile_cells(readings.where(ts < ts_lit(sel_start))), models)
    sel_err = holdout_meter_errors(sel_levels, readings.where(ts.between(ts_lit(sel_start), ts_lit(sel_end))))
    best = (sel_err.where(F.col("error").isNotNull()).groupBy(*K)
            .agg(F.min_by("model", F.struct(-F.col("n_pairs"), "error", "model")).alias("model")))
    chosen = meters(readings).join(best, K, "left").select(*K, F.coalesce("model", F.lit(models[0])).alias("model"))
    if out_dir:
        chosen = save_table(chosen, f"{out_dir}/choice", partition_by=["portfolio"])
    levels = all_levels(profile_cells(readings.where(ts < ts_lit(test_start))), models)
    levels = levels.join(chosen, ["model", *K], "left_semi")
    if out_dir:
        levels = save_table(levels, f"{out_dir}/levels", partition_by=["model"])
    test = readings.where(ts.between(ts_lit(test_start), ts_lit(test_end)))
    errs = holdout_meter_errors(levels, test)
    abs_err = errs.groupBy("portfolio").agg(F.coalesce(F.sum("error"), F.lit(0.0)).alias("abs_error"))
    # Each meter contributes to exactly one model, so the forecast total of an
    # hour is the sum over models; net it against the actual total once.
    port = _chosen_portfolio_error(levels, test, readings, test_start, test_end, models)
    errors = port.join(abs_err, "portfolio", "left").select(
        "portfolio", F.coalesce("abs_error", F.lit(0.0)).alias("abs_error"), "portfolio_error")
    weights = weights if weights is not None else weights_table(readings.sparkSession)
    score = weighted_score(errors.withColumn("g", F.lit(1)), weights, group=("g",)).select("score")
    counts = chosen.groupBy("portfolio").pivot("model", list(models)).count()
    out = errors.join(counts, "portfolio", "left").withColumn("score", score.scalar())
    return out.select("portfolio", "abs_error", "portfolio_error", "score",
                      *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(f"n_{m}") for m in models])
