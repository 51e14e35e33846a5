"""Forecasting jobs: profile models, model choice by name or assignment,
the month-ahead run with per-meter status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.timegrid import explode_hours, ts_lit
from loadcast.jobs.common import clean_readings, raw, with_readings
from loadcast.models import profiles as pm
from loadcast.operators.panel import K, meters
from loadcast.plans.backtest import all_levels, profile_cells
from loadcast.session import new_run_dir
from loadcast.sources.assignment import assigned_models
from loadcast.sources.store import save_table

TRAIN_END = "2024-07-31 23:00:00"
HORIZON = ("2024-08-01 00:00:00", "2024-08-31 23:00:00")


def _profile_forecast(spark, data_dir, model, train_end, horizon_start, horizon_end,
                      missing="drop", train_start=None, job=None):
    readings = clean_readings(spark, data_dir, stage=True)
    if missing == "drop":
        levels = pm.fit_levels(pm.training_rows(readings, train_end, train_start), model)
    elif missing == "zero":
        start = train_start if train_start is not None else readings.select(F.min("ts")).scalar()
        levels = pm.fit_levels_zero_filled(readings, model, start, train_end)
    else:
        raise ValueError(f"unknown missing rule {missing!r}; use 'drop' or 'zero'")
    if job:
        out = new_run_dir(spark, job)
        saved = save_table(pm.levels_long(levels, model), f"{out}/profile", partition_by=["portfolio"])
        levels = _levels_from_long(saved, model)
    return pm.forecast_profile(meters(readings), levels, model, horizon_start, horizon_end)


def _levels_from_long(saved: DataFrame, model: str) -> DataFrame:
    if model == "mean":
        slot = F.lit(0)
    elif model == "hourlymean":
        slot = F.col("hour")
    else:
        slot = F.col("weekday") * 24 + F.col("hour")
    return saved.select(*K, slot.alias("slot"), "level")


def forecast_mean(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                  horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Every meter's horizon forecast as the mean of its history; writes the
    fitted level per meter."""
    return _profile_forecast(spark, data_dir, "mean", train_end, horizon_start, horizon_end,
                             job="forecast_mean")


def forecast_hourly_mean(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                         horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Forecast by the meter's mean per hour of day; writes the 24-slot profile."""
    return _profile_forecast(spark, data_dir, "hourlymean", train_end, horizon_start, horizon_end,
                             job="forecast_hourly_mean")


def forecast_weekly_profile(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                            horizon_start=HORIZON[0], horizon_end=HORIZON[1], missing="drop",
                            train_start=None) -> DataFrame:
    """Forecast by the meter's mean per weekday and hour over all history;
    writes the 168-slot profile."""
    return _profile_forecast(spark, data_dir, "hourlymean7", train_end, horizon_start, horizon_end,
                             missing=missing, train_start=train_start, job="forecast_weekly_profile")


def _profile_body(slot_expr: str, horizon=HORIZON, train_end=TRAIN_END, level_from="readings",
                  level_name="yhat") -> str:
    """SQL (over CTE ``readings``) of a profile forecast for every meter and horizon hour."""
    train_filter = f"AND ts <= TIMESTAMP '{train_end}'" if train_end else ""
    return f"""
SELECT m.portfolio, m.meter_id, g.ts, l.level AS {level_name}
FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series(TIMESTAMP '{horizon[0]}', TIMESTAMP '{horizon[1]}',
                                                          INTERVAL 1 HOUR)) AS ts)
            WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g
LEFT JOIN (SELECT portfolio, meter_id, {slot_expr} AS slot, avg(y) AS level
           FROM {level_from} WHERE y IS NOT NULL {train_filter}
           GROUP BY ALL) l
  ON l.portfolio = m.portfolio AND l.meter_id = m.meter_id AND l.slot = {slot_expr.replace('ts', 'g.ts')}
"""


MEAN_SLOT_SQL = "0"
HOURLY_SLOT_SQL = "hour(ts)"
WEEKLY_SLOT_SQL = "(isodow(ts) - 1) * 24 + hour(ts)"


FORECAST_MEAN_SQL = with_readings(_profile_body(MEAN_SLOT_SQL))
FORECAST_HOURLY_MEAN_SQL = with_readings(_profile_body(HOURLY_SLOT_SQL))
FORECAST_WEEKLY_PROFILE_SQL = with_readings(_profile_body(WEEKLY_SLOT_SQL))


def apply_profile(spark: SparkSession, data_dir: str, range_start=HORIZON[0],
                  range_end=HORIZON[1]) -> DataFrame:
    """Each horizon hour's weekday-and-hour profile level for every meter,
    the profile fitted on all readings."""
    readings = clean_readings(spark, data_dir, stage=True)
    levels = pm.fit_levels(readings, "hourlymean7")
    return (pm.forecast_profile(meters(readings), levels, "hourlymean7", range_start, range_end)
            .withColumnRenamed("yhat", "level"))


APPLY_PROFILE_SQL = with_readings(_profile_body(WEEKLY_SLOT_SQL, train_end=None, level_name="level"))


def fitted_residuals(spark: SparkSession, data_dir: str, model: str = "hourlymean7",
                     train_end=TRAIN_END) -> DataFrame:
    """In-sample fitted value and residual of a profile model per training row."""
    return pm.fitted_residuals(clean_readings(spark, data_dir), model, train_end)


FITTED_RESIDUALS_SQL = with_readings(f"""
SELECT portfolio, meter_id, ts, y, fitted, y - fitted AS residual FROM (
  SELECT portfolio, meter_id, ts, y,
         avg(y) OVER (PARTITION BY portfolio, meter_id, isodow(ts), hour(ts)) AS fitted
  FROM readings WHERE ts <= TIMESTAMP '{TRAIN_END}')
""")


def in_sample_error(spark: SparkSession, data_dir: str, train_end=TRAIN_END) -> DataFrame:
    """Sum of absolute in-sample residuals per meter and profile model;
    writes one score-log line per model and meter."""
    readings = clean_readings(spark, data_dir, stage=True)
    parts = []
    for model in pm.PROFILE_MODELS:
        res = pm.fitted_residuals(readings, model, train_end)
        parts.append(res.groupBy(*K).agg(
            F.sum(F.abs("residual")).alias("error"),
            F.count_if(F.col("residual").isNull()).alias("n_missing"))
            .withColumn("model", F.lit(model)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    saved = save_table(out.select("model", *K, "error", "n_missing"),
                       f"{new_run_dir(spark, 'in_sample_error')}/score_log", partition_by=["model"])
    return saved


IN_SAMPLE_ERROR_SQL = with_readings(f"""
SELECT model, portfolio, meter_id, sum(abs(y - fitted)) AS error,
       count(*) FILTER (WHERE y IS NULL OR fitted IS NULL) AS n_missing
FROM (
  SELECT 'mean' AS model, portfolio, meter_id, y, avg(y) OVER (PARTITION BY portfolio, meter_id) AS fitted FROM tr
  UNION ALL
  SELECT 'hourlymean', portfolio, meter_id, y, avg(y) OVER (PARTITION BY portfolio, meter_id, hour(ts)) FROM tr
  UNION ALL
  SELECT 'hourlymean7', portfolio, meter_id, y,
         avg(y) OVER (PARTITION BY portfolio, meter_id, isodow(ts), hour(ts)) FROM tr)
GROUP BY ALL
""", f"tr AS (SELECT * FROM readings WHERE ts <= TIMESTAMP '{TRAIN_END}')")


def _normalise_names(models) -> list:
    if isinstance(models, str):
        models = [models]
    names, seen = [], set()
    for m in models:
        name = str(m).strip().lower()
        if name not in pm.PROFILE_MODELS:
            raise ValueError(f"unknown forecasting model {m!r}; known: {', '.join(pm.PROFILE_MODELS)}")
        if name not in seen:
            seen.add(name)
            names.append(name)
    return names


def forecast_by_name(spark: SparkSession, data_dir: str, models=pm.PROFILE_MODELS,
                     train_end=TRAIN_END, horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Forecasts of the named models (case-insensitive, repeats once),
    tagged by model.  An unknown name raises before any work starts."""
    names = _normalise_names(models)
    readings = clean_readings(spark, data_dir, stage=True)
    levels = all_levels(profile_cells(pm.training_rows(readings, train_end)), names)
    out = None
    for m in names:
        fc = pm.forecast_profile(meters(readings), levels.where(F.col("model") == m).drop("model"),
                                 m, horizon_start, horizon_end).withColumn("model", F.lit(m))
        out = fc if out is None else out.unionByName(fc)
    return out.select("model", *K, "ts", "yhat")


BY_NAME_SQL = (
    "by_name AS (SELECT 'mean' AS model, * FROM (" + _profile_body(MEAN_SLOT_SQL) + ")\nUNION ALL\n"
    "SELECT 'hourlymean', * FROM (" + _profile_body(HOURLY_SLOT_SQL) + ")\nUNION ALL\n"
    "SELECT 'hourlymean7', * FROM (" + _profile_body(WEEKLY_SLOT_SQL) + "))")

FORECAST_BY_NAME_SQL = with_readings("SELECT model, portfolio, meter_id, ts, yhat FROM by_name", BY_NAME_SQL)


def forecast_by_assignment(spark: SparkSession, data_dir: str, fallback: str = "hourlymean7",
                           train_end=TRAIN_END, horizon_start=HORIZON[0],
                           horizon_end=HORIZON[1]) -> DataFrame:
    """Each meter's forecast from its assigned model, the fallback for
    meters whose model is missing or not a profile model.

    Only the chosen model's levels are joined to a meter, so the horizon is
    exploded once per meter, not once per candidate model.
    """
    fallback = _normalise_names([fallback])[0]
    readings = clean_readings(spark, data_dir, stage=True)
    chosen = meters(readings).join(assigned_models(raw(spark, data_dir, "model_assignment")), K, "left")
    chosen = chosen.select(*K, F.when(F.col("model").isin(*pm.PROFILE_MODELS), F.col("model"))
                           .otherwise(F.lit(fallback)).alias("model"))
    return profiles_of_choice(chosen, readings, train_end, horizon_start, horizon_end)


def profiles_of_choice(chosen: DataFrame, readings: DataFrame, train_end, horizon_start, horizon_end) -> DataFrame:
    """Each meter's forecast from the profile model that ``chosen`` (K, model) names; null for other models."""
    levels = all_levels(profile_cells(pm.training_rows(readings, train_end)))
    maps = (levels.groupBy("model", *K)
            .agg(F.map_from_entries(F.collect_list(F.struct("slot", "level"))).alias("profile")))
    fitted = chosen.join(maps, ["model", *K], "left")
    rows = explode_hours(fitted, ts_lit(horizon_start), ts_lit(horizon_end))
    slot = (F.when(F.col("model") == "mean", pm.slot_of("mean", F.col("ts")))
            .when(F.col("model") == "hourlymean", pm.slot_of("hourlymean", F.col("ts")))
            .otherwise(pm.slot_of("hourlymean7", F.col("ts"))))
    return rows.select(*K, "ts", "model", F.try_element_at("profile", slot).cast("double").alias("yhat"))


FORECAST_BY_ASSIGNMENT_SQL = with_readings(r"""
SELECT f.portfolio, f.meter_id, f.ts, c.model, f.yhat
FROM chosen c JOIN by_name f ON f.model = c.model AND f.portfolio = c.portfolio AND f.meter_id = c.meter_id
""", r"""
asg AS (
  SELECT portfolio, regexp_replace(customer, '^\s+|\s+$', '', 'g') AS meter_id,
         min(lower(regexp_replace(model_type, '^\s+|\s+$', '', 'g'))) AS model
  FROM model_assignment GROUP BY ALL)""", """
chosen AS (
  SELECT m.portfolio, m.meter_id,
         CASE WHEN a.model IN ('mean', 'hourlymean', 'hourlymean7') THEN a.model ELSE 'hourlymean7' END AS model
  FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m LEFT JOIN asg a USING (portfolio, meter_id))""",
    BY_NAME_SQL)


def forecast_month_with_status(spark: SparkSession, data_dir: str, horizon_start=HORIZON[0],
                               horizon_end=HORIZON[1]) -> DataFrame:
    """Fit the weekly profile on all history before the horizon, score it in
    sample, forecast the horizon and report a status per meter.

    Writes predictions, residuals and one evaluation row per meter, each
    partitioned by model and portfolio.  A meter without any value is
    reported as failed and does not stop the others.
    """
    model = "hourlymean7"
    readings = clean_readings(spark, data_dir, stage=True)
    history = readings.where(F.col("ts") < ts_lit(horizon_start))
    levels = pm.fit_levels(history, model)
    out = new_run_dir(spark, "forecast_month_with_status")
    residuals = (history.withColumn("slot", pm.slot_of(model, F.col("ts")))
                 .join(levels, [*K, "slot"], "left")
                 .select(*K, "ts", "y", F.col("level").alias("fitted"),
                         (F.col("y") - F.col("level")).alias("residual"))
                 .withColumn("model", F.lit(model)))
    residuals = save_table(residuals, f"{out}/residuals", partition_by=["model", "portfolio"])
    predictions = (pm.forecast_profile(meters(readings), levels, model, horizon_start, horizon_end)
                   .withColumn("model", F.lit(model)))
    predictions = save_table(predictions, f"{out}/predictions", partition_by=["model", "portfolio"])
    score = residuals.groupBy(*K).agg(
        F.sum(F.when(F.col("y").isNotNull(), F.abs("residual"))).alias("in_sample_error"),
        F.count("y").alias("n_values"))
    n_fc = predictions.groupBy(*K).agg(F.count("yhat").alias("n_forecast"))
    status = (meters(readings).join(score, K, "left").join(n_fc, K, "left")
              .select(*K, F.when(F.coalesce("n_values", F.lit(0)) > 0, "ok").otherwise("failed").alias("status"),
                      "in_sample_error", F.coalesce("n_forecast", F.lit(0)).cast("long").alias("n_forecast"))
              .withColumn("model", F.lit(model)))
    status = save_table(status, f"{out}/evaluation", partition_by=["model", "portfolio"])
    return status.select(
        *K, "status", F.when(F.col("status") == "ok", F.col("in_sample_error")).alias("in_sample_error"),
        F.when(F.col("status") == "ok", F.col("n_forecast")).otherwise(F.lit(0)).cast("long").alias("n_forecast"))


FORECAST_MONTH_WITH_STATUS_SQL = with_readings(f"""
SELECT m.portfolio, m.meter_id, CASE WHEN coalesce(s.n_values, 0) > 0 THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN coalesce(s.n_values, 0) > 0 THEN s.err END AS in_sample_error,
       CASE WHEN coalesce(s.n_values, 0) > 0 THEN coalesce(f.n, 0) ELSE 0 END AS n_forecast
FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
LEFT JOIN (SELECT portfolio, meter_id, sum(abs(y - fitted)) AS err, count(y) AS n_values FROM (
             SELECT portfolio, meter_id, y, avg(y) OVER (PARTITION BY portfolio, meter_id, isodow(ts), hour(ts)) AS fitted
             FROM readings WHERE ts < TIMESTAMP '{HORIZON[0]}') GROUP BY ALL) s USING (portfolio, meter_id)
LEFT JOIN (SELECT portfolio, meter_id, count(yhat) AS n FROM wk GROUP BY ALL) f USING (portfolio, meter_id)
""", "wk AS (" + _profile_body(WEEKLY_SLOT_SQL, train_end=None,
                               level_from=f"(SELECT * FROM readings WHERE ts < TIMESTAMP '{HORIZON[0]}')") + ")")


# --- least-squares forecasters ---------------------------------------------

def _weather_max(spark, data_dir):
    from loadcast.sources.weather import resolve_weather
    return resolve_weather(raw(spark, data_dir, "weather_hourly"), "max_temp")


def forecast_temperature_ols(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                             horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Each meter's own least-squares line on temperature; writes a and b."""
    from loadcast.models.linear import fit_temperature_line
    readings = clean_readings(spark, data_dir, stage=True)
    weather = _weather_max(spark, data_dir).select("portfolio", "ts", "temp")
    train = pm.training_rows(readings, train_end).join(weather, ["portfolio", "ts"])
    fit = save_table(fit_temperature_line(train).select(*K, "a", "b", "n"),
                     f"{new_run_dir(spark, 'forecast_temperature_ols')}/coefficients")
    rows = explode_hours(meters(readings).join(fit, K, "left"), ts_lit(horizon_start), ts_lit(horizon_end))
    rows = rows.join(weather, ["portfolio", "ts"], "left")
    return rows.select(*K, "ts", (F.col("a") + F.col("b") * F.col("temp")).alias("yhat"))


WEATHER_MAX_TEMP_SQL = """
wx AS (
  SELECT portfolio, ts, max(temp) AS temp, max(spv) AS spv FROM (
    SELECT portfolio, ts, CASE WHEN CAST(temp AS VARCHAR) ILIKE '%nan' THEN NULL ELSE temp END AS temp,
           CASE WHEN CAST(spv AS VARCHAR) ILIKE '%nan' THEN NULL ELSE spv END AS spv
    FROM weather_hourly) GROUP BY ALL)"""

HORIZON_GRID_SQL = f"""
hz AS (
  SELECT m.portfolio, m.meter_id, g.ts
  FROM (SELECT DISTINCT portfolio, meter_id FROM readings) m
  CROSS JOIN (SELECT ts FROM (SELECT unnest(generate_series(TIMESTAMP '{HORIZON[0]}', TIMESTAMP '{HORIZON[1]}',
                                                           INTERVAL 1 HOUR)) AS ts)
              WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) g)"""

FORECAST_TEMPERATURE_OLS_SQL = with_readings("""
SELECT hz.portfolio, hz.meter_id, hz.ts, f.a + f.b * wx.temp AS yhat
FROM hz LEFT JOIN fit f USING (portfolio, meter_id) LEFT JOIN wx USING (portfolio, ts)
""", WEATHER_MAX_TEMP_SQL, HORIZON_GRID_SQL, f"""
fit AS (
  SELECT portfolio, meter_id,
         coalesce(regr_intercept(y, temp), avg(y)) AS a,
         CASE WHEN regr_slope(y, temp) IS NULL THEN 0 ELSE regr_slope(y, temp) END AS b
  FROM readings JOIN wx USING (portfolio, ts)
  WHERE y IS NOT NULL AND temp IS NOT NULL AND ts <= TIMESTAMP '{TRAIN_END}'
  GROUP BY ALL)""")

LINEAR_FEATURES = ("intercept", "temp", "spv", "hour")
HYBRID_FEATURES = ("intercept", "spv", "temp", "day_nr_inc", "is_holiday", "is_weekend", "month",
                   "day_of_week", "hour", "rollout")


def forecast_linear(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                    horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Per-meter least squares on temperature, solar forecast and hour of
    day; writes the coefficient array per meter."""
    from loadcast.models.linear import fit_least_squares, predict_linear
    readings = clean_readings(spark, data_dir, stage=True)
    weather = _weather_max(spark, data_dir)
    train = (pm.training_rows(readings, train_end).join(weather, ["portfolio", "ts"], "left")
             .withColumn("hour", F.hour("ts")))
    coef = save_table(fit_least_squares(train, LINEAR_FEATURES),
                      f"{new_run_dir(spark, 'forecast_linear')}/coefficients")
    rows = explode_hours(meters(readings).join(coef, K, "left"), ts_lit(horizon_start), ts_lit(horizon_end))
    rows = rows.join(weather, ["portfolio", "ts"], "left").withColumn("hour", F.hour("ts"))
    return rows.select(*K, "ts", predict_linear(rows, LINEAR_FEATURES).alias("yhat"))


def _hybrid_features(df: DataFrame, spark, data_dir) -> DataFrame:
    from loadcast.functions.calendar import calendar_columns
    from loadcast.operators.features import flag_holidays
    from loadcast.sources.holidays import resolve_holidays
    from loadcast.sources.rollout import resolve_rollout
    out = df.join(_weather_max(spark, data_dir), ["portfolio", "ts"], "left")
    out = out.join(resolve_rollout(raw(spark, data_dir, "meter_rollout")), [*K, "ts"], "left")
    out = flag_holidays(out, resolve_holidays(raw(spark, data_dir, "holidays")), as_int=True)
    cal = calendar_columns(F.col("ts"), "2022-01-01", weekend_as_int=True)
    return out.select("*", *[cal[c].alias(c) for c in ("day_nr_inc", "is_weekend", "month", "day_of_week", "hour")])


def forecast_hybrid_linear(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                           horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Weekly profile plus a per-meter least-squares model of its residual
    on nine features; yhat = profile + fitted residual."""
    from loadcast.models.linear import fit_least_squares, predict_linear
    readings = clean_readings(spark, data_dir, stage=True)
    train = pm.training_rows(readings, train_end)
    levels = pm.fit_levels(train, "hourlymean7")
    fitted = pm.predict_at(train, levels, "hourlymean7").withColumn("r", F.col("y") - F.col("yhat"))
    coef = fit_least_squares(_hybrid_features(fitted, spark, data_dir), HYBRID_FEATURES, target="r")
    coef = save_table(coef, f"{new_run_dir(spark, 'forecast_hybrid_linear')}/coefficients")
    base = pm.forecast_profile(meters(readings), levels, "hourlymean7", horizon_start, horizon_end)
    rows = _hybrid_features(base, spark, data_dir).join(coef, K, "left")
    return rows.select(*K, "ts", (F.col("yhat") + predict_linear(rows, HYBRID_FEATURES)).alias("yhat"))


def forecast_per_meter(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                       horizon_start=HORIZON[0], horizon_end=HORIZON[1], estimator_factory=None) -> DataFrame:
    """A fresh estimator per meter (default: least squares on temperature);
    writes a status row per meter, failures included."""
    from loadcast.models.linear import TemperatureLeastSquares
    from loadcast.models.per_meter import forecast_per_meter as per_meter
    readings = clean_readings(spark, data_dir, stage=True)
    weather = _weather_max(spark, data_dir).select("portfolio", "ts", "temp")
    history = pm.training_rows(readings, train_end).join(weather, ["portfolio", "ts"], "left")
    horizon = explode_hours(meters(readings), ts_lit(horizon_start), ts_lit(horizon_end)).join(
        weather, ["portfolio", "ts"], "left")
    out = per_meter(history, horizon, ["temp"], estimator_factory or TemperatureLeastSquares)
    saved = save_table(out, f"{new_run_dir(spark, 'forecast_per_meter')}/results")
    return saved.where(F.col("status").isNull()).select(*K, "ts", "yhat")


FORECAST_PER_METER_SQL = FORECAST_TEMPERATURE_OLS_SQL


# --- learned models ----------------------------------------------------------

def model_inputs(spark, data_dir, readings, train_end, horizon_start, horizon_end):
    """Feature rows of the learned models, from the stored tables."""
    from loadcast.models.trees import model_rows
    from loadcast.sources.holidays import resolve_holidays
    from loadcast.sources.market import resolve_index, resolve_oil
    from loadcast.sources.rollout import resolve_rollout
    from loadcast.sources.weather import resolve_weather
    return model_rows(readings,
                      resolve_weather(raw(spark, data_dir, "weather_hourly"), "mean"),
                      resolve_rollout(raw(spark, data_dir, "meter_rollout")),
                      resolve_holidays(raw(spark, data_dir, "holidays")),
                      resolve_oil(raw(spark, data_dir, "oil_quotes")),
                      resolve_index(raw(spark, data_dir, "index_quotes")),
                      train_end, horizon_start, horizon_end)


def _full_horizon(readings, forecast, horizon_start, horizon_end):
    """Every meter's horizon hours with its forecast (null where none)."""
    grid = explode_hours(meters(readings), ts_lit(horizon_start), ts_lit(horizon_end))
    return grid.join(forecast, [*K, "ts"], "left").select(*K, "ts", "yhat")


def forecast_gradient_boosting(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                               horizon_start=HORIZON[0], horizon_end=HORIZON[1], max_iter: int = 100,
                               max_depth: int = 5) -> DataFrame:
    """Boosted trees on 35 calendar, weather, market and rollout features,
    one model per portfolio over all its meters."""
    from loadcast.models.trees import forecast_trees
    readings = clean_readings(spark, data_dir, stage=True)
    rows = model_inputs(spark, data_dir, readings, train_end, horizon_start, horizon_end)
    fc = forecast_trees(rows, "gbt", maxIter=max_iter, maxDepth=max_depth)
    fc = save_table(fc, f"{new_run_dir(spark, 'forecast_gradient_boosting')}/forecast")
    return _full_horizon(readings, fc, horizon_start, horizon_end)


def forecast_random_forest(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                           horizon_start=HORIZON[0], horizon_end=HORIZON[1], num_trees: int = 100,
                           max_depth: int = 10) -> DataFrame:
    """Random forest of 100 trees (seed 42) on the same 35 features."""
    from loadcast.models.trees import forecast_trees
    readings = clean_readings(spark, data_dir, stage=True)
    rows = model_inputs(spark, data_dir, readings, train_end, horizon_start, horizon_end)
    fc = forecast_trees(rows, "rf", numTrees=num_trees, maxDepth=max_depth)
    fc = save_table(fc, f"{new_run_dir(spark, 'forecast_random_forest')}/forecast")
    return _full_horizon(readings, fc, horizon_start, horizon_end)


def forecast_hybrid_boosted(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                            horizon_start=HORIZON[0], horizon_end=HORIZON[1], max_iter: int = 100,
                            max_depth: int = 5) -> DataFrame:
    """Weekly profile plus a boosted-tree model of its residual on 14 features."""
    from loadcast.models.trees import forecast_hybrid_trees
    readings = clean_readings(spark, data_dir, stage=True)
    rows = model_inputs(spark, data_dir, readings, train_end, horizon_start, horizon_end)
    fc = forecast_hybrid_trees(rows, maxIter=max_iter, maxDepth=max_depth)
    fc = save_table(fc, f"{new_run_dir(spark, 'forecast_hybrid_boosted')}/forecast")
    return _full_horizon(readings, fc, horizon_start, horizon_end)


def forecast_from_windows(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                          horizon_start=HORIZON[0], horizon_end=HORIZON[1], timesteps: int = 10) -> DataFrame:
    """Each horizon hour predicted from the scaled temperature and solar
    forecast of the ten preceding hours by a learned regressor."""
    from loadcast.models.sequence import forecast_from_windows as windows_model
    readings = clean_readings(spark, data_dir, stage=True)
    weather = _weather_max(spark, data_dir).select("portfolio", "ts", "temp", "spv")
    hist = readings.where(F.col("ts") <= ts_lit(train_end)).select(*K, "ts", "y", F.lit(True).alias("is_train"))
    fut = explode_hours(meters(readings), ts_lit(horizon_start), ts_lit(horizon_end)).select(
        *K, "ts", F.lit(None).cast("double").alias("y"), F.lit(False).alias("is_train"))
    rows = hist.unionByName(fut).join(weather, ["portfolio", "ts"], "left")
    fc = save_table(windows_model(rows, timesteps=timesteps),
                    f"{new_run_dir(spark, 'forecast_from_windows')}/forecast")
    return _full_horizon(readings, fc, horizon_start, horizon_end)


# --- recursive per-meter models ---------------------------------------------

def _recursive(spark, data_dir, method, job, train_end, horizon_start, horizon_end, **params):
    from loadcast.models.recursive import recursive_forecast
    readings = clean_readings(spark, data_dir, stage=True)
    history = readings.where(F.col("ts") <= ts_lit(train_end))
    out = recursive_forecast(history, horizon_end, method, **params)
    saved = save_table(out, f"{new_run_dir(spark, job)}/results")
    return _full_horizon(readings, saved.where("status is null").select(*K, "ts", "yhat"), horizon_start, horizon_end)


def forecast_seasonal_arima(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                            horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Seasonal ARIMA (2,1,2)(1,1,1,24) per meter by Hannan-Rissanen
    regression; writes forecasts and a status row per meter."""
    return _recursive(spark, data_dir, "sarima", "forecast_seasonal_arima", train_end, horizon_start,
                      horizon_end, order=(2, 1, 2), seasonal=(1, 1, 1, 24))


def forecast_two_stage_arima(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                             horizon_start=HORIZON[0], horizon_end=HORIZON[1]) -> DataFrame:
    """Daily seasonal ARIMA plus a period-168 model of its residuals, summed."""
    return _recursive(spark, data_dir, "two_stage", "forecast_two_stage_arima", train_end, horizon_start,
                      horizon_end, weekly=168)


def forecast_holt_winters(spark: SparkSession, data_dir: str, train_end=TRAIN_END,
                          horizon_start=HORIZON[0], horizon_end=HORIZON[1], period: int = 336) -> DataFrame:
    """Additive-trend, additive-season exponential smoothing per meter."""
    return _recursive(spark, data_dir, "holt_winters", "forecast_holt_winters", train_end, horizon_start,
                      horizon_end, period=period)


def seasonal_arima_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each meter's seasonal ARIMA fit expected of every reading from the hours before it, and how far it was off.

    Writes the sum of absolute residuals and a status per meter.  A meter too
    short for the model keeps its rows, with null fitted values.
    """
    from loadcast.models.recursive import seasonal_arima_fits
    out = new_run_dir(spark, "seasonal_arima_residuals")
    fits = save_table(seasonal_arima_fits(clean_readings(spark, data_dir)), f"{out}/fits")
    rows = fits.where(F.col("status").isNull()).select(
        *K, "ts", "y", "fitted", (F.col("y") - F.col("fitted")).alias("residual"))
    errors = rows.groupBy(*K).agg(F.sum(F.abs("residual")).alias("error"), F.count("residual").alias("n_residuals"))
    status = fits.where(F.col("status").isNotNull()).select(*K, "status", "message")
    save_table(status.join(errors, K), f"{out}/status")
    return rows
