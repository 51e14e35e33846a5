"""Scoring jobs: submissions against actuals, backtests, model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.timegrid import ts_lit
from loadcast.jobs.common import clean_readings, raw, with_readings
from loadcast.operators import evaluation as ev
from loadcast.operators.panel import K, meters
from loadcast.plans.backtest import TEST_RANGE, TRAIN_RANGE, backtest_forecasts, backtest_profiles, compare_profiles
from loadcast.session import new_run_dir
from loadcast.sources.readings import resolve_readings
from loadcast.sources.rollout import resolve_rollout
from loadcast.sources.store import save_table
from loadcast.sources.submissions import resolve_submissions, submission_cells

# --- shared SQL -------------------------------------------------------------

SUBMISSIONS_SQL = r"""
subs AS (
  SELECT team, portfolio, regexp_replace(meter_id, '^\s+|\s+$', '', 'g') AS meter_id, ts,
         max(CASE WHEN (CAST(yhat AS VARCHAR) ILIKE '%nan') THEN NULL ELSE yhat END) AS yhat
  FROM forecast_submissions GROUP BY ALL
),
win AS (SELECT team, min(ts) AS lo, max(ts) AS hi FROM subs GROUP BY team),
actual AS (
  SELECT w.team, r.portfolio, r.meter_id, r.ts, r.y
  FROM readings r JOIN win w ON r.ts BETWEEN w.lo AND w.hi
),
pairs AS (
  SELECT team, portfolio, meter_id, ts, s.yhat, a.y
  FROM subs s FULL JOIN actual a USING (team, portfolio, meter_id, ts)
)"""

WEIGHTS_SQL = """
weights AS (SELECT * FROM (VALUES ('IT', 1.0, 10.0), ('ES', 5.0, 50.0)) t(portfolio, w_abs, w_port))"""


def _pairs(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Forecast cells beside the actual readings of the submissions' time span,
    the only hours whose deliveries are read and resolved."""
    subs = resolve_submissions(raw(spark, data_dir, "forecast_submissions"))
    if team is not None:
        subs = subs.where(F.col("team") == team)
    first, last = subs.agg(F.min("ts"), F.max("ts")).first()
    deliveries = raw(spark, data_dir, "meter_readings")
    scored = F.lit(False) if first is None else F.col("ts").between(ts_lit(first), ts_lit(last))
    return ev.align_actuals(subs, resolve_readings(deliveries.where(scored)))


def _default_team(spark: SparkSession, data_dir: str):
    return raw(spark, data_dir, "forecast_submissions").select(F.min("team")).scalar()


# --- pairing ----------------------------------------------------------------

def align_actuals(spark: SparkSession, data_dir: str, team=None) -> DataFrame:
    """A team's forecast cells paired with actual readings (full outer)."""
    team = team if team is not None else _default_team(spark, data_dir)
    return _pairs(spark, data_dir, team).select(*K, "ts", "yhat", "y")


ALIGN_ACTUALS_SQL = with_readings("""
SELECT portfolio, meter_id, ts, yhat, y FROM pairs
WHERE team = (SELECT min(team) FROM forecast_submissions)
""", SUBMISSIONS_SQL)


def portfolio_curves(spark: SparkSession, data_dir: str, team=None) -> DataFrame:
    """Actual and forecast portfolio totals per hour for one team."""
    pairs = align_actuals(spark, data_dir, team)
    return pairs.groupBy("portfolio", "ts").agg(
        F.coalesce(F.sum("y"), F.lit(0.0)).alias("actual"),
        F.coalesce(F.sum("yhat"), F.lit(0.0)).alias("forecast"))


PORTFOLIO_CURVES_SQL = with_readings("""
SELECT portfolio, ts, coalesce(sum(y), 0) AS actual, coalesce(sum(yhat), 0) AS forecast
FROM pairs WHERE team = (SELECT min(team) FROM forecast_submissions)
GROUP BY portfolio, ts
""", SUBMISSIONS_SQL)


# --- errors per submission --------------------------------------------------

def meter_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of each submission per meter."""
    return ev.meter_error(_pairs(spark, data_dir))


METER_ERROR_SQL = with_readings("""
SELECT team, portfolio, meter_id,
       coalesce(sum(CASE WHEN yhat IS NOT NULL AND y IS NOT NULL THEN abs(yhat - y) END), 0) AS error,
       count(*) FILTER (WHERE yhat IS NULL OR y IS NULL) AS n_missing
FROM pairs GROUP BY team, portfolio, meter_id
""", SUBMISSIONS_SQL)


def absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total absolute forecast error per submission and portfolio."""
    return ev.absolute_error(_pairs(spark, data_dir))


ABSOLUTE_ERROR_SQL = with_readings("""
SELECT team, portfolio,
       coalesce(sum(CASE WHEN yhat IS NOT NULL AND y IS NOT NULL THEN abs(yhat - y) END), 0) AS abs_error,
       count(*) FILTER (WHERE yhat IS NOT NULL AND y IS NOT NULL) AS n_pairs
FROM pairs GROUP BY team, portfolio
""", SUBMISSIONS_SQL)


def portfolio_error(spark: SparkSession, data_dir: str, netting: str = "paired") -> DataFrame:
    """Portfolio-level error per submission (errors netted within each hour)."""
    return ev.portfolio_error(_pairs(spark, data_dir), netting)


PORTFOLIO_ERROR_SQL = with_readings("""
SELECT team, portfolio, sum(abs(e)) AS portfolio_error FROM (
  SELECT team, portfolio, ts,
         coalesce(sum(CASE WHEN yhat IS NOT NULL AND y IS NOT NULL THEN yhat - y END), 0) AS e
  FROM pairs GROUP BY team, portfolio, ts)
GROUP BY team, portfolio
""", SUBMISSIONS_SQL)


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One competition score per submission from both error kinds."""
    pairs = _pairs(spark, data_dir)
    errors = ev.both_errors(pairs)
    return ev.weighted_score(errors, ev.weights_table(spark)).select("team", "raw_score", "score")


WEIGHTED_SCORE_SQL = with_readings("""
SELECT team, raw_score, CAST(round_even(raw_score, 0) AS BIGINT) AS score FROM (
  SELECT team, sum(coalesce(w_abs * abs_error, 0) + coalesce(w_port * portfolio_error, 0)) AS raw_score
  FROM errs LEFT JOIN weights USING (portfolio) GROUP BY team)
""", SUBMISSIONS_SQL, WEIGHTS_SQL, """
abs_e AS (
  SELECT team, portfolio, coalesce(sum(CASE WHEN yhat IS NOT NULL AND y IS NOT NULL THEN abs(yhat - y) END), 0) AS abs_error
  FROM pairs GROUP BY team, portfolio),
port_e AS (
  SELECT team, portfolio, sum(abs(e)) AS portfolio_error FROM (
    SELECT team, portfolio, ts,
           coalesce(sum(CASE WHEN yhat IS NOT NULL AND y IS NOT NULL THEN yhat - y END), 0) AS e
    FROM pairs GROUP BY team, portfolio, ts) GROUP BY team, portfolio),
errs AS (SELECT * FROM abs_e JOIN port_e USING (team, portfolio))""")


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error per submission and portfolio."""
    return ev.mape(_pairs(spark, data_dir))


MAPE_SQL = with_readings("""
SELECT team, portfolio,
       avg(CASE WHEN yhat IS NOT NULL AND y IS NOT NULL
                THEN abs(yhat - y) / greatest(abs(y), 2.220446049250313e-16) END) AS mape
FROM pairs GROUP BY team, portfolio
""", SUBMISSIONS_SQL)


# --- template validation ----------------------------------------------------

def _template_bounds(spark, data_dir, horizon_start, horizon_end, readings):
    start = (ts_lit(horizon_start) if horizon_start is not None
             else raw(spark, data_dir, "forecast_submissions").select(F.min("ts")).scalar())
    end = ts_lit(horizon_end) if horizon_end is not None else readings.select(F.max("ts")).scalar()
    return start, end


def _violations(spark, data_dir, horizon_start, horizon_end):
    readings = clean_readings(spark, data_dir, stage=True)
    start, end = _template_bounds(spark, data_dir, horizon_start, horizon_end, readings)
    cells = submission_cells(raw(spark, data_dir, "forecast_submissions"))
    template = ev.template_cells(readings, start, end)
    return ev.forecast_violations(cells, template), cells, readings


def validate_forecast(spark: SparkSession, data_dir: str, horizon_start=None,
                      horizon_end=None) -> DataFrame:
    """Every way each submission breaks the template; writes the violations
    and a pass/fail status per team."""
    violations, cells, _ = _violations(spark, data_dir, horizon_start, horizon_end)
    out = new_run_dir(spark, "validate_forecast")
    table = save_table(violations, f"{out}/violations", partition_by=["team"])
    teams = cells.select("team").distinct()
    counts = table.groupBy("team").agg(F.count("*").alias("n_violations"))
    status = teams.join(counts, "team", "left").select(
        "team", F.coalesce("n_violations", F.lit(0)).alias("n_violations"),
        F.when(F.col("n_violations").isNull(), "pass").otherwise("fail").alias("status"))
    save_table(status, f"{out}/status")
    return table.select("team", "kind", *K, "ts")


VALIDATION_SQL = r"""
cells AS (
  SELECT team, portfolio, regexp_replace(meter_id, '^\s+|\s+$', '', 'g') AS meter_id, ts,
         max(CASE WHEN (CAST(yhat AS VARCHAR) ILIKE '%nan') THEN NULL ELSE yhat END) AS yhat,
         count(*) FILTER (WHERE yhat IS NULL OR (CAST(yhat AS VARCHAR) ILIKE '%nan')) AS n_null_rows,
         count(DISTINCT CASE WHEN (CAST(yhat AS VARCHAR) ILIKE '%nan') THEN NULL ELSE yhat END) AS n_values
  FROM forecast_submissions GROUP BY ALL
),
teams AS (SELECT DISTINCT team FROM cells),
meter_list AS (SELECT DISTINCT portfolio, meter_id FROM readings),
template AS (
  SELECT m.portfolio, m.meter_id, h.ts FROM meter_list m,
    (SELECT ts FROM (SELECT unnest(generate_series((SELECT min(ts) FROM forecast_submissions),
                                                   (SELECT max(ts) FROM readings), INTERVAL 1 HOUR)) AS ts)
     WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)) h
),
violations AS (
  SELECT t.team, 'missing' AS kind, c.portfolio, c.meter_id, c.ts FROM teams t, template c
  WHERE NOT EXISTS (SELECT 1 FROM cells s WHERE s.team = t.team AND s.portfolio = c.portfolio
                    AND s.meter_id = c.meter_id AND s.ts = c.ts)
  UNION ALL
  SELECT team, 'extra', portfolio, meter_id, ts FROM cells s
  WHERE NOT EXISTS (SELECT 1 FROM template c WHERE s.portfolio = c.portfolio
                    AND s.meter_id = c.meter_id AND s.ts = c.ts)
  UNION ALL SELECT team, 'null', portfolio, meter_id, ts FROM cells WHERE n_null_rows > 0
  UNION ALL SELECT team, 'conflict', portfolio, meter_id, ts FROM cells WHERE n_values > 1
)"""

VALIDATE_FORECAST_SQL = with_readings("SELECT team, kind, portfolio, meter_id, ts FROM violations",
                                      VALIDATION_SQL)


def score_submissions(spark: SparkSession, data_dir: str, horizon_start=None,
                      horizon_end=None) -> DataFrame:
    """Validate each team, then score the valid ones; an invalid team gets
    null errors and score without stopping the others."""
    violations, cells, readings = _violations(spark, data_dir, horizon_start, horizon_end)
    out_dir = new_run_dir(spark, "score_submissions")
    cells = save_table(cells, f"{out_dir}/cells", partition_by=["team"])
    violations = save_table(violations, f"{out_dir}/violations", partition_by=["team"])
    kinds = ["missing", "extra", "null", "conflict"]
    counts = violations.groupBy("team").pivot("kind", kinds).count()
    teams = cells.select("team").distinct().join(counts, "team", "left")
    teams = teams.select("team", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds])
    teams = teams.withColumn("status", F.when(
        F.col("n_missing") + F.col("n_extra") + F.col("n_null") + F.col("n_conflict") == 0, "ok")
        .otherwise("invalid"))
    teams = save_table(teams, f"{out_dir}/status")
    ok = teams.where(F.col("status") == "ok").select("team")
    scored = (cells.join(ok, "team", "left_semi").select("team", *K, "ts", "yhat")
              .join(readings.where(F.col("y").isNotNull()).select(*K, "ts", "y"), [*K, "ts"]))
    errors = ev.both_errors(scored).select("team", "portfolio", "abs_error", "portfolio_error")
    wide = errors.groupBy("team").agg(
        F.sum(F.when(F.col("portfolio") == "IT", F.col("abs_error"))).alias("abs_it"),
        F.sum(F.when(F.col("portfolio") == "ES", F.col("abs_error"))).alias("abs_es"),
        F.sum(F.when(F.col("portfolio") == "IT", F.col("portfolio_error"))).alias("port_it"),
        F.sum(F.when(F.col("portfolio") == "ES", F.col("portfolio_error"))).alias("port_es"))
    score = ev.weighted_score(errors, ev.weights_table(spark)).select("team", "score")
    out = teams.join(wide, "team", "left").join(score, "team", "left")
    ok_col = F.col("status") == "ok"
    return out.select(
        "team", "status", "n_missing", "n_extra", "n_null", "n_conflict",
        *[F.when(ok_col, F.coalesce(c, F.lit(0.0))).alias(c) for c in ["abs_it", "abs_es", "port_it", "port_es"]],
        F.when(ok_col, F.coalesce("score", F.lit(0))).cast("long").alias("score"))


SCORE_SUBMISSIONS_SQL = with_readings("""
SELECT t.team, CASE WHEN n_missing + n_extra + n_null + n_conflict = 0 THEN 'ok' ELSE 'invalid' END AS status,
       n_missing, n_extra, n_null, n_conflict,
       CASE WHEN ok THEN coalesce(abs_it, 0) END AS abs_it, CASE WHEN ok THEN coalesce(abs_es, 0) END AS abs_es,
       CASE WHEN ok THEN coalesce(port_it, 0) END AS port_it, CASE WHEN ok THEN coalesce(port_es, 0) END AS port_es,
       CASE WHEN ok THEN CAST(round_even(coalesce(abs_it, 0) + 5 * coalesce(abs_es, 0)
                                         + 10 * coalesce(port_it, 0) + 50 * coalesce(port_es, 0), 0) AS BIGINT) END AS score
FROM (SELECT *, n_missing + n_extra + n_null + n_conflict = 0 AS ok FROM counts) t
LEFT JOIN wide USING (team)
""", VALIDATION_SQL, """
counts AS (
  SELECT team,
         count(*) FILTER (WHERE kind = 'missing') AS n_missing, count(*) FILTER (WHERE kind = 'extra') AS n_extra,
         count(*) FILTER (WHERE kind = 'null') AS n_null, count(*) FILTER (WHERE kind = 'conflict') AS n_conflict
  FROM teams LEFT JOIN violations USING (team) GROUP BY team),
scored AS (
  SELECT c.team, c.portfolio, c.meter_id, c.ts, c.yhat, r.y
  FROM cells c JOIN readings r USING (portfolio, meter_id, ts)
  WHERE r.y IS NOT NULL),
per_port AS (
  SELECT team, portfolio, a.abs_error, p.portfolio_error
  FROM (SELECT team, portfolio, sum(abs(yhat - y)) AS abs_error FROM scored GROUP BY ALL) a
  JOIN (SELECT team, portfolio, sum(abs(e)) AS portfolio_error
        FROM (SELECT team, portfolio, ts, sum(yhat - y) AS e FROM scored GROUP BY ALL) GROUP BY ALL) p
  USING (team, portfolio)),
wide AS (
  SELECT team,
         sum(CASE WHEN portfolio = 'IT' THEN abs_error END) AS abs_it, sum(CASE WHEN portfolio = 'ES' THEN abs_error END) AS abs_es,
         sum(CASE WHEN portfolio = 'IT' THEN portfolio_error END) AS port_it,
         sum(CASE WHEN portfolio = 'ES' THEN portfolio_error END) AS port_es
  FROM per_port GROUP BY team)""")


# --- baselines and backtests ------------------------------------------------

def score_rollout_baseline(spark: SparkSession, data_dir: str, range_start="2024-06-01 00:00:00",
                           range_end="2024-07-31 23:00:00") -> DataFrame:
    """Score the customers' declared rollout as if it were a submission."""
    readings = clean_readings(spark, data_dir, stage=True, between=(range_start, range_end))
    rollout = resolve_rollout(raw(spark, data_dir, "meter_rollout"))
    cells = readings.join(rollout, [*K, "ts"], "left").withColumnRenamed("rollout", "yhat")
    errors = ev.both_errors(cells, "paired", group=())
    score = ev.weighted_score(errors.withColumn("g", F.lit(1)), ev.weights_table(spark), group=("g",))
    return errors.withColumn("score", score.select("score").scalar()).select(
        "portfolio", "abs_error", "portfolio_error", "n_missing", "score")


SCORE_ROLLOUT_BASELINE_SQL = with_readings("""
SELECT portfolio, abs_error, portfolio_error, n_missing,
       (SELECT CAST(round_even(sum(coalesce(w_abs * abs_error, 0) + coalesce(w_port * portfolio_error, 0)), 0) AS BIGINT)
        FROM per_port LEFT JOIN weights USING (portfolio)) AS score
FROM per_port
""", WEIGHTS_SQL, r"""
ro AS (
  SELECT portfolio, regexp_replace(meter_id, '^\s+|\s+$', '', 'g') AS meter_id, ts,
         max(CASE WHEN (CAST(rollout AS VARCHAR) ILIKE '%nan') THEN NULL ELSE rollout END) AS rollout
  FROM meter_rollout GROUP BY ALL),
cells AS (
  SELECT r.portfolio, r.meter_id, r.ts, r.y, ro.rollout
  FROM readings r LEFT JOIN ro USING (portfolio, meter_id, ts)
  WHERE r.ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-07-31 23:00:00'),
per_port AS (
  SELECT a.portfolio, a.abs_error, a.n_missing, p.portfolio_error FROM (
    SELECT portfolio, coalesce(sum(CASE WHEN y IS NOT NULL AND rollout IS NOT NULL THEN abs(rollout - y) END), 0) AS abs_error,
           count(*) FILTER (WHERE y IS NULL OR rollout IS NULL) AS n_missing
    FROM cells GROUP BY portfolio) a
  JOIN (SELECT portfolio, sum(abs(e)) AS portfolio_error FROM (
          SELECT portfolio, ts, coalesce(sum(CASE WHEN y IS NOT NULL AND rollout IS NOT NULL THEN rollout - y END), 0) AS e
          FROM cells GROUP BY portfolio, ts) GROUP BY portfolio) p USING (portfolio))""")


def backtest_models(spark: SparkSession, data_dir: str, train_range=TRAIN_RANGE,
                    test_range=TEST_RANGE) -> DataFrame:
    """Weighted holdout score of every profile model; writes the per-meter
    error log and the forecasts per model."""
    out = new_run_dir(spark, "backtest_models")
    return backtest_profiles(clean_readings(spark, data_dir, stage=True), train_range=train_range,
                             test_range=test_range, out_dir=out)


PROFILE_SQL = """
train AS (
  SELECT * FROM readings
  WHERE y IS NOT NULL AND ts BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2024-05-31 23:00:00'),
test AS (
  SELECT * FROM readings WHERE ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-07-31 23:00:00'),
levels AS (
  SELECT 'mean' AS model, portfolio, meter_id, 0 AS slot, avg(y) AS level FROM train GROUP BY ALL
  UNION ALL
  SELECT 'hourlymean', portfolio, meter_id, hour(ts), avg(y) FROM train GROUP BY ALL
  UNION ALL
  SELECT 'hourlymean7', portfolio, meter_id, (isodow(ts) - 1) * 24 + hour(ts), avg(y) FROM train GROUP BY ALL),
models AS (SELECT * FROM (VALUES ('mean'), ('hourlymean'), ('hourlymean7')) t(model)),
test_pred AS (
  SELECT m.model, t.portfolio, t.meter_id, t.ts, t.y, l.level AS yhat
  FROM test t CROSS JOIN models m
  LEFT JOIN levels l ON l.model = m.model AND l.portfolio = t.portfolio AND l.meter_id = t.meter_id
   AND l.slot = CASE m.model WHEN 'mean' THEN 0 WHEN 'hourlymean' THEN hour(t.ts)
                ELSE (isodow(t.ts) - 1) * 24 + hour(t.ts) END),
abs_e AS (
  SELECT model, portfolio, coalesce(sum(abs(yhat - y)), 0) AS abs_error FROM test_pred GROUP BY ALL),
meter_list AS (SELECT DISTINCT portfolio, meter_id FROM readings),
grid AS (
  SELECT * FROM (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-07-31 23:00:00',
                                               INTERVAL 1 HOUR)) AS ts)
  WHERE NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 0 AND hour(ts) = 2)),
fc AS (
  SELECT m.model, ml.portfolio, g.ts, sum(l.level) AS f
  FROM models m CROSS JOIN meter_list ml CROSS JOIN grid g
  LEFT JOIN levels l ON l.model = m.model AND l.portfolio = ml.portfolio AND l.meter_id = ml.meter_id
   AND l.slot = CASE m.model WHEN 'mean' THEN 0 WHEN 'hourlymean' THEN hour(g.ts)
                ELSE (isodow(g.ts) - 1) * 24 + hour(g.ts) END
  GROUP BY ALL),
act AS (SELECT portfolio, ts, sum(y) AS a FROM test GROUP BY ALL),
port_e AS (
  SELECT model, portfolio, sum(abs(coalesce(f, 0) - coalesce(a, 0))) AS portfolio_error
  FROM fc LEFT JOIN act USING (portfolio, ts) GROUP BY ALL)"""

BACKTEST_MODELS_SQL = with_readings("""
SELECT model, portfolio, coalesce(abs_error, 0) AS abs_error, portfolio_error,
       CAST(round_even(sum(coalesce(w_abs * coalesce(abs_error, 0), 0) + coalesce(w_port * portfolio_error, 0))
                       OVER (PARTITION BY model), 0) AS BIGINT) AS score
FROM port_e LEFT JOIN abs_e USING (model, portfolio) LEFT JOIN weights USING (portfolio)
""", WEIGHTS_SQL, PROFILE_SQL)


def backtest_learned_models(spark: SparkSession, data_dir: str, train_end=TRAIN_RANGE[1], test_range=TEST_RANGE,
                            max_iter: int = 100) -> DataFrame:
    """Holdout score of boosted trees and of the boosted hybrid beside the weekly profile.

    Shows whether learning pays for its cost: both learned models see the same
    history as the profile.  Writes the forecasts and the per-meter error log
    per model.
    """
    from loadcast.jobs.forecasting import model_inputs
    from loadcast.models import profiles as pm
    from loadcast.models.trees import LEARNED_MODELS, forecast_learned
    out = new_run_dir(spark, "backtest_learned_models")
    readings = clean_readings(spark, data_dir, stage=True)
    rows = model_inputs(spark, data_dir, readings, train_end, *test_range)
    levels = pm.fit_levels(pm.training_rows(readings, train_end, TRAIN_RANGE[0]), "hourlymean7")
    profile = pm.forecast_profile(meters(readings), levels, "hourlymean7", *test_range)
    forecasts = forecast_learned(rows, list(LEARNED_MODELS), max_iter).unionByName(
        profile.withColumn("model", F.lit("hourlymean7")))
    forecasts = save_table(forecasts, f"{out}/forecasts", partition_by=["model"])
    return backtest_forecasts(forecasts, readings, ["hourlymean7", *LEARNED_MODELS], test_range, out)


def compare_models(spark: SparkSession, data_dir: str, train_range=TRAIN_RANGE,
                   test_range=TEST_RANGE) -> DataFrame:
    """Each profile model's holdout error per portfolio beside the test volume."""
    return compare_profiles(clean_readings(spark, data_dir, stage=True), train_range, test_range)


COMPARE_MODELS_SQL = with_readings("""
SELECT v.portfolio,
       coalesce(max(CASE WHEN model = 'mean' THEN abs_error END), 0) AS mean,
       coalesce(max(CASE WHEN model = 'hourlymean' THEN abs_error END), 0) AS hourlymean,
       coalesce(max(CASE WHEN model = 'hourlymean7' THEN abs_error END), 0) AS hourlymean7,
       v.volume
FROM (SELECT portfolio, coalesce(sum(y), 0) AS volume FROM test GROUP BY portfolio) v
LEFT JOIN abs_e USING (portfolio)
GROUP BY v.portfolio, v.volume
""", WEIGHTS_SQL, PROFILE_SQL)




# --- logged run scores ------------------------------------------------------

def summarise_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged per-meter holdout errors summarised by model and portfolio."""
    from loadcast.sources.error_logs import resolve_error_logs
    logs = resolve_error_logs(raw(spark, data_dir, "model_error_log"))
    return logs.groupBy("model", "portfolio").agg(
        F.count("*").alias("n_meters"), F.count_if(F.col("error").isNull()).alias("n_null"),
        F.avg("error").alias("mean_error"), F.sum("error").alias("sum_error"))


def _error_logs_sql():
    from loadcast.jobs.ingest import ERROR_LOGS_SQL
    return ERROR_LOGS_SQL.strip()


SUMMARISE_RUN_SCORES_SQL = "WITH " + _error_logs_sql() + """
SELECT model, portfolio, count(*) AS n_meters, count(*) FILTER (WHERE error IS NULL) AS n_null,
       avg(error) AS mean_error, sum(error) AS sum_error
FROM parsed_logs GROUP BY model, portfolio
"""

# Portfolio whose meters get a searched model, and the default model elsewhere.
PRIORITY_PORTFOLIO = "ES"
DEFAULT_MODEL = "gradboost"


def select_best_model(spark: SparkSession, data_dir: str, priority_portfolio: str = PRIORITY_PORTFOLIO,
                      default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Model per meter: the lowest logged error for priority meters (ties by
    model name), the default model for the others."""
    from loadcast.operators.selection import select_best_model as choose
    from loadcast.sources.error_logs import resolve_error_logs
    logs = resolve_error_logs(raw(spark, data_dir, "model_error_log"))
    return choose(logs, F.col("portfolio") == priority_portfolio, default_model)


SELECT_BEST_MODEL_SQL = "WITH " + _error_logs_sql() + """,
best AS (
  SELECT portfolio, meter_id, model, error FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio, meter_id ORDER BY error ASC, model ASC) AS rn
    FROM parsed_logs WHERE error IS NOT NULL AND portfolio = 'ES') WHERE rn = 1)
SELECT m.portfolio, m.meter_id, coalesce(b.model, 'gradboost') AS model, b.error
FROM (SELECT DISTINCT portfolio, meter_id FROM parsed_logs) m LEFT JOIN best b USING (portfolio, meter_id)
"""


def select_and_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a profile model per meter on May, refit and score the choice
    on June-July; writes the per-meter choice."""
    from loadcast.plans.backtest import select_and_score_profiles as run
    return run(clean_readings(spark, data_dir, stage=True), out_dir=new_run_dir(spark, "select_and_score_profiles"))
