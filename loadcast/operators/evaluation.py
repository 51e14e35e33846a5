"""Scoring forecasts against actuals.

The competition score weighs two error kinds per portfolio:

* absolute error -- sum over meters and hours of |yhat - y|;
* portfolio error -- errors netted across meters within each hour first,
  then summed as absolute values.

Both are plain aggregates: per (portfolio, ts) first, then per portfolio, so
the shuffles carry pre-aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadcast.functions.timegrid import explode_hours, ts_lit
from loadcast.operators.panel import K, meters

# Score weights per portfolio: (absolute error weight, portfolio error weight).
SCORE_WEIGHTS = {"IT": (1.0, 10.0), "ES": (5.0, 50.0)}
# Floor of the MAPE divisor: double-precision machine epsilon.
MAPE_EPSILON = 2.220446049250313e-16


def weights_table(spark: SparkSession, weights: dict | None = None) -> DataFrame:
    """The score weights as data: portfolio, w_abs, w_port."""
    weights = weights or SCORE_WEIGHTS
    return spark.createDataFrame([(p, float(a), float(b)) for p, (a, b) in weights.items()],
                                 "portfolio string, w_abs double, w_port double")


def team_windows(subs: DataFrame) -> DataFrame:
    """Per team, the hours from its smallest to its largest forecast ts."""
    bounds = subs.groupBy("team").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return bounds.select("team", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))


def align_actuals(subs: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair resolved forecast cells with actual readings, per team.

    Actuals of a team are the readings inside its min..max forecast time;
    they are matched to teams by an equi-join on ``ts`` against the small
    (team, hour) table, then full-outer joined to the team's cells on
    (team, portfolio, meter_id, ts).  Columns team, K, ts, yhat, y.
    """
    hours = team_windows(subs)
    actual = readings.select(*K, "ts", "y").join(hours, "ts")
    cells = subs.select("team", *K, "ts", "yhat")
    return cells.join(actual, ["team", *K, "ts"], "full").select("team", *K, "ts", "yhat", "y")


def _both():
    return F.col("yhat").isNotNull() & F.col("y").isNotNull()


def meter_error(pairs: DataFrame, group=("team",)) -> DataFrame:
    """Per group and meter: error = sum |yhat - y| over complete pairs (0 if
    none) and n_missing = pairs lacking either side."""
    return pairs.groupBy(*group, *K).agg(
        F.coalesce(F.sum(F.when(_both(), F.abs(F.col("yhat") - F.col("y")))), F.lit(0.0)).alias("error"),
        F.count_if(~_both()).alias("n_missing"))


def absolute_error(pairs: DataFrame, group=("team",)) -> DataFrame:
    """Per group and portfolio: abs_error and n_pairs over complete pairs."""
    return pairs.groupBy(*group, "portfolio").agg(
        F.coalesce(F.sum(F.when(_both(), F.abs(F.col("yhat") - F.col("y")))), F.lit(0.0)).alias("abs_error"),
        F.count_if(_both()).alias("n_pairs"))


def portfolio_error(pairs: DataFrame, netting: str = "paired", group=("team",)) -> DataFrame:
    """Per group and portfolio: sum over hours of the absolute netted error.

    ``paired`` nets (yhat - y) over cells with both sides; ``independent``
    nets the sum of all forecasts against the sum of all actuals, so a
    forecast without an actual still counts.
    """
    if netting == "paired":
        e = F.coalesce(F.sum(F.when(_both(), F.col("yhat") - F.col("y"))), F.lit(0.0))
    elif netting == "independent":
        e = F.coalesce(F.sum("yhat"), F.lit(0.0)) - F.coalesce(F.sum("y"), F.lit(0.0))
    else:
        raise ValueError(f"unknown netting {netting!r}")
    hourly = pairs.groupBy(*group, "portfolio", "ts").agg(e.alias("e"))
    return hourly.groupBy(*group, "portfolio").agg(F.sum(F.abs("e")).alias("portfolio_error"))


def both_errors(pairs: DataFrame, netting: str = "paired", group=("team",)) -> DataFrame:
    """Per group and portfolio: abs_error, portfolio_error, n_pairs and
    n_missing from one chain of aggregations.

    Each (group, portfolio, hour) first gets its absolute-error sum, netted
    error and pair counts (partially aggregated before the shuffle); the
    portfolio totals then add those hourly rows, so the pairs are shuffled
    once for both error kinds instead of once per kind plus a join.
    Netting follows ``portfolio_error``.
    """
    both = _both()
    if netting == "paired":
        e = F.coalesce(F.sum(F.when(both, F.col("yhat") - F.col("y"))), F.lit(0.0))
    elif netting == "independent":
        e = F.coalesce(F.sum("yhat"), F.lit(0.0)) - F.coalesce(F.sum("y"), F.lit(0.0))
    else:
        raise ValueError(f"unknown netting {netting!r}")
    hourly = pairs.groupBy(*group, "portfolio", "ts").agg(
        F.sum(F.when(both, F.abs(F.col("yhat") - F.col("y")))).alias("a"), e.alias("e"),
        F.count_if(both).alias("n_pairs"), F.count_if(~both).alias("n_missing"))
    return hourly.groupBy(*group, "portfolio").agg(
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("abs_error"), F.sum(F.abs("e")).alias("portfolio_error"),
        F.sum("n_pairs").alias("n_pairs"), F.sum("n_missing").alias("n_missing"))


def weighted_score(errors: DataFrame, weights: DataFrame, group=("team",)) -> DataFrame:
    """Weighted score per group from (group, portfolio, abs_error,
    portfolio_error): raw_score and score (rounded half-to-even).

    A portfolio without a weight contributes nothing; a missing portfolio counts 0.
    """
    joined = errors.join(F.broadcast(weights), "portfolio", "left")
    term = (F.coalesce(F.col("w_abs") * F.col("abs_error"), F.lit(0.0))
            + F.coalesce(F.col("w_port") * F.col("portfolio_error"), F.lit(0.0)))
    raw = joined.groupBy(*group).agg(F.sum(term).alias("raw_score"))
    return raw.withColumn("score", F.bround("raw_score", 0).cast("long"))


def mape(pairs: DataFrame, group=("team",)) -> DataFrame:
    """Mean absolute percentage error per group and portfolio, as a fraction."""
    ratio = F.abs(F.col("yhat") - F.col("y")) / F.greatest(F.abs("y"), F.lit(MAPE_EPSILON))
    return pairs.groupBy(*group, "portfolio").agg(F.avg(F.when(_both(), ratio)).alias("mape"))


def template_cells(readings: DataFrame, horizon_start, horizon_end) -> DataFrame:
    """Expected forecast cells: every meter times every horizon hour."""
    return explode_hours(meters(readings), ts_lit(horizon_start), ts_lit(horizon_end))


def forecast_violations(cells: DataFrame, template: DataFrame) -> DataFrame:
    """Every way each team's cells break the template.

    ``cells`` is per (team, K, ts) with yhat, n_null_rows and n_values (see
    ``sources.submissions.submission_cells``).  Kinds: missing (template
    cell without a row), extra (row outside the template), null (a null or
    NaN yhat), conflict (two different values).  Missing cells are found
    without pairing teams and meters: each template cell is joined to the
    set of teams covering it and the complement within the team list is
    exploded.
    """
    teams = cells.select(F.array_sort(F.collect_set("team"))).scalar()
    covered = cells.groupBy(*K, "ts").agg(F.collect_set("team").alias("teams"))
    in_template = template.withColumn("_t", F.lit(True))
    missing = (template.join(covered, [*K, "ts"], "left")
               .select(F.explode(F.array_except(teams, F.coalesce("teams", F.array().cast("array<string>"))))
                       .alias("team"), *K, "ts")
               .withColumn("kind", F.lit("missing")))
    tagged = cells.join(in_template, [*K, "ts"], "left")
    extra = tagged.where(F.col("_t").isNull()).select("team", *K, "ts", F.lit("extra").alias("kind"))
    null = cells.where(F.col("n_null_rows") > 0).select("team", *K, "ts", F.lit("null").alias("kind"))
    conflict = cells.where(F.col("n_values") > 1).select("team", *K, "ts", F.lit("conflict").alias("kind"))
    cols = ["team", "kind", *K, "ts"]
    return (missing.select(*cols).unionByName(extra.select(*cols))
            .unionByName(null.select(*cols)).unionByName(conflict.select(*cols)))
