"""Meter-to-model assignment with each meter's share of portfolio use."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import nan_to_null, strip_ws


def resolve_assignment(raw: DataFrame) -> DataFrame:
    """One complete row per (portfolio, meter_id): share_pct and model.

    Rows missing any of customer, portfolio, contribution or model type are
    dropped; the model name is trimmed and lower-cased.  A meter listed more
    than once keeps its largest contribution, then the smallest model name.
    """
    df = raw.select(
        "portfolio", strip_ws(F.col("customer")).alias("meter_id"),
        nan_to_null(F.col("contribution")).alias("share_pct"),
        F.lower(strip_ws(F.col("model_type"))).alias("model"))
    df = df.where(F.col("portfolio").isNotNull() & F.col("meter_id").isNotNull()
                  & F.col("share_pct").isNotNull() & F.col("model").isNotNull())
    best = F.min_by(F.struct("share_pct", "model"), F.struct(-F.col("share_pct"), F.col("model")))
    kept = df.groupBy("portfolio", "meter_id").agg(best.alias("a"))
    return kept.select("portfolio", "meter_id", "a.share_pct", "a.model")


def assignment_shares(raw: DataFrame) -> DataFrame:
    """Per (portfolio, customer): the largest non-null contribution, for the
    Pareto curve.  Rows without a contribution are left out."""
    df = raw.select("portfolio", strip_ws(F.col("customer")).alias("customer"),
                    nan_to_null(F.col("contribution")).alias("contribution"))
    return (df.where(F.col("contribution").isNotNull() & F.col("portfolio").isNotNull())
            .groupBy("portfolio", "customer").agg(F.max("contribution").alias("contribution")))


def assigned_models(raw: DataFrame) -> DataFrame:
    """Per (portfolio, meter_id): the first assigned model in name order
    (null when none is given)."""
    df = raw.select("portfolio", strip_ws(F.col("customer")).alias("meter_id"),
                    F.lower(strip_ws(F.col("model_type"))).alias("model"))
    return df.groupBy("portfolio", "meter_id").agg(F.min("model").alias("model"))
