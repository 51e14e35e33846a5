"""Choosing a model per meter and taking forecasts by that choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loadcast.operators.panel import K


def select_best_model(errors: DataFrame, priority: Column, default_model: str) -> DataFrame:
    """Per (portfolio, meter_id) of ``errors`` (model, error): the model with
    the smallest non-null error where ``priority`` holds, ties by model name;
    ``default_model`` with a null error otherwise.

    Null errors are dropped before the minimum, so they never win.
    """
    best = (errors.where(priority & F.col("error").isNotNull())
            .groupBy(*K).agg(F.min_by(F.struct("model", "error"), F.struct("error", "model")).alias("b")))
    meters = errors.select(*K).distinct()
    out = meters.join(best, K, "left")
    return out.select(*K, F.coalesce(F.col("b.model"), F.lit(default_model)).alias("model"),
                      F.col("b.error").alias("error"))


def forecast_by_assignment(assignment: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each meter's rows of ``forecasts`` (model, K, ts, yhat) from its
    assigned model, as a semi join on (K, model)."""
    return forecasts.join(assignment.select(*K, "model"), [*K, "model"], "left_semi")
