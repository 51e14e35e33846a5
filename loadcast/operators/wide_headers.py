"""Meter ids from wide-file column headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def parse_headers(headers: DataFrame) -> DataFrame:
    """Headers (portfolio, header) that contain an underscore, split into
    ``kind`` (the text before the first underscore) and ``meter_id`` (the
    text after it, unchanged)."""
    h = F.col("header")
    return headers.where(F.instr(h, "_") > 0).select(
        "portfolio", "header", F.substring_index(h, "_", 1).alias("kind"),
        F.expr("substring(header, instr(header, '_') + 1)").alias("meter_id"))
