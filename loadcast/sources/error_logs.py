"""Per-model error logs: tab-separated lines ``portfolio, meter_id, error``."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadcast.functions.parsing import FLOAT_PATTERN, strip_ws


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """Split each log line; ``ok`` marks well-formed lines.

    A line has three tab-separated fields and optionally one trailing empty
    field; the error is a number or ``nan`` (which gives null).
    """
    fields = F.split(F.col("line"), "\t", -1)
    n = F.size(fields)
    shape_ok = (n == 3) | ((n == 4) & (strip_ws(F.get(fields, 3)) == ""))
    err_text = F.lower(strip_ws(F.get(fields, 2)))
    is_nan = err_text == "nan"
    is_num = F.coalesce(err_text.rlike(FLOAT_PATTERN), F.lit(False))
    portfolio = strip_ws(F.get(fields, 0))
    meter = strip_ws(F.get(fields, 1))
    model = F.regexp_replace(F.regexp_replace(F.col("log_name"), "^logger_", ""), r"\.txt$", "")
    ok = (shape_ok & (is_nan | is_num) & (portfolio != "") & (meter != ""))
    return raw.select(
        "log_line_id", "log_name", model.alias("model"),
        F.when(n >= 3, portfolio).alias("portfolio"), F.when(n >= 3, meter).alias("meter_id"),
        F.when(is_num, err_text.try_cast("double")).alias("error"),
        F.coalesce(ok, F.lit(False)).alias("ok"))


def resolve_error_logs(raw: DataFrame) -> DataFrame:
    """One row per (model, portfolio, meter_id): the error of its latest line."""
    good = parse_log_lines(raw).where("ok")
    latest = (good.groupBy("model", "portfolio", "meter_id")
              .agg(F.max_by("error", "log_line_id").alias("error")))
    return latest


def junk_line_counts(raw: DataFrame) -> DataFrame:
    """Per log file: lines read and lines dropped as junk."""
    return (parse_log_lines(raw).groupBy("log_name")
            .agg(F.count("*").alias("n_lines"), F.count_if(~F.col("ok")).alias("n_junk")))


def read_score_logs(spark, path: str) -> DataFrame:
    """Per-meter errors from a folder of tab-separated score logs, one
    (model, portfolio, meter_id, error) row per key, latest line winning.

    Two layouts are read: flat ``logger_<model>.txt`` files (the model comes
    from the file name), or the ``model=<name>`` folders that
    ``write_score_log`` produces (the model comes from the folder).  Lines
    are ordered by their file block and position within it, so a repeated
    key resolves to its last line however the files are split into tasks.
    """
    text = spark.read.text(path)
    name = F.col("_metadata.file_name")
    log_name = F.coalesce(F.col("model"), name) if "model" in text.columns else name
    raw = text.select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                 F.monotonically_increasing_id().alias("pos")).alias("log_line_id"),
        log_name.alias("log_name"), F.col("value").alias("line"))
    return resolve_error_logs(raw)
