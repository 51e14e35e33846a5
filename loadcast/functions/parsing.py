"""Lenient and strict parsing of the text fields in raw downloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted date forms: a bare date, or a UTC instant with optional milliseconds.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"
FLOAT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Local zone of each portfolio, used to turn UTC instants into local dates.
PORTFOLIO_ZONES = {"IT": "Europe/Rome", "ES": "Europe/Madrid"}



# Characters removed from both ends of ids and text fields.
WHITESPACE_CHARS = " \t\n\r\f\x0b"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(col, F.lit(WHITESPACE_CHARS))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that sums and means skip it like any missing value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def is_date_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DATE_PATTERN), F.lit(False))


def is_instant_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INSTANT_PATTERN), F.lit(False))


def parse_wall_clock(raw: Column) -> Column:
    """Text date or UTC instant to a wall-clock ``timestamp_ntz``; null otherwise.

    The trailing ``Z`` is dropped without shifting.  Invalid calendar dates
    (such as February 30) give null.
    """
    text = strip_ws(raw)
    ok = is_date_text(text) | is_instant_text(text)
    return F.when(ok, F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def parse_date(raw: Column) -> Column:
    """Text ``yyyy-MM-dd`` to a date; null for anything else."""
    text = strip_ws(raw)
    return F.when(is_date_text(text), text.try_cast("date"))


def zone_of(portfolio: Column, zones: dict | None = None) -> Column:
    """The local zone name of a portfolio (null for an unknown portfolio)."""
    zones = zones or PORTFOLIO_ZONES
    expr = None
    for name, zone in zones.items():
        expr = (F.when(portfolio == name, F.lit(zone)) if expr is None
                else expr.when(portfolio == name, F.lit(zone)))
    return expr


def local_quote_day(raw: Column, zone: Column) -> Column:
    """Local calendar date of a quote: an instant is moved from UTC into
    ``zone``; a bare date is taken as it is."""
    text = strip_ws(raw)
    utc = parse_wall_clock(text)
    local = F.convert_timezone(F.lit("UTC"), zone, utc)
    return F.when(is_instant_text(text), F.to_date(local)).when(is_date_text(text), F.to_date(utc))


def parse_number(raw: Column) -> Column:
    """Text number with thousands commas to a double; null if empty or unparseable."""
    text = F.regexp_replace(strip_ws(raw), ",", "")
    return F.when(F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False)), text.try_cast("double"))
