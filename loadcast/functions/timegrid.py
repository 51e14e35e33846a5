"""Local wall-clock hourly grids.

Times are local wall-clock hours stored as ``timestamp_ntz``.  The spring clock
change skips 02:00 on the last Sunday of March, so that hour never exists; the
repeated autumn hour is stored once.  A grid is therefore "every hour from
start to end, minus the skipped spring hour", and never assumed gap-free.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

def one_hour() -> Column:
    """A one-hour interval literal."""
    return F.expr("INTERVAL 1 HOUR")


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text or a ``datetime``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def last_sunday(year: Column, month: int) -> Column:
    """Date of the last Sunday of ``month`` (a 31-day month) in ``year``."""
    return F.date_sub(F.next_day(F.make_date(year, F.lit(month), F.lit(31)), "Sun"), 7)


def is_skipped_spring_hour(ts: Column) -> Column:
    """True for 02:00 on the last Sunday of March, which local clocks skip."""
    return ((F.month(ts) == 3) & (F.dayofmonth(ts) >= 25) & (F.dayofweek(ts) == 1)
            & (F.hour(ts) == 2))


def hour_sequence(start: Column, end: Column) -> Column:
    """Array of existing local hours from ``start`` to ``end`` inclusive.

    Bounds are expected on the hour.  Empty when ``end < start`` or either
    bound is null.
    """
    seq = F.when(start <= end, F.sequence(start, end, one_hour()))
    return F.filter(F.coalesce(seq, F.array().cast("array<timestamp_ntz>")),
                    lambda t: ~is_skipped_spring_hour(t))


def explode_hours(df: DataFrame, start: Column, end: Column, name: str = "ts") -> DataFrame:
    """One row per input row and existing hour in [start, end].

    The rows are generated where the input row lives, so exploding a meter
    list that is already partitioned by meter adds no shuffle.  The skipped
    spring hour is removed after the explode, so the bounds may be scalar
    subqueries.
    """
    seq = F.when(start <= end, F.sequence(start, end, one_hour()))
    rows = df.select("*", F.explode(seq).alias(name))
    return rows.where(~is_skipped_spring_hour(F.col(name)))


def hours_after(last: Column, steps: int) -> Column:
    """Array of the ``steps`` existing hours that follow ``last``.

    At most one hour per year is skipped, so one spare hour per started year
    of the span is generated and the array is cut to length.
    """
    first = last + one_hour()
    spare = steps // (24 * 365) + 2
    end = first + F.make_dt_interval(F.lit(0), F.lit(steps + spare - 1))
    return F.slice(hour_sequence(first, end), 1, steps)
