"""Column expressions shared by the jobs; all are JVM built-ins, no Python UDFs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringwatch.config import START_DATE

# An optionally signed run of decimal digits.
_INT_TEXT = r"^[+-]?[0-9]+$"
# A decimal or scientific number: digits with an optional fraction, or a bare
# fraction, then an optional exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is not a number anyone paid; treat it as missing so it never matches a rule."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def money_sum(c: str | Column, scale: int = 6) -> Column:
    """Sum money exactly at a fixed number of decimal places and return a double.

    Adding doubles gives a result that depends on the order rows meet in, so the
    same query could give different last digits on different partitionings. A
    decimal sum is exact; the one rounding happens at the end. Null, NaN and
    infinite values are ignored. The result is null when no value was summed.
    """
    c = nan_to_null(col_of(c))
    return F.sum(c.try_cast(f"decimal(38,{scale})")).cast("double")


def money_total(c: str | Column, scale: int = 6) -> Column:
    """``money_sum`` that gives 0.0 instead of null over no values."""
    return F.coalesce(money_sum(c, scale), F.lit(0.0))


def parse_int_text(c: str | Column) -> Column:
    """Read text as an int: an optionally signed integer after trimming spaces.

    Anything else ('3.7', '12.0', 'x', '', null, a value out of int range) is null.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_number_text(c: str | Column) -> Column:
    """Read text as a finite double: a decimal or scientific number after trimming spaces.

    'NaN', infinities, numbers too large for a double, '1_000', decimal commas,
    'null' and other junk are null.
    """
    t = F.trim(col_of(c))
    v = t.try_cast("double")
    return F.when(t.rlike(_NUMBER_TEXT) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def _start_epoch_seconds(start_date: str = START_DATE) -> int:
    d = datetime.strptime(start_date, "%Y-%m-%d").replace(tzinfo=timezone.utc)
    return int(d.timestamp())


def event_hour_start(step: str | Column, start_date: str = START_DATE) -> Column:
    """The UTC instant at which a step's hour begins: step 1 starts at the start date."""
    seconds = F.lit(_start_epoch_seconds(start_date)) + (col_of(step).cast("long") - 1) * 3600
    return F.timestamp_seconds(seconds)


def event_hour_end(step: str | Column, start_date: str = START_DATE) -> Column:
    """The UTC instant at which a step's hour ends."""
    seconds = F.lit(_start_epoch_seconds(start_date)) + col_of(step).cast("long") * 3600
    return F.timestamp_seconds(seconds)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed difference of two timestamps in hours, as a double."""
    micros = F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))
    return micros / F.lit(3_600_000_000.0)


def step_hour_ntz(step: str | Column, start_date: str = START_DATE) -> Column:
    """The wall-clock hour of a step on the artificial calendar, without a time zone."""
    start = F.to_timestamp_ntz(F.lit(f"{start_date} 00:00:00"))
    return F.timestamp_add("HOUR", col_of(step) - 1, start)
