"""Column expressions used across the models.

All of them are Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone, read from its
    own fields (calendar day, hour, minute, seconds with fraction).

    Spark's timestamp difference converts timestamps without zone through the session time
    zone, so a time inside a daylight-saving gap would move by an hour; field extraction
    does not depend on any zone."""
    t = col(ts)
    days = F.unix_date(F.to_date(t)).cast("long")
    whole = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + whole * F.lit(1_000_000) + seconds


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from start to end, as a long (negative when end is earlier),
    on the wall clock, whatever the session time zone."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed fractional hours from start to end, as a double."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of start to the date of end (not 24-hour periods)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def card_network(card_id: Column | str) -> Column:
    """Network assigned from the card ID: visa when the integer read from the first eight hex
    digits of its MD5 digest is even, else mastercard (also for a null ID).

    The parity of that integer is the parity of its last (eighth) hex digit.
    """
    digit = F.conv(F.substring(F.md5(col(card_id)), 8, 1), 16, 10).cast("int")
    return F.when(F.pmod(digit, F.lit(2)) == 0, F.lit("visa")).otherwise(F.lit("mastercard"))


def _pow10(n: int) -> Column:
    return F.lit(Decimal(10) ** n).cast(f"decimal({n + 1},0)")


def rounded_ratio(
    num: Column | str,
    den: Column | str,
    places: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """num / den rounded half away from zero to `places` decimals, computed exactly.

    Both operands are scaled to integers (num_scale and den_scale are their decimal scales),
    so the quotient is never rounded twice.  The result is decimal(38, places); it is null
    when either operand is null or den is zero.
    """
    n = (col(num) * _pow10(num_scale)).cast("decimal(38,0)")
    d = (col(den) * _pow10(den_scale)).cast("decimal(38,0)")
    shift = den_scale - num_scale + places
    if shift >= 0:
        p, q = n * _pow10(shift), d
    else:
        p, q = n, d * _pow10(-shift)
    p = p.cast("decimal(38,0)")
    q = F.when(q != 0, q).cast("decimal(38,0)")
    a = (F.abs(p) * 2 + F.abs(q)).cast("decimal(38,0)")
    b = (F.abs(q) * 2).cast("decimal(38,0)")
    whole = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    signed = F.when((p < 0) != (q < 0), -whole).otherwise(whole)
    return (signed / _pow10(places)).cast(f"decimal(38,{places})")


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded num / den as a double; null when den is zero or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))
