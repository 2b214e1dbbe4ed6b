"""Booking date parsing as Spark column expressions.

Check-in and check-out dates arrive as text.  A date is valid only as exact
``yyyy-MM-dd`` text: four digits, a dash, a month 01-12, a dash and a day
01-31, with nothing around it.  A day past the end of its month (29-31)
means that month's last day, so ``2017-02-30`` reads as ``2017-02-28``.
Everything else (unpadded ``2017-2-3``, ``2017/02/03``, a leading space,
day 32, the empty string) is invalid.

The parse is a guarded cast: alone it would accept unpadded dates.  The cast
rejects the day overflow that booking systems clamp, so such a date is built
from fixed substrings.  All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact yyyy-MM-dd text: month 01-12, day 01-31 (Java regex; \z is the very end).
DATE_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"

# The same rule for DuckDB's regexp_full_match, used by the SQL statements of results.
DATE_TEXT_PATTERN_SQL = "[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date_text(text: Column | str) -> Column:
    """True when ``text`` is a valid booking date, null when it is null."""
    return _col(text).rlike(DATE_TEXT_PATTERN)


def is_invalid_date_text(text: Column | str) -> Column:
    """True when ``text`` is present but not a valid booking date."""
    t = _col(text)
    return t.isNotNull() & ~t.rlike(DATE_TEXT_PATTERN)


def parse_booking_date(text: Column | str) -> Column:
    """The date a booking text means, or null when it is null or invalid.

    A day beyond the month's end is clamped to the month's last day.
    """
    t = _col(text)
    month_start = F.make_date(
        F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"), F.lit(1)
    )
    day = F.substring(t, 9, 2).cast("int")
    clamped = F.least(F.date_add(month_start, day - 1), F.last_day(month_start))
    # The cast is the short way for days that exist; only the others need the clamped date.
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.coalesce(t.try_cast("date"), clamped))


def nights_between(check_in: Column | str, check_out: Column | str, strict: bool = False) -> Column:
    """Check-out minus check-in in calendar days; null if either is null or invalid.

    With ``strict``, a booking whose two dates are both present but not both
    valid fails the job instead (a null date still gives null nights).
    """
    nights = F.datediff(parse_booking_date(check_out), parse_booking_date(check_in))
    if not strict:
        return nights
    ci, co = _col(check_in), _col(check_out)
    bad = ci.isNotNull() & co.isNotNull() & (is_invalid_date_text(ci) | is_invalid_date_text(co))
    message = F.concat(F.lit("invalid booking date: check-in '"), ci, F.lit("', check-out '"), co, F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("int")).otherwise(nights)


def booking_date_sql(text: str) -> str:
    """DuckDB expression equal to :func:`parse_booking_date` on column ``text``."""
    month_start = (
        f"make_date(CAST(substr({text}, 1, 4) AS INTEGER), "
        f"CAST(substr({text}, 6, 2) AS INTEGER), 1)"
    )
    return (
        f"(CASE WHEN regexp_full_match({text}, '{DATE_TEXT_PATTERN_SQL}') THEN "
        f"least(CAST({month_start} + (CAST(substr({text}, 9, 2) AS INTEGER) - 1) AS DATE), "
        f"last_day({month_start})) END)"
    )


def nights_sql(check_in: str, check_out: str) -> str:
    """DuckDB expression equal to :func:`nights_between`."""
    return f"CAST(({booking_date_sql(check_out)} - {booking_date_sql(check_in)}) AS INTEGER)"
