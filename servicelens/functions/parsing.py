"""Parsing of typed-in values: day-first dates, repair costs, repair durations, calendar fields.

Every parser is a null-on-failure Column expression (``try_`` forms), so a bad
value never fails a job under ANSI mode and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from servicelens.functions.text import strip

# Accepted date text, after stripping outer white space:
#   d/M/yyyy, optionally followed by H:mm or H:mm:ss (day first, 1-2 digit day and month)
#   yyyy-MM-dd, optionally followed by HH:mm:ss
# Hours run 0-23, minutes and seconds 0-59; the calendar date is checked when parsed.
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}(?: ([01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}(?: ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"

# Accepted cost text, after stripping: optional sign, ASCII digits with an optional
# decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Cost type: four decimal places, wide enough for any typed amount.
COST_TYPE = "decimal(19,4)"
# Sum type of costs: 10 more integer digits, so totals never overflow.
SPEND_TYPE = "decimal(29,4)"


def parse_timestamp(c: Column) -> Column:
    """Read typed date text as a TIMESTAMP_NTZ; anything else is null.

    The text's shape (with valid clock ranges) is checked first; day-first text is
    then written as ISO text and cast, so impossible dates such as 31/02/2024 give
    null rather than rolling over.  No time zone is involved at any step.  The
    expression is small on purpose: the JVM does not compile very large generated
    methods, and rows then take many times as long.
    """
    text = strip(c)
    iso = F.regexp_replace(text, r"^(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    return F.when(text.rlike(f"{DAY_FIRST_PATTERN}|{ISO_PATTERN}"), iso.try_cast("timestamp_ntz"))


def cost_value(c: Column) -> Column:
    """Typed cost text as DECIMAL(19,4), or null when it is not a number that fits.

    Accepts an optional sign and exponent ('1e3' is 1000) and rounds to four
    places.  Thousands separators, currency signs, 'NaN' and trailing letters
    are not numbers.
    """
    text = strip(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(COST_TYPE))


def parse_cost(c: Column) -> Column:
    """Typed cost as DECIMAL(19,4); null, junk and overflowing values count as 0. Negatives stay."""
    return F.coalesce(cost_value(c), F.lit(0).cast(COST_TYPE))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, from its calendar parts only.

    Differences of these values never depend on the session time zone, not
    even for wall-clock times that a zone skips when clocks move forward.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    whole_minutes = days * 1440 + F.hour(ts) * 60 + F.minute(ts)
    second_micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return whole_minutes * 60_000_000 + second_micros


def micros_between(start: Column, end: Column) -> Column:
    """Elapsed microseconds between two zone-less timestamps; null when either is null."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def repair_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from start to end; 0 when negative, null when either is null."""
    # The parts of an interval are cut towards 0, so a negative one gives no positive days.
    days = F.extract(F.lit("DAY"), end - start).cast("bigint")
    return F.when(days < 0, F.lit(0).cast("bigint")).otherwise(days)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, English month label such as 'Sep-25', and first day of the month."""
    return {
        "year": F.year(ts).cast("int"),
        "month_label": F.date_format(ts, "MMM-yy"),
        "month_start": F.trunc(ts.cast("date"), "month"),
    }
