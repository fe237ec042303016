"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times are month/day/year hour:minute; month, day and hour may lack
# a leading zero, minutes always have two digits, e.g. 3/7/2018 9:05.  The
# whole text must match: \z, unlike $, also refuses a trailing line break.
PURCHASE_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


def parse_purchase_time(text: Column) -> Column:
    """Zone-less timestamp of ``M/D/YYYY H:MM`` text; NULL when the text names no real time.

    The text is checked against the pattern once; a matching text splits on
    its separators into exactly the five fields, which are handed to
    ``try_make_timestamp_ntz``, so 2/30, month 13, hour 24 or year 0 give NULL and the
    session time zone plays no part.  Two regular-expression passes per row
    instead of one per field.
    """
    fields = F.split(text, "[/ :]")
    month, day, year, hour, minute = [fields.getItem(i).cast("int") for i in range(5)]
    return F.when(
        text.rlike(PURCHASE_TIME_PATTERN) & (year >= 1),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def unreadable_reason(text: Column) -> Column:
    """Why a purchase time cannot be read; NULL when it can."""
    return (
        F.when(text.isNull(), F.lit("missing purchase_date"))
        .when(F.trim(text) == "", F.lit("empty purchase_date"))
        .when(~text.rlike(PURCHASE_TIME_PATTERN), F.lit("unreadable purchase_date"))
        .when(parse_purchase_time(text).isNull(), F.lit("impossible purchase_date"))
    )


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def months_between_index(later_month: Column, first_month: Column) -> Column:
    """12 x year difference + month difference + 1: 1 for the first month itself."""
    return (
        (F.year(later_month) - F.year(first_month)) * 12
        + (F.month(later_month) - F.month(first_month))
        + 1
    ).cast("int")
