"""Expressions for dates, calendar periods and UTC timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_format,
    lit,
    month,
    regexp_replace,
    rpad,
    timestamp_add,
    translate,
    trunc,
    unix_micros,
    when,
    year,
)

# Statements format dates as dd.MM.yyyy.
PRINTED_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z"


def is_date(text: Column) -> Column:
    """Check whether the text matches the statement date format, even if the date is invalid. False for null."""
    return coalesce(text.contains(".") & text.rlike(PRINTED_DATE_PATTERN), lit(False))


def parse_date(text: Column) -> Column:
    """Parse a statement date; null unless the entire text is one valid calendar date."""
    iso_text = regexp_replace(text, PRINTED_DATE_PATTERN, "$3-$2-$1")
    return when(is_date(text) & ~text.endswith(".0000"), iso_text.try_cast("date"))


def month_start(date: Column | str = "txn_date") -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def year_month(date: Column | str = "txn_date") -> Column:
    """Return the date's month as a yyyyMM integer, such as 202403."""
    return year(date) * 100 + month(date)


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date) * 12 + month(date) - 1


def enclosing_periods(date: Column | str) -> Column:
    """Return the labels of the periods that contain the date, such as ['2024-03', '2024', 'all']."""
    return array(date_format(date, "yyyy-MM"), date_format(date, "yyyy"), lit("all"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return _to_utc_ntz(instant).cast("date")


def iso_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, omitting microseconds when they are zero."""
    text = translate(_to_utc_ntz(instant).cast("string"), " ", "T")
    padded = rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    return concat(when(text.contains("."), padded).otherwise(text), lit("+00:00"))


def _to_utc_ntz(instant: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )
