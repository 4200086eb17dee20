"""Parse and aggregate monetary amounts. Amounts are parsed directly to decimals, so keys and totals are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_divide,
)

from ledgerloom.schemas import AMOUNT, TOTAL

ROUBLE = "₽"


def extract_number(text: Column) -> Column:
    """Return the first well-formed number among the segments delimited by rouble signs, or ''.

    Only digits, commas and dots are kept, so plus and minus signs are dropped. A comma is a decimal point.
    """
    cleaned = replace(
        regexp_replace(text, f"[^0-9,.{ROUBLE}]+", ""), lit(","), lit(".")
    )
    return regexp_extract(
        cleaned, rf"(?:^|{ROUBLE})([0-9]++\.?[0-9]*+|\.[0-9]++)(?:{ROUBLE}|\z)", 1
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounded to the nearest kopeck; null if it is malformed or overflows ``AMOUNT``."""
    return extract_number(text).try_cast(AMOUNT)


def total(amount: Column | str = "amount") -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would lose precision."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
