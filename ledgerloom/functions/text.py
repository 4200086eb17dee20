"""Clean and normalise text from statement exports."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

# The export's font uses the Latin letter kra (U+0138) in place of Cyrillic ka.
KRA, KA = "ĸ", "к"
# Maps variant letters to the canonical form used for text matching.
VARIANT_LETTERS = {KRA: KA, "ё": "е"}


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace, including non-breaking spaces, into a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def repair_text_artifacts(text: Column) -> Column:
    """Replace kra with ka, and remove the space before a comma or after a hyphen. Expects single-spaced text."""
    return _apply_replacements(text, {KRA: KA, " ,": ",", "- ": "-"})


def clean_text(text: Column) -> Column:
    """Clean text for storage: collapse whitespace, trim and repair artifacts, preserving case. Null becomes ''."""
    return repair_text_artifacts(trim(normalise_whitespace(coalesce(text, lit("")))))


def normalise_letters(text: Column) -> Column:
    """Convert text to lower case and replace variant letters with their canonical form."""
    return _apply_replacements(lower(text), VARIANT_LETTERS)


def normalise_token(text: Column) -> Column:
    """Normalise a word for comparison with titles and labels. Null becomes ''."""
    return normalise_letters(
        regexp_replace(coalesce(text, lit("")), r"(?U)^\s+|\s+\z", "")
    )


def match_token(text: Column, tokens: list[str]) -> Column:
    """Return the normalised word if it matches one of ``tokens``, otherwise null.

    Few words match, so a single regex pre-filters them and only the matches are normalised.
    """
    char_classes = str.maketrans(
        {
            canonical: f"[{canonical}{variant}]"
            for variant, canonical in VARIANT_LETTERS.items()
        }
    )
    token_pattern = "|".join(
        re.escape(token).translate(char_classes) for token in tokens
    )
    return when(
        text.rlike(rf"(?iU)^\s*+(?:{token_pattern})\s*\z"), normalise_token(text)
    )


def distinct_non_empty(values: Column) -> Column:
    """Remove empty strings and duplicates from an array, preserving first-occurrence order."""
    return array_distinct(array_remove(values, ""))


def null_if_empty(text: Column) -> Column:
    """Convert an empty string to null."""
    return nullif(text, lit(""))


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
