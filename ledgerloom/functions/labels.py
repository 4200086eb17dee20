"""Parse ledger labels, and check which of them are valid dimension member names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from ledgerloom.functions.text import normalise_letters, distinct_non_empty

# Delimiters between the names in a multi-valued cell.
CATEGORY_SEPARATOR = ", "
ENVELOPE_SEPARATOR = " → "
# A category must start with one of these letters to become a dimension member. Ё is outside both ranges.
CAPITAL_START_PATTERN = "^[A-ZА-Я]"


def primary_category(category: Column | str = "category") -> Column:
    """Return the first of a row's categories, untrimmed."""
    return substring_index(category, CATEGORY_SEPARATOR, 1)


def split_names(label: Column | str, separator: str) -> Column:
    """Split a label into distinct, trimmed, non-empty names, preserving their order."""
    return distinct_non_empty(transform(split(label, rf"\Q{separator}\E"), trim_name))


def trim_name(name: Column) -> Column:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return trim(name)


def is_padded(name: Column) -> Column:
    """Check whether the name starts or ends with a space."""
    return name.startswith(" ") | name.endswith(" ")


def is_single_name(name: Column) -> Column:
    """Check that the label is non-null and has no comma, which would make it a list."""
    return name.isNotNull() & ~name.contains(",")


def is_capitalised(name: Column) -> Column:
    """Check whether the untrimmed label starts with a capital; others are treated as fragments of wrapped cells."""
    return name.rlike(CAPITAL_START_PATTERN)


def folded_name(name: Column) -> Column:
    """Normalise a name to lower-case Latin and Russian letters and digits, for matching spelling variants."""
    return regexp_replace(normalise_letters(name), "[^a-zа-я0-9]+", "")


def owner_folder(source_file: Column) -> Column:
    """Return an object key's top-level folder, which identifies its owner, or '' if it has no folder."""
    return when(
        source_file.contains("/"), substring_index(source_file, "/", 1)
    ).otherwise("")
