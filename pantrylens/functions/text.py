"""Helpers for normalizing free text into join keys."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    replace,
    substring,
    substring_index,
    trim,
    upper,
)

from pantrylens.functions import ColumnOrName


def normalize_key(text: ColumnOrName, strip: str = "") -> Column:
    """Remove all occurrences of ``strip``, trim spaces and convert to uppercase.

    Tabs and non-breaking spaces are preserved.
    """
    if strip:
        text = replace(text, lit(strip))
    return upper(trim(text))


def ingredient_key(text: ColumnOrName) -> Column:
    """Normalize an ingredient name, removing the double quotes that some recipes wrap it in."""
    return normalize_key(text, strip='"')


def leading_term_key(name: ColumnOrName, keep_plain_names: bool = False) -> Column:
    """Normalize the text before the first comma, e.g. ``Flour, rye`` becomes ``FLOUR``.

    A name without a comma returns an empty string, or the full normalized name if
    ``keep_plain_names`` is set.
    """
    if keep_plain_names:
        return normalize_key(substring_index(name, ",", 1))
    return normalize_key(substring(name, 1, instr(name, ",") - 1))


def as_list(values: str | Iterable[str]) -> list[str]:
    """Convert a parameter to a list, treating a string as a single value."""
    return [values] if isinstance(values, str) else list(values)


def joined(first: ColumnOrName, separator: str, second: ColumnOrName) -> Column:
    """Concatenate two strings with a separator, returning null if either is null."""
    return concat(first, lit(separator), second)
