"""Helpers for rounding numbers and parsing quantities such as ``2.5g``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, raise_error, replace, trim, when

from pantrylens.functions import ColumnOrName

# Stricter than Spark's cast, which also accepts "NaN", "1e3", "3d" and tab-padded numbers.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def round_to_long(number: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties away from zero. A plain cast would truncate."""
    return F.round(number).cast("long")


def parse_quantity(text: ColumnOrName, unit: str, strict: bool = False) -> Column:
    """Parse a quantity as a double after removing all ``unit`` occurrences and trimming spaces.

    Invalid values return null, or fail the job if ``strict`` is set.
    """
    return _extract_numeric_string(text, unit, strict).cast("double")


def parse_integer_quantity(
    text: ColumnOrName, unit: str, strict: bool = False
) -> Column:
    """Parse like :func:`parse_quantity`, then round as a decimal with ties away from zero."""
    return (
        _extract_numeric_string(text, unit, strict)
        .try_cast("decimal(38,0)")
        .try_cast("long")
    )


def _extract_numeric_string(text: ColumnOrName, unit: str, strict: bool) -> Column:
    stripped = trim(replace(text, lit(unit)))
    numeric_string = when(stripped.rlike(DECIMAL_PATTERN), stripped)
    if strict:
        error_message = format_string("Unreadable quantity: '%s'", text)
        numeric_string = numeric_string.when(
            stripped.isNotNull(), raise_error(error_message)
        )
    return numeric_string
