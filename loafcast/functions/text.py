"""Parsers for ids, dates and numbers in text exports. Parsing is case-sensitive and does not trim whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that the source system writes for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

# A yyyy-MM-dd date from 1900 to 2099, optionally followed by a space or T and any suffix.
ISO_DATE_PATTERN = r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"

# A signed decimal number without exponent, unit or decimal comma.
DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,15}(?:\.[0-9]+)?\z"


def is_missing(col_name: str) -> Column:
    """Return whether the column is null or a missing-value marker. The result is never null."""
    return F.expr(f"{col_name} IS NULL OR {col_name} IN {MISSING_MARKERS}")


def missing_to_null(text: str) -> Column:
    """Replace missing-value markers with null. `text` is a column name or SQL expression."""
    return F.expr(f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END")


def parse_day(text: Column) -> Column:
    """Parse an ISO date, ignoring any time component. Return null for invalid input.

    Spark's cast parses this format and rejects invalid dates, but is too lenient without the regex check.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_quantity(text: Column) -> Column:
    """Parse a plain decimal number. Return null for anything else, such as `1,5` or `3 kg`."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
