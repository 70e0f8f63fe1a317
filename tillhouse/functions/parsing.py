"""Strict parsing of cell text. Values that do not match the expected format become null.

Spark's casts alone are too lenient: they accept '1d' as a number and '2024' as a timestamp. Each cast is
therefore guarded by a regex. Leading and trailing ASCII whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Strings treated as missing values. These are the default NA markers of the pandas readers.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2})?"


def missing_to_null(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that converts missing-value markers to null in the named string columns."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return {
        name: expr(f"IF(`{name}` IN ({markers}), NULL, `{name}`)") for name in names
    }


def to_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer: '007' and '+7' give 7, but '12.0' gives null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def to_double(text: Column) -> Column:
    """Parse a decimal with an optional exponent: '.5', '4.' and '1.2E+1' are valid, but '1,5' gives null."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")


def to_time(text: Column) -> Column:
    """Parse a valid 'YYYY-MM-DD HH:MM:SS', or 'YYYY-MM-DD' for midnight, as a timestamp without time zone."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


# Converter for each non-string column type.
CONVERTERS = {"bigint": to_long, "double": to_double, "timestamp_ntz": to_time}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A\s*+{pattern}\s*+\z"), text.try_cast(data_type))
