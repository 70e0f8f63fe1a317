"""Convert the sentinels that tills write for missing values (0, '', 'N/A' and 1970-01-01) to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, length, rtrim, substring, when

from tillhouse.functions.times import EPOCH, timestamp_ntz_lit

# Sentinel for a missing subcategory level.
PLACEHOLDER = "N/A"


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null. Unlike ``dropna``, this treats NaN as a value."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def null_if_zero(number: Column) -> Column:
    return when(number != 0, number)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def null_if_placeholder(text: Column) -> Column:
    """Convert '' and 'N/A' to null. The match is exact, so 'n/a' is preserved."""
    return when(~text.isin("", PLACEHOLDER), text)


def null_if_epoch(timestamp: Column) -> Column:
    """Convert timestamps equal to 1970-01-01 00:00:00 to null."""
    return when(timestamp != timestamp_ntz_lit(EPOCH), timestamp)


def exceeds_max_length(text: Column, max_length: int) -> Column:
    """Return whether the text overflows ``VARCHAR(max_length)``, which ignores trailing spaces. Never null."""
    return text.isNotNull() & (length(rtrim(text)) > max_length)


def trim_excess_padding(text: Column, max_length: int) -> Column:
    """Trim trailing spaces beyond ``max_length``. Overlong text is left intact so validation can detect it."""
    return when(exceeds_max_length(text, max_length), text).otherwise(
        substring(text, 1, max_length)
    )
