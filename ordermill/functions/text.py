"""Column expressions for normalizing whitespace, blank values and codes in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.strip removes; the highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

USD = "USD"


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def _trimmed_ascii_or_null(text: Column) -> Column:
    """Return the text if it is already trimmed ASCII, otherwise null. Lets most values skip the slow trim."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii & (text >= "!") & (F.substring(text, -1, 1) >= "!"), text)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return _trimmed_ascii_or_null(as_column(text)).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def strip_to_null(text: Column | str) -> Column:
    """Like :func:`strip`, but return null if the result is empty."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return _trimmed_ascii_or_null(as_column(text)).when(trimmed != "", trimmed)


def is_null_or_spaces(text: Column | str) -> Column:
    """Check for a missing value as the source database defines it: null, empty or only spaces (not tabs)."""
    return F.isnull(text) | (F.trim(text) == "")


def currency_code(currency: Column | str = "currency") -> Column:
    """Return the stripped, upper-cased currency code, or null if blank."""
    return F.upper(strip_to_null(currency))


def currency_code_or_usd(currency: Column | str = "currency") -> Column:
    """Return the normalized currency code, defaulting to USD if missing."""
    return F.coalesce(currency_code(currency), F.lit(USD))


def status_code(status: Column | str = "status") -> Column:
    """Return the stripped, lower-cased order status, or null if blank."""
    return F.lower(strip_to_null(status))
