"""Column expressions for cleaning phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import strip

# Default value for a missing email in the customer dimension.
EMAIL_PLACEHOLDER = "unknown@domain.com"


def standardize_phone(phone: Column | str = "phone") -> Column:
    """Keep only a phone number's Unicode decimal digits, without converting them to ASCII; null if it has none."""
    return F.nullif(F.regexp_replace(phone, r"\P{Nd}+", ""), F.lit(""))


def phone_shape(phone: Column | str = "phone") -> Column:
    """Return a phone number's format mask: each digit becomes ``9`` and each run of letters a single ``A``."""
    return F.regexp_replace(F.regexp_replace(phone, r"\p{L}+", "A"), r"\p{Nd}", "9")


def normalize_email(email: Column | str = "email") -> Column:
    """Return the stripped email, or null if it is blank or ``nan``, which exports use for missing values."""
    stripped = strip(email)
    return F.when(~F.lower(stripped).isin("", "nan"), stripped)


def fill_missing_email(
    email: Column | str = "email", placeholder: str = EMAIL_PLACEHOLDER
) -> Column:
    """Return the normalized email, or the placeholder if it is missing. Addresses are not validated."""
    return F.coalesce(normalize_email(email), F.lit(placeholder))
