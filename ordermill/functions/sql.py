"""DuckDB SQL versions of the value-level rules, used by the ``sql`` modules to define each job's result."""

from __future__ import annotations


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\p{Z}\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_blank(text: str) -> str:
    """Return SQL that checks whether the text is null, empty or only ASCII spaces."""
    return f"({text} IS NULL OR regexp_full_match({text}, ' *'))"


def code(currency: str = "currency") -> str:
    """Return SQL for the stripped, upper-cased currency code, or null if blank."""
    return f"nullif(upper({strip(currency)}), '')"


def status(text: str = "status") -> str:
    """Return SQL for the stripped, lower-cased status, or null if blank."""
    return f"nullif(lower({strip(text)}), '')"


def extract_digits(phone: str = "phone") -> str:
    """Return SQL for the digits of a phone number, or null if it has none."""
    return rf"nullif(regexp_replace({phone}, '\P{{Nd}}', '', 'g'), '')"


def normalize_email(email: str = "email") -> str:
    """Return SQL for the stripped email, or null if it is blank or ``nan``."""
    return f"CASE WHEN lower({strip(email)}) NOT IN ('', 'nan') THEN {strip(email)} END"


def day(text: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date, giving null if it is invalid."""
    is_iso_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({text} AS DATE) END"


def is_positive(value: str = "total_amount") -> str:
    """Return SQL that checks whether the value is a number above 0."""
    return f"coalesce({value} > 0 AND NOT isnan({value}), false)"


def to_decimal(value: str) -> str:
    """Return SQL that casts an amount to a decimal."""
    return f"{value}::DECIMAL(28, 6)"


def convert_amount(amount: str, rate: str) -> str:
    """Return SQL that multiplies the amount by the rate and rounds to cents."""
    return f"round({amount}::DECIMAL(20, 6) * {rate}::DECIMAL(18, 10), 2)::DOUBLE"


def round_to_cents(total: str) -> str:
    """Return SQL that rounds a decimal total to cents, treating null as 0."""
    return f"round(coalesce({total}, 0), 2)::DOUBLE"
