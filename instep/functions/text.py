"""Cleaning functions for manually entered text. Only U+0020 counts as a space, and invalid input never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Supported date formats, each mapped to a regex that the whole input must match.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "dd/MM/yyyy": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text."""
    return F.lower(F.trim(text))


def code_or_unknown(text: Column) -> Column:
    """Return the normalized code, or 'unknown' if it is null or empty."""
    return F.coalesce(F.nullif(normalize_text(text), F.lit("")), F.lit(UNKNOWN))


def tidy_spaces(text: Column) -> Column:
    """Trim text and collapse repeated spaces, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(text), " {2,}", " "), F.lit(""))


def email_or_null(text: Column) -> Column:
    """Return the normalized email if it has no spaces and exactly one '@' with text on both sides, otherwise null."""
    address = normalize_text(text)
    return F.when(address.rlike(r"\A[^@ ]+@[^@ ]+\z"), address)


def date_or_null(text: Column, earliest_year: int = 1900) -> Column:
    """Parse a date using ``DATE_FORMATS``; return null if it is malformed, invalid or before ``earliest_year``."""
    candidates = [
        F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        for fmt, pattern in DATE_FORMATS.items()
    ]
    parsed_date = F.coalesce(*candidates)
    return F.when(F.year(parsed_date) >= earliest_year, parsed_date)
