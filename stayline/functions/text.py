"""Normalization of manually entered text fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)


def email_key(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters; null if the result is empty."""
    return nullif(translate(trim(email), ascii_uppercase, ascii_lowercase), lit(""))


def phone_key(phone: Column | str) -> Column:
    """Strip non-digits from a phone number; null for placeholders with no nonzero digit."""
    return when(rlike(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]", ""))


def plain_phrase(text: Column | str) -> Column:
    """Trim and lowercase free text and collapse repeated spaces; null if the result is empty."""
    return nullif(lower(regexp_replace(trim(text), " +", " ")), lit(""))
