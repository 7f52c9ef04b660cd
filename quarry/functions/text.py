"""String-cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A typed amount: optional minus, digits, optional point and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Text amount to double: trim, drop thousands commas, then accept only a plain
    signed decimal; anything else (NA, empty, '?', '12..50') is null."""
    s = F.regexp_replace(F.trim(_c(c)), ",", "")
    return F.when(s.rlike(AMOUNT_PATTERN), s.cast("double"))


def clean_level(c: Column | str) -> Column:
    """Trim surrounding blanks and upper-case a categorical level."""
    return F.upper(F.trim(_c(c)))


def clean_item(c: Column | str) -> Column:
    """Trim and lower-case an item name."""
    return F.lower(F.trim(_c(c)))


def clean_free_text(c: Column | str) -> Column:
    """Runs of characters other than letters, digits and spaces become one space;
    the result is trimmed, inner space runs collapsed and lower-cased."""
    s = F.regexp_replace(_c(c), r"[^\p{L}\p{N} ]+", " ")
    s = F.regexp_replace(F.trim(s), " +", " ")
    return F.lower(s)


def words(c: Column | str) -> Column:
    """Space-separated non-empty pieces of a cleaned string."""
    return F.filter(F.split(_c(c), " "), lambda w: w != F.lit(""))
