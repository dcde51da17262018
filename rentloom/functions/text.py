"""Normalization of text entered by landlords. Trimming removes only ASCII spaces, not tabs or non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTAL_AREA_LENGTH = 3


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_category(text: Column | str) -> Column:
    """Trim and lowercase a category label, returning null if it is blank."""
    return F.lower(blank_to_null(text))


def normalize_postal_code(text: Column | str) -> Column:
    """Uppercase a postal code and remove its spaces, without validating it. Blank input yields an empty string."""
    return F.upper(F.replace(text, F.lit(" "), F.lit("")))


def postal_fsa(postal_code: Column | str) -> Column:
    """Extract the forward sortation area (FSA) from a normalized postal code, or null if the code is too short."""
    return F.when(
        F.length(postal_code) >= POSTAL_AREA_LENGTH,
        F.substring(postal_code, 1, POSTAL_AREA_LENGTH),
    )


def distinct_terms(text: Column | str, min_letters: int = 3) -> Column:
    """Tokenize text into distinct lowercase terms of at least ``min_letters`` Unicode letters."""
    pattern = rf"\p{{L}}{{{min_letters},}}"
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0))


def parse_price(text: Column | str) -> Column:
    """Parse a price such as ``$1,250.00`` as a double. Return null for non-numeric text and for zero."""
    numeric_text = F.regexp_extract(
        F.translate(text, "$, ", ""), r"\A[0-9]+(?:\.[0-9]+)?\z", 0
    )
    price = numeric_text.try_cast("double")
    return F.when(price > 0, price)
