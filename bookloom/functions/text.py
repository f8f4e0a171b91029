"""Cleaning and normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    split,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder strings that represent a missing value (case-insensitive).
NULL_PLACEHOLDERS = ("", "n/a", "none")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each run of internal whitespace to a single space."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def clean(text: Column | str) -> Column:
    """Normalize whitespace and convert placeholders such as `n/a` to null."""
    return regexp_substr(
        squeeze(text), lit(rf"(?i)^(?!(?:{'|'.join(NULL_PLACEHOLDERS)})\z).+")
    )


def digits(text: Column | str) -> Column:
    """Extract the ASCII digits from the text, or return null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalize each space-separated word; hyphens and apostrophes are not word boundaries.

    An initial whose uppercase form has multiple characters, such as the German sharp s (U+00DF), is left
    unchanged to keep the function idempotent.
    """

    def capitalize(word: Column) -> Column:
        initial = substring(word, 1, 1)
        upper_initial = upper(initial)
        rest = lower(substr(word, lit(2)))
        return concat(
            when(length(upper_initial) == 1, upper_initial).otherwise(initial), rest
        )

    return array_join(transform(split(text, " "), capitalize), " ")
