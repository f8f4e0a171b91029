"""Tests for text cleaning, parsing and random draws. All names and values are synthetic."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from bookloom.functions import text
from bookloom.functions.draws import uniform
from bookloom.functions.measures import last_month_before_cutoff, month_start
from tests.support import create_df


def apply_column_function(spark, func, values):
    df = create_df(spark, [(value,) for value in values], "typed string")
    return dict(df.select("typed", func("typed")).collect())


def test_clean_collapses_whitespace_and_nulls_placeholders(spark):
    expected = {
        " a\t\n b\N{NO-BREAK SPACE}": "a b",
        "N/A": None,
        " nOnE ": None,
        "": None,
        None: None,
        "none 2": "none 2",
    }
    assert apply_column_function(spark, text.clean, expected) == expected


def test_strip_and_squeeze_use_same_whitespace_characters(spark):
    chars = [chr(code_point) for code_point in range(1, 0x3100)]
    for func in (text.strip, text.squeeze):
        removed_chars = {
            char
            for char, result in apply_column_function(spark, func, chars).items()
            if not result
        }
        assert removed_chars == set(text.WHITESPACE_CHARS)


def test_title_case_splits_words_only_on_spaces(spark):
    expected = {
        "éLODIE o'NEIL-smith": "Élodie O'neil-smith",
        '"AL" 3RD': '"al" 3rd',
        "ßa": "ßa",
        None: None,
    }
    assert apply_column_function(spark, text.title_case, expected) == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", max_codepoint=0x2100)),
        min_size=30,
        max_size=60,
    )
)
def test_name_normalization_is_idempotent(spark, names):
    def normalize_name(column):
        return text.title_case(text.clean(column))

    normalized = list(apply_column_function(spark, normalize_name, names).values())
    assert apply_column_function(spark, normalize_name, normalized) == {
        name: name for name in normalized
    }


def test_draws_are_uniform_and_uncorrelated_across_salts(spark):
    draws_df = spark.range(100_000).select(
        uniform("a", "id").alias("a"), uniform("b", "id").alias("b")
    )
    minimum, maximum, mean, correlation = draws_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= minimum < maximum < 1
    assert abs(mean - 0.5) < 0.005 and abs(correlation) < 0.015


def test_month_arithmetic_crosses_year_boundaries():
    assert month_start(date(2025, 1, 31), -6) == date(2024, 7, 1)
    assert month_start(date(2025, 12, 2), 1) == date(2026, 1, 1)
    assert last_month_before_cutoff(date(2026, 1, 1)) == "2025-12"
