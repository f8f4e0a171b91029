"""Parse spreadsheet rows into typed booking rows, and audit unmapped headings and unparseable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    inline,
    lit,
    lower,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from bookloom.functions import text
from bookloom.functions.constants import constant
from bookloom.functions.parsing import parse_date, parse_id, parse_price
from bookloom.sources.mapping import FIELDS, ColumnMapping

# Composite key of a spreadsheet row. It also orders a booking's versions: a greater position is a later version.
POSITION_COLUMNS = ["batch_id", "source_file", "sheet", "row_no"]

FIELD_PARSERS = {
    "booking_id": parse_id,
    "session_date": parse_date,
    "total_price": parse_price,
}
TEXT_NORMALIZERS = {
    "full_name": text.title_case,
    "email": lower,
    "phone": text.digits,
    "package_id": lower,
}


def deduplicate_by_position(df: DataFrame) -> DataFrame:
    """Return one row per position, keeping the earliest `received_at` of redelivered rows."""
    agg_funcs = {
        name: F.min if name == "received_at" else first
        for name in df.columns
        if name not in POSITION_COLUMNS
    }
    return df.groupBy(*POSITION_COLUMNS).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def map_columns(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Replace the `cells` column with the nine booking fields as raw strings.

    Each field takes the non-null cell with the highest-priority heading; ties go to the leftmost cell. The
    mapping is passed as a literal because expanding it into expressions generates a method too large for the
    JVM to compile.
    """
    tiers_per_field = constant(
        [mapping.headings(field) for field in FIELDS], "array<array<array<string>>>"
    )

    def extract_fields(headings: Column, cell_texts: Column) -> Column:
        return transform(
            tiers_per_field,
            lambda tiers: try_element_at(
                cell_texts, _find_preferred_heading_index(headings, tiers)
            ),
        )

    non_null_cells = F.filter("cells", lambda cell: cell.cell_text.isNotNull())
    headings = transform(non_null_cells, lambda cell: _normalize_heading(cell.heading))
    # Pass both arrays as lambda arguments so they are evaluated once per row instead of once per alias.
    field_values = zip_with(
        array(headings), array(non_null_cells.cell_text), extract_fields
    )[0]
    return df.withColumn("_picked", field_values).selectExpr(
        *(name for name in df.columns if name != "cells"),
        *(f"_picked[{index}] AS {field}" for index, field in enumerate(FIELDS)),
    )


def parse_fields(mapped_df: DataFrame) -> DataFrame:
    """Normalize the booking fields that are present and parse ids, dates and prices. No rows are dropped."""
    cleaned_df = mapped_df.withColumns(
        {field: text.clean(field) for field in FIELDS if field in mapped_df.columns}
    )
    converters = FIELD_PARSERS | TEXT_NORMALIZERS
    return cleaned_df.withColumns(
        {
            field: convert(field)
            for field, convert in converters.items()
            if field in mapped_df.columns
        }
    )


def audit_headings(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return each heading with its mapped field, if any, and usage counts.

    An unmapped heading with many non-empty cells indicates data that the mapping silently drops.
    """
    cell_usage = transform(
        "cells",
        lambda cell: struct(
            coalesce(_normalize_heading(cell.heading), lit("")).alias("heading"),
            (text.strip(cell.cell_text) != "").alias("filled"),
        ),
    )
    cells_df = deduplicate_by_position(
        df.select(*POSITION_COLUMNS, cell_usage.alias("cells"))
    ).select(*POSITION_COLUMNS, inline("cells"))
    sheet_counts_df = cells_df.groupBy(
        "heading", "batch_id", "source_file", "sheet"
    ).agg(count("*").alias("n_cells"), count_if("filled").alias("n_filled"))
    field_by_heading = constant(mapping.field_by_heading(), "map<string,string>")
    return sheet_counts_df.groupBy("heading").agg(
        try_element_at(field_by_heading, col("heading")).alias("field_name"),
        count("*").alias("n_sheets"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("n_filled").alias("n_filled"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def audit_unparseable_values(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the non-empty ids, dates and prices that fail to parse, with counts and the first source file."""
    cleaned_df = map_columns(df, mapping).select(
        *POSITION_COLUMNS, *(text.clean(field).alias(field) for field in FIELD_PARSERS)
    )
    parse_failures = array(
        *(
            struct(
                lit(field).alias("field_name"),
                when(parse(field).isNull(), col(field)).alias("typed_text"),
            )
            for field, parse in FIELD_PARSERS.items()
        )
    )
    unparseable_df = (
        cleaned_df.select(*POSITION_COLUMNS, inline(parse_failures))
        .filter("typed_text IS NOT NULL")
        .distinct()
    )
    return unparseable_df.groupBy("field_name", "typed_text").agg(
        count("*").alias("n_rows"),
        count_distinct("source_file").alias("n_files"),
        F.min("source_file").alias("first_file"),
    )


def _normalize_heading(heading: Column) -> Column:
    return lower(text.strip(heading))


def _find_preferred_heading_index(headings: Column, tiers: Column) -> Column:
    """Return the 1-based index of the leftmost heading in the first matching tier, or null if none matches."""

    def find_leftmost_match(tier: Column) -> Column:
        return array_min(
            array_remove(
                transform(tier, lambda heading: array_position(headings, heading)), 0
            )
        )

    return aggregate(
        tiers,
        expr("bigint(NULL)"),
        lambda acc, tier: coalesce(acc, find_leftmost_match(tier)),
    ).cast("int")
