"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from bookloom.sources.tables import SCHEMAS

# All people, contacts and bookings built by these helpers are synthetic test data.
RECEIVED_AT = datetime(2026, 1, 5, 9, 30)


def make_booking_row(
    booking_id,
    customer_id,
    package_id,
    day,
    price="100",
    status="completed",
    recorded=None,
    notes=None,
):
    session_date = date.fromisoformat(day)
    recorded_at = datetime.fromisoformat(recorded or day)
    return (
        booking_id,
        customer_id,
        package_id,
        session_date,
        Decimal(price),
        status,
        recorded_at,
        notes,
    )


def make_staging_row(
    row_no,
    booking_id,
    batch=1,
    file="a.xlsx",
    sheet="S",
    received=RECEIVED_AT,
    **overrides,
):
    """Build a staging row from valid defaults and the given overrides."""
    row = {
        "name": "Ana Cruz",
        "email": None,
        "phone": None,
        "day": "2026-01-10",
        "package": "solo",
    }
    row |= {"addons": None, "price": "100", "status": "completed"} | overrides
    row["day"] = row["day"] and date.fromisoformat(row["day"])
    row["price"] = row["price"] and Decimal(row["price"])
    return batch, file, sheet, row_no, received, booking_id, *row.values()


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows. `schema` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema),
        StructType.fromDDL(SCHEMAS.get(schema, schema)),
    )


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows as Parquet tables and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect_duckdb(data_dir: str, **results: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables and any `results` registered as views."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, df in results.items():
        conn.register(name, df.toArrow())
    return conn


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def copy_with_replaced_tables(data_dir: str, output_dir: Path, **queries: str) -> str:
    """Copy a data directory, replacing each named table with the result of its SQL query."""
    output_dir.mkdir(parents=True, exist_ok=True)
    conn = connect_duckdb(data_dir)
    for name in SCHEMAS:
        conn.sql(queries.get(name, f"FROM {name}")).write_parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples. Float columns are compared last so rounding error doesn't affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on the same tables."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(actual, expected)


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX file in memory. Each sheet is either a list of rows (None omits a cell) or raw row XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*rels: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{rels_ns}/{kind}" Target="{path}"/>'
            for n, (kind, path) in enumerate(rels)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    # Number the parts in reverse, as if the tabs were reordered, so readers must resolve sheets via the relationships.
    sheet_parts = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", path) for path in sheet_parts),
            ("sharedStrings", "/xl/s.xml"),
        ),
        "xl/s.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for part, rows in zip(sheet_parts, sheets.values()):
        xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(n, values) for n, values in enumerate(rows, start=1)
            )
        )
        parts[f"xl/{part}"] = (
            f"<worksheet {main_xmlns}><sheetData>{xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
