"""End-to-end load tests covering output tables, idempotency and recovery after an interruption.

All people and bookings here are synthetic.
"""

from collections import Counter
from decimal import Decimal

import pytest

from bookloom.etl import batches, staging
from bookloom.plans import (
    accounts,
    loads,
    loads_sql,
    reports,
    sales,
    spreadsheets,
    spreadsheets_sql,
)
from bookloom.sources.store import Replace, Store
from tests import awkward
from tests.support import (
    RECEIVED_AT,
    make_booking_row,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    make_staging_row,
    build_workbook,
    write_tables,
)

HEADERS = ["Ref", "Name", "E-mail", "Date", "Package", "Add-ons", "Total"]


@pytest.fixture
def uploads_dir(spark, tmp_path):
    first_batch_rows = [
        HEADERS,
        [1, "  ana   cruz ", "ANA@Example.com", "2024-01-05", "Solo", "print", 350],
        [2, "Ben Diaz", "n/a", "1/20/2024", "Trio", "none", "$1,250.50"],
        [None, " "],
        [3, "Cy Eng", "cy@example.com", "2024-02-30", "Duo", None, 500],
        [4, None, None, "2024-02-10", "Family", None, -5],
    ]
    second_batch_rows = [
        HEADERS,
        [
            1,
            "Ana Cruz",
            "ana@example.com",
            45296,
            "Solo",
            "print x2; frame; print",
            570,
        ],
    ]
    return write_tables(
        tmp_path / "data",
        workbooks=[
            ("z.xlsx", 1, RECEIVED_AT, build_workbook({"S": first_batch_rows})),
            ("a.xlsx", 2, RECEIVED_AT, build_workbook({"S": second_batch_rows})),
            ("failed.xlsx", 2, RECEIVED_AT, b""),
        ],
        column_aliases=awkward.COLUMN_ALIASES[:4] + awkward.COLUMN_ALIASES[5:],
        customers=[(10, "Ana", "ana@example.com", None, "individual")],
        packages=[("solo", "portrait", Decimal("300"))],
        addons=[("print", Decimal("50"))],
        bookings=[
            make_booking_row(2, 10, "solo", "2023-01-01", notes="old"),
            make_booking_row(9, 11, "solo", "2023-01-01"),
        ],
        booking_addons=[
            (2, "print", 1, None),
            (9, "print", 1, None),
            (9, "print", 1, None),
        ],
    )


def test_per_file_report_matches_sql_over_extracted_cells(spark, sample_dir):
    conn = connect_duckdb(
        sample_dir, extracted=spreadsheets.extract_workbooks(spark, sample_dir)
    )
    conn.sql(f"""CREATE OR REPLACE VIEW sheet_rows AS
            SELECT batch_id, source_file, sheet, row_no, list(struct_pack(heading, cell_text) ORDER BY col_no) AS cells
            FROM extracted JOIN workbooks USING (source_file) GROUP BY ALL;
            CREATE TABLE typed AS SELECT *, NULL AS received_at FROM ({spreadsheets_sql.TYPED_ROWS});
            CREATE OR REPLACE VIEW staging_bookings AS FROM typed""")
    expected = conn.sql(
        f"""SELECT source_file, count(t.row_no), count(t.row_no) - count(v.row_no), count(v.row_no) - count(w.row_no),
                   count(w.row_no), count(b.booking_id), coalesce(sum(w.total_price), 0)
            FROM workbooks LEFT JOIN typed t USING (source_file)
            LEFT JOIN ({loads_sql.VALID_ROWS}) v USING (source_file, sheet, row_no)
            LEFT JOIN ({loads_sql.LATEST_VALID_ROWS}) w USING (source_file, sheet, row_no)
            LEFT JOIN bookings b ON b.booking_id = w.booking_id GROUP BY 1 ORDER BY 1"""
    )
    assert (
        collect_sorted_rows(
            loads.run_booking_etl(spark, sample_dir).drop("batch_id", "readable")
        )
        == expected.fetchall()
    )


@pytest.mark.parametrize(
    "step, tables",
    [
        (loads.resolve_customers, ["customers"]),
        (loads.extend_catalogs, ["packages", "addons"]),
        (loads.upsert_booking_addons, ["booking_addons"]),
    ],
)
def test_load_step_is_idempotent(spark, awkward_dir, store, step, tables):
    step(spark, awkward_dir, out=store.root)
    step(spark, awkward_dir, out=store.root)
    store_v1, store_v2 = (Store(spark, store.root, version) for version in (1, 2))
    assert all(
        collect_sorted_rows(store_v1.read(table))
        == collect_sorted_rows(store_v2.read(table))
        for table in tables
    )


def test_restaging_overwrites_only_that_batch(spark, store):
    store.publish(
        staging.plan_batch_staging(
            create_df(
                spark,
                [make_staging_row(2, 1), make_staging_row(2, 2, batch=2)],
                "staging_bookings",
            )
        )
    )
    store.publish(
        staging.plan_batch_staging(
            create_df(spark, [make_staging_row(3, None, batch=2)], "staging_bookings")
        )
    )
    staged_df = store.read(staging.STAGING_TABLE).select("batch_id", "row_no", "errors")
    assert collect_sorted_rows(staged_df) == [(1, 2, []), (2, 3, ["no_id"])]


def test_restart_resumes_from_uncommitted_batch(spark, store):
    staging_df = create_df(
        spark,
        [
            make_staging_row(2, 1),
            make_staging_row(2, 2, batch=2),
            make_staging_row(2, 1, batch=3, price="5"),
        ],
        "staging_bookings",
    )
    empty_table_writes = (
        Replace(name, create_df(spark, [], name)) for name in ("bookings", "customers")
    )
    store.publish(staging.plan_batch_staging(staging_df), *empty_table_writes)

    assert batches.apply_batches(store, should_stop=lambda batch_id: batch_id == 2) == [
        1
    ]
    restarted_store = Store(spark, store.root)
    assert collect_sorted_rows(
        restarted_store.read("bookings").select("booking_id")
    ) == [(1,)]
    assert batches.apply_batches(restarted_store) == [2, 3]
    assert batches.apply_batches(restarted_store) == []
    assert collect_sorted_rows(
        restarted_store.read("bookings").select("booking_id", "total_price")
    ) == [(1, 5), (2, 100)]
    assert collect_sorted_rows(batches.read_batch_log(restarted_store)) == [
        (1, 1, 0, 1, 100),
        (2, 1, 0, 2, 200),
        (3, 0, 1, 2, 105),
    ]


def stage_with_existing_bookings(store, bookings, staging_rows):
    store.publish(
        staging.plan_batch_staging(
            create_df(store.spark, staging_rows, "staging_bookings")
        ),
        Replace("bookings", create_df(store.spark, bookings, "bookings")),
        Replace("customers", create_df(store.spark, [], "customers")),
    )


def test_apply_batches_reads_each_bookings_folder_once(store, monkeypatch):
    stage_with_existing_bookings(
        store,
        [make_booking_row(1, 7, "solo", "2025-01-05")],
        [make_staging_row(2, n, batch=n) for n in (1, 2, 3)],
    )
    read_counts = Counter()
    original_read_folders = Store.read_folders

    def spy_read_folders(self, table, folders, schema):
        read_counts.update(folders)
        return original_read_folders(self, table, folders, schema)

    monkeypatch.setattr(Store, "read_folders", spy_read_folders)
    batches.apply_batches(store)
    table_metadata = store.tables["bookings"]
    assert [
        read_counts[folder]
        for folder in table_metadata.folders + table_metadata.upserts
    ] == [1, 1, 1, 1]


def test_batch_log_totals_match_each_table_version(spark, awkward_dir, store):
    batch_log = collect_sorted_rows(
        loads.resume_interrupted_load(spark, awkward_dir, out=store.root)
    )
    latest_store = Store(spark, store.root)
    for version, entry in enumerate(
        batch_log, start=latest_store.version - len(batch_log) + 1
    ):
        bookings_df = Store(spark, store.root, version).read("bookings")
        assert (
            bookings_df.selectExpr(
                "count(customer_id + year(recorded_at))", "sum(total_price)"
            ).first()
            == entry[3:]
        )
    assert (
        latest_store.read("bookings").columns
        == create_df(spark, [], "bookings").columns
    )
    overall_kpis = (
        reports.dashboard_kpis(spark, store.root).filter("level = 'all'").first()
    )
    assert (overall_kpis.n_bookings, overall_kpis.revenue) == batch_log[-1][3:]


def test_incremental_refresh_after_one_or_two_loads_matches_full_rebuild(
    spark, tmp_path, store
):
    existing_bookings = [
        make_booking_row(n, 1, "solo", f"2025-0{n}-05") for n in (1, 2, 5, 7)
    ]
    warehouse_dir = f"{tmp_path}/warehouse"
    sales.refresh_changed_months(
        spark,
        write_tables(tmp_path / "start", bookings=existing_bookings),
        out=store.root,
    )
    for month_updates in ({2: "2025-03"}, {2: "2025-04", 5: "2025-06"}):
        for booking_id, month in month_updates.items():
            staging_rows = [
                make_staging_row(int(month[-1]), booking_id, day=f"{month}-01")
            ]
            data_dir = write_tables(
                tmp_path / month,
                bookings=existing_bookings,
                staging_bookings=staging_rows,
            )
            loads.load_staged_bookings(spark, data_dir, out=warehouse_dir)
        refreshed_df = sales.refresh_changed_months(
            spark, warehouse_dir, out=store.root
        )
        assert collect_sorted_rows(
            refreshed_df.drop("refreshed")
        ) == collect_sorted_rows(sales.month_package_popularity(spark, warehouse_dir))
        assert {row.month for row in refreshed_df.filter("refreshed").collect()} == set(
            month_updates.values()
        )


def test_merge_is_idempotent_and_later_loads_resolve_to_surviving_account(
    spark, awkward_dir, tmp_path, store
):
    def run_merge():
        report_df = accounts.merge_customer_accounts(spark, awkward_dir, out=store.root)
        merged_store = Store(spark, store.root)
        return {
            "report": collect_sorted_rows(report_df),
            **{
                name: collect_sorted_rows(merged_store.read(name))
                for name in merged_store.tables
            },
        }

    first_run = run_merge()
    assert [(row[0], *row[2:]) for row in first_run["bookings"]] == sorted(
        (row[0], *row[2:]) for row in awkward.BOOKINGS
    )
    assert [(row[0], row[-1]) for row in first_run["ignored_reviews"]] == [
        (7, "same_account"),
        (8, "unknown_account"),
    ]
    assert [row[:2] for row in first_run["overruled_reviews"]] == [(2, 4)]
    assert run_merge() == first_run
    later_load_dir = write_tables(
        tmp_path / "later",
        staging_bookings=[make_staging_row(2, 500, phone="999-0002")],
    )
    loaded_df = loads.load_staged_bookings(spark, later_load_dir, out=store.root)
    assert loaded_df.filter("booking_id = 500").first().customer_id == 2


def test_refresh_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path / "data",
        bookings=[
            make_booking_row(1, 1, "solo", "2025-01-05"),
            make_booking_row(2, 1, "duo", "2025-02-05"),
        ],
        staging_bookings=[make_staging_row(2, 2, day="2025-03-01", package="duo")],
    )
    refreshed_df = sales.refresh_changed_months(spark, data_dir, out=store.root)
    assert collect_sorted_rows(refreshed_df) == [
        ("2025-01", "solo", 1, 1.0, False),
        ("2025-03", "duo", 1, 1.0, True),
    ]
    previous_df = Store(spark, store.root, version=1).read("month_package_popularity")
    assert [
        "month=2025-01" in path
        for path in set(previous_df.inputFiles()) & set(refreshed_df.inputFiles())
    ] == [True]


def test_audit_writes_each_violation_with_its_rule(spark, awkward_dir, store):
    reports.audit_table_integrity(spark, awkward_dir, out=store.root)
    output_store = Store(spark, store.root)
    assert collect_sorted_rows(
        output_store.read("offending_bookings").select("booking_id", "rule")
    ) == [
        (7, "negative_price"),
        (10, "unknown_package"),
        (13, "unknown_package"),
        (14, "unknown_customer"),
    ]
    assert collect_sorted_rows(
        output_store.read("offending_sales").select("booking_id", "rule", "n_failed")
    ) == [
        (1, "repeated_addon", 1),
        (2, "bad_quantity", 1),
        (3, "repeated_addon", 1),
        (11, "bad_quantity", 1),
        (11, "unknown_addon", 1),
        (999, "unknown_booking", 1),
    ]
