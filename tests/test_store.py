"""Tests for the table store: versioning, partitioning, upserts and CSV round trips."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from bookloom import runtime
from bookloom.sources import store as store_module
from bookloom.sources.store import Append, Replace, ReplacePartitions, Store, Upsert
from tests.support import create_df, get_query_plan, collect_sorted_rows

TABLE_SCHEMA = "id bigint, month string"


def test_overwrite_keeps_previous_version_readable(spark, store):
    store.save("t", create_df(spark, [(1, "a")], TABLE_SCHEMA))
    store.save("t", create_df(spark, [(2, "b")], TABLE_SCHEMA))
    store.publish(Append("t", create_df(spark, [(3, "c")], TABLE_SCHEMA)))
    assert collect_sorted_rows(Store(spark, store.root).read("t")) == [
        (2, "b"),
        (3, "c"),
    ]
    assert collect_sorted_rows(Store(spark, store.root, version=1).read("t")) == [
        (1, "a")
    ]


def test_multi_table_commit_is_atomic(spark, store):
    store.publish(
        Replace("a", spark.range(1)), Replace("b", spark.range(1)), notes={"step": 1}
    )
    failing_df = spark.range(5).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        store.publish(
            Replace("a", spark.range(5)), Replace("b", failing_df), notes={"step": 2}
        )
    reopened = Store(spark, store.root)
    assert (reopened.read("a").count(), reopened.read("b").count(), reopened.notes) == (
        1,
        1,
        {"step": 1},
    )


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_store = Store(spark, store.root)
    store.save("t", spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_store.save("t", spark.range(2))
    assert Store(spark, store.root).read("t").count() == 1


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, store):
    before_df = store.save(
        "t",
        create_df(spark, [(1, "01"), (2, "02"), (3, "03")], TABLE_SCHEMA),
        partition_by="month",
    )
    store.publish(
        ReplacePartitions(
            "t",
            create_df(spark, [(4, "02"), (5, "04")], TABLE_SCHEMA),
            "month",
            also_clear=["03"],
        )
    )
    after_df = store.read("t")
    assert collect_sorted_rows(after_df) == [(1, "01"), (4, "02"), (5, "04")]
    assert [
        "month=01" in path
        for path in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == [True]
    assert "PartitionFilters: [isnotnull(month" in get_query_plan(
        after_df.filter("month = '02'")
    )


def test_writes_respect_existing_partitioning(spark, store):
    df = create_df(spark, [(1, "01")], TABLE_SCHEMA)
    store.publish(Replace("divided", df, "month"), Replace("flat", df))
    store.publish(Append("divided", df))
    assert collect_sorted_rows(store.read("divided")) == [(1, "01")] * 2
    with pytest.raises(ValueError, match="isn't partitioned"):
        store.publish(ReplacePartitions("flat", df, "month"))


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    expected = []
    batches = [
        ([(1, "a"), (1, "b"), (2, "c"), (3, "d")], []),
        ([(1, None), (4, "e"), (4, "e")], [2]),
        ([(2, "back")], [4]),
        ([], []),
        ([(1, "merged")], [3]),
        ([(5, "f")], []),
    ]
    for rows, deleted_keys in batches:
        affected_keys = {key for key, _ in rows} | set(deleted_keys)
        keys_df = (
            create_df(spark, [(key,) for key in affected_keys], "id bigint")
            if deleted_keys
            else None
        )
        store.publish(
            Upsert("t", create_df(spark, rows, TABLE_SCHEMA), "id", keys=keys_df)
        )
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert collect_sorted_rows(Store(spark, store.root).read("t")) == sorted(
            expected
        )
    assert len(store.tables["t"].upserts) == 1


def test_small_writes_are_compacted_without_rewriting_base_data(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 2)
    base_df = create_df(spark, [(n, "old") for n in range(100)], TABLE_SCHEMA)
    store.publish(Replace("state", base_df), Replace("log", base_df))
    base_folders = store.folders("state") + store.folders("log")
    for n in range(7):
        batch_df = create_df(spark, [(n, "new")], TABLE_SCHEMA)
        keys_df = create_df(spark, [(n,), (99 - n,)], "id bigint")
        store.publish(Upsert("state", batch_df, "id", keys_df), Append("log", batch_df))
        assert (
            len(store.tables["state"].upserts) <= 2 and len(store.folders("log")) <= 3
        )
    assert store.folders("state") + store.folders("log")[:1] == base_folders
    assert collect_sorted_rows(store.read("state")) == [
        (n, "new" if n < 7 else "old") for n in range(93)
    ]
    assert store.read("log").count() == 107


def test_repeated_appends_keep_folder_count_bounded_per_partition(spark, store):
    store.publish(
        Append(
            "log",
            create_df(spark, [(-2, "quiet"), (-1, "busy")], TABLE_SCHEMA),
            "month",
        )
    )
    initial_folders = store.folders("log")
    for n in range(50):
        store.publish(Append("log", create_df(spark, [(n, "busy")], TABLE_SCHEMA)))
        assert (
            len(store.folders("log"))
            <= len(initial_folders) + store_module.MAX_APPENDED_FOLDERS
        )
    assert store.folders("log")[:2] == initial_folders
    assert sorted(collect_sorted_rows(store.read("log"))) == [(-2, "quiet")] + [
        (n, "busy") for n in range(-1, 50)
    ]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="bookings"):
        store.read("bookings")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text('",\r\n\t\\ #aé\N{CAMERA}\0', max_size=6),
        min_size=20,
        max_size=60,
    )
)
@example(
    [
        "",
        None,
        " ",
        '"',
        '""',
        "\r",
        "\n",
        "a\r\nb",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
)
def test_csv_round_trips_arbitrary_strings(spark, texts):
    df = create_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    assert collect_sorted_rows(
        Store(spark).save("t", df, file_format="csv")
    ) == collect_sorted_rows(df)


def test_csv_round_trips_typed_values_and_arrays(spark, store):
    df = create_df(
        spark,
        [
            (date(2024, 2, 29), Decimal("-0.10"), 0.1 + 0.2, True, ['a,"b"', ""]),
            (None,) * 5,
            (None, None, 1e-300, False, []),
        ],
        "day date, price decimal(28,2), share double, flag boolean, items array<string>",
    )
    assert collect_sorted_rows(
        store.save("t", df, file_format="csv")
    ) == collect_sorted_rows(df)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.get_shared_folder(spark)
    assert Store(spark).root.startswith(runtime.get_shared_folder(spark))


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)
