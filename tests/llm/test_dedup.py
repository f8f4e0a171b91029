"""Tests for exact, near-duplicate and passage deduplication against brute-force references. All texts are synthetic."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from bookloom.llm import corpus, exact_dedup, jobs, jobs_sql, near_dedup, passages
from bookloom.llm.arrays import PolynomialHasher
from bookloom.llm.bag_minhash import (
    build_shingle_bags,
    compute_minhash_signatures,
    compute_similarity_matrix,
)
from bookloom.llm.corpus import deduplicate_by_doc_id, read_corpus
from bookloom.operators import joins
from tests.llm import odd, plain
from tests.llm.odd import create_documents_df, apply_random_edits, prose
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
)


def collect_cluster_ids(df):
    return {row.doc_id: row.class_id for row in df.collect()}


def collect_span_removals(df):
    return {
        row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in df.collect()
    }


def test_deduplicate_by_doc_id_keeps_one_row_per_id(spark):
    assert_same_rows(
        deduplicate_by_doc_id(create_documents_df(spark)),
        create_documents_df(spark, odd.TEXTS.items()),
    )


@pytest.mark.parametrize("max_bitmaps", [0, 100])
def test_id_filters_return_same_rows_with_bitmaps_and_shuffle_join(
    spark, monkeypatch, max_bitmaps
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
    ids = [
        boundary + offset
        for boundary in (20 - 2**63, -32_768, 0, 32_768, 2**40, 2**63 - 20)
        for offset in range(-20, 20)
    ]
    selected_ids = random.Random(0).sample(ids, 100)
    docs = create_documents_df(
        spark, [(doc_id, None) for doc_id in [*ids, None, 99_999]]
    )
    ids_df = create_df(
        spark,
        [(doc_id,) for doc_id in [*selected_ids, *selected_ids, None, 555]],
        "doc_id bigint",
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = corpus.filter_by_ids(docs, ids_df)
        unmatched_df = corpus.exclude_ids(docs, ids_df)
        assert ("SortMergeJoin" in get_query_plan(unmatched_df)) == (max_bitmaps == 0)
        assert_same_rows(matched_df, docs.filter(docs.doc_id.isin(selected_ids)))
        assert_same_rows(matched_df.union(unmatched_df), docs)


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_duplicates,
        near_dedup.near_duplicates,
        passages.remove_repeated_passages,
    ],
)
def test_empty_corpus_has_no_duplicates(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_exact_duplicates_match_reference_sql_on_sample_data(spark, sample_dir):
    expected = connect_duckdb(sample_dir, documents=read_corpus(spark, sample_dir)).sql(
        jobs_sql.EXACT_DUPLICATES_SQL
    )
    assert_same_rows(
        jobs.find_exact_duplicates(spark, sample_dir), expected.to_arrow_table()
    )


def test_fingerprint_collisions_do_not_cause_false_duplicates(spark, empty_dir):
    colliding_rows = [(20, "won"), (21, "o ne"), (22, "now"), (23, "n o w")]
    colliding_chunker = exact_dedup.Chunker(
        min_bytes=8, spacing=16, max_bytes=40, fingerprint=len
    )
    conn = connect_duckdb(
        empty_dir,
        documents=create_df(
            spark, [*odd.TEXTS.items(), *colliding_rows], odd.DOCS_SCHEMA
        ),
    )
    result_df = exact_dedup.exact_duplicates(
        create_documents_df(spark, odd.ROWS + colliding_rows), colliding_chunker
    )
    assert_same_rows(
        result_df, conn.sql(jobs_sql.EXACT_DUPLICATES_SQL).to_arrow_table()
    )


def test_insertion_changes_only_adjacent_chunks():
    content = prose(1, 20_000).encode()
    chunker = exact_dedup.Chunker()
    before = chunker.cut(content)
    after = chunker.cut(content[:5000] + b"new" + content[5000:])
    assert b"".join(before) == content and len(before) > 50
    assert len(set(after) - set(before)) <= 2


@pytest.mark.parametrize(
    "pair",
    [("a b c", "a b d"), ("a " * 7 + "b", "a " * 5 + "b b b"), ("a " * 100, "a " * 37)],
)
def test_minhash_match_rate_approximates_weighted_jaccard(pair):
    bags = build_shingle_bags(pa.array(pair), 1, PolynomialHasher())
    n_hashes = 8000
    expected = plain.weighted_jaccard(*(plain.count_shingles(text, 1) for text in pair))
    assert np.equal(
        *compute_minhash_signatures(bags, 2, n_hashes)
    ).mean() == pytest.approx(expected, abs=4 * (0.25 / n_hashes) ** 0.5)
    assert compute_similarity_matrix(bags, 2, np.array([0])).tolist() == [[1, expected]]


def test_near_duplicates_match_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    assert collect_cluster_ids(
        jobs.find_near_duplicates(spark, sample_dir)
    ) == plain.find_near_duplicate_clusters(sample_texts)


def test_skewed_buckets_preserve_clusters_across_tiles_and_passes(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_WEIGHT", 3000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    near_threshold_texts = {
        100 + n: apply_random_edits(prose(50), n, 1 + (n + 2) % 4) for n in range(120)
    }
    shared_passage_texts = {
        300 + n: f"{prose(51)} {prose(300 + n, 8 + n)}" for n in range(60)
    }
    boundary_texts = {
        400: prose(52, 44),
        401: prose(52, 54),
        402: prose(53, 43),
        403: prose(53, 54),
    }
    extra_texts = near_threshold_texts | shared_passage_texts | boundary_texts
    result_df = near_dedup.near_duplicates(
        create_documents_df(spark, [*odd.ROWS, *extra_texts.items()])
    )
    expected = plain.find_near_duplicate_clusters(odd.TEXTS | extra_texts)
    assert (expected[401], expected[403], expected[1]) == (400, 403, -5)
    cluster_ids = list(expected.values())
    assert collect_sorted_rows(result_df) == [
        (doc_id, root, cluster_ids.count(root), doc_id == root)
        for doc_id, root in sorted(expected.items())
    ]


def test_repeated_passages_match_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in plain.remove_repeated_spans(
            sample_texts, 100
        ).items()
        for n_bytes in [len(sample_texts[doc_id].encode())]
    ]
    assert (
        collect_sorted_rows(jobs.audit_repeated_passages(spark, sample_dir)) == expected
    )


def test_repeated_passages_match_brute_force_on_edge_cases(spark):
    assert collect_span_removals(
        passages.remove_repeated_passages(create_documents_df(spark))
    ) == plain.remove_repeated_spans(odd.TEXTS, 100)


@pytest.mark.parametrize("width", [2, 11])
def test_splitting_hot_anchors_does_not_change_removed_spans(spark, width):
    rng = random.Random(width)
    texts = {
        n: "".join(rng.choices("abé", k=rng.randrange(60))) for n in range(-20, 200)
    }
    result_df = passages.remove_repeated_passages(
        create_documents_df(spark, texts.items()), width, hot_segments=100
    )
    assert collect_span_removals(result_df) == plain.remove_repeated_spans(texts, width)
