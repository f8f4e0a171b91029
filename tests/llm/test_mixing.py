"""Tests for source mixing and the end-to-end corpus pipeline. All texts are synthetic."""

import math
import re
from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from bookloom.llm import mixing
from bookloom.llm.corpus import stored
from tests.llm import odd, plain
from tests.llm.odd import create_documents_df
from tests.support import create_df, get_query_plan, collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    "weights, budget",
    [((5, 2, 1), 1.5), ({"hot": 1, None: 3, "é": 0.5}, 0.5), ({"hot": 1, "Z": 1}, 9)],
    ids=str,
)
def test_sources_are_sampled_to_capped_target_sizes(spark, weights, budget):
    source_names = ["hot", "hot", "hot", "Z", "a", "é", "", None, None]
    rows = [(n, "word " * (1 + n % 5), source_names[n % 9]) for n in range(9000)]
    rows += [(None, "no id", "a"), (-1, None, "blank"), rows[0]]
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(plain.words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    ordered_weights = (
        [weights.get(name, 0) for name in sorted_sources]
        if isinstance(weights, dict)
        else cycle(weights)
    )
    targets = plain.compute_mix_targets(
        source_sizes, dict(zip(sorted_sources, ordered_weights)), budget, 2
    )

    docs = create_documents_df(spark, rows, SOURCE_DOCS_SCHEMA)
    rates_df = mixing.compute_sampling_rates(docs, weights, budget, max_rate=2)
    assert dict(rates_df.select("source", "target").collect()) == pytest.approx(targets)
    mix_plan_df = mixing.plan_mix(docs, rates_df)
    assert not re.search("Python|InArrow|Pandas", get_query_plan(mix_plan_df))
    source_by_doc_id = {row[0]: row[2] for row in rows}
    sampled_sizes = Counter()
    copy_counts = Counter()
    for row in mix_plan_df.collect():
        rate = row.source_size and row.target / row.source_size
        assert (
            row.n_copies in (math.floor(rate), math.ceil(rate))
            and row.taken == row.n_copies * row.size
        )
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
        copy_counts[row.doc_id] += row.n_copies
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
    mixed_df = mixing.mix_sources(docs.repartition(5), rates_df)
    assert (
        mixed_df.columns == docs.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == copy_counts
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    create_df(
        spark, [(None, 1), (2, None)], "doc_id bigint, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (doc_id, text, None if doc_id == 3 else "web", None)
        for doc_id, text in odd.ROWS
    ]
    docs, ids_by_stage = (
        create_documents_df(spark, rows, f"{SOURCE_DOCS_SCHEMA}, lang string"),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
        )
    assert ids_by_stage[0] == [None, -(2**63), 2, 2, 3, 4, 5, 13, 14, 2**63 - 1]
    assert ids_by_stage[1] == [3, 5, 13, 14, 2**63 - 1]
    assert ids_by_stage[2] == [3, 13, 14, 2**63 - 1] == sorted(set(ids_by_stage[3]))
    assert ids_by_stage[3] == ids_by_stage[4] and ids_by_stage[3].count(3) == 2
    assert docs.where(
        "n_tokens = 0 OR length(packed_ids) != 4 * n_tokens OR decoded = ''"
    ).isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_df(spark, [], f"{SOURCE_DOCS_SCHEMA}, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
