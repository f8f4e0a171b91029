"""Tests for BPE encoding, decoding and token files against the `tokenizers` library. All texts are synthetic."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from bookloom.llm import bpe, jobs, pieces, token_files
from tests.llm import odd
from tests.llm.odd import create_documents_df
from tests.support import create_df, get_query_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n.,'sa1Σé\xa0\u2003\u3000\x85\u0301!",
    "  ",
    "'ll",
    "<|endoftext|>",
    "the",
    "ab" * 40,
]


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def tokenizer(request):
    """Return a tokenizer file's path, plus the reference `Tokenizer` and the `bpe.Vocabulary` loaded from it."""
    path = pieces.get_default_tokenizer_path(request.param)
    return (
        path,
        Tokenizer.from_file(path),
        bpe.Vocabulary(Path(path).read_text(encoding="utf-8")),
    )


def encode_with_reference(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
        ).map("".join),
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(tokenizer, texts):
    _, reference, vocabulary = tokenizer
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_with_reference(reference, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(row, False) for row in ids.to_pylist()
    ]


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    path, reference, _ = tokenizer
    monkeypatch.setattr(bpe, "CACHE_BYTES", 2000)
    vocabulary = bpe.Vocabulary(Path(path).read_text(encoding="utf-8"))
    for text in map(odd.prose, [1, 2, 1, 3]):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            encode_with_reference(reference, text)
        ]


def test_encodes_and_decodes_each_edge_case_row(spark, tokenizer):
    path, reference, _ = tokenizer
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark), path), path, keep=["doc_id", "ids"]
    )
    encoded_rows = [
        (doc_id, encode_with_reference(reference, text)) for doc_id, text in odd.ROWS
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, False)) for doc_id, ids in encoded_rows
    ]
    assert Counter(map(repr, collect_sorted_rows(decoded_df))) == Counter(
        map(repr, expected)
    )
    invalid_ids_df = create_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 200])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_sorted_rows(bpe.decode(invalid_ids_df, path)) == [
        (1, ""),
        (2, reference.decode([64, 200])),
    ]
    assert bpe.encode_and_decode(create_documents_df(spark, []), path).collect() == []


def test_round_trip_digests_match_reference_on_sample_data(
    spark, sample_dir, sample_texts
):
    reference = Tokenizer.from_file(
        pieces.get_default_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = encode_with_reference(reference, text)
        payloads = np.array(ids, "<u4"), reference.decode(ids, False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(jobs.audit_bpe_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("rows", [odd.ROWS, []], ids=["odd", "empty"])
def test_token_files_contain_all_rows_in_order_with_contiguous_offsets(
    spark, tmp_path, rows
):
    path = pieces.get_default_tokenizer_path(jobs.BYTE_TOKENIZER)
    token_files.write_token_files(
        create_documents_df(spark, rows), str(tmp_path), path, end_id=2
    )
    reference = Tokenizer.from_file(path)
    result_rows = (
        token_files.read_token_files(spark, str(tmp_path)).sort("start").collect()
    )
    assert Counter((row.doc_id, *row.ids) for row in result_rows) == Counter(
        (doc_id, *encode_with_reference(reference, text), 2) for doc_id, text in rows
    )
    assert [row.doc_id for row in result_rows[1:]] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start + row.n_tokens for row in result_rows] == np.cumsum(
        [len(row.ids) for row in result_rows]
    ).tolist()


def test_token_files_have_stripes_indexes_and_bloom_filters(
    spark, sample_dir, sample_texts, tmp_path
):
    path = pieces.get_default_tokenizer_path(jobs.BYTE_TOKENIZER)
    lines = dict(
        enumerate(
            line
            for text in sample_texts.values()
            for line in text.splitlines(keepends=True)
        )
    )
    token_files.write_token_files(
        create_documents_df(spark, lines.items()),
        str(tmp_path),
        path,
        2,
        1 << 16,
        n_shards=2,
    )
    part_files = sorted(tmp_path.glob("tokens/*.orc"))
    readers = [orc.ORCFile(part_file) for part_file in part_files]
    assert all(
        reader.nstripes > 1 and reader.row_index_stride == 1000 for reader in readers
    )
    assert [
        doc_id
        for reader in readers
        for doc_id in reader.read(["doc_id"])[0].to_pylist()
    ] == sorted(lines)

    jvm_apache = spark._jvm.org.apache
    options = jvm_apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm_apache.orc.OrcFile.createReader(
        jvm_apache.hadoop.fs.Path(str(part_files[0])), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert all(kind in footer for kind in ("BLOOM_FILTER", "ROW_INDEX", "DIRECT_V2"))

    tokens_df = token_files.read_token_files(spark, str(tmp_path))
    reference = Tokenizer.from_file(path)
    start = 0
    expected = []
    assert "EqualTo(doc_id,7)" in get_query_plan(tokens_df.filter("doc_id = 7"))
    for doc_id, text in lines.items():
        ids = np.array([*encode_with_reference(reference, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(token_files.with_checksums(tokens_df)) == expected
