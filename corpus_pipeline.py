"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the columns of `docs`. The first stage drops null and empty texts, and the second drops rows with a
null or duplicate id, as described in `bookloom.llm.corpus.deduplicate_by_doc_id`. A null source is treated as
a separate source when mixing. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookloom.llm import bpe, exact_dedup, mixing, near_dedup, quality
from bookloom.llm.corpus import read_corpus, read_labels, stored
from bookloom.llm.jobs import MAX_REPEATS, MIX_BUDGET, SOURCE_WEIGHTS, WORD_TOKENIZER
from bookloom.llm.pieces import get_default_tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and a model fitted on documents labelled as high quality."""
    high_quality_labels = read_labels(spark, sf_dir).filter("quality = 1")
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, high_quality_labels)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, where documents are linked by a shingle similarity of at least 0.8."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Repeated documents keep their `doc_id`."""
    return mixing.mix_sources(
        docs,
        mixing.compute_sampling_rates(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, packed as little-endian 32-bit integers, along with the decoded text."""
    return bpe.encode_and_decode(
        docs,
        get_default_tokenizer_path(WORD_TOKENIZER),
        keep=("doc_id", "lang", "source"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
