"""Corpus jobs. Each runs one operator with its standard settings over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookloom.llm import (
    bpe,
    exact_dedup,
    licenses,
    main_text,
    mixing,
    near_dedup,
    passages,
    quality,
    token_files,
    toxicity,
)
from bookloom.llm.corpus import read_corpus, read_labels
from bookloom.llm.pieces import get_default_tokenizer_path
from bookloom.runtime import new_run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2.0


def find_near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster based on the weighted overlap of five-word shingles."""
    return near_dedup.near_duplicates(
        read_corpus(spark, data_dir), near_dedup.SimilarityConfig(threshold)
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as ORC files of token ids, and read back each document's position, length and checksum."""
    folder = folder or new_run_folder(spark)
    tokenizer = tokenizer or get_default_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(
        read_corpus(spark, data_dir), folder, tokenizer, end_id
    )
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and select one to keep per group."""
    return exact_dedup.exact_duplicates(read_corpus(spark, data_dir))


def audit_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of the ids and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        read_corpus(spark, data_dir),
        tokenizer or get_default_tokenizer_path(WORD_TOKENIZER),
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def audit_repeated_passages(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 100
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report how much was removed from each document."""
    deduped_df = passages.remove_repeated_passages(
        read_corpus(spark, data_dir), min_bytes
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def grade_toxicity(
    spark: SparkSession, data_dir: str, *, max_examples: int = 40_000
) -> DataFrame:
    """Train on the toxicity labels, and grade every document as non-toxic (0), mildly toxic (1) or very toxic (2)."""
    docs = read_corpus(spark, data_dir)
    labels = read_labels(spark, data_dir).selectExpr("doc_id", "toxic AS grade")
    model = toxicity.fit_toxicity_model(
        docs, labels, split_flags=2, max_examples=max_examples
    )
    return toxicity.score_toxicity(docs, model)


def judge_quality(
    spark: SparkSession, data_dir: str, *, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Score every document, keeping those that pass the quality rules and resemble the ones labelled high quality."""
    docs = read_corpus(spark, data_dir)
    positive_labels = read_labels(spark, data_dir).filter(col("quality") == 1)
    return quality.assess_quality(
        docs, quality.fit_quality_model(docs, positive_labels), min_score
    )


def find_licenses(
    spark: SparkSession, data_dir: str, *, min_coverage: float = 0.75
) -> DataFrame:
    """Detect license texts and notices in every document, with the coverage and location of each match."""
    return licenses.scan_licenses(
        read_corpus(spark, data_dir), min_coverage=min_coverage
    )


def plan_source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: float = MIX_BUDGET,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Compute how many times each document is sampled into a training mix, with source weights cycling 5, 2, 1."""
    docs = read_corpus(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.compute_sampling_rates(docs, SOURCE_WEIGHTS, budget, max_repeats)
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing markup, layout elements and per-host boilerplate."""
    return main_text.extract_main_text(read_corpus(spark, data_dir, "pages"))
