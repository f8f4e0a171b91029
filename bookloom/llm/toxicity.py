"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, JRSS B, 1980).

Each text is represented as a sparse vector of hashed words and word stems. A single weight vector maps it to a
latent score, and ordered thresholds map that score to grades: P(grade > k) = sigmoid(score - threshold[k]).
Grade 0 is non-toxic. Weights are non-negative, so adding benign text cannot lower a document's score.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    log,
    max_by,
    struct,
    when,
    xxhash64,
)

from bookloom.llm.arrays import (
    HashMultisets,
    PolynomialHasher,
    is_letter_or_digit,
    build_list_array,
    mix64,
    lengths_to_parent_indices,
    slice_batches,
    get_utf8_buffers,
)
from bookloom.llm.corpus import (
    deduplicate_by_doc_id,
    materialize_dimension,
    stored,
    select_texts,
)
from bookloom.llm.ordinal import (
    SparseMatrix,
    compute_exceedance_probabilities,
    fit_cumulative_link,
)
from bookloom.sources import files

WORD_COUNT_SCHEMA = (
    "doc_id bigint, grade int, digest bigint, words array<bigint>, counts array<int>"
)
SCORE_SCHEMA = (
    "doc_id bigint, toxic boolean, p_toxic double, severity double, grade int"
)

# Minimum G-test statistic. About one word in 100,000 reaches it by chance.
MIN_EVIDENCE = 18.0
MIN_RATE_RATIO = 3.0

# Prefixes of these byte lengths are added as tokens for longer words, so that rare inflections share features.
STEM_BYTES = (5, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Word hashes, their weights, and the ascending thresholds between grades."""

    words: list[int]
    weights: list[float]
    thresholds: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        files.create_text_file(spark, path, json.dumps(dataclasses.asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**json.loads(files.read_text(spark, path)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    split_flags: int = 1,
    max_examples: int = 40_000,
    max_words: int = 3000,
) -> ToxicityModel:
    """Fit the model on `labels`, a table of `doc_id` and zero-based `grade`.

    Samples at most `max_examples` labeled documents by id hash and deduplicates identical texts. Null and negative
    grades are ignored, and a text with several grades takes the highest. The features are the `max_words` words
    most significantly overrepresented in toxic documents; only their per-example counts are collected to the
    driver. If there are no toxic examples, the model scores every text as non-toxic.

    For binary labels (0 or 1), `split_flags` splits the positive examples into that many equal-sized grades,
    using the score quantiles of an initial fit on the binary labels.
    """
    labeled = labels.where("doc_id IS NOT NULL AND grade >= 0").groupBy("doc_id")
    labeled = labeled.agg(F.max("grade").cast("int").alias("grade")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = materialize_dimension(
        labeled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = sampled.join_to(
        deduplicate_by_doc_id(select_texts(docs)), "doc_id", "doc_id"
    ).withColumn("digest", xxhash64("text"))
    examples = stored(examples.mapInArrow(_count_words, WORD_COUNT_SCHEMA))
    deduplicated = examples.groupBy("digest").agg(
        max_by("doc_id", struct("grade", "doc_id")).alias("doc_id")
    )
    examples = materialize_dimension(deduplicated.select("doc_id")).join_to(
        examples, "doc_id", "doc_id", "left_semi"
    )

    doc_ids, grades = (
        column.to_numpy()
        for column in examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
    )
    if not grades.any():
        return ToxicityModel([], [], [])
    word_counts = examples.selectExpr(
        "doc_id", "grade", "inline(arrays_zip(words, counts)) AS (word, n)"
    )
    vocabulary = materialize_dimension(
        _select_discriminative_words(
            word_counts, int((grades > 0).sum()), int((grades == 0).sum()), max_words
        )
    )
    entries = (
        vocabulary.join_to(word_counts, "word", "doc_id", "left_semi")
        .select("doc_id", "word", "n")
        .toArrow()
    )
    entries = entries.sort_by([("doc_id", "ascending"), ("word", "ascending")])
    words, col_indices = np.unique(entries["word"].to_numpy(), return_inverse=True)
    row_indices = np.searchsorted(doc_ids, entries["doc_id"].to_numpy())
    features = SparseMatrix(
        row_indices,
        col_indices,
        _sublinear_tf(entries["n"].to_numpy()),
        len(doc_ids),
        len(words),
    )

    weights, thresholds = fit_cumulative_link(features, grades)
    if split_flags > 1 and grades.max() == 1:
        scores = features.times(weights)
        bin_edges = np.quantile(
            scores[grades > 0], np.arange(1, split_flags) / split_flags
        )
        weights, thresholds = fit_cumulative_link(
            features, grades * (1 + np.searchsorted(bin_edges, scores))
        )
    return ToxicityModel(
        words[weights > 0].tolist(), weights[weights > 0].tolist(), thresholds.tolist()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `toxic`, `p_toxic`, `severity` and `grade` for every row, including null and duplicate ids.

    `severity` is the expected grade and `grade` is the median. `p_toxic` is the probability of a grade above 0,
    and `toxic` is true when it exceeds 0.5. A null or empty text scores the same as one with no vocabulary words.
    Other input columns are ignored, and no shuffle is needed.
    """
    return select_texts(docs).mapInArrow(partial(_score_batches, model), SCORE_SCHEMA)


def _select_discriminative_words(
    word_counts: DataFrame, n_toxic: int, n_benign: int, max_words: int
) -> DataFrame:
    """Select the top words by G statistic among those with a much higher document frequency in toxic examples."""
    doc_counts = word_counts.groupBy("word").agg(
        count_if(col("grade") > 0).alias("toxic"), count("*").alias("all")
    )
    toxic_count = col("toxic")
    benign_count = col("all") - col("toxic")

    def compute_g_term(observed: Column, n_examples: int) -> Column:
        expected = col("all") * (n_examples / (n_toxic + n_benign))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = compute_g_term(toxic_count, n_toxic) + compute_g_term(
        benign_count, n_benign
    )
    is_discriminative = (
        toxic_count * n_benign >= benign_count * (MIN_RATE_RATIO * n_toxic)
    ) & (g_statistic >= MIN_EVIDENCE)
    return (
        doc_counts.where(is_discriminative)
        .orderBy(g_statistic.desc(), "word")
        .limit(max_words)
        .select("word")
    )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _build_word_bags(texts: pa.Array, hasher: PolynomialHasher) -> HashMultisets:
    lowercased = pc.utf8_lower(texts)
    words = hasher.words(lowercased, is_letter_or_digit)
    stem_lengths = np.array(STEM_BYTES)
    stem_indices, word_indices = np.nonzero(
        words.ends - words.starts > stem_lengths[:, None]
    )
    stem_hashes = mix64(
        hasher.spans(
            get_utf8_buffers(lowercased)[0],
            words.starts[word_indices],
            words.starts[word_indices] + stem_lengths[stem_indices],
        )
    )
    doc_indices = lengths_to_parent_indices(words.counts)
    return HashMultisets.of(
        np.append(doc_indices, doc_indices[word_indices]),
        np.append(words.hashes, stem_hashes),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = PolynomialHasher()
    for batch in slice_batches(batches):
        bags = _build_word_bags(batch["text"], hasher)
        offsets = np.searchsorted(bags.owners, np.arange(batch.num_rows + 1))
        yield (
            batch.select(["doc_id", "grade", "digest"])
            .append_column(
                "words", build_list_array(offsets, bags.elements.view(np.int64))
            )
            .append_column(
                "counts", build_list_array(offsets, bags.counts.astype(np.int32))
            )
        )


def _score_batches(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = PolynomialHasher()
    vocabulary = pd.Index(model.words, np.int64)
    weights = np.array(model.weights)
    for batch in slice_batches(batches):
        bags = _build_word_bags(batch["text"], hasher)
        col_indices = vocabulary.get_indexer(bags.elements.view(np.int64))
        matched = np.flatnonzero(col_indices >= 0)
        features = SparseMatrix(
            bags.owners[matched],
            col_indices[matched],
            _sublinear_tf(bags.counts[matched]),
            batch.num_rows,
            len(weights),
        )
        exceedance_probs = compute_exceedance_probabilities(
            features.times(weights), np.array(model.thresholds)
        )
        p_toxic = exceedance_probs.max(axis=1, initial=0.0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "toxic": p_toxic > 0.5,
                "p_toxic": p_toxic,
                "severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            }
        )
