"""Quality filtering: simple rules, and a hashed n-gram likelihood ratio (after Xie et al., NeurIPS 2023).

Words, word pairs and the last two characters of words are hashed into buckets; the endings expose stray symbols
even where whole words are too rare to count. One multinomial is counted on trusted documents and one on the whole
corpus, and a document's score is the mean log ratio of the two over its n-grams. Only built-in functions are
used, and scoring shuffles nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from bookloom.llm.corpus import WORD_PATTERN, flag_ids, select_texts, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]+"

# Up to this many repeated triples, searching a text for them is faster than sorting its places.
FEW_REPEATS_THRESHOLD = 48

# The corpus includes the trusted documents, so text like theirs scores about 0, and junk far below.
MIN_SCORE = -0.2


@dataclass(frozen=True)
class QualityModel:
    """For each bucket, the log of its probability in trusted text over that in the corpus."""

    log_ratios: Sequence[float]

    def score(self, words: Column, singles: Column, pairs: Column) -> Column:
        """The mean log ratio of the hashed words, the hashed pairs and the words' endings, and 0 without words."""
        table = from_json(lit(json.dumps(list(self.log_ratios))), "array<double>")

        def add(so_far: Column, gram: Column) -> Column:
            return so_far + table[_hash_bucket(gram, len(self.log_ratios))]

        total = aggregate(pairs, aggregate(singles, lit(0.0), add), add)
        total = aggregate(
            words, total, lambda so_far, word: add(so_far, _hash_word_suffix(word))
        )
        return total / greatest(2 * size(words) + size(pairs), lit(1))


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 16,
    pseudo_count: float = 10.0,
) -> QualityModel:
    """Count the n-grams of all `docs`, and of those whose `doc_id` is in `trusted`, in one pass.

    `pseudo_count` draws each ratio towards 1. So without any trusted text all scores are 0, and only the rules
    reject documents. One number per bucket is collected.
    """
    # These are the hashes that `score` sums, made a row at a time, which unlike a lambda runs as generated code.
    pair = when(isnotnull("next"), xxhash64(xxhash64("word"), xxhash64("next")))
    grams = array(xxhash64("word"), pair, _hash_word_suffix(col("word")))
    counts = (
        flag_ids(select_texts(docs), trusted)
        .selectExpr("is_listed AS is_trusted", "row.text")
        .select("is_trusted", _extract_words().alias("words"))
        .selectExpr(
            "is_trusted",
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)",
        )
        .select("is_trusted", explode(grams).alias("gram"))
        .filter("gram IS NOT NULL")
        .groupBy(_hash_bucket(col("gram"), n_buckets).alias("bucket"))
        .agg(F.count("*").alias("n_raw"), count_if("is_trusted").alias("n_trusted"))
    )
    all_buckets = Window.partitionBy(col("bucket").isNull())
    expected = col("n_raw") * (
        F.sum("n_trusted").over(all_buckets) / F.sum("n_raw").over(all_buckets)
    )
    log_ratio = log((col("n_trusted") + pseudo_count) / (expected + pseudo_count))
    found = dict(counts.select("bucket", F.round(log_ratio, 4)).collect())
    return QualityModel([found.get(bucket, 0.0) for bucket in range(n_buckets)])


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """For each row, also with a null or repeated id, its `doc_id` and these columns. Others are ignored.

    - `n_words`, `word_chars` (characters in words) and `n_symbols` (characters of `#*$%&|<>`);
    - `n_dup_lines`: lines with a word that equal an earlier line;
    - `n_repeat_words`: words in any run of three words that occurs twice or more;
    - `base_failed`: there are under 50 words, or over half of them are repeats;
    - `kept`: the rules pass and `score`, the mean log ratio, is at least `min_score`.

    A null or empty text has counts and a score of 0, and fails the rules.
    """
    return docs.select(
        "doc_id", inline(array(_build_quality_assessment(model, min_score)))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns."""
    return docs.filter(_build_quality_assessment(model, min_score)["kept"])


def _build_quality_assessment(model: QualityModel, min_score: float) -> Column:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(words: Column, singles: Column, pairs: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_dup_lines": _bind_once(
                lines, lambda found: size(found) - size(array_distinct(found))
            ),
            "n_repeat_words": _bind_once(
                _extend_ngram_hashes(pairs, singles, 3), _count_words_in_repeats
            ),
        }
        fields = (count.cast("bigint").alias(name) for name, count in counts.items())
        return struct(*fields, model.score(words, singles, pairs).alias("score"))

    def judge(found: Column) -> Column:
        names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        failed = (found.n_words < MIN_WORDS) | (
            100 * found.n_repeat_words > MAX_REPEAT_PERCENT * found.n_words
        )
        return struct(
            *(found[name].alias(name) for name in names),
            failed.alias("base_failed"),
            (~failed & (found.score >= min_score)).alias("kept"),
            found.score.alias("score"),
        )

    return _bind_once(_bind_word_hashes(measure), judge)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    The optimizer may inline a named column into a lambda, where it would be computed again for each word.
    """
    return transform(array(value), body)[0]


def _bind_word_hashes(body: Callable[[Column, Column, Column], Column]) -> Column:
    """`body` of the text's words, their hashes, and the hashes of their pairs."""

    def of_words(words: Column) -> Column:
        return _bind_once(
            transform(words, lambda word: xxhash64(word)),
            lambda singles: _bind_once(
                _extend_ngram_hashes(singles, singles, 2),
                lambda pairs: body(words, singles, pairs),
            ),
        )

    return _bind_once(_extract_words(), of_words)


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _hash_word_suffix(word: Column) -> Column:
    return xxhash64(substring(word, -2, 2))


def _extend_ngram_hashes(shorter: Column, words: Column, n: int) -> Column:
    """The hashes of all runs of `n` words, from those of the runs of `n - 1`."""
    last_words = F.slice(words, n, greatest(size(words) - n + 1, lit(0)))
    return transform(last_words, lambda word, at: xxhash64(shorter[at], word))


def _hash_bucket(gram: Column, n_buckets: int) -> Column:
    return pmod(gram, lit(n_buckets)).cast("int")


def _count_words_in_repeats(triples: Column) -> Column:
    """Sorting puts equal triples side by side, so the work stays near linear however repetitive a text is."""

    def repeated(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return (get(ordered, at - 1).hash == item.hash) | (
                get(ordered, at + 1).hash == item.hash
            )

        return F.filter(ordered, has_twin)

    def later_copies(ordered: Column) -> Column:
        return F.filter(ordered, lambda triple, at: get(ordered, at - 1) == triple)

    def search(repeats: Column) -> Column:
        found = transform(
            triples,
            lambda triple, at: when(array_contains(repeats, triple), at).otherwise(-1),
        )
        return array_remove(found, -1)

    def count(n_repeats: Column) -> Column:
        placed = transform(
            triples, lambda triple, at: struct(triple.alias("hash"), at.alias("at"))
        )
        searched = _bind_once(_bind_once(sort_array(triples), later_copies), search)
        places = when(n_repeats <= FEW_REPEATS_THRESHOLD, searched).otherwise(
            _bind_once(sort_array(placed), repeated)["at"]
        )
        covered = transform(places, lambda at: array(at, at + 1, at + 2))
        return when(n_repeats > 0, size(array_distinct(flatten(covered)))).otherwise(0)

    return _bind_once(size(triples) - size(array_distinct(triples)), count)
