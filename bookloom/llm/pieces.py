"""Cached tokenization that encodes each distinct word once per worker instead of once per occurrence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from bookloom.llm.arrays import is_ascii_alphanumeric, is_space, get_utf8_buffers
from bookloom.sources import files

T = TypeVar("T")

# Pre-tokenizers that always split where whitespace follows non-whitespace, or where a period or comma follows
# a letter or digit, and normalizers that don't depend on context across those boundaries.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


def get_default_tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder with {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A `tokenizer.json` file, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        text = (
            files.read_text(spark, path)
            if ":/" in path
            else Path(path).read_text(encoding="utf-8")
        )
        self._shared = spark.sparkContext.broadcast({"text": text})

    def load(self, factory: Callable[[str], T]) -> T:
        """Return `factory` applied to the file's text. Each worker caches the result across tasks."""
        cache = self._shared.value
        if factory.__name__ not in cache:
            cache[factory.__name__] = factory(cache["text"])
        return cache[factory.__name__]


class PieceCache:
    """Splits texts at boundaries that no token can span, and caches the token ids of the resulting pieces.

    Texts are not split if the tokenizer has no known safe boundaries. Each call rehashes the entire cache,
    so pass about a quarter of `max_bytes` of text per call to amortize that cost.
    """

    def __init__(
        self,
        tokenizer_json: str,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        max_bytes: int,
    ):
        self._may_cut = _splits_into_words(json.loads(tokenizer_json))
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, batch_size: int = 1024) -> pa.ListArray:
        data, offsets = get_utf8_buffers(texts)
        is_boundary = (
            _flag_word_boundaries(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )

        # Cached pieces come first, so they keep their dictionary indices and new pieces are appended.
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        uncached_batches = (
            distinct_pieces[start : start + batch_size]
            for start in range(n_cached, len(distinct_pieces), batch_size)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_pieces(batch.to_numpy(False).tolist())
                    for batch in uncached_batches
                ),
            ]
        )
        ids_by_piece = ids.take(dict_encoded.indices[n_cached:])

        # Evict the newest entries first, since frequent pieces tend to be cached early.
        while (
            len(distinct_pieces)
            and distinct_pieces.nbytes + ids.nbytes > self._max_bytes
        ):
            distinct_pieces, ids = (
                distinct_pieces[: len(distinct_pieces) * 7 // 8],
                ids[: len(distinct_pieces) * 7 // 8],
            )
        self._pieces, self._ids = distinct_pieces, ids
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(np.searchsorted(piece_offsets, offsets)),
            ids_by_piece.values,
        )


def _splits_into_words(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and any(
            supported.items() <= first_pre_tokenizer.items()
            for supported in WORD_PRE_TOKENIZERS
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


def _flag_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag where a whitespace run or a word's trailing period or comma starts, with one extra entry for the end."""
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punctuation[1:] & is_ascii_alphanumeric(data[:-1])
    )
    for byte in WIDE_SPACE_BYTES:
        is_boundary[2:] &= data[:-1] != byte
    return is_boundary
