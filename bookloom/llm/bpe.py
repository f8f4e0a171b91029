"""Encode text to BPE token ids and decode it back, using byte-level `tokenizer.json` files.

Word splitting uses the file's own normalizer and pre-tokenizer, since they determine which Unicode version applies.
Merging (`rank_merge`) and decoding are implemented here. No shuffle is required.

Each input row produces one output row, even if its id is null or duplicated. Null or empty text encodes to no ids,
and a null or empty id list decodes to an empty string. Special tokens found in the text are encoded to their ids
and decoded like any other token; none are added. Only the columns listed in `keep` are passed through.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from bookloom.llm.arrays import build_list_array, lengths_to_offsets, slice_batches
from bookloom.llm.corpus import limit_arrow_batches, text_or_empty
from bookloom.llm.pieces import PieceCache, SharedTokenizer
from bookloom.llm.rank_merge import DELETED, MergeTable

# Encoding and decoding a batch uses roughly 20x its size in memory.
BATCH_BYTES = 3 << 20
CACHE_BYTES = 12 << 20

# Byte-level vocabularies map these bytes to the same code point, and all other bytes to code points from U+0100 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHAR_TO_BYTE = dict(zip(PRINTABLE_BYTES, PRINTABLE_BYTES)) | dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), start=0x100)
)


def encode(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each text and return the `keep` columns plus the token `ids`."""
    return _map_with_vocabulary(
        docs.select(*keep, text_or_empty().alias("_input")),
        tokenizer_path,
        "ids array<int>",
        lambda vocabulary, texts: [vocabulary.encode(texts)],
    )


def decode(
    df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `ids` and return the `keep` columns plus the `decoded` text. Null and unknown ids are skipped."""
    return _map_with_vocabulary(
        df.select(*keep, coalesce("ids", array()).alias("_input")),
        tokenizer_path,
        "decoded string",
        lambda vocabulary, ids: [vocabulary.decode(ids)],
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass, returning the `keep` columns, `n_tokens`, `packed_ids` and `decoded`.

    `packed_ids` holds the ids as little-endian unsigned 32-bit integers, the format training data loaders expect.
    """

    def round_trip(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        offsets = ids.offsets.to_numpy() * 4
        values = ids.values.to_numpy().astype("<u4")
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        )
        return [ids.value_lengths().cast(pa.int64()), packed, vocabulary.decode(ids)]

    df = docs.select(*keep, text_or_empty().alias("_input"))
    return _map_with_vocabulary(
        df,
        tokenizer_path,
        "n_tokens bigint, packed_ids binary, decoded string",
        round_trip,
    )


def _map_with_vocabulary(
    df: DataFrame,
    tokenizer_path: str,
    output_ddl: str,
    transform: Callable[[Vocabulary, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Apply `transform` to the last column, `_input`, and replace it with the columns declared in `output_ddl`."""
    limit_arrow_batches(df.sparkSession, 3 * BATCH_BYTES)
    broadcast_tokenizer = SharedTokenizer(df.sparkSession, tokenizer_path)
    schema = StructType([*df.schema.fields[:-1], *StructType.fromDDL(output_ddl)])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_input", BATCH_BYTES):
            output_columns = transform(
                broadcast_tokenizer.load(Vocabulary), batch["_input"]
            )
            yield pa.record_batch([*batch.columns[:-1], *output_columns], schema.names)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


class Vocabulary:
    """Byte-level BPE vocabulary and merge rules for encoding and decoding Arrow batches."""

    def __init__(self, text: str):
        config = json.loads(text)
        _check_supported(config)
        model = config["model"]
        ids = model["vocab"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        )

        self._inner_ids, self._final_ids = np.zeros(
            (2, max(CHAR_TO_BYTE) + 1), np.int32
        )
        for code_point in CHAR_TO_BYTE:
            self._inner_ids[code_point] = ids[chr(code_point)]
            self._final_ids[code_point] = ids[
                chr(code_point) + (model["end_of_word_suffix"] or "")
            ]

        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._find_words = preprocessor.pre_tokenizer.pre_tokenize_str
        self._cache = PieceCache(text, self._encode_pieces, CACHE_BYTES)

        tokens = {
            token_id: token for token, token_id in (ids | self._special_ids).items()
        }
        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(tokens[i]) if i in tokens else None
                for i in range(max(tokens) + 2)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode the token bytes as UTF-8, or join the tokens with spaces if no decoder is configured."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            build_list_array(offsets, tokens), b"" if self._decodes_bytes else b" "
        )
        if self._decodes_bytes:
            return pa.array(
                [content.decode(errors="replace") for content in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words = []
        word_offsets = [0]
        special_ids_by_index = {}
        for piece in pieces:
            for part in self._special_pattern.split(piece):
                if part in self._special_ids:
                    # Use a one-character placeholder word for the special token so that it cannot be merged.
                    special_ids_by_index[len(words)] = self._special_ids[part]
                    words.append("!")
                else:
                    words += [
                        word
                        for word, _ in self._find_words(self._normalize(part))
                        if word
                    ]
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens = self._merges.apply(symbols, lengths)
        return build_list_array(
            lengths_to_offsets(tokens != DELETED)[offsets[word_offsets]],
            tokens[tokens != DELETED],
        )


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(ord(char) in CHAR_TO_BYTE for char in token)
    return (
        token.translate(CHAR_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        unsupported.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    flags = [
        "lstrip",
        "rstrip",
        "single_word",
        *["normalized"] * bool(config["normalizer"]),
    ]
    for token in config["added_tokens"]:
        unsupported += [
            f"{flag} on {token['content']}" for flag in flags if token[flag]
        ]
    if unsupported:
        raise ValueError(
            f"The tokenizer uses {', '.join(unsupported)}, which is not supported."
        )
