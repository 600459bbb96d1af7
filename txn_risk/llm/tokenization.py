"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from txn_risk.llm.batches import (
    SPACE,
    binary_array,
    broadcast,
    flatten_bytes,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 * 2**20
MAX_REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_STRING = 256
ENCODING_CHUNK_BYTES = 4 * 2**20

ID = np.dtype("<u4")
ENCODED_WORDS = pa.schema([("word", pa.binary()), ("ids", pa.binary())])

# The last two UTF-8 bytes of every non-ASCII whitespace character.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(c).encode()[-2:])
    for c in range(0x80, 0x3001)
    if chr(c).isspace()
]


def broadcast_encoder(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast a `TextEncoder` so that executors do not need a copy of the vocabulary file.

    `vocabulary` is a local path and defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return broadcast(spark, TextEncoder(path.read_text(encoding="utf-8")))


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level BPE never merges the end of a word with the following whitespace. Texts are split at
    those boundaries, and only words missing from the worker's cache are passed to the tokenizer. Other
    tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._tokenizer = None
        self._token_bytes = None
        self._remembered: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the per-text offsets."""
        if self._tokenizer is None:
            self._load()
        ids, offsets = (
            self._encode_by_word(texts)
            if self._by_word
            else self._ask_library(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _load(self) -> None:
        # Spark allocates one core per task; the library would otherwise use every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ask_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = binary_array(data, boundaries).cast(pa.binary()).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID.itemsize,
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The cache uses Arrow arrays, which need a fifth of a dict's memory."""
        cache = pa.Table.from_batches(self._remembered, ENCODED_WORDS)
        cache_hits = cache.filter(pc.is_in(cache["word"], unique_words))
        new_entries = self._encode_words(
            unique_words.filter(pc.invert(pc.is_in(unique_words, cache_hits["word"])))
        )
        if (
            len(new_entries)
            and cache.nbytes + new_entries.nbytes <= MAX_REMEMBERED_BYTES
        ):
            self._remembered.append(new_entries)
        lookup = pa.Table.from_batches([*cache_hits.to_batches(), new_entries])
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, lookup["word"]))
        )

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Encode words in concatenated strings that the tokenizer re-splits, recovering offsets from token lengths."""
        data, bounds = flatten_bytes(words)
        joinable = np.isin(bounds, _find_word_boundaries(data, bounds[:0]))
        joinable[::WORDS_PER_STRING] = joinable[-1] = False
        strings = binary_array(data, bounds[~joinable]).cast(pa.string()).to_pylist()
        ids = np.concatenate(
            [np.zeros(0, ID), *(self._ask_library([string])[0] for string in strings)]
        )
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return pa.record_batch(
            [words, binary_array(ids, offsets).cast(pa.binary())], ENCODED_WORDS
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or line feed not preceded by whitespace."""
    spaces = (
        np.flatnonzero(
            ((data[2:] == SPACE) | (data[2:] == ord("\n"))) & (data[1:-1] > SPACE)
        )
        + 2
    )
    preceding_bytes = data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~np.isin(preceding_bytes, WIDE_SPACE_ENDINGS)]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )
