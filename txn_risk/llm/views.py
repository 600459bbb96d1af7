"""Two separate feature views of a document, each a set of hashed binary features.

The content view is derived from the words. The metadata view covers a page's source, size and format,
but none of its words. Numeric values are thermometer-encoded on a log scale, so that a linear model
can learn its own thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txn_risk.llm.batches import (
    GOLDEN,
    Words,
    encode_and_hash,
    flatten_bytes,
    mixed,
    concat_ranges,
    sum_segments,
)

FEATURE_BITS = 22
PAIRS_PER_BLOCK = 2**18
STEPS_PER_DOUBLING = 4
STEM_BYTES = (3, 4, 5, 6, 7)
SHAPE_FREQUENCY_THRESHOLDS = (1 / 64, 1 / 16, 1 / 8, 1 / 4, 1 / 2)
RECURRENCE_THRESHOLD = 1 / 256


@dataclass(frozen=True)
class Features:
    """A sparse binary feature matrix stored as (row index, feature id) pairs, which may contain duplicates."""

    size: int
    rows: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, size: int, groups: list[tuple[np.ndarray, np.ndarray]]) -> "Features":
        """Hash the (rows, values) of several feature groups into a shared feature space."""
        hashes = [
            mixed(values.astype(np.uint64) * GOLDEN + np.uint64(group_id))
            for group_id, (_, values) in enumerate(groups)
        ]
        ids = np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)
        return cls(
            size,
            np.concatenate([rows for rows, _ in groups]).astype(np.int32),
            ids.astype(np.int32),
        )

    @classmethod
    def stacked(cls, parts: list["Features"]) -> "Features":
        starts = np.cumsum([0, *(part.size for part in parts)], dtype=np.int32)
        empty = np.zeros(0, np.int32)
        rows = np.concatenate(
            [empty, *(part.rows + start for part, start in zip(parts, starts))]
        )
        return cls(
            int(starts[-1]),
            rows,
            np.concatenate([empty, *(part.ids for part in parts)]),
        )

    def counted(self) -> tuple["Features", np.ndarray]:
        """Return the deduplicated pairs and their occurrence counts."""
        pairs, counts = np.unique_counts(
            self.rows.astype(np.int64) << FEATURE_BITS | self.ids
        )
        rows = pairs >> FEATURE_BITS
        ids = pairs & (2**FEATURE_BITS - 1)
        return Features(self.size, rows.astype(np.int32), ids.astype(np.int32)), counts

    def frequencies(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each feature in the rows selected by `row_mask`."""
        counts = np.zeros(2**FEATURE_BITS, np.int32)
        for rows, ids in self._blocks():
            np.add.at(counts, ids[row_mask[rows]], np.int32(1))
        return counts

    def matrix(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return a dense boolean matrix indicating which of `feature_ids` each row has."""
        present = np.zeros((self.size, len(feature_ids) + 1), bool)
        feature_ids = pa.array(feature_ids, pa.int32())
        for rows, ids in self._blocks():
            present[
                rows,
                pc.index_in(pa.array(ids), feature_ids)
                .fill_null(len(feature_ids))
                .to_numpy(),
            ] = True
        return present[:, :-1]

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs in blocks. Indexing with all of them at once would take several times their memory."""
        for start in range(0, len(self.ids), PAIRS_PER_BLOCK):
            yield self.rows[start : start + PAIRS_PER_BLOCK], self.ids[
                start : start + PAIRS_PER_BLOCK
            ]


def extract_feature_views(
    batch: pa.Array, metadata: pa.Array
) -> tuple[Features, Features]:
    """Extract content and metadata features from texts, given a list of hashed metadata values for each."""
    words = Words.of(batch)
    return _extract_content_features(words), _metadata(batch, words, metadata)


def _extract_content_features(words: Words) -> Features:
    """Extract word and stem presence and recurrence, word shape frequencies, and the rate of consecutive repeats.

    Long texts contain almost every stem, so a recurring one must occur at least twice and reach a relative
    frequency of `RECURRENCE_THRESHOLD`.
    """
    size = len(words.counts)
    word_counts = words.counts
    rows = np.repeat(np.arange(size), word_counts)
    lowercased = pc.ascii_lower(words.array().view(pa.large_string()))
    codes, hashes = encode_and_hash(lowercased)
    repeat_rows = rows[1:][(codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])]

    char_classes = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    shapes = (
        char_classes[words.data[words.bounds[:-1]]] << 8
        | char_classes[words.data[words.bounds[1:] - 2]]
    )
    pairs, shape_counts = np.unique_counts(
        np.append(rows << 17 | shapes, repeat_rows << 17 | 1 << 16)
    )
    shape_rows, shapes = np.divmod(pairs, 2**17)
    levels = np.searchsorted(
        SHAPE_FREQUENCY_THRESHOLDS,
        (shape_counts - 1) / word_counts[shape_rows],
        "right",
    )
    shape_features = np.repeat(shapes, levels) * len(
        SHAPE_FREQUENCY_THRESHOLDS
    ) + concat_ranges(np.zeros_like(levels), levels)

    groups = [
        (rows, hashes),
        (np.repeat(shape_rows, levels), shape_features),
        *_extract_stems(lowercased, rows),
    ]
    features, feature_counts = Features.of(size, groups).counted()
    is_recurring = (
        feature_counts
        >= np.maximum(RECURRENCE_THRESHOLD * word_counts, 2)[features.rows]
    )
    recurrence_ids = 2**FEATURE_BITS - 1 - features.ids[is_recurring]
    return Features(
        size,
        np.append(features.rows, features.rows[is_recurring]),
        np.append(features.ids, recurrence_ids),
    )


def _extract_stems(
    words: pa.Array, rows: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Extract fixed-length word prefixes, which are robust to inflection and trailing punctuation."""
    data, bounds = flatten_bytes(words)
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(data), ">u8", padded, strides=1)[bounds[:-1]].astype(
        np.uint64
    )
    stems = []
    for length in STEM_BYTES:
        eligible_indices = np.flatnonzero(np.diff(bounds) >= length)
        stems.append(
            (
                rows[eligible_indices],
                prefixes[eligible_indices] >> np.uint64(64 - 8 * length),
            )
        )
    return stems


def _metadata(batch: pa.Array, words: Words, metadata: pa.Array) -> Features:
    data, offsets = flatten_bytes(batch)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_lines = 1 + sum_segments(data == ord("\n"), offsets)
    n_uppercase = sum_segments(data - np.uint8(ord("A")) < 26, offsets)
    n_letters = sum_segments(
        ((data | np.uint8(32)) - np.uint8(ord("a")) < 26) | (data > 127), offsets
    )
    n_symbols = np.diff(words.bounds[words.offsets]) - words.counts - n_letters
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [
            codec.compress(data[start:stop]).size
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    numeric_features = [
        np.sqrt(n_bytes),
        np.sqrt(n_lines),
        np.sqrt(n_bytes / n_lines),
        (n_bytes / np.maximum(words.counts, 1)) ** 2,
        (n_bytes / np.maximum(compressed_sizes, 1)) ** 2,
        np.sqrt(100 * n_uppercase / n_bytes),
        np.sqrt(100 * n_symbols / n_bytes),
    ]
    source_features = (
        pc.list_parent_indices(metadata).to_numpy(),
        metadata.flatten().to_numpy(),
    )
    return Features.of(
        len(batch), [source_features, *map(_thermometer_encode, numeric_features)]
    )


def _thermometer_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    levels = (STEPS_PER_DOUBLING * np.log2(np.maximum(values, 1))).astype(np.int64)
    return np.repeat(np.arange(len(values)), levels), concat_ranges(
        np.zeros_like(levels), levels
    )
