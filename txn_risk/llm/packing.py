"""Sequence packing for training documents using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full sequences are final. Underfull ones are promoted up a tree of groups, where each
is treated as one item in another best-fit pass, until a single group remains. Packing uses only lengths;
token ids are not shuffled until the placements are known.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from txn_risk.llm.batches import binary_array, map_chunks, concat_ranges
from txn_risk.llm.documents import deduplicate_by_doc_id, texts
from txn_risk.llm.tokenization import ENCODING_CHUNK_BYTES, broadcast_encoder
from txn_risk.session import materialize

PIECE_KEY = ["doc_id", "piece"]
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
PLACEMENTS_SCHEMA = "doc_id long, piece int, length long, group long, sequence_id long, offset long, underfull boolean"


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of at most `capacity` tokens. The result does not depend on partitioning.

    Each task packs about `group_pieces` pieces. A sequence is final once its fill ratio reaches
    `nearly_full`. Underfull sequences from `fan_in` groups are repacked together at the next level.
    """

    capacity: int = 1024
    nearly_full: float = 0.98
    group_pieces: int = 65_536
    fan_in: int = 4

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2 or self.group_pieces < self.fan_in:
            raise ValueError(
                "packing needs capacity >= 1 and group_pieces >= fan_in >= 2"
            )

    def cut(
        self, docs: DataFrame, end_id: int, vocabulary: str | None = None
    ) -> DataFrame:
        """Tokenize each full text, append `end_id`, and split only those that exceed the capacity.

        Returns `doc_id`, `piece`, `start`, `length` and `token_ids` (little-endian 32-bit) per piece. A
        document's first piece holds the remainder and the others are full. A null or empty text encodes
        to just `end_id`. Rows with a null id are dropped, and the rest are deduplicated by id, keeping
        the text that sorts last. Empty input produces no pieces.
        """
        encoder = broadcast_encoder(docs.sparkSession, vocabulary)
        capacity = self.capacity

        def encode_and_split(chunk):
            ids, offsets = encoder.value.encode(chunk["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            token_ids = binary_array(
                ids, np.append(offsets[row_idx] + start, len(ids))
            ).cast(pa.binary())
            columns = [
                chunk["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
                token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "token_ids"]
            )

        return materialize(
            map_chunks(
                deduplicate_by_doc_id(texts(docs)),
                encode_and_split,
                PIECES_SCHEMA,
                ENCODING_CHUNK_BYTES,
            )
        )

    def place(self, pieces_df: DataFrame) -> DataFrame:
        """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

        Each piece must have a unique (`doc_id`, `piece`) key and a `length` between 1 and the capacity.
        """
        num_groups = max(1, math.ceil(pieces_df.count() / self.group_pieces))
        pending_df = pieces_df.select(
            *PIECE_KEY,
            "length",
            pmod(xxhash64(*PIECE_KEY), lit(num_groups)).alias("group"),
        )
        finalized_dfs = []
        while True:
            packed_df = materialize(
                pending_df.groupBy("group").applyInArrow(
                    lambda group: self._pack_group(group), PLACEMENTS_SCHEMA
                )
            )
            if num_groups == 1:
                break
            finalized_dfs.append(packed_df.filter(~col("underfull")))
            pending_df = packed_df.filter("underfull").withColumn(
                "group", floor(col("group") / self.fan_in)
            )
            num_groups = math.ceil(num_groups / self.fan_in)
        placements_df = reduce(DataFrame.union, finalized_dfs, packed_df).select(
            *PIECE_KEY, "sequence_id", "offset"
        )
        return pieces_df.drop("sequence_id", "offset").join(
            placements_df.hint("shuffle_hash"), PIECE_KEY
        )

    def _pack_group(self, group: pa.Table) -> pa.Table:
        """Run one best-fit pass over a group's pieces or, above the leaf level, over its sequences."""
        group = group.sort_by([(name, "ascending") for name in PIECE_KEY])
        lengths = group["length"].to_numpy()
        if "sequence_id" in group.column_names:
            sequence_ids = group["sequence_id"].to_numpy()
            offsets = group["offset"].to_numpy()
        else:
            sequence_ids = (group["group"].to_numpy() << 32) + np.arange(len(group))
            offsets = 0

        item_ids, item_idx = np.unique(sequence_ids, return_inverse=True)
        item_bins, item_offsets = best_fit_decreasing(
            np.bincount(item_idx, lengths).astype(np.int64), self.capacity
        )
        piece_bins = item_bins[item_idx]
        placements = {
            "sequence_id": item_ids[piece_bins],
            "offset": offsets + item_offsets[item_idx],
            "underfull": self._moves_up(
                np.bincount(piece_bins, lengths), np.bincount(piece_bins)
            )[piece_bins],
        }
        return pa.table(
            {name: group[name] for name in (*PIECE_KEY, "length", "group")} | placements
        )

    def _moves_up(
        self, token_counts: np.ndarray, piece_counts: np.ndarray
    ) -> np.ndarray:
        """Flag the underfull sequences to promote, emptiest first, keeping the parent group's size bounded.

        All other sequences are final. Best fit leaves at most one sequence half empty, and two fuller
        ones cannot merge, so a level never needs more bins to merge into than it has child groups.
        """
        order = np.argsort(token_counts, kind="stable")
        preceding_pieces = np.empty_like(piece_counts)
        preceding_pieces[order] = np.cumsum(piece_counts[order]) - piece_counts[order]
        return (token_counts < self.nearly_full * self.capacity) & (
            preceding_pieces < self.group_pieces // self.fan_in
        )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    bin_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    bins_by_free_space = [[] for _ in range(capacity)]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item_idx, capacity
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def build_sequences(placed_df: DataFrame) -> DataFrame:
    """Build one training row per sequence: its `token_ids` and `length`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )
