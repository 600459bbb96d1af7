"""Find repeated paths in the De Bruijn graph of a corpus.

Every window of k words is an edge between its first and its last k - 1 words, and every document is a
walk along such edges. An edge shared by several documents is identified by its source: the document and
word position of its first occurrence. An edge is extended only by the edge whose source is one word later,
so the repeated edges form non-branching paths, and a walk leaves a path where it diverges from the source.

As in BCALM 2 (Chikhi, Limasset and Medvedev, 2016), edges are partitioned into buckets by minimizer,
which co-locates adjacent edges. Each bucket compacts its edges into fragments, and a join merges the
fragments at shared nodes. Edges are shuffled as packed, truncated hashes, so a path is only a candidate
until its words have been compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, octet_length

from txn_risk.llm.batches import (
    GOLDEN,
    Words,
    binary_array,
    encode_and_hash,
    flatten_bytes,
    map_chunks,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from txn_risk.session import materialize, get_shuffle_partitions

MINIMIZER_WORDS = 4
TEXT_BYTES_PER_BUCKET = 4 * 2**20
BALANCE_SAMPLE_BYTES = 32 * 2**20
SKEW_EDGE_THRESHOLD = 100
MAX_SKEWED_MINIMIZERS = 100_000

RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("edges", "<i4")])
FRAGMENT_DTYPE = np.dtype(
    [*RUN_DTYPE.descr, ("source_id", "<i8"), ("source_start", "<i4")]
)
FRAGMENTS_SCHEMA = "doc_id long, start int, edges int, source_id long, source_start int, verified boolean"
BLOCKS_SCHEMA = "bucket int, runs binary, labels binary, fragments binary"


def find_repeated_paths(docs: DataFrame, k: int, label_bits: int = 32) -> DataFrame:
    """Return each document span that follows a repeated path, excluding the path's own source.

    The `edges` windows from word `start` of `doc_id` have the same hashes as those from `source_start`
    of `source_id`, which is never a later document. A path is `verified` if its source was in the same chunk,
    where the words were compared directly. IDs must be unique and texts non-null.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = num_partitions * max(
        1, math.ceil(total_bytes / (num_partitions * TEXT_BYTES_PER_BUCKET))
    )
    skewed_minimizers = _find_skewed_minimizers(
        docs.sample(min(1.0, BALANCE_SAMPLE_BYTES / max(total_bytes, 1)), seed=0), k
    )

    def partition_chunk(chunk):
        return _partition_edges(
            _Edges.of(chunk, k), skewed_minimizers, num_buckets, label_bits
        )

    # Sort so that a retried task produces the same chunks, as downstream tasks may already have fetched its blocks.
    blocks = map_chunks(
        docs.sortWithinPartitions("doc_id"), partition_chunk, BLOCKS_SCHEMA
    ).repartitionById(num_partitions, "bucket")
    return _merge_fragments(
        materialize(
            blocks.groupBy("bucket").applyInArrow(_compact_bucket, FRAGMENTS_SCHEMA)
        )
    )


def find_self_loop_repeats(
    same_as_next: np.ndarray, starts: np.ndarray, positions: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the windows that equal their predecessor because they lie in a long run of one word.

    `starts` holds each window's first word index in the batch, and `positions` its index in the document.
    Such a window repeats a self-loop edge. It has the same result as the first traversal, so it is
    omitted from the graph.
    """
    prefix_sums = lengths_to_offsets(same_as_next)
    return (positions > 0) & (
        prefix_sums[starts + k - 1] - prefix_sums[starts - 1] == k
    )


@dataclass(frozen=True)
class _Edges:
    """The edges of a chunk of documents, ordered by document ID and word position."""

    k: int
    word_codes: np.ndarray
    first_word: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    minimizer: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, k: int) -> "_Edges":
        chunk = chunk.sort_by("doc_id")
        words = Words.of(chunk["text"])
        codes, hashes = encode_and_hash(words.array())
        window_counts = np.maximum(words.counts - k + 1, 0)
        first_word = concat_ranges(words.offsets[:-1], window_counts)
        start = concat_ranges(np.zeros_like(window_counts), window_counts)
        keep_mask = ~find_self_loop_repeats(
            codes[:-1] == codes[1:], first_word, start, k
        )
        first_word = first_word[keep_mask]
        start = start[keep_mask]
        doc_id = np.repeat(chunk["doc_id"].to_numpy(), window_counts)[keep_mask]

        minimizers = _hash_windows(hashes, min(MINIMIZER_WORDS, k))
        for _ in range(k - MINIMIZER_WORDS):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        return cls(
            k,
            codes,
            first_word,
            doc_id,
            start,
            _hash_windows(hashes, k)[first_word],
            minimizers[first_word].view(np.int64),
        )

    def seen_in_earlier_document(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of edges found verbatim in an earlier document of this chunk, and of their sources."""
        first_idx = _first_occurrence_indices(self.hash)
        duplicate_idx = np.flatnonzero(self.doc_id[first_idx] < self.doc_id)
        duplicate_starts = self.first_word[duplicate_idx]
        source_starts = self.first_word[first_idx[duplicate_idx]]
        is_match = np.ones(len(duplicate_idx), bool)
        for offset in range(self.k):
            is_match &= (
                self.word_codes[duplicate_starts + offset]
                == self.word_codes[source_starts + offset]
            )
        return duplicate_idx[is_match], first_idx[duplicate_idx[is_match]]


def _find_skewed_minimizers(sample: DataFrame, k: int) -> pa.Array:
    """Return the frequent minimizers that would skew a bucket. They affect load balancing, not results."""

    def count_minimizers(chunk):
        yield pa.record_batch(
            list(np.unique_counts(_Edges.of(chunk, k).minimizer)), ["minimizer", "n"]
        )

    counts = (
        map_chunks(sample, count_minimizers, "minimizer long, n long")
        .groupBy("minimizer")
        .agg(F.sum("n").alias("n"))
    )
    skewed = (
        counts.filter(col("n") >= SKEW_EDGE_THRESHOLD)
        .orderBy(desc("n"))
        .limit(MAX_SKEWED_MINIMIZERS)
    )
    return pa.array([row.minimizer for row in skewed.collect()], pa.int64())


def _partition_edges(
    edges: _Edges, skewed_minimizers: pa.Array, num_buckets: int, label_bits: int
) -> Iterator[pa.RecordBatch]:
    """Pack a chunk's edges into one block per bucket.

    Duplicates within the chunk are emitted directly as fragments. A passage shared by millions of documents
    is therefore shuffled to its buckets once per chunk, and its copies reference many different sources.
    """
    duplicate_idx, first_idx = edges.seen_in_earlier_document()
    if len(duplicate_idx):
        verified_fragments = _build_fragments(
            edges.doc_id, edges.start, duplicate_idx, first_idx
        )
        bucket = (
            mixed(edges.doc_id[:1].view(np.uint64)) % np.uint64(num_buckets)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": bucket,
                "runs": [b""],
                "labels": [b""],
                "fragments": [verified_fragments.tobytes()],
            }
        )

    is_skewed = pc.is_in(pa.array(edges.minimizer), skewed_minimizers).to_numpy(
        zero_copy_only=False
    )
    bucket_ids = mixed(
        np.where(is_skewed, edges.hash, edges.minimizer.view(np.uint64))
    ) % np.uint64(num_buckets)
    shuffle_idx = np.delete(np.arange(len(bucket_ids)), duplicate_idx)
    shuffle_idx = shuffle_idx[
        np.argsort(
            bucket_ids[shuffle_idx].astype(np.min_scalar_type(num_buckets)),
            kind="stable",
        )
    ]
    bucket = bucket_ids[shuffle_idx].astype(np.int32)
    doc_id = edges.doc_id[shuffle_idx]
    start = edges.start[shuffle_idx]

    bucket_offsets = find_run_offsets(bucket)
    run_offsets = find_run_offsets(bucket, doc_id, start - np.arange(len(shuffle_idx)))
    runs = np.rec.fromarrays(
        [doc_id[run_offsets[:-1]], start[run_offsets[:-1]], np.diff(run_offsets)],
        dtype=RUN_DTYPE,
    )
    labels = (edges.hash[shuffle_idx] >> np.uint64(64 - label_bits)).astype("<u4")
    yield pa.record_batch(
        {
            "bucket": bucket[bucket_offsets[:-1]],
            "runs": binary_array(
                runs, np.searchsorted(run_offsets, bucket_offsets)
            ).cast(pa.binary()),
            "labels": binary_array(labels, bucket_offsets).cast(pa.binary()),
            "fragments": pa.repeat(b"", len(bucket_offsets) - 1),
        }
    )


def _compact_bucket(blocks: pa.Table) -> pa.Table:
    """Compact the bucket's edges that occur in more than one document into fragments."""
    runs, labels, verified_fragments = (
        flatten_bytes(blocks[name].combine_chunks())[0].view(dtype)
        for name, dtype in (
            ("runs", RUN_DTYPE),
            ("labels", "<u4"),
            ("fragments", FRAGMENT_DTYPE),
        )
    )
    order = np.lexsort((runs["start"], runs["doc_id"]))
    labels = labels[
        concat_ranges(lengths_to_offsets(runs["edges"])[order], runs["edges"][order])
    ]
    runs = runs[order]
    doc_id = np.repeat(runs["doc_id"], runs["edges"])
    start = concat_ranges(runs["start"], runs["edges"])

    first_idx = _first_occurrence_indices(labels)
    is_shared = np.zeros(len(labels), bool)
    is_shared[first_idx[doc_id[first_idx] != doc_id]] = True
    duplicate_idx = np.flatnonzero(
        is_shared[first_idx] & (first_idx != np.arange(len(first_idx)))
    )
    fragments = np.concatenate(
        [
            verified_fragments,
            _build_fragments(doc_id, start, duplicate_idx, first_idx[duplicate_idx]),
        ]
    )
    columns = {
        name: np.ascontiguousarray(fragments[name]) for name in FRAGMENT_DTYPE.names
    }
    return pa.table(
        columns | {"verified": np.arange(len(fragments)) < len(verified_fragments)}
    )


def _build_fragments(
    doc_id: np.ndarray,
    start: np.ndarray,
    duplicate_idx: np.ndarray,
    first_idx: np.ndarray,
) -> np.ndarray:
    """Merge duplicate edges into fragments wherever both they and their first occurrences are consecutive."""
    steps = np.arange(len(duplicate_idx))
    offsets = find_run_offsets(
        doc_id[duplicate_idx],
        start[duplicate_idx] - steps,
        doc_id[first_idx],
        start[first_idx] - steps,
    )
    head_idx = duplicate_idx[offsets[:-1]]
    source_idx = first_idx[offsets[:-1]]
    columns = [
        doc_id[head_idx],
        start[head_idx],
        np.diff(offsets),
        doc_id[source_idx],
        start[source_idx],
    ]
    return np.rec.fromarrays(columns, dtype=FRAGMENT_DTYPE)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into paths by joining end nodes to start nodes. Unmatched nodes are the path endpoints."""
    path_keys = ["doc_id", "source_id", "shift", "verified"]
    fragments = fragments.withColumn("shift", col("start") - col("source_start"))
    start_nodes = fragments.select(
        *path_keys, col("source_start").alias("node"), lit(True).alias("enters")
    )
    end_nodes = fragments.select(
        *path_keys,
        (col("source_start") + col("edges")).alias("node"),
        lit(True).alias("leaves"),
    )
    endpoints = start_nodes.join(end_nodes, [*path_keys, "node"], "full").filter(
        col("enters").isNull() | col("leaves").isNull()
    )
    paths = endpoints.withColumn(
        "last_node", lead("node").over(Window.partitionBy(*path_keys).orderBy("node"))
    )
    return paths.filter("enters").select(
        "doc_id",
        (col("node") + col("shift")).alias("start"),
        (col("last_node") - col("node")).alias("edges"),
        "source_id",
        col("node").alias("source_start"),
        "verified",
    )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN
        combined += hashes[offset : offset + num_windows]
    return mixed(combined)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        np.minimum.reduceat(order, offsets[:-1]), np.diff(offsets)
    )
    return first_idx
