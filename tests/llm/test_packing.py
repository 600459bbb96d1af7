"""Test sequence packing with round trips and against a single-pass best-fit-decreasing reference."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    deduplicate_by_id,
    with_conflicting_columns,
)
from txn_risk.llm.packing import Packer, best_fit_decreasing, build_sequences
from txn_risk.llm.queries import packed_pieces, read_table


def reference_best_fit(sizes, capacity):
    """Pack `sizes` with best-fit decreasing and return the sorted bin loads."""
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + size <= capacity), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    return sorted(bin_loads)


def validate_sequence_lengths(placements, capacity):
    """Assert that sequences fit `capacity` with no gaps or overlaps, and return their sorted lengths."""
    pieces_by_sequence = defaultdict(list)
    for row in placements:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return sorted(
        sum(length for _, length in pieces) for pieces in pieces_by_sequence.values()
    )


def make_pieces_df(spark, sizes):
    return spark.createDataFrame(
        [(n, 0, size) for n, size in enumerate(sizes)],
        "doc_id long, piece int, length long",
    )


def test_best_fit_decreasing_matches_reference():
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    bin_loads = np.bincount(best_fit_decreasing(sizes, 100)[0], sizes)
    assert sorted(bin_loads[bin_loads > 0]) == reference_best_fit(sizes, 100)
    with pytest.raises(ValueError, match="1 to 99 tokens"):
        best_fit_decreasing(sizes, 99)


def test_hierarchical_packing_is_partition_invariant_and_close_to_single_pass(
    spark, many_partitions
):
    rng = random.Random(2)
    sizes = [min(100, 1 + int(rng.expovariate(1 / 30))) for _ in range(2000)] + [
        7
    ] * 1000
    packer = Packer(100, group_pieces=200, fan_in=3)
    placements, repartitioned = (
        sorted(
            packer.place(make_pieces_df(spark, sizes).repartition(partitions)).collect()
        )
        for partitions in (1, 7)
    )
    assert placements == repartitioned and [row.length for row in placements] == sizes
    assert len(validate_sequence_lengths(placements, 100)) <= 1.01 * len(
        reference_best_fit(sizes, 100)
    )


def test_merges_underfilled_sequences_across_groups(spark):
    placements = (
        Packer(1000, group_pieces=20, fan_in=2)
        .place(make_pieces_df(spark, [3] * 300))
        .collect()
    )
    assert validate_sequence_lengths(placements, 1000) == [900]


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, encode):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id"),
        (3, "One"),
        (4, "a rival"),
        (8, " a" * 63),
        (9, " a" * 64),
    ]
    packer = Packer(64)
    placements_df = packer.place(
        packer.cut(with_conflicting_columns(documents(spark, rows)), end_id=2)
    )
    packed = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in build_sequences(placements_df).collect()
    }
    restored = defaultdict(list)
    lengths = defaultdict(list)
    for row in sorted(placements_df.collect()):
        assert (row.piece, row.start) == (
            len(lengths[row.doc_id]),
            len(restored[row.doc_id]),
        )
        restored[row.doc_id] += packed[row.sequence_id][
            row.offset : row.offset + row.length
        ]
        lengths[row.doc_id].append(row.length)
    assert restored == {
        doc_id: [*encode(text), 2] for doc_id, text in deduplicate_by_id(rows).items()
    }
    assert (lengths[0], lengths[8], lengths[9]) == ([1], [64], [1, 64])
    assert (
        build_sequences(
            packer.place(packer.cut(documents(spark, []), end_id=2))
        ).count()
        == 0
    )


def test_packed_pieces_query_matches_reference(spark, data_dir, encode):
    token_ids = {
        row.doc_id: [*encode(row.text), 2]
        for row in read_table(spark, data_dir, "documents").collect()
    }
    placements = packed_pieces(spark, data_dir).collect()
    for row in placements:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    lengths = validate_sequence_lengths(placements, 1024)
    assert lengths == reference_best_fit(
        [row.length for row in placements], 1024
    ) and sum(lengths) == sum(map(len, token_ids.values()))
