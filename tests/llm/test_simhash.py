"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_texts,
    deduplicate_by_id,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from txn_risk.llm import vantage_trees
from txn_risk.llm.components import find_connected_components
from txn_risk.llm.queries import near_copies, read_table
from txn_risk.llm.simhash import find_near_duplicate_groups, remove_near_duplicates


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_close_pairs(points, radius):
    points = np.array(points, np.uint64)
    within_radius = np.tril(np.bitwise_count(points[:, None] ^ points) <= radius, -1)
    return [tuple(pair) for pair in np.argwhere(within_radius).tolist()]


def label_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_groups(rows):
    ids, texts = zip(*deduplicate_by_id(rows).items())
    fingerprints = list(map(fingerprint, texts))
    return list(
        zip(
            ids,
            fingerprints,
            [
                ids[root]
                for root in label_components(
                    len(ids), find_close_pairs(fingerprints, 3)
                )
            ],
        )
    )


def make_clustered_points(seed):
    """Generate random points, chains of near neighbours, and a dense cluster that varies in only nine bits."""
    rng = random.Random(seed)
    points = [rng.getrandbits(64) for _ in range(1500)]
    for _ in range(1500):
        neighbour = rng.choice(points[-200:])
        points.append(
            neighbour
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list({*points, *(points[0] ^ value << 40 for value in range(400))})


@pytest.mark.parametrize(
    "radius, shard_size", [(3, 100), (3, 10_000), (1, 100), (4, 800), (0, 500)]
)
def test_vantage_tree_search_matches_brute_force(spark, radius, shard_size):
    points = make_clustered_points(radius)
    table = pa.table(
        {
            "node": range(len(points)),
            "fingerprint": np.array(points, np.uint64).view(np.int64),
        }
    )
    fingerprints_df = spark.createDataFrame(table)
    pairs = find_close_pairs(points, radius)
    assert (
        sorted(
            map(
                tuple,
                vantage_trees.close_pairs(
                    fingerprints_df, radius, shard_size
                ).collect(),
            )
        )
        == pairs
    )
    components_df = find_connected_components(
        vantage_trees.find_spanning_edges(fingerprints_df, radius, shard_size)
    )
    assert_same_rows(
        components_df,
        [
            (node, root)
            for node, root in enumerate(label_components(len(points), pairs))
            if node != root
        ],
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    num_leaves = sum(
        1
        for _ in vantage_trees._search_pairs(
            points, np.arange(len(points)), half=0, radius=3
        )
    )
    assert num_leaves * vantage_trees.LEAF_SIZE**2 < 0.03 * len(points) ** 2


def test_connected_components_handles_long_chain_and_star(spark, many_partitions):
    chain = random.Random(2).sample(range(-50, 100), 150)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, node) for node in range(200, 600)
    ]
    expected = [(node, -50) for node in range(-49, 100)] + [
        (node, 200) for node in (*range(201, 600), 999)
    ]
    assert_same_rows(
        find_connected_components(
            spark.createDataFrame(edges, vantage_trees.EDGE_SCHEMA)
        ),
        expected,
    )


def test_handles_edge_case_rows_and_large_duplicate_groups(spark):
    rng = random.Random(3)
    original = make_random_text(rng, 400)
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id"),
        (3, "One"),
        (4, "a rival"),
        (9, "TWO words"),
    ]
    rows += [
        (doc_id, f"{original} {make_random_text(rng, doc_id % 2 * 8)}")
        for doc_id in range(10, 300)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_groups(rows)
    actual = find_near_duplicate_groups(docs, shard_size=20).collect()
    assert (
        sorted(
            (doc_id, value % 2**64, canonical_id)
            for doc_id, value, canonical_id in actual
        )
        == expected
    )

    canonical_rows = [
        (doc_id, deduplicate_by_id(rows)[doc_id] or None)
        for doc_id, _, canonical_id in expected
        if doc_id == canonical_id
    ]
    assert_same_rows(
        remove_near_duplicates(docs),
        with_conflicting_columns(documents(spark, canonical_rows)),
    )
    empty_df = remove_near_duplicates(documents(spark, []).select("text", "doc_id"))
    assert (empty_df.columns, empty_df.count()) == (["text", "doc_id"], 0)


def test_near_copies_query_matches_brute_force(spark, data_dir):
    expected = brute_force_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected_hex = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    ]
    assert_same_rows(near_copies(spark, data_dir), expected_hex)
