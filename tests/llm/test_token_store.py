"""Test encoding against the tokenizers library, and the token store with write/read round trips."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    deduplicate_by_id,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from txn_risk.llm import tokenization
from txn_risk.llm.queries import read_table, stored_tokens
from txn_risk.llm.token_store import StorageLayout, TokenStore

TEXT_FRAGMENTS = [
    *"ab1.'  \n\n\t\r\x0b\x00\x1c\x85\xa0 ᠎  　éà😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(
    tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", 50_000)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    rng = random.Random(1)
    encoder = tokenization.TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for max_fragments in (0, 1, 3, 30, 30):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(1500)
        ]
        token_ids, offsets = encoder.encode(
            pa.array(["sliced off", *texts])[1:], end_id=7
        )
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, encode, many_partitions
):
    rows = [
        *enumerate(make_edge_case_texts(), -2),
        (None, "no id"),
        (1, "One"),
        (2, "a rival text"),
    ]
    store = TokenStore(spark, tmp_path)
    store.write(with_conflicting_columns(documents(spark, rows)), end_id=0)
    tokens_by_doc = {
        doc_id: [*encode(text), 0] for doc_id, text in deduplicate_by_id(rows).items()
    }
    stored_rows = [
        row
        for file in sorted(tmp_path.glob("tokens/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["doc_id"], row["token_ids"]) for row in stored_rows] == list(
        tokens_by_doc.items()
    )
    token_counts = list(map(len, tokens_by_doc.values()))
    assert_same_rows(
        store.index(),
        zip(tokens_by_doc, accumulate(token_counts, initial=0), token_counts),
    )

    stream = [token for part in tokens_by_doc.values() for token in part]
    for start, stop in (
        (0, 1),
        (3, 40),
        (len(stream) - 5, len(stream) + 5),
        (9, 9),
        (10**9, 10**10),
    ):
        parts = sorted(store.stretch(start, stop).collect())
        assert [token for part in parts for token in part.token_ids] == stream[
            start:stop
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, rows), end_id=0)


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, tmp_path)
    store.write(documents(spark, []), end_id=0)
    assert store.tokens().count() == store.index().count() == 0


@pytest.mark.parametrize(
    "encoding, marker", [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")]
)
def test_storage_layout_enables_data_skipping_for_point_lookups(
    spark, tmp_path, encode, encoding, marker
):
    rng = random.Random(2)
    rows = [(doc_id, make_random_text(rng, 100)) for doc_id in range(1000)]
    store = TokenStore(spark, tmp_path)
    store.write(
        documents(spark, rows),
        0,
        layout=StorageLayout(encoding, row_group_bytes=2**16, page_rows=8),
    )

    footers = [pq.read_metadata(file) for file in tmp_path.glob("tokens/*.parquet")]
    column_chunks = [
        footer.row_group(i).column(2)
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert len(column_chunks) > len(footers)
    for chunk in column_chunks:
        assert (
            marker in " ".join(chunk.encodings)
            and chunk.has_column_index
            and chunk.has_offset_index
        )
        assert chunk.total_compressed_size < 1.2 * 2**16

    lookup_df = store.tokens().filter("doc_id = 500")
    assert [row.token_ids for row in lookup_df.collect()] == [
        [*encode(rows[500][1]), 0]
    ]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 8


def test_stored_tokens_query_matches_reference(spark, data_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        token_ids = np.array([*encode(text), 0], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(stored_tokens(spark, data_dir), expected)
