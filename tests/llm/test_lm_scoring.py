"""Test language model scores against byte-level and word-level reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from txn_risk.llm.lm_scoring import score_documents
from txn_risk.llm.ppm import PpmModel
from txn_risk.llm.queries import language_model_scores, read_table
from txn_risk.llm.unigrams import UnigramModel


def tokens(text):
    return [*split_words(ascii_lower(text)), None]


def predictions(text, order):
    """Yield each symbol in the text with its contexts, ordered from longest to shortest."""
    stream = b"\xff" * order + " ".join(tokens(text)[:-1]).encode() + b"\xff"
    for i in range(order, len(stream)):
        yield stream[i], [stream[i - length : i] for length in range(order, -1, -1)]


def brute_force_scores(train_texts, rows, order):
    trie = defaultdict(Counter)
    for text in train_texts:
        for symbol, contexts in predictions(text, order):
            for context in contexts:
                trie[context][symbol] += 1
    unigram_counts = Counter(token for text in train_texts for token in tokens(text))
    total_tokens = unigram_counts.total()

    def compute_probability(symbol, contexts):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in map(trie.__getitem__, contexts):
            if remaining_count := sum(
                n for other, n in symbol_counts.items() if other not in excluded
            ):
                if symbol in symbol_counts:
                    return (
                        escape_prob
                        * symbol_counts[symbol]
                        / (remaining_count + len(symbol_counts))
                    )
                escape_prob *= len(symbol_counts) / (
                    remaining_count + len(symbol_counts)
                )
                excluded.update(symbol_counts)
        return escape_prob / (256 - len(excluded))

    for doc_id, text in rows:
        token_counts = [unigram_counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((n + 1) / (total_tokens + len(unigram_counts) + 1))
            for n in token_counts
        )
        ppm_score = sum(
            math.log10(compute_probability(*step)) for step in predictions(text, order)
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total_tokens, unigram_score, ppm_score


def scores(spark, train_texts, rows, order=4, broadcast_limit=2**19):
    train_df = documents(spark, enumerate(train_texts))
    models = [
        UnigramModel(train_df, broadcast_limit),
        PpmModel(train_df, order, broadcast_limit),
    ]
    return score_documents(with_conflicting_columns(documents(spark, rows)), models)


@pytest.mark.parametrize("order, common", [(4, 2**19), (4, 50), (2, 0), (6, 500)])
def test_scores_are_independent_of_broadcast_limit(
    spark, many_partitions, order, common
):
    rng = random.Random(order)
    train_texts = [
        None,
        "One",
        "one",
        *(make_random_text(rng, 50, lang) for lang in ("aa", "bb", "cc") * 5),
    ]
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, train_texts[-1]),
        (3, "One"),
        (3, make_random_text(rng, 30, "bb").upper()),
    ]
    assert_same_rows(
        scores(spark, train_texts, rows, order, common),
        brute_force_scores(train_texts, rows, order),
    )


def test_empty_tables(spark):
    assert_same_rows(
        scores(spark, [], [(1, "ab")]), [(1, 2, 0, 0, 0.0, 3 * math.log10(1 / 256))]
    )
    assert scores(spark, ["text"], []).count() == 0


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PpmModel(documents(spark, [(1, make_random_text(random.Random(1), 300))]))
    contexts = [
        int.from_bytes(context)
        for context in (b"kaki", b"zzki", b"zzzi", b"zzzz", b"\xff" * 4)
    ]
    keys = [(context << 8 | symbol,) for context in contexts for symbol in range(256)]
    ngrams_df = spark.createDataFrame(keys, "key long")
    totals_df = (
        model.priced(ngrams_df)
        .groupBy(shiftright("key", 8))
        .agg(F.sum(F.pow(10, "log10_p")))
    )
    assert_same_rows(totals_df, [(context, 1.0) for context in contexts])


def test_query_excludes_held_out_documents_from_training(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    expected = brute_force_scores(
        [text for doc_id, text in rows if not held_out[doc_id]], rows, 4
    )
    assert_same_rows(
        language_model_scores(spark, data_dir),
        [(row[0], held_out[row[0]], *row[1:]) for row in expected],
    )
