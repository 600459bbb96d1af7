"""Exact substring deduplication: remove passages that already occur in an earlier document.

`de_bruijn` generates candidate repeated paths. Each path matched only by hash is extracted once from its source
document and compared word for word with every candidate span. Duplicates are then removed from later documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when

from txn_risk.llm.batches import (
    SPACE,
    Words,
    make_chunked_udf,
    map_chunks,
    lengths_to_offsets,
)
from txn_risk.llm.de_bruijn import find_self_loop_repeats, find_repeated_paths
from txn_risk.llm.documents import deduplicate_by_doc_id, named, texts

WINDOW_WORDS = 13

PATH_KEY = ["source_id", "source_start", "edges"]
VERIFICATION_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int32()),
        ("edges", pa.int32()),
        ("stray", pa.binary()),
    ]
)
TRIMMED_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>"


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, label_bits: int = 32
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Returns each document's `doc_id`, remaining `text`, `n_words`, `n_removed`, and `removed_spans` as
    half-open ranges of word indices. Words are split on ASCII whitespace and compared without normalization,
    and windows are matched against the original input. Remaining words keep their trailing whitespace. The
    result is exact: lowering `label_bits` (at most 32) only produces more hash collisions to resolve.

    Null text is treated as empty. A text that is shorter than the window, or only repeats itself, is unchanged.
    Rows with a null id are dropped, and rows that share an id are deduplicated, keeping the greatest text.
    Empty input returns no rows.
    """
    return _trim_documents(
        _with_duplicate_spans(deduplicate_by_doc_id(texts(docs)), window, label_bits),
        window,
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return `docs` with `remove_duplicate_spans` applied to `text`, updating `n_chars` if present.

    Documents with all words removed are dropped. Those with none removed are unchanged, even if null or empty.
    """
    docs = deduplicate_by_doc_id(docs)
    other_cols = struct(*[named(name) for name in docs.columns if name != "text"])
    metadata = docs.select(
        col("doc_id").cast("long"),
        other_cols.alias("rest"),
        col("text").isNotNull().alias("has_text"),
    )
    # Join before trimming, while Spark still knows that the texts are partitioned by id.
    trimmed = _trim_documents(
        _with_duplicate_spans(texts(docs), window).join(
            metadata.hint("shuffle_hash"), "doc_id"
        ),
        window,
    )

    is_changed = col("n_removed") > 0
    updated_cols = {"text": when(col("has_text"), col("text"))}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = when(is_changed, F.length("text")).otherwise(
            col("rest.n_chars")
        )
    remaining_docs = trimmed.filter(~is_changed | (col("n_removed") < col("n_words")))
    return remaining_docs.select(
        *[
            updated_cols.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _with_duplicate_spans(
    docs: DataFrame, window: int, label_bits: int = 32
) -> DataFrame:
    """Add a `rows` column with each document's duplicate spans. The three joins share one shuffle of the texts."""
    if window < 1 or not 1 <= label_bits <= 32:
        raise ValueError("window must be positive, and label_bits from 1 to 32")
    paths = find_repeated_paths(docs, window, label_bits)
    verified = paths.filter("verified").select("doc_id", "start", "edges")
    unverified = paths.filter(~col("verified")).drop("verified")
    candidates = unverified.join(
        _with_source_words(unverified.select(*PATH_KEY).distinct(), docs, window),
        PATH_KEY,
    )
    return _join_rows_by_doc(
        docs, _verify_candidates(candidates, docs, window).union(verified), "left"
    )


def _trim_documents(docs: DataFrame, window: int) -> DataFrame:
    trim_udf = make_chunked_udf(
        lambda batch, spans: _trim_batch(batch, spans, window), TRIMMED_SCHEMA
    )
    other_cols = docs.drop("text", "rows").columns
    return docs.select(*other_cols, trim_udf("text", "rows").alias("trimmed")).select(
        *other_cols, "trimmed.*"
    )


def _join_rows_by_doc(
    docs: DataFrame, rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Collect `rows` into one array per `doc_id` and join it to `docs`. A hash join avoids sorting the texts."""
    fields = struct(*[name for name in rows.columns if name != "doc_id"])
    rows_by_doc = rows.groupBy("doc_id").agg(collect_list(fields).alias("rows"))
    return docs.join(rows_by_doc.hint("shuffle_hash"), "doc_id", how)


def _extract_span_words(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Explode a chunk's `rows` into one row per span, adding its `doc_id` and the `words` it covers."""
    words = Words.of(chunk["text"])
    doc_idx = pc.list_parent_indices(chunk["rows"]).to_numpy()
    spans = pa.RecordBatch.from_struct_array(chunk["rows"].flatten())
    phrases = words.phrases(
        words.offsets[doc_idx] + spans["start"].to_numpy(),
        spans["edges"].to_numpy() + window - 1,
    )
    spans = spans.append_column("doc_id", chunk["doc_id"].take(doc_idx))
    return spans.append_column("words", pa.array(list(phrases), pa.binary()))


def _with_source_words(paths: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Add each path's `source_words`."""

    def extract_source_words(chunk):
        spans = _extract_span_words(chunk, window).select(
            ["doc_id", "start", "edges", "words"]
        )
        yield spans.rename_columns([*PATH_KEY, "source_words"])

    source_docs = _join_rows_by_doc(docs, paths.toDF("doc_id", "start", "edges"))
    return map_chunks(
        source_docs,
        extract_source_words,
        "source_id long, source_start int, edges int, source_words binary",
    )


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, window: int
) -> DataFrame:
    """Return the spans confirmed to occur in an earlier document.

    A window that differs from its candidate source is a hash collision, and its words are stored in `stray`.
    Every occurrence of those words also mismatches, so comparing the mismatches with each other resolves them.
    """

    def verify_chunk(chunk):
        spans = _extract_span_words(chunk, window)
        names = ("doc_id", "start", "edges", "words", "source_id", "source_words")
        columns = [
            spans[name].to_numpy(zero_copy_only=False).tolist() for name in names
        ]
        results = [
            result
            for candidate in zip(*columns)
            for result in _compare_windows(*candidate, window)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(VERIFICATION_SCHEMA))
        )

    candidate_docs = _join_rows_by_doc(docs, candidates.drop("source_start"))
    results = map_chunks(
        candidate_docs, verify_chunk, "doc_id long, start int, edges int, stray binary"
    )
    is_confirmed = col("stray").isNull()
    first_id = F.min("doc_id").over(
        Window.partitionBy("stray", when(is_confirmed, col("doc_id")))
    )
    duplicate_spans = results.withColumn("first_id", first_id).filter(
        is_confirmed | (col("first_id") < col("doc_id"))
    )
    return duplicate_spans.select("doc_id", "start", "edges")


def _compare_windows(
    doc_id: int,
    start: int,
    edges: int,
    words: bytes,
    source_id: int,
    source_words: bytes,
    window: int,
) -> Iterator[tuple]:
    if words == source_words:
        if source_id < doc_id:
            yield doc_id, start, edges, None
        return
    tokens = words.split(b" ")
    source_tokens = source_words.split(b" ")
    for offset in range(edges):
        if tokens[offset : offset + window] != source_tokens[offset : offset + window]:
            yield doc_id, start + offset, 1, b" ".join(tokens[offset : offset + window])
        elif source_id < doc_id:
            yield doc_id, start + offset, 1, None


def _trim_batch(batch: pa.Array, duplicate_spans: pa.Array, window: int) -> tuple:
    words = Words.of(batch)
    remove_mask = _duplicate_word_mask(words, duplicate_spans, window)
    n_removed = np.diff(lengths_to_offsets(remove_mask)[words.offsets])
    output_texts = batch.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    removed_spans = [[] for _ in output_texts]
    for row in np.flatnonzero(n_removed):
        row_mask = remove_mask[words.offsets[row] : words.offsets[row + 1]]
        output_texts[row] = _remove_words(output_texts[row], row_mask)
        boundaries = np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        ).tolist()
        removed_spans[row] = [
            {"start": start, "stop": stop}
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
    return pa.array(output_texts, pa.binary()), words.counts, n_removed, removed_spans


def _duplicate_word_mask(
    words: Words, duplicate_spans: pa.Array, window: int
) -> np.ndarray:
    """Return a mask of a chunk's words in duplicate windows, including later iterations of a duplicate self-loop."""
    n_words = words.offsets[-1]
    spans = duplicate_spans.flatten()
    span_starts = (
        words.offsets[pc.list_parent_indices(duplicate_spans).to_numpy()]
        + spans.field("start").to_numpy()
    )
    is_duplicate = _interval_mask(
        span_starts, span_starts + spans.field("edges").to_numpy(), n_words
    )

    positions = np.arange(n_words) - np.repeat(words.offsets[:-1], words.counts)
    starts = np.flatnonzero(positions <= np.repeat(words.counts - window, words.counts))
    tokens = words.array()
    same_as_next = pc.equal(tokens[:-1], tokens[1:]).to_numpy(zero_copy_only=False)
    loop_starts = np.maximum.accumulate(
        np.where(
            find_self_loop_repeats(same_as_next, starts, positions[starts], window),
            0,
            starts,
        )
    )
    starts = starts[is_duplicate[loop_starts]]
    return _interval_mask(starts, starts + window, n_words)


def _interval_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _remove_words(text: bytes, remove_mask: np.ndarray) -> bytes:
    """Remove the words flagged in `remove_mask`, along with their trailing whitespace."""
    raw = np.frombuffer(text, np.uint8)
    in_word = (raw != SPACE) & (raw - np.uint8(9) > 4)
    starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
    trimmed = (
        text[: starts[0]]
        + raw[starts[0] :][
            np.repeat(~remove_mask, np.diff(starts, append=len(raw)))
        ].tobytes()
    )
    return trimmed.rstrip() if remove_mask[-1] else trimmed
