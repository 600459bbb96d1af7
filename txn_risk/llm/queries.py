"""Predefined queries over a directory containing the `documents`, `pages`, `benchmark` and `labels` tables."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
)

from txn_risk.llm.decontamination import find_benchmark_matches
from txn_risk.llm.documents import in_fold, sanitize_text
from txn_risk.llm.fingerprints import (
    WORD_PATTERN,
    estimate_distinct_count,
    merge_groups,
    sketch,
)
from txn_risk.llm.language_id import LanguageLearner, identify_languages
from txn_risk.llm.lm_scoring import score_documents
from txn_risk.llm.packing import Packer
from txn_risk.llm.ppm import PpmModel
from txn_risk.llm.quality import CoTrainer
from txn_risk.llm.simhash import find_near_duplicate_groups
from txn_risk.llm.site_style_tree import extract_main_text
from txn_risk.llm.substring_dedup import remove_duplicate_spans
from txn_risk.llm.token_store import TokenStore
from txn_risk.llm.unigrams import UnigramModel
from txn_risk.session import new_workspace

STORED_END_ID = 0
PACKED_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(
        docs, LanguageLearner().fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, and checksum the remaining words."""
    trimmed = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    remaining_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return trimmed.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def source_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge document sketches by source and estimate each source's distinct shingle count."""
    sketches = read_table(spark, data_dir, "documents").select(
        "source", sketch(sanitize_text()).alias("sketch")
    )
    return merge_groups(sketches, ["source"]).withColumn(
        "distinct_shingles", estimate_distinct_count(col("sketch"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and PPM models. One seventh is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    train_docs = docs.filter(~held_out)
    scores = score_documents(docs, [UnigramModel(train_docs), PpmModel(train_docs)])
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per matching document and benchmark item."""
    return find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, and read back each document's location, length and checksum."""
    store = TokenStore(spark, new_workspace(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), STORED_END_ID)
    checksums = store.tokens().select(
        "doc_id", _crc32_of_ids(col("token_ids")).alias("ids_crc32")
    )
    return store.index().join(checksums, "doc_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the position and checksum of each piece."""
    packer = Packer()
    pieces = packer.cut(read_table(spark, data_dir, "documents"), PACKED_END_ID)
    return packer.place(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, with a `keep` flag for filtering."""
    docs = read_table(spark, data_dir, "documents")
    scores = (
        CoTrainer()
        .fit(docs, read_table(spark, data_dir, "labels"), ["quality", "toxic"])
        .score(docs)
    )
    is_quality = col("quality_score") >= 0.5
    is_toxic = col("toxic_score") > 0.5
    classified = scores.withColumns(
        {"is_quality": is_quality, "is_toxic": is_toxic, "keep": is_quality & ~is_toxic}
    )
    return classified.select(
        "doc_id", "quality_score", "is_quality", "toxic_score", "is_toxic", "keep"
    )


def _crc32_of_ids(token_ids: Column) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "long")(token_ids)
