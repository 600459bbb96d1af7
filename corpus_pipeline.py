"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the
full output of the previous stage. All but the last preserve the input columns, including any extra ones.
Empty input produces empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from txn_risk.llm.decontamination import remove_contaminated_documents
from txn_risk.llm.documents import sanitize_text
from txn_risk.llm.language_id import LanguageLearner, filter_known_languages
from txn_risk.llm.packing import Packer
from txn_risk.llm.queries import PACKED_END_ID, read_table
from txn_risk.llm.simhash import remove_near_duplicates
from txn_risk.llm.substring_dedup import deduplicate_substrings
from txn_risk.session import new_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are always dropped. If no document is labelled, there is nothing to
    classify against, so all other rows are kept. IDs are ignored, so duplicate rows are kept or dropped together.
    """
    model = LanguageLearner().fit(docs)
    return (
        filter_known_languages(docs, model)
        if model.languages
        else docs.filter(sanitize_text().rlike(r"\p{L}"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster.

    Documents are linked when their SimHash fingerprints (3-word shingles) are within Hamming distance 3.
    Null and empty texts form one cluster. Rows with a null ID are dropped and the rest are deduplicated by ID.
    """
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and drop documents left empty.

    Null and empty input texts pass through unchanged. Rows with a null ID are dropped and the rest are
    deduplicated by ID.
    """
    return deduplicate_substrings(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles.

    Items shorter than 5 words must match in full. All other rows pass through unchanged.
    """
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs, checksum and position in a 1024-token sequence.

    A null or empty text yields only the end token. Rows with a null ID are dropped and the rest are
    deduplicated by ID. Use `txn_risk.llm.packing.build_sequences` to get one row per sequence.
    """
    packer = Packer()
    packed_df = packer.place(packer.cut(docs, PACKED_END_ID))
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet under the shared directory."""
    workspace = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
