"""Finding benchmark items inside documents by MinHash containment search, in built-in functions only.

Resemblance cannot find a short item in a long document, because the union is nearly all document. But
each MinHash value of an item is one of its shingles drawn at random, so it occurs in a document with a
probability equal to the containment. Items are therefore indexed by their smallest hashes, and documents
probe the index with theirs.

As in LSH Ensemble (Zhu et al., 2016), the index is partitioned by set size and each partition is tuned
by its upper bound. Its signatures are longer than the number of shingles that a match may lack, so no
match is missed. A document probes only the partitions whose items it is large enough to contain, and only
with hashes as low as their signatures'. Candidates are then verified on the shingles themselves.

An item too short for a shingle is one shingle of all its words. Documents are read at each width that occurs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txn_risk.functions.binding import bind_once
from txn_risk.llm.documents import sanitize_text
from txn_risk.llm.shingles import shingle_hashes, shingle_texts
from txn_risk.operators.joins import join_lookup
from txn_risk.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MIN_SIGNATURE_HITS = 2

# Scripts that put no spaces between words, and the two kana length marks, which Unicode assigns to no script.
UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\x{30FC}\x{FF70}"
WORD_CHARS = r"\p{L}\p{N}\p{M}"
WORD_PATTERN = f"[a-z[{WORD_CHARS}&&[^{UNSPACED_SCRIPTS}]]]+|[{WORD_CHARS}]"


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Every document and item such that the document has at least `min_containment` of the item's shingles.

    Returns `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Words are runs of
    letters and digits in lower case, so punctuation and layout cannot hide a leak. In a script without
    spaces, such as Chinese, Japanese or Thai, each character is a word.

    An item of fewer than `width` words matches the documents that have all of them in a row. A null text,
    or one without a word, matches nothing. Texts of any length are read whole. Null ids are reported as
    they are, repeated rows give one match, and an empty table gives none.
    """
    return _find_matches(docs, items, min_containment, width).drop("doc_key").distinct()


def remove_contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """The rows of `docs` that have no `benchmark_matches`, unchanged."""
    leaks = (
        _find_matches(docs, items, min_containment, width).select("doc_key").distinct()
    )
    keyed = docs.select(_row_key("doc_id").alias("doc_key"), struct("*").alias("row"))
    return join_lookup(keyed, leaks, ["doc_key"], ["doc_key"], "left_anti").select(
        "row.*"
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, min_containment: float, width: int
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    docs = docs.select(
        _row_key("doc_id").alias("doc_key"), "doc_id", sanitize_text().alias("text")
    )
    items = materialize(_with_minhash_signatures(items, min_containment, width))
    # One row per power of two and per shorter width, so fewer than 32 + `width`.
    partitions = (
        items.groupBy("width", "size_bound")
        .agg(F.min("needed"), F.max(array_max("signature")))
        .collect()
    )
    bounds = {}
    for item_width, _, smallest, highest in partitions:
        bounds.setdefault(item_width, []).append((smallest, highest))
    candidates = (
        _find_candidate_pairs(docs, items, bounds)
        .groupBy("doc_key")
        .agg(collect_list("item_key").alias("item_keys"))
    )

    def doc_shingles(words: Column) -> Column:
        return flatten(
            array(*[shingle_texts(words, each) for each in bounds]).cast(
                "array<array<string>>"
            )
        )

    suspects = materialize(join_lookup(docs, candidates, ["doc_key"], ["doc_key"]))
    pairs = suspects.withColumn("doc_shingles", bind_once(_tokenize(), doc_shingles))
    pairs = pairs.select(
        "doc_key", "doc_id", "doc_shingles", explode("item_keys").alias("item_key")
    )
    pairs = join_lookup(
        pairs,
        items.select("item_key", "item_id", "shingles", "needed"),
        ["item_key"],
        ["doc_key"],
    )
    # Exploding a single value keeps the filter below from computing the intersection a second time.
    shared = explode(array(F.size(array_intersect("doc_shingles", "shingles"))))
    counted = pairs.withColumns(
        {"item_shingles": F.size("shingles"), "shared_shingles": shared}
    )
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    matches = counted.filter(col("shared_shingles") >= col("needed"))
    return matches.select(
        "doc_key", "doc_id", "item_id", "shared_shingles", "item_shingles", containment
    )


def _with_minhash_signatures(
    items: DataFrame, min_containment: float, width: int
) -> DataFrame:
    """Each distinct item with its shingles, their `width`, its size partition and its MinHash signature."""

    def needed(size: Column) -> Column:
        return ceil(size * min_containment - 1e-9).cast("int")

    def at_own_width(shingles: Callable[[Column, int], Column]) -> Column:
        choices = [
            when(col("width") == each, shingles(col("words"), each))
            for each in range(1, width + 1)
        ]
        return array_distinct(coalesce(*choices))

    items = items.select(
        _row_key("item_id").alias("item_key"), "item_id", sanitize_text().alias("text")
    ).distinct()
    items = items.withColumn("words", _tokenize()).withColumn(
        "width", least(F.size("words"), lit(width))
    )
    items = items.filter(col("width") > 0).withColumn(
        "shingles", at_own_width(shingle_texts)
    )
    size = F.size("shingles")
    upper = col("size_bound")
    items = items.withColumn("size_bound", F.pow(2, ceil(log2(size))).cast("int"))
    hashes = sort_array(at_own_width(shingle_hashes))
    items = items.withColumn(
        "signature", F.slice(hashes, 1, upper - needed(upper) + MIN_SIGNATURE_HITS)
    )
    hits = F.size("signature") - (size - needed(size))
    return items.withColumns({"needed": needed(size), "needed_hits": hits}).drop(
        "text", "words"
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, bounds: dict[int, list[tuple[int, int]]]
) -> DataFrame:
    """The pairs in which the document has enough of the item's signature for a match to be possible.

    `bounds` gives, per width and size partition, the fewest shingles that a match needs and the highest hash.
    """

    def probes_at(words: Column, width: int) -> Column:
        def low_enough(hashes: Column) -> Column:
            ceilings = [
                when(F.size(hashes) >= smallest, lit(highest))
                for smallest, highest in bounds[width]
            ]
            ceiling = array_max(array(*ceilings).cast("array<long>"))
            return bind_once(
                ceiling, lambda limit: F.filter(hashes, lambda value: value <= limit)
            )

        return bind_once(shingle_hashes(words, width), low_enough)

    def probes(words: Column) -> Column:
        return flatten(
            array(*[probes_at(words, width) for width in bounds]).cast(
                "array<array<long>>"
            )
        )

    probing = docs.select(
        "doc_key", explode(bind_once(_tokenize(), probes)).alias("hash")
    )
    index = items.select("item_key", "needed_hits", explode("signature").alias("hash"))
    hits = join_lookup(probing, index, ["hash"], ["doc_key"]).groupBy(
        "doc_key", "item_key", "needed_hits"
    )
    return hits.agg(F.size(collect_set("hash")).alias("hits")).filter(
        col("hits") >= col("needed_hits")
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _row_key(id_column: str) -> Column:
    """Tells rows apart even where their ids are null or shared."""
    return concat_ws(
        ":", col(id_column).cast("string"), F.hex(xxhash64(sanitize_text()))
    )
