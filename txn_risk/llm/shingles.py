"""Word shingles as built-in column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from txn_risk.functions.binding import bind_once


def index_sequence(count: Column, start: Column | int = 1, step: int = 1) -> Column:
    """Return every `step`-th index in `[start, start + count)`, or an empty array if `count` is not positive."""
    indices = sequence(lit(start), start + count - 1, lit(step))
    return when(count > 0, indices).otherwise(array().cast("array<int>"))


def hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def shingle_hash(hashes: Column, position: Column, width: int) -> Column:
    """Hash the `width` words starting at `position` using the output of `hash_words`, without building a string."""
    return xxhash64(*[hashes[position + (offset - 1)] for offset in range(width)])


def shingle_hashes(words: Column, width: int) -> Column:
    """Return the hash of every shingle of `width` words, including duplicates."""

    def hash_shingles(hashes: Column) -> Column:
        return transform(
            index_sequence(size(hashes) - (width - 1)),
            lambda pos: shingle_hash(hashes, pos, width),
        )

    return bind_once(hash_words(words), hash_shingles)


def shingle_texts(words: Column, width: int) -> Column:
    """Return every shingle of `width` words as a space-separated string, including duplicates."""

    def build_shingles(bound_words: Column) -> Column:
        starts = index_sequence(size(bound_words) - (width - 1))
        return transform(
            starts, lambda pos: concat_ws(" ", F.slice(bound_words, pos, width))
        )

    return bind_once(words, build_shingles)
