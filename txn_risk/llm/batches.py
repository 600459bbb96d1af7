"""Utilities for processing Arrow batches of text within a task, in chunks of a few megabytes.

Python worker memory is not tracked by the JVM. Each array derived from a text is several times
its size, so batches are chunked by bytes rather than by row count. A text is never split.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 2 * CHUNK_BYTES
ROW_BYTES = 64
SPACE = ord(" ")

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices that split `values` into chunks of about `chunk_bytes`."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + ROW_BYTES)
    num_chunks = max(1, round(offsets[-1] / chunk_bytes))
    boundaries = np.unique(
        np.searchsorted(offsets, np.arange(num_chunks + 1) * offsets[-1] // num_chunks)
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df` with `mapInArrow`, chunking by the byte size of the `text` column."""

    def process_batches(batches):
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes):
                yield from func(batch[chunk_slice])

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_chunked_udf(
    func: Callable, schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs `func` in chunks and returns a struct matching `schema_ddl`.

    `func` receives one Arrow array per argument, starting with the text column, and returns one array per field.
    """
    _limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_fields))]
        for chunk_slice in iter_chunk_slices(columns[0], chunk_bytes):
            values = func(*[column[chunk_slice] for column in columns])
            arrays = [
                pa.array(value).cast(field.type)
                for value, field in zip(values, arrow_fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    # Mark as nondeterministic so that a filter on the result does not duplicate the UDF and run it in a second worker.
    return arrow_udf(apply, schema).asNondeterministic()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the 64 MB default Arrow batch size unless configured. The JVM and Python each hold several copies."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, so that workers do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of `data` delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. `offsets` must cover the whole array, and empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def encode_and_hash(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dictionary code (collision-free within this array) and hash (stable across arrays)."""
    encoded = values.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    return (
        codes,
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            codes
        ],
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace (space and bytes 9 to 13)."""

    data: np.ndarray
    """The bytes of all words, each followed by one space."""
    bounds: np.ndarray
    """The byte offsets delimiting the words in `data`."""
    offsets: np.ndarray
    """The word offsets delimiting the texts."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        raw, text_offsets = flatten_bytes(texts)
        raw = np.insert(raw, text_offsets[1:], SPACE)
        keep_mask = (raw != SPACE) & (raw - np.uint8(9) > 4)
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        raw[word_ends], keep_mask[word_ends] = SPACE, True
        data = raw[keep_mask]
        bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            bounds,
            np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def array(self) -> pa.Array:
        """Return a binary array with one value per word."""
        return binary_array(
            self.data[self.data != SPACE], self.bounds - np.arange(len(self.bounds))
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Return the space-joined n-gram for each start index and length."""
        spans = map(
            slice,
            self.bounds[starts].tolist(),
            (self.bounds[starts + lengths] - 1).tolist(),
        )
        return map(self.data.tobytes().__getitem__, spans)
