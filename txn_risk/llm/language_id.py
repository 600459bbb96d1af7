"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are the character n-grams of a text's lowercased words, hashed into a fixed-size table.
The model is trained with stochastic gradient descent on a bounded sample and then applied to full texts.

Two techniques make its confidence reliable enough for filtering documents. An extra class is trained on
random subwords, which is what an unknown language looks like after hashing. A length-dependent
temperature is also fitted on held-out documents, so predictions scoring 0.5 are correct half the time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.llm.batches import (
    BATCH_BYTES,
    broadcast,
    iter_chunk_slices,
    make_chunked_udf,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from txn_risk.llm.documents import bounded_sample, sanitize_text

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

SUBWORD_LENGTHS = (2, 3, 4, 5)
SUBWORD_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHUNK_BYTES = 2**18
BATCH_SIZE = 32
SPAN_CHARACTERS = (4, 200)
CALIBRATION_SPANS = 3000
CALIBRATION_HOLDOUT_ONE_IN = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. The last class represents all unknown languages."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    half_sure_length: float = 0.0
    """The text length, in characters, at which the logits are scaled by half of `sharpness`."""

    def prediction(
        self, spark: SparkSession, text: Column, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct column of `lang_pred`, `score` and `rejected`. `text` must not be null."""
        broadcast_model = broadcast(spark, self)
        schema = "lang_pred string, score double, rejected boolean"
        return make_chunked_udf(
            lambda batch: broadcast_model.value.predict(batch, min_confidence),
            schema,
            BATCH_BYTES,
        )(text)

    def predict(
        self, batch: pa.Array, min_confidence: float = MIN_CONFIDENCE
    ) -> tuple[np.ndarray, ...]:
        """Return each text's most likely known language, its probability, and whether the text is rejected.

        `min_confidence` applies to the sum of the top two probabilities, to tolerate long foreign-language quotes.
        """
        probs = np.column_stack([np.zeros(len(batch)), self.chances(batch)])
        confidence = np.sort(probs, axis=1)[:, -2:].sum(axis=1)
        class_names = np.array([UNDETERMINED, *self.languages], object)
        return (
            class_names[probs.argmax(axis=1)],
            probs.max(axis=1),
            (confidence == 0) | (confidence < min_confidence),
        )

    def chances(self, batch: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each known language per text; all 0 for texts without letters."""
        probs = np.zeros((len(batch), len(self.languages)))
        if not self.languages:
            return probs
        # With few languages it is cheaper to apply the output layer before mean pooling than after.
        project_first = len(self.bias) < len(self.weights)
        table = np.ascontiguousarray(
            (self.embeddings @ self.weights if project_first else self.embeddings).T
        )
        for chunk_slice in iter_chunk_slices(batch, CHUNK_BYTES):
            buckets, offsets = hash_subwords(batch[chunk_slice], len(self.embeddings))
            pooled = _mean_pool(table, buckets, offsets)
            lengths = np.diff(offsets)
            logits = (pooled if project_first else pooled @ self.weights) + self.bias
            known_probs = _softmax(
                _scale_logits(logits, lengths, self.sharpness, self.half_sure_length)
            )[:, :-1]
            probs[chunk_slice] = (
                np.maximum(known_probs, np.finfo(float).tiny) * (lengths > 0)[:, None]
            )
        return probs


@dataclass(frozen=True)
class LanguageLearner:
    """Trains a `LanguageModel` on up to `max_documents` labelled documents and `max_bytes` of total text."""

    max_documents: int = 20_000
    max_bytes: int = 6 * 2**20
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 1500
    learning_rate: float = 0.5
    seed: int = 42

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Fit on `text` and `lang` only. Rows missing either are skipped, and duplicates count once."""
        labelled_df = docs.select(
            sanitize_text().alias("text"), col("lang").cast("string")
        )
        labelled_df = labelled_df.filter(
            col("lang").isNotNull() & (col("lang") != UNDETERMINED)
        )
        sample = (
            bounded_sample(labelled_df, self.max_documents, self.max_bytes, "lang")
            .toArrow()
            .sort_by("ticket")
        )
        buckets, lengths = _sample_subwords(
            sample["text"].combine_chunks(), 2**self.bucket_bits
        )
        has_subwords = lengths > 0
        languages, labels = np.unique(
            np.array(sample["lang"].to_pylist(), object)[has_subwords],
            return_inverse=True,
        )
        if not len(languages):
            return LanguageModel((), *[np.zeros(0)] * 3)
        examples = _Examples(
            buckets,
            lengths_to_offsets(lengths)[:-1][has_subwords],
            lengths[has_subwords],
            labels,
        )

        is_holdout = np.zeros(len(labels), bool)
        for label in range(len(languages)):
            is_holdout[
                np.flatnonzero(labels == label)[
                    CALIBRATION_HOLDOUT_ONE_IN - 1 :: CALIBRATION_HOLDOUT_ONE_IN
                ]
            ] = True
        rng = np.random.default_rng(self.seed)
        params = self._descend(examples.subset(~is_holdout), len(languages) + 1, rng)
        calibration = (
            _calibrate(*params, examples.subset(is_holdout), rng)
            if is_holdout.any()
            else ()
        )
        return LanguageModel(tuple(languages), *params, *calibration)

    def _descend(
        self, examples: "_Examples", num_classes: int, rng: np.random.Generator
    ) -> tuple:
        """Run minibatch SGD on variable-length spans so the model handles both short and long texts."""
        embeddings = np.zeros((2**self.bucket_bits, self.dimensions), np.float32)
        weights = rng.normal(
            0, self.dimensions**-0.5, (self.dimensions, num_classes)
        ).astype(np.float32)
        bias = np.zeros(num_classes, np.float32)
        bucket_to_column = np.zeros(len(embeddings), np.int64)
        for step in range(self.steps):
            buckets, lengths, labels = examples.spans(
                BATCH_SIZE, SPAN_CHARACTERS[1], rng
            )
            noise_length = lengths[: BATCH_SIZE // 8].sum()
            buckets[:, :noise_length] = rng.integers(
                len(embeddings), size=(len(buckets), noise_length)
            )
            labels[: BATCH_SIZE // 8] = num_classes - 1

            active_buckets, _ = np.unique(buckets, return_counts=True)
            bucket_to_column[active_buckets] = np.arange(len(active_buckets))
            flat_indices = bucket_to_column[buckets] + np.repeat(
                np.arange(BATCH_SIZE) * len(active_buckets), lengths
            )
            counts = np.bincount(
                flat_indices.ravel(), minlength=BATCH_SIZE * len(active_buckets)
            ).astype(np.float32)
            counts = counts.reshape(BATCH_SIZE, -1)
            sizes = (len(buckets) * lengths[:, None]).astype(np.float32)
            hidden = counts @ embeddings[active_buckets] / sizes
            grad_logits = _softmax(hidden @ weights + bias).astype(np.float32)
            grad_logits[np.arange(BATCH_SIZE), labels] -= 1

            # Mean pooling divides each subword's gradient by the span size; use its square root to compensate.
            lr = self.learning_rate * (1 - step / self.steps)
            embeddings[active_buckets] -= lr * (
                counts.T @ (grad_logits @ weights.T / np.sqrt(sizes))
            )
            weights -= lr * hidden.T @ grad_logits / BATCH_SIZE
            bias -= lr * grad_logits.mean(axis=0)
        return embeddings, weights, bias


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its probability `score`, and a `rejected` flag for low confidence.

    Produces one row per input row, regardless of id, and never truncates texts. Null texts and texts
    without letters are labelled 'und', scored 0 and rejected, as is every text if the model has no
    languages. Ties are broken alphabetically.
    """
    prediction = model.prediction(docs.sparkSession, sanitize_text(), min_confidence)
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the input rows that `identify_languages` does not reject, unchanged."""
    return docs.filter(
        ~model.prediction(docs.sparkSession, sanitize_text(), min_confidence)[
            "rejected"
        ]
    )


def hash_subwords(batch: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams starting at each letter and before each word, one row per n.

    N-grams are truncated at the end of a word. Also returns the column offsets that delimit each text.
    """
    lowercased = pc.utf8_lower(batch)
    code_points = np.frombuffer(
        flatten_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    letters = np.where(np.strings.isalpha(alphabet.view("<U1")), alphabet, 0).take(
        code_points
    )
    letters = np.insert(
        letters, np.append(char_offsets, [len(code_points)] * SUBWORD_LENGTHS[-1]), 0
    )

    num_positions = len(letters) - SUBWORD_LENGTHS[-1]
    starts = np.flatnonzero(letters[:num_positions] | letters[1 : num_positions + 1])
    hashes = letters[:num_positions] + np.uint32(1)
    in_word = np.ones(num_positions, bool)
    bucket_rows = []
    for step in range(1, SUBWORD_LENGTHS[-1]):
        next_letters = letters[step : step + num_positions]
        hashes = (
            hashes * SUBWORD_HASH_MULTIPLIER + next_letters * in_word + np.uint32(step)
        ) * SUBWORD_HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        in_word &= next_letters != 0
        if step + 1 in SUBWORD_LENGTHS:
            bucket_rows.append(hashes.take(starts) & np.uint32(num_buckets - 1))
    return np.stack(bucket_rows), np.searchsorted(
        starts, char_offsets + np.arange(len(char_offsets))
    )


@dataclass(frozen=True)
class _Examples:
    """Labelled texts, each stored as a column range of `buckets`."""

    buckets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray

    def subset(self, mask: np.ndarray) -> "_Examples":
        return _Examples(
            self.buckets, self.starts[mask], self.lengths[mask], self.labels[mask]
        )

    def spans(self, num_spans: int, max_length: int, rng: np.random.Generator) -> tuple:
        """Sample random spans with log-uniform lengths and return their buckets, lengths and labels."""
        indices = rng.integers(len(self.labels), size=num_spans)
        target_lengths = np.exp(
            rng.uniform(np.log(SPAN_CHARACTERS[0]), np.log(max_length), num_spans)
        ).astype(np.int64)
        lengths = np.minimum(target_lengths, self.lengths[indices])
        starts = self.starts[indices] + rng.integers(
            self.lengths[indices] - lengths + 1
        )
        return (
            self.buckets.take(concat_ranges(starts, lengths), axis=1),
            lengths,
            self.labels[indices],
        )


def _sample_subwords(
    sample: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    max_columns = int(pc.sum(pc.utf8_length(sample), min_count=0).as_py()) + len(sample)
    buckets = np.empty((len(SUBWORD_LENGTHS), max_columns), np.uint32)
    lengths = np.zeros(len(sample), np.int64)
    for chunk_slice in iter_chunk_slices(sample, CHUNK_BYTES):
        chunk_buckets, offsets = hash_subwords(sample[chunk_slice], num_buckets)
        start = lengths.sum()
        buckets[:, start : start + offsets[-1]], lengths[chunk_slice] = (
            chunk_buckets,
            np.diff(offsets),
        )
    return buckets, lengths


def _calibrate(
    embeddings, weights, bias, examples: _Examples, rng: np.random.Generator
) -> tuple[float, float]:
    """Grid search for the `sharpness` and `half_sure_length` that minimize log loss on held-out spans."""
    buckets, lengths, labels = examples.spans(
        CALIBRATION_SPANS, 5 * SPAN_CHARACTERS[1], rng
    )
    logits = (
        _mean_pool(
            np.ascontiguousarray(embeddings.T), buckets, lengths_to_offsets(lengths)
        )
        @ weights
        + bias
    )

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(_scale_logits(logits, lengths, *params))[
            np.arange(len(labels)), labels
        ]
        return -np.log(
            probs + 1e-3
        ).mean()  # The epsilon stops a few wrong labels from flattening the distribution.

    sharpness_grid = 2 ** np.arange(-2, 2.1, 0.25)
    return min(
        (
            (float(sharpness), half_length)
            for sharpness in sharpness_grid
            for half_length in (0.0, 2.0, 5.0, 10.0, 20.0)
        ),
        key=log_loss,
    )


def _mean_pool(
    table: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Average the columns of `table` over each text's subwords."""
    sums = np.zeros((len(offsets) - 1, len(table)))
    for bucket_row in buckets.astype(np.intp):
        for dimension, values in enumerate(table):
            sums[:, dimension] += sum_segments(values.take(bucket_row), offsets)
    return sums / np.maximum(len(buckets) * np.diff(offsets), 1)[:, None]


def _scale_logits(
    logits: np.ndarray, lengths: np.ndarray, sharpness: float, half_length: float
) -> np.ndarray:
    return (
        logits * (sharpness * lengths / np.maximum(lengths + half_length, 1))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
