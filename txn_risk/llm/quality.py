"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Each label has one classifier per view: text content and page metadata. In every round, Spark scores all
unlabelled documents, and each classifier's most confident predictions become pseudo-labels for the other.
Out-of-fold scores on the labelled documents are used to calibrate both and to fit the ensemble weights.
Labels are joined only to ids and scores, so the corpus is never shuffled, regardless of the label count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txn_risk.llm.batches import iter_chunk_slices, make_chunked_udf
from txn_risk.llm.documents import bounded_sample, named, sanitize_text
from txn_risk.llm.views import Features, extract_feature_views
from txn_risk.operators.joins import salted_join
from txn_risk.session import materialize

VIEWS = ("content", "metadata")
METADATA_COLUMNS = ("source", "lang")

CALIBRATION_FOLDS = 4
LEAST_FEATURES = 16
MOST_FEATURES = 256
SHORTLIST = 2048
NEWTON_STEPS = 25
CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class ViewClassifier:
    """A logistic regression model for one feature view, with Platt scaling folded into its weights."""

    features: np.ndarray
    weights: np.ndarray

    def logits(self, view: Features) -> np.ndarray:
        return _logits(view.matrix(self.features), self.weights)


@dataclass(frozen=True)
class LabelModel:
    """The two view classifiers for one label, with their ensemble weights and pseudo-label counts."""

    classifiers: tuple[ViewClassifier, ...]
    weights: np.ndarray
    pseudo_labels: tuple[int, ...]

    def chances(self, views: Sequence[Features]) -> list[np.ndarray]:
        """Return the ensemble probability of the label, followed by the probability from each view."""
        logits = [
            classifier.logits(view) for classifier, view in zip(self.classifiers, views)
        ]
        return [
            _sigmoid(values)
            for values in (_logits(np.column_stack(logits), self.weights), *logits)
        ]


@dataclass(frozen=True)
class QualityModel:
    labels: dict[str, LabelModel]
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and, for each label, `<label>_score`, `<label>_by_content` and `<label>_by_metadata`.

        Every input row yields one output row regardless of its id, and texts are never truncated. Null text is
        treated as empty, and null metadata as its own category. A label with no training examples scores 0.5.
        """
        scored = _select_text_and_metadata(docs, self.metadata).select(
            "doc_id", self._chances().alias("chances")
        )
        return scored.select("doc_id", "chances.*")

    def _chances(self) -> Column:
        def predict_batch(batch, metadata):
            views = extract_feature_views(batch, metadata)
            return [
                probs
                for model in self.labels.values()
                for probs in model.chances(views)
            ]

        suffixes = ("score", *(f"by_{view}" for view in VIEWS))
        schema = ", ".join(
            f"{label}_{suffix} double" for label in self.labels for suffix in suffixes
        )
        return make_chunked_udf(predict_batch, schema, CHUNK_BYTES)("text", "metadata")


@dataclass(frozen=True)
class CoTrainer:
    """Trains a `QualityModel` on at most `max_labelled` labelled documents and `max_bytes` of text.

    In each of the `exchanges` rounds, every classifier pseudo-labels up to `pseudo_labels` documents that
    it predicts with at least `min_confidence`, following the class distribution of the true labels. Each
    round adds at most a quarter of `max_bytes`.
    """

    max_labelled: int = 8_000
    max_bytes: int = 16 * 2**20
    exchanges: int = 2
    pseudo_labels: int = 200
    min_confidence: float = 0.95
    metadata: tuple[str, ...] = METADATA_COLUMNS

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_cols: Sequence[str] = ("quality",),
    ) -> QualityModel:
        """Fit a model for the binary columns `label_cols` of `labels`, which is joined to `docs` on `doc_id`.

        Nulls, values other than 0 or 1, and conflicting labels for a document are treated as missing.
        """
        rows = _select_text_and_metadata(docs, self.metadata).withColumn(
            "key", xxhash64("text", "metadata")
        )
        known_labels = materialize(_resolve_labels(labels, label_cols))
        sample = self._labelled_sample(rows, known_labels)
        views, y_true = _extract_feature_views(sample), np.array(
            sample["known"].to_pylist(), float
        ).reshape(-1, len(label_cols))
        # Training targets indexed by (view, example, label); NaN means unlabelled.
        y_train = np.stack([y_true] * len(VIEWS))

        def fit_model() -> QualityModel:
            models = [
                _fit_label(views, y_train[:, :, label_idx], len(y_true))
                for label_idx in range(len(label_cols))
            ]
            return QualityModel(dict(zip(label_cols, models)), self.metadata)

        positive_rates = (np.nansum(y_true, axis=0) + 1) / (
            np.isfinite(y_true).sum(axis=0) + 2
        )
        model = fit_model()
        for _ in range(self.exchanges):
            selected = self._most_confident(rows, known_labels, model, positive_rates)
            if not len(selected):
                break
            y_pseudo = np.full((len(VIEWS), len(selected), len(label_cols)), np.nan)
            for row, votes in enumerate(selected["votes"].to_pylist()):
                for vote in votes:
                    y_pseudo[1 - vote["teacher"], row, vote["label"]] = vote["value"]
            views = [
                Features.stacked(list(pair))
                for pair in zip(views, _extract_feature_views(selected))
            ]
            y_train = np.concatenate([y_train, y_pseudo], axis=1)
            rows = rows.filter(
                f"key NOT IN ({', '.join(map(str, selected['key'].to_pylist()))})"
            )
            model = fit_model()
        return model

    def _labelled_sample(self, rows: DataFrame, known_labels: DataFrame) -> pa.Table:
        """Return a bounded sample of labelled rows in random order. Ids are sampled before any text is read."""
        matched_labels = known_labels.join(
            rows.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            self.max_labelled
        )
        labelled = materialize(rows.join(broadcast(sampled_labels), "doc_id"))
        return (
            bounded_sample(labelled, self.max_labelled, self.max_bytes)
            .toArrow()
            .sort_by("ticket")
        )

    def _most_confident(
        self,
        rows: DataFrame,
        known_labels: DataFrame,
        model: QualityModel,
        positive_rates: np.ndarray,
    ) -> pa.Table:
        """Return the distinct unlabelled documents predicted most confidently, with their pseudo-labels in `votes`."""
        candidates = [
            struct(
                struct(
                    lit(label_idx).alias("label"),
                    lit(teacher).alias("teacher"),
                    lit(value).alias("value"),
                ),
                F.abs(1 - value - col(f"chances.{label}_by_{view}")),
                lit(
                    max(
                        1,
                        round(
                            self.pseudo_labels
                            * abs(1 - value - positive_rates[label_idx])
                        ),
                    )
                ),
            )
            for label_idx, label in enumerate(model.labels)
            for teacher, view in enumerate(VIEWS)
            for value in (0, 1)
        ]
        scored = rows.select("doc_id", "key", model._chances().alias("chances"))
        scored = salted_join(
            scored, known_labels.select("doc_id"), ["doc_id"], ["key"], "left_anti"
        )
        votes = scored.select(
            "key", inline(array(*candidates)).alias("vote", "confidence", "quota")
        )
        # Spark also applies the constant rank limit before the shuffle, so each task sends only its local top-k.
        rank = row_number().over(
            Window.partitionBy("vote").orderBy(desc("confidence"), "key")
        )
        confident = (
            votes.filter(col("confidence") >= self.min_confidence)
            .distinct()
            .withColumn("rank", rank)
        )
        top_votes = confident.filter(
            (col("rank") <= self.pseudo_labels) & (col("rank") <= col("quota"))
        )
        top_votes = materialize(
            top_votes.groupBy("key").agg(
                sort_array(collect_list("vote")).alias("votes")
            )
        )
        selected = materialize(
            rows.join(broadcast(top_votes), "key").drop("doc_id").distinct()
        )
        return (
            bounded_sample(
                selected, len(candidates) * self.pseudo_labels, self.max_bytes // 4
            )
            .toArrow()
            .sort_by("key")
        )


def _select_text_and_metadata(
    docs: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    hashes = [
        xxhash64(lit(name), named(name).cast("string"))
        for name in metadata_cols
        if name in docs.columns
    ]
    return docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        array(*hashes).cast("array<long>").alias("metadata"),
    )


def _resolve_labels(labels: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Aggregate labels into one `known` array per `doc_id`, ignoring invalid and conflicting values."""
    values = [
        when(named(name).cast("double").isin(0, 1), named(name).cast("int"))
        for name in label_cols
    ]
    known_labels = array(
        *[when(F.min(value) == F.max(value), F.min(value)) for value in values]
    )
    return (
        labels.groupBy("doc_id")
        .agg(known_labels.alias("known"))
        .filter(array_max("known").isNotNull())
    )


def _extract_feature_views(rows: pa.Table) -> list[Features]:
    text, metadata = (rows[name].combine_chunks() for name in ("text", "metadata"))
    chunk_views = (
        extract_feature_views(text[chunk], metadata[chunk])
        for chunk in iter_chunk_slices(text, CHUNK_BYTES)
    )
    parts = [[view.counted()[0] for view in views] for views in chunk_views]
    return [
        Features.stacked([part[view_idx] for part in parts])
        for view_idx in range(len(VIEWS))
    ]


def _fit_label(
    views: list[Features], y_train: np.ndarray, n_labelled: int
) -> LabelModel:
    """Fit one classifier per view. Calibration uses only the first `n_labelled` examples, which hold the true labels."""
    labelled_idx = np.flatnonzero(np.isfinite(y_train[0, :n_labelled]))
    folds = np.full(y_train.shape[1], -1)
    folds[labelled_idx] = np.arange(len(labelled_idx)) % CALIBRATION_FOLDS
    # Platt's soft targets prevent overconfidence on a small, well-separated sample.
    n_pos = y_train[0, labelled_idx].sum()
    n_neg = (1 - y_train[0, labelled_idx]).sum()
    soft_targets = np.where(
        y_train[0, labelled_idx] == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
    )

    classifiers, out_of_fold_logits = [], []
    for view, targets in zip(views, y_train):
        logits = np.zeros(len(labelled_idx))
        for fold in range(CALIBRATION_FOLDS):
            _, fold_logits = _fit_view(view, np.where(folds == fold, np.nan, targets))
            logits[folds[labelled_idx] == fold] = fold_logits[folds == fold]
        slope, intercept = _fit_logistic(logits[:, None], soft_targets, prior=1.0)
        uncalibrated, _ = _fit_view(view, targets)
        calibrated_weights = slope * uncalibrated.weights
        calibrated_weights[-1] += intercept
        classifiers.append(ViewClassifier(uncalibrated.features, calibrated_weights))
        out_of_fold_logits.append(slope * logits + intercept)
    weights = _fit_logistic(
        np.column_stack(out_of_fold_logits), soft_targets, prior=1 / len(views)
    )
    return LabelModel(
        tuple(classifiers),
        weights,
        tuple(np.isfinite(y_train[:, n_labelled:]).sum(axis=1).tolist()),
    )


def _fit_view(view: Features, targets: np.ndarray) -> tuple[ViewClassifier, np.ndarray]:
    """Fit an uncalibrated classifier on the rows that have a target, and return it with its logits for all rows.

    Features are selected by G-test, with the significance threshold adjusted for multiple comparisons.
    """
    is_train = np.isfinite(targets)
    is_positive = targets == 1
    doc_freq = view.frequencies(is_train)
    candidates = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[candidates]
    pos_freq = view.frequencies(is_positive)[candidates]
    g_stats = _g_test(pos_freq, doc_freq, is_positive.sum(), is_train.sum())
    threshold = 2 * np.log(max(len(candidates), 2))
    shortlist = candidates[np.argsort(-g_stats, kind="stable")[:SHORTLIST]]

    features = view.matrix(shortlist)
    selected = np.arange(len(shortlist)) < np.clip(
        (g_stats > threshold).sum(), LEAST_FEATURES, MOST_FEATURES
    )
    selected[
        _select_covering_features(features[is_train], is_positive[is_train], threshold)
    ] = True
    features = features[:, selected]
    weights = _fit_nb_logistic(features[is_train], targets[is_train])
    return ViewClassifier(shortlist[selected], weights), _logits(features, weights)


def _select_covering_features(
    features: np.ndarray, is_positive: np.ndarray, threshold: float
) -> list[int]:
    """Select columns by sequential covering: pick the strongest, remove the examples it covers, and repeat.

    This finds the few predictive words of a minority language, which rank below those of a majority language.
    """
    columns = []
    remaining = np.ones(len(is_positive), bool)
    doc_freq = features.sum(axis=0)
    pos_freq = features[is_positive].sum(axis=0)
    while len(columns) < MOST_FEATURES:
        g_stats = _g_test(
            pos_freq, doc_freq, (remaining & is_positive).sum(), remaining.sum()
        )
        if g_stats.max(initial=0) <= threshold:
            break
        columns.append(best := int(g_stats.argmax()))
        covered = min(
            remaining & features[:, best], remaining & ~features[:, best], key=np.sum
        )
        doc_freq = doc_freq - features[covered].sum(axis=0)
        pos_freq = pos_freq - features[covered & is_positive].sum(axis=0)
        remaining &= ~covered
    return columns


def _g_test(
    pos_freq: np.ndarray, doc_freq: np.ndarray, n_pos: int, n_total: int
) -> np.ndarray:
    """Compute each feature's G statistic from its counts in positive examples (`pos_freq`) and overall (`doc_freq`)."""

    def n_log_n(*counts):
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    cell_terms = n_log_n(
        pos_freq,
        doc_freq - pos_freq,
        n_pos - pos_freq,
        n_total - doc_freq - n_pos + pos_freq,
        n_total,
    )
    return 2 * (
        cell_terms - n_log_n(doc_freq, n_total - doc_freq, n_pos, n_total - n_pos)
    )


def _fit_nb_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights on features scaled by their log-count ratios (Wang and Manning, 2012).

    The scaling lets a rare feature that occurs in only one class determine a prediction on its own.
    """
    rates = [
        (features[targets == value].sum(axis=0) + 1) / (np.sum(targets == value) + 2)
        for value in (0, 1)
    ]
    scales = np.log(rates[1] / (1 - rates[1])) - np.log(rates[0] / (1 - rates[0]))
    return _fit_logistic(features * scales, targets) * np.append(scales, 1)


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, prior: float = 0.0
) -> np.ndarray:
    """Fit logistic regression weights (intercept last) by damped Newton steps, L2-regularized towards `prior`."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    prior_mean = np.append(np.full(inputs.shape[1] - 1, prior), 0.0)
    l2_penalty = np.append(np.ones(inputs.shape[1] - 1), 0.05)

    def loss(weights):
        logits = inputs @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + l2_penalty @ (
            weights - prior_mean
        ) ** 2 / 2

    weights = prior_mean
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) + l2_penalty * (weights - prior_mean)
        step = np.linalg.solve(
            (inputs.T * (probs * (1 - probs))) @ inputs + np.diag(l2_penalty), gradient
        )
        if np.abs(step).max() < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _logits(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, a row-wise sum gives identical results for identical rows regardless of batch shape.
    return (inputs * weights[:-1]).sum(axis=1) + weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
