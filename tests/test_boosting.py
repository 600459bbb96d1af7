"""Test gradient boosting against MLlib and check its resource usage. All payments are synthetic."""

import gc
import pickle
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import crc32, lit, xxhash64

from tests.builders import history, make_random_payments
from txn_risk.jobs.releases import check_conversion
from txn_risk.jobs.training import compare_learners
from txn_risk.models import boosting
from txn_risk.models.binning import Bins
from txn_risk.models.blocks import bundle_features, build_block, places
from txn_risk.models.boosting import Booster
from txn_risk.models.learners import BoostedLearner, TrainingSet
from txn_risk.operators.ordering import running_sums
from txn_risk.schemas import NUMERIC_FEATURES


def make_training_set(spark, payments):
    return TrainingSet.from_history(history(spark, payments))


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(spark, make_random_payments(3000, seed=7))


def test_scores_match_mllib_without_sampling(spark):
    # With fewer rows than bins, both learners evaluate every possible split.
    dataset = make_training_set(spark, make_random_payments(250, seed=5))
    learner = BoostedLearner(trees=6, max_depth=3, row_sampling=1, column_sampling=1)
    instances = dataset.instances(
        dataset.rows, "tree_input", dataset.balance.boosting_weight()
    )
    mllib_model = GBTClassifier(
        weightCol="weight", maxIter=6, maxDepth=3, stepSize=0.1, maxBins=256
    ).fit(instances)
    scored = mllib_model.transform(
        dataset.preprocessor.encode(dataset.rows).withColumnRenamed(
            "tree_input", "features"
        )
    )
    expected, actual = zip(
        *scored.select(
            vector_to_array("probability")[1], learner.fit(dataset).model.score()
        ).collect()
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_trees_are_independent_of_partitioning_and_batching(training, monkeypatch):
    learner = BoostedLearner(trees=3, max_depth=4)
    single_task_nodes = learner.fit(training).model.nodes
    monkeypatch.setattr("txn_risk.models.learners.MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr("txn_risk.models.boosting.MAX_BINS_PER_PASS", 1)
    monkeypatch.setattr("txn_risk.models.boosting.MAX_RESULTS_MERGED_AT_ONCE", 2)
    assert learner.fit(training).model.nodes == single_task_nodes


def test_bins_are_equal_frequency_or_one_per_value_for_low_cardinality(training):
    df = training.rows.withColumns(
        {"amt": xxhash64("trans_num") / 1e9, "day_of_week": crc32("trans_num") % 7}
    )
    bin_edges = Bins.fit(df, training.preprocessor, 10).cuts
    amounts = [row.amt for row in df.collect()]
    assert (
        np.bincount(np.searchsorted(bin_edges["amt"], amounts, "right")).tolist()
        == [300] * 10
    )
    assert bin_edges["day_of_week"] == pytest.approx([0.5, 1.5, 2.5, 3.5, 4.5, 5.5])


def test_bins_are_exact_without_sorting_every_value(
    spark, training, many_partitions, monkeypatch
):
    rng = np.random.default_rng(3)
    num_rows = 60_000
    max_bins = 16
    sort_sizes = []
    columns = [
        rng.uniform(1, 150, num_rows),
        rng.uniform(-150, -1, num_rows),
        rng.normal(size=num_rows).round(1),
        # A high- and a low-cardinality column with values that differ only in their least significant digits.
        1e9 + rng.integers(500, size=num_rows),
        rng.choice(
            [-0.0, 0.0, 7, 7 + 1e-9, 1e300], num_rows, p=[0.3, 0.3, 0.001, 0.001, 0.398]
        ),
        np.where(rng.random(num_rows) < 0.4, 3.0, rng.uniform(2, 4, num_rows)),
    ]

    def spy_running_sums(counts_df, *args):
        sort_sizes.append(counts_df.count())
        return running_sums(counts_df, *args)

    monkeypatch.setattr("txn_risk.models.binning.running_sums", spy_running_sums)
    features_df = spark.createDataFrame(
        pa.table(columns, list(NUMERIC_FEATURES))
    ).repartition(3)
    for column, bin_edges in zip(
        columns,
        Bins.fit(features_df, training.preprocessor, max_bins).cuts.values(),
        strict=True,
    ):
        values, counts = np.unique(column, return_counts=True)
        quantiles = (
            np.floor((counts.cumsum() - counts / 2) * max_bins / num_rows)
            if len(values) > max_bins
            else values
        )
        assert np.array_equal(
            np.searchsorted(bin_edges, values, "right"),
            np.unique(quantiles, return_inverse=True)[1],
        )
    assert sum(sort_sizes) < num_rows


@pytest.mark.parametrize(
    "setting", ["trees", "bins", "learning_rate", "row_sampling", "column_sampling"]
)
def test_rejects_invalid_hyperparameters(training, setting):
    with pytest.raises(ValueError, match=setting):
        BoostedLearner(**{setting: 0}).fit(training)


def test_fit_bounds_and_releases_cache_and_checkpoints(spark, training, monkeypatch):
    sc = spark.sparkContext
    add_tree = Booster.add_tree
    storage_usage = []
    checkpoint_paths = set()

    def get_cached_bytes():
        infos = sc._jsc.sc().getRDDStorageInfo()
        return sum(
            info.memSize() + info.diskSize()
            for info in infos
            if info.id() > baseline_rdd_id
        )

    def count_checkpoints():
        return sum(
            Path(urlparse(path).path).exists() for path in checkpoint_paths - {None}
        )

    def spy_add_tree(booster, *args):
        tree = add_tree(booster, *args)
        checkpoint_paths.add(booster._checkpoint)
        storage_usage.append((get_cached_bytes(), count_checkpoints()))
        return tree

    baseline_rdd_id = sc.emptyRDD().id()
    monkeypatch.setattr(Booster, "add_tree", spy_add_tree)
    BoostedLearner(trees=9, max_depth=2).fit(training)
    assert all(
        size < 20 * training.balance.rows and checkpoints == 1
        for size, checkpoints in storage_usage
    )
    assert (len(checkpoint_paths), count_checkpoints(), get_cached_bytes()) == (3, 0, 0)


def test_hyperparameter_search_reuses_bins_across_trials(spark, tmp_path, monkeypatch):
    calls = []
    spy_bins = SimpleNamespace(fit=lambda *args: calls.append(args) or Bins.fit(*args))
    monkeypatch.setattr("txn_risk.models.learners.Bins", spy_bins)
    learners = [BoostedLearner(trees=2, max_depth=depth) for depth in (1, 2, 3)]
    trials = compare_learners(
        history(spark, make_random_payments(500, seed=4)), learners, tmp_path
    )
    assert ([trial["max_depth"] for trial in trials], len(calls)) == ([1, 2, 3], 1)


def test_histogram_pass_leaves_few_gc_tracked_objects_on_worker(training, monkeypatch):
    bin_sums = boosting._bin_sums

    def spy_bin_sums(*args):
        yield from bin_sums(*args)
        if (num_objects := len(gc.get_objects())) > 15_000:
            raise RuntimeError(
                f"the worker will walk {num_objects} objects after this task"
            )

    monkeypatch.setattr(boosting, "_bin_sums", spy_bin_sums)
    assert BoostedLearner(trees=2, max_depth=2).fit(training).model.nodes


def test_bitset_tree_traversal_matches_row_by_row_traversal():
    rng = np.random.default_rng(1)
    codes = rng.integers(4, size=(9, 1003))
    sample_mask = rng.random(1003) < 0.8
    splits = {
        node: (node % 9, node % 3, node % 5 == 0, 2 * node + 1) for node in range(511)
    }
    target_nodes = rng.permutation(range(511, 1023))[:300].tolist()

    def traverse(row):
        node = 0
        while node in splits:
            feature, code, is_categorical, left_child = splits[node]
            node = left_child + (
                row[feature] == code if is_categorical else row[feature] > code
            )
        return target_nodes.index(node) + 1 if node in target_nodes else 0

    expected = [
        traverse(row) if is_sampled else 0
        for row, is_sampled in zip(codes.T, sample_mask)
    ]
    assert places(splits, codes, target_nodes, sample_mask).tolist() == expected


@pytest.mark.parametrize(("categories", "row_bytes"), [(1, 9), (20, 10), (70_000, 14)])
@pytest.mark.parametrize("margin", [0, 40])
def test_compact_blocks_produce_exact_histograms(categories, row_bytes, margin):
    rng = np.random.default_rng(2)
    num_rows = 120_000
    num_frauds = 700
    weight = 1e4 / 3
    bins_per_feature = [256, 250, 24, 7, 256, 100, categories, 2]
    codes = np.array(
        [rng.integers(num_bins, size=num_rows) for num_bins in bins_per_feature]
    )
    # The sums are largest when all rows fall in one bin and the margin maximizes every residual.
    codes[1] = 249
    sampling_keys = np.sort(rng.integers(500, size=num_rows)) * 131
    margins = rng.normal(margin, 2, num_rows).astype(np.float32)
    block = (
        *build_block(
            bundle_features(bins_per_feature), codes, num_frauds, sampling_keys
        )[:-1],
        margins,
    )
    assert len(pickle.dumps(block)) < (row_bytes + 0.1) * num_rows

    (actual,) = boosting._bin_sums(
        {0: (3, 1, False, 1)},
        [2, 1],
        (12345, 52428),
        bundle_features(bins_per_feature),
        weight,
        [block],
    )
    is_fraud = np.arange(num_rows) < num_frauds
    scores = (np.tanh(margins / 2).astype(float) + 1) / 2
    residuals = np.rint(
        (is_fraud - scores) * np.where(is_fraud, weight, 1) / boosting.RESIDUAL_UNIT
    )
    for histograms, node_mask in zip(
        actual, (codes[3] > 1, codes[3] <= 1), strict=True
    ):
        row_mask = node_mask & (sampling_keys * 12345 % 2**16 <= 52428)
        for histogram, values in zip(histograms, (1, is_fraud, residuals), strict=True):
            expected = [
                np.bincount(column, row_mask * values, num_bins)
                for column, num_bins in zip(codes, bins_per_feature)
            ]
            assert np.array_equal(histogram, np.concatenate(expected))


def test_conversion_check_scores_fit_independently_of_stored_model(
    training, monkeypatch
):
    fit = BoostedLearner(trees=2, max_depth=9).fit(training)
    check_conversion(
        fit, training.rows.union(training.rows.withColumn("category", lit("unseen")))
    )
    leaf_values = boosting._leaf_values
    monkeypatch.setattr(
        boosting, "_leaf_values", lambda *args: leaf_values(*args) + 0.1
    )
    with pytest.raises(RuntimeError, match="stored model"):
        check_conversion(fit, training.rows)
