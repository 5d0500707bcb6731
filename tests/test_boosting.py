"""Tests for fitting, saving and evaluating individual models on synthetic data with known patterns."""

import gc
import math
import platform
import resource
import time
from contextlib import closing
from dataclasses import replace
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import functions as F

from loafcast.models import binned, boosting, grid, splitting
from loafcast.models.ensemble import Ensemble
from loafcast.models.examples import SharedRows
from loafcast.models.grid import SQUARED, TWEEDIE, TreeSettings
from loafcast.models.service_level import fit_quantile_model
from loafcast.session import materialize
from tests.support import assert_same_rows, create_df, sorted_rows

FEATURES = ["level", "unrelated"]
WIDE_FEATURES = [f"x{i}" for i in range(24)]
# A greedy tree isolates one level per split, so separating all four requires a depth of three.
SMALL_TREE_SETTINGS = TreeSettings(
    max_depth=3, num_leaves=8, learning_rate=0.3, n_estimators=5
)


@pytest.fixture(scope="module")
def rows(spark):
    """Training data with four levels, whose labels are uniform from 0 to twice their means of 1, 3, 9 and 27."""
    level = F.col("id") % 4
    label = F.pow(3.0, level) * (F.floor(F.col("id") / 4) % 101) / 50
    unrelated = F.floor(F.col("id") / 404)
    return materialize(
        spark.range(2020).withColumns(
            {"level": level, "unrelated": unrelated, "y": label}
        )
    )


@pytest.fixture(scope="module")
def boosters(rows):
    return {
        name: boosting.fit(
            rows, FEATURES, "y", replace(SMALL_TREE_SETTINGS, objective=name)
        )
        for name in (SQUARED, TWEEDIE)
    }


def test_grid_index_varies_last_parameter_fastest():
    assert len(grid.ALL_CANDIDATES) == 8400
    assert grid.candidates([8067, 0, 7982]) == {
        0: TreeSettings(3, 10, 0.01, 50, 0.3, TWEEDIE),
        7982: TreeSettings(3, 20, 0.3, 50, 1.0, TWEEDIE),
        8067: TreeSettings(4, 20, 0.3, 50, 1.0, SQUARED),
    }
    assert [
        grid.get_grid_index(settings)
        for settings in (grid.ALL_CANDIDATES[8067], SMALL_TREE_SETTINGS)
    ] == [8067, grid.OFF_GRID]
    with pytest.raises(ValueError, match="0 to 8399"):
        grid.candidates([8400])


def test_num_leaves_caps_depth():
    assert [
        TreeSettings(6, num_leaves, 0.1, 1).depth for num_leaves in (10, 16, 17, 120)
    ] == [4, 4, 5, 6]


def test_squared_loss_fits_group_means_with_configured_tree_count(rows, boosters):
    means = sorted_rows(
        boosters[SQUARED].predict(rows).groupBy("level").avg("prediction")
    )
    assert [mean for _, mean in means] == pytest.approx([1, 3, 9, 27], rel=0.001)
    assert [booster.trees.getNumTrees for booster in boosters.values()] == [
        SMALL_TREE_SETTINGS.n_estimators
    ] * 2


def test_each_tweedie_tree_is_newton_step_scaled_by_learning_rate(spark, monkeypatch):
    def compute_expected(label, learning_rate, num_trees):
        mean = 1000.5
        for _ in range(num_trees):
            mean *= math.exp(learning_rate * 2 * (label - mean) / (label + mean))
        return mean

    def get_predictions(booster):
        return [
            value
            for _, value in sorted_rows(
                booster.predict(df).select("y", "prediction").distinct()
            )
        ]

    monkeypatch.setattr(boosting, "TREES_PER_STORED_SCORE", 20)
    df = create_df(spark, [(0, 1.0), (1, 2000.0)] * 25, "level int, y double")
    high_lr_model, low_lr_model = (
        boosting.fit(
            df,
            ["level"],
            "y",
            TreeSettings(1, 2, learning_rate, num_trees, objective=TWEEDIE),
        )
        for learning_rate, num_trees in ((0.3, 50), (0.01, 5))
    )
    assert get_predictions(high_lr_model) == pytest.approx([1, 2000], rel=0.001)
    assert get_predictions(high_lr_model.first(23)) == pytest.approx(
        [compute_expected(label, 0.3, 23) for label in (1, 2000)]
    )
    assert get_predictions(low_lr_model) == pytest.approx(
        [compute_expected(label, 0.01, 5) for label in (1, 2000)]
    )


@pytest.mark.parametrize("objective", [SQUARED, TWEEDIE])
def test_truncated_model_matches_model_fit_with_fewer_trees(rows, boosters, objective):
    two_tree_model = boosting.fit(
        rows,
        FEATURES,
        "y",
        replace(SMALL_TREE_SETTINGS, objective=objective, n_estimators=2),
    )
    assert_same_rows(
        boosters[objective].first(2).predict(rows), two_tree_model.predict(rows)
    )


def test_each_additional_tree_reduces_residual_by_learning_rate(spark):
    records = [
        (first, second, 100.0 * first + 10 * second)
        for first in (0, 1)
        for second in (0, 1)
    ] * 25
    df = create_df(spark, records, "first int, second int, y double")
    booster = boosting.fit(df, ["first", "second"], "y", TreeSettings(1, 2, 0.3, 3))
    assert boosting.mae_by_tree_count(booster, df, "y", [1, 2, 3]) == pytest.approx(
        [5, 5 * 0.7, 5 * 0.7**2]
    )


def test_tweedie_deviance_never_increases_and_matches_final_predictions(rows):
    deviances = []
    booster = boosting.fit(
        rows,
        FEATURES,
        "y",
        replace(SMALL_TREE_SETTINGS, objective=TWEEDIE),
        deviances.append,
    )
    deviance_df = booster.predict(rows).selectExpr(
        "avg(4 * pow(sqrt(y) - sqrt(prediction), 2) / sqrt(prediction))"
    )

    assert len(deviances) == SMALL_TREE_SETTINGS.n_estimators
    assert all(current <= previous + 1e-12 for previous, current in pairwise(deviances))
    assert deviances[-1] == pytest.approx(deviance_df.first()[0])


def test_tweedie_drops_negative_labels_but_keeps_zeros(rows, boosters):
    with_negatives_df = rows.union(
        rows.where("level = 3").withColumn("y", F.lit(-50.0))
    )
    booster = boosting.fit(
        with_negatives_df,
        FEATURES,
        "y",
        replace(SMALL_TREE_SETTINGS, objective=TWEEDIE),
    )
    assert booster.training_rows == rows.count()
    assert_same_rows(booster.predict(rows), boosters[TWEEDIE].predict(rows))


@pytest.mark.parametrize("objective", [SQUARED, TWEEDIE])
def test_model_saves_without_python_tree_wrappers_and_loads_in_mllib(
    rows, tmp_path, objective
):
    settings = replace(SMALL_TREE_SETTINGS, objective=objective, n_estimators=3)
    model_dir = str(tmp_path / "model")
    with patch.object(
        DecisionTreeRegressionModel,
        "__init__",
        side_effect=AssertionError("wrapped a tree"),
    ):
        ensemble = boosting.fit(rows, FEATURES, "y", settings).first(2).trees
        ensemble.save(model_dir)
    features_df = boosting.with_feature_vector(rows, FEATURES)
    original_df, reloaded_df = (
        model.transform(features_df).drop(boosting.FEATURES_COL)
        for model in (ensemble, GBTRegressionModel.load(model_dir))
    )
    assert_same_rows(reloaded_df, original_df)


@pytest.fixture(scope="module")
def wide_rows(spark):
    """Training data larger than the split threshold sample, with a label that depends on three of `WIDE_FEATURES`."""
    features = [F.rand(10 * i).alias(name) for i, name in enumerate(WIDE_FEATURES)]
    features_df = spark.range(0, 30_000, numPartitions=3).select(*features)
    return materialize(
        features_df.withColumn("y", F.expr("10 * x0 * x1 + exp(2 * x2) + rand(999)"))
    )


def test_squared_loss_matches_mllib_gbt_regressor(wide_rows, monkeypatch):
    monkeypatch.setattr(binned, "MIN_ROWS_PER_TASK", 5_000)
    monkeypatch.setattr(binned, "SUMS_PER_MERGE", 3)
    monkeypatch.setattr(binned, "MAX_CHAINED_SCORES", 2)
    monkeypatch.setattr(boosting, "TREES_PER_STORED_SCORE", 2)
    params = {
        "maxIter": 5,
        "maxDepth": 3,
        "stepSize": 0.15,
        "maxBins": 64,
        "minInstancesPerNode": 20,
    }
    features_df = boosting.with_feature_vector(wide_rows, WIDE_FEATURES)
    mllib_model = GBTRegressor(
        featuresCol=boosting.FEATURES_COL, labelCol="y", seed=boosting.SEED, **params
    ).fit(features_df)
    booster = boosting.fit(wide_rows, WIDE_FEATURES, "y", SMALL_TREE_SETTINGS)
    assert (
        booster.predict(mllib_model.transform(features_df), "ours")
        .where("abs(ours - prediction) > 1e-9")
        .isEmpty()
    )


def test_fit_caches_under_two_bytes_per_feature_value_and_unpersists(spark, wide_rows):
    def get_cached_bytes():
        return {
            info.id(): info.memSize() + info.diskSize()
            for info in spark._jsc.sc().getRDDStorageInfo()
        }

    def record_cache_size(_):
        cache_sizes.append(
            sum(
                size
                for rdd_id, size in get_cached_bytes().items()
                if rdd_id not in existing_rdd_ids
            )
        )

    existing_rdd_ids = set(spark._jsc.getPersistentRDDs())
    cache_sizes = []
    boosting.fit(
        wide_rows,
        WIDE_FEATURES,
        "y",
        replace(SMALL_TREE_SETTINGS, objective=TWEEDIE, n_estimators=10),
        record_cache_size,
    )
    assert 0 < max(cache_sizes) < 2 * len(WIDE_FEATURES) * wide_rows.count()
    assert set(spark._jsc.getPersistentRDDs()) <= existing_rdd_ids


@pytest.mark.parametrize("column", ["level", "y"])
def test_fit_raises_on_null_feature_or_label(rows, column):
    with_null_df = rows.withColumn(column, F.when(F.col("id") > 0, F.col(column)))
    with pytest.raises(Exception, match="must not be null"):
        boosting.fit(with_null_df, FEATURES, "y", SMALL_TREE_SETTINGS)


def test_empty_or_zero_demand_training_data_yields_no_predictions(rows):
    empty_model = boosting.fit(rows.where("id < 0"), FEATURES, "y", SMALL_TREE_SETTINGS)
    zero_demand_model = boosting.fit(
        rows.where("y = 0"),
        FEATURES,
        "y",
        replace(SMALL_TREE_SETTINGS, objective=TWEEDIE),
    )
    assert (
        empty_model.predict(rows).isEmpty()
        and zero_demand_model.predict(rows).isEmpty()
    )


def test_quantile_model_reaches_target_coverage_in_low_and_high_variance_groups(rows):
    predictions_df = fit_quantile_model(
        rows, FEATURES, "y", 0.9, SMALL_TREE_SETTINGS
    ).predict(rows, "cover")
    coverage_df = predictions_df.groupBy("level").agg(
        F.avg((F.col("y") <= F.col("cover")).cast("double"))
    )
    assert [coverage for _, coverage in sorted_rows(coverage_df)] == pytest.approx(
        [0.9] * 4, abs=0.02
    )


@pytest.mark.parametrize("count", [300, 50_000])
def test_feature_bundling_preserves_per_feature_histograms(spark, count):
    bin_counts = [65, 2, 65, 7, 1, 12, 64]
    rng = np.random.default_rng(1)
    bins = [rng.integers(0, num_bins, count) for num_bins in bin_counts]
    labels = rng.random(count)
    examples_df = spark.createDataFrame(
        pa.table([*bins, labels], names=list("abcdefgy"))
    ).coalesce(1)
    packed = binned.pack_examples(
        examples_df, count, [np.arange(num_bins - 1) + 0.5 for num_bins in bin_counts]
    )
    tree = [(0, 3, 2, 1), (2, 0, 40, 3)], np.zeros(5)

    def compute_expected(mask):
        terms = [np.ones(count), labels, labels**2]
        return [
            [
                np.bincount(feature_bins[mask], term[mask], binned.BINS)
                for feature_bins in bins
            ]
            for term in terms
        ]

    with closing(binned.BinnedRows(packed, 8)) as binned_rows:
        root_sums = binned_rows.sums(lambda values, _: [values, values**2])
        node_sums = binned_rows.node_sums(
            lambda values, _: [values, values**2], tree, [4, 1]
        )
    assert len(packed.bundles) == 3
    np.testing.assert_allclose(root_sums, compute_expected(labels >= 0), rtol=1e-12)
    np.testing.assert_allclose(
        node_sums,
        [
            compute_expected((bins[3] > 2) & (bins[0] > 40)),
            compute_expected(bins[3] <= 2),
        ],
        rtol=1e-12,
    )


def test_shared_rows_keep_negative_labels_for_squared_loss_only(rows):
    shared_rows = SharedRows(
        rows.withColumn("y", F.when(F.col("id") < 20, -1.0).otherwise(F.col("y")))
    )
    stump_settings = [
        TreeSettings(1, 2, 0.3, 1, objective=name)
        for name in (SQUARED, TWEEDIE, SQUARED)
    ]
    assert [
        boosting.fit(shared_rows, FEATURES, "y", settings).training_rows
        for settings in stump_settings
    ] == [2020, 2000, 2020]


@pytest.mark.parametrize("objective", [SQUARED, TWEEDIE])
def test_mae_by_tree_count_matches_predictions_without_building_mllib_model(
    wide_rows, objective
):
    with patch.object(
        Ensemble, "of_nodes", side_effect=AssertionError("built a model")
    ):
        booster = boosting.fit(
            wide_rows,
            WIDE_FEATURES,
            "y",
            TreeSettings(8, 256, 0.3, 2, objective=objective),
        )
        errors = boosting.mae_by_tree_count(booster, wide_rows, "y", [2, 1])
        assert boosting.mae_by_tree_count(
            booster, wide_rows.where("y < 0"), "y", [1, 2]
        ) == [None, None]
    prediction_dfs = [
        booster.first(num_trees).predict(wide_rows) for num_trees in (2, 1)
    ]
    assert errors == pytest.approx(
        [df.selectExpr("avg(abs(y - prediction))").first()[0] for df in prediction_dfs],
        1e-9,
    )


def test_per_tree_deviance_takes_two_passes_in_total(rows):
    deviances = []
    deviance_expr = "avg(4 * pow(sqrt(y) - sqrt(prediction), 2) / sqrt(prediction))"
    with patch.object(
        binned.BinnedRows, "total", autospec=True, side_effect=binned.BinnedRows.total
    ) as total_spy:
        booster = boosting.fit(
            rows,
            FEATURES,
            "y",
            replace(SMALL_TREE_SETTINGS, objective=TWEEDIE),
            deviances.append,
        )
    prediction_dfs = [
        booster.first(i + 1).predict(rows)
        for i in range(SMALL_TREE_SETTINGS.n_estimators)
    ]
    assert deviances == pytest.approx(
        [df.selectExpr(deviance_expr).first()[0] for df in prediction_dfs], 1e-9
    )
    assert total_spy.call_count == 2


def test_find_thresholds_evaluates_derived_feature_only_on_sampled_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(splitting, "ROWS_FOR_THRESHOLDS", 500)
    derived_df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "if(id = 77, raise_error('not drawn'), double(id))"
    )
    (thresholds,) = splitting.find_thresholds(derived_df, 100_000, boosting.SEED)
    assert len(thresholds) > 50 and np.median(thresholds) == pytest.approx(
        50_000, rel=0.2
    )


@pytest.fixture
def one_block(spark):
    examples_df = spark.range(0, 100, numPartitions=1).selectExpr(
        "double(id % 2) AS x", "double(id) AS y"
    )
    with closing(
        binned.BinnedRows(binned.pack_examples(examples_df, 100, [np.array([0.5])]), 8)
    ) as binned_rows:
        yield binned_rows


def test_aggregation_pass_leaves_few_gc_tracked_objects_on_worker(one_block):
    assert one_block.total(lambda *_: np.array(len(gc.get_objects()))) < 11_000


def test_binning_reads_one_column_and_assigns_threshold_values_to_lower_bin(spark):
    examples_df = spark.range(0, 1_234, numPartitions=1).selectExpr(
        "id % 5 - 2 AS x", "double(id) AS y"
    )
    df_class = type(examples_df)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_in_arrow_spy:
        (block,) = binned.pack_examples(
            examples_df, 1_234, [np.array([-1.0, 0.5])]
        ).blocks.collect()
    assert len(map_in_arrow_spy.call_args.args[0].columns) == 1
    assert (
        np.frombuffer(block.codes, np.uint16).tolist()
        == ([0, 0, 1, 2, 2] * 247)[:1_234]
    )
    assert np.frombuffer(block.labels).tolist() == list(range(1_234))


def test_aggregation_pass_reuses_freed_memory(one_block):
    def count_page_faults(*_):
        for _ in range(3):
            faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
            assert len([np.ones(250_000) for _ in range(20)]) == 20
        return np.array(
            resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before
        )

    assert (
        one_block.total(count_page_faults) < 1_000 or platform.libc_ver()[0] != "glibc"
    )


@pytest.mark.parametrize("rows_per_core", [40_000, 160_000])
def test_partition_size_stays_capped_as_row_count_grows(
    spark, monkeypatch, rows_per_core
):
    monkeypatch.setattr(binned, "MAX_ROWS_PER_TASK", 40_000)
    row_count = rows_per_core * spark.sparkContext.defaultParallelism
    examples_df = spark.range(0, row_count, numPartitions=1).selectExpr(
        "double(id % 2) AS x", "double(id) AS y"
    )
    partitions = (
        binned.pack_examples(examples_df, row_count, [np.array([0.5])])
        .blocks.glom()
        .collect()
    )
    partition_sizes = [
        sum(len(np.frombuffer(block.labels)) for block in blocks)
        for blocks in partitions
    ]
    assert (sum(partition_sizes), max(partition_sizes)) == (row_count, 40_000)
