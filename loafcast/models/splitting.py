"""Bin threshold selection and split finding from histograms that Spark aggregates over all rows."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.models.binned import BINS, QUANTILES, BinnedRows, FlatTree, TermsFunction
from loafcast.models.grid import TreeSettings

MIN_ROWS_PER_LEAF = 20

# Approximate sample size for quantile thresholds, as in MLlib. Splits and leaf values use all rows.
ROWS_FOR_THRESHOLDS = 10_000

# Gains within this tolerance are ties, so that floating-point summation order does not decide a split.
_TIE_TOLERANCE = 1e-9


@dataclass
class Node:
    """A tree node with its row count, total weight and weighted mean target. The right child is at `left + 1`."""

    rows: int
    weight: float
    value: float
    left: int | None = None
    feature: int = 0
    last_bin: int = 0
    gain: float = 0.0


def find_thresholds(df: DataFrame, num_rows: int, seed: int) -> list[np.ndarray]:
    """Return each column's bin thresholds, matching those MLlib's boosting chooses for the same data and seed."""
    spark = df.sparkSession
    fraction = min(ROWS_FOR_THRESHOLDS / num_rows, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        # RDD sampling deserializes every value into an object, so sample only the row IDs.
        indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
        ids_jdf = indexed_df.select("_row")._jdf
        sampled_jdf = spark._jsparkSession.createDataFrame(
            ids_jdf.javaRDD().sample(False, fraction, sample_seed), ids_jdf.schema()
        )
        df = indexed_df.join(
            F.broadcast(DataFrame(sampled_jdf, spark)), "_row", "left_semi"
        ).drop("_row")
    return [
        _thresholds(column.to_numpy(), fraction * num_rows)
        for column in df.toArrow().columns
    ]


def _thresholds(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints between adjacent distinct values that form approximately equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > _TIE_TOLERANCE:
        zero_idx = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_idx, 0.0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < QUANTILES:
        return midpoints
    thresholds = []
    target_count = expected_size / QUANTILES
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_size / QUANTILES
    return np.array(thresholds[: BINS - 1])


def routing(tree: list[Node], weight: float = 1.0) -> FlatTree:
    """Flatten a tree for evaluation on executors, scaling its node values by `weight`."""
    splits = [
        (node_idx, node.feature, node.last_bin, node.left)
        for node_idx, node in enumerate(tree)
        if node.left
    ]
    return splits, weight * np.array([node.value for node in tree])


def grow_tree(
    rows: BinnedRows,
    terms: TermsFunction,
    settings: TreeSettings,
    rng: np.random.Generator,
) -> list[Node]:
    """Fit a least-squares tree with one pass per level. Features are subsampled independently for each split.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.

    Args:
        terms: Function returning each row's weighted target and, unless all weights are 1, its weight.
    """
    level_histograms = {0: rows.sums(terms)}
    tree = [_node_from_histogram(level_histograms[0][:, 0])]
    for depth in range(1, settings.depth + 1):
        level_splits = []
        for node_idx, histogram in level_histograms.items():
            if split := _find_best_split(
                histogram, tree[node_idx], settings.colsample_bytree, rng
            ):
                node = tree[node_idx]
                node.left, (node.feature, node.last_bin, node.gain) = len(tree), split
                tree += map(
                    _node_from_histogram,
                    np.split(histogram[:, node.feature], [node.last_bin + 1], axis=1),
                )
                level_splits.append(
                    (
                        histogram,
                        *sorted(
                            (node.left, node.left + 1),
                            key=lambda child: tree[child].rows,
                        ),
                    )
                )
        if depth == settings.depth or not level_splits:
            break
        child_histograms = rows.node_sums(
            terms, routing(tree), [smaller for _, smaller, _ in level_splits]
        )
        level_histograms = {}
        for (parent_hist, smaller, larger), child_hist in zip(
            level_splits, child_histograms
        ):
            level_histograms[smaller], level_histograms[larger] = (
                child_hist,
                parent_hist - child_hist,
            )
    return tree


def _unpack_histogram(
    histogram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row counts, weighted target sums and weights. Weights default to the row counts."""
    return histogram[0], histogram[1], histogram[2 if len(histogram) > 2 else 0]


def _node_from_histogram(bins: np.ndarray) -> Node:
    count, target_sum, weight = _unpack_histogram(bins.sum(axis=1))
    return Node(int(count), float(weight), float(target_sum / weight))


def _find_best_split(
    histogram: np.ndarray, node: Node, feature_fraction: float, rng: np.random.Generator
) -> tuple[int, int, float] | None:
    """Return (feature, last left bin, gain) for the largest variance reduction, or None. Ties go to the first split."""
    features = np.sort(
        rng.permutation(histogram.shape[1])[
            : math.ceil(feature_fraction * histogram.shape[1])
        ]
    )
    left_sums = histogram[:, features].cumsum(axis=2)
    counts, target_sums, weights = _unpack_histogram(
        np.stack([left_sums, left_sums[:, :, -1:] - left_sums], axis=1)
    )
    is_valid = ((counts >= MIN_ROWS_PER_LEAF) & (weights > 0)).all(axis=0)
    means = np.divide(
        target_sums, weights, out=np.zeros_like(target_sums), where=is_valid
    )
    gains = weights[0] * weights[1] * ((means[0] - means[1]) / node.weight) ** 2
    if gains.max() <= np.finfo(float).eps * max(node.value**2, 1.0):
        return None
    best_idx, last_bin = divmod(
        int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))), gains.shape[1]
    )
    return int(features[best_idx]), last_bin, float(gains[best_idx, last_bin])
