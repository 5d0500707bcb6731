"""Binned training data, cached at about one byte per feature, and the histograms used to grow trees.

Spark distributes the rows evenly across partitions, in blocks. Each pass aggregates a block by tree
node, feature and bin, so a task's output size depends on the tree's shape, not on the row count.

The bin indices of a feature *bundle* are packed into one mixed-radix 16-bit code. Aggregating by that
code scans each row once for all features in the bundle.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loafcast.models.workers import as_task, ready_worker
from loafcast.session import balanced_task_count

# Target number of quantile bins. A larger-than-expected sample can produce one extra bin.
QUANTILES = 64
BINS = QUANTILES + 1

# Any two features fit in a bundle; more fit if they have few bins.
CODES_PER_BUNDLE = BINS**2

ROWS_PER_BLOCK = 40_000

# Rows are transposed in chunks of this size so that they stay in the CPU cache.
ROWS_PER_TURN = 500

# Blocks are batched for aggregation until they reach this many rows per node, with a cap on the overall target.
SUMMED_ROWS_PER_NODE = 20_000
MAX_SUMMED_ROWS = 160_000

# Smaller partitions are not worth the task overhead; larger ones would exceed about 120 MB.
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 2_000_000

# Cache up to this many rows per core (about 220 MB) deserialized. Larger data is compressed, which slows every pass.
PLAIN_ROWS_PER_CORE = 4_000_000

# Above this many partitions, partial aggregates are merged on the executors first with treeReduce.
SUMS_PER_MERGE = 64

# Maximum number of chained score RDDs before recomputing from the source, which keeps the lineage short.
MAX_CHAINED_SCORES = 16

# Evaluating more splits than this on every pass costs more than persisting the scores.
MAX_UNMATERIALIZED_SPLITS = 150

# A flattened tree for executors: (node, feature, inclusive threshold, left child) per split, and each node's value.
FlatTree = tuple[list[tuple[int, int, float, int]], np.ndarray]
# Maps each feature in a bundle to its bin count, ordered from the code's most to least significant digit.
FeatureBundle = dict[int, int]
# The codes (one array row per bundle), the labels and the current scores.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps labels and scores to the one or two terms to aggregate.
TermsFunction = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]
# Maps a feature index to that feature's values for all rows.
FeatureLookup = Callable[[int], np.ndarray]

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedRows(NamedTuple):
    """Blocks of binned rows that can be reused across fits. Backed by shuffle files rather than the cache."""

    blocks: RDD
    bundles: list[FeatureBundle]
    cache_level: StorageLevel


def pack_examples(
    examples_df: DataFrame,
    num_rows: int,
    thresholds: Sequence[np.ndarray],
    concurrent_fits: int = 1,
) -> PackedRows:
    """Bin and pack the features; the last column is the label. Concurrent fits each use fewer, larger partitions."""
    max_partitions = math.ceil(
        num_rows / min(MIN_ROWS_PER_TASK * concurrent_fits, MAX_ROWS_PER_TASK / 2)
    )
    num_partitions = min(
        max_partitions,
        balanced_task_count(examples_df.sparkSession, num_rows, MAX_ROWS_PER_TASK),
    )
    bundles = _bundles([len(bin_edges) + 1 for bin_edges in thresholds])
    packed_df = _rows_to_arrays(examples_df).mapInArrow(
        partial(_pack_batches, thresholds, bundles), "codes binary, labels binary"
    )
    cache_deserialized = (
        num_rows
        <= PLAIN_ROWS_PER_CORE
        * examples_df.sparkSession.sparkContext.defaultParallelism
    )
    storage_level = (
        StorageLevel.MEMORY_AND_DISK_DESER
        if cache_deserialized
        else StorageLevel.MEMORY_AND_DISK
    )
    return PackedRows(packed_df.repartition(num_partitions).rdd, bundles, storage_level)


class BinnedRows:
    """Cached training rows for one fit. Each row's score is the summed output of the trees added so far."""

    def __init__(self, packed: PackedRows, persist_interval: int):
        self._unscored, self._bundles, self._level = packed
        self._copies = [self._unscored.map(_unpack_block).persist(self._level)]
        self._merges = max(
            math.ceil(math.log(self._unscored.getNumPartitions(), SUMS_PER_MERGE)), 1
        )
        self._store_every = persist_interval
        self._stores = 0
        self._stored: list[FlatTree] = []
        self._recent: list[FlatTree] = []
        self._all_counts: np.ndarray | None = None
        self._all_sums, self._node_sums = (
            as_task(partial(func, self._bundles)) for func in (_all_sums, _node_sums)
        )

    def add(self, tree: FlatTree) -> None:
        """Add a tree's output to every row's score."""
        self._recent = [*self._recent, tree]
        pending_splits = sum(len(splits) for splits, _ in self._recent)
        if (
            len(self._recent) == self._store_every
            or pending_splits > MAX_UNMATERIALIZED_SPLITS
        ):
            self._stored, self._stores = self._stored + self._recent, self._stores + 1
            if self._stores % MAX_CHAINED_SCORES:
                scored_rdd = self._copies[-1].map(
                    partial(_update_block_scores, self._bundles, self._recent)
                )
            else:
                scored_rdd = self._unscored.map(_unpack_block).map(
                    partial(_update_block_scores, self._bundles, self._stored)
                )
            self._copies.append(scored_rdd.persist(self._level))
            self._recent = []

    def sums(self, terms: TermsFunction) -> np.ndarray:
        """Return histograms of row counts and term sums by feature and bin. Counts are computed once and reused."""
        needs_counts = self._all_counts is None
        histograms = self._total(
            partial(self._all_sums, self._recent, terms, needs_counts)
        )
        if needs_counts:
            self._all_counts, histograms = histograms[:1], histograms[1:]
        return np.concatenate([self._all_counts, histograms])

    def node_sums(
        self, terms: TermsFunction, tree: FlatTree, nodes: Sequence[int]
    ) -> np.ndarray:
        """Return histograms, as in `sums`, for each of the given leaves of a partially grown tree."""
        return self._total(partial(self._node_sums, self._recent, terms, tree, nodes))

    def total(self, term_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> float:
        """Sum `term_fn(labels, scores)` over all rows."""
        update_scores = partial(_update_block_scores, self._bundles, self._recent)
        return float(
            self._total(
                as_task(
                    lambda blocks: (
                        term_fn(*update_scores(block)[1:]).sum() for block in blocks
                    )
                )
            )
        )

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        self._keep([])

    def _total(
        self, partition_fn: Callable[[Iterable[Block]], Iterable[np.ndarray]]
    ) -> np.ndarray:
        partial_sums = self._copies[-1].mapPartitions(partition_fn)
        total = (
            partial_sums.reduce(np.add)
            if self._merges == 1
            else partial_sums.treeReduce(np.add, self._merges)
        )
        self._keep(self._copies[-1:])
        return total

    def _keep(self, copies: list[RDD]) -> None:
        for rdd in self._copies:
            if rdd not in copies:
                rdd.unpersist()
        self._copies = copies


def _bundles(bin_counts: Sequence[int]) -> list[FeatureBundle]:
    """Group features into bundles by bin count, using first-fit decreasing."""
    bundles: list[FeatureBundle] = []
    for feature, num_bins in sorted(enumerate(bin_counts), key=lambda entry: -entry[1]):
        if candidates := [
            bundle
            for bundle in bundles
            if num_bins * math.prod(bundle.values()) <= CODES_PER_BUNDLE
        ]:
            candidates[0][feature] = num_bins
        else:
            bundles.append({feature: num_bins})
    return bundles


def _group_by_min_rows(
    chunks: Iterable, size: Callable[..., int], min_rows: int
) -> Iterator[list]:
    """Yield groups of consecutive chunks with at least `min_rows` rows in total, then any remaining rows."""
    group, num_rows = [], 0
    for chunk in chunks:
        group.append(chunk)
        num_rows += size(chunk)
        if num_rows >= min_rows:
            yield group
            group, num_rows = [], 0
    if num_rows:
        yield group


def _rows_to_arrays(rows: DataFrame) -> DataFrame:
    """Combine all columns into one array column, which Spark transfers to Python much faster than many columns."""
    return rows.select(F.array(*rows.columns).cast("array<double>"))


def _to_column_matrix(arrays: Sequence[pa.ListArray]) -> np.ndarray:
    """Transpose equal-length row arrays into a matrix of shape (columns, rows). Nulls become NaN."""
    matrices = [
        array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)
        for array in arrays
        if len(array)
    ]
    chunks = [
        rows[start : start + ROWS_PER_TURN].T
        for rows in matrices
        for start in range(0, len(rows), ROWS_PER_TURN)
    ]
    return np.concatenate(
        chunks, axis=1, out=np.empty((len(chunks[0]), sum(map(len, matrices))))
    )


def _bin_values(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Bin each value by counting the thresholds below it. With so few, a linear scan is faster than binary search."""
    bins = np.zeros(len(values), np.uint8)
    for threshold in thresholds:
        bins += (values > threshold).view(np.uint8)
    return bins


def _pack_batches(
    thresholds: Sequence[np.ndarray],
    bundles: Sequence[FeatureBundle],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ready_worker()
    for batch_group in _group_by_min_rows(batches, len, ROWS_PER_BLOCK):
        *features, labels = columns = _to_column_matrix(
            [batch.column(0) for batch in batch_group]
        )
        if not np.isfinite(columns).all():
            raise ValueError("Features and labels must not be null, NaN or infinite.")
        codes = np.zeros((len(bundles), len(labels)), np.uint16)
        for bundle_codes, bundle in zip(codes, bundles):
            for feature, num_bins in bundle.items():
                bundle_codes[:] = bundle_codes * num_bins + _bin_values(
                    features[feature], thresholds[feature]
                )
        yield pa.RecordBatch.from_pydict(
            {"codes": [codes.tobytes()], "labels": [labels.tobytes()]}
        )


def _unpack_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels, np.float64)
    return (
        np.frombuffer(row.codes, np.uint16).reshape(-1, len(labels)),
        labels,
        np.zeros(len(labels)),
    )


def _make_bin_lookup(
    bundles: Sequence[FeatureBundle], codes: np.ndarray
) -> FeatureLookup:
    """Return a lookup that lazily decodes and caches each feature's bin indices."""

    @cache
    def decode_bins(feature: int) -> np.ndarray:
        bundle_idx, bundle = next(
            entry for entry in enumerate(bundles) if feature in entry[1]
        )
        num_bins, *lower_radices = list(bundle.values())[list(bundle).index(feature) :]
        digits = codes[bundle_idx] // math.prod(lower_radices)
        return (digits - digits // num_bins * num_bins).astype(np.uint8)

    return decode_bins


def _leaf_indices(tree: FlatTree, values_of: FeatureLookup, rows: int) -> np.ndarray:
    """Return each row's leaf index. Assumes parents precede their children and the right child is at `left + 1`."""
    splits, values = tree
    index_type = np.min_scalar_type(len(values)).type
    subtree_leaves = {}
    for node, feature, threshold, left in reversed(splits):
        left_leaf, right_leaf = (
            subtree_leaves.pop(child, index_type(child)) for child in (left, left + 1)
        )
        subtree_leaves[node] = right_leaf + (values_of(feature) <= threshold).view(
            np.uint8
        ) * np.subtract(left_leaf, right_leaf)
    return subtree_leaves[0] if splits else np.zeros(rows, index_type)


def _compute_scores(
    trees: Sequence[FlatTree], values_of: FeatureLookup, start: np.ndarray
) -> np.ndarray:
    return sum(
        (tree[1].take(_leaf_indices(tree, values_of, len(start))) for tree in trees),
        start,
    )


def _update_block_scores(
    bundles: Sequence[FeatureBundle], trees: Sequence[FlatTree], block: Block
) -> Block:
    codes, labels, scores = block
    return (
        codes,
        labels,
        _compute_scores(trees, _make_bin_lookup(bundles, codes), scores),
    )


def _all_sums(
    bundles: Sequence[FeatureBundle],
    trees: Sequence[FlatTree],
    terms: TermsFunction,
    counting: bool,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    for block in blocks:
        codes, labels, scores = _update_block_scores(bundles, trees, block)
        yield _build_histograms(
            bundles, codes, None, 1, [None] * counting + [*terms(labels, scores)]
        )[0]


def _node_sums(
    bundles: Sequence[FeatureBundle],
    trees: Sequence[FlatTree],
    terms: TermsFunction,
    tree: FlatTree,
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    node_to_group = np.full(len(tree[1]), -1, np.int32)
    node_to_group[nodes] = range(len(nodes))

    def filter_to_nodes(block: Block) -> list[np.ndarray]:
        group_ids = node_to_group.take(
            _leaf_indices(tree, _make_bin_lookup(bundles, block[0]), len(block[1]))
        )
        row_indices = np.flatnonzero(group_ids >= 0)
        return [
            array.take(row_indices, axis=-1, mode="clip")
            for array in (*block, group_ids)
        ]

    min_rows = min(SUMMED_ROWS_PER_NODE * len(nodes), MAX_SUMMED_ROWS)
    for filtered_blocks in _group_by_min_rows(
        map(filter_to_nodes, blocks), lambda arrays: len(arrays[1]), min_rows
    ):
        *block, group_ids = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*filtered_blocks)
        )
        codes, labels, scores = _update_block_scores(bundles, trees, block)
        yield _build_histograms(
            bundles, codes, group_ids, len(nodes), [None, *terms(labels, scores)]
        )


def _build_histograms(
    bundles: Sequence[FeatureBundle],
    codes: np.ndarray,
    group_ids: np.ndarray | None,
    size: int,
    terms: Sequence[np.ndarray | None],
) -> np.ndarray:
    """Build histograms indexed by (group, term, feature, bin). A None term counts rows; `group_ids` is unused if `size` is 1."""
    histograms = np.zeros((sum(map(len, bundles)), BINS, len(terms), size))
    get_bins = _make_bin_lookup(bundles, codes)
    for bundle_codes, bundle in zip(codes, bundles):
        # If the joint histogram has more cells than there are rows, scanning once per feature is cheaper.
        is_sparse = size * math.prod(bundle.values()) > len(bundle_codes)
        for keys, bin_counts in (
            [(get_bins(f), {f: bundle[f]}) for f in bundle]
            if is_sparse
            else [(bundle_codes, bundle)]
        ):
            num_codes = math.prod(bin_counts.values())
            flat_indices = (keys if size == 1 else group_ids * num_codes + keys).astype(
                np.intp
            )
            joint_hist = np.array(
                [np.bincount(flat_indices, term, size * num_codes) for term in terms]
            )
            for feature, num_bins in bin_counts.items():
                joint_hist = joint_hist.reshape(len(terms), size, num_bins, -1)
                histograms[feature, :num_bins], joint_hist = np.einsum(
                    "tgbr->btg", joint_hist
                ), np.einsum("tgbr->tgr", joint_hist)
    return histograms.transpose(3, 2, 0, 1).copy()


def mean_absolute_errors(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    trees: Sequence[FlatTree],
    counts: Sequence[int],
    log_link: bool,
) -> list[float | None]:
    """Return the MAE for each tree count, or None if there are no rows. Trees must split on raw feature values.

    With `log_link`, scores are the log of the prediction. Only features used by the trees are read.
    """
    used_features = sorted(
        {feature for splits, _ in trees for _, feature, _, _ in splits}
    )
    sorted_counts = sorted(set(counts))

    def sum_absolute_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ready_worker()
        for batch_group in _group_by_min_rows(batches, len, ROWS_PER_BLOCK):
            *columns, labels = _to_column_matrix(
                [batch.column(0) for batch in batch_group]
            )
            scores = np.zeros(len(labels))
            sums = {"rows": [len(labels)]}
            for start, end in pairwise([0, *sorted_counts]):
                scores = _compute_scores(
                    trees[start:end], dict(zip(used_features, columns)).get, scores
                )
                sums[f"after_{end}"] = [
                    np.abs(labels - (np.exp(scores) if log_link else scores)).sum()
                ]
            yield pa.RecordBatch.from_pydict(sums)

    feature_exprs = [f"double({features[i]}) AS feature_{i}" for i in used_features]
    labeled_df = _rows_to_arrays(
        rows.selectExpr(*feature_exprs, f"double({label}) AS label").where(
            "label IS NOT NULL"
        )
    )
    sums_df = labeled_df.mapInArrow(
        sum_absolute_errors,
        ", ".join(["rows long", *(f"after_{count} double" for count in sorted_counts)]),
    )
    return list(
        sums_df.selectExpr(
            *[f"sum(after_{count}) / sum(rows)" for count in counts]
        ).first()
    )
