"""A wrapper for MLlib's gradient-boosted model that keeps its trees in the JVM.

PySpark eagerly wraps every tree of a model, at over a hundred Py4J calls each, and cannot
build a model from individual trees. This module therefore calls the JVM classes directly.
"""

import math
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Any, Self

import numpy as np
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from loafcast.models.binned import FlatTree
from loafcast.models.splitting import Node, routing

FEATURES_COL = "_features"
SCORE_COL = "_score"

Tree = JavaObject


class Ensemble(GBTRegressionModel):
    """A weighted sum of trees that reads `FEATURES_COL` and adds `SCORE_COL`."""

    @classmethod
    def of_nodes(
        cls,
        trees: Sequence[list[Node]],
        weights: Sequence[float],
        thresholds: Sequence[np.ndarray],
    ) -> Self:
        """Build an ensemble from trees trained on features binned by `thresholds`."""
        return cls.of(_to_jvm_trees(trees, thresholds), weights)

    @classmethod
    def of(cls, trees: Sequence[Tree], weights: Sequence[float]) -> Self:
        """Build an ensemble from individual JVM trees."""
        return cls._around(_build_jvm_ensemble(trees, weights))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model saved in the standard `GBTRegressionModel` format."""
        return cls._around(_jvm_class("GBTRegressionModel").load(path))

    @classmethod
    def _around(cls, model: JavaObject) -> Self:
        return cls(model).setFeaturesCol(FEATURES_COL).setPredictionCol(SCORE_COL)

    @property
    def trees(self) -> list[Tree]:
        """The JVM trees, in training order."""
        return list(self._java_obj.trees())

    def first(self, num_trees: int) -> Self:
        """Return an ensemble of the first `num_trees` trees."""
        return self.of(self.trees[:num_trees], self.treeWeights[:num_trees])


class LazyEnsemble:
    """A proxy that holds trained trees in Python and builds their `Ensemble` on first use.

    Building it takes several Py4J calls per node, and most fits in a hyperparameter search only need their error computed.
    """

    def __init__(
        self,
        nodes: Sequence[list[Node]],
        weights: Sequence[float],
        thresholds: Sequence[np.ndarray],
    ):
        self._nodes = nodes
        self._weights = weights
        self._thresholds = thresholds

    def first(self, num_trees: int) -> Self:
        """Return a lazy ensemble of the first `num_trees` trees."""
        return type(self)(
            self._nodes[:num_trees], self._weights[:num_trees], self._thresholds
        )

    def routings(self) -> list[FlatTree]:
        """Return the flattened, weighted trees, with splits on raw feature values instead of bin indices."""
        return [
            (
                [
                    (node, feature, self._thresholds[feature][last_bin], left)
                    for node, feature, last_bin, left in splits
                ],
                values,
            )
            for splits, values in map(routing, self._nodes, self._weights)
        ]

    @cached_property
    def _ensemble(self) -> Ensemble:
        return Ensemble.of_nodes(self._nodes, self._weights, self._thresholds)

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._ensemble, name)


def _to_jvm_trees(
    trees: Sequence[list[Node]], thresholds: Sequence[np.ndarray]
) -> list[Tree]:
    """Convert trees to MLlib JVM trees. `impurity` is NaN because split finding does not compute node variances."""
    spark_pkg = SparkSession.active()._jvm.org.apache.spark
    leaf_cls = spark_pkg.ml.tree.LeafNode
    internal_cls = spark_pkg.ml.tree.InternalNode
    split_cls = spark_pkg.ml.tree.ContinuousSplit
    parse_vector = spark_pkg.mllib.linalg.Vectors.parse
    variance_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator
    model_cls = _jvm_class("DecisionTreeRegressionModel")

    def build_node(tree: list[Node], node: Node) -> JavaObject:
        impurity_stats = variance_cls(
            parse_vector(f"[{node.weight},{node.weight * node.value},NaN]").toArray(),
            node.rows,
        )
        if node.left is None:
            return leaf_cls(node.value, math.nan, impurity_stats)
        children = [
            build_node(tree, child) for child in tree[node.left : node.left + 2]
        ]
        split = split_cls(node.feature, float(thresholds[node.feature][node.last_bin]))
        return internal_cls(
            node.value, math.nan, node.gain, *children, split, impurity_stats
        )

    return [
        model_cls(
            f"tree_{uuid.uuid4().hex}", build_node(tree, tree[0]), len(thresholds)
        )
        for tree in trees
    ]


def _build_jvm_ensemble(trees: Sequence[Tree], weights: Sequence[float]) -> JavaObject:
    gateway = SparkSession.active().sparkContext._gateway
    jvm_trees = gateway.new_array(_jvm_class("DecisionTreeRegressionModel"), len(trees))
    jvm_weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        jvm_trees[i], jvm_weights[i] = tree, weight
    model = _jvm_class("GBTRegressionModel")(
        f"trees_{uuid.uuid4().hex}", jvm_trees, jvm_weights, trees[0].numFeatures()
    )
    return model.setFeaturesCol(FEATURES_COL).setPredictionCol(SCORE_COL)


def _jvm_class(name: str) -> JavaClass:
    return getattr(SparkSession.active()._jvm, f"org.apache.spark.ml.regression.{name}")
