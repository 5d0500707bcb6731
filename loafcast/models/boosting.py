"""Gradient-boosted regression trees with squared or Tweedie loss, trained on all rows and stored as MLlib models.

Rows are binned and cached once per fit. Tweedie loss is minimized by Newton boosting
(Friedman, Hastie and Tibshirani 2000; Yang, Qian and Zou 2018). Each iteration recomputes the gradient and
Hessian, fits a tree to the resulting weighted least-squares problem, and scales it by the learning rate.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.models.binned import BinnedRows, mean_absolute_errors
from loafcast.models.ensemble import SCORE_COL, FEATURES_COL, Ensemble, LazyEnsemble
from loafcast.models.examples import SEED, SharedRows
from loafcast.models.grid import DEFAULT_TREE_SETTINGS, SQUARED, TWEEDIE, TreeSettings
from loafcast.models.splitting import Node, grow_tree, routing

TWEEDIE_POWER = 1.5

# Persist the scores after this many trees to limit how many trees each pass has to evaluate.
TREES_PER_STORED_SCORE = 8


@dataclass(frozen=True)
class Booster:
    """A fitted gradient-boosted tree model.

    Attributes:
        features: Input column names, in order.
        trees: The ensemble that produces the raw score; None if there was no usable training data.
        training_rows: Number of training rows.
        mean_label: Mean training label, which serves as a baseline prediction.
    """

    features: tuple[str, ...]
    settings: TreeSettings
    trees: Ensemble | LazyEnsemble | None
    training_rows: int
    mean_label: float | None

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction as column `name`. Return an empty DataFrame if the model has no trees."""
        if self.trees is None:
            return rows.limit(0).withColumn(name, F.lit(None).cast("double"))
        if FEATURES_COL not in rows.columns:
            return self.predict(with_feature_vector(rows, self.features), name).drop(
                FEATURES_COL
            )
        return (
            self.trees.transform(rows)
            .withColumn(name, self.from_score(F.col(SCORE_COL)))
            .drop(SCORE_COL)
        )

    def from_score(self, score: Column) -> Column:
        """Convert a raw score to a prediction, inverting the log link for Tweedie loss."""
        return F.exp(score) if self.settings.objective == TWEEDIE else score

    def first(self, num_trees: int) -> Self:
        """Return the model truncated to its first `num_trees` trees, equivalent to fitting only that many."""
        truncated = replace(
            self, settings=replace(self.settings, n_estimators=num_trees)
        )
        if self.trees is None or num_trees == self.settings.n_estimators:
            return truncated
        return replace(truncated, trees=self.trees.first(num_trees))


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into a vector column. Categorical codes are treated as numeric."""
    feature_sql = ", ".join(f"double({name})" for name in features)
    return rows.withColumn(
        FEATURES_COL, array_to_vector(F.expr(f"array({feature_sql})"))
    )


def fit(
    rows: DataFrame | SharedRows,
    features: Sequence[str],
    label: str,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    on_deviance: Callable[[float], None] | None = None,
) -> Booster:
    """Fit one model on all rows. Tweedie fits exclude negative labels, for which the loss is undefined.

    Pass materialized data: it is scanned several times, to count rows, find thresholds and bin features.
    Fits that use the same `SharedRows` share this preprocessing.

    Args:
        on_deviance: Callback that receives the mean training deviance after each tree of a Tweedie fit.
    """
    if settings.objective not in (SQUARED, TWEEDIE):
        raise ValueError(
            f"Unknown objective {settings.objective!r}; use {SQUARED!r} or {TWEEDIE!r}."
        )
    if (
        min(settings.n_estimators, settings.learning_rate, settings.colsample_bytree)
        <= 0
        or settings.depth < 0
    ):
        raise ValueError(
            f"Cannot fit {settings}: trees, rate and share must be positive, and the depth 0 or more."
        )
    is_tweedie = settings.objective == TWEEDIE
    if not is_tweedie and settings.learning_rate > 2:
        raise ValueError(
            f"Cannot fit {settings}: squared loss diverges at a rate above 2."
        )
    examples = (rows if isinstance(rows, SharedRows) else SharedRows(rows)).examples(
        features, label, is_tweedie
    )
    num_rows = examples.count
    mean_label = examples.mean_label
    if num_rows == 0 or (is_tweedie and mean_label == 0):
        return Booster(tuple(features), settings, None, num_rows, mean_label)
    thresholds, packed = examples.binned()
    with closing(BinnedRows(packed, TREES_PER_STORED_SCORE)) as binned:
        if is_tweedie:
            weighted_trees = list(
                _boost_tweedie(
                    binned, num_rows, math.log(mean_label), settings, on_deviance
                )
            )
        else:
            weighted_trees = list(_boost_squared(binned, settings))
    return Booster(
        tuple(features),
        settings,
        LazyEnsemble(*zip(*weighted_trees), thresholds),
        num_rows,
        mean_label,
    )


def _boost_squared(
    rows: BinnedRows, settings: TreeSettings
) -> Iterator[tuple[list[Node], float]]:
    """Yield (tree, weight) pairs. The first tree fits the labels at weight 1; the rest fit residuals at the learning rate."""
    rng = np.random.default_rng(SEED)
    for weight in [1.0] + [float(settings.learning_rate)] * (settings.n_estimators - 1):
        tree = grow_tree(rows, lambda labels, scores: [labels - scores], settings, rng)
        rows.add(routing(tree, weight))
        yield tree, weight


def _boost_tweedie(
    rows: BinnedRows,
    num_rows: int,
    start: float,
    settings: TreeSettings,
    on_deviance: Callable[[float], None] | None,
) -> Iterator[tuple[list[Node], float]]:
    """Take one damped Newton step per tree from the base score `start`, which is included in the first tree's values."""
    label_power = 1 - TWEEDIE_POWER
    fitted_power = 2 - TWEEDIE_POWER
    learning_rate = settings.learning_rate

    def compute_newton_terms(
        offset: float, labels: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        fitted_term = np.exp(fitted_power * (scores + offset))
        label_term = labels * np.exp(label_power * (scores + offset))
        hessian = fitted_power * fitted_term - label_power * label_term
        return [learning_rate * (label_term - fitted_term) + offset * hessian, hessian]

    def compute_loss(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return (
            np.exp(fitted_power * scores) / fitted_power
            - labels * np.exp(label_power * scores) / label_power
        )

    def recover_previous_loss(root: Node) -> float:
        """Derive the loss before this tree without an extra pass: the root's gradient and Hessian sum the same two terms."""
        neg_gradient = root.value * root.weight / learning_rate
        fitted_sum = root.weight + label_power * neg_gradient
        return fitted_sum / fitted_power - (fitted_sum + neg_gradient) / label_power

    saturated_loss = (
        rows.total(
            lambda labels, _: -(labels**fitted_power) / (label_power * fitted_power)
        )
        if on_deviance
        else 0.0
    )
    rng = np.random.default_rng(SEED)
    for iteration, offset in enumerate([start] + [0.0] * (settings.n_estimators - 1)):
        tree = grow_tree(rows, partial(compute_newton_terms, offset), settings, rng)
        if on_deviance and iteration:
            on_deviance(
                2 * (recover_previous_loss(tree[0]) - saturated_loss) / num_rows
            )
        rows.add(routing(tree))
        yield tree, 1.0
    if on_deviance:
        on_deviance(2 * (rows.total(compute_loss) - saturated_loss) / num_rows)


def mean_absolute_error(label: str, prediction: Column | float | None) -> Column:
    """Return an aggregate expression for the MAE between a label column and a prediction."""
    return F.avg(F.abs(F.col(label) - F.lit(prediction).cast("double")))


def mae_by_tree_count(
    model: Booster, rows: DataFrame, label: str, counts: Sequence[int]
) -> list[float | None]:
    """Compute the MAE of the model's first n trees for each n in `counts`, in a single pass.

    Predictions are not rounded. The MAE is None if the model produces no predictions.
    """
    if isinstance(model.trees, LazyEnsemble):
        log_link = model.settings.objective == TWEEDIE
        return mean_absolute_errors(
            rows, model.features, label, model.trees.routings(), counts, log_link
        )
    for count in counts:
        rows = model.first(count).predict(rows, f"after_{count}")
    return list(
        rows.agg(
            *[mean_absolute_error(label, F.col(f"after_{count}")) for count in counts]
        ).first()
    )
