"""Training data that is counted and binned once, then reused across model fits."""

import threading
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.models.binned import PackedRows, pack_examples
from loafcast.models.splitting import find_thresholds

SEED = 7


class TrainingExamples:
    """Training rows (feature columns followed by `label`), with their `count` and `mean_label`."""

    def __init__(self, rows: DataFrame, concurrent_fits: int):
        self.count, self.mean_label = rows.agg(F.count("*"), F.avg("label")).first()
        self._rows = rows
        self._fits_at_once = concurrent_fits
        self._lock = threading.Lock()
        self._binned: tuple[list[np.ndarray], PackedRows] | None = None

    def binned(self) -> tuple[list[np.ndarray], PackedRows]:
        """Return each feature's bin thresholds and the binned rows, computing them on first use."""
        with self._lock:
            if self._binned is None:
                thresholds = find_thresholds(self._rows.drop("label"), self.count, SEED)
                self._binned = thresholds, pack_examples(
                    self._rows, self.count, thresholds, self._fits_at_once
                )
            return self._binned


class SharedRows:
    """Materialized rows shared by multiple fits, up to `concurrent_fits` of which run in parallel."""

    def __init__(self, rows: DataFrame, concurrent_fits: int = 1):
        self._rows = rows
        self._fits_at_once = concurrent_fits
        self._lock = threading.Lock()
        self._known: dict[tuple, TrainingExamples] = {}

    def examples(
        self, features: Sequence[str], label: str, drop_negatives: bool
    ) -> TrainingExamples:
        """Return cached examples for a fit. If no label is negative, both values of `drop_negatives` share one instance."""
        feature_exprs = [
            f"double({name}) AS feature_{i}" for i, name in enumerate(features)
        ]
        columns = (*feature_exprs, f"double({label}) AS label")
        with self._lock:
            if (columns, drop_negatives) not in self._known:
                df = self._rows.selectExpr(*columns)
                examples = TrainingExamples(
                    df.where("label >= 0") if drop_negatives else df, self._fits_at_once
                )
                cached = self._known.get((columns, not drop_negatives), examples)
                self._known[columns, drop_negatives] = (
                    cached if cached.count == examples.count else examples
                )
            return self._known[columns, drop_negatives]
