"""Tree hyperparameters and their search grid."""

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from itertools import product
from typing import Self

from pyspark.sql import Row

SQUARED = "regression"
TWEEDIE = "tweedie"

# Search values for each hyperparameter. Candidates are indexed from 0 in this order, with the last
# parameter varying fastest. Logs and stores refer to candidates by that index.
PARAM_GRID = {
    "colsample_bytree": (0.3, 0.5, 0.7, 1.0),
    "learning_rate": (0.01, 0.05, 0.1, 0.2, 0.3),
    "max_depth": (3, 4, 6, 5, 10),
    "n_estimators": (50, 100, 300, 500, 700, 900, 1000),
    "num_leaves": (10, 20, 30, 40, 100, 120),
    "objective": (TWEEDIE, SQUARED),
}


@dataclass(frozen=True)
class TreeSettings:
    """The six hyperparameters of a boosted model, as saved in the parameter store."""

    max_depth: int
    num_leaves: int
    learning_rate: float
    n_estimators: int
    colsample_bytree: float = 1.0
    objective: str = SQUARED

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Build settings from any row that has the six hyperparameter columns."""
        return cls(**{field.name: row[field.name] for field in fields(cls)})

    @property
    def depth(self) -> int:
        """The effective maximum depth. Trees grow level-wise, so `num_leaves` also acts as a depth limit."""
        return min(self.max_depth, (self.num_leaves - 1).bit_length())

    def as_fitted(self) -> Self:
        """Return a canonical form, so that settings that produce the same fit compare equal."""
        return replace(self, max_depth=self.depth, num_leaves=2**self.depth)


# Defaults for jobs that skip tuning: the grid's smallest tree count and depth, with a learning rate to match.
DEFAULT_TREE_SETTINGS = TreeSettings(
    max_depth=3, num_leaves=20, learning_rate=0.3, n_estimators=50
)

ALL_CANDIDATES = tuple(
    TreeSettings(**dict(zip(PARAM_GRID, values)))
    for values in product(*PARAM_GRID.values())
)

# Sentinel index logged for settings that are not in the grid.
OFF_GRID = -1


def candidates(indices: Iterable[int]) -> dict[int, TreeSettings]:
    """Return the settings for the given grid indices, keyed by index."""
    sorted_indices = sorted(set(indices))
    if (
        not sorted_indices
        or sorted_indices[0] < 0
        or sorted_indices[-1] >= len(ALL_CANDIDATES)
    ):
        raise ValueError(
            f"Give at least one candidate, numbered from 0 to {len(ALL_CANDIDATES) - 1}."
        )
    return {index: ALL_CANDIDATES[index] for index in sorted_indices}


def get_grid_index(settings: TreeSettings) -> int:
    """Return the grid index of `settings`, or `OFF_GRID` if they are not in the grid."""
    return ALL_CANDIDATES.index(settings) if settings in ALL_CANDIDATES else OFF_GRID
