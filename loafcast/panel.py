"""Daily sales bundled with the lookup tables needed to build model features."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from loafcast.history import History
from loafcast.operators import features
from loafcast.operators.dictionaries import build_dictionaries
from loafcast.session import cache_in_scope, materialize, run_concurrently


@dataclass
class Panel:
    """Daily sales, encoding dictionaries and the holiday calendar, computed once and reused downstream."""

    sales: DataFrame
    dictionaries: DataFrame
    calendar: DataFrame | None

    @classmethod
    def of_sales(
        cls, sales_df: DataFrame, calendar_df: DataFrame | None = None
    ) -> Self:
        """Cache the sales, partitioned by series for window functions, and build their encoding dictionaries.

        Without a calendar, the panel supports only the gap model.
        """
        cached_df = cache_in_scope(sales_df)
        return cls(cached_df, materialize(build_dictionaries(cached_df)), calendar_df)

    @classmethod
    def of(cls, history: History) -> Self:
        """Build a panel for both models from the frequent series in `history`."""
        panel, calendar_df = run_concurrently(
            history.spark,
            lambda: cls.of_sales(history.daily_sales()),
            lambda: materialize(history.calendar),
        )
        return cls(panel.sales, panel.dictionaries, calendar_df)

    @cached_property
    def base(self) -> DataFrame:
        """Daily sales with the delivery gap, label encodings and calendar features."""
        return features.base_features(self.sales, self.dictionaries, self.calendar)

    def training_rows(
        self, target: features.Target, *, causal: bool = True
    ) -> DataFrame:
        """Return the keys, label and features for training a model on `target`."""
        return features.training_rows(self.base, target, causal=causal)

    def recent(self) -> DataFrame:
        """Return the latest sales and delivery gaps for each series."""
        return features.recent_history(self.sales)
