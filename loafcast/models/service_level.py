"""Estimate the quantity needed to meet a service level, the fraction of deliveries that cover sales.

MLlib has no quantile loss, so one model predicts expected sales and a second predicts the absolute
residual (the spread). The estimate is the first plus a multiple of the second. The multiplier is the
target quantile of the training residuals, each divided by its predicted spread.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.models import boosting
from loafcast.models.grid import TreeSettings

# Lower bound on the spread, in units sold, so that residuals can safely be divided by it.
MIN_SPREAD = 0.1


@dataclass(frozen=True)
class QuantileModel:
    """A fitted quantile model that predicts `centre + margin * spread`."""

    centre: boosting.Booster
    spread: boosting.Booster
    margin: float | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimated quantile as column `output_col`."""
        quantile = F.col("centre") + F.lit(self.margin).cast("double") * F.col("spread")
        return (
            _with_estimates(df, self.centre, self.spread)
            .withColumn(output_col, quantile)
            .drop("centre", "spread")
        )


def _with_estimates(
    df: DataFrame, centre_model: boosting.Booster, spread_model: boosting.Booster
) -> DataFrame:
    estimates_df = spread_model.predict(centre_model.predict(df, "centre"), "spread")
    return estimates_df.withColumn("spread", F.greatest("spread", F.lit(MIN_SPREAD)))


def fit_quantile_model(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    quantile: float,
    settings: TreeSettings,
) -> QuantileModel:
    """Fit a model of the label's conditional `quantile` given the features. `df` should be materialized."""
    residual = F.col(label) - F.col("centre")
    centre_model = boosting.fit(df, features, label, settings)
    residuals_df = centre_model.predict(df, "centre").withColumn(
        "miss", F.abs(residual)
    )
    spread_model = boosting.fit(residuals_df, [*features, "centre"], "miss", settings)
    margin_df = _with_estimates(df, centre_model, spread_model).agg(
        F.percentile_approx(residual / F.col("spread"), quantile)
    )
    return QuantileModel(centre_model, spread_model, margin_df.first()[0])
