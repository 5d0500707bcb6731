"""A quantity model for series that are too short for 30 lags.

Its features need only one preceding row, so it trains on the full history of every series, regardless
of length. It predicts the offset of a sale from the series' recent mean.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loafcast.models import boosting
from loafcast.models.grid import TreeSettings
from loafcast.operators.features import QUANTITY, with_date_parts
from loafcast.operators.ordering import date_asc_window, full_series_window
from loafcast.operators.sales import days_since_previous
from loafcast.session import materialize
from loafcast.settings import SERIES_DAY_KEY, SalesRules

_CALENDAR_FEATURES = ["day_of_week", "month", "holidays"]


def _history_features() -> dict[str, Column]:
    """Return feature expressions that look back only at preceding rows of the same series."""
    window = date_asc_window()
    history_window = date_asc_window().rowsBetween(Window.unboundedPreceding, -1)
    return {
        "history_rows": F.count("*").over(history_window),
        "gap": days_since_previous(),
        "last_sale": F.lag("sale").over(window),
        "last_returns": F.lag("returns").over(window),
        "last_weekday": F.weekday(F.lag("date").over(window)),
        "recent_mean": F.avg("sale").over(window.rowsBetween(-QUANTITY.span, -1)),
        "overall_mean": F.avg("sale").over(history_window),
    }


def predict_latest_sales(
    sales_df: DataFrame,
    calendar_df: DataFrame,
    rules: SalesRules,
    settings: TreeSettings,
) -> DataFrame:
    """Hold out the latest row of each short-history series and predict its sale.

    Falls back to the recent mean if no training row has a preceding row.
    """
    history_features = _history_features()
    features = [*history_features, *_CALENDAR_FEATURES]
    is_short = F.count("*").over(full_series_window()) <= rules.more_dates_than
    is_latest = F.lead("date").over(date_asc_window()).isNull()
    features_df = materialize(
        with_date_parts(
            sales_df.withColumns(
                {**history_features, "held_out": is_short & is_latest}
            ),
            calendar_df,
            "date",
        )
        .where(F.col("history_rows") > 0)
        .select(*SERIES_DAY_KEY, "sale", "held_out", *features)
    )
    train_df = features_df.where(~F.col("held_out")).withColumn(
        "offset", F.col("sale") - F.col("recent_mean")
    )
    model = boosting.fit(train_df, features, "offset", settings)
    holdout_df = features_df.where("held_out")
    offsets_df = (
        model.predict(holdout_df, "offset")
        if model.trees
        else holdout_df.withColumn("offset", F.lit(0.0))
    )
    prediction = F.col("recent_mean") + F.col("offset")
    return offsets_df.select(
        *SERIES_DAY_KEY, "history_rows", "sale", prediction.alias("prediction")
    )
