"""Feature engineering for training and scoring the quantity and gap models.

Lags and rolling windows are measured in deliveries, not calendar days, despite the column names.
Training and scoring compute their statistics with the same expressions to avoid training-serving skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.functions.dates import week_in_month
from loafcast.functions.numbers import row_stddev, row_mean
from loafcast.operators.dictionaries import (
    encode_partitioned_ids,
    encode_ids,
    season_code,
)
from loafcast.operators.holidays import with_holiday_flag
from loafcast.operators.ordering import date_asc_window, date_desc_window
from loafcast.operators.sales import SALES_COLUMNS, days_since_previous
from loafcast.session import materialize
from loafcast.settings import SERIES_KEY, SERIES_DAY_KEY

LAGS = 30
CODE_COLUMNS = ["point_code", "product_code"]
CALENDAR_COLUMNS = [
    "day_of_week",
    "month",
    "quarter",
    "season",
    "week_in_month",
    "holidays",
]


@dataclass(frozen=True)
class Target:
    """A model's prediction target and feature column names.

    Attributes:
        name: The model's name in reports and stores.
        label: The label column.
        recent: The array column of `recent_history` that holds a series' latest labels.
        span: The window size of the rolling mean and standard deviation.
        warm_up: The number of initial rows per series that lack a full set of lags.
        uses_calendar: Whether the features include the calendar columns.
    """

    name: str
    label: str
    recent: str
    lag_prefix: str
    difference: str
    mean: str
    deviation: str
    span: int
    warm_up: int
    uses_calendar: bool

    @property
    def lags(self) -> list[str]:
        """The lag columns, newest first."""
        return [f"{self.lag_prefix}{offset}" for offset in range(1, LAGS + 1)]

    @property
    def history(self) -> list[str]:
        """The lag columns and the statistics derived from them."""
        return [*self.lags, self.difference, self.mean, self.deviation]

    @property
    def features(self) -> list[str]:
        """All feature columns, in model input order."""
        return [
            *CODE_COLUMNS,
            *(CALENDAR_COLUMNS if self.uses_calendar else []),
            *self.history,
        ]


QUANTITY = Target(
    name="quantity",
    label="sale",
    recent="recent_sales",
    lag_prefix="lag_sales_",
    difference="sales_differences_per_day",
    mean="mean_sales_7day",
    deviation="std_sales_7day",
    span=7,
    warm_up=LAGS,
    uses_calendar=True,
)
# Despite its name, the label is the number of days since the previous delivery.
GAP = Target(
    name="gap",
    label="days_until_next_date",
    recent="recent_gaps",
    lag_prefix="lag_num_days_",
    difference="num_days_differences_per_day",
    mean="mean_num_days_20day",
    deviation="std_num_days_20day",
    span=20,
    warm_up=LAGS + 1,
    uses_calendar=False,
)
TARGETS = (QUANTITY, GAP)

BASE_COLUMNS = [*SALES_COLUMNS, GAP.label, *CODE_COLUMNS, *CALENDAR_COLUMNS]


def target_named(name: str) -> Target:
    """Look up a target by model name, either 'quantity' or 'gap'."""
    for target in TARGETS:
        if target.name == name:
            return target
    raise ValueError(
        f"Unknown model {name!r}; use one of {[target.name for target in TARGETS]}."
    )


def with_gap(sales: DataFrame) -> DataFrame:
    """Add the gap model's label to the daily sales."""
    return sales.withColumn(GAP.label, days_since_previous())


def with_date_parts(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Add the calendar features for `date_col` that need no encoding. Monday is weekday 0."""
    return with_holiday_flag(df, calendar, date_col, "holidays").withColumns(
        {
            "day_of_week": F.weekday(date_col),
            "month": F.month(date_col),
            "quarter": F.quarter(date_col),
            "week_in_month": week_in_month(F.col(date_col)),
        }
    )


def with_calendar(
    df: DataFrame, dictionaries: DataFrame, calendar: DataFrame, date_col: str
) -> DataFrame:
    """Add all six calendar features for `date_col`."""
    return with_date_parts(df, calendar, date_col).withColumn(
        "season", season_code(dictionaries, date_col)
    )


def base_features(
    sales: DataFrame, dictionaries: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Add encoded IDs and the gap label to the daily sales, plus calendar features if `calendar` is given."""
    df = with_gap(encode_partitioned_ids(sales, dictionaries))
    return df if calendar is None else with_calendar(df, dictionaries, calendar, "date")


def _lag_statistics(target: Target, label_cols: list[str]) -> dict[str, Column]:
    """Return the first difference, rolling mean and standard deviation of `label_cols` (newest first)."""
    return {
        target.difference: F.col(label_cols[0]) - F.col(label_cols[1]),
        target.mean: row_mean(label_cols[: target.span]),
        target.deviation: row_stddev(label_cols[: target.span]),
    }


def with_statistics(df: DataFrame, target: Target, *, causal: bool = True) -> DataFrame:
    """Compute the first difference, rolling mean and standard deviation from existing lag columns.

    With `causal=False` they include the current row's label. This target leakage inflates validation
    scores and degrades the forecast, because the label is unavailable at scoring time.
    """
    return df.withColumns(
        _lag_statistics(target, target.lags if causal else [target.label, *target.lags])
    )


def with_history(df: DataFrame, target: Target, *, causal: bool = True) -> DataFrame:
    """Add the target's history features and drop each series' warm-up rows."""
    window = date_asc_window()
    lag_exprs = {
        name: F.lag(target.label, offset).over(window)
        for offset, name in enumerate(target.lags, 1)
    }
    lagged = df.withColumns(lag_exprs).where(F.col(target.lags[-1]).isNotNull())
    return with_statistics(lagged, target, causal=causal)


def training_rows(
    base_df: DataFrame, target: Target, *, causal: bool = True
) -> DataFrame:
    """Build one model's training set, with only the key, label and feature columns."""
    return with_history(base_df, target, causal=causal).select(
        *SERIES_DAY_KEY, target.label, *target.features
    )


def gaps_between(dates: Column) -> Column:
    """Return the number of days between consecutive dates in an array sorted newest first."""
    num_gaps = F.size(dates) - 1
    end_dates = F.slice(dates, 1, num_gaps)
    start_dates = F.slice(dates, 2, num_gaps)
    return F.zip_with(end_dates, start_dates, lambda end, start: F.datediff(end, start))


def recent_history(sales: DataFrame) -> DataFrame:
    """Aggregate each series into one row with the recent history needed for forecasting.

    The columns are `last_deliv_date`, the arrays `recent_sales` and `recent_gaps` (newest first),
    and `as_of`, the latest date across all series. The aggregation is materialized eagerly.
    """
    sorted_days = F.sort_array(F.collect_list(F.struct("date", "sale")), asc=False)
    latest_sales = sales.withColumn(
        "age", F.row_number().over(date_desc_window())
    ).where(F.col("age") <= LAGS + 1)
    return history_from_days(
        materialize(latest_sales.groupBy(*SERIES_KEY).agg(sorted_days.alias("days")))
    )


def history_from_days(series: DataFrame) -> DataFrame:
    """Derive the `recent_history` columns from each series' materialized `days` array (newest first)."""
    history = series.select(
        *SERIES_KEY,
        F.col("days.date")[0].alias("last_deliv_date"),
        F.slice("days.sale", 1, LAGS).alias(QUANTITY.recent),
        gaps_between(F.slice("days.date", 1, LAGS + 1)).alias(GAP.recent),
    )
    return history.withColumn("as_of", history.agg(F.max("last_deliv_date")).scalar())


def with_recent_features(history: DataFrame, target: Target) -> DataFrame:
    """Add the history features for each series' next delivery."""
    lag_exprs = [
        f"get({target.recent}, {index}) AS {name}"
        for index, name in enumerate(target.lags)
    ]
    return with_statistics(history.selectExpr("*", *lag_exprs), target)


def gap_scoring_rows(history: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add the gap model's features to the output of `recent_history`."""
    return with_recent_features(encode_ids(history, dictionaries), GAP)


def quantity_scoring_rows(
    history: DataFrame, dictionaries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the quantity model's features. Calendar features use `next_day`, the day after `as_of`."""
    df = encode_ids(history, dictionaries).withColumn(
        "next_day", F.date_add("as_of", 1)
    )
    return with_recent_features(
        with_calendar(df, dictionaries, calendar, "next_day"), QUANTITY
    )
