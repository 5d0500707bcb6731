"""Jobs that build the models' calendars, encoding dictionaries, training tables and scoring rows."""

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import History
from loafcast.operators import features, holidays
from loafcast.operators.dictionaries import build_dictionaries
from loafcast.operators.features import BASE_COLUMNS, GAP, QUANTITY
from loafcast.panel import Panel
from loafcast.session import materialize, releases_scratch, scratch_scope, work_folder
from loafcast.settings import BREAD_RULES, SERIES_KEY, SERIES_DAY_KEY, SalesRules
from loafcast.sources.tables import Table


def holiday_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the holiday rules into a `holidays` table of each holiday and the next day shops are open.

    Uses `holiday_rules` from the data directory, falling back to Serbia's rules. If `output_dir` is a
    data directory, other jobs using it read the stored table instead of expanding the rules.
    """
    calendar_df = holidays.holiday_calendar(History(spark, data_dir).holiday_rules())
    return Table(spark, f"{work_folder(spark, output_dir)}/holidays").replace(
        calendar_df
    )


@scratch_scope()
def label_dictionaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Build and write the `dictionaries` table used to encode and decode shops, products and seasons."""
    table = Table(spark, f"{work_folder(spark, output_dir)}/dictionaries")
    return table.replace(
        build_dictionaries(History(spark, data_dir, rules).daily_sales())
    )


@releases_scratch
def base_features(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Add both models' base features to the daily sales: delivery gap, calendar columns and label encodings."""
    return Panel.of(History(spark, data_dir, rules)).base.select(*BASE_COLUMNS)


@scratch_scope()
def quantity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Write `quantity_features`: base features, 30 lagged sales, and statistics that include the current sale.

    These statistics cause target leakage. Use `causal_quantity_features` to train a forecasting model.
    """
    features_df = features.with_history(
        Panel.of(History(spark, data_dir, rules)).base, QUANTITY, causal=False
    )
    table = Table(spark, f"{work_folder(spark, output_dir)}/quantity_features")
    return table.replace(features_df.select(*BASE_COLUMNS, *QUANTITY.history))


@scratch_scope()
def gap_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Write `gap_features`: base features, 30 lagged gaps, and statistics that include the current gap.

    These statistics cause target leakage. Use `causal_gap_features` to train a forecasting model.
    """
    features_df = features.with_history(
        Panel.of(History(spark, data_dir, rules)).base, GAP, causal=False
    )
    table = Table(spark, f"{work_folder(spark, output_dir)}/gap_features")
    return table.replace(
        features_df.select(*BASE_COLUMNS, *GAP.history).drop("deliveries")
    )


def _materialized_panel(
    history: History, calendar_df: DataFrame | None = None
) -> Panel:
    """Build a panel that outlives the job, materializing four sales columns instead of all features."""
    sales_df = materialize(history.daily_sales().select(*SERIES_DAY_KEY, "sale"))
    return Panel(
        history.by_series(sales_df),
        releases_scratch(build_dictionaries)(sales_df),
        calendar_df,
    )


def causal_quantity_features(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Build the quantity model's label and 41 features from past sales only."""
    history = History(spark, data_dir, rules)
    return _materialized_panel(history, materialize(history.calendar)).training_rows(
        QUANTITY
    )


def causal_gap_features(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Build the gap model's label and 35 features from past gaps only."""
    return _materialized_panel(History(spark, data_dir, rules)).training_rows(GAP)


@releases_scratch
def quantity_scoring_rows(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Build one feature row per series for predicting its next quantity."""
    panel = Panel.of(History(spark, data_dir, rules))
    scoring_df = features.quantity_scoring_rows(
        panel.recent(), panel.dictionaries, panel.calendar
    )
    return scoring_df.select(*SERIES_KEY, "next_day", *QUANTITY.features)


@releases_scratch
def gap_scoring_rows(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Build one feature row per series, with two reference dates, for predicting its next delivery date."""
    panel = Panel.of_sales(History(spark, data_dir, rules).daily_sales())
    scoring_df = features.gap_scoring_rows(panel.recent(), panel.dictionaries)
    return scoring_df.select(*SERIES_KEY, "last_deliv_date", "as_of", *GAP.features)
