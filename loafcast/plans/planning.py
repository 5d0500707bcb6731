"""Forecasts that need no trained model, and the delivery and production plans derived from them."""

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import History
from loafcast.operators import demand, forecasts
from loafcast.operators.features import recent_history
from loafcast.publisher import Publisher
from loafcast.session import materialize, run_concurrently, work_folder
from loafcast.settings import BREAD_RULES, SERIES_KEY, SalesRules


def _average_forecast(history: History) -> tuple[DataFrame, DataFrame]:
    """Return the moving-average forecast and the materialized calendar used to build it."""
    recent_df, calendar_df = run_concurrently(
        history.spark,
        lambda: recent_history(history.daily_sales()),
        lambda: materialize(history.calendar),
    )
    return forecasts.average_forecast(recent_df, calendar_df), calendar_df


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Publish a forecast from each series' latest 7 sales and 20 gaps, as a fallback when no model is usable."""
    forecast_df, _ = _average_forecast(History(spark, data_dir, rules))
    Publisher(spark, work_folder(spark, output_dir)).write_table(forecast_df)
    return forecast_df.select(*SERIES_KEY, "gap_days", *forecasts.FORECAST_VALUES)


def croston_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothing: float = 0.1,
    rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Estimate each series' daily demand with Croston's method, the standard for intermittent demand."""
    return demand.croston(History(spark, data_dir, rules).daily_sales(), smoothing)


def dormant_series(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """List series that no longer receive deliveries, so that their stale forecasts can be ignored."""
    return forecasts.dormant_series(
        recent_history(History(spark, data_dir, rules).daily_sales())
    )


def delivery_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = 28,
    rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Schedule each active series' deliveries over `horizon_days` at its usual gap, adjusting for holidays."""
    forecast_df, calendar_df = _average_forecast(History(spark, data_dir, rules))
    return forecasts.delivery_schedule(forecast_df, calendar_df, horizon_days)


def off_route_forecasts(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Flag baseline forecasts outside the shop's delivery weekdays, which the date rule does not account for."""
    forecast_df, _ = _average_forecast(History(spark, data_dir, rules))
    return forecasts.off_route_forecasts(forecast_df)


def production_plan(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Aggregate the baseline forecast into production quantities per day and product."""
    history = History(spark, data_dir, rules)
    forecast_df, _ = _average_forecast(history)
    return forecasts.production_plan(forecast_df, history.products)
