"""Reports on demand patterns and source data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import History
from loafcast.operators import demand, factors, sketches
from loafcast.operators.movements import valid_lines
from loafcast.session import work_folder
from loafcast.session import releases_scratch
from loafcast.settings import BREAD_RULES, DELIVERY, TEST_FROM, SalesRules
from loafcast.sources.tables import Table


def calendar_day_windows(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Fill in each series' missing dates so that rolling 7-day and 28-day totals span calendar days."""
    return demand.calendar_days(History(spark, data_dir, rules).daily_sales())


def lag_correlations(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Compute each product's sales autocorrelation over 30 lags to show how much history is worth keeping."""
    return demand.lag_correlations(History(spark, data_dir, rules).daily_sales())


def calendar_demand_profile(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Compute each product's sales index against its baseline for each weekday, holidays and holiday eves."""
    history = History(spark, data_dir, rules)
    return demand.calendar_profile(history.daily_sales(), history.calendar)


def intermittency_classes(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Classify series as smooth, erratic, intermittent or lumpy (the hardest to forecast)."""
    return demand.intermittency_classes(History(spark, data_dir, rules).daily_sales())


def suspect_quantities(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = 5.0,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Find outlier deliveries far above adjacent ones. Most are typos and would distort 30 subsequent lags."""
    return demand.suspect_quantities(
        History(spark, data_dir, rules).daily_sales(), factor
    )


@releases_scratch
def label_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = TEST_FROM,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Measure the drift in each product's sales and delivery gaps relative to the training period."""
    return demand.label_drift(History(spark, data_dir, rules).daily_sales(), test_from)


@releases_scratch
def demand_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    sweeps: int = 10,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Fit multiplicative shop, product and weekday factors to give new shop-product pairs a cold-start quantity."""
    return factors.demand_factors(History(spark, data_dir, rules).daily_sales(), sweeps)


def approx_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of the shops, products and series supplied per month, per year and overall.

    Products missing from the catalog are included. The monthly sketches are written to `monthly_coverage`
    and can be merged into any longer period without rescanning the lines.
    """
    table = Table(spark, f"{work_folder(spark, output_dir)}/monthly_coverage")
    monthly_df = table.replace(
        sketches.monthly_coverage(valid_lines(History(spark, data_dir).lines(DELIVERY)))
    )
    return sketches.coverage_by_period(monthly_df)


def approx_demand_quantiles(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Estimate each product's median and upper quantiles of sales per delivery and of delivery gaps."""
    return sketches.demand_quantiles(History(spark, data_dir, rules).daily_sales())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load delay quantiles, which indicate when a day's sales can be considered final."""
    return sketches.arrival_delays(valid_lines(History(spark, data_dir).lines()))
