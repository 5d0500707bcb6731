"""Reports on returns and surplus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import History
from loafcast.operators import returns
from loafcast.settings import BREAD_RULES, SalesRules


def return_rate_rollup(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Report the unsold share of delivered units, overall and by category, product, shop and month."""
    return returns.return_rate_rollup(History(spark, data_dir, rules).daily_sales())


def daily_surplus(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Report units delivered and sold per day, and the average daily surplus."""
    return returns.daily_surplus(History(spark, data_dir, rules).daily_sales())


def unmatched_returns(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """List returns excluded from net sales because their series has no same-day delivery."""
    return returns.unmatched_returns(History(spark, data_dir, rules).kept_lines())


def returns_to_prior_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = 7,
    rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Recompute net sales, attributing returns booked between deliveries to the prior delivery."""
    history = History(spark, data_dir, rules)
    return returns.returns_to_prior_delivery(
        history.by_series(history.daily_totals()), within_days, rules
    )


def sale_corrections(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Count how often each net sales correction applies and how many returned units it excludes."""
    return returns.sale_corrections(History(spark, data_dir, rules).daily_sales())


def top_surplus_points(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """List the shops with the most returned units for each product."""
    return returns.top_surplus_points(
        History(spark, data_dir, rules).daily_sales(), top
    )


def customer_return_rates(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Report booked deliveries, returns and return rate by customer and month, with a prior-year comparison."""
    return returns.customer_return_rates(History(spark, data_dir, rules).kept_lines())


def restated_daily_sales(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Find days whose net sales were restated by lines arriving after the next morning's run."""
    return returns.restated_days(History(spark, data_dir, rules).kept_lines(), rules)


def uplift_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (0, 2, 3, 4, 6),
    rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Compare the surplus and shortage that each safety stock uplift would have caused, per category."""
    return returns.uplift_tradeoff(
        History(spark, data_dir, rules).daily_sales(), percents
    )
