"""Aggregate validated delivery and return lines into daily net sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.operators.movements import quantity_of
from loafcast.operators.ordering import date_asc_window, full_series_window
from loafcast.settings import (
    BREAD_RULES,
    DELIVERY,
    RETURN,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SalesRules,
)

SALES_COLUMNS = [
    *SERIES_DAY_KEY,
    "deliveries",
    "returns",
    "sale",
    "sale_without_increase",
]


def daily_totals(
    lines_df: DataFrame,
    *extra_aggs: Column,
    keys: Sequence[str] = (*SERIES_DAY_KEY, "category_description")
) -> DataFrame:
    """Sum lines per series and day into `deliveries`, `booked_returns` and any extra aggregates.

    A total is null if the day has no line of that kind. Both kinds share one aggregation, which
    avoids joining returns to deliveries and partially aggregates hot keys before the shuffle.
    """
    return lines_df.groupBy(*keys).agg(
        F.sum(quantity_of(DELIVERY)).alias("deliveries"),
        F.sum(quantity_of(RETURN)).alias("booked_returns"),
        *extra_aggs,
    )


def delivery_days(totals_df: DataFrame) -> DataFrame:
    """Filter to days with a delivery line, even if their total is zero or negative."""
    return totals_df.where(F.col("deliveries").isNotNull())


def filter_frequent_series(
    totals_df: DataFrame, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Filter to series with enough delivery dates to be forecast."""
    with_counts_df = totals_df.withColumn(
        "_dates", F.count("deliveries").over(full_series_window())
    )
    return with_counts_df.where(F.col("_dates") > rules.more_dates_than).drop("_dates")


def counted_returns(booked_returns: Column) -> Column:
    """Replace daily returns that are null or below one unit (a booking error) with zero."""
    return F.when(booked_returns >= 1, booked_returns).otherwise(0.0)


def net_sold(deliveries: Column, returns: Column) -> Column:
    """Subtract returns from deliveries.

    Returns that equal or exceed the delivery are assumed to be older stock, so the full delivery counts as sold.
    """
    return F.when(returns >= deliveries, deliveries).otherwise(deliveries - returns)


def with_net_sales(days: DataFrame, rules: SalesRules = BREAD_RULES) -> DataFrame:
    """Add `returns`, `sale_without_increase` and `sale`, which includes the safety uplift."""
    uplift = F.lit(float(rules.default_uplift))
    for category, factor in rules.uplifts.items():
        uplift = F.when(
            F.col("category_description") == category, float(factor)
        ).otherwise(uplift)
    returns = counted_returns(F.col("booked_returns"))
    sold = net_sold(F.col("deliveries"), returns)
    return days.withColumns(
        {"returns": returns, "sale": sold * uplift, "sale_without_increase": sold}
    )


def daily_sales(totals_df: DataFrame, rules: SalesRules = BREAD_RULES) -> DataFrame:
    """Compute net sales per delivery day for frequent series, partitioned by series."""
    return with_net_sales(
        filter_frequent_series(delivery_days(totals_df), rules), rules
    )


def ordered_daily_sales(
    totals_df: DataFrame, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Return the seven sales table columns, sorted by shop, product and date.

    Range partitioning by series satisfies both the frequency window and the sort, which saves a shuffle.
    """
    partitioned_df = delivery_days(totals_df).repartitionByRange(*SERIES_KEY)
    return (
        daily_sales(partitioned_df, rules)
        .select(*SALES_COLUMNS)
        .sortWithinPartitions(*SERIES_DAY_KEY)
    )


def days_since_previous() -> Column:
    """Return the gap in days since the series' previous row, or null for its first row."""
    return F.datediff("date", F.lag("date").over(date_asc_window()))


def series_frequency(
    deliveries_df: DataFrame, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Compute delivery frequency statistics per series and flag those frequent enough to forecast."""
    return (
        daily_totals(deliveries_df, F.count("*").alias("lines"), keys=SERIES_DAY_KEY)
        .withColumn("gap", days_since_previous())
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("delivery_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("deliveries").alias("delivered"),
            F.max("gap").alias("longest_gap"),
            (F.count("*") > rules.more_dates_than).alias("frequent"),
        )
    )
