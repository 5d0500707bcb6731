"""Approximate aggregations. Sketches are merged before the shuffle, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.functions.dates import minutes_since
from loafcast.operators.demand import unpivot_labels
from loafcast.settings import SERIES_KEY

# A theta sketch of 2^14 hashes counts exactly up to 16,384 and has a standard error of 0.8% above that.
# Unlike HyperLogLog, its estimate does not depend on input order.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_DISTINCT_COUNT_KEYS = {
    "points": ["delivery_point_id"],
    "products": ["product_id"],
    "series_count": SERIES_KEY,
}


def monthly_coverage(lines_df: DataFrame) -> DataFrame:
    """Compute monthly line counts and distinct-count sketches of shops, products and series."""
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*keys), SKETCH_BITS).alias(name)
        for name, keys in _DISTINCT_COUNT_KEYS.items()
    ]
    return lines_df.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("line_count"), *sketches
    )


def coverage_by_period(monthly_df: DataFrame) -> DataFrame:
    """Merge the sketches from `monthly_coverage` into estimates per month, per year and overall ('all')."""
    date_str = F.col("month_start").cast("string")
    periods = F.array(
        F.substring(date_str, 1, 7), F.substring(date_str, 1, 4), F.lit("all")
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in _DISTINCT_COUNT_KEYS
    ]
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def _percentiles(col_name: str, percentiles: Sequence[int]) -> list[Column]:
    """Build approximate percentile aggregates, such as `p50`, that share a single sketch."""
    estimates = F.percentile_approx(
        col_name, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]


def demand_quantiles(sales_df: DataFrame) -> DataFrame:
    """Compute each product's min, max and quantiles of sales per delivery and of delivery gaps."""
    return (
        unpivot_labels(sales_df)
        .groupBy("product_id", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            *_percentiles("value", (50, 90, 99)),
        )
    )


def arrival_delays(lines_df: DataFrame) -> DataFrame:
    """Compute load delay quantiles per kind and month, in minutes from the start of each line's date."""
    return (
        lines_df.withColumn("delay", minutes_since(F.col("date"), F.col("loaded_at")))
        .groupBy("kind", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.max("delay").alias("longest_delay"),
            *_percentiles("delay", (50, 95, 99)),
        )
    )
