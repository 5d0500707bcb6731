"""Decomposition of sales into shop, product and weekday factors by iterative proportional fitting.

The model is sold = shop factor x product factor x weekday factor. Fitting needs only each series'
units sold and delivery days per weekday, so every iteration runs on one row per series. Only the
seven weekday factors are computed on the driver.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from loafcast.operators.joins import join_dimension
from loafcast.session import materialize, create_small_df
from loafcast.settings import SERIES_KEY

WEEKDAYS = range(7)
FACTORS_SCHEMA = "dimension string, label string, delivery_days bigint, factor double"


def _series_totals(sales: DataFrame) -> DataFrame:
    sold = F.col("sale_without_increase")
    weekday = F.weekday("date")
    return (
        sales.where(sold > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("delivery_days"),
            F.sum(sold).alias("sold"),
            *[F.count_if(weekday == day).alias(f"days_{day}") for day in WEEKDAYS],
            *[
                F.sum(F.when(weekday == day, sold)).alias(f"sold_{day}")
                for day in WEEKDAYS
            ],
        )
    )


def _weighted_weekday_counts(factor_col: str) -> list[Column]:
    """Return aggregate expressions for the delivery days on each weekday, weighted by `factor_col`."""
    return [F.expr(f"sum(days_{day} * {factor_col}) AS days_{day}") for day in WEEKDAYS]


def _with_point_factor(
    series: DataFrame, weekday_factors: Mapping[int, float]
) -> DataFrame:
    """Add each shop's updated factor. A shop has one row per product, so catalog size bounds the window."""
    shop_window = Window.partitionBy("delivery_point_id")
    weighted_days = F.expr(
        " + ".join(
            f"days_{day} * {factor!r}D" for day, factor in weekday_factors.items()
        )
    )
    expected = F.sum(weighted_days * F.col("product_factor")).over(shop_window)
    return series.withColumns(
        {
            "week": weighted_days,
            "point_factor": F.sum("sold").over(shop_window) / expected,
        }
    )


def _product_factors(series: DataFrame) -> DataFrame:
    return series.groupBy("product_id").agg(
        F.expr("sum(delivery_days) AS delivery_days"),
        F.expr("sum(sold) / sum(week * point_factor) AS product_factor"),
        *_weighted_weekday_counts("point_factor"),
    )


def demand_factors(sales: DataFrame, num_iterations: int) -> DataFrame:
    """Fit a factor for every shop, product and weekday, using days with positive sales.

    All factors start at 1. Each iteration updates shops, then products, then weekdays, in one query.
    """
    if num_iterations < 1:
        raise ValueError("At least one sweep is needed.")
    series = materialize(_series_totals(sales))
    totals_row = series.agg(
        *[F.struct(F.sum(f"days_{day}"), F.sum(f"sold_{day}")) for day in WEEKDAYS]
    ).first()
    weekday_totals = {
        day: (day_count, sold)
        for day, (day_count, sold) in enumerate(totals_row)
        if day_count
    }
    if not weekday_totals:
        return create_small_df(sales.sparkSession, [], FACTORS_SCHEMA)

    weekday_factors, current = dict.fromkeys(weekday_totals, 1.0), series.withColumn(
        "product_factor", F.lit(1.0)
    )
    for _ in range(num_iterations):
        fitted, observation = (
            _with_point_factor(current, weekday_factors),
            Observation(),
        )
        products = materialize(
            _product_factors(fitted).observe(
                observation, *_weighted_weekday_counts("product_factor")
            )
        )
        weekday_factors = {
            day: sold / observation.get[f"days_{day}"]
            for day, (_, sold) in weekday_totals.items()
        }
        current = join_dimension(
            series,
            products.select("product_id", "product_factor"),
            ["product_id"],
            spread_by=SERIES_KEY,
        )

    points = fitted.groupBy("delivery_point_id").agg(
        F.sum("delivery_days"), F.max("point_factor")
    )
    weekday_rows = [
        {
            "dimension": "weekday",
            "label": str(day),
            "delivery_days": day_count,
            "factor": weekday_factors[day],
        }
        for day, (day_count, _) in weekday_totals.items()
    ]
    return (
        create_small_df(sales.sparkSession, weekday_rows, FACTORS_SCHEMA)
        .union(points.select(F.lit("point"), "*"))
        .union(
            products.select(
                F.lit("product"), "product_id", "delivery_days", "product_factor"
            )
        )
    )
