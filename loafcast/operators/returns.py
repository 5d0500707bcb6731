"""Product return metrics. "Sold" always means net sales without the safety uplift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loafcast.functions.dates import week_start
from loafcast.functions.numbers import percent, sum_positive, total
from loafcast.operators.features import QUANTITY
from loafcast.operators.movements import quantity_of, loaded_before_next_run
from loafcast.operators.ordering import date_asc_window
from loafcast.operators.sales import (
    counted_returns,
    daily_sales,
    daily_totals,
    filter_frequent_series,
    net_sold,
)
from loafcast.session import materialize
from loafcast.settings import (
    BREAD_RULES,
    DELIVERY,
    RETURN,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SalesRules,
)


def _delivered_and_sold_sums() -> list[Column]:
    return [
        F.sum("deliveries").alias("delivered"),
        F.sum("sale_without_increase").alias("sold"),
    ]


def _booked_quantity_sums() -> list[Column]:
    return [
        total(quantity_of(DELIVERY)).alias("delivered"),
        total(quantity_of(RETURN)).alias("returned"),
    ]


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def return_rate_rollup(sales_df: DataFrame) -> DataFrame:
    """Compute the return rate overall and per category, product, shop and month in one pass.

    Daily rows are first aggregated per series and month within their existing partitions, so far
    fewer rows are unpivoted into the five grains.
    """
    grain_exprs = {
        "total": F.lit("all"),
        "category": F.col("category_description"),
        "product": F.col("product_id"),
        "point": F.col("delivery_point_id"),
        "month": F.substring(F.col("month_start").cast("string"), 1, 7),
    }
    measure_cols = ["delivery_days", "delivered", "sold"]
    return (
        sales_df.groupBy(
            *SERIES_KEY,
            "category_description",
            F.trunc("date", "month").alias("month_start"),
        )
        .agg(F.count("*").alias("delivery_days"), *_delivered_and_sold_sums())
        .withColumns(grain_exprs)
        .unpivot(measure_cols, list(grain_exprs), "grain", "member")
        .groupBy("grain", "member")
        .agg(*_sums(*measure_cols))
        .withColumn(
            "return_rate",
            percent(F.col("delivered") - F.col("sold"), F.col("delivered")),
        )
    )


def daily_surplus(sales_df: DataFrame) -> DataFrame:
    """Compute delivered, sold and surplus units per date, plus the mean surplus across all dates."""
    daily_df = materialize(
        sales_df.groupBy("date")
        .agg(F.count("*").alias("series_count"), *_delivered_and_sold_sums())
        .withColumn("surplus", F.col("delivered") - F.col("sold"))
    )
    return daily_df.withColumn(
        "mean_daily_surplus", daily_df.agg(F.avg("surplus")).scalar()
    )


def unmatched_returns(lines_df: DataFrame) -> DataFrame:
    """Find days with returns but no delivery line, and add the series' previous and next delivery dates."""
    return_line_count = F.count_if(F.col("kind") == RETURN).alias("return_lines")
    return (
        daily_totals(lines_df, return_line_count, keys=SERIES_DAY_KEY)
        .withColumn(
            "delivery_date", F.when(F.col("deliveries").isNotNull(), F.col("date"))
        )
        .withColumns(
            {
                "previous_delivery_date": F.expr(
                    "lag(delivery_date) IGNORE NULLS"
                ).over(date_asc_window()),
                "next_delivery_date": F.expr("lead(delivery_date) IGNORE NULLS").over(
                    date_asc_window()
                ),
            }
        )
        .where(F.col("delivery_date").isNull())
        .withColumnRenamed("booked_returns", "returned")
        .select(
            *SERIES_DAY_KEY,
            "return_lines",
            "returned",
            "previous_delivery_date",
            "next_delivery_date",
        )
    )


def returns_to_prior_delivery(
    totals_df: DataFrame, within_days: int, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Compute net sales, attributing each return to the latest delivery at most `within_days` before it."""
    delivery_date = F.max(F.when(F.col("deliveries").isNotNull(), F.col("date"))).over(
        date_asc_window()
    )
    days_since_delivery = F.datediff("date", "delivery_date")
    booked_returns = F.col("booked_returns")
    return (
        filter_frequent_series(totals_df, rules)
        .withColumn("delivery_date", delivery_date)
        .where(days_since_delivery <= within_days)
        .groupBy(*SERIES_KEY, "delivery_date")
        .agg(
            F.max("deliveries").alias("deliveries"),
            total(F.when(days_since_delivery == 0, booked_returns)).alias(
                "same_day_returns"
            ),
            total(F.when(days_since_delivery > 0, booked_returns)).alias(
                "later_returns"
            ),
        )
        .withColumnRenamed("delivery_date", "date")
        .withColumn(
            "returns",
            counted_returns(F.col("same_day_returns") + F.col("later_returns")),
        )
        .withColumn("sold", net_sold(F.col("deliveries"), F.col("returns")))
    )


def sale_corrections(sales_df: DataFrame) -> DataFrame:
    """Compare booked and counted returns per product and correction type."""
    booked_returns = F.col("booked_returns")
    deliveries = F.col("deliveries")
    return_case = (
        F.when(booked_returns.isNull(), "none")
        .when(booked_returns < 1, "below_one")
        .when(booked_returns == deliveries, "full")
        .when(booked_returns > deliveries, "excess")
        .otherwise("partial")
    )
    return sales_df.groupBy("product_id", return_case.alias("return_case")).agg(
        F.count("*").alias("delivery_days"),
        F.sum(deliveries).alias("delivered"),
        total(booked_returns).alias("booked_returns"),
        F.sum(deliveries - F.col("sale_without_increase")).alias("counted_returns"),
    )


def top_surplus_points(sales_df: DataFrame, top_n: int) -> DataFrame:
    """Return each product's `top_n` shops by surplus, with their share of the product's surplus.

    Spark also applies a row-number limit before the shuffle, so a best seller's shops never all end
    up in one task. For the same reason, the product total comes from a separate aggregation.
    """
    surplus = F.sum("deliveries") - F.sum("sale_without_increase")
    series_df = materialize(
        sales_df.groupBy(*SERIES_KEY).agg(
            F.sum("deliveries").alias("delivered"), surplus.alias("surplus")
        )
    )
    product_totals_df = series_df.groupBy("product_id").agg(
        F.sum("surplus").alias("product_surplus")
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("surplus"), "delivery_point_id"
    )
    return (
        series_df.where(F.col("surplus") > 0)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .join(product_totals_df, "product_id")
        .select(
            "product_id",
            "rank_no",
            "delivery_point_id",
            "delivered",
            "surplus",
            percent(F.col("surplus"), F.col("delivered")).alias("return_rate"),
            F.try_divide("surplus", "product_surplus").alias("surplus_share"),
        )
    )


def customer_return_rates(lines_df: DataFrame) -> DataFrame:
    """Compute booked quantities and the return rate per customer and month, with the prior-year rate."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("customer_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        lines_df.groupBy("customer_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count_distinct("delivery_point_id").alias("points"),
            *_booked_quantity_sums(),
        )
        .withColumn("return_rate", percent(F.col("returned"), F.col("delivered")))
        .withColumn(
            "return_rate_year_before", F.max("return_rate").over(prior_year_window)
        )
    )


def return_rate_windows(
    lines_df: DataFrame, window_weeks: int, alert_percent: float
) -> DataFrame:
    """Compute each shop's booked return rate over sliding windows of `window_weeks` weeks.

    A window starts every Monday. This is a single aggregation, so it also supports streaming input.
    """
    monday = week_start(F.col("date"))
    window_starts = F.array(
        *[F.date_sub(monday, 7 * week_offset) for week_offset in range(window_weeks)]
    )
    delivered = F.col("delivered")
    returned = F.col("returned")
    return (
        lines_df.withColumn("window_start", F.explode(window_starts))
        .groupBy("delivery_point_id", "window_start")
        .agg(*_booked_quantity_sums())
        .withColumn("return_rate", F.when(delivered > 0, percent(returned, delivered)))
        .withColumn(
            "alert", (delivered > 0) & (100 * returned > alert_percent * delivered)
        )
    )


def restated_days(lines_df: DataFrame, rules: SalesRules = BREAD_RULES) -> DataFrame:
    """Compare initial and final sales for days with lines that arrived too late for the next morning's run."""
    on_time = F.col("on_time")
    totals_df = daily_totals(
        lines_df.withColumn("on_time", loaded_before_next_run(F.col("date"))),
        F.count_if(~on_time).alias("late_lines"),
        F.sum(F.when(on_time, quantity_of(DELIVERY))).alias("first_deliveries"),
        F.sum(F.when(on_time, quantity_of(RETURN))).alias("first_returns"),
        F.max("loaded_at").alias("settled_at"),
    )
    return (
        daily_sales(totals_df, rules)
        .where(F.col("late_lines") > 0)
        .select(
            *SERIES_DAY_KEY,
            "late_lines",
            "first_deliveries",
            net_sold(
                F.col("first_deliveries"), counted_returns(F.col("first_returns"))
            ).alias("first_sold"),
            F.col("deliveries").alias("final_deliveries"),
            F.col("sale_without_increase").alias("final_sold"),
            "settled_at",
        )
    )


def uplift_tradeoff(sales_df: DataFrame, uplift_percents: Sequence[int]) -> DataFrame:
    """Simulate each category's surplus and shortage when delivering the trailing mean plus each uplift."""
    sold = F.col("sale_without_increase")
    window_size = QUANTITY.span
    planned = F.col("recent_mean") * (1 + F.col("uplift_percent") / 100)
    return (
        sales_df.withColumns(
            {
                "recent_mean": F.avg(sold).over(
                    date_asc_window().rowsBetween(-window_size, -1)
                ),
                "row_no": F.row_number().over(date_asc_window()),
            }
        )
        .where(F.col("row_no") > window_size)
        .withColumn("uplift_percent", F.explode(F.lit(list(uplift_percents))))
        .groupBy("category_description", "uplift_percent")
        .agg(
            F.count("*").alias("delivery_days"),
            F.sum(planned).alias("planned"),
            F.sum(sold).alias("sold"),
            sum_positive(planned - sold).alias("surplus"),
            sum_positive(sold - planned).alias("shortage"),
        )
    )
