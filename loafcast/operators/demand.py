"""Demand analysis: autocorrelation, intermittency, calendar effects, outliers and drift."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.functions.numbers import row_sum, has_variation
from loafcast.operators.features import QUANTITY, with_history
from loafcast.operators.holidays import with_holiday_flag
from loafcast.operators.ordering import (
    date_asc_window,
    full_series_window,
    with_running_total,
)
from loafcast.operators.sales import days_since_previous
from loafcast.settings import SERIES_KEY, SERIES_DAY_KEY

# Demand classification cut-offs from Syntetos, Boylan and Croston (2005).
INTERVAL_CUTOFF = 1.32
VARIATION_CUTOFF = 0.49

# The population stability index uses decile bins. A minimum share keeps it finite when a bin is empty.
DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001

# Number of deliveries on each side of the current row in the outlier detection window.
NEIGHBOURS = 3


def calendar_days(sales: DataFrame) -> DataFrame:
    """Resample each series to daily rows over its date range, with rolling 7-day and 28-day totals.

    Each delivery is exploded into the dates up to the next one, which avoids a calendar join.
    """
    has_delivery = F.col("days_since_delivery") == 0
    weekly_totals = [
        F.lag("sold_7_days", 7 * weeks_ago, 0.0).over(date_asc_window())
        for weeks_ago in range(4)
    ]
    return (
        sales.withColumn(
            "until",
            F.coalesce(F.date_sub(F.lead("date").over(date_asc_window()), 1), "date"),
        )
        .select(
            *SERIES_KEY,
            "sale_without_increase",
            F.posexplode(F.sequence("date", "until")),
        )
        .withColumnsRenamed({"pos": "days_since_delivery", "col": "date"})
        .select(
            *SERIES_DAY_KEY,
            has_delivery.alias("has_delivery"),
            F.when(has_delivery, F.col("sale_without_increase"))
            .otherwise(0.0)
            .alias("sold"),
            "days_since_delivery",
        )
        .withColumn(
            "sold_7_days", F.sum("sold").over(date_asc_window().rowsBetween(-6, 0))
        )
        .withColumn("sold_28_days", row_sum(weekly_totals))
    )


def lag_correlations(sales: DataFrame) -> DataFrame:
    """Compute the autocorrelation of sales per product and lag, with lags measured in deliveries."""
    correlation = F.try_divide(
        F.covar_pop("sale", "lagged"), F.stddev_pop("sale") * F.stddev_pop("lagged")
    )
    return (
        with_history(sales, QUANTITY)
        .select(
            "product_id",
            "sale",
            F.posexplode(F.array(*QUANTITY.lags)).alias("place", "lagged"),
        )
        .groupBy("product_id", (F.col("place") + 1).alias("lag_no"))
        .agg(
            F.count("*").alias("pairs"),
            F.when(has_variation("sale") & has_variation("lagged"), correlation).alias(
                "correlation"
            ),
        )
    )


def calendar_profile(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare mean sales per delivery with the series mean, by product, weekday and day type."""
    enriched = sales.withColumns(
        {
            "level": F.avg("sale_without_increase").over(full_series_window()),
            "tomorrow": F.date_add("date", 1),
        }
    )
    enriched = with_holiday_flag(
        with_holiday_flag(enriched, calendar, "date", "holiday"),
        calendar,
        "tomorrow",
        "eve",
    )
    day_type = (
        F.when(F.col("holiday") == 1, "holiday")
        .when(F.col("eve") == 1, "eve")
        .otherwise("ordinary")
    )
    return (
        enriched.groupBy(
            "product_id",
            F.weekday("date").alias("day_of_week"),
            day_type.alias("day_type"),
        )
        .agg(
            F.count("*").alias("delivery_days"),
            F.avg("sale_without_increase").alias("mean_sold"),
            F.avg("level").alias("usual_sold"),
        )
        .withColumn(
            "demand_index",
            F.when(F.col("usual_sold") > 0, F.try_divide("mean_sold", "usual_sold")),
        )
    )


def intermittency_classes(sales: DataFrame) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy, using days with positive demand."""
    sold = F.col("sale_without_increase")
    cv_squared = F.when(
        has_variation(sold), F.try_divide(F.var_pop(sold), F.avg(sold) * F.avg(sold))
    ).otherwise(0.0)
    is_regular = F.col("mean_interval") < INTERVAL_CUTOFF
    is_stable = F.col("squared_variation") < VARIATION_CUTOFF
    demand_class = (
        F.when(is_regular & is_stable, "smooth")
        .when(is_regular, "erratic")
        .when(is_stable, "intermittent")
        .otherwise("lumpy")
    )
    return (
        sales.where(sold > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("demand_days"),
            F.try_divide(
                F.datediff(F.max("date"), F.min("date")), F.count("*") - 1
            ).alias("mean_interval"),
            cv_squared.alias("squared_variation"),
        )
        .where(F.col("demand_days") >= 2)
        .withColumn("demand_class", demand_class)
    )


def croston(sales: DataFrame, alpha: float) -> DataFrame:
    """Exponentially smooth each series' demand sizes and intervals using Croston's method (1972).

    The recurrence is computed as a weighted sum. Each value has weight `alpha` (1 for the first
    value), which decays by a factor of `1 - alpha` for each later value.
    """
    row_no = F.col("row_no")
    decay = F.pow(1 - alpha, F.col("rows") - row_no)

    def smooth(value_col: str, first_row: int) -> Column:
        return F.sum(
            F.col(value_col) * decay * F.when(row_no == first_row, 1.0).otherwise(alpha)
        )

    return (
        sales.where(F.col("sale") > 0)
        .withColumns(
            {
                "interval": days_since_previous(),
                "row_no": F.row_number().over(date_asc_window()),
                "rows": F.count("*").over(full_series_window()),
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("demand_days"),
            smooth("sale", first_row=1).alias("smoothed_size"),
            smooth("interval", first_row=2).alias("smoothed_interval"),
        )
        .where(F.col("demand_days") >= 2)
        .withColumn("daily_demand", F.col("smoothed_size") / F.col("smoothed_interval"))
    )


def suspect_quantities(sales: DataFrame, min_ratio: float) -> DataFrame:
    """Return outlier days whose delivered quantity is at least `min_ratio` times `usual_quantity`.

    `usual_quantity` is a centred rolling median, so neither seasonality nor a nearby outlier masks one.
    """
    window_values = F.collect_list("deliveries").over(
        date_asc_window().rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    median = F.expr(
        "(get(nearby, int((size(nearby) - 1) div 2)) + get(nearby, int(size(nearby) div 2))) / 2"
    )
    deliveries = F.col("deliveries")
    baseline = F.col("usual_quantity")
    return (
        sales.withColumn("nearby", F.sort_array(window_values))
        .withColumn("usual_quantity", median)
        .where((baseline > 0) & (deliveries >= min_ratio * baseline))
        .select(
            *SERIES_DAY_KEY,
            "deliveries",
            "usual_quantity",
            (deliveries / baseline).alias("times_usual"),
        )
    )


def unpivot_labels(sales: DataFrame) -> DataFrame:
    """Unpivot both labels into `measure` ('sold' or 'gap') and `value`, keeping product and date."""
    labels = sales.select(
        "product_id",
        "date",
        F.col("sale_without_increase").alias("sold"),
        days_since_previous().cast("double").alias("gap"),
    )
    return labels.unpivot(
        ["product_id", "date"], ["sold", "gap"], "measure", "value"
    ).where("value IS NOT NULL")


def label_drift(sales: DataFrame, test_from: date) -> DataFrame:
    """Compute the population stability index (PSI) per product and measure, splitting at `test_from`.

    Bins are the exact deciles of the training values. A value's bin is derived from the number of
    training values below it, so the bin edges are never computed.
    """
    group_cols = ["product_id", "measure"]
    is_test = F.col("date") >= test_from
    value_counts = (
        unpivot_labels(sales)
        .groupBy(*group_cols, "value")
        .agg(F.count_if(~is_test).alias("train"), F.count_if(is_test).alias("test"))
    )
    binned = (
        with_running_total(value_counts, group_cols, ["value"], F.col("train"))
        .where(F.col("weight_in_all") > 0)
        .withColumn(
            "bin",
            F.expr(
                f"least({DRIFT_BINS} * weight_before div weight_in_all, {DRIFT_BINS - 1})"
            ),
        )
    )

    def bin_share(count_col: str, bin_no: int) -> Column:
        bin_count = F.sum(F.when(F.col("bin") == bin_no, F.col(count_col)))
        return F.greatest(
            F.try_divide(bin_count, F.sum(count_col)), F.lit(MIN_BIN_SHARE)
        )

    shares = [
        (bin_share("train", bin_no), bin_share("test", bin_no))
        for bin_no in range(DRIFT_BINS)
    ]
    return (
        binned.groupBy(*group_cols)
        .agg(
            F.sum("train").alias("train_rows"),
            F.sum("test").alias("test_rows"),
            row_sum(
                (test - train) * F.log(test / train) for train, test in shares
            ).alias("stability_index"),
        )
        .where(F.col("test_rows") > 0)
    )
