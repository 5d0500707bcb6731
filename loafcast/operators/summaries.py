"""Incremental per-series summaries that support out-of-order delivery days.

Each `fold_*` function merges the stored summaries of a set of series with new `aggregate_daily_deliveries`
rows for the same series. Both inputs are already aggregated per day, so one shuffle by series is safe
and is reused by every step. The new rows are counted to size that shuffle, so they should be materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loafcast.operators.features import LAGS, gaps_between
from loafcast.operators.ordering import date_desc_window
from loafcast.session import spread
from loafcast.settings import SERIES_KEY, SERIES_DAY_KEY

_KEY_SCHEMA = "delivery_point_id string, product_id string"
RECENT_DAYS_SCHEMA = (
    f"{_KEY_SCHEMA}, last_deliv_date date, recent_dates array<date>, recent_deliveries array<double>, "
    "recent_gaps array<int>"
)
SPELLS_SCHEMA = f"{_KEY_SCHEMA}, first_date date, last_date date, line_count bigint, delivered double"
KNOWN_DATES_SCHEMA = f"{_KEY_SCHEMA}, dates array<date>, earliest array<struct<known_at timestamp_ntz, date date>>"
ELIGIBLE_SCHEMA = f"{_KEY_SCHEMA}, eligible_at timestamp_ntz, delivery_dates bigint"


def aggregate_daily_deliveries(lines_df: DataFrame) -> DataFrame:
    """Sum delivery lines per series and day, recording the earliest load time as `known_at`."""
    return lines_df.groupBy(*SERIES_DAY_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("delivered"),
        F.min("loaded_at").alias("known_at"),
    )


def fold_recent_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Update each series' latest dates, their totals and the `LAGS` gaps between them, newest first.

    An evicted date can never be among the latest again, so no older state is needed.
    """
    stored_days_df = stored.select(
        *SERIES_KEY, F.inline(F.arrays_zip("recent_dates", "recent_deliveries"))
    )
    return (
        spread(
            days.select(*SERIES_DAY_KEY, "delivered").union(stored_days_df),
            SERIES_KEY,
            days.count(),
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.sum("delivered").alias("delivered"))
        .withColumn("age", F.row_number().over(date_desc_window()))
        .where(F.col("age") <= LAGS + 1)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date", "delivered")), asc=False
            ).alias("days")
        )
        .select(
            *SERIES_KEY,
            F.get("days.date", 0).alias("last_deliv_date"),
            F.col("days.date").alias("recent_dates"),
            F.col("days.delivered").alias("recent_deliveries"),
            gaps_between(F.col("days.date")).alias("recent_gaps"),
        )
    )


def fold_spells(stored: DataFrame, days: DataFrame, longest_pause: int) -> DataFrame:
    """Sessionize each series into supply spells, merging new days in as single-day intervals."""
    interval_window = Window.partitionBy(*SERIES_KEY).orderBy("first_date", "last_date")
    max_prior_end = F.max("last_date").over(
        interval_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_intervals_df = days.withColumns(
        {"first_date": F.col("date"), "last_date": F.col("date")}
    )
    return (
        stored.unionByName(new_intervals_df.select(*stored.columns))
        .withColumn(
            "follows_pause", F.datediff("first_date", max_prior_end) > longest_pause
        )
        .withColumn("spell", F.count_if("follows_pause").over(interval_window))
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("line_count").alias("line_count"),
            F.sum("delivered").alias("delivered"),
        )
        .drop("spell")
    )


def fold_known_dates(stored: DataFrame, days: DataFrame, needed: int) -> DataFrame:
    """Update each series' distinct `dates` and, in `earliest`, the first `needed` of them in load order.

    A series' eligibility time can only move earlier, so later load times can be discarded.
    """
    load_order_window = Window.partitionBy(*SERIES_KEY).orderBy("known_at", "date")
    earliest_entry = F.when(F.col("place") <= needed, F.struct("known_at", "date"))
    stored_dates_df = stored.select(*SERIES_KEY, F.inline("earliest"))
    return (
        spread(
            days.select(*SERIES_KEY, "known_at", "date").union(stored_dates_df),
            SERIES_KEY,
            days.count(),
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(F.min("known_at").alias("known_at"))
        .withColumn("place", F.row_number().over(load_order_window))
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list("date").alias("seen"),
            F.sort_array(F.collect_list(earliest_entry)).alias("earliest"),
        )
        .join(stored.select(*SERIES_KEY, "dates"), SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            F.coalesce(F.array_union("dates", "seen"), "seen").alias("dates"),
            "earliest",
        )
    )


def eligible_series(known_dates_df: DataFrame, needed: int) -> DataFrame:
    """Return the series from `fold_known_dates` with at least `needed` dates, and when each became eligible."""
    return known_dates_df.where(F.size("dates") >= needed).select(
        *SERIES_KEY,
        F.get("earliest.known_at", needed - 1).alias("eligible_at"),
        F.size("dates").cast("long").alias("delivery_dates"),
    )
