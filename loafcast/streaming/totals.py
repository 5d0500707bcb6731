"""Streaming jobs that maintain running totals, pre-aggregating each micro-batch where that reduces the shuffle.

Totals per product or per shop live in streaming state. Totals per series and day, or per line, grow with
the history, so they live in a table partitioned by month, and each micro-batch reads only the months it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loafcast.history import StreamedHistory
from loafcast.operators import sales
from loafcast.operators.joins import join_dimension
from loafcast.operators.movements import line_counts, repeated_lines, valid_lines
from loafcast.operators.returns import return_rate_windows
from loafcast.session import spread, work_folder
from loafcast.settings import (
    BREAD_RULES,
    DELIVERY,
    LINE_FIELDS,
    SERIES_DAY_KEY,
    SalesRules,
)
from loafcast.sources.tables import KeyedTable, MonthlyTable
from loafcast.streaming.batches import (
    add_to_totals,
    process_available_batches,
    upsert_aggregate,
)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `product_totals`: the quantity delivered per product and day."""
    work_dir = work_folder(spark, output_dir)
    keys = ["product_id", "date"]
    history = StreamedHistory(
        spark, data_dir, rules, state_dir=work_dir, files_per_batch=files_per_batch
    )
    measures = {
        "line_count": F.count("*"),
        "delivered": F.sum("quantity"),
        "last_loaded_at": F.max("loaded_at"),
    }

    def with_category(updates_df: DataFrame) -> DataFrame:
        enriched_df = join_dimension(
            updates_df, history.products, ["product_id"], "left"
        )
        return enriched_df.select(*keys, "category_description", *measures)

    lines_df = history.kept_lines(DELIVERY)
    totals_df = lines_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return upsert_aggregate(
        totals_df, f"{work_dir}/product_totals", keys, with_category
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `live_sales`: daily net sales for series of any length, from the delivery and return streams.

    The table stores daily totals as booked. Corrections are applied afterwards, to whole days, so a
    return is counted whether it arrives before its delivery or months later.
    """
    work_dir = work_folder(spark, output_dir)
    lines_df = StreamedHistory(
        spark, data_dir, rules, state_dir=work_dir, files_per_batch=files_per_batch
    ).kept_lines()
    add_net_sales = partial(sales.with_net_sales, rules=rules)
    table = MonthlyTable(
        spark,
        f"{work_dir}/live_sales",
        SERIES_DAY_KEY,
        add_net_sales(sales.daily_totals(lines_df)).schema,
    )
    combiners = {
        "category_description": F.max,
        "deliveries": F.sum,
        "booked_returns": F.sum,
    }

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        add_to_totals(
            table, sales.daily_totals(batch_df), combiners, tag, add_net_sales
        )

    process_available_batches(
        lines_df.drop("loaded_at", "product_name"),
        f"{table.path}_checkpoint",
        process_batch,
    )
    return sales.delivery_days(table.read()).select(*sales.SALES_COLUMNS)


def stream_return_rate_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weeks: int = 4,
    alert_percent: float = 13.0,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `return_rates`: each shop's booked return rate over sliding windows, with high rates flagged."""
    work_dir = work_folder(spark, output_dir)
    lines_df = StreamedHistory(
        spark, data_dir, rules, state_dir=work_dir, files_per_batch=files_per_batch
    ).kept_lines()
    path = f"{work_dir}/return_rates"
    keys = ["delivery_point_id", "window_start"]
    return upsert_aggregate(
        return_rate_windows(lines_df, weeks, alert_percent), path, keys
    )


def stream_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `repeated_lines`: valid delivery lines that have duplicates, however far apart they arrive."""
    work_dir = work_folder(spark, output_dir)
    history = StreamedHistory(
        spark, data_dir, state_dir=work_dir, files_per_batch=files_per_batch
    )
    lines_df = valid_lines(history.lines(DELIVERY))
    counts_table = MonthlyTable(
        spark, f"{work_dir}/line_counts", LINE_FIELDS, line_counts(lines_df).schema
    )
    duplicates_table = KeyedTable(
        spark,
        f"{work_dir}/repeated_lines",
        LINE_FIELDS,
        repeated_lines(line_counts(lines_df)).schema,
    )
    combiners = {"copies": F.sum, "first_loaded_at": F.min, "last_loaded_at": F.max}

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Nearly all lines are distinct, so map-side aggregation would buffer a whole file split without reducing it.
        add_to_totals(
            counts_table,
            line_counts(spread(batch_df, LINE_FIELDS, batch_df.count())),
            combiners,
            tag,
        )
        duplicates_table.upsert(repeated_lines(counts_table.read_tagged(tag)), tag)

    process_available_batches(
        lines_df, f"{counts_table.path}_checkpoint", process_batch
    )
    return duplicates_table.read()
