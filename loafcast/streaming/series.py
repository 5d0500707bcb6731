"""Streaming jobs that maintain a compact summary of each series.

State lives in the stored table. Each micro-batch is first aggregated by series and day, which shrinks
hot keys before any shuffle, and is then merged into the stored rows of the affected series.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import StreamedHistory
from loafcast.operators import summaries
from loafcast.session import materialize, work_folder
from loafcast.settings import (
    BREAD_RULES,
    DELIVERY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SalesRules,
)
from loafcast.sources.tables import KeyedTable
from loafcast.streaming.batches import process_available_batches


def _delivery_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    files_per_batch: int | None,
    rules: SalesRules,
) -> DataFrame:
    history = StreamedHistory(
        spark, data_dir, rules, state_dir=work_dir, files_per_batch=files_per_batch
    )
    return history.kept_lines(DELIVERY).select(*SERIES_DAY_KEY, "quantity", "loaded_at")


def _merge_batch(
    table: KeyedTable,
    fold: Callable[[DataFrame, DataFrame], DataFrame],
    lines: DataFrame,
    tag: str,
) -> None:
    if table.last_tag() == tag:
        return
    daily_df = materialize(summaries.aggregate_daily_deliveries(lines))
    state_df = table.read()
    if table.exists():
        state_df = state_df.join(
            daily_df.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
        )
    table.upsert(fold(state_df, daily_df), tag)


def stream_series_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `recent_days`: the latest 31 delivery days of each series and the gaps between them."""
    work_dir = work_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{work_dir}/recent_days", SERIES_KEY, summaries.RECENT_DAYS_SCHEMA
    )
    stream_df = _delivery_stream(spark, data_dir, work_dir, files_per_batch, rules)
    process_available_batches(
        stream_df,
        f"{table.path}_checkpoint",
        partial(_merge_batch, table, summaries.fold_recent_days),
    )
    return table.read()


def stream_supply_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    longest_pause: int = 14,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `supply_spells`: deliveries sessionized per series with a maximum gap of `longest_pause` days.

    Each micro-batch rewrites all spells of the affected series, because a late line may merge two spells.
    """
    work_dir = work_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{work_dir}/supply_spells", SERIES_KEY, summaries.SPELLS_SCHEMA
    )
    stream_df = _delivery_stream(spark, data_dir, work_dir, files_per_batch, rules)
    merge_spells = partial(summaries.fold_spells, longest_pause=longest_pause)
    process_available_batches(
        stream_df,
        f"{table.path}_checkpoint",
        partial(_merge_batch, table, merge_spells),
    )
    return table.read()


def stream_frequent_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `eligible_series`: series with enough delivery dates to forecast, and when they became eligible."""
    work_dir = work_folder(spark, output_dir)
    min_dates = rules.more_dates_than + 1
    dates_table = KeyedTable(
        spark, f"{work_dir}/known_dates", SERIES_KEY, summaries.KNOWN_DATES_SCHEMA
    )
    eligible_table = KeyedTable(
        spark, f"{work_dir}/eligible_series", SERIES_KEY, summaries.ELIGIBLE_SCHEMA
    )

    def process_batch(lines: DataFrame, tag: str) -> None:
        _merge_batch(
            dates_table,
            partial(summaries.fold_known_dates, needed=min_dates),
            lines,
            tag,
        )
        eligible_table.upsert(
            summaries.eligible_series(dates_table.read_tagged(tag), min_dates), tag
        )

    stream_df = _delivery_stream(spark, data_dir, work_dir, files_per_batch, rules)
    process_available_batches(
        stream_df, f"{dates_table.path}_checkpoint", process_batch
    )
    return eligible_table.read()
