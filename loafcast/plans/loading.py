"""Jobs that ingest delivery and return lines and prepare daily sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import ExportedHistory, History
from loafcast.operators import catalog, movements, sales
from loafcast.session import scratch_scope, run_concurrently, work_folder
from loafcast.settings import BREAD_RULES, DELIVERY, LINE_FIELDS, RETURN, SalesRules
from loafcast.sources.feed import FeedIntake
from loafcast.sources.inputs import read_input
from loafcast.sources.tables import Table


def load_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Validate deliveries and returns, join the catalog, and filter to the forecast categories.

    Writes `kept_deliveries` and `kept_returns` and returns their union. Records needing manual correction
    go to `conflicting_products` and `quarantine`, which holds lines that fail only date validation.
    """
    history = History(spark, data_dir, rules)
    work_dir = work_folder(spark, output_dir)
    columns = ["kind", *LINE_FIELDS, *catalog.DESCRIPTION_COLUMNS]
    tables = {
        "kept_deliveries": history.kept_lines(DELIVERY).select(*columns),
        "kept_returns": history.kept_lines(RETURN).select(*columns),
        **{name: build_df() for name, build_df in history.set_aside().items()},
    }
    write_tasks = [
        partial(Table(spark, f"{work_dir}/{name}").replace, df)
        for name, df in tables.items()
    ]
    deliveries_df, returns_df, *_ = run_concurrently(spark, *write_tasks)
    return deliveries_df.unionByName(returns_df)


def _store_daily_sales(history: History, output_dir: str | None) -> DataFrame:
    table = Table(
        history.spark, f"{work_folder(history.spark, output_dir)}/daily_sales"
    )
    return table.replace(
        sales.ordered_daily_sales(history.daily_totals(), history.rules)
    )


def prepare_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Compute net sales, including the safety uplift, for each delivery day of every frequent series.

    Writes `daily_sales`, sorted by shop, product and date. A rerun overwrites the table.
    """
    return _store_daily_sales(History(spark, data_dir, rules), output_dir)


@scratch_scope()
def daily_sales_from_files(
    spark: SparkSession,
    data_dir: str,
    deliveries_file: str = "deliveries.csv",
    returns_file: str = "returns.csv",
    catalog_file: str = "catalog.csv",
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
    date_format: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Build the same table as `prepare_daily_sales` from the source system's three text files in `data_dir`.

    Records with an unclosed quote or the wrong number of fields are written to `broken_records`. Set
    `multi_line` only if quoted fields contain line breaks, as each file is then read by a single task.

    Raises:
        InputError: If a file is missing, the catalog header lacks a required column, or an unclosed
            quote would cause other records to be parsed as part of its field.
    """
    history = ExportedHistory(
        spark,
        data_dir,
        rules,
        deliveries_file=deliveries_file,
        returns_file=returns_file,
        catalog_file=catalog_file,
        date_format=date_format,
        multi_line=multi_line,
    )
    work_dir = work_folder(spark, output_dir)
    Table(spark, f"{work_dir}/broken_records").replace(history.broken_records())
    return _store_daily_sales(history, work_dir)


def read_movement_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the feed's raw lines into typed, deduplicated records with a status.

    Parsed lines are written to `movements`, and malformed lines to `quarantine` with their raw text.
    """
    intake = FeedIntake(spark, work_folder(spark, output_dir))
    intake.take(read_input(spark, data_dir, "movement_feed"))
    return intake.received.read().drop("raw_line")


def load_audit(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Reconcile all input lines by counting those kept or dropped per load month and reason."""
    history = History(spark, data_dir, rules)
    return movements.audit_lines(
        history.lines(), catalog.classify_products(history.catalog, rules)
    )


def series_frequency(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Count each series' delivery dates and flag whether it meets the forecasting threshold."""
    return sales.series_frequency(
        History(spark, data_dir, rules).kept_lines(DELIVERY), rules
    )
