"""Jobs that publish logged model scores as forecasts and evaluate them.

Jobs that write output process all logged runs, or only the `as_of` dates in `only_runs`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loafcast.history import History
from loafcast.operators import runs
from loafcast.operators.forecasts import open_documents
from loafcast.publisher import Publisher
from loafcast.session import work_folder
from loafcast.settings import (
    BREAD_RULES,
    DELIVERY,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SalesRules,
)
from loafcast.sources.inputs import read_input
from loafcast.sources.tables import KeyedTable


def _logged_forecasts(
    history: History, only_runs: Sequence[date] = (), days: DataFrame | None = None
) -> DataFrame:
    if days is None:
        days = history.kept_lines(DELIVERY).select(*SERIES_DAY_KEY).distinct()
    scores = read_input(history.spark, history.data_dir, "past_scores")
    if only_runs:
        scores = scores.where(F.col("as_of").isin(*only_runs))
    return runs.forecasts_from_scores(scores, days, history.calendar)


def publish_forecast_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    only_runs: Sequence[date] = (),
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Publish each run's logged scores as integer quantities and delivery dates that avoid holidays.

    Republishing a run overwrites only that run. Returns all published runs, read back from the table.
    """
    publisher = Publisher(spark, work_folder(spark, output_dir))
    publisher.write_table(_logged_forecasts(History(spark, data_dir, rules), only_runs))
    return publisher.table.read()


def nest_forecast_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    only_runs: Sequence[date] = (),
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Export each logged run as one JSON document per shop and return the stored documents."""
    publisher = Publisher(spark, work_folder(spark, output_dir))
    publisher.write_documents(
        _logged_forecasts(History(spark, data_dir, rules), only_runs)
    )
    return open_documents(publisher.documents.read()).select(
        "as_of",
        "delivery_point_id",
        F.size("products").cast("long").alias("products"),
        "document",
    )


def upsert_current_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    only_runs: Sequence[date] = (),
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Upsert each series' latest published forecast and previous quantity into `current_forecast`.

    The upsert is idempotent, and an older run never overwrites a newer one.
    """
    path = f"{work_folder(spark, output_dir)}/current_forecast"
    table = KeyedTable(spark, path, SERIES_KEY, runs.STANDINGS_SCHEMA)
    forecasts = _logged_forecasts(History(spark, data_dir, rules), only_runs)
    table.upsert(runs.updated_standings(table.read(), forecasts))
    return runs.current_forecast(table.read())


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantity changes between consecutive runs per product, since unstable plans are also costly."""
    return runs.revisions_by_product(
        runs.winning_scores(read_input(spark, data_dir, "past_scores"))
    )


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Match each logged forecast to its series' next actual delivery and compute quantity and date errors."""
    history = History(spark, data_dir, rules)
    daily_sales = history.all_daily_sales().select(
        *SERIES_DAY_KEY, "sale_without_increase"
    )
    return runs.against_actuals(_logged_forecasts(history, days=daily_sales))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Aggregate forecast errors and the implied surplus and shortage by run and product."""
    return runs.accuracy_by_product(forecast_vs_actual(spark, data_dir, rules=rules))
