"""Streaming jobs over the raw movement feed.

Lines are deduplicated by file name and line number, so duplicate files and replayed batches are
not counted twice.
"""

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import History
from loafcast.models.grid import DEFAULT_TREE_SETTINGS, TreeSettings
from loafcast.models.scoring import next_deliveries
from loafcast.models.store import ModelStore
from loafcast.models.training import fit_models
from loafcast.operators.dictionaries import build_dictionaries
from loafcast.panel import Panel
from loafcast.sales_store import SalesStore
from loafcast.session import materialize, scratch_scope, run_concurrently, work_folder
from loafcast.settings import BREAD_RULES, SERIES_KEY, SalesRules
from loafcast.sources.feed import FeedIntake
from loafcast.sources.inputs import stream_input
from loafcast.sources.tables import KeyedTable
from loafcast.streaming.batches import process_available_batches


def stream_movement_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest landing files into the typed `movements` table or `quarantine`, and return the ingestion ledger."""
    work_dir = work_folder(spark, output_dir)
    intake = FeedIntake(spark, work_dir)
    feed = stream_input(spark, data_dir, "movement_feed", work_dir, files_per_batch)
    process_available_batches(
        feed,
        f"{work_dir}/movements_checkpoint",
        lambda batch_df, _: intake.take(batch_df),
    )
    return intake.ledger()


@scratch_scope()
def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    files_per_batch: int | None = None,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Maintain `live_forecast` by merging each micro-batch and rescoring without retraining.

    If `models_dir` is not given, the first call trains and saves models on historical data only.
    A batch may advance `as_of`, so each one rescores every series from its single stored row. All
    new labels are re-encoded in each batch so that their codes are independent of arrival order.
    Only changed forecasts are written.
    """
    history = History(spark, data_dir, rules)
    work_dir = work_folder(spark, output_dir)
    sales_store = SalesStore(history, work_dir)
    model_store = ModelStore(spark, models_dir or f"{work_dir}/models")
    _, calendar = run_concurrently(
        spark, sales_store.start, lambda: materialize(history.calendar)
    )
    if models_dir is None and not model_store.exists():
        initial_sales = sales_store.starting_sales()
        with scratch_scope():
            panel = Panel(
                history.by_series(initial_sales),
                materialize(build_dictionaries(initial_sales)),
                calendar,
            )
            model_store.save(fit_models(panel, settings))
    models = model_store.load()
    forecast = KeyedTable(spark, f"{work_dir}/live_forecast", SERIES_KEY)

    def score_series() -> DataFrame:
        return next_deliveries(
            sales_store.recent_history(),
            models.knowing(sales_store.label_days()),
            calendar,
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if forecast.last_tag() != tag:
            sales_store.merge(batch_df)
            forecast.upsert(
                (
                    score_series().subtract(forecast.read())
                    if forecast.exists()
                    else score_series()
                ),
                tag,
            )

    feed = stream_input(spark, data_dir, "movement_feed", work_dir, files_per_batch)
    process_available_batches(feed, f"{forecast.path}_checkpoint", process_batch)
    return forecast.read_or_build(score_series)
