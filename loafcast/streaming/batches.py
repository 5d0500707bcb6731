"""Helpers for processing all available stream data and applying each micro-batch exactly once.

On restart, Spark replays the unfinished batch with the same batch ID. Writes are tagged with that
ID, so a batch that was stored before the restart is not written twice.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from loafcast.session import materialize, scratch_scope
from loafcast.sources.tables import KeyedTable, MonthlyTable, distinct_months

# Aggregation state outgrows the executor heap, so store it in RocksDB with changelog checkpointing.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call `handler` with each new micro-batch and its tag, blocking until all available data is processed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch)
    with _temporary_conf_defaults(stream.sparkSession, STATE_SETTINGS):
        query = (
            writer.outputMode("update")
            .trigger(availableNow=True)
            .start(checkpointLocation=checkpoint)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    totals: DataFrame,
    path: str,
    keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply `finalize` to a streaming aggregation and upsert only the changed groups into a table."""
    table = KeyedTable(totals.sparkSession, path, keys, finalize(totals).schema)

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        if table.last_tag() == tag:
            # Consume the replayed batch, since Spark only commits aggregation state when its rows are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(finalize(batch_df), tag)

    process_available_batches(totals, f"{path}_checkpoint", upsert_batch)
    return table.read()


def add_to_totals(
    table: MonthlyTable,
    totals: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    tag: str,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge a batch's totals into the stored totals, for aggregations too large for the state store.

    The table serves as the state, and only the months present in the batch are read. `agg_funcs`
    maps each measure to the aggregate function that merges its values.
    """
    if table.last_tag() == tag:
        return
    if table.exists():
        totals = materialize(totals)
        existing = (
            table.read(distinct_months(totals))
            .join(totals, table.keys, "left_semi")
            .select(*totals.columns)
        )
        measures = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        totals = totals.union(existing).groupBy(*table.keys).agg(*measures)
    table.upsert(finalize(totals), tag)
