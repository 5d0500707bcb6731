"""Helpers for Spark sessions, shared scratch storage and concurrent Spark jobs."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loafcast.sources import filesystem

MAX_CONCURRENT_ACTIONS = 16
ROWS_PER_TASK = 1_000_000

_SESSION_SETUP_LOCK = threading.Lock()
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Start a local session for experiments and tests. On a cluster, supply your own session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("loafcast")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, which `spark.checkpoint.dir` names.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SESSION_SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="loafcast-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return `path` if given, otherwise a unique path under the shared directory."""
    return (
        str(path)
        if path
        else f"{shared_folder(spark).rstrip('/')}/loafcast/{uuid.uuid4().hex}"
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table in the shared directory.

    Unlike a checkpoint, the result supports column pruning and has size statistics, which Spark
    uses to plan broadcast joins. The table is deleted when the enclosing `scratch_scope` exits.
    """
    return _write_and_read_back(rows, _new_scratch_folder(rows.sparkSession))


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Cache a DataFrame until the enclosing `scratch_scope` exits, so later steps reuse its partitioning.

    Falls back to `materialize` outside a scope, where the cache would never be unpersisted.
    """
    if (scope := _SCOPE.get()) is None:
        return materialize(rows)
    # Identical plans share a cache entry. A unique literal stops other jobs from reusing or unpersisting this one.
    tagged_df = rows.withColumn("_kept_by", F.lit(uuid.uuid4().hex))
    with _SESSION_SETUP_LOCK, setting(rows.sparkSession, _ADAPT_CACHED_PLANS, "true"):
        return scope.enter_context(cached(tagged_df)).drop("_kept_by")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up only the scratch tables and caches created inside the block.

    Can also decorate a job whose result does not depend on scratch data, such as its own output table.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def releases_scratch(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables.

    The function's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(build)
    def wrapper(
        spark_or_df: SparkSession | DataFrame, *args: Any, **kwargs: Any
    ) -> DataFrame:
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        result_dir = _new_scratch_folder(spark)
        with scratch_scope():
            return _write_and_read_back(build(spark_or_df, *args, **kwargs), result_dir)

    return wrapper


def _new_scratch_folder(spark: SparkSession) -> str:
    scratch_dir = work_folder(spark)
    if (scope := _SCOPE.get()) is not None:
        scope.callback(filesystem.delete, spark, scratch_dir)
    return scratch_dir


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is kept, so partitions can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def balanced_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the smallest multiple of the core count that gives each task at most `rows_per_task` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(rows / (cores * rows_per_task))


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition an estimated `row_count` rows by `keys`, targeting at most `ROWS_PER_TASK` per partition.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort and aggregate them.
    """
    if row_count <= ROWS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(
        balanced_task_count(rows.sparkSession, row_count, ROWS_PER_TASK), *keys
    )


def repartition_if_balanced(
    rows: DataFrame, keys: Sequence[str], superset: DataFrame, count: int
) -> DataFrame | None:
    """Repartition with `spread`, or return None if the data is small or skewed.

    The data is skewed if any partition would exceed twice `ROWS_PER_TASK`. Partition sizes are
    measured on a `superset` of the data, which has `count` rows and is cheaper to read.
    """
    if count <= ROWS_PER_TASK * rows.sparkSession.sparkContext.defaultParallelism:
        return None
    partition_id = F.pmod(
        F.hash(*keys),
        F.lit(balanced_task_count(rows.sparkSession, count, ROWS_PER_TASK)),
    )
    max_partition_rows = (
        superset.groupBy(partition_id).count().agg(F.max("count")).first()[0]
    )
    return (
        spread(rows, keys, count) if max_partition_rows <= 2 * ROWS_PER_TASK else None
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply `func` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *[partial(func, item) for item in items])
