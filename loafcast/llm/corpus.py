"""Shared conventions and helpers for document tables, which have at least `doc_id` and `text`.

A document is identified by its id and its text. Ids are normally unique. If they are duplicated or
null, rows with different texts are still distinct documents, and rows that match on both get the same
result. Operators select only the columns they need, so extra columns cannot cause name collisions.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loafcast.session import materialize, setting

DOC_KEY_FIELD = "doc struct<doc_id: long, text_hash: long>"
MAX_STRATA = 1000

# A step's shuffle files can be as large as the corpus, so delete them as soon as it ends. Keep Arrow
# batches small, because each one is held both in JVM off-heap memory and in the Python worker.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def doc_key() -> Column:
    """Return the document key column `doc`, which is never null and sorts by id."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and `text`."""
    return docs.select(doc_key(), F.col("text").cast("string"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `doc` key and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def store(df: DataFrame) -> DataFrame:
    """Materialize an operator step to a scratch table."""
    with step_settings(df.sparkSession):
        return materialize(df)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect an operator step to the driver. The result size must be bounded by the model's settings."""
    with step_settings(df.sparkSession):
        return df.toArrow()


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark settings that limit the operators' disk and memory usage."""
    with ExitStack() as stack:
        for key, value in _STEP_SPARK_CONF.items():
            stack.enter_context(setting(spark, key, value))
        yield


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `size` rows."""
    candidates = df.where(_hash_fraction(df) * df.count() <= _oversampled_size(size))
    return candidates.orderBy(_hash_fraction(df)).limit(size)


def stratified_sample(df: DataFrame, by: str, size: int) -> DataFrame:
    """Sample at most `size` rows, with an equal quota per value of `by`. Rows where `by` is null are excluded."""
    counts = df.where(F.col(by).isNotNull()).groupBy(by).count().take(MAX_STRATA + 1)
    if len(counts) > min(MAX_STRATA, size):
        raise ValueError(f"Column {by} has more than {min(MAX_STRATA, size)} values.")
    if not counts:
        return df.limit(0)
    quota = size // len(counts)
    count_map = F.create_map(*(F.lit(value) for row in counts for value in row))
    candidates = df.where(
        _hash_fraction(df) * F.try_element_at(count_map, F.col(by))
        <= _oversampled_size(quota)
    )
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(_hash_fraction(df)))
    return (
        candidates.withColumn("_place", row_number)
        .where(F.col("_place") <= quota)
        .drop("_place")
    )


def _hash_fraction(df: DataFrame) -> Column:
    """Hash each row's values to a number between 0 and 1."""
    return F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53


def _oversampled_size(size: int) -> float:
    """Return the expected sample size needed to get at least `size` rows with high probability."""
    return size + 6 * size**0.5 + 20
