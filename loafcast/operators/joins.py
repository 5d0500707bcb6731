"""Join helpers that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loafcast.session import materialize
from loafcast.settings import SERIES_KEY

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
SALT_BUCKETS = 32


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It is based on file sizes and does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within `BROADCAST_LIMIT_BYTES`."""
    return estimated_bytes(rows) <= BROADCAST_LIMIT_BYTES


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per join key, avoiding skew from hot keys.

    A dimension within `BROADCAST_LIMIT_BYTES` is broadcast, so the facts are not shuffled. A larger
    one uses a salted join to distribute each key's facts across tasks. The salt is a hash of
    `spread_by` (all fact columns by default), so it is deterministic across task retries.
    """
    if not fits_broadcast(dimension):
        # The estimate ignores rows removed by filters and aggregations, so materialize to get the actual size.
        dimension = materialize(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*(spread_by or facts.columns)), F.lit(SALT_BUCKETS))
    )
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")


def filter_by_dates(
    days: DataFrame, dates_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose `date` is in `dates_df`, or drop them with 'left_anti', without shuffling `days`.

    The broadcast side is small because it has at most one row per calendar date.
    """
    return days.join(
        F.broadcast(dates_df.select("date").distinct()), "date", how
    ).select(*days.columns)


def join_as_of(left: DataFrame, days: DataFrame, on: str) -> DataFrame:
    """As-of join each row of `left` to the previous and following rows of `days` in the same series.

    The `previous` struct is the latest row on or before the date in column `on`, and `following` is
    the first row strictly after it; each is null if there is no match. The inputs are unioned and
    scanned with a window, which avoids the row explosion of a range join.
    """
    day_struct = F.struct(
        *[column for column in days.columns if column not in SERIES_KEY]
    )
    timeline = left.withColumn("_is_ask", F.lit(True)).unionByName(
        days.select(
            *SERIES_KEY,
            F.col("date").alias(on),
            day_struct.alias("_day"),
            F.lit(False).alias("_is_ask"),
        ),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy(on, "_is_ask")
    neighbours = {
        "previous": F.expr("lag(_day) IGNORE NULLS").over(window),
        "following": F.expr("lead(_day) IGNORE NULLS").over(window),
    }
    return timeline.withColumns(neighbours).where("_is_ask").drop("_is_ask", "_day")


def with_change_type(
    after: DataFrame,
    before: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add `change_type` to the rows of `after`: 'inserted', 'updated' or 'unchanged'."""
    values = F.struct(*compare_cols)
    old_values = F.col("_old")
    change_type = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values != values, "updated")
        .otherwise("unchanged")
    )
    joined = after.join(before.select(*keys, values.alias("_old")), list(keys), "left")
    return joined.select(*after.columns, change_type.alias("change_type"))
