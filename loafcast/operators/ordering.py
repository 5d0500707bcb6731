"""Per-series window specs and skew-safe running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loafcast.session import materialize
from loafcast.settings import SERIES_KEY


def date_asc_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date ascending."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def date_desc_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date descending."""
    return Window.partitionBy(*SERIES_KEY).orderBy(F.desc("date"))


def full_series_window() -> WindowSpec:
    """Return an unbounded window over a series, ordered only to share a sort with `date_asc_window`."""
    return date_asc_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running total (`weight_before`) and overall total (`weight_in_all`).

    A weight of 1 gives a zero-based row number per group. A plain window would sort a whole group
    in one task, so rows are range-partitioned and summed per partition, and only the partition
    totals are combined. The partitions are materialized because their boundaries come from
    sampling and must be identical in both passes.
    """
    ranged_df = df.withColumn("_weight", weight).repartitionByRange(
        *group_cols, *order_cols
    )
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *partition_keys,
            (
                F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
            ).alias("_start"),
            F.sum("_size").over(group_window).alias("weight_in_all"),
        )
    )
    prior_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.withColumn(
            "weight_before", F.coalesce(F.sum("_weight").over(prior_window), F.lit(0))
        )
        .join(offsets_df, partition_keys)
        .select(
            *df.columns,
            (F.col("_start") + F.col("weight_before")).alias("weight_before"),
            "weight_in_all",
        )
    )
