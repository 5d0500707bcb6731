"""Connected components for graphs of arbitrary size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.batches import Columns, map_batches
from loafcast.llm.corpus import store

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each `node` in a materialized edge list (`a`, `b`) to a representative node, its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node maps to the node with
    the lowest hash among itself and its neighbours, which shrinks both chains and stars by a constant
    factor per round. Once at most `task_links` edges remain, a single task solves the rest.
    """
    if edges.count() <= task_links:
        return store(
            map_batches(
                edges.coalesce(1), _local_components, "node long, component long"
            )
        )

    pairs = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("near"))
        for src in "ab"
        for dst in "ab"
    ]
    min_neighbour = F.min_by("near", F.xxhash64("near", F.lit(seed)))
    mapping = store(
        edges.select(F.inline(F.array(*pairs)))
        .groupBy("node")
        .agg(min_neighbour.alias("into"))
    )
    for side in "ab":
        edges = (
            edges.join(mapping.withColumnRenamed("node", side), side)
            .withColumn(side, F.col("into"))
            .drop("into")
        )
    remaining = edges.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    components = connected_components(store(remaining.distinct()), task_links, seed + 1)
    joined = mapping.join(components.withColumnRenamed("node", "into"), "into", "left")
    return store(
        joined.select("node", F.coalesce("component", "into").alias("component"))
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield {"node": nodes, "component": nodes[roots]}
