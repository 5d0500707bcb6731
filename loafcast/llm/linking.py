"""Exact clustering of similar items, using blocking to avoid all-pairs comparison.

Each item has blocking keys, some marked `indexed`. Two similar items must share a key that is
indexed for at least one of them. The items that share a key form a block.

1. Every item is compared with the leader (highest `typicality`) of its largest block. This connects
   a cluster of near-duplicates of any size with one comparison per member.
2. Blocks that now fall within one component are resolved. In each remaining block, the largest
   component is the `host`. Non-host items (`guests`) are compared with the host and with each other.
3. Oversized blocks, those with many non-host items, are deferred to later rounds, largest last, because
   edges from smaller blocks often resolve them. Their items may also be given more selective keys.

Comparisons run in tiles of bounded size, so a hot block is spread over many tasks, and each tile emits
only the edges that merge two components. Per-block aggregates are materialized before being joined
back, because only then can Spark split the join's skewed keys.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, groupby, islice
from operator import attrgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import to_list_array
from loafcast.llm.batches import Columns, map_batches, iter_records
from loafcast.llm.components import connected_components
from loafcast.llm.corpus import store

KEYS_FIELD = "keys array<struct<key: long, indexed: boolean>>"
# Each side of a tile holds about this many bytes or this many items, whichever is reached first.
TILE_SIDE_BYTES = 1 << 23
SIDE_ITEMS = 1 << 10
# Round 1 allows this many tile sides of non-host items per block. The limit grows by this factor each round.
CROWD_GROWTH = 8
_EDGES_PER_BATCH = 1 << 16


class SimilarityIndex(Protocol):
    """An index over a set of items that finds those similar to a probe."""

    def candidates(self, probe: tuple) -> np.ndarray:
        """Return the indices of all items that a cheap bound cannot rule out."""

    def verify(self, probe: tuple, item: tuple) -> bool:
        """Return whether `probe` and `item` pass the exact similarity check."""


IndexFactory = Callable[[Sequence[tuple]], SimilarityIndex]


def build_key_lists(
    keys: np.ndarray, indexed: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Build the `KEYS_FIELD` column from flat key arrays, split into items at `bounds`."""
    return to_list_array(
        pa.StructArray.from_arrays([keys.view(np.int64), indexed], ["key", "indexed"]),
        bounds,
    )


def cluster_similar_items(
    items: DataFrame,
    compare_cols: Sequence[str],
    index_of: IndexFactory,
    rekey: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each item's `digest` to its connected `component` in the similarity graph.

    `items` has a unique `digest`, distinct `keys`, `typicality`, the `compare_cols` that the index reads,
    and their size in `bytes`. `typicality` and `rekey` are optimizations and never change the components.
    `rekey` receives the items of oversized blocks, each with a `node`, and returns `node` and new `keys`.
    """
    items = store(items.withColumn("node", F.monotonically_increasing_id()))
    contents = items.select("node", *compare_cols)
    members = store(_block_members(items))

    edges = _links(_assign_leader_tiles(members), contents, index_of)
    components = connected_components(edges)
    for round_no in count(1):
        labelled_members = _with_component(members, components)
        hosts = _find_host_components(labelled_members)
        is_oversized = F.col("guests") > SIDE_ITEMS * CROWD_GROWTH**round_no
        assignments = store(
            _partition_into_tiles(
                _pending_comparisons(labelled_members, hosts.where(~is_oversized))
            )
        )
        if (
            not assignments.isEmpty()
            and not (new_edges := _links(assignments, contents, index_of)).isEmpty()
        ):
            edges = edges.union(new_edges)
            components = connected_components(edges)
        if hosts.where(is_oversized).isEmpty():
            break
        members = store(members.join(hosts.where(is_oversized), "key", "left_semi"))
        if rekey and round_no == 1:
            deferred_items = store(
                items.drop("keys").join(members, "node", "left_semi")
            )
            members = store(
                _block_members(
                    store(
                        deferred_items.drop(*compare_cols).join(
                            rekey(deferred_items), "node"
                        )
                    )
                )
            )
    return _with_component(items.select("node", "digest"), components).drop("node")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _num_tile_splits(load: Column) -> Column:
    """Return the number of splits needed for the total `load`, at one tile side per split."""
    return F.ceil(F.sum(load) / TILE_SIDE_BYTES)


def _node_split_id(num_splits_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_splits_col)


def _block_members(items: DataFrame) -> DataFrame:
    """Return a row per item and block. Blocks with identical members, common with near-duplicates, are deduplicated."""
    load = (
        F.greatest("bytes", F.lit(TILE_SIDE_BYTES // SIDE_ITEMS))
        .cast("long")
        .alias("load")
    )
    postings = items.select("node", "typicality", load, F.inline("keys"))
    blocks = (
        postings.groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.bool_or("indexed").alias("indexed"),
            F.bit_xor(F.xxhash64("node", "indexed")).alias("membership"),
            _num_tile_splits(F.col("load")).alias("sides"),
            F.max_by("node", "typicality").alias("leader"),
        )
        .where("size > 1 AND indexed")
        .groupBy("membership", "size", "sides")
        .agg(F.min("key").alias("key"), F.min("leader").alias("leader"))
    )
    return postings.drop("typicality").join(blocks.drop("membership"), "key")


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign each item to a tile of its largest block, with the block's leader as the probe."""
    largest_block = F.max(F.struct("size", "key", "sides", "leader")).alias("block")
    non_leaders = (
        members.groupBy("node")
        .agg(largest_block)
        .select("node", "block.*")
        .where("node != leader")
    )
    pair = [
        F.struct(F.col(name).alias("node"), F.lit(name == "leader").alias("probing"))
        for name in ("node", "leader")
    ]
    assignments = non_leaders.select(
        F.xxhash64("key", _node_split_id("sides")).alias("tile"),
        F.inline(F.array(*pair)),
    ).distinct()
    return assignments.withColumns(
        {"indexed": ~F.col("probing"), "component": F.col("node")}
    )


def _find_host_components(members: DataFrame) -> DataFrame:
    """Return each unresolved block's largest component (`host`), non-host item count and component count."""
    host = F.max(F.struct("count", "component"))["component"].alias("host")
    non_host_count = (F.sum("count") - F.max("count")).alias("guests")
    component_sizes = members.groupBy("key", "component").count()
    return store(
        component_sizes.groupBy("key")
        .agg(host, non_host_count, F.count("*").alias("parties"))
        .where("parties > 1")
    )


def _pending_comparisons(members: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build comparison groups for the blocks in `hosts`. A `group` pairs every probing item with every indexed one."""
    is_non_host = F.col("component") != F.col("host")

    def build_role(group: Column, indexed: Column, probing: Column) -> Column:
        return F.struct(
            group.alias("group"), indexed.alias("indexed"), probing.alias("probing")
        )

    # Group by host so that an item is compared with it only once, however many blocks they share.
    host_role = build_role(F.xxhash64("host"), ~is_non_host, is_non_host)
    peer_role = F.when(
        is_non_host & (F.col("parties") > 2),
        build_role(F.col("key"), F.col("indexed"), F.lit(True)),
    )
    roles = F.inline(F.array_compact(F.array(host_role, peer_role)))
    return store(
        members.join(hosts, "key").select("node", "component", "load", roles).distinct()
    )


def _partition_into_tiles(roles: DataFrame) -> DataFrame:
    """Partition each group into a tile grid, replicating indexed items across a row and probing items down a column."""
    grid_shapes = roles.groupBy("group").agg(
        _num_tile_splits(F.when(F.col("indexed"), F.col("load"))).alias("rows"),
        _num_tile_splits(F.when(F.col("probing"), F.col("load"))).alias("columns"),
    )
    row = _node_split_id("rows")
    column = _node_split_id("columns")
    width = F.col("columns")
    row_tiles = F.when(
        F.col("indexed"), F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    column_tiles = F.when(
        F.col("probing"), F.sequence(column, F.col("rows") * width - 1, width)
    ).otherwise(F.array())
    with_grid = roles.join(store(grid_shapes.where("rows > 0")), "group")
    return with_grid.withColumn(
        "place", F.explode(F.array_union(row_tiles, column_tiles))
    ).select(
        "node",
        "component",
        F.xxhash64("group", "place").alias("tile"),
        (F.col("indexed") & (F.expr("place DIV columns") == row)).alias("indexed"),
        (F.col("probing") & (F.col("place") % width == column)).alias("probing"),
    )


def _links(seats: DataFrame, contents: DataFrame, index_of: IndexFactory) -> DataFrame:
    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tiles = groupby(iter_records(batches), attrgetter("tile"))
        edges = (
            edge for _, tile in tiles for edge in _spanning_edges(list(tile), index_of)
        )
        while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
            yield dict(zip("ab", np.array(edge_batch).T))

    partitioned = (
        seats.join(contents, "node").repartition("tile").sortWithinPartitions("tile")
    )
    return store(map_batches(partitioned, find_tile_edges, "a long, b long"))


def _spanning_edges(
    seats: Sequence[tuple], index_of: IndexFactory
) -> Iterator[tuple[int, int]]:
    """Yield edges between similar items in one tile, skipping pairs that are already connected."""
    indexed_positions = np.flatnonzero([item.indexed for item in seats])
    if not len(indexed_positions):
        return
    index = index_of([seats[pos] for pos in indexed_positions])
    components = np.array([item.component for item in seats])
    for pos, probe in enumerate(seats):
        if not probe.probing:
            continue
        candidates = indexed_positions[index.candidates(probe)]
        for candidate_pos in candidates[
            components[candidates] != components[pos]
        ].tolist():
            if components[candidate_pos] != components[pos] and index.verify(
                probe, seats[candidate_pos]
            ):
                components[components == components[candidate_pos]] = components[pos]
                yield probe.node, seats[candidate_pos].node
