"""Corpus-wide counting without exploding every token into a Spark row."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Protocol, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    group_sums,
    run_start_mask,
)
from loafcast.llm.batches import (
    Columns,
    TextBatch,
    arrow_schema,
    map_batches,
    iter_text_batches,
)
from loafcast.llm.corpus import collect_as_arrow

FLUSH_VALUES = 1 << 21
BLOCK_CELLS = 1 << 14
SHARD_BYTES = 1 << 21
_SHARD_ROW_BYTES = 64
_MAX_COUNT = np.iinfo(np.int16).max
_NO_SHARD = -1
_KEY_COUNTS_SCHEMA = "bucket int, shard int, keys array<int>, counts array<short>"

ValueExtractor = Callable[[TextBatch, pa.RecordBatch], np.ndarray]
ValueCounts = tuple[np.ndarray, np.ndarray]


def count_values(docs: DataFrame, values_of: ValueExtractor) -> DataFrame:
    """Count the 64-bit values that `values_of` extracts from the texts, returning columns `value` and `n`."""

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for values, counts in _iter_partial_counts(batches, values_of):
            yield {"value": values.view(np.int64), "n": counts}

    return (
        map_batches(docs, emit_partial_counts, "value long, n long")
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
    )


def count_cells(
    docs: DataFrame, extract_cells: ValueExtractor, block_size: int
) -> DataFrame:
    """Build a distributed count vector. Each `block` row holds the `counts` starting at `block * block_size`."""
    return _sum_count_blocks(
        docs, partial(_iter_partial_counts, values_of=extract_cells), block_size
    )


def count_vector(
    docs: DataFrame, extract_cells: ValueExtractor, size: int
) -> np.ndarray:
    """Build and collect a count vector sized by the model's settings. Each task emits its counts once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ValueCounts]:
        local_counts = np.zeros(size, np.int64)
        for texts, batch in iter_text_batches(batches):
            np.add.at(local_counts, extract_cells(texts, batch), 1)
        yield np.flatnonzero(local_counts), local_counts[local_counts > 0]

    blocks = collect_as_arrow(_sum_count_blocks(docs, count_partition, BLOCK_CELLS))
    counts = np.zeros((size // BLOCK_CELLS + 1, BLOCK_CELLS), np.int64)
    counts[blocks["block"].to_numpy()] = _flatten_lists(blocks["counts"]).reshape(
        -1, BLOCK_CELLS
    )
    return counts.ravel()[:size]


def _sum_count_blocks(
    docs: DataFrame,
    count_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[ValueCounts]],
    block_size: int,
) -> DataFrame:
    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for cells, counts in count_partition(batches):
            blocks, offsets = np.divmod(cells, block_size)
            bounds = _run_bounds(blocks)
            yield {
                "block": blocks[bounds[:-1]],
                "places": to_list_array(offsets, bounds),
                "counts": to_list_array(counts, bounds),
            }

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(block_size, np.int64)
        for batch in batches:
            np.add.at(
                counts, _flatten_lists(batch["places"]), _flatten_lists(batch["counts"])
            )
        yield pa.record_batch({"block": [key[0].as_py()], "counts": [counts]})

    partial_counts = map_batches(
        docs, emit_partial_counts, "block long, places array<int>, counts array<long>"
    )
    return partial_counts.groupBy("block").applyInArrow(
        sum_block, "block long, counts array<long>"
    )


class HasKeys(Protocol):
    """Features extracted from a text batch, including uniformly distributed 64-bit `keys`."""

    keys: np.ndarray


Found = TypeVar("Found", bound=HasKeys)


def with_key_counts(
    docs: DataFrame,
    extract: Callable[[TextBatch], Found],
    finalize: Callable[[pa.Array, TextBatch, Found, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Look up the corpus-wide count of every key in each document.

    `docs` must have `doc` and `text`. `finalize` receives a batch's `doc` values, its texts, the output
    of `extract` and a count per key, and returns rows matching `schema`. A count depends only on the
    key. It is capped at 32,767, and hash collisions inflate it for about one key in 10,000. A count of
    1 therefore guarantees that a key is unique, which lets deduplication skip most text early.

    Documents are hash-partitioned into shards of about `SHARD_BYTES`, and keys into the same number of
    buckets. A shard sends each bucket four bytes per distinct key, regardless of frequency, and gets
    back only the repeated keys. Both sides thus stay close to the shard size at any corpus size.
    """
    size = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _SHARD_ROW_BYTES)
        ).first()[0]
        or 0
    )
    num_shards = size // SHARD_BYTES + 1
    counts_schema = arrow_schema(_KEY_COUNTS_SCHEMA)
    output_schema = arrow_schema(schema)

    def get_slots(features: Found) -> np.ndarray:
        return (features.keys % np.uint64(num_shards << 32)).view(np.int64)

    def count_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        slots, counts = np.unique(
            get_slots(extract(TextBatch(shard["text"].combine_chunks()))),
            return_counts=True,
        )
        bounds = _run_bounds(slots >> 32)
        buckets = slots[bounds[:-1]] >> 32
        shards = np.full(len(buckets), key[0].as_py())
        return pa.table(
            {
                "bucket": buckets,
                "shard": shards,
                **_pack_key_counts(slots, counts, bounds),
            },
            counts_schema,
        )

    def sum_bucket(
        key: tuple[pa.Scalar, ...], partial_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in _repeated_key_counts(partial_counts):
            buckets = np.full(len(columns["shard"]), key[0].as_py())
            yield pa.RecordBatch.from_pydict(
                {"bucket": buckets, **columns}, counts_schema
            )

    def finalize_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        texts = TextBatch(shard["text"].combine_chunks())
        features = extract(texts)
        buckets = np.repeat(
            totals["bucket"].to_numpy().astype(np.int64), _list_lengths(totals["keys"])
        )
        repeated_slots = pd.Index(
            buckets << 32 | _flatten_lists(totals["keys"]).view(np.uint32)
        )
        counts = np.append(_flatten_lists(totals["counts"]), 1)[
            repeated_slots.get_indexer(get_slots(features))
        ]
        return pa.table(
            dict(finalize(shard["doc"].combine_chunks(), texts, features, counts)),
            output_schema,
        )

    sharded = docs.withColumn(
        "shard", F.pmod(F.xxhash64("doc"), F.lit(num_shards)).cast("int")
    ).groupBy("shard")
    totals = (
        sharded.applyInArrow(count_shard, _KEY_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_bucket, _KEY_COUNTS_SCHEMA)
    )
    return sharded.cogroup(totals.groupBy("shard")).applyInArrow(finalize_shard, schema)


def _repeated_key_counts(partial_counts: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Aggregate one bucket's partial counts and yield each shard's repeated keys with their totals.

    A key that reaches the count cap is emitted early and then buffered as a single entry, so memory
    stays bounded even for a hot key that appears in every shard.
    """
    buffer, num_pending = [], 0
    for batch in partial_counts:
        shards = np.repeat(batch["shard"].to_numpy(), _list_lengths(batch["keys"]))
        buffer.append(
            np.stack(
                [shards, _flatten_lists(batch["keys"]), _flatten_lists(batch["counts"])]
            )
        )
        num_pending += len(shards)
        if num_pending >= FLUSH_VALUES:
            entries = np.hstack(buffer)
            columns, is_saturated = _filter_by_min_count(entries, _MAX_COUNT)
            yield columns
            keys = np.unique(entries[1, is_saturated])
            placeholders = np.stack(
                [np.full_like(keys, _NO_SHARD), keys, np.full_like(keys, _MAX_COUNT)]
            )
            buffer = [entries[:, ~is_saturated], placeholders]
            num_pending = 0
    yield _filter_by_min_count(np.hstack(buffer), 2)[0]


def _filter_by_min_count(
    entries: np.ndarray, min_count: int
) -> tuple[Columns, np.ndarray]:
    """Return, by shard, the totals of keys that occur at least `min_count` times, and a mask of their entries."""
    shards, keys, counts = entries
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, counts)[codes]
    mask = (totals >= min_count) & (shards != _NO_SHARD)
    bounds = _run_bounds(shards[mask])
    return {
        "shard": shards[mask][bounds[:-1]],
        **_pack_key_counts(keys[mask], totals[mask], bounds),
    }, totals >= min_count


def _iter_partial_counts(
    batches: Iterable[pa.RecordBatch], values_of: ValueExtractor
) -> Iterator[ValueCounts]:
    """Yield sorted distinct values and their counts for each chunk of about `FLUSH_VALUES` values."""
    buffer, size = [], 0
    for texts, batch in iter_text_batches(batches):
        buffer.append(values_of(texts, batch))
        size += len(buffer[-1])
        if size >= FLUSH_VALUES:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, size = [], 0
    if size:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def _pack_key_counts(
    keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> Columns:
    capped = np.minimum(counts, _MAX_COUNT).astype(np.int16)
    return {
        "keys": to_list_array(keys.astype(np.int32), bounds),
        "counts": to_list_array(capped, bounds),
    }


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
