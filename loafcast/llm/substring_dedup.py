"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so identical windows have the same anchor regardless of position. A *chunk* is a
run of consecutive windows with the same anchor.

1. Chunks whose anchor is unique in the corpus contain no duplicates and are filtered out. Identical
   chunks are counted and deduplicated, so even a very common passage is processed only once.
2. The remaining chunks are partitioned into shards by anchor. Each shard builds its suffix array and
   longest common prefix (LCP) array to find its repeated windows.
3. A skewed anchor with too many chunks is split across several shards. These emit their distinct
   windows as sorted runs, which are range-partitioned and merged by binary search.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loafcast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_bounds,
    uint64_windows,
    mix64,
    bounds_to_group_ids,
    positions_in_group,
    run_start_mask,
)
from loafcast.llm.batches import (
    Columns,
    TextBatch,
    map_batches,
    iter_records,
    iter_text_batches,
)
from loafcast.llm.corpus import DOC_KEY_FIELD, keyed_texts, store
from loafcast.llm.counting import with_key_counts
from loafcast.llm.suffix_array import lcp_array, suffix_array
from loafcast.session import releases_scratch

MIN_BYTES = 400
SHARD_BYTES = 1 << 17
MERGE_WINDOWS = 1 << 18
_SCAN_BYTES = 1 << 15
_CHUNK_KEY_COLUMNS = ["anchor", "digest"]
_MATCHES_SCHEMA = "anchor long, digest long, first int, last int"
_RUNS_SCHEMA = "range int, fingerprints binary, anchor array<long>, digest array<long>, offset array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Texts are processed in full as UTF-8, with null treated as empty. Occurrences may be in the same text
    and may overlap, but never cross a text boundary. All are removed, including those in duplicate rows.

    Returns one row per input row: `doc_id` (nulls are preserved), `n_bytes`, the maximal removed byte
    `spans`, and the `kept` bytes. `kept` is binary because a span boundary can split a character.
    """
    docs_with_spans = keyed_texts(docs).join(
        _find_repeated_spans(docs, min_bytes), "doc", "left"
    )
    return map_batches(
        docs_with_spans.select("doc.doc_id", "text", "spans"),
        _remove_spans_from_batches,
        _RESULT_SCHEMA,
    )


@releases_scratch
def _find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the sorted repeated `spans` of each `doc` that has any. Spans may overlap."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    schema = f"{DOC_KEY_FIELD}, start long, anchor long, bytes binary"
    candidates = with_key_counts(
        keyed_texts(docs),
        partial(_split_into_chunks, window=min_bytes),
        _candidate_chunks,
        schema,
    )
    chunks = store(candidates.withColumn("digest", F.xxhash64("bytes")))
    chunk_counts = chunks.groupBy(*_CHUNK_KEY_COLUMNS, "bytes").agg(
        F.count("*").alias("copies")
    )
    distinct_chunks = store(chunk_counts.withColumn("length", F.octet_length("bytes")))

    full_chunk_matches = distinct_chunks.where("copies > 1").select(
        *_CHUNK_KEY_COLUMNS, F.lit(0), F.col("length") - min_bytes
    )
    # A chunk has at most `min_bytes` windows, so its first and last repeated windows cover every byte in between.
    matches = _find_repeated_windows(distinct_chunks, min_bytes).union(
        full_chunk_matches
    )
    offset_ranges = matches.groupBy(*_CHUNK_KEY_COLUMNS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    span = F.struct(
        F.expr("start + first").alias("start"),
        (F.expr("start + last") + min_bytes).alias("end"),
    )
    matched_chunks = chunks.drop("bytes").join(store(offset_ranges), _CHUNK_KEY_COLUMNS)
    return matched_chunks.groupBy("doc").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )


def _find_repeated_windows(distinct_chunks: DataFrame, window: int) -> DataFrame:
    """Return the `first` and `last` offsets of repeated windows in distinct chunks. A chunk may have several rows."""
    unresolved_anchors = store(
        distinct_chunks.groupBy("anchor")
        .agg(
            F.ceil(F.sum("length") / SHARD_BYTES).alias("parts"),
            F.sum(F.col("length") - window + 1).alias("windows"),
            F.min("copies").alias("fewest_copies"),
        )
        .where("fewest_copies = 1")
    )

    def partition_chunks(anchors: DataFrame) -> DataFrame:
        salted_chunks = distinct_chunks.join(anchors, "anchor").select(
            *_CHUNK_KEY_COLUMNS, "bytes", F.pmod("digest", "parts").alias("part")
        )
        return salted_chunks.repartition("anchor", "part").sortWithinPartitions(
            "anchor", "part"
        )

    matches = partition_chunks(unresolved_anchors).mapInArrow(
        partial(_find_matches_within_shards, window=window), _MATCHES_SCHEMA
    )
    skewed_anchors = unresolved_anchors.where("parts > 1")
    if num_windows := skewed_anchors.agg(F.sum("windows")).first()[0]:
        build_runs = partial(
            _sorted_runs, window=window, ranges=num_windows // MERGE_WINDOWS + 1
        )
        runs = map_batches(partition_chunks(skewed_anchors), build_runs, _RUNS_SCHEMA)
        matches = matches.union(
            runs.groupBy("range").applyInArrow(
                _find_matches_across_shards, _MATCHES_SCHEMA
            )
        )
    return matches


class _Chunks(NamedTuple):
    """The chunks of a batch. `keys` holds their anchors, followed by the anchors that recur within a chunk."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it equals the hash of the window's last substring."""
    hashes = mix64(uint64_windows(data)[: len(data) - 7])
    length = 8
    while 6 * length <= window:
        hashes = (hashes[:-length] ^ hashes[:-length] >> 29) * GOLDEN_RATIO_64 + hashes[
            length:
        ]
        length = 2 * length
    min_hashes, covered_bytes = hashes, length
    while covered_bytes < window:
        step = min(covered_bytes - length + 1, window - covered_bytes)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_bytes = covered_bytes + step
    return min_hashes, min_hashes == hashes[window - length :]


def _split_into_chunks(texts: TextBatch, window: int) -> _Chunks:
    num_windows = max(len(texts.data) - window, 0)
    anchors = np.empty(num_windows, np.uint64)
    anchor_at_end = np.empty(num_windows, bool)
    for start in range(0, num_windows, _SCAN_BYTES):
        end = min(start + _SCAN_BYTES, num_windows)
        anchors[start:end], anchor_at_end[start:end] = _compute_anchors(
            texts.data[start : end + window - 1], window
        )

    is_run_start = run_start_mask(anchors)
    is_run_start[texts.bounds[texts.bounds < num_windows]] = True
    run_starts = np.flatnonzero(is_run_start)
    text_ends = texts.bounds[np.searchsorted(texts.bounds, run_starts, "right")] - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], num_windows), text_ends - window + 1
    )
    # Only periodic text has runs of more than `window` windows. Split those runs into several chunks.
    chunk_bounds = sizes_to_bounds(
        (np.maximum(run_ends - run_starts, 0) + window - 1) // window
    )
    starts = (
        run_starts[bounds_to_group_ids(chunk_bounds)]
        + positions_in_group(chunk_bounds) * window
    )
    ends = (
        np.minimum(starts + window, run_ends[bounds_to_group_ids(chunk_bounds)])
        + window
        - 1
    )
    return _Chunks(
        starts,
        ends,
        mix64(
            np.concatenate(
                [anchors[starts], np.unique(anchors[anchor_at_end & ~is_run_start])]
            )
        ),
    )


def _candidate_chunks(
    doc: pa.Array, texts: TextBatch, pieces: _Chunks, counts: np.ndarray
) -> Columns:
    candidate_indices = np.flatnonzero(counts[: len(pieces.starts)] > 1)
    starts = pieces.starts[candidate_indices]
    raw = texts.data.tobytes()
    text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    return {
        "doc": doc.take(text_indices),
        "start": starts - texts.bounds[text_indices],
        "anchor": pieces.keys[candidate_indices].view(np.int64),
        "bytes": [
            raw[start:end]
            for start, end in zip(
                starts.tolist(), pieces.ends[candidate_indices].tolist()
            )
        ],
    }


class _Shard:
    """A shard's sorted windows, each with a chunk index (`piece`), `offset` in the chunk and first-occurrence flag (`new`)."""

    def __init__(self, pieces: Sequence[tuple], window: int) -> None:
        self.anchors, self.digests = np.array(
            [(chunk.anchor, chunk.digest) for chunk in pieces]
        ).T
        self.raw = b"".join(chunk.bytes for chunk in pieces)
        data = np.frombuffer(self.raw, np.uint8)
        bounds = sizes_to_bounds([len(chunk.bytes) for chunk in pieces])
        sorted_suffixes = suffix_array(data)
        chunk_indices = bounds_to_group_ids(bounds)
        window_ids = np.cumsum(lcp_array(data, sorted_suffixes) < window)
        full_window_indices = np.flatnonzero(
            (np.arange(len(data)) + window <= bounds[chunk_indices + 1])[
                sorted_suffixes
            ]
        )
        self.position = sorted_suffixes[full_window_indices]
        self.new = run_start_mask(window_ids[full_window_indices])
        self.piece = chunk_indices[self.position]
        self.offset = self.position - bounds[self.piece]


def _iter_shards(
    batches: Iterator[pa.RecordBatch], window: int, least_bytes: int
) -> Iterator[_Shard]:
    """Combine whole (anchor, part) groups into shards of at least `least_bytes`. The last shard may be smaller."""
    buffer, buffered_bytes = [], 0
    for _, group in groupby(iter_records(batches), attrgetter("anchor", "part")):
        for chunk in group:
            buffer.append(chunk)
            buffered_bytes += len(chunk.bytes)
        if buffered_bytes >= least_bytes:
            yield _Shard(buffer, window)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _Shard(buffer, window)


def _aggregate_offset_ranges(
    anchors: np.ndarray, digests: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    windows = pa.table(
        {"anchor": anchors, "digest": digests, "offset": offsets.astype(np.int32)}
    )
    offset_ranges = windows.group_by(_CHUNK_KEY_COLUMNS, use_threads=False).aggregate(
        [("offset", "min"), ("offset", "max")]
    )
    return offset_ranges.rename_columns({"offset_min": "first", "offset_max": "last"})


def _find_matches_within_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, window, SHARD_BYTES):
        is_repeated = ~(shard.new & np.append(shard.new[1:], True))
        chunk_indices = shard.piece[is_repeated]
        yield from _aggregate_offset_ranges(
            shard.anchors[chunk_indices],
            shard.digests[chunk_indices],
            shard.offset[is_repeated],
        ).to_batches()


def _sorted_runs(
    batches: Iterator[pa.RecordBatch], window: int, ranges: int
) -> Iterator[Columns]:
    """Yield each (anchor, part) group's distinct windows as sorted 128-bit fingerprints in equal-width ranges.

    Each group gets its own shard; otherwise a window shared by two groups would reach the merge only once.
    """
    split_points = (
        (np.arange(1, ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges))
        .astype(">u8")
        .view("S8")
    )
    for shard in _iter_shards(batches, window, least_bytes=0):
        distinct_indices = np.flatnonzero(shard.new)
        digests = (
            xxh3_128_digest(shard.raw[start : start + window])
            for start in shard.position[distinct_indices].tolist()
        )
        fingerprints = np.frombuffer(b"".join(digests), "S16")
        sort_order = np.argsort(fingerprints)
        distinct_indices, fingerprints = (
            distinct_indices[sort_order],
            fingerprints[sort_order],
        )
        sizes = np.diff(
            np.searchsorted(fingerprints, split_points),
            prepend=0,
            append=len(distinct_indices),
        )
        bounds = sizes_to_bounds(sizes[sizes > 0])
        yield {
            "range": np.flatnonzero(sizes),
            "fingerprints": [
                run.tobytes() for run in np.split(fingerprints, bounds[1:-1])
            ],
            "anchor": to_list_array(
                shard.anchors[shard.piece[distinct_indices]], bounds
            ),
            "digest": to_list_array(
                shard.digests[shard.piece[distinct_indices]], bounds
            ),
            "offset": to_list_array(shard.offset[distinct_indices], bounds),
        }


def _find_matches_across_shards(runs: pa.Table) -> pa.Table:
    """Find the repeated windows in one range by merging its sorted runs pairwise with binary search."""
    queue = [np.frombuffer(run, "S16") for run in runs["fingerprints"].to_pylist()]
    fingerprints = np.concatenate(queue)
    while len(queue) > 1:
        merged = [
            np.insert(left, left.searchsorted(right), right)
            for left, right in zip(queue[::2], queue[1::2])
        ]
        queue = merged + queue[2 * len(merged) :]
    is_repeated = (
        queue[0].searchsorted(fingerprints, "right")
        - queue[0].searchsorted(fingerprints)
        > 1
    )
    return _aggregate_offset_ranges(
        *(
            runs[name].combine_chunks().flatten().to_numpy()[is_repeated]
            for name in (*_CHUNK_KEY_COLUMNS, "offset")
        )
    )


def _remove_spans_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts, batch in iter_text_batches(batches):
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in batch["spans"].to_pylist()
        ]
        deduplicated_texts = [
            _remove_spans(text, doc_spans)
            for text, doc_spans in zip(
                texts.strings.cast(pa.binary()).to_pylist(), spans
            )
        ]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(texts.bounds) - 1,
            "spans": spans,
            "kept": deduplicated_texts,
        }


def _merge_spans(spans: Sequence[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: bytes, spans: Sequence[dict]) -> bytes:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
