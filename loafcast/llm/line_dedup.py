"""Corpus-wide exact and fuzzy line deduplication.

Similar lines are found by a segment-partition join (Li, Deng, Wang and Feng, "Pass-Join", 2011).
Given `max_edits + 1` disjoint segments of a line, at least one is unaffected by the edits and appears
at nearly the same offset in a similar line. Each line is therefore indexed by its segments and length,
and probes the index with the few substrings that could be a segment of an equally long or shorter line.

Templated lines share a segment without being similar, which creates oversized blocks. Any disjoint
segments work, so these lines are split into finer segments and indexed by their `max_edits + 1` rarest.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import (
    sizes_to_bounds,
    hash_spans,
    bounds_to_group_ids,
    positions_in_group,
    run_start_mask,
    salt_hashes,
)
from loafcast.llm.batches import NEWLINE, Columns, Spans, TextBatch
from loafcast.llm.corpus import DOC_KEY_FIELD, keyed_rows, keyed_texts, store
from loafcast.llm.counting import with_key_counts
from loafcast.llm.edit_distance import is_within_edit_distance
from loafcast.llm.linking import KEYS_FIELD, build_key_lists, cluster_similar_items
from loafcast.session import releases_scratch

MAX_EDITS = 3
MIN_FUZZY_LENGTH = 30
# Line lengths that match in this many leading bits share a segment layout, and therefore an index.
_LAYOUT_BITS = 4
# In oversized blocks, segments shrink by this factor, down to a minimum width in code points.
_FINE_SEGMENT_FACTOR = 4
_MIN_SEGMENT_WIDTH = 4
_CANDIDATE_LINES_SCHEMA = (
    f"{DOC_KEY_FIELD}, line_no int, line string, sketch long, {KEYS_FIELD}"
)


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
) -> DataFrame:
    """Keep only the first line of each cluster of similar lines, ordered by id and then line number.

    Texts are split on line feeds. Two lines are similar if they are equal, or if both have at least
    `min_fuzzy_length` code points and their edit distance is at most `max_edits`. Clusters are the
    connected components of this relation. Blank lines are always kept, and lines are never truncated.

    Returns `doc_id`, `n_lines`, `n_removed` and the remaining `text` for every row. A null text stays
    null and has no lines. Null ids sort first. Duplicate rows are not deduplicated against each other.
    """
    deduplicated = _remove_duplicate_lines(
        docs.select("doc_id", "text"), max_edits, min_fuzzy_length
    )
    return deduplicated.select("row.doc_id", "n_lines", "n_removed", "text")


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_lines`, and drop rows that become blank as a result.

    All columns are preserved. An integer `n_chars` column is recomputed where the text changed.
    """
    is_changed = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if (dtype := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text").cast(dtype)).otherwise(
                F.col("row.n_chars")
            ),
        )
    deduplicated = _remove_duplicate_lines(docs, max_edits, min_fuzzy_length).where(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    original_text = F.col("row.text").cast("string")
    joined = keyed_rows(docs).join(
        _find_duplicate_lines(docs, max_edits, min_fuzzy_length), "doc", "left"
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined.withColumn("lines", F.split(original_text, "\n")).select(
        "row",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), original_text)
        .otherwise(deduplicated_text)
        .alias("text"),
    )


@releases_scratch
def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Return each `doc` that has duplicate lines, with the line numbers to drop in `removed`."""
    if not 0 <= 2 * max_edits < min_fuzzy_length:
        raise ValueError(
            "max_edits must be 0 or more, and under half of min_fuzzy_length."
        )
    segment_fn = partial(
        _build_segments, max_edits=max_edits, min_fuzzy_length=min_fuzzy_length
    )
    candidates = with_key_counts(
        keyed_texts(docs), segment_fn, _candidate_lines, _CANDIDATE_LINES_SCHEMA
    )
    hashed_candidates = store(candidates.withColumn("digest", F.unhex(F.md5("line"))))

    distinct_lines = hashed_candidates.groupBy("digest", "line", "sketch", "keys").agg(
        F.count("*").alias("typicality")
    )
    distinct_lines = distinct_lines.withColumn("bytes", F.octet_length("line"))
    rekey = partial(
        _rekey_by_rarest_segments,
        max_edits=max_edits,
        min_fuzzy_length=min_fuzzy_length,
    )
    clusters = cluster_similar_items(
        distinct_lines,
        ["line", "sketch"],
        partial(_SimilarLineIndex, max_edits=max_edits),
        rekey,
    )
    occurrences = hashed_candidates.select(
        "digest", F.struct("doc", "line_no").alias("place")
    )
    clustered = store(occurrences.join(clusters, "digest").drop("digest"))
    first_occurrences = store(
        clustered.groupBy("component").agg(F.min("place").alias("first"))
    )
    duplicates = (
        clustered.join(first_occurrences, "component")
        .where("place != first")
        .select("place.*")
    )
    return duplicates.groupBy("doc").agg(F.collect_set("line_no").alias("removed"))


def _rekey_by_rarest_segments(
    crowd: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Return new `keys` for each `node` of the oversized blocks, indexing its `line` by its rarest segments."""
    segment_fn = partial(
        _build_fine_segments, max_edits=max_edits, min_fuzzy_length=min_fuzzy_length
    )
    lines = crowd.select(F.col("node").alias("doc"), F.col("line").alias("text"))
    return with_key_counts(
        lines,
        segment_fn,
        partial(_index_rarest_segments, max_edits=max_edits),
        f"node long, {KEYS_FIELD}",
    )


class _Segments(NamedTuple):
    """Blocking keys for a batch's lines. A line too short for fuzzy matching has one key, its full-text hash."""

    lines: Spans
    fuzzy: np.ndarray
    keys: np.ndarray
    line_of_key: np.ndarray
    indexed: np.ndarray


def _layouts(lengths: np.ndarray) -> np.ndarray:
    dropped_bits = np.maximum(np.frexp(lengths)[1] - _LAYOUT_BITS, 0)
    return lengths >> dropped_bits << dropped_bits


def _probed_layouts(
    lengths: np.ndarray, max_edits: int, min_fuzzy_length: int
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield (is own layout, line indices, layouts) for each layout an equally long or shorter match can have."""
    for length_diff in range(max_edits + 1):
        layouts = _layouts(lengths - length_diff)
        is_new_layout = (length_diff == 0) | (
            layouts != _layouts(lengths - length_diff + 1)
        )
        line_ids = np.flatnonzero(
            is_new_layout & (lengths - length_diff >= min_fuzzy_length)
        )
        yield length_diff == 0, line_ids, layouts[line_ids]


def _build_segments(
    texts: TextBatch, max_edits: int, min_fuzzy_length: int
) -> _Segments:
    lines = texts.lines()
    byte_offsets = np.flatnonzero(texts.character_heads())
    line_starts = np.searchsorted(byte_offsets, lines.starts)
    lengths = np.searchsorted(byte_offsets, lines.ends) - line_starts
    is_nonblank = texts.has_word(lines)
    is_fuzzy = is_nonblank & (lengths >= min_fuzzy_length)

    short_ids = np.flatnonzero(is_nonblank & ~is_fuzzy)
    key_chunks = [
        (
            hash_spans(texts.data, lines.starts[short_ids], lines.ends[short_ids]),
            short_ids,
            np.zeros(len(short_ids), bool),
        )
    ]
    # If segment i is the first unedited one, it has shifted by at most i. The last is anchored to the line end.
    segment_shifts = [
        (segment_no, shift)
        for segment_no in range(max_edits)
        for shift in range(-segment_no, segment_no + 1)
    ]
    segment_nos, shifts = np.array([*segment_shifts, (max_edits, 0)]).T
    for is_own_layout, line_ids, layouts in _probed_layouts(
        lengths * is_fuzzy, max_edits, min_fuzzy_length
    ):
        line_ids = line_ids[:, None]
        layouts = layouts[:, None]
        width = layouts // (max_edits + 1)
        last_start = lengths[line_ids] - width
        starts = line_starts[line_ids] + np.where(
            segment_nos == max_edits,
            last_start,
            np.clip(segment_nos * width + shifts, 0, last_start),
        )
        hashes = hash_spans(
            texts.data,
            byte_offsets[starts.ravel()],
            byte_offsets[(starts + width).ravel()],
        )
        keys = salt_hashes(hashes, (layouts * (max_edits + 1) + segment_nos).ravel())
        key_chunks.append(
            (
                keys,
                np.repeat(line_ids, len(segment_nos)),
                np.tile((shifts == 0) & is_own_layout, len(line_ids)),
            )
        )
    return _Segments(lines, is_fuzzy, *map(np.concatenate, zip(*key_chunks)))


def _build_fine_segments(
    texts: TextBatch, max_edits: int, min_fuzzy_length: int
) -> _Segments:
    """Split each single-line text into narrow segments. Every segment eligible for indexing is marked `indexed`."""
    byte_offsets = np.flatnonzero(texts.character_heads())
    lengths = pc.utf8_length(texts.strings).to_numpy().astype(int)
    line_starts = sizes_to_bounds(lengths + 1)
    key_chunks = []
    # The probing line is at least as long, so each left shift costs two edits: a deletion and an insertion.
    shifts = np.arange(-(max_edits // 2), max_edits + 1)
    for is_own_layout, line_ids, layouts in _probed_layouts(
        lengths, max_edits, min_fuzzy_length
    ):
        coarse_widths = layouts // (max_edits + 1)
        widths = np.maximum(
            coarse_widths // _FINE_SEGMENT_FACTOR,
            np.minimum(coarse_widths, _MIN_SEGMENT_WIDTH),
        )
        bounds = sizes_to_bounds(lengths[line_ids] // widths * len(shifts))
        line_id, layout, width = (
            values[bounds_to_group_ids(bounds)]
            for values in (line_ids, layouts, widths)
        )
        segment_no, shift_idx = np.divmod(positions_in_group(bounds), len(shifts))
        starts = line_starts[line_id] + np.clip(
            segment_no * width + shifts[shift_idx], 0, lengths[line_id] - width
        )
        hashes = hash_spans(
            texts.data, byte_offsets[starts], byte_offsets[starts + width]
        )
        key_chunks.append(
            (
                salt_hashes(hashes, layout << 32 | segment_no),
                line_id,
                (shifts[shift_idx] == 0) & is_own_layout,
            )
        )
    return _Segments(
        texts.lines(), np.ones(len(texts), bool), *map(np.concatenate, zip(*key_chunks))
    )


def _index_rarest_segments(
    node: pa.Array,
    _: TextBatch,
    segments: _Segments,
    counts: np.ndarray,
    max_edits: int,
) -> Columns:
    eligible_idx = np.flatnonzero(segments.indexed)
    eligible_idx = eligible_idx[
        np.lexsort((counts[eligible_idx], segments.line_of_key[eligible_idx]))
    ]
    indexed = np.zeros(len(counts), bool)
    indexed[eligible_idx] = (
        positions_in_group(
            sizes_to_bounds(np.bincount(segments.line_of_key[eligible_idx]))
        )
        <= max_edits
    )
    return {
        "node": node,
        "keys": _shared_keys(segments._replace(indexed=indexed), counts),
    }


def _shared_keys(segments: _Segments, counts: np.ndarray) -> pa.ListArray:
    """Return each line's distinct keys that occur more than once. Lines too short for fuzzy matching get none."""
    shared_idx = np.flatnonzero((counts > 1) & segments.fuzzy[segments.line_of_key])
    shared_idx = shared_idx[
        np.lexsort(
            (
                ~segments.indexed[shared_idx],
                segments.keys[shared_idx],
                segments.line_of_key[shared_idx],
            )
        )
    ]
    shared_idx = shared_idx[
        run_start_mask(segments.keys[shared_idx])
        | run_start_mask(segments.line_of_key[shared_idx])
    ]
    keys_per_line = np.bincount(
        segments.line_of_key[shared_idx], minlength=len(segments.fuzzy)
    )
    return build_key_lists(
        segments.keys[shared_idx],
        segments.indexed[shared_idx],
        sizes_to_bounds(keys_per_line),
    )


def _candidate_lines(
    doc: pa.Array, texts: TextBatch, segments: _Segments, counts: np.ndarray
) -> Columns:
    """Return the lines that share a blocking key with another line, along with the shared keys."""
    candidate_ids = np.unique(segments.line_of_key[counts > 1])
    lines = pc.split_pattern(texts.strings, "\n").flatten().take(candidate_ids)
    return {
        "doc": doc.take(bounds_to_group_ids(segments.lines.bounds)[candidate_ids]),
        "line_no": positions_in_group(segments.lines.bounds)[candidate_ids],
        "line": lines,
        "sketch": _parity_sketches(TextBatch(lines)),
        "keys": _shared_keys(segments, counts).take(candidate_ids),
    }


def _parity_sketches(lines: TextBatch) -> np.ndarray:
    """Compute a 63-bit sketch per line, one parity bit per bigram hash bucket. An edit flips at most four bits."""
    last_bytes = lines.data[np.roll(lines.character_heads(), -1)]
    buckets = (last_bytes * np.uint16(83) + np.roll(last_bytes, -1)) % 63
    bits = (last_bytes != NEWLINE).astype(np.int64) << buckets
    return np.bitwise_xor.reduceat(
        bits, np.flatnonzero(np.roll(last_bytes, 1) == NEWLINE)
    )


class _SimilarLineIndex:
    """Filters lines that share a segment by length and sketch, then verifies matches by edit distance."""

    def __init__(self, items: Sequence[tuple], max_edits: int) -> None:
        self.max_edits = max_edits
        self.lengths = np.array([len(item.line) for item in items])
        self.sketches = np.array([item.sketch for item in items])

    def candidates(self, probe: tuple) -> np.ndarray:
        within_hamming_bound = (
            np.bitwise_count(self.sketches ^ probe.sketch) <= 4 * self.max_edits
        )
        return np.flatnonzero(
            within_hamming_bound
            & (np.abs(self.lengths - len(probe.line)) <= self.max_edits)
        )

    def verify(self, probe: tuple, item: tuple) -> bool:
        return is_within_edit_distance(probe.line, item.line, self.max_edits)
