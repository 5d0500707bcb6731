"""Detect benchmark passages in training documents, allowing for some word substitutions.

A spaced seed hashes only the words at a mask's 1 positions, so a substitution at a 0 position does not
change it (Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their
seeds, and each hit's context is then compared word by word. Texts are never shuffled: a bounded-size
Bloom filter built from the benchmark's seeds keeps only candidate hits during the scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import to_list_array, hash_windows
from loafcast.llm.batches import Columns, TextBatch, map_batches, iter_text_batches
from loafcast.llm.corpus import DOC_KEY_FIELD, keyed_rows, keyed_texts, store
from loafcast.session import releases_scratch

# Maximum Bloom filter size in 64-bit cells. An overfull filter only sends more false positives to the join.
MAX_FILTER_CELLS = 1 << 22
_FILTER_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SEEDS_SCHEMA = "position long, seed long, context array<int>"
_EXTENTS_SCHEMA = f"{DOC_KEY_FIELD}, item_id long, first_word long, end_word long"


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed settings. An overlap is `window` aligned words with at most `swaps` mismatches.

    Positions beyond either end of a text count as mismatches. The masks must detect every overlap,
    wherever its mismatches occur; this is validated on construction.
    """

    window: int = 13
    swaps: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if not 0 <= self.swaps < self.window <= 31 or not all(
            mask[:1] == mask[-1:] == "1" for mask in self.masks
        ):
            raise ValueError(
                "A window has up to 31 words and fewer swaps, and a mask begins and ends with 1."
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets()
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.swaps):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with swaps at {mismatches}."
                )

    def offsets(self) -> list[list[int]]:
        """Return the word offsets that each mask selects."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def reach(self) -> int:
        """Return the maximum number of words by which a window containing a hit can start before it."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Flag the documents that overlap the `text` of a benchmark item.

    Matching is case-insensitive, and non-alphanumeric ASCII characters are word delimiters. An item
    too short for an overlap matches if it appears in full, unless it is shorter than every mask. Null
    and empty texts never match, and long texts are not truncated.

    Returns one row per input row, including duplicates and null ids: `doc_id`, `contaminated` and
    `overlaps`, which lists the `item_id`, `first_word` and `end_word` of each matched item. A passage
    shared by several items is attributed to the smallest id. Other columns are ignored.
    """
    joined = (
        keyed_texts(docs)
        .select("doc")
        .join(_find_overlaps(docs, benchmark, scheme), "doc", "left")
    )
    overlaps = F.col("overlaps")
    return joined.select(
        "doc.doc_id",
        overlaps.isNotNull().alias("contaminated"),
        F.coalesce(overlaps, F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    return (
        keyed_rows(docs)
        .join(_find_overlaps(docs, benchmark, scheme), "doc", "left_anti")
        .select("row.*")
    )


@releases_scratch
def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    item_seeds = map_batches(
        items,
        partial(_extract_seeds, scheme=scheme),
        f"item_id long, words long, {_SEEDS_SCHEMA}",
    )
    min_matches = F.least("words", F.lit(scheme.window - scheme.swaps)).alias("needed")
    passages = item_seeds.groupBy(
        "seed", F.col("context").alias("item_context"), min_matches
    )
    seed_index = store(passages.agg(F.min("item_id").alias("item_id")))

    scan = partial(_extract_seeds, scheme=scheme, cells=_build_bloom_filter(seed_index))
    hits = map_batches(
        keyed_texts(docs), scan, f"{DOC_KEY_FIELD}, {_SEEDS_SCHEMA}"
    ).join(seed_index, "seed")
    verified = map_batches(
        hits.drop("seed"), partial(_verify_seed_hits, scheme=scheme), _EXTENTS_SCHEMA
    )
    extents = verified.groupBy("doc", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )
    overlap = F.struct("item_id", "first_word", "end_word")
    return extents.groupBy("doc").agg(
        F.sort_array(F.collect_list(overlap)).alias("overlaps")
    )


def _verify_seed_hits(
    batches: Iterator[pa.RecordBatch], scheme: SeedScheme
) -> Iterator[Columns]:
    """Yield the matched word span for each hit that lies in a window with enough matching words."""
    width = scheme.reach() + scheme.window
    window_offsets = np.arange(width) - np.arange(scheme.reach() + 1)[:, None]
    windows = (window_offsets >= 0) & (window_offsets < scheme.window)
    for hits in batches:
        doc_ctx, item_ctx = (
            hits[name].flatten().to_numpy().reshape(-1, width)
            for name in ("context", "item_context")
        )
        is_match = (doc_ctx == item_ctx) & (doc_ctx != 0)
        is_valid = (
            is_match.astype(np.int8) @ windows.T >= hits["needed"].to_numpy()[:, None]
        )
        indices = np.flatnonzero(is_valid.any(axis=1))
        matched = is_match[indices] & (is_valid[indices] @ windows)
        start = hits["position"].to_numpy()[indices] - scheme.reach()
        yield {
            "doc": hits["doc"].take(indices),
            "item_id": hits["item_id"].take(indices),
            "first_word": start + matched.argmax(axis=1),
            "end_word": start + width - matched[:, ::-1].argmax(axis=1),
        }


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets four bits of one cell."""
    cells = np.zeros(
        min(1 << (4 * seed_index.count()).bit_length(), MAX_FILTER_CELLS), np.int64
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_SHIFTS
        )
    )
    cell = F.shiftright("seed", _CELL_SHIFT).bitwiseAND(len(cells) - 1)
    cell_bits = (
        seed_index.groupBy(cell.alias("cell"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return cells


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    bits = cells[seeds >> _CELL_SHIFT & len(cells) - 1]
    indices = np.flatnonzero(bits)
    for shift in _FILTER_SHIFTS:
        indices = indices[bits[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    scheme: SeedScheme,
    cells: np.ndarray | None = None,
) -> Iterator[Columns]:
    """Yield each text's seeds, optionally Bloom-filtered, with their context words and the first input column."""
    context_offsets = np.arange(-scheme.reach(), scheme.window)
    for texts, batch in iter_text_batches(batches):
        lowercased = TextBatch(pc.utf8_lower(texts.strings))
        # Zero padding separates the texts. Negative indices wrap, so the last text's padding also precedes the first.
        hashes, bounds = lowercased.words(_IS_WORD_BYTE[lowercased.data]).padded(
            scheme.window
        )
        for offsets in scheme.offsets():
            seeds = hash_windows(hashes, offsets).view(np.int64)
            indices = (
                np.arange(len(seeds))
                if cells is None
                else _probe_bloom_filter(seeds, cells)
            )
            indices = indices[
                (hashes[indices] != 0) & (hashes[indices + offsets[-1]] != 0)
            ]
            row_ids = np.searchsorted(bounds, indices, "right") - 1
            context = (
                hashes[indices[:, None] + context_offsets].ravel().astype(np.int32)
            )
            yield {
                batch.schema.names[0]: batch.column(0).take(row_ids),
                "words": np.diff(bounds)[row_ids] - scheme.window,
                "position": indices - bounds[row_ids],
                "seed": seeds[indices],
                "context": to_list_array(
                    context, np.arange(len(indices) + 1) * len(context_offsets)
                ),
            }
