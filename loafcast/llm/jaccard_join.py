"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

Two similar sets must share one of their rarest shingles (prefix filtering), so Spark groups only the
documents that do. An R-tree of count vectors then prunes candidate pairs, and the rest are verified.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loafcast.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    group_sums,
    bounds_to_group_ids,
    positions_in_group,
    run_start_mask,
)
from loafcast.llm.batches import Columns, TextBatch
from loafcast.llm.corpus import DOC_KEY_FIELD, keyed_rows, keyed_texts, store
from loafcast.llm.count_tree import CountTree
from loafcast.llm.counting import with_key_counts
from loafcast.llm.linking import KEYS_FIELD, build_key_lists, cluster_similar_items
from loafcast.session import releases_scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.75
_PROFILES_SCHEMA = f"{DOC_KEY_FIELD}, size long, digest binary, shingles array<long>, typicality double, {KEYS_FIELD}"


def jaccard_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Group documents into connected components, linking pairs with a similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles
    of `shingle_words` words, or a single shingle of all its words if it has fewer. A null or blank text
    has an empty set and matches nothing. Texts are not truncated, and the threshold is inclusive.

    Returns one row per input row, including duplicates: `doc_id`, `n_shingles`, `component_id` (the
    component's smallest id, with nulls sorting first) and `component_size` in rows.
    """
    return _find_duplicate_components(docs, shingle_words, threshold).select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep a single row, the one with the smallest id, per `jaccard_components` group. Preserves all columns."""
    duplicates = (
        _find_duplicate_components(docs, shingle_words, threshold)
        .where("doc != first")
        .select("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy(F.lit(0)))
    return (
        keyed_rows(docs)
        .join(duplicates, "doc", "left_anti")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .select("row.*")
    )


@releases_scratch
def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    extract = partial(_shingle_sets, words=shingle_words)
    finalize = partial(_build_set_profiles, threshold=exact_threshold)
    profiles = store(
        with_key_counts(keyed_texts(docs), extract, finalize, _PROFILES_SCHEMA)
    )

    candidates = profiles.where("digest IS NOT NULL")
    sets = candidates.drop("doc").distinct().withColumn("bytes", 8 * F.size("shingles"))
    clusters = cluster_similar_items(
        sets, ["size", "shingles"], partial(CountTree, threshold=exact_threshold)
    )
    members = store(
        candidates.select("doc", "size", "digest")
        .join(clusters, "digest")
        .drop("digest")
    )
    stats = store(
        members.groupBy("component").agg(
            F.min("doc").alias("first"), F.count("*").alias("component_size")
        )
    )
    singletons = profiles.where("digest IS NULL").select(
        "doc", "size", F.col("doc").alias("first"), F.lit(1)
    )
    return (
        members.join(stats, "component")
        .select("doc", "size", "first", "component_size")
        .union(singletons)
    )


class _ShingleSets(NamedTuple):
    """The sorted shingle hashes for each text in a batch."""

    keys: np.ndarray
    bounds: np.ndarray


def _shingle_sets(texts: TextBatch, words: int) -> _ShingleSets:
    tokens = TextBatch(pc.ascii_lower(texts.strings)).words()
    lengths = np.diff(tokens.bounds)
    hashes, bounds = tokens.padded(
        np.where(lengths > 0, np.maximum(words - lengths, 0), 0)
    ).ngrams(words)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes) | run_start_mask(bounds_to_group_ids(bounds))
    return _ShingleSets(
        hashes[is_distinct], sizes_to_bounds(group_sums(is_distinct, bounds))
    )


def _build_set_profiles(
    doc: pa.Array,
    _: TextBatch,
    sets: _ShingleSets,
    counts: np.ndarray,
    threshold: Fraction,
) -> Columns:
    """Return each set's size, plus its join inputs if it shares enough shingles to be a match candidate.

    With shingles ordered rarest first, the index prefix of the smaller of two similar sets must overlap
    the probe prefix of the larger. Unique shingles sort first and need no join key.
    """
    sizes = np.diff(sets.bounds)
    num_unique = group_sums(counts == 1, sets.bounds)
    probe_len = _prefix_lengths(sizes, threshold) - num_unique
    index_len = _prefix_lengths(sizes, 2 * threshold / (1 + threshold)) - num_unique
    is_candidate = (probe_len > 0) & (sizes > 0)

    is_shared = (counts > 1) & np.repeat(is_candidate, sizes)
    shingles = sets.keys[is_shared]
    counts = counts[is_shared]
    bounds = sizes_to_bounds((sizes - num_unique) * is_candidate)
    set_ids = bounds_to_group_ids(bounds)
    ranks = positions_in_group(bounds)
    rarest_first = shingles[np.lexsort((counts, set_ids))]
    in_prefix = ranks < probe_len[set_ids]
    full_sets = np.split(sets.keys, sets.bounds[1:-1])
    return {
        "doc": doc,
        "size": sizes,
        "digest": [
            xxh3_128_digest(hashes) if eligible else None
            for hashes, eligible in zip(full_sets, is_candidate)
        ],
        "shingles": to_list_array(shingles.view(np.int64), bounds),
        "typicality": group_sums(np.log2(counts).astype(int), bounds)
        / np.maximum(sizes, 1),
        "keys": build_key_lists(
            rarest_first[in_prefix],
            (ranks < index_len[set_ids])[in_prefix],
            sizes_to_bounds(probe_len * is_candidate),
        ),
    }


def _prefix_lengths(sizes: np.ndarray, min_overlap: Fraction) -> np.ndarray:
    """Return the prefix length guaranteed to intersect any subset covering a `min_overlap` fraction of each set."""
    return (
        sizes
        * (min_overlap.denominator - min_overlap.numerator)
        // min_overlap.denominator
        + 1
    )
