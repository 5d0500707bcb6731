"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into full-length pieces and one remainder. The histogram of piece lengths defines
a cutting-stock problem whose size is bounded by the sequence length. Pieces are then assigned to the
resulting patterns: each is ranked within its size, and the rank determines its pattern and sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loafcast.llm.batches import Columns, map_batches, iter_batch_slices
from loafcast.llm.corpus import doc_key, store
from loafcast.llm.cutting_stock import plan_cuts
from loafcast.llm.tokenizing import Encoder
from loafcast.operators.ordering import with_running_total
from loafcast.session import releases_scratch, create_small_df

MAX_SIZES = 256
_SLOTS_SCHEMA = "size long, first_rank long, end_rank long, first_sequence long, bins long, pattern int"
_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset", "pattern")
_PIECES_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, "
    "pattern int, token_ids binary"
)


@dataclass(frozen=True)
class PackingRules:
    """Packing settings. Sequences hold up to `sequence_length` tokens, and `end_id` ends each document.

    Lengths are bucketed into at most `MAX_SIZES` sizes. Some length distributions pack poorly, so
    pieces from patterns with a fill ratio below `min_fill` are concatenated and chunked instead.
    With `min_fill` set to 0, a document that fits in a sequence is never split.
    """

    sequence_length: int = 2048
    end_id: int = 1
    min_fill: float = 0.95

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.end_id < 0 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "sequence_length must be positive, end_id not negative, and min_fill from 0 to 1."
            )

    def step(self) -> int:
        """Return the number of tokens per size unit."""
        return -(-self.sequence_length // MAX_SIZES)

    def capacity(self) -> int:
        """Return the number of size units that fit in a sequence."""
        return self.sequence_length // self.step()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize and pack documents without truncation, placing each token in exactly one piece of one sequence.

    Returns a row per piece: `doc_id` and `doc_tokens`; its `start` in the document and its `length`;
    `sequence_id`, contiguous from 0, and its `offset` in that sequence; its packing `pattern`, or null
    if it has none; and `token_ids` as little-endian 32-bit integers. A null or empty text yields only
    the end id. Pieces of the same size are ranked by id, nulls first. Duplicate rows are packed once,
    and other columns are ignored.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_file, rules.end_id)
    encoded = docs.select(doc_key(), encoder.ids().alias("ids"))
    tokenized = store(
        encoded.withColumn(
            "doc_tokens", F.expr(f"octet_length(ids) DIV {encoder.id_type.itemsize}")
        )
    )
    placements = _plan_placements(
        tokenized.select("doc", "doc_tokens").distinct(), rules
    )

    duplicate_rank = F.row_number().over(Window.partitionBy("doc").orderBy(F.lit(0)))
    planned = (
        tokenized.join(placements, "doc")
        .withColumn("copy", duplicate_rank)
        .where("copy = 1")
    )
    split_fn = partial(_split_into_pieces, id_type=encoder.id_type)
    return map_batches(
        planned.select("doc.doc_id", "doc_tokens", "ids", "pieces"),
        split_fn,
        _PIECES_SCHEMA,
    )


@releases_scratch
def _plan_placements(lengths: DataFrame, rules: PackingRules) -> DataFrame:
    """Plan the `pieces` of each `doc` using only token counts."""
    sequence_length = rules.sequence_length
    start = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(sequence_length)
        )
    ).alias("start")
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(sequence_length))
    size = F.least(F.ceil(length / rules.step()), F.lit(rules.capacity()))
    pieces = store(
        lengths.select("*", start).select(
            "doc", "start", length.alias("length"), size.alias("size")
        )
    )

    slots, num_sequences = _plan_slots(pieces, rules)
    ranked = with_running_total(pieces, ["size"], ["doc", "start"], F.lit(1))
    rank = F.col("weight_before")
    join_condition = (
        (ranked["size"] == slots["size"])
        & (rank >= slots["first_rank"])
        & (rank < slots["end_rank"])
    )
    sequence_id = F.col("first_sequence") + (rank - F.col("first_rank")) % F.col("bins")
    joined = ranked.join(F.broadcast(slots), join_condition, "left")
    assignments = store(
        joined.select(
            "doc", "start", "length", sequence_id.alias("sequence_id"), "pattern"
        )
    )
    chunked = _concat_and_chunk(
        assignments.where("pattern IS NULL"), num_sequences, sequence_length
    )
    placements = assignments.where("pattern IS NOT NULL").unionByName(chunked)

    # A piece that continues a document goes first in its sequence.
    offset_window = Window.partitionBy("sequence_id").orderBy(F.desc("start"), "doc")
    with_offsets = placements.withColumn(
        "offset", F.sum("length").over(offset_window) - F.col("length")
    )
    return with_offsets.groupBy("doc").agg(
        F.collect_list(F.struct(*_PLACEMENT_COLUMNS)).alias("pieces")
    )


def _plan_slots(pieces: DataFrame, rules: PackingRules) -> tuple[DataFrame, int]:
    """Return a mapping from each size's rank ranges to patterns, and the number of sequences they fill.

    The collected histogram has at most `MAX_SIZES` rows, with at most a few patterns per row.
    """
    histogram = sorted(map(tuple, pieces.groupBy("size").count().collect()))
    sizes, demands = np.array(histogram, np.int64).reshape(-1, 2).T
    cuts = plan_cuts(sizes, demands, rules.capacity())
    accepted_cuts = [
        cut for cut in cuts if cut.pattern @ sizes >= rules.min_fill * rules.capacity()
    ]

    slots = []
    first_ranks = np.zeros(len(sizes), np.int64)
    num_sequences = 0
    for pattern_id, (pattern, bins) in enumerate(accepted_cuts):
        end_ranks = first_ranks + pattern * bins
        pattern_fields = {
            "first_sequence": num_sequences,
            "bins": bins,
            "pattern": pattern_id,
        }
        for size_idx in np.flatnonzero(pattern):
            slots.append(
                {
                    "size": sizes[size_idx],
                    "first_rank": first_ranks[size_idx],
                    "end_rank": end_ranks[size_idx],
                    **pattern_fields,
                }
            )
        first_ranks = end_ranks
        num_sequences = num_sequences + bins
    return create_small_df(pieces.sparkSession, slots, _SLOTS_SCHEMA), num_sequences


def _concat_and_chunk(
    pieces: DataFrame, first_sequence: int, sequence_length: int
) -> DataFrame:
    """Concatenate pieces and chunk the result into sequences. Each piece spans at most two sequences."""
    concatenated = with_running_total(
        pieces.withColumn("row", F.lit(0)), ["row"], ["doc", "start"], F.col("length")
    )
    start = F.col("weight_before")
    end = F.col("weight_before") + F.col("length")

    def get_sequence_index(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    chunks = concatenated.withColumn(
        "sequence",
        F.explode(F.sequence(get_sequence_index(start), get_sequence_index(end - 1))),
    )
    chunk_start = F.greatest(start, F.col("sequence") * sequence_length)
    chunk_end = F.least(end, (F.col("sequence") + 1) * sequence_length)
    return chunks.select(
        "doc",
        (F.col("start") + chunk_start - start).alias("start"),
        (chunk_end - chunk_start).alias("length"),
        (F.col("sequence") + first_sequence).alias("sequence_id"),
        "pattern",
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[Columns]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["ids"])
    ):
        pieces = docs["pieces"].flatten()
        doc_indices = np.repeat(
            np.arange(len(docs)), pc.list_value_length(docs["pieces"])
        )
        token_ids = [
            np.frombuffer(id_bytes, id_type).astype("<u4")
            for id_bytes in docs["ids"].to_pylist()
        ]
        spans = zip(
            doc_indices.tolist(),
            pieces.field("start").to_pylist(),
            pieces.field("length").to_pylist(),
        )
        yield {
            **{name: docs[name].take(doc_indices) for name in ("doc_id", "doc_tokens")},
            **{name: pieces.field(name) for name in _PLACEMENT_COLUMNS},
            "token_ids": [
                token_ids[doc_idx][start : start + length].tobytes()
                for doc_idx, start, length in spans
            ],
        }
