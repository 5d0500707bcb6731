"""Utilities for running NumPy code on text batches inside Spark tasks.

Task memory scales with the batch size or the longest text, whichever is larger, not with partition size.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loafcast.llm.arrays import (
    sizes_to_bounds,
    hash_spans,
    hash_windows,
    bounds_to_group_ids,
    run_start_mask,
)

Columns = Mapping[str, Any]

# Small batches keep temporary arrays in the CPU cache. Each row also counts a fixed overhead
# toward the batch size, which caps the row count when the texts are empty.
BATCH_BYTES = 1 << 19
ROW_BYTES = 1 << 11
NEWLINE = ord("\n")


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text `i` are at indices `bounds[i] : bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Tokens(NamedTuple):
    """Hashed tokens in a batch. The tokens of text `i` are `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, size: int) -> "Tokens":
        """Return the hashed n-grams of length `size` that do not cross a text boundary."""
        windows = hash_windows(self.hashes, range(size))
        text_ids = bounds_to_group_ids(self.bounds)
        in_same_text = text_ids[: len(windows)] == text_ids[size - 1 :]
        return Tokens(
            windows[in_same_text],
            sizes_to_bounds(np.maximum(np.diff(self.bounds) - size + 1, 0)),
        )

    def padded(self, pad_lengths: np.ndarray | int) -> "Tokens":
        """Return the tokens with `pad_lengths` zeros appended to each text."""
        hashes = np.insert(self.hashes, np.repeat(self.bounds[1:], pad_lengths), 0)
        return Tokens(hashes, sizes_to_bounds(np.diff(self.bounds) + pad_lengths))


class TextBatch:
    """A batch of newline-terminated texts in a single UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(self.strings, "", "\n")
        self.bounds = sizes_to_bounds(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.bounds[-1]
        )

    def __len__(self) -> int:
        return len(self.strings)

    def visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )

    def character_heads(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 code point."""
        return (self.data & 0xC0) != 0x80

    def words(self, word_mask: np.ndarray | None = None) -> Tokens:
        """Tokenize into maximal runs of the bytes selected by `word_mask` (non-whitespace bytes by default)."""
        boundaries = np.flatnonzero(
            np.diff(self.visible() if word_mask is None else word_mask, prepend=False)
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return Tokens(
            hash_spans(self.data, starts, ends), np.searchsorted(starts, self.bounds)
        )

    def lines(self) -> Spans:
        """Return the span of each line, excluding its newline. Every text has at least one line."""
        ends = np.flatnonzero(self.data == NEWLINE)
        starts = np.concatenate([[0], ends + 1])[:-1]
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def has_word(self, lines: Spans) -> np.ndarray:
        """Return a mask of the batch's non-blank lines."""
        return np.logical_or.reduceat(self.visible(), lines.starts)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_batch_slices(
    strings: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a column into contiguous row slices of about `batch_bytes` each."""
    row_sizes = pc.binary_length(strings).fill_null(0).to_numpy() + ROW_BYTES
    batch_starts = np.flatnonzero(
        run_start_mask(sizes_to_bounds(row_sizes)[:-1] // batch_bytes)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(strings)])
    )


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to values."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=output_schema)

    return df.mapInArrow(map_partition, schema)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TextBatch, pa.RecordBatch]]:
    """Yield small batches of the `text` column, each paired with its source rows."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            yield TextBatch(batch["text"][row_slice]), batch[row_slice]


def apply_text_udf(
    function: Callable[[TextBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `function` to the `text` column as a struct-valued Arrow UDF. It must return one row per text."""
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def text_udf(strings: pa.Array) -> pa.Array:
        parts = [
            function(TextBatch(strings[row_slice]))
            for row_slice in iter_batch_slices(strings, batch_bytes)
        ]
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(part, schema=output_schema).to_struct_array()
                for part in parts
            ]
        )

    return text_udf(F.col("text").cast("string"))


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as named tuples, with list values converted to NumPy arrays."""
    for batch in batches:
        record_type = namedtuple("Record", batch.schema.names)
        yield from map(
            record_type,
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
