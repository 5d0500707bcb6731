"""Text tokenization using a `tokenizers` definition file.

A byte-level tokenizer never merges a word with the space before the next word. Texts are therefore
split at those spaces, and each worker caches the token ids of the words it has encoded. The ids are
identical to those from encoding the whole text, which is the fallback for other kinds of tokenizer.
"""

import json
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from loafcast.llm.arrays import to_list_array, sizes_to_bounds
from loafcast.llm.batches import Columns, TextBatch, apply_text_udf

MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_BATCH_BYTES = 1 << 22
# Possible lead bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """A tokenizer that appends `end_id` to every text. Only the driver needs the file; its contents are broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        definition = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        definition |= {"truncation": None, "padding": None}
        self.id_type = np.dtype(
            "<u2" if max(end_id, _max_token_id(definition)) < 1 << 16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        self._starts_word = _word_start_byte_mask(definition)
        # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
        self._state = spark.sparkContext.broadcast(
            {"definition": json.dumps(definition), "words": {}}
        )

    def ids(self) -> Column:
        """Return the token ids of the `text` column, packed as `id_type`. Null is treated as empty text."""
        return apply_text_udf(self._encode, "ids binary", _BATCH_BYTES)["ids"]

    def _encode(self, texts: TextBatch) -> Columns:
        words, bounds = self._words(texts)
        dict_encoded = words.dictionary_encode()
        word_token_ids = pa.array(
            self._ids_of(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        text_token_ids = pc.binary_join(
            to_list_array(word_token_ids.take(dict_encoded.indices), bounds), b""
        )
        return {"ids": pc.binary_join_element_wise(text_token_ids, self._end, b"")}

    def _words(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each space that precedes a word, and return the words with their per-text bounds."""
        data = np.delete(texts.data, texts.bounds[1:] - 1)
        bounds = sizes_to_bounds(np.diff(texts.bounds) - 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = self._starts_word[data[space_positions + 1]]
        is_boundary[np.maximum(bounds - 1, 0)] = False
        is_boundary[bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, bounds)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        state = self._state.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        cache = state["words"]
        encode = state["tokenizer"].encode
        format_char = self.id_type.char
        packed_ids = list(map(cache.get, words))
        for index, word in enumerate(words):
            if packed_ids[index] is None:
                token_ids = encode(word, add_special_tokens=False).ids
                packed_ids[index] = pack(f"<{len(token_ids)}{format_char}", *token_ids)
                if (
                    len(cache) < MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    cache[word] = packed_ids[index]
        return packed_ids


def _max_token_id(definition: dict) -> int:
    vocabulary = definition["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*ids, *(token["id"] for token in definition.get("added_tokens", []))])


def _word_start_byte_mask(definition: dict) -> np.ndarray:
    """Flag the bytes that allow a split before a preceding space. All false unless the tokenizer is plain byte-level."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
    mask = np.full(256, is_plain_byte_level)
    mask[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask
