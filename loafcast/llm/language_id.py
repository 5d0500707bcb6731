"""Language identification using a string kernel.

The kernel counts the byte n-grams of lengths one to four that two texts share, normalized so that
self-similarity is 1 (Ionescu, Popescu and Cahill, 2014). Each language has a one-vs-rest kernel ridge
regression. The regressions use a small set of landmark texts as their basis (the Nyström
approximation), so fitting needs only a landmark-by-landmark matrix, summed across tasks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import bounds_to_group_ids
from loafcast.llm.batches import (
    Columns,
    TextBatch,
    map_batches,
    apply_text_udf,
    iter_text_batches,
)
from loafcast.llm.corpus import store, stratified_sample
from loafcast.session import scratch_scope

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
LANDMARKS = 256
RIDGE = 0.1
MIN_SCORE = 0.25
_LETTER_PATTERN = r"\p{L}"
_FIT_TASKS = 16
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Digits, punctuation and whitespace carry little language signal, so normalize them all to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint32,
)


class LanguageModel(NamedTuple):
    """Language labels, each with a `weights` column holding its regression's weighted sum of landmark vectors.

    The kernel is an inner product, so one multiplication by `weights` replaces evaluating it per landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on `text` and `lang` from at most `max_examples` rows, with an equal quota per language.

    Rows with no language or no letters are excluded, and duplicate rows are kept. Supports up to
    `max_landmarks` languages. With no training rows, the model labels every text as undetermined.
    """
    labelled = examples.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    with scratch_scope():
        sample = stratified_sample(labelled.where(_has_letter()), "lang", max_examples)
        sample = store(sample.repartition("text"))
        landmark_df = map_batches(
            stratified_sample(sample, "lang", max_landmarks),
            _pack_ngrams,
            "lang string, grams binary",
        )
        landmark_rows = sorted(
            (row.lang, bytes(row.grams)) for row in landmark_df.collect()
        )
        if not landmark_rows:
            return LanguageModel(
                (UNDETERMINED,), np.zeros((1 << _BUCKET_BITS, 1), np.float32)
            )
        languages = tuple(sorted({language for language, _ in landmark_rows}))
        packed_landmarks = np.stack(
            [np.frombuffer(ngrams, np.uint8) for _, ngrams in landmark_rows]
        )
        moments = _kernel_moments(sample, packed_landmarks, languages)

    active_buckets, basis = _landmark_basis(packed_landmarks)
    # Diagonal jitter keeps the system nonsingular when landmarks are duplicated.
    system = (
        moments[:, : len(landmark_rows)]
        + ridge * (basis.T @ basis)
        + 1e-4 * np.eye(len(landmark_rows))
    )
    weights = np.zeros((1 << _BUCKET_BITS, len(languages)), np.float32)
    weights[active_buckets] = basis @ np.linalg.solve(
        system, moments[:, len(landmark_rows) :]
    ).astype(np.float32)
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, based only on its full text.

    The score is the highest regression output, clipped to [0, 1]; text unlike any training language
    scores low. Ties are broken alphabetically. A text that is null or has no letters is labelled
    `und` with score 0. Null and duplicate ids are preserved.
    """
    return docs.select("doc_id", _prediction_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose `identify_languages` score exceeds `min_score`, preserving all columns.

    If the model was trained on no languages, only texts with no letters are dropped.
    """
    if not model.weights.any():
        return docs.where(_has_letter())
    return docs.where(_prediction_column(model)["score"] > min_score)


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(_LETTER_PATTERN)


def _prediction_column(model: LanguageModel) -> Column:
    return apply_text_udf(
        partial(_predict, model=model), "lang_pred string, score double"
    )


def _predict(texts: TextBatch, model: LanguageModel) -> Columns:
    presence = _ngram_presence_matrix(texts)
    scores = (presence.astype(np.float32) @ model.weights) / _norms(presence)
    has_letter = pc.match_substring_regex(texts.strings, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return {
        "lang_pred": np.where(
            has_letter,
            np.array(model.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        ),
        "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0).astype(
            np.float64
        ),
    }


def _ngram_presence_matrix(texts: TextBatch) -> np.ndarray:
    """Return a boolean matrix with one row per text, marking the hashed n-grams it contains."""
    padding = _MAX_NGRAM_LENGTH - 1
    padded = TextBatch(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.strings), " " * padding, ""
        )
    )
    symbols = _BYTE_NORMALIZATION_TABLE[padded.data]
    row_offsets = bounds_to_group_ids(padded.bounds) << _BUCKET_BITS
    # Route n-grams that would cross a text boundary to an extra last row, which is discarded.
    row_offsets[(padded.bounds[1:, None] - 1 - np.arange(padding)).ravel()] = (
        len(texts) << _BUCKET_BITS
    )

    count = len(symbols) - padding
    presence = np.zeros((len(texts) + 1) << _BUCKET_BITS, bool)
    ngrams = np.zeros(count, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | symbols[offset : offset + count]
        presence[
            row_offsets[:count] + (ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS)
        ] = True
    return presence.reshape(len(texts) + 1, -1)[:-1]


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in presence], dtype=np.float32)


def _pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts, batch in iter_text_batches(batches):
        yield {
            "lang": batch["lang"],
            "grams": [
                row.tobytes()
                for row in np.packbits(_ngram_presence_matrix(texts), axis=1)
            ],
        }


def _landmark_basis(packed_landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets used by any landmark, and a matrix over them with one unit-norm column per landmark."""
    presence = np.unpackbits(packed_landmarks, axis=1).view(bool)
    active_buckets = np.flatnonzero(presence.any(axis=0))
    return active_buckets, (presence[:, active_buckets] / _norms(presence)).T


def _kernel_moments(
    sample: DataFrame, packed_landmarks: np.ndarray, languages: tuple[str, ...]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds the one-hot labels."""
    shape = len(packed_landmarks), len(packed_landmarks) + len(languages)

    def emit_partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        active_buckets, basis = _landmark_basis(packed_landmarks)
        moments = np.zeros(shape)
        for texts, batch in iter_text_batches(batches):
            presence = _ngram_presence_matrix(texts)
            kernels = (
                presence[:, active_buckets].astype(np.float32)
                @ basis
                / _norms(presence)
            ).astype(np.float64)
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            moments += kernels.T @ np.hstack([kernels, targets])
        yield {"moments": [moments.tobytes()]}

    partial_sums = map_batches(
        sample.coalesce(_FIT_TASKS), emit_partial_moments, "moments binary"
    ).collect()
    return sum(np.frombuffer(row.moments).reshape(shape) for row in partial_sums)
