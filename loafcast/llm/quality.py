"""Document quality filtering with heuristic rules and an importance score relative to trusted text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted to the trusted
documents and one to the whole corpus. A document's score is their mean log ratio over its n-grams
(based on Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import (
    group_sums,
    hash_spans,
    bounds_to_group_ids,
    positions_in_group,
    salt_hashes,
)
from loafcast.llm.batches import Columns, TextBatch, Tokens, apply_text_udf
from loafcast.llm.corpus import bounded_sample
from loafcast.llm.counting import count_vector

BUCKETS = 1 << 18
MAX_TRUSTED = 500_000
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3
# Pseudocount added to each bucket's observed and expected trusted counts, so sparse buckets score near 0.
_PRIOR_COUNT = 6.0
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    `min_score` is in nats per n-gram. It is negative because scores in a clean corpus are centred
    on 0, so a threshold of 0 would drop half of the documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.2


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in trusted text to its probability in all of `docs`.

    `trusted` lists ids in `doc_id`; null, duplicate and unknown ids contribute nothing. At most
    `max_trusted` labelled documents are used, so their ids can be broadcast and no text is shuffled.
    If there is no trusted text, every log ratio is 0.
    """
    trusted_ids = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), max_trusted
    ).withColumn("trusted", F.lit(1))
    flagged_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(trusted_ids), "doc_id", "left"
    )

    def get_count_indices(texts: TextBatch, batch: pa.RecordBatch) -> np.ndarray:
        label_offsets = batch["trusted"].fill_null(0).to_numpy() * num_buckets
        features = _features(texts.words(), num_buckets)
        return np.concatenate(
            [
                bucket_ids + np.repeat(label_offsets, np.diff(bounds))
                for bucket_ids, bounds in features
            ]
        )

    other_counts, trusted_counts = count_vector(
        flagged_docs.drop("doc_id"), get_count_indices, 2 * num_buckets
    ).reshape(2, num_buckets)
    corpus_counts = other_counts + trusted_counts
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics on each row's full text and apply `rules`. Null text counts as empty and scores 0.

    Other input columns are ignored. Returns `doc_id`, which may be null or duplicated, along with:

    - `n_words`, the word count after splitting on ASCII whitespace, and `word_chars`, their total code points;
    - `n_symbols`, the number of characters from `SYMBOLS`;
    - `n_dup_lines`, the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`, the number of words covered by a trigram that occurs more than once in the text;
    - `base_failed`, true if there are too few words or too many repeated words;
    - `kept`, true if the base rules pass and `score` is at or above the threshold.
    """
    metrics = docs.select(
        "doc_id",
        apply_text_udf(
            partial(_compute_metrics, log_ratios=log_ratios), _METRICS_SCHEMA
        ).alias("found"),
    )
    n_words = F.col("found.n_words")
    n_repeat_words = F.col("found.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    count_columns = [
        f"found.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    passes_filter = ~base_failed & (F.col("found.score") >= rules.min_score)
    return metrics.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "found.score",
    )


def _features(words: Tokens, num_buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the unigram and bigram bucket ids, each paired with its per-text bounds."""
    return [
        ((hashes % np.uint64(num_buckets)).view(np.int64), bounds)
        for hashes, bounds in (words, words.ngrams(2))
    ]


def _compute_metrics(texts: TextBatch, log_ratios: np.ndarray) -> Columns:
    words = texts.words()
    features = _features(words, len(log_ratios))
    log_ratio_sums = sum(
        group_sums(log_ratios[bucket_ids], bounds) for bucket_ids, bounds in features
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": group_sums(
            texts.visible() & texts.character_heads(), texts.bounds
        ),
        "n_symbols": group_sums(_IS_SYMBOL[texts.data], texts.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "score": log_ratio_sums
        / np.maximum(sum(np.diff(bounds) for _, bounds in features), 1),
    }


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines = texts.lines()
    salted_hashes = salt_hashes(
        hash_spans(texts.data, lines.starts, lines.ends),
        bounds_to_group_ids(lines.bounds),
    )
    return group_sums(
        pd.Series(salted_hashes).duplicated().to_numpy() & texts.has_word(lines),
        lines.bounds,
    )


def _count_repeated_words(words: Tokens) -> np.ndarray:
    ngrams = words.ngrams(REPEAT_WORDS)
    text_indices = bounds_to_group_ids(ngrams.bounds)
    is_repeated = (
        pd.Series(salt_hashes(ngrams.hashes, text_indices))
        .duplicated(keep=False)
        .to_numpy()
    )
    repeat_starts = (
        words.bounds[text_indices[is_repeated]]
        + positions_in_group(ngrams.bounds)[is_repeated]
    )
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return group_sums(is_covered, words.bounds)
