"""Text scoring with a class-based trigram language model (Brown et al., 1992).

A token's probability is P(class | previous two classes) * P(token | class). All counts are computed
over the full training corpus. The vocabulary grows with the corpus, so it stays in a Spark table.
Only a bounded number of the most frequent words are serialized to the tasks; the remaining words
share one class, and their counts are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.arrays import to_list_array, sizes_to_bounds, group_sums
from loafcast.llm.batches import (
    Columns,
    TextBatch,
    Tokens,
    map_batches,
    iter_text_batches,
)
from loafcast.llm.corpus import collect_as_arrow, store
from loafcast.llm.counting import count_cells, count_values, count_vector
from loafcast.llm.word_classes import (
    END,
    FIRST_FREE,
    RARE,
    best_classes,
    count_class_bigrams,
    run_exchange_clustering,
)
from loafcast.session import releases_scratch

_BLOCK_WORDS = 256
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, evidence double, by_class double, rare array<long>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Hyperparameters of the class-based model.

    The `core_words` most frequent words are grouped into `classes` classes by running exchange
    clustering to convergence. Other words seen at least `min_count` times, up to `classed_words` in
    total, are then assigned in one parallel exchange step. `prior` is the smoothing weight of the
    lower-order distribution, in pseudo-counts.
    """

    classes: int = 32
    core_words: int = 1024
    classed_words: int = 1 << 18
    min_count: int = 5
    prior: float = 100.0


class Lexicon(NamedTuple):
    """Hashes and counts of the clustered words, by descending frequency, after the reserved `END` and `RARE` entries."""

    words: pd.Index
    counts: np.ndarray

    def numbers(self, tokens: Tokens) -> np.ndarray:
        """Return each token's word id, or `RARE` if it is not in the lexicon."""
        word_ids = self.words.get_indexer(tokens.hashes.view(np.int64))
        return np.where(word_ids < 0, RARE, word_ids)


class ClassModel(NamedTuple):
    """A fitted model. `by_class` holds log10 P(class | previous two classes) - log10(smoothed class count)."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    classes: np.ndarray
    by_class: np.ndarray


def tokenize(texts: TextBatch) -> Tokens:
    """Split each text into ASCII-lowercased words and append an end token with hash 0."""
    return TextBatch(pc.ascii_lower(texts.strings)).words().padded(1)


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit the model on the full `text` of every row, including duplicates. Nulls are treated as empty strings.

    Empty input produces an empty vocabulary. Ties in word frequency are broken by hash.
    """
    texts = docs.select(F.col("text").cast("string"))
    vocabulary = store(count_values(texts, lambda batch, _: tokenize(batch).hashes))
    end_count = F.sum(F.when(F.col("value") == END, F.col("n")))
    num_tokens, vocab_size, end_count = (
        total or 0
        for total in vocabulary.agg(F.sum("n"), F.count("*"), end_count).first()
    )
    lexicon = _build_lexicon(vocabulary, end_count, settings)
    num_classes = FIRST_FREE + settings.classes
    classes = _assign_word_classes(texts, lexicon, num_classes, settings.core_words)

    def encode_trigrams(batch: TextBatch, _: pa.RecordBatch) -> np.ndarray:
        return _trigram_indices(classes[lexicon.numbers(tokenize(batch))], num_classes)

    trigram_counts = count_vector(texts, encode_trigrams, num_classes**3).reshape(
        num_classes, num_classes, num_classes
    )
    # Apply add-one smoothing, with one extra count in the rare class for unknown words.
    class_counts = np.bincount(classes, lexicon.counts + 1, num_classes)
    class_counts[RARE] += max(num_tokens + vocab_size + 1 - class_counts.sum(), 0)
    transitions = class_counts / class_counts.sum()
    for counts in (trigram_counts.sum(axis=0), trigram_counts):
        transitions = (counts + settings.prior * transitions) / (
            counts.sum(axis=-1, keepdims=True) + settings.prior
        )
    by_class = np.log10(
        np.where(class_counts > 0, transitions / np.maximum(class_counts, 1), 1)
    )
    return ClassModel(vocabulary, num_tokens, vocab_size, lexicon, classes, by_class)


@releases_scratch
def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full text of every row. A null or blank text is scored as a single end token.

    Input columns other than `doc_id` and `text` are ignored. The output columns are:

    - `doc_id`: the input id, which may be null or duplicated.
    - `n_tokens`: the token count.
    - `n_known`: the number of those tokens seen in training.
    - `base_score`: the log10 probability under an add-one smoothed unigram model.
    - `score`: the log10 probability under the class model.
    - `perplexity`: the perplexity under the class model.
    """
    score_batches = partial(
        _partial_scores,
        lexicon=model.lexicon,
        classes=model.classes,
        by_class=model.by_class,
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored_df = map_batches(texts, score_batches, _PARTIAL_SCORES_SCHEMA)
    partial_scores = store(scored_df.withColumn("row", F.monotonically_increasing_id()))

    # Frequent words were already scored map-side, so this join has no hot keys.
    rare_words = partial_scores.select("row", F.explode("rare").alias("value")).join(
        model.vocabulary, "value"
    )
    rare_scores = rare_words.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("of_rare")
    )
    log_count_sum = F.col("evidence") + F.coalesce("of_rare", F.lit(0.0))
    return (
        partial_scores.drop("rare")
        .join(rare_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (
                log_count_sum
                - F.col("n_tokens") * log10(model.tokens + model.distinct + 1)
            ).alias("base_score"),
            (log_count_sum + F.col("by_class")).alias("score"),
            F.pow(10.0, -(log_count_sum + F.col("by_class")) / F.col("n_tokens")).alias(
                "perplexity"
            ),
        )
    )


def _build_lexicon(
    vocabulary: DataFrame, end_count: int, settings: ClassModelSettings
) -> Lexicon:
    """Build a lexicon of the most frequent words, up to `settings.classed_words`.

    The frequency cutoff is computed first so that only the selected words are collected to the driver.
    """
    frequent_words = vocabulary.where(
        (F.col("n") >= settings.min_count) & ~F.col("value").isin(END, RARE)
    )
    histogram = collect_as_arrow(
        frequent_words.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(settings.classed_words)
    )
    cutoffs = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() <= settings.classed_words
    ]
    selected_words = (
        frequent_words.where(F.col("n") >= int(cutoffs[-1]))
        if len(cutoffs)
        else frequent_words.limit(0)
    )
    top = collect_as_arrow(selected_words).sort_by(
        [("n", "descending"), ("value", "ascending")]
    )
    return Lexicon(
        pd.Index(np.append([END, RARE], top["value"].to_numpy())),
        np.append([end_count, 0], top["n"].to_numpy()),
    )


def _assign_word_classes(
    texts: DataFrame, lexicon: Lexicon, num_classes: int, core_words: int
) -> np.ndarray:
    """Assign a class to each lexicon entry.

    Each end token also serves as the start token of the next text, so context wraps around within a batch.
    """
    core_size = min(FIRST_FREE + core_words, len(lexicon.counts))

    def encode_bigrams(batch: TextBatch, _: pa.RecordBatch) -> np.ndarray:
        word_ids = lexicon.numbers(tokenize(batch))
        word_ids[word_ids >= core_size] = RARE
        return np.roll(word_ids, 1) * core_size + word_ids

    word_bigrams = count_vector(texts, encode_bigrams, core_size * core_size).reshape(
        core_size, core_size
    )
    initial_classes = np.append(
        run_exchange_clustering(word_bigrams, num_classes),
        np.full(len(lexicon.counts) - core_size, RARE),
    )
    class_bigrams = count_class_bigrams(
        word_bigrams, initial_classes[:core_size], num_classes
    )
    # Assign words to blocks round-robin to avoid skew from frequent words sharing a block.
    num_blocks = len(initial_classes) // _BLOCK_WORDS + 1

    def encode_contexts(batch: TextBatch, _: pa.RecordBatch) -> np.ndarray:
        word_ids = lexicon.numbers(tokenize(batch))
        positions = np.flatnonzero(word_ids >= core_size)
        class_ids = initial_classes[word_ids]
        idx_in_block, block_id = np.divmod(word_ids[positions], num_blocks)
        offsets = (block_id * _BLOCK_WORDS + idx_in_block) * 2 * num_classes
        return np.concatenate(
            [
                offsets + class_ids[positions - 1],
                offsets + num_classes + class_ids[positions + 1],
            ]
        )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_id, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                contexts = counts.values.to_numpy().reshape(
                    _BLOCK_WORDS, 2 * num_classes
                )
                seen_idx = np.flatnonzero(contexts.any(axis=1))
                yield {
                    "number": seen_idx * num_blocks + block_id,
                    "class": best_classes(contexts[seen_idx], class_bigrams),
                }

    context_counts = count_cells(texts, encode_contexts, _BLOCK_WORDS * 2 * num_classes)
    assignments = collect_as_arrow(
        map_batches(context_counts, assign_classes, "number long, class long")
    )
    classes = initial_classes.copy()
    classes[assignments["number"].to_numpy()] = assignments["class"].to_numpy()
    return classes


def _trigram_indices(classes: np.ndarray, num_classes: int) -> np.ndarray:
    """Return the flat index of the class trigram ending at each token. Each text is left-padded with `END`."""
    previous = np.roll(classes, 1)
    return (
        np.where(previous == END, END, np.roll(classes, 2)) * num_classes + previous
    ) * num_classes + classes


def _partial_scores(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    classes: np.ndarray,
    by_class: np.ndarray,
) -> Iterator[Columns]:
    """Yield per-document score components, excluding the `evidence` term, log10(count + 1), for `rare` words."""
    for texts, rows in iter_text_batches(batches):
        tokens = tokenize(texts)
        word_ids = lexicon.numbers(tokens)
        counts = lexicon.counts[word_ids]
        is_rare = word_ids == RARE
        yield {
            "doc_id": rows["doc_id"],
            "n_tokens": np.diff(tokens.bounds),
            "n_known": group_sums(counts > 0, tokens.bounds),
            "evidence": group_sums(np.log10(counts + 1), tokens.bounds),
            "by_class": group_sums(
                by_class.ravel()[_trigram_indices(classes[word_ids], len(by_class))],
                tokens.bounds,
            ),
            "rare": to_list_array(
                tokens.hashes[is_rare].view(np.int64),
                sizes_to_bounds(group_sums(is_rare, tokens.bounds)),
            ),
        }
