"""Exchange clustering, which assigns words to the classes that best predict their neighbours' classes.

The log-likelihood of a class bigram model (Brown et al., 1992) depends on the classes only through the
sum of n log n over class bigram counts, minus twice that sum over class counts. The exchange algorithm
(Kneser and Ney, 1993) moves one word at a time to the class that increases this objective the most.
"""

import numpy as np

# Two classes are reserved: one for end of text, and one for all words too rare to cluster.
END, RARE, FIRST_FREE = 0, 1, 2


def run_exchange_clustering(
    word_bigrams: np.ndarray, class_count: int, max_iterations: int = 8
) -> np.ndarray:
    """Return the class of each word, given a matrix of word bigram counts.

    Word ids `END` and `RARE` represent the reserved classes. The rest are in descending order of frequency.
    """
    words, word_bigrams = np.arange(len(word_bigrams)), word_bigrams.astype(np.float64)
    classes = np.where(
        words < FIRST_FREE, words, FIRST_FREE + words % (class_count - FIRST_FREE)
    )
    class_bigrams = count_class_bigrams(word_bigrams, classes, class_count)
    reverse_bigrams = word_bigrams.T.copy()
    for _ in range(max_iterations):
        previous_classes = classes.copy()
        for word in words[FIRST_FREE:]:
            current_class = classes[word]
            self_count = word_bigrams[word, word]
            left_counts, right_counts = (
                np.bincount(classes, counts, class_count)
                for counts in (reverse_bigrams[word], word_bigrams[word])
            )
            left_counts[current_class] -= self_count
            right_counts[current_class] -= self_count
            _add_word_counts(
                class_bigrams, current_class, -left_counts, -right_counts, -self_count
            )
            classes[word] = (
                FIRST_FREE
                + _likelihood_gains(
                    class_bigrams, left_counts, right_counts, self_count
                )[FIRST_FREE:].argmax()
            )
            _add_word_counts(
                class_bigrams, classes[word], left_counts, right_counts, self_count
            )
        if (classes == previous_classes).all():
            break
    return classes


def count_class_bigrams(
    word_bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Aggregate word bigram counts into a matrix of class bigram counts."""
    membership = np.eye(class_count)[classes]
    return membership.T @ word_bigrams @ membership


def best_classes(context_counts: np.ndarray, class_bigrams: np.ndarray) -> np.ndarray:
    """Run one exchange step for a batch of words, each too rare to change `class_bigrams` significantly.

    Each row of `context_counts` holds the counts of the classes preceding a word, then of those following it.
    """
    smoothed = np.vstack([class_bigrams, class_bigrams.T]) + 0.5
    return FIRST_FREE + (context_counts @ np.log(smoothed / smoothed.sum(axis=0)))[
        :, FIRST_FREE:
    ].argmax(axis=1)


def _add_word_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id] += right_counts
    class_bigrams[class_id, class_id] += self_count


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _likelihood_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word to each class. `class_bigrams` must exclude the word."""
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1) + left_counts
    bigram_gains = _xlogx_delta(class_bigrams, left_counts[:, None]).sum(
        axis=0
    ) + _xlogx_delta(class_bigrams, right_counts).sum(axis=1)
    diagonal_correction = (
        _xlogx_delta(diagonal, left_counts + right_counts + self_count)
        - _xlogx_delta(diagonal, left_counts)
        - _xlogx_delta(diagonal, right_counts)
    )
    return (
        bigram_gains
        + diagonal_correction
        - 2 * _xlogx_delta(class_totals, right_counts.sum() + self_count)
    )
