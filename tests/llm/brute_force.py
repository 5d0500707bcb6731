"""Brute-force, single-machine reference implementations of the exact operators."""

import math
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def ngrams(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(texts, shingle_size=5, threshold_percent=75):
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    tokens_by_id = {doc_id: words(text, lower=True) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        for doc_id, tokens in tokens_by_id.items()
    }

    def is_similar(left_id, right_id):
        overlap = len(shingles[left_id] & shingles[right_id])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    component_ids = smallest_reachable(
        shingles, [pair for pair in combinations(shingles, 2) if is_similar(*pair)]
    )
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    }


def remove_repeated_spans(texts, min_bytes):
    """Map each document ID to its removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        raw[start : start + min_bytes]
        for raw in encoded.values()
        for start in range(len(raw) - min_bytes + 1)
    )
    result = {}
    for doc_id, raw in encoded.items():
        duplicate_mask = bytearray(len(raw))
        for start in range(len(raw) - min_bytes + 1):
            if counts[raw[start : start + min_bytes]] > 1:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )
    return result


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def remove_near_duplicate_lines(texts, max_edits, min_length):
    lines = {
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if words(line)
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(
            [line for line in lines if len(line) >= min_length], 2
        )
        if (Counter(left) - Counter(right)).total() <= max_edits
        and edit_distance(left, right) <= max_edits
    ]
    component_by_line = smallest_reachable(lines, similar_pairs)
    seen = set()
    result = {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            if line not in component_by_line or component_by_line[line] not in seen:
                retained_lines.append(line)
            seen.add(component_by_line.get(line))
        result[doc_id] = None if text is None else "\n".join(retained_lines)
    return result


def overlaps(text, benchmark_item, window=13, max_substitutions=2, min_matches=7):
    """Return whether any alignment of the text and benchmark item has a window with enough matching words."""
    doc_words, item_words = (
        re.findall("[0-9a-z\x80-\U0010ffff]+", (value or "").lower())
        for value in (text, benchmark_item)
    )
    threshold = max(min(window - max_substitutions, len(item_words)), min_matches)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if sum(matches) >= threshold and any(
            sum(matches[start : start + window]) >= threshold
            for start in range(len(matches))
        ):
            return True
    return False


def well_formed_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def unigram_scores(texts, training_ids):
    """Map each document ID to n_tokens, n_known and its unigram log10 likelihood with add-one smoothing."""
    tokens_by_id = {
        doc_id: [*words(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in training_ids for token in tokens_by_id[doc_id])
    denominator = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for doc_id, tokens in tokens_by_id.items()
    }
