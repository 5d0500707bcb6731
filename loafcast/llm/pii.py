"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Well-formed values are always redacted. Looser patterns then generate candidate spans, such as national
phone numbers, obfuscated addresses and unusually grouped card numbers. Boosted trees score each by format
and context against a per-kind threshold tuned on held-out examples. Redaction is one pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.llm.batches import (
    Columns,
    TextBatch,
    map_batches,
    apply_text_udf,
    iter_text_batches,
)
from loafcast.llm.boosted_classifier import BoostedTrees, fit_trees, sigmoid
from loafcast.llm.corpus import bounded_sample, store
from loafcast.llm.pii_spans import (
    KINDS,
    TRIGGER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
    extract_span_features,
)
from loafcast.session import scratch_scope

MAX_CANDIDATES = 20_000
TARGET_PRECISION = 0.98
_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, certain: boolean, chance: double>>, redacted string"


class PiiModel(NamedTuple):
    """Calibrated boosted trees and the per-kind probability thresholds for accepting a candidate."""

    trees: BoostedTrees
    thresholds: dict[str, float]


class Finding(NamedTuple):
    """A span to redact. `certain` is true for a well-formed value and false for a model prediction."""

    kind: str
    start: int
    end: int
    certain: bool
    chance: float


def fit_pii_model(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Train on rows of `text` and ground-truth `spans`, each with `kind`, `start` and `end`.

    At most `max_candidates` candidate spans are sampled. Candidates from a third of the texts
    are held out to calibrate the trees and tune each kind's threshold to reach `precision`.
    """
    texts = examples.select(
        "text", "spans", (F.pmod(F.xxhash64("text"), 3) == 0).alias("held_out")
    )
    schema = "kind string, features array<double>, label boolean, held_out boolean"
    with scratch_scope():
        sample = bounded_sample(
            store(map_batches(texts, _labelled_candidates, schema)), max_candidates
        ).toArrow()
    kinds, labels, held_out = (
        sample[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if held_out.all() or not held_out.any():
        raise ValueError(
            "The examples hold too few candidate spans to fit and calibrate a model."
        )
    features = np.stack(sample["features"].to_numpy())

    trees = fit_trees(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = sigmoid(trees.margins(features))
    held_out_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    return PiiModel(
        trees,
        {
            kind: _threshold_for_precision(probabilities[mask], labels[mask], precision)
            for kind, mask in held_out_masks.items()
        },
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Scan the full text of every row and replace detected PII with placeholders such as `[EMAIL]`.

    Returns `doc_id`, which may be null or duplicated; `spans`, sorted by kind and start, each with `kind`,
    code point offsets `start` and `end`, `certain` and the probability `chance`; and the redacted `text`.
    A candidate covered by certain or higher-probability spans is dropped, with ties going to the earlier
    span. A null text stays null. Null and empty texts have no spans. Other columns are ignored.
    """
    detections = docs.select(
        "doc_id",
        "text",
        apply_text_udf(
            partial(_detect_and_redact, model=model), _FINDINGS_SCHEMA
        ).alias("found"),
    )
    return detections.select(
        "doc_id", "found.spans", F.coalesce("found.redacted", "text").alias("text")
    )


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches `precision`, or 1.0 if none does."""
    for threshold in (0.5, *np.sort(probabilities[probabilities > 0.5])):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _iter_trigger_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for each line that matches `TRIGGER_PATTERN`."""
    trigger, end = re.compile(TRIGGER_PATTERN), 0
    while match := trigger.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        yield start, text[start:end]


def _labelled_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts, rows in iter_text_batches(batches):
        candidates, columns = [], (texts.strings, rows["spans"], rows["held_out"])
        for text, spans, held_out in zip(*(column.to_pylist() for column in columns)):
            true_spans = {
                (span["kind"], span["start"], span["end"]) for span in spans or []
            }
            candidates += [
                (
                    span.kind,
                    extract_span_features(line, span),
                    (span.kind, offset + span.start, offset + span.end) in true_spans,
                    held_out,
                )
                for offset, line in _iter_trigger_lines(text)
                for span in find_candidate_spans(line)
            ]
        if candidates:
            yield dict(
                zip(
                    ("kind", "features", "label", "held_out"),
                    map(list, zip(*candidates)),
                )
            )


def _detect_and_redact(texts: TextBatch, model: PiiModel) -> Columns:
    """Return each text's findings and its redacted text, which is null if there are no findings."""
    triggered_rows = np.flatnonzero(
        pc.match_substring_regex(texts.strings, TRIGGER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    text_by_row = dict(
        zip(triggered_rows.tolist(), texts.strings.take(triggered_rows).to_pylist())
    )
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    candidates, features = [], []
    for row, text in text_by_row.items():
        for offset, line in _iter_trigger_lines(text):
            strict_spans = set(find_strict_spans(line))
            findings[row] += [
                Finding(kind, offset + start, offset + end, True, 1.0)
                for kind, start, end in strict_spans
            ]
            for span in set(find_candidate_spans(line)) - strict_spans:
                candidates.append(
                    (row, span.kind, offset + span.start, offset + span.end)
                )
                features.append(extract_span_features(line, span))

    probabilities = (
        sigmoid(model.trees.margins(np.array(features))).tolist() if features else []
    )
    for (row, kind, start, end), probability in zip(candidates, probabilities):
        if probability >= model.thresholds[kind]:
            findings[row].append(Finding(kind, start, end, False, probability))
    spans = [_drop_covered_findings(row_findings) for row_findings in findings]
    return {
        "spans": spans,
        "redacted": [
            _redact_text(text_by_row[row], row_spans) if row_spans else None
            for row, row_spans in enumerate(spans)
        ],
    }


def _drop_covered_findings(findings: Sequence[Finding]) -> list[Finding]:
    retained = []
    covered = np.zeros(max((finding.end for finding in findings), default=0), bool)
    for finding in sorted(
        findings, key=lambda f: (not f.certain, -f.chance, f.start, f)
    ):
        if finding.certain or not covered[finding.start : finding.end].all():
            covered[finding.start : finding.end] = True
            retained.append(finding)
    return sorted(retained, key=lambda f: (KINDS.index(f.kind), f.start, f.end))


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    """Replace each run of overlapping findings with a single placeholder."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
