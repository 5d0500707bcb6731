"""Queries that run each operator with its default settings on a full table in a data directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loafcast.llm.class_lm import fit_class_model, score_texts
from loafcast.llm.decontamination import find_contamination
from loafcast.llm.jaccard_join import jaccard_components
from loafcast.llm.language_id import fit_language_model, identify_languages
from loafcast.llm.line_dedup import deduplicate_lines
from loafcast.llm.packing import pack_documents
from loafcast.llm.pii import fit_pii_model, redact_pii
from loafcast.llm.pii_examples import generate_synthetic_examples
from loafcast.llm.pii_spans import KINDS
from loafcast.llm.quality import fit_log_ratios, evaluate_quality
from loafcast.llm.substring_dedup import remove_repeats
from loafcast.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the host reputation propagated from them."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and count the matching items and overlapping words."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_overlap_words = F.expr(
        "aggregate(overlaps, 0L, (total, found) -> total + found.end_word - found.first_word)"
    )
    n_items = F.size("overlaps").cast("long")
    return contamination.select(
        "doc_id",
        "contaminated",
        n_items.alias("n_items"),
        n_overlap_words.alias("n_overlap_words"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a hash of the strict matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    strict_spans = F.filter("spans", lambda span: span.certain)
    digest = F.sha2(format_spans(strict_spans), 256).alias("base_sha256")
    redacted_docs = redact_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    return redacted_docs.select(
        "doc_id",
        *map(count_strict_spans, KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes of each document covered by repeated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class trigram model, holding out one seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality, using those with quality 1 in `labels` as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs,
        fit_log_ratios(
            docs, read_table(spark, data_dir, "labels").where("quality = 1")
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` with the byte-level tokenizer in `tokenizer_dir` (default `$TOKENIZER_DIR`) and checksum each chunk."""
    chunks = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "pattern",
        "token_ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus from each document."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
