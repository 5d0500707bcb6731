"""Tests for every operator and stage with empty input, null IDs, duplicate rows and conflicting column names."""

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loafcast.llm import class_lm, language_id, pii, quality, queries
from loafcast.llm.decontamination import find_contamination
from loafcast.llm.jaccard_join import jaccard_components
from loafcast.llm.line_dedup import deduplicate_lines
from loafcast.llm.packing import pack_documents
from loafcast.llm.pii_examples import generate_synthetic_examples
from loafcast.llm.substring_dedup import remove_repeats
from loafcast.llm.url_filter import filter_urls
from tests.llm.samples import CONFLICTING_COLUMNS, random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, submit_checks

TWICE, SHARED, LEAKED = (random_text(Random(seed), 100) for seed in range(3))
ROWS = [
    (1, TWICE, "north"),
    (1, TWICE, "north"),
    (None, SHARED, "north"),
    (2, SHARED, None),
    (2, LEAKED, "north"),
]
ROWS += [(3, None, "north")]


def benchmark_for(docs):
    return create_df(
        docs.sparkSession, [(None, LEAKED), (1, None)], "item_id long, text string"
    )


def judged_urls(docs):
    pages_df = docs.withColumns(
        {
            "page_id": F.col("doc_id"),
            "url": F.concat(F.lit("x://"), "lang", F.lit(".com/de/")),
        }
    )
    result_df = filter_urls(
        pages_df.withColumnRenamed("text", "html"), queries.URL_RULES
    )
    return result_df.withColumnRenamed("page_id", "doc_id")


# Each entry holds the operator, a SQL expression on its output, and the expected value for each row in ROWS.
OPERATORS = {
    "urls": (judged_urls, "verdict = 'block'", [True, True, True, False, True, True]),
    "overlaps": (
        lambda docs: find_contamination(docs, benchmark_for(docs)),
        "contaminated",
        [0, 0, 0, 0, 1, 0],
    ),
    "pii": (
        lambda docs: pii.redact_pii(
            docs, pii.fit_pii_model(generate_synthetic_examples(docs, 300))
        ),
        "size(spans)",
        [0] * 6,
    ),
    "substrings": (remove_repeats, "size(spans)", [1, 1, 1, 1, 0, 0]),
    "likelihood": (
        lambda docs: class_lm.score_texts(docs, class_lm.fit_class_model(docs)),
        "n_known",
        [101] * 5 + [1],
    ),
    "quality": (
        lambda docs: quality.evaluate_quality(docs, quality.fit_log_ratios(docs, docs)),
        "kept",
        [1] * 5 + [0],
    ),
    "languages": (
        lambda docs: language_id.identify_languages(
            docs, language_id.fit_language_model(docs)
        ),
        "lang_pred",
        ["north"] * 5 + ["und"],
    ),
    "jaccard": (jaccard_components, "component_id", [1, 1, None, None, 2, 3]),
    "lines": (deduplicate_lines, "text", [TWICE, TWICE, SHARED, "", LEAKED, None]),
}

# Indices into ROWS of the rows that each stage should retain.
EXPECTED_KEPT_ROWS = {
    "language_id": [0, 1, 2, 3, 4],
    "line_dedup": [0, 1, 2, 4, 5],
    "jaccard_join": [0, 2, 4, 5],
    "decontamination": [0, 1, 2, 3, 5],
}


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


def check_operator(spark, name):
    operator, expression, expected_values = OPERATORS[name]
    result_df = operator(table(spark, ROWS))
    assert_same_rows(
        result_df.selectExpr("doc_id", expression),
        [(row[0], value) for row, value in zip(ROWS, expected_values)],
    )
    empty_result_df = operator(table(spark, []))
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


def check_stage(spark, name, data_dir):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = table(spark, ROWS)
    result_df = stage(spark, docs, data_dir)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df,
        [
            (*ROWS[i], *["ours"] * len(CONFLICTING_COLUMNS))
            for i in EXPECTED_KEPT_ROWS[name]
        ],
    )
    assert stage(spark, table(spark, []), data_dir).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    benchmark_for(table(spark, [])).write.parquet(f"{data_dir}/benchmark.parquet")

    def run_check(name):
        return (
            check_stage(spark, name, data_dir)
            if name in EXPECTED_KEPT_ROWS
            else check_operator(spark, name)
        )

    yield from submit_checks(request, run_check)


@pytest.mark.parametrize("name", [*OPERATORS, *EXPECTED_KEPT_ROWS])
def test_handles_edge_case_and_empty_inputs(checks, name):
    checks[name].result()


def test_packing_deduplicates_rows_and_handles_empty_input(spark):
    packed_df = corpus_pipeline.pack_sequences(
        spark, table(spark, ROWS), ""
    ).selectExpr("doc_id", "length > 1")
    assert_same_rows(
        packed_df, [(1, True), (None, True), (2, True), (2, True), (3, False)]
    )
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME))
    assert pack_documents(table(spark, []), tokenizer_path).collect() == []
