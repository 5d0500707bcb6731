"""Tests for the queries and the pipeline on the sample corpus."""

from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loafcast.llm import queries
from loafcast.session import shared_folder
from tests.llm import brute_force
from tests.llm.samples import random_text
from tests.support import assert_same_rows, to_pandas, create_df, stopping_at


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pandas().set_index("doc_id")


def test_pii_counts_and_hashes_match_brute_force(spark, folder, docs):
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == len(docs) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.well_formed_spans(docs.text[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)


def test_substring_dedup_counts_and_hashes_match_brute_force(spark, folder, docs):
    sizes = docs.text.str.encode("utf-8").str.len()
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
            docs.text.to_dict(), 400
        ).items()
    ]
    assert_same_rows(queries.repeated_substrings(spark, folder), expected)


def test_class_model_beats_baseline_on_held_out_texts(spark, folder):
    scores = to_pandas(queries.text_likelihoods(spark, folder))
    assert list(scores.held_out) == [
        crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_language_id_is_accurate_on_held_out_texts(spark, folder, docs):
    predictions = to_pandas(queries.document_languages(spark, folder)).join(
        docs, "doc_id"
    )
    assert list(predictions.held_out) == [
        crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.95


def test_quality_filter_agrees_with_held_out_labels(spark, data_root, tmp_path):
    labels_df = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    labels_df.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.01" / "documents.parquet"
    )
    predictions_df = queries.quality_verdicts(spark, str(tmp_path)).join(
        labels_df, "doc_id"
    )
    retention_by_label = (
        to_pandas(predictions_df.where("doc_id % 2 = 1 AND NOT base_failed"))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.3


@pytest.fixture
def clean_pieces(spark, tmp_path):
    """Write a corpus in which each stage has something to remove, and return the expected packed output."""
    rng = Random(12)
    clean_texts = [random_text(rng, 120) for _ in range(20)]
    benchmark_item = random_text(rng, 20)
    footer = random_text(rng, 9)
    near_duplicate = clean_texts[1].replace(" ", "\n", 1) + " end"
    contaminated = f"{random_text(rng, 50)} {benchmark_item}"
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts),
        "12 34",
        f"{clean_texts[0]}!",
        near_duplicate,
        contaminated,
    ]
    corpus_df = create_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).selectExpr("*", "'north' AS lang")
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [(0, benchmark_item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return queries.packed_pieces(
        create_df(
            spark, enumerate([texts[0], *clean_texts[1:]]), "doc_id long, text string"
        )
    )


def test_pipeline_applies_every_stage_and_cleans_up_scratch_files(
    spark, tmp_path, clean_pieces
):
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"), "loafcast")
    existing_paths = set(scratch_dir.glob("*"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
    assert_same_rows(packed_df, clean_pieces)


def test_resumed_pipeline_skips_completed_stages(spark, tmp_path, clean_pieces, capsys):
    args = [str(tmp_path), str(tmp_path / "output")]
    with stopping_at("decontamination"):
        corpus_pipeline.main(args)
    corpus_pipeline.main(args)
    stage_names, row_counts, output_dirs = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )

    assert list(map(int, row_counts[:4])) == [23, 22, 21, 20]
    assert [
        len(list(tmp_path.glob(f"output/*/{name}/*/*"))) for name in stage_names
    ] == [1, 1, 1, 2, 1]
    assert_same_rows(spark.read.parquet(output_dirs[-1]), clean_pieces)


@pytest.mark.parametrize("changed", ["documents", "benchmark"])
def test_new_input_files_trigger_full_rerun(spark, tmp_path, monkeypatch, changed):
    def append_row(table_name):
        spark.range(1).write.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")

    def run_and_count_rows():
        return (
            corpus_pipeline.run_resumably(
                spark, str(tmp_path), str(tmp_path / "output")
            )["copy"]
            .read()
            .count()
        )

    copy_stage = (
        "copy",
        lambda session, _, folder: queries.read_table(session, folder, changed),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [copy_stage])
    append_row("documents")
    append_row("benchmark")
    assert run_and_count_rows() == 1
    append_row(changed)
    assert run_and_count_rows() == 2
