"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loafcast.llm.corpus import step_settings, store
from loafcast.llm.decontamination import drop_contaminated
from loafcast.llm.jaccard_join import drop_near_duplicates
from loafcast.llm.language_id import fit_language_model, filter_by_language_score
from loafcast.llm.line_dedup import drop_repeated_lines
from loafcast.llm.queries import packed_pieces, read_table
from loafcast.session import releases_scratch, scratch_scope
from loafcast.sources import filesystem
from loafcast.sources.tables import Table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in `lang`.

    A document's own `lang` may be null. If `lang` is null in every row, only texts without letters are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left with no words.

    Null and blank texts pass through unchanged, and duplicate rows are treated identically.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster. Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap an item in the `benchmark` table. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per segment of a 2,048-token sequence. A null text yields only the end token."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_resumably(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, Table]:
    """Like `run`, but save each stage's output under `output_dir` and return the tables by stage name.

    A run is keyed by a fingerprint of its input files. If they are unchanged, a rerun resumes from
    the first incomplete stage; otherwise it starts over in a new directory next to the earlier run.
    """
    input_hash = filesystem.fingerprint(
        spark, [f"{data_dir}/{name}.parquet" for name in ("documents", "benchmark")]
    )
    tables = {
        name: Table(spark, f"{output_dir}/{input_hash % 2**64:016x}/{name}")
        for name, _ in STAGES
    }
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(), step_settings(spark):
            docs = tables[name].read_or_build(partial(stage, spark, docs, data_dir))
    return tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many rows each stage left and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder that keeps the stages' results")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for name, table in run_resumably(
        spark, options.data_dir, options.output_dir
    ).items():
        print(name, table.read().count(), table.current_writes()[0].path, sep="\t")


if __name__ == "__main__":
    main()
