"""Tests for persisted tables and the shared directory used as their default location."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from loafcast.session import (
    cache_in_scope,
    materialize,
    releases_scratch,
    shared_folder,
    work_folder,
)
from loafcast.sources import filesystem, tables
from loafcast.sources.tables import KeyedTable, MonthlyTable, RunTable, Table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_df,
    stopping_at,
    watching_writes,
    written_plans,
)

SCHEMA = "key string, value int"


def test_replace_preserves_existing_readers_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    table = Table(spark, tmp_path)
    original_df = table.replace(create_df(spark, [("a", 1)], SCHEMA))
    table.replace(original_df.withColumn("value", original_df.value + 1))

    assert_same_rows(Table(spark, tmp_path).read(), [("a", 2)])
    assert_same_rows(original_df, [("a", 1)])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_uncommitted_write_is_invisible_and_tagged_append_is_idempotent(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "log", SCHEMA)
    df = create_df(spark, [("a", 1)], SCHEMA)
    with stopping_at("log"):
        table.append(df, "batch0")
    assert not table.exists() and table.read().isEmpty()

    table.append(df, "batch0")
    table.append(df, "batch0")
    assert_same_rows(table.read(), [("a", 1)])


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        Table(spark, tmp_path / "absent").read()


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], compact_after=3)
    expected = {}
    for batch in (
        {"a": [1], "b": [1, 2], "d": [1]},
        {"b": [3]},
        {"b": [4, 5], "c": [1]},
        {"a": [6]},
        {"c": [7]},
    ):
        table.upsert(
            create_df(
                spark, [(key, value) for key in batch for value in batch[key]], SCHEMA
            )
        )
        expected.update(batch)
        assert_same_rows(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )

    assert len(table.current_writes()) == 2
    assert_same_rows(
        table.upserted_since(table.writes()[0]),
        [("a", 6), ("b", 4), ("b", 5), ("c", 7)],
    )


def test_tombstone_row_deletes_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    for batch in ([("a", 1), ("b", 2)], [("a", None)]):
        table.upsert(create_df(spark, batch, SCHEMA))
    assert_same_rows(table.read(), [("b", 2)])


def test_compacts_only_month_partitions_over_threshold(spark, tmp_path):
    schema = "date date, value int"
    may = date(2021, 5, 31)
    june = date(2021, 6, 30)
    table = MonthlyTable(spark, tmp_path, ["date"], schema, compact_after=2)
    for batch in (
        [(may, 0), (june, 0), (june.replace(day=1), 9)],
        [(june, 1)],
        [(june, 2)],
        [],
        [(june, 3)],
    ):
        table.upsert(create_df(spark, batch, schema))

    assert_same_rows(table.read(), [(may, 0), (june.replace(day=1), 9), (june, 3)])
    assert_same_rows(table.read({"2021-05", "2030-01"}), [(may, 0)])
    assert [path.name for path in tmp_path.glob("*/*-full/month=*")] == [
        "month=2021-06"
    ]


def test_upsert_lists_only_latest_writes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], SCHEMA)
    for write_id in range(1, 1000):
        write_dir = (
            tmp_path
            / f"{write_id // tables.WRITES_PER_GROUP:04d}"
            / f"{write_id:06d}-full"
        )
        write_dir.mkdir(parents=True)
        (write_dir / "_SUCCESS").touch()
    table.upsert(create_df(spark, [("a", 1)], SCHEMA), "batch0")
    with patch.object(
        filesystem, "list_names", wraps=filesystem.list_names
    ) as list_names_spy:
        table.upsert(create_df(spark, [("a", 2)], SCHEMA), "batch1")
        assert_same_rows(table.read(), [("a", 2)])
    assert len({call.args[1] for call in list_names_spy.call_args_list}) == 2


def test_job_releases_its_scratch_files_and_caches_but_preserves_input(spark):
    intermediate_dfs = []

    @releases_scratch
    def run_job(df):
        intermediate_dfs.extend([materialize(df), cache_in_scope(df)])
        assert "InMemoryTableScan" in get_physical_plan(
            intermediate_dfs[1]
        ) and "InMemoryTableScan" not in get_physical_plan(df.alias("again"))
        return intermediate_dfs[0].union(intermediate_dfs[1])

    input_df = materialize(create_df(spark, [("a", 1)], SCHEMA))
    assert_same_rows(run_job(input_df).union(input_df), [("a", 1)] * 3)
    assert not filesystem.exists(spark, intermediate_dfs[0].inputFiles()[0])
    assert "InMemoryTableScan" not in get_physical_plan(
        intermediate_dfs[1].alias("again")
    )


def test_rewriting_run_overwrites_only_its_partition(spark, tmp_path):
    schema = "as_of date, value int"
    may = date(2021, 5, 31)
    june = date(2021, 6, 30)
    table = RunTable(spark, tmp_path, schema)
    table.append(create_df(spark, [(may, 1), (june, 2), (june, 3)], schema))
    table.append(create_df(spark, [(june, 4)], schema))

    assert_same_rows(table.read(), [(may, 1), (june, 4)])
    assert_same_rows(spark.read.parquet(table.run_folders()["2021-06-30"]), [(4,)])


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first_dir = work_folder(spark)
    second_dir = work_folder(spark)
    assert first_dir != second_dir and Path(first_dir).is_relative_to(
        shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_monthly_table_replace_avoids_shuffle_and_upsert_avoids_small_files(
    spark, tmp_path
):
    df = spark.range(0, 8, numPartitions=4).selectExpr(
        "date_add(date'2021-05-01', int(id)) AS date", "id AS value"
    )
    table = MonthlyTable(spark, tmp_path, ["date"], df.schema)
    with watching_writes(), written_plans() as plans:
        table.replace(df)
    table.upsert(df)

    assert "Exchange" not in plans[0]
    assert len(list(tmp_path.glob("*/*-changes/month=2021-05/*.parquet"))) == 1
    assert_same_rows(table.read(), df)
