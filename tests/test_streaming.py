"""Tests that streaming output matches batch output regardless of arrival order, micro-batch boundaries or restarts."""

import os
from pathlib import Path

import pyarrow as pa
import pytest

from loafcast.sources.inputs import InputError
from loafcast.streaming import feed, series, totals
from loafcast.streaming.batches import STATE_SETTINGS
from tests import samples
from tests.support import (
    assert_matches_reference_sql,
    run_reference_sql_as_pandas,
    read_output_table,
)

STREAMED_TABLES = ["deliveries", "product_returns", "movement_feed"]

# Maps each streaming job to the table whose write is interrupted to simulate a failure.
STREAMS = {
    totals.stream_daily_totals: "product_totals",
    totals.stream_daily_sales: "live_sales",
    totals.stream_return_rate_windows: "return_rates",
    totals.stream_repeated_lines: "repeated_lines",
    series.stream_series_history: "recent_days",
    series.stream_supply_spells: "supply_spells",
    series.stream_frequent_series: "known_dates",
    feed.stream_movement_files: "received",
}


def test_redelivered_file_with_old_mtime_adds_only_new_lines(
    spark, dirty_dir, tmp_path
):
    lines = samples.read_table(dirty_dir, "movement_feed")
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    feed.stream_movement_files(
        spark, samples.write_tables(data_dir, movement_feed=lines[:500]), output_dir
    )
    samples.write_tables(data_dir, movement_feed=lines)
    os.utime(Path(data_dir, "movement_feed.parquet", "part1.parquet"), (1e9, 1e9))

    assert_matches_reference_sql(
        feed.stream_movement_files(spark, str(data_dir), output_dir),
        "stream_movement_files",
        dirty_dir,
    )
    expected = run_reference_sql_as_pandas("stream_movement_files", dirty_dir)
    assert (
        read_output_table(spark, output_dir, "movements").count()
        == expected.ok_lines.sum()
    )
    assert (
        read_output_table(spark, output_dir, "quarantine").count()
        == expected.rejected_lines.sum()
    )


def test_streams_single_file_table_and_restores_session_state(spark, data_root):
    original_conf = [spark.conf.get(key, None) for key in STATE_SETTINGS]
    result_df = totals.stream_daily_totals(spark, str(data_root / "sf0.001"))

    assert_matches_reference_sql(
        result_df, "stream_daily_totals", data_root / "sf0.001"
    )
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == original_conf
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("column", "problem"),
    [("pieces", "is absent"), ("quantity", "is string, not double")],
)
def test_schema_mismatch_in_one_file_fails_stream_before_processing(
    spark, tmp_path, column, problem
):
    lines = samples.make_arrow_table("deliveries", samples.patterned_deliveries()[:2])
    data_dir = samples.write_tables(tmp_path / "da ta", deliveries=lines)
    samples.write_tables(
        data_dir, deliveries=lines.set_column(4, column, pa.array(["1", "2"]))
    )
    with pytest.raises(InputError, match=f"column quantity {problem}.*part1"):
        totals.stream_repeated_lines(spark, data_dir, tmp_path / "output")
    assert not (tmp_path / "output").exists()
