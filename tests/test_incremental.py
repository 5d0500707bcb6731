"""Tests that merges and upserts match a full recompute regardless of batching, reruns or interruptions."""

from datetime import date, datetime

import pytest
from loafcast.operators.features import recent_history
from loafcast.plans import catalog, loading, publishing
from loafcast.settings import SERIES_KEY
from loafcast.sources.tables import KeyedTable
from tests import samples
from tests.support import assert_matches_reference_sql, assert_same_rows


def test_catalog_backfill_inserts_updates_and_deletes_full_product_history(
    spark, tmp_path
):
    days = samples.days_from(date(2021, 1, 1), 61)
    deliveries = [
        samples.line("a", f"P{i}", day, 10.0) for i in range(4) for day in days
    ]
    changes = [
        ("P1", "Sliced rye", samples.DAILY),
        ("P2", "Brown loaf", "Cakes"),
        ("P3", "New", samples.SLICED),
    ]
    update_csv = "\n".join(
        map(
            ",".join,
            [("procut_code", "product_name", "category_description"), *changes],
        )
    )
    data_dir, recompute_dir = (
        samples.write_tables(
            tmp_path / name,
            deliveries=deliveries,
            product_returns=[],
            product_catalog=products,
        )
        for name, products in (
            ("data", samples.CATALOG),
            ("rerun", [samples.CATALOG[0], *changes]),
        )
    )
    samples.write_tables(
        data_dir, catalog_files=[("update.csv", datetime(2022, 1, 1), update_csv)]
    )
    table = KeyedTable(spark, tmp_path / "catalog_sales", SERIES_KEY)

    for _ in range(2):
        result_df = catalog.backfill_catalog_changes(spark, data_dir, tmp_path)
        assert len(table.writes()) == 2
    assert_same_rows(table.read(), loading.prepare_daily_sales(spark, recompute_dir))
    assert_same_rows(
        result_df.groupBy(
            "product_id", "deliveries", "previous_sale", "sale", "change_type"
        ).count(),
        [
            ("P0", 10, 10.3, 10.3, "unchanged", 61),
            ("P1", 10, 10.4, 10.3, "updated", 61),
            ("P2", 10, 10.3, None, "deleted", 61),
            ("P3", 10, None, 10.4, "inserted", 61),
        ],
    )


def test_forecast_upsert_is_idempotent_and_order_independent(
    spark, dirty_dir, tmp_path
):
    scores = samples.read_table(dirty_dir, "past_scores")
    static_tables = {
        name: samples.read_table(dirty_dir, name)
        for name in ("deliveries", "product_catalog", "holiday_rules")
    }
    run_dates = sorted(set(scores["as_of"].to_pylist()))
    for batch_index, batch_dates in enumerate(
        [run_dates[-1:], run_dates[::2], run_dates[:-1]]
    ):
        batch = scores.filter(
            [as_of in batch_dates for as_of in scores["as_of"].to_pylist()]
        )
        data_dir = samples.write_tables(
            tmp_path / f"data{batch_index}", past_scores=batch, **static_tables
        )
        forecast_df = publishing.upsert_current_forecast(
            spark, data_dir, tmp_path / "output"
        )
    assert_matches_reference_sql(forecast_df, "upsert_current_forecast", dirty_dir)
