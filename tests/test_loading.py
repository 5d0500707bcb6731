"""Tests for loading from tables and text files, including quarantine of invalid records."""

import csv
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loafcast.history import ExportedHistory, History
from loafcast.plans import loading
from loafcast.plans.features import holiday_calendar
from loafcast.settings import SERIES_DAY_KEY, SalesRules
from loafcast.sources.inputs import InputError
from loafcast.sources.tables import Table
from tests import samples
from tests.support import (
    assert_same_rows,
    run_reference_sql_as_pandas,
    get_physical_plan,
    sorted_rows,
    read_output_table,
)

ALL_SERIES_RULES = SalesRules(more_dates_than=0)

# Synthetic exports that reproduce the data quality issues found in real ones.
DELIVERIES = """C1|007|2018-01-03|A10|12
C2|007|03.01.2018|A10|3|
C1|7|2018-01-03|020|5.5
|007|2018-01-04|A10|9
NA|007|2018-01-04|A10|9
C1|007|2018-01-04|A10|nine
C1|007|2018-01-04|C30|4
C1|007|2018-01-04|D40|4
C1|007|2018-01-04|20|4
"""
RETURNS = 'C1|007|2018-01-03|A10|2|\r\nC1|007|2018-01-03|A10|2\r\nC1|"007"|2018-01-03|A10|"1"\r\n'
CATALOG = """\ufeffcategory_description,procut_code,product_name
Dnevni hleb,A10,"White, loaf"
Rezani hlebovi,020,Sliced rye
Other,C30,Croissant
Dnevni hleb,D40,
"""


@pytest.fixture
def exports(tmp_path):
    for name, content in (
        ("deliveries.csv", DELIVERIES),
        ("returns.csv", RETURNS),
        ("catalog.csv", CATALOG),
    ):
        (tmp_path / name).write_bytes(content.encode())
    return tmp_path


def test_csv_load_preserves_string_ids_and_drops_invalid_rows(spark, exports):
    day = date(2018, 1, 3)
    assert_same_rows(
        loading.daily_sales_from_files(
            spark, str(exports), rules=ALL_SERIES_RULES, date_format="dd.MM.yyyy"
        ),
        [("007", "A10", day, 15, 5, 10.3, 10), ("7", "020", day, 5.5, 0, 5.72, 5.5)],
    )


def test_rejects_catalog_with_unclosed_quote(spark, exports):
    (exports / "catalog.csv").write_text(CATALOG.replace("Sliced rye", '"Sliced rye'))
    with pytest.raises(InputError, match="never closed"):
        loading.daily_sales_from_files(spark, str(exports))


def test_loads_holidays_from_stored_calendar_rules_or_defaults(
    spark, data_root, tmp_path
):
    default_df = History(spark, str(tmp_path)).calendar.drop("holiday_name")
    assert_same_rows(
        default_df,
        History(spark, str(data_root / "sf0.001")).calendar.drop("holiday_name"),
    )

    rules_dir = samples.write_tables(
        tmp_path / "rules", holiday_rules=[(1, "Bread Day", 10, 16, None, False)]
    )
    holiday_calendar(spark, rules_dir, tmp_path)
    assert_same_rows(
        History(spark, str(tmp_path)).calendar.groupBy("holiday_name").count(),
        [("Bread Day", 200)],
    )


def test_error_names_missing_file_or_column(spark, exports):
    with pytest.raises(InputError, match="elsewhere.csv does not exist"):
        loading.daily_sales_from_files(
            spark, str(exports), returns_file="elsewhere.csv"
        )
    (exports / "catalog.csv").write_text("procut_code,product_name\nA10,Loaf\n")
    with pytest.raises(InputError, match="category_description is absent"):
        loading.daily_sales_from_files(spark, str(exports))


def test_rejects_numeric_ids(spark, tmp_path):
    lines = samples.make_arrow_table("deliveries", []).set_column(
        1, "delivery_point_id", pa.array([], pa.int64())
    )
    data_dir = samples.write_tables(
        tmp_path, deliveries=lines, product_returns=[], product_catalog=samples.CATALOG
    )
    with pytest.raises(InputError, match="delivery_point_id is bigint, not string"):
        loading.load_movements(spark, data_dir)


def test_loading_reports_conflicts_and_quarantines_bad_dates(
    spark, dirty_dir, tmp_path
):
    loading.load_movements(spark, dirty_dir, tmp_path)
    counts = (
        run_reference_sql_as_pandas("load_audit", dirty_dir)
        .groupby(["outcome", "kind"])
        .line_count.sum()
    )
    conflicts = run_reference_sql_as_pandas("catalog_key_check", dirty_dir).query(
        "status == 'conflicting'"
    )

    assert (
        read_output_table(spark, tmp_path, "kept_deliveries").count()
        == counts["kept", "delivery"]
    )
    assert (
        read_output_table(spark, tmp_path, "kept_returns").count()
        == counts["kept", "return"]
    )
    quarantined_dates = [
        row.date for row in read_output_table(spark, tmp_path, "quarantine").collect()
    ]
    assert (
        len(quarantined_dates) == counts["bad_date"].sum()
        and "2021-02-29" in quarantined_dates
    )
    conflict_counts_df = (
        read_output_table(spark, tmp_path, "conflicting_products")
        .groupBy("product_id")
        .count()
    )
    assert_same_rows(conflict_counts_df, zip(conflicts.product_id, conflicts.versions))


def test_daily_sales_are_written_sorted_and_overwritten_on_rerun_with_new_rules(
    spark, dirty_dir, tmp_path
):
    loading.prepare_daily_sales(spark, dirty_dir, tmp_path)
    (write,) = Table(spark, tmp_path / "daily_sales").writes()
    written_keys = pq.read_table(write.path, columns=SERIES_DAY_KEY)
    assert [tuple(row.values()) for row in written_keys.to_pylist()] == sorted_rows(
        written_keys
    )

    rules = SalesRules(
        categories=(samples.DAILY + " ",),
        more_dates_than=0,
        uplifts={},
        default_uplift=2,
    )
    loading.prepare_daily_sales(spark, dirty_dir, tmp_path, rules=rules)
    sales_df = read_output_table(spark, tmp_path, "daily_sales")
    assert_same_rows(
        sales_df.where("delivery_point_id LIKE 'T%'"),
        [("T1", "P7", date(2021, 3, 1), 3, 0, 6, 3)],
    )


def test_feed_load_routes_lines_to_movements_or_quarantine_idempotently(
    spark, dirty_dir, tmp_path
):
    for _ in range(2):
        loading.read_movement_files(spark, dirty_dir, tmp_path)
    is_valid = (
        run_reference_sql_as_pandas("read_movement_files", dirty_dir).status == "ok"
    )

    assert read_output_table(spark, tmp_path, "movements").count() == is_valid.sum()
    rejected = sorted_rows(
        read_output_table(spark, tmp_path, "quarantine").select("raw_line", "status")
    )
    assert len(rejected) == (~is_valid).sum()
    assert {
        ("C0|T1|2022-01-03|P0|1||", "extra_fields"),
        ("C0|T1|NULL|P0|x", "missing_field"),
    } < set(rejected)


def test_corrupt_records_reuse_the_unclosed_quote_scan(spark, exports):
    (exports / "deliveries.csv").write_text(f"C1|7|2018\n{DELIVERIES}")
    files = {
        f"{name}_file": f"{name}.csv" for name in ("deliveries", "returns", "catalog")
    }
    corrupt_df = ExportedHistory(
        spark, str(exports), **files, multi_line=True
    ).broken_records()
    assert "FileScan csv" not in get_physical_plan(corrupt_df)
    assert [row.broken_record for row in corrupt_df.collect()] == ["C1|7|2018"]
