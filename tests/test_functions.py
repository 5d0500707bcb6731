"""Tests for column expressions and daily business rules, using manually calculated expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from loafcast.functions import dates, numbers, text
from loafcast.operators.holidays import holiday_calendar, with_open_date
from loafcast.operators.sales import with_net_sales
from loafcast.sources.inputs import SCHEMAS
from tests.samples import DAILY, HOLIDAY_RULES, INFINITY, NAN, SLICED
from tests.support import assert_same_rows, create_df


def evaluate(spark, column_fn, data_type, values):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2021-7-4",
        "04.07.2021",
        "2021-07-04x",
        " 2021-07-04",
        "1899-12-31",
        "2100-01-01",
    ]
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "1900-01-01T9": date(1900, 1, 1),
        "2099-12-31 x": date(2099, 12, 31),
    }
    assert_maps(
        spark,
        text.parse_day,
        "string",
        {**dict.fromkeys([*invalid, "", None]), **valid},
    )


def test_parse_quantity_accepts_only_plain_decimals(spark):
    invalid = ["1,5", "3 kg", "1e3", ".5", "5.", " 5", "NaN", "1" * 16, None]
    assert_maps(
        spark,
        text.parse_quantity,
        "string",
        {**dict.fromkeys(invalid), "-2.50": -2.5, "+007": 7.0},
    )


def test_missing_markers_match_exactly(spark):
    unchanged = {value: value for value in ("na", "NA ", "Null", "0")}
    cases = {
        **dict.fromkeys(["", "NA", "N/A", "NULL", "null", "NaN", None]),
        **unchanged,
    }
    assert_maps(spark, lambda _: text.missing_to_null("value"), "string", cases)


def test_to_whole_rounds_half_to_even_and_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark, numbers.to_whole, "double", [0.5, 1.5, 2.5, -1.5, -0.3, -0.0]
    )
    assert list(map(str, rounded)) == ["0.0", "2.0", "2.0", "-2.0", "0.0", "0.0"]


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, numbers.finite_or_null, "double", [NAN, INFINITY, -INFINITY, -1.0]
    ) == [None] * 3 + [-1]


def test_row_stddev_is_numerically_stable_for_constant_and_large_values(spark):
    columns = list("abcdefg")
    rows = [range(1, 8), [10.3] * 7, [1e12 + offset for offset in range(7)]]
    df = create_df(spark, rows, ", ".join(f"{column} double" for column in columns))
    stddevs = [row[0] for row in df.select(numbers.row_stddev(columns)).collect()]
    assert stddevs == [pytest.approx(2.160247), 0.0, pytest.approx(2.160247)]


def test_season_name_changes_on_season_start_dates(spark):
    days = [
        (1, 1),
        (3, 19),
        (3, 20),
        (6, 20),
        (6, 21),
        (9, 22),
        (9, 23),
        (12, 20),
        (12, 21),
    ]
    seasons = evaluate(
        spark,
        lambda _: dates.season_name("value"),
        "date",
        [date(2021, *day) for day in days],
    )
    assert seasons == [
        "winter",
        "winter",
        "spring",
        "spring",
        "summer",
        "summer",
        "autumn",
        "autumn",
        "winter",
    ]


def test_week_in_month_starts_week_two_on_day_seven(spark):
    days = [date(2021, 1, day) for day in (1, 6, 7, 27, 28, 31)]
    assert evaluate(spark, dates.week_in_month, "date", days) == [1, 1, 2, 4, 5, 5]


def test_orthodox_easter(spark):
    sundays = [
        date(1900, 4, 22),
        date(2018, 4, 8),
        date(2019, 4, 28),
        date(2020, 4, 19),
        date(2021, 5, 2),
    ]
    assert_maps(
        spark, dates.orthodox_easter, "int", {sunday.year: sunday for sunday in sundays}
    )


def test_project_date_moves_overdue_delivery_to_next_day(spark):
    def project(gap):
        return dates.project_date(
            F.lit(date(2021, 6, 7)), gap, F.lit(date(2021, 6, 10))
        )

    tomorrow = date(2021, 6, 11)
    assert_maps(
        spark,
        project,
        "double",
        {-1: tomorrow, 3: tomorrow, 4: tomorrow, 5: date(2021, 6, 12), None: None},
    )


def test_minutes_since_ignores_dst_and_rounds_down(spark):
    cases = {
        datetime(2021, 3, 28, 2, 30, 59): 150,
        datetime(2021, 3, 29): 1440,
        datetime(2021, 3, 27, 23, 59, 1): -1,
    }
    assert_maps(
        spark,
        lambda ts: dates.minutes_since(F.lit(date(2021, 3, 28)), ts),
        "timestamp_ntz",
        cases,
    )


def test_net_sales_corrections_and_uplift(spark):
    # Inputs: deliveries, booked returns, category. Expected: returns, sale, sale without uplift.
    cases = [
        (10, None, DAILY, 0, 10.3, 10),
        (10, 0.5, DAILY, 0, 10.3, 10),
        (10, -2, SLICED, 0, 10.4, 10),
        (10, 1, SLICED, 1, 9.36, 9),
        (10, 10, DAILY, 10, 10.3, 10),
        (10, 12, SLICED, 12, 10.4, 10),
        (0, None, DAILY, 0, 0, 0),
        (-5, None, DAILY, 0, -5.15, -5),
    ]
    schema = "deliveries double, booked_returns double, category_description string"
    assert_same_rows(
        with_net_sales(create_df(spark, [case[:3] for case in cases], schema)), cases
    )


def test_open_date_skips_consecutive_holidays_but_not_weekends(spark):
    cases = {
        date(2018, 1, 1): date(2018, 1, 3),
        date(2018, 4, 6): date(2018, 4, 10),
        date(2018, 6, 10): date(2018, 6, 10),
        date(2018, 11, 11): date(2018, 11, 13),
        date(2021, 4, 30): date(2021, 5, 5),
        None: None,
    }
    calendar_df = holiday_calendar(
        create_df(spark, HOLIDAY_RULES, SCHEMAS["holiday_rules"])
    )
    days_df = create_df(spark, [(day,) for day in cases], "day date")
    assert_same_rows(with_open_date(days_df, calendar_df, "day", "open"), cases.items())


def test_holiday_calendar_ignores_rules_without_date(spark):
    rules_df = create_df(
        spark, [(1, "No date", None, None, None, True)], SCHEMAS["holiday_rules"]
    )
    assert holiday_calendar(rules_df).collect() == []
