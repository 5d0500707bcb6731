"""Holiday calendar generation and rolling dates forward past holidays.

A calendar covers two centuries with at most one row per day, regardless of the rules or the size of
the sales tables, so it is always broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loafcast.functions.dates import SUNDAY, orthodox_easter
from loafcast.session import create_small_df
from loafcast.settings import FIRST_YEAR, LAST_YEAR
from loafcast.sources.inputs import SCHEMAS

MAX_EASTER_OFFSET = 366

# Serbia's public holidays. `observed` marks those that get a substitute day when they fall on a Sunday.
SERBIAN_HOLIDAYS = (
    {"holiday_name": "New Year", "fixed_month": 1, "fixed_day": 1, "observed": True},
    {"holiday_name": "New Year", "fixed_month": 1, "fixed_day": 2, "observed": True},
    {
        "holiday_name": "Orthodox Christmas",
        "fixed_month": 1,
        "fixed_day": 7,
        "observed": False,
    },
    {
        "holiday_name": "Statehood Day",
        "fixed_month": 2,
        "fixed_day": 15,
        "observed": True,
    },
    {
        "holiday_name": "Statehood Day",
        "fixed_month": 2,
        "fixed_day": 16,
        "observed": True,
    },
    {"holiday_name": "Labour Day", "fixed_month": 5, "fixed_day": 1, "observed": True},
    {"holiday_name": "Labour Day", "fixed_month": 5, "fixed_day": 2, "observed": True},
    {
        "holiday_name": "Armistice Day",
        "fixed_month": 11,
        "fixed_day": 11,
        "observed": True,
    },
    {"holiday_name": "Good Friday", "easter_offset": -2, "observed": False},
    {"holiday_name": "Holy Saturday", "easter_offset": -1, "observed": False},
    {"holiday_name": "Easter Sunday", "easter_offset": 0, "observed": False},
    {"holiday_name": "Easter Monday", "easter_offset": 1, "observed": False},
)


def built_in_rules(spark: SparkSession) -> DataFrame:
    """Return `SERBIAN_HOLIDAYS` as a DataFrame of holiday rules."""
    rule_rows = [
        {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(SERBIAN_HOLIDAYS, 1)
    ]
    return create_small_df(spark, rule_rows, SCHEMAS["holiday_rules"])


def _expand_rules(rules: DataFrame) -> DataFrame:
    """Expand rules into one row per date; `carries_over` flags Sunday holidays that get a substitute day."""
    year = F.col("year")
    offset = F.col("easter_offset")
    movable_date = F.when(
        offset.between(-MAX_EASTER_OFFSET, MAX_EASTER_OFFSET),
        F.date_add(orthodox_easter(year), offset),
    )
    fixed_date = F.format_string("%d-%d-%d", year, "fixed_month", "fixed_day").try_cast(
        "date"
    )
    return (
        rules.withColumn(
            "year", F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR)))
        )
        .withColumn(
            "date", F.when(offset.isNotNull(), movable_date).otherwise(fixed_date)
        )
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.min_by("holiday_name", "rule_id").alias("holiday_name"),
            F.bool_or(F.col("observed") & (F.weekday("date") == SUNDAY)).alias(
                "carries_over"
            ),
        )
    )


def _group_consecutive_holidays(holidays: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Group each run of consecutive holidays into one row with its `days` and `next_open_date`.

    A 36-hour session gap covers the next day but not the one after, so each session ends on a non-holiday.
    """
    return (
        holidays.groupBy(
            F.session_window(F.col("date").cast("timestamp_ntz"), "36 hours")
        )
        .agg(
            F.collect_list(F.struct("date", "holiday_name")).alias("days"), *extra_aggs
        )
        .withColumn("next_open_date", F.col("session_window.end").cast("date"))
    )


def holiday_calendar(rules: DataFrame) -> DataFrame:
    """Expand holiday rules into `date`, `holiday_name` and `next_open_date`, one row per holiday.

    A rule specifies a fixed date or an offset from Orthodox Easter. An observed holiday on a Sunday adds
    an unnamed substitute holiday on the next date not covered by a rule. Weekends count as open days.
    """
    periods = _group_consecutive_holidays(
        _expand_rules(rules), F.bool_or("carries_over").alias("extended")
    )
    substitute = F.struct(
        F.col("next_open_date").alias("date"),
        F.lit(None).cast("string").alias("holiday_name"),
    )
    holidays = periods.select(
        F.inline(
            F.when(F.col("extended"), F.array_append("days", substitute)).otherwise(
                F.col("days")
            )
        )
    )
    return _group_consecutive_holidays(holidays).select(
        F.inline("days"), "next_open_date"
    )


def with_holiday_flag(
    df: DataFrame, calendar: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, set to 1 if `date_col` is a holiday and 0 otherwise."""
    flags = calendar.select(F.col("date").alias(date_col), F.lit(1).alias(output_col))
    return df.join(F.broadcast(flags), date_col, "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(0))
    )


def with_open_date(
    df: DataFrame, calendar: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the first non-holiday date on or after `date_col`."""
    open_dates = calendar.select(
        F.col("date").alias(date_col), F.col("next_open_date").alias(output_col)
    )
    return df.join(F.broadcast(open_dates), date_col, "left").withColumn(
        output_col, F.coalesce(output_col, date_col)
    )
