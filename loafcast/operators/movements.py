"""Validation and filtering of delivery and return lines.

A line is *valid* if it has all three IDs, a finite quantity and a parseable date. It is *kept* if its
product is also usable. Lines are not deduplicated, because identical deliveries can occur on one day.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.functions.dates import minutes_since
from loafcast.functions.numbers import finite_or_null, total
from loafcast.functions.text import is_missing, parse_day
from loafcast.operators.joins import join_dimension
from loafcast.settings import LINE_FIELDS, RUN_HOUR


def quantity_of(kind: str) -> Column:
    """Return the quantity for lines of the given kind, and null otherwise."""
    return F.expr(f"CASE WHEN kind = '{kind}' THEN quantity END")


def loaded_before_next_run(day: Column) -> Column:
    """Return whether a line was loaded before the run started on the morning after `day`."""
    return minutes_since(day, F.col("loaded_at")) < (24 + RUN_HOUR) * 60


def _has_missing_field() -> Column:
    missing_checks = [is_missing(name) for name in LINE_FIELDS if name != "quantity"]
    return reduce(or_, missing_checks, finite_or_null(F.col("quantity")).isNull())


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with `date` cast from string to date."""
    raw_date = F.col("date")
    return lines.where(
        ~_has_missing_field() & parse_day(raw_date).isNotNull()
    ).withColumn("date", raw_date.try_cast("date"))


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join lines to `products` on `product_id`."""
    return join_dimension(lines, products, ["product_id"], spread_by=LINE_FIELDS)


def kept_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the valid lines for usable products. Also supports streaming DataFrames."""
    return with_products(valid_lines(lines), products)


def undated_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines rejected only for an unparseable date, leaving `date` as a string."""
    return with_products(
        lines.where(~_has_missing_field() & parse_day(F.col("date")).isNull()), products
    )


def with_outcome(lines: DataFrame, classified_products: DataFrame) -> DataFrame:
    """Add each line's `outcome`: 'kept', or the first rejection reason that applies."""
    status = F.col("status")
    outcome = (
        F.when(_has_missing_field(), "missing_field")
        .when(status.isNull(), "unknown_product")
        .when(status == "conflicting", "conflicting_product")
        .when(status == "incomplete", "incomplete_product")
        .when(status == "other_category", "other_category")
        .when(parse_day(F.col("date")).isNull(), "bad_date")
        .otherwise("kept")
    )
    product_statuses = classified_products.select("product_id", "status")
    joined = join_dimension(
        lines, product_statuses, ["product_id"], "left", spread_by=LINE_FIELDS
    )
    return joined.select(*lines.columns, outcome.alias("outcome"))


def audit_lines(lines: DataFrame, classified_products: DataFrame) -> DataFrame:
    """Count lines and sum their finite quantities by kind, load month and outcome."""
    load_month = F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")
    return (
        with_outcome(lines, classified_products)
        .groupBy("kind", load_month, "outcome")
        .agg(
            F.count("*").alias("line_count"),
            total(finite_or_null(F.col("quantity"))).alias("quantity"),
        )
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Group valid lines by all five fields and return each group's count and first and last load times."""
    return lines.groupBy(*LINE_FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def repeated_lines(counts: DataFrame) -> DataFrame:
    """Filter `line_counts` to duplicated lines and add the excess quantity from the extra copies."""
    return counts.where(F.col("copies") > 1).withColumn(
        "excess_quantity", F.col("quantity") * (F.col("copies") - 1)
    )
