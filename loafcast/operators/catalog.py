"""Product code validation and incremental catalog updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loafcast.functions.text import is_missing, missing_to_null
from loafcast.settings import BREAD_RULES, DELIVERY, RETURN, SalesRules

DESCRIPTION_COLUMNS = ["product_name", "category_description"]


def _with_valid_product_id(catalog: DataFrame) -> DataFrame:
    return catalog.withColumnRenamed("procut_code", "product_id").where(
        ~is_missing("product_id")
    )


def _deduplicate_by_key(records: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate records by key; `conflicting` flags keys whose records differ in name or category."""
    version = F.struct(*DESCRIPTION_COLUMNS)
    return (
        records.groupBy(*keys)
        .agg(F.min(version).alias("lowest"), F.max(version).alias("highest"))
        .select(
            *keys,
            *[
                missing_to_null(f"lowest.{name}").alias(name)
                for name in DESCRIPTION_COLUMNS
            ],
            F.expr("lowest <> highest AS conflicting"),
        )
    )


def classify_products(catalog: DataFrame, rules: SalesRules = BREAD_RULES) -> DataFrame:
    """Return one row per product code in the catalog, with its `status`.

    The status is the first that applies of 'conflicting', 'incomplete', 'other_category' and 'usable'.
    Conflicting codes are flagged rather than resolved; joining on one would duplicate its lines.
    """
    category = F.col("category_description")
    status = (
        F.when(F.col("conflicting"), "conflicting")
        .when(F.col("product_name").isNull() | category.isNull(), "incomplete")
        .when(~category.isin(*rules.categories), "other_category")
        .otherwise("usable")
    )
    return _deduplicate_by_key(_with_valid_product_id(catalog), "product_id").select(
        "product_id", *DESCRIPTION_COLUMNS, status.alias("status")
    )


def usable_products(catalog: DataFrame, rules: SalesRules = BREAD_RULES) -> DataFrame:
    """Return one row per product eligible for forecasting, with its name and category."""
    return classify_products(catalog, rules).where("status = 'usable'").drop("status")


def conflicting_versions(catalog: DataFrame) -> DataFrame:
    """Return every version of each conflicting product code, for manual review."""
    versions = _with_valid_product_id(catalog).distinct()
    return versions.join(
        _deduplicate_by_key(versions, "product_id").where("conflicting"),
        "product_id",
        "left_semi",
    )


def audit_product_codes(
    catalog: DataFrame, lines: DataFrame, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Return the status and row counts of every product code found in `catalog` or `lines`."""
    catalog_summary = (
        _with_valid_product_id(catalog)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct(F.struct(*DESCRIPTION_COLUMNS)).alias("versions"),
        )
        .join(classify_products(catalog, rules), "product_id")
    )
    line_summary = (
        lines.where(~is_missing("product_id"))
        .groupBy("product_id")
        .agg(
            *[
                F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")
                for kind in (DELIVERY, RETURN)
            ]
        )
    )
    count_cols = ["catalog_rows", "versions", "delivery_lines", "return_lines"]
    return (
        catalog_summary.join(line_summary, "product_id", "full")
        .select("product_id", *count_cols, "status")
        .fillna({**dict.fromkeys(count_cols, 0), "status": "unknown"})
    )


def initial_catalog(catalog: DataFrame) -> DataFrame:
    """Return the exported catalog without conflicting codes, in the schema `catalog_changes` expects."""
    return (
        _deduplicate_by_key(_with_valid_product_id(catalog), "product_id")
        .where(~F.col("conflicting"))
        .select(
            "product_id",
            *DESCRIPTION_COLUMNS,
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        )
    )


def _deduplicate_per_file(updates: DataFrame) -> DataFrame:
    updates_with_id = updates.where(F.col("product_id").isNotNull())
    return _deduplicate_by_key(updates_with_id, "file_name", "landed_at", "product_id")


def ignored_records(updates: DataFrame) -> DataFrame:
    """Return the update records that cannot be applied, each with a rejection `reason`."""
    conflicting_keys = _deduplicate_per_file(updates).where("conflicting")
    conflicting_updates = updates.join(
        conflicting_keys, ["file_name", "product_id"], "left_semi"
    )
    updates_without_id = updates.where(F.col("product_id").isNull())
    return updates_without_id.withColumn("reason", F.lit("missing_code")).unionByName(
        conflicting_updates.withColumn("reason", F.lit("conflicting"))
    )


def catalog_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog rows to upsert: the latest update for each product.

    An update applies only if it arrived after the one that set the current row, so applying
    files is idempotent and order-independent.
    """
    latest_record = F.max(
        F.struct(
            "landed_at", F.col("file_name").alias("source_file"), *DESCRIPTION_COLUMNS
        )
    )
    latest_updates = (
        _deduplicate_per_file(updates)
        .where(~F.col("conflicting"))
        .groupBy("product_id")
        .agg(latest_record.alias("newest"))
        .select("product_id", "newest.*")
    )
    arrival_key = F.struct("landed_at", "source_file")
    last_applied = current.where(F.col("source_file").isNotNull()).select(
        "product_id", arrival_key.alias("applied")
    )
    return (
        latest_updates.join(last_applied, "product_id", "left")
        .where(F.col("applied").isNull() | (arrival_key > F.col("applied")))
        .select(*current.columns)
    )


def recategorised_product_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the IDs of products added, removed or recategorised between two snapshots of usable products."""
    old, new = (
        products.select("product_id", "category_description")
        for products in (before, after)
    )
    return (
        old.union(new)
        .groupBy(*old.columns)
        .count()
        .where("count = 1")
        .select("product_id")
        .distinct()
    )
