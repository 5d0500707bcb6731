"""Jobs that validate and maintain the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from loafcast.history import History
from loafcast.operators import catalog, merging, sales
from loafcast.operators.joins import join_dimension
from loafcast.operators.movements import kept_lines
from loafcast.session import materialize, scratch_scope, run_concurrently, work_folder
from loafcast.settings import BREAD_RULES, SERIES_KEY, SalesRules
from loafcast.sources.catalog_updates import catalog_records, unusable_files
from loafcast.sources.inputs import read_input
from loafcast.sources.tables import KeyedTable, Table


def catalog_key_check(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = BREAD_RULES
) -> DataFrame:
    """Find duplicate, conflicting, incomplete and unknown product codes, and the lines each affects."""
    history = History(spark, data_dir, rules)
    return catalog.audit_product_codes(history.catalog, history.lines(), rules)


def _read_update_records(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    files_df = read_input(spark, data_dir, "catalog_files")
    Table(spark, f"{work_dir}/unusable_files").replace(unusable_files(files_df))
    return catalog_records(files_df)


def read_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each catalog update file using its own header, keeping IDs as strings.

    Files missing a required column are skipped and listed in `unusable_files`.
    """
    return _read_update_records(spark, data_dir, work_folder(spark, output_dir)).drop(
        "landed_at"
    )


@scratch_scope()
def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update files into the `catalog` table in arrival order and return the table.

    The table is initialized from the exported catalog, excluding conflicts. Records that have no product
    code or conflict with another in the same file are written to `ignored_records`. The job is idempotent.
    """
    work_dir = work_folder(spark, output_dir)
    table = KeyedTable(spark, f"{work_dir}/catalog", ["product_id"])
    current_df, updates_df = run_concurrently(
        spark,
        lambda: table.read_or_build(
            lambda: catalog.initial_catalog(History(spark, data_dir).catalog)
        ),
        lambda: materialize(_read_update_records(spark, data_dir, work_dir)),
    )
    run_concurrently(
        spark,
        lambda: table.upsert(catalog.catalog_changes(current_df, updates_df)),
        lambda: Table(spark, f"{work_dir}/ignored_records").replace(
            catalog.ignored_records(updates_df)
        ),
    )
    return table.read().drop("landed_at")


def backfill_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: SalesRules = BREAD_RULES,
) -> DataFrame:
    """Backfill catalog updates into `catalog_sales` so that it matches a full recompute.

    Products reclassified as bread are added with their full history, those no longer bread are deleted, and
    those that change category get the new category's uplift. Only the affected series are rewritten, so
    rerunning with the same catalog is a no-op. Returns each day's original and current sales.
    """
    history = History(spark, data_dir, rules)
    work_dir = work_folder(spark, output_dir)
    sales_table = KeyedTable(spark, f"{work_dir}/catalog_sales", SERIES_KEY)
    products_table = Table(spark, f"{work_dir}/sales_products")

    def compute_sales(products_df: DataFrame) -> DataFrame:
        totals_df = sales.daily_totals(kept_lines(history.lines(), products_df))
        return sales.daily_sales(totals_df, rules).select(*sales.SALES_COLUMNS)

    current_products_df = products_table.read_or_build(lambda: history.products)
    current_sales_df, updated_catalog_df = run_concurrently(
        spark,
        lambda: sales_table.read_or_build(lambda: compute_sales(current_products_df)),
        lambda: upsert_catalog(spark, data_dir, work_dir),
    )
    with scratch_scope():
        updated_products_df = materialize(
            catalog.usable_products(updated_catalog_df, rules)
        )
        changed_ids_df = materialize(
            catalog.recategorised_product_ids(current_products_df, updated_products_df)
        )
        if not changed_ids_df.isEmpty():
            restated_df = materialize(
                compute_sales(
                    updated_products_df.join(changed_ids_df, "product_id", "left_semi")
                )
            )
            sales_table.upsert(
                merging.restated_series(
                    join_dimension(current_sales_df, changed_ids_df, ["product_id"]),
                    restated_df,
                )
            )
            products_table.replace(updated_products_df)

    original_df = join_dimension(
        *(
            table.read_writes(table.writes()[:1])
            for table in (sales_table, products_table)
        ),
        ["product_id"],
    )
    return merging.sales_before_and_after(
        original_df,
        join_dimension(sales_table.read(), products_table.read(), ["product_id"]),
    )
