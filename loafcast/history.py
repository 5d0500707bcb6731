"""Delivery and return history used as job input, from raw line items to daily net sales."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loafcast.operators import catalog, holidays, movements, sales
from loafcast.session import spread, repartition_if_balanced
from loafcast.settings import (
    BREAD_RULES,
    DELIVERY,
    LINE_FIELDS,
    RETURN,
    SERIES_KEY,
    SalesRules,
)
from loafcast.sources import filesystem, text_files
from loafcast.sources.inputs import read_input, stream_input
from loafcast.sources.tables import Table

# Input table name for each kind of line item.
LINE_TABLES = {DELIVERY: "deliveries", RETURN: "product_returns"}


@dataclass
class History:
    """Lazy views over a data directory. A table is loaded only when a view needs it."""

    spark: SparkSession = field(repr=False)
    data_dir: str
    rules: SalesRules = BREAD_RULES

    @cached_property
    def catalog(self) -> DataFrame:
        """The raw product catalog."""
        return read_input(self.spark, self.data_dir, "product_catalog")

    @cached_property
    def products(self) -> DataFrame:
        """The deduplicated products to forecast."""
        return catalog.usable_products(self.catalog, self.rules)

    @cached_property
    def calendar(self) -> DataFrame:
        """The public holiday calendar: the `holidays` table if it exists, otherwise built from `holiday_rules`."""
        table = Table(self.spark, f"{self.data_dir}/holidays")
        return (
            table.read()
            if table.exists()
            else holidays.holiday_calendar(self.holiday_rules())
        )

    def holiday_rules(self) -> DataFrame:
        """Read the holiday rules from the data directory, falling back to the built-in rules."""
        if filesystem.exists(self.spark, f"{self.data_dir}/holiday_rules.parquet"):
            return read_input(self.spark, self.data_dir, "holiday_rules")
        return holidays.built_in_rules(self.spark)

    def fingerprint(self, *options: object) -> str:
        """Return a short hash of the input files, read settings, rules and `options`."""
        input_names = [*self._input_names(), "holiday_rules.parquet", "holidays"]
        input_hash = filesystem.fingerprint(
            self.spark, [f"{self.data_dir}/{name}" for name in input_names]
        )
        return sha256(repr((self, input_hash, options)).encode()).hexdigest()[:16]

    def lines(self, *kinds: str) -> DataFrame:
        """Return unvalidated line items of the given kinds (both by default), with a `kind` column."""
        dfs = [
            self._open(kind).withColumn("kind", F.lit(kind))
            for kind in kinds or LINE_TABLES
        ]
        return reduce(DataFrame.unionByName, dfs)

    def kept_lines(self, *kinds: str) -> DataFrame:
        """Return the valid line items for the products to forecast."""
        return movements.kept_lines(self.lines(*kinds), self.products)

    def undated_lines(self) -> DataFrame:
        """Return the line items rejected only because their date cannot be parsed."""
        return movements.undated_lines(self.lines(), self.products)

    def conflicting_products(self) -> DataFrame:
        """Return the catalog rows rejected because they conflict with each other."""
        return catalog.conflicting_versions(self.catalog)

    def set_aside(self) -> dict[str, Callable[[], DataFrame]]:
        """Map each quarantine table name to a function that returns the rows needing manual correction."""
        return {
            "quarantine": self.undated_lines,
            "conflicting_products": self.conflicting_products,
        }

    def daily_totals(self) -> DataFrame:
        """Sum recorded deliveries and returns per series and day, before any correction."""
        return sales.daily_totals(self.kept_lines())

    def by_series(self, daily_df: DataFrame) -> DataFrame:
        """Repartition daily aggregates by series key, scaling the partition count with the number of line items."""
        return spread(daily_df, SERIES_KEY, self._line_count)

    def all_daily_sales(self) -> DataFrame:
        """Return daily net sales for every series, regardless of its length."""
        return sales.with_net_sales(
            sales.delivery_days(self.daily_totals()), self.rules
        )

    def daily_sales(self) -> DataFrame:
        """Return daily net sales for the frequent series, with their category and recorded returns."""
        return sales.daily_sales(self._totals_by_series, self.rules)

    @cached_property
    def _totals_by_series(self) -> DataFrame:
        """Daily totals partitioned by series key.

        Most days have only one or two line items, so partial aggregation of a large history barely reduces the
        shuffle and causes spills. Repartition first, unless a series is so skewed that it needs pre-aggregation.
        """
        valid_df = self.kept_lines()
        shuffled_df = repartition_if_balanced(
            valid_df, SERIES_KEY, self.lines(), self._line_count
        )
        return (
            self.by_series(sales.daily_totals(valid_df))
            if shuffled_df is None
            else sales.daily_totals(shuffled_df)
        )

    @cached_property
    def _line_count(self) -> int:
        return self.lines().count()

    def _input_names(self) -> list[str]:
        return [
            f"{name}.parquet" for name in (*LINE_TABLES.values(), "product_catalog")
        ]

    def _open(self, kind: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, LINE_TABLES[kind])


@dataclass(kw_only=True)
class StreamedHistory(History):
    """A history that reads line items as a stream. The catalog and holidays remain static."""

    state_dir: str
    files_per_batch: int | None = None

    def _open(self, kind: str) -> DataFrame:
        return stream_input(
            self.spark,
            self.data_dir,
            LINE_TABLES[kind],
            self.state_dir,
            self.files_per_batch,
        )


@dataclass(kw_only=True)
class ExportedHistory(History):
    """A history that reads deliveries, returns and the catalog from the source system's text exports."""

    deliveries_file: str
    returns_file: str
    catalog_file: str
    date_format: str | None = None
    multi_line: bool = False

    @cached_property
    def catalog(self) -> DataFrame:
        return text_files.read_catalog(
            self.spark, f"{self.data_dir}/{self.catalog_file}"
        )

    def broken_records(self) -> DataFrame:
        """Return malformed records that could not be split into fields, with their source file."""
        records = reduce(DataFrame.unionByName, self._records.values())
        return records.where(F.col("broken_record").isNotNull()).select(
            "file", "broken_record"
        )

    def set_aside(self) -> dict[str, Callable[[], DataFrame]]:
        return {**super().set_aside(), "broken_records": self.broken_records}

    @cached_property
    def _records(self) -> dict[str, DataFrame]:
        read = partial(
            text_files.read_movements,
            self.spark,
            date_format=self.date_format,
            multi_line=self.multi_line,
        )
        files = {DELIVERY: self.deliveries_file, RETURN: self.returns_file}
        return {kind: read(f"{self.data_dir}/{name}") for kind, name in files.items()}

    def _input_names(self) -> list[str]:
        return [self.deliveries_file, self.returns_file, self.catalog_file]

    def _open(self, kind: str) -> DataFrame:
        return (
            self._records[kind]
            .where(F.col("broken_record").isNull())
            .select(*LINE_FIELDS)
        )
