"""Versioned tables that remain readable if a job fails mid-write.

Each write goes to a new numbered directory, such as `0000/000003-changes-batch7`, and is committed
only once Spark creates its `_SUCCESS` marker. As a result, readers never see partial writes, a job
can read the table it is updating, and a retried step is detected by its tag and skipped. Writes are
grouped into parent directories so the latest can be found without a full listing. Nothing is ever
overwritten or deleted. A table supports only one writer at a time.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile, zip_longest
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loafcast.sources import filesystem

WRITES_PER_GROUP = 32
_FULL = "full"
_CHANGES = "changes"
_FOLDER_NAME = re.compile(rf"(\d+)-({_FULL}|{_CHANGES})(?:-(.+))?")


class Write(NamedTuple):
    """Metadata for a single table write."""

    number: int
    kind: str
    tag: str | None
    path: str


class Table:
    """A Parquet table that can be replaced or appended to."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """If `schema` is given, reading a table with no writes returns an empty DataFrame."""
        self.spark = spark
        self.path = str(path)
        self._schema = schema

    def newest_writes(self) -> Iterator[Write]:
        """Lazily iterate over committed writes, newest first."""
        return (
            write
            for write in self._begun()
            if filesystem.exists(self.spark, f"{write.path}/_SUCCESS")
        )

    def writes(self, after: int = 0) -> list[Write]:
        """Return committed writes numbered higher than `after`, oldest first."""
        return sorted(
            takewhile(lambda write: write.number > after, self.newest_writes())
        )

    def current_writes(self) -> list[Write]:
        """Return the writes that form the current table: the latest full snapshot and all later changes."""
        current = []
        for write in self.newest_writes():
            current.append(write)
            if write.kind == _FULL:
                break
        return current[::-1]

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return any(self.newest_writes())

    def last_tag(self) -> str | None:
        """Return the most recently committed tag, if any, which identifies the last applied step."""
        return next((write.tag for write in self.newest_writes() if write.tag), None)

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self.read_writes(self.current_writes())

    def read_writes(self, writes: Sequence[Write]) -> DataFrame:
        """Read the rows stored by the given writes."""
        return self._read_folders([write.path for write in writes])

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows stored by the latest write with the given tag."""
        return self.read_writes(
            list(
                islice((write for write in self.newest_writes() if write.tag == tag), 1)
            )
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with `df` and return the rows read back from storage."""
        return self.read_writes([self._write(df, _FULL)])

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, skipping the write if `tag` matches the last committed tag."""
        if tag is None or tag != self.last_tag():
            self._write(df, _CHANGES, tag)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it with the result of `build` if it does not exist."""
        return self.read() if self.exists() else self.replace(build())

    def _begun(self) -> Iterator[Write]:
        group_names = filter(str.isdigit, filesystem.list_names(self.spark, self.path))
        for group_dir in (
            f"{self.path}/{name}" for name in sorted(group_names, key=int, reverse=True)
        ):
            matches = filter(
                None,
                map(
                    _FOLDER_NAME.fullmatch, filesystem.list_names(self.spark, group_dir)
                ),
            )
            yield from sorted(
                (Write(int(m[1]), m[2], m[3], f"{group_dir}/{m[0]}") for m in matches)
            )[::-1]

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self._reader().parquet(*paths)
        if self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return self.spark.createDataFrame([], self._schema).limit(0)

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _write(self, df: DataFrame, kind: str, tag: str | None = None) -> Write:
        number = 1 + next((write.number for write in self._begun()), 0)
        relative_path = f"{number // WRITES_PER_GROUP:04d}/{number:06d}-{kind}" + (
            f"-{tag}" if tag else ""
        )
        write = Write(number, kind, tag, f"{self.path}/{relative_path}")
        self._save(df, write)
        self._schema = self._schema or df.schema
        return write

    def _save(self, df: DataFrame, write: Write) -> None:
        self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).save(write.path)


class KeyedTable(Table):
    """A merge-on-read table in which new rows replace all earlier rows with the same key.

    An upsert writes only its own rows, so its cost is independent of table size. Reads merge the
    upserts with the latest full snapshot, and the table is compacted every `compact_after` upserts.
    An upserted row whose non-key columns are all null is a tombstone that deletes the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert rows by key, skipping the write if `tag` matches the last committed tag."""
        self.append(df, tag)
        if len(self.current_writes()) > self.compact_after:
            self.replace(self.read())

    def read(self) -> DataFrame:
        return self._overlaid(
            [self.read_writes([write]) for write in self.current_writes()]
        )

    def upserted_since(self, start: Write) -> DataFrame:
        """Return the current rows for all keys upserted after the given write."""
        upserts = [
            self.read_writes([write])
            for write in self.writes(start.number)
            if write.kind == _CHANGES
        ]
        return self._newest(upserts) if upserts else self.read_writes([start]).limit(0)

    def _overlaid(self, layers: Sequence[DataFrame]) -> DataFrame:
        base, *upserts = layers or [self.read_writes([])]
        if not upserts:
            return base
        upserted_keys = reduce(DataFrame.unionByName, upserts).select(*self.keys)
        return self._newest(upserts).unionByName(
            base.join(upserted_keys, self.keys, "left_anti")
        )

    def _newest(self, upserts: Sequence[DataFrame]) -> DataFrame:
        changes = reduce(
            DataFrame.unionByName,
            [df.withColumn("_layer", F.lit(i)) for i, df in enumerate(upserts)],
        )
        if len(upserts) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
            )
            changes = changes.withColumn("_age", recency_rank).where(F.col("_age") == 1)
        value_columns = [name for name in upserts[0].columns if name not in self.keys]
        return changes.drop("_layer", "_age").dropna("all", subset=value_columns)


class MonthlyTable(KeyedTable):
    """A keyed table that is partitioned and compacted by month. Its keys must include `date`.

    Each write has one partition directory per month, and a full write replaces only the months it
    contains. A manifest next to each write lists every month's directories prior to that write.
    The schema must be declared.

    Upserts are rebalanced by month to avoid small files. `append` and `replace`, which bulk load
    full histories, write without repartitioning.
    """

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        self.append(_rebalance_by_month(df), tag)
        if months_to_compact := [
            month
            for month, paths in self._folders().items()
            if len(paths) > self.compact_after
        ]:
            self._write(_rebalance_by_month(self.read(months_to_compact)), _FULL)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the given months (see `distinct_months`), or all months by default.

        Other partitions are pruned without listing or opening their files.
        """
        monthly_paths = [
            [f"{self.path}/{path}" for path in relative_paths]
            for month, relative_paths in self._folders().items()
            if months is None or month in months
        ]
        compacted = self._read_folders(
            [paths[0] for paths in monthly_paths if len(paths) == 1]
        )
        layers = zip_longest(*(paths for paths in monthly_paths if len(paths) > 1))
        return compacted.unionByName(
            self._overlaid(
                [self._read_folders(list(filter(None, dirs))) for dirs in layers]
            )
        )

    def _folders(self) -> dict[str, list[str]]:
        """Map each month to its current partition directories, oldest first, relative to the table root."""
        if (latest_write := next(self.newest_writes(), None)) is None:
            return {}
        paths_by_month = json.loads(
            filesystem.read_text(self.spark, self._note_of(latest_write))
        )
        for name in filesystem.list_names(self.spark, latest_write.path):
            if (month := name.removeprefix("month=")) != name:
                prior_paths = (
                    paths_by_month.get(month, [])
                    if latest_write.kind == _CHANGES
                    else []
                )
                paths_by_month[month] = [
                    *prior_paths,
                    f"{latest_write.path}/{name}".removeprefix(f"{self.path}/"),
                ]
        return paths_by_month

    def _note_of(self, write: Write) -> str:
        return f"{write.path.rpartition('/')[0]}/_before_{write.number:06d}.json"

    def _reader(self) -> DataFrameReader:
        return super()._reader().option("recursiveFileLookup", True)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df.withColumn("month", _month())).partitionBy("month")

    def _save(self, df: DataFrame, write: Write) -> None:
        filesystem.write_text(
            self.spark, self._note_of(write), json.dumps(self._folders())
        )
        super()._save(df, write)


def distinct_months(df: DataFrame) -> set[str]:
    """Return the distinct months in the `date` column as `MonthlyTable` partition values.

    The date range bounds the number of months, so they are safe to collect.
    """
    return {month for (month,) in df.select(_month()).distinct().collect()}


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", _month()).hint("rebalance", "month").drop("month")


def _month() -> Column:
    return F.col("date").cast("string").substr(1, len("yyyy-MM"))


class RunTable(Table):
    """A table partitioned by forecast run, where rewriting a run replaces only that partition.

    Each run is identified by its `as_of` value.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        super().__init__(spark, path, schema)
        self.file_format = file_format

    def run_folders(self, writes: Sequence[Write] | None = None) -> dict[str, str]:
        """Map each run's ISO date to its partition directory, which external tools can read directly."""
        return {
            name.removeprefix("as_of="): f"{write.path}/{name}"
            for write in (self.current_writes() if writes is None else writes)
            for name in filesystem.list_names(self.spark, write.path)
            if name.startswith("as_of=")
        }

    def read_writes(self, writes: Sequence[Write]) -> DataFrame:
        paths_by_write = defaultdict(list)
        for path in self.run_folders(writes).values():
            paths_by_write[path.rpartition("/")[0]].append(path)
        runs = [
            self._reader().load(paths, self.file_format, basePath=base)
            for base, paths in paths_by_write.items()
        ]
        return reduce(DataFrame.unionByName, runs, super().read_writes([]))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance so that a small run is written as one file and a large run is split across tasks.
        return (
            df.hint("rebalance", "as_of")
            .write.format(self.file_format)
            .partitionBy("as_of")
        )
