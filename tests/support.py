"""Helpers for comparing results, running the reference SQL, and simulating job failures."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from loafcast.definitions import definition
from loafcast.session import create_small_df
from loafcast.sources.inputs import SCHEMAS
from loafcast.sources.tables import Table


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference SQL query in DuckDB against a data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(definition(name)).to_arrow_table()


def run_reference_sql_as_pandas(name: str, data_dir: str | Path) -> pd.DataFrame:
    """Run the named reference SQL query and return a pandas DataFrame."""
    return run_reference_sql(name, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text, via a temporary file because very large responses can stall the JVM gateway."""
    with TemporaryDirectory() as tmp_dir:
        plan_path = Path(tmp_dir, "plan.txt")
        df._jdf.queryExecution().debug().toFile(
            str(plan_path), 25, df.sparkSession._jvm.scala.Some(mode)
        )
        return plan_path.read_text(encoding="utf-8")


_WRITTEN_PLANS: ContextVar[list[str] | None] = ContextVar("written_plans", default=None)


@contextmanager
def watching_writes() -> Iterator[None]:
    """Temporarily patch `DataFrameWriter` so that `written_plans` can capture writes in any thread."""

    def with_plan_capture(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            if (plans := _WRITTEN_PLANS.get()) is not None:
                plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    with patch.multiple(
        DataFrameWriter,
        save=with_plan_capture(DataFrameWriter.save),
        parquet=with_plan_capture(DataFrameWriter.parquet),
    ):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the block, as a job often returns just a scan of its output."""
    token = _WRITTEN_PLANS.set([])
    try:
        yield _WRITTEN_PLANS.get()
    finally:
        _WRITTEN_PLANS.reset(token)


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run `check` concurrently for each selected `name` parameter in a module, as one small job leaves most cores idle."""
    selected = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in selected)
        }


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def read_output_table(
    spark: SparkSession, output_dir: str | Path, name: str
) -> DataFrame:
    """Read a table written by a job."""
    return Table(spark, f"{output_dir}/{name}").read()


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(table_name: str, *, finished: bool = False) -> Iterator[None]:
    """Inject and expect a crash at the first write to a table. The write stays committed only if `finished` is true."""
    original_write = Table._write

    def write_then_crash(table: Table, *args):
        commit = original_write(table, *args)
        if Path(table.path).name != table_name:
            return commit
        if not finished:
            Path(commit.path, "_SUCCESS").unlink()
        raise SimulatedCrash(f"stopped at {table_name}")

    with patch.object(Table, "_write", write_then_crash), pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        yield


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0,) if value is None else (1, value)


def sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    both_numeric = isinstance(left, float) and isinstance(right, float | int)
    return both_numeric and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows, including duplicates, in any order and within float tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference_sql(
    df: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that a job's column names, types and rows match its reference SQL."""
    actual = df.toArrow()
    expected = run_reference_sql(name, data_dir)

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
