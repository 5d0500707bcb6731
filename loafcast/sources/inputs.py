"""Input tables and their declared schemas.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loafcast.session import map_concurrently
from loafcast.sources import filesystem

_MOVEMENTS_SCHEMA = (
    "customer_id string, delivery_point_id string, date string, product_id string, "
    "quantity double, loaded_at timestamp_ntz"
)
PARAMETERS_SCHEMA = (
    "max_depth int, num_leaves int, learning_rate double, n_estimators int, "
    "colsample_bytree double, objective string"
)

# The misspelled catalog key `procut_code` comes from the source system.
SCHEMAS = {
    "deliveries": _MOVEMENTS_SCHEMA,
    "product_returns": _MOVEMENTS_SCHEMA,
    "product_catalog": "procut_code string, product_name string, category_description string",
    "movement_feed": (
        "file_name string, line_no bigint, kind string, landed_at timestamp_ntz, raw_line string"
    ),
    "catalog_files": "file_name string, landed_at timestamp_ntz, file_text string",
    "holiday_rules": (
        "rule_id bigint, holiday_name string, fixed_month int, fixed_day int, easter_offset int, "
        "observed boolean"
    ),
    "stored_parameters": f"model string, tuned_at timestamp_ntz, {PARAMETERS_SCHEMA}",
    "search_log": (
        f"search_id bigint, model string, candidate_no int, fold int, {PARAMETERS_SCHEMA}, "
        "mae double, fit_seconds double, finished_at timestamp_ntz"
    ),
    "past_scores": (
        "score_id bigint, as_of date, delivery_point_id string, product_id string, model string, "
        "score double"
    ),
}

# Maps each declared type to the source types that may be cast to it. Numeric types are never cast
# to string, because an ID stored as a number has already lost its leading zeros.
_COMPATIBLE_TYPES = {
    StringType: (DateType,),
    DoubleType: (NumericType,),
    IntegerType: (IntegralType,),
    LongType: (IntegralType,),
    TimestampNTZType: (TimestampType,),
}


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def enforce_schema(df: DataFrame, name: str, *, exact: bool = False) -> DataFrame:
    """Validate `df` against the schema declared for `name` and select only the declared columns.

    Compatible types are cast to the declared type unless `exact` is set.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in StructType.fromDDL(SCHEMAS[name]):
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"column {field.name} is absent")
        elif actual == expected:
            columns.append(field.name)
        elif not exact and isinstance(
            actual, _COMPATIBLE_TYPES.get(type(expected), ())
        ):
            columns.append(F.col(field.name).cast(expected))
        else:
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise InputError(f"Cannot use {name}: {'; '.join(errors)}.")
    return df.select(*columns)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise `InputError` if it does not exist."""
    if not filesystem.exists(spark, path):
        raise InputError(f"Input {path} does not exist.")
    return path


def read_input(
    spark: SparkSession, data_dir: str, name: str, *, optional: bool = False
) -> DataFrame:
    """Read and validate an input table. A missing optional table returns an empty DataFrame."""
    path = f"{data_dir}/{name}.parquet"
    if optional and not filesystem.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name]).limit(0)
    return enforce_schema(spark.read.parquet(require_path(spark, path)), name)


def _check_new_files(spark: SparkSession, path: str, name: str, manifest: str) -> None:
    """Validate the schema of each file not yet listed in the `manifest` file.

    Streaming reads fill missing columns with nulls, so such a file's rows would be dropped silently.
    """

    def validate_file(file: str) -> None:
        try:
            enforce_schema(spark.read.parquet(unquote(file)), name, exact=True)
        except InputError as error:
            raise InputError(f"{error} The file is {file}.") from None

    files = set(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    validated_files = (
        filesystem.read_text(spark, manifest).split("\n")
        if filesystem.exists(spark, manifest)
        else []
    )
    if new_files := files.difference(validated_files):
        map_concurrently(spark, validate_file, new_files)
        filesystem.write_text(spark, manifest, "\n".join(files))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream, first validating files not yet recorded in `state_dir`."""
    path = require_path(spark, f"{data_dir}/{name}.parquet")
    _check_new_files(spark, path, name, f"{state_dir}/checked_files/{name}.txt")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Include late-arriving files. By default, the file source skips files over a week older than the latest.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if filesystem.is_file(spark, path) else path
    )
