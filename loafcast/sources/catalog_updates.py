"""Parse catalog update files, where each input row holds the full text of one file.

Columns and their order vary between files, so Spark's CSV reader cannot read them together.
Instead, records and fields are extracted with regular expressions on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.functions.text import missing_to_null

# Maps each required header name to its output column name.
REQUIRED_COLUMNS = {
    "procut_code": "product_id",
    "product_name": "product_name",
    "category_description": "category_description",
}

# Possessive quantifiers prevent backtracking, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def _parse_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")),
        unquote,
    )


def _with_header(files: DataFrame) -> DataFrame:
    text_without_bom = F.regexp_replace("file_text", "\\A\ufeff", "")
    required_headers = F.array(*map(F.lit, REQUIRED_COLUMNS))
    return (
        files.withColumn("file_text", text_without_bom)
        .withColumn("header", _parse_fields(F.regexp_extract("file_text", _RECORD, 0)))
        .withColumn("missing_columns", F.array_except(required_headers, "header"))
    )


def unusable_files(files: DataFrame) -> DataFrame:
    """Return the files whose header lacks a required column, with their `missing_columns`."""
    return (
        _with_header(files)
        .where(F.size("missing_columns") > 0)
        .select("file_name", "missing_columns")
    )


def catalog_records(files: DataFrame) -> DataFrame:
    """Parse files with valid headers into one row per record: file name, arrival time and required fields."""
    indices = [
        F.array_position("header", header).cast("int").alias(name)
        for header, name in REQUIRED_COLUMNS.items()
    ]
    records = F.posexplode(F.regexp_extract_all("file_text", F.lit(_RECORD), 0)).alias(
        "record_no", "record"
    )
    values = [
        missing_to_null(f"try_element_at(fields, {name})").alias(name)
        for name in REQUIRED_COLUMNS.values()
    ]
    return (
        _with_header(files)
        .where(F.size("missing_columns") == 0)
        .select("file_name", "landed_at", "file_text", *indices)
        .select("*", records)
        .where(F.col("record_no") > 0)
        .withColumn("fields", _parse_fields(F.col("record")))
        .select("file_name", "landed_at", *values)
    )
