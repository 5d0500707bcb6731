"""Label encoding dictionaries that map shops, products and seasons to integer codes for the models.

All three are stored in one table with the columns `dimension`, `label` and `code`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loafcast.functions.dates import season_name
from loafcast.operators.joins import fits_broadcast, join_dimension
from loafcast.operators.ordering import with_running_total
from loafcast.settings import SERIES_KEY

DICTIONARY_KEY = ["dimension", "label"]

# Maps each dimension of the series key to its ID column and code column.
ID_DIMENSIONS = {
    "point": ("delivery_point_id", "point_code"),
    "product": ("product_id", "product_code"),
}


def distinct_labels(sales: DataFrame) -> DataFrame:
    """Return the distinct shops, products and seasons in the daily sales."""
    id_cols = [
        F.col(id_col).alias(dimension)
        for dimension, (id_col, _) in ID_DIMENSIONS.items()
    ]
    combinations = sales.select(
        *id_cols, season_name("date").alias("season")
    ).distinct()
    return combinations.unpivot([], combinations.columns, *DICTIONARY_KEY).distinct()


def _assign_codes(labels: DataFrame) -> DataFrame:
    ranked = with_running_total(labels, ["dimension"], ["label"], F.lit(1))
    return ranked.select(
        *DICTIONARY_KEY, F.col("weight_before").cast("int").alias("code")
    )


def build_dictionaries(sales: DataFrame) -> DataFrame:
    """Assign zero-based codes to each dimension's labels in code point order, so '10' sorts before '2'."""
    return _assign_codes(distinct_labels(sales))


def new_entries(dictionaries: DataFrame, sales: DataFrame) -> DataFrame:
    """Return dictionary entries for unseen labels, using each dimension's next available codes."""
    unseen = distinct_labels(sales).join(dictionaries, DICTIONARY_KEY, "left_anti")
    offsets = dictionaries.groupBy("dimension").agg((F.max("code") + 1).alias("taken"))
    code = F.col("code") + F.coalesce("taken", F.lit(0))
    return (
        _assign_codes(unseen)
        .join(offsets, "dimension", "left")
        .select(*DICTIONARY_KEY, code.alias("code"))
    )


def _entries(dictionaries: DataFrame, dimension: str) -> DataFrame:
    return dictionaries.where(f"dimension = '{dimension}'").select("label", "code")


def encode_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add `point_code` and `product_code`. IDs without a dictionary entry get a null code."""
    for dimension, (id_col, code_col) in ID_DIMENSIONS.items():
        df = join_dimension(
            df,
            _entries(dictionaries, dimension).toDF(id_col, code_col),
            [id_col],
            "left",
        )
    return df


def encode_partitioned_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Apply `encode_ids` to a DataFrame partitioned by series, preserving its partitioning.

    Dictionaries too large to broadcast are joined to the distinct series keys instead of every daily row.
    """
    if fits_broadcast(dictionaries):
        return encode_ids(df, dictionaries)
    return df.join(
        encode_ids(df.select(*SERIES_KEY).distinct(), dictionaries), SERIES_KEY, "left"
    )


def decode_ids(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add the original IDs by looking up `point_code` and `product_code`."""
    for dimension, (id_col, code_col) in ID_DIMENSIONS.items():
        df = join_dimension(
            df,
            _entries(dictionaries, dimension).toDF(id_col, code_col),
            [code_col],
            "left",
        )
    return df


def season_code(dictionaries: DataFrame, date_col: str) -> Column:
    """Return the season code for `date_col`. An unseen season gets the next available code."""
    codes_by_label = dict(_entries(dictionaries, "season").collect())
    season = season_name(date_col)
    code_expr = F.lit(len(codes_by_label))
    for label, code in codes_by_label.items():
        code_expr = F.when(season == label, code).otherwise(code_expr)
    return code_expr
