"""DataFrame helpers for null handling and unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from marketlens.functions.columns import nan_to_null


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so missing values have one representation."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls in the given columns with their default values."""
    return df.withColumns(
        {name: coalesce(name, lit(default)) for name, default in defaults.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
