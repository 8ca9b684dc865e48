"""Union and unpivot helpers that label rows with their source table or column."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding each DataFrame's mapping key as a leading column named ``label_col``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each ``raw_value``, including null, per ``column_name`` in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        count("*").alias("occurrences")
    )
