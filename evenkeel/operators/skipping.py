"""Data skipping through predicate pushdown, for looking up a few keys in a sorted table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Maximum number of keys to inline in the query plan. Above this, the whole table is scanned.
_MAX_PUSHDOWN_KEYS = 256
# By default, only IN lists up to this length are checked against Parquet statistics value by value.
_KEYS_PER_IN_LIST = 10


def push_down_key_filter(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows whose ``column`` is in ``keys``. A join is still needed for exact matches.

    A small key set is pushed down as a filter, so scans of data sorted on ``column`` skip Parquet row groups and pages.
    """
    key_values = [
        value for (value,) in keys.select(column).take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(key_values) > _MAX_PUSHDOWN_KEYS or not all(
        map(_is_exact_literal, key_values)
    ):
        return df
    return df.filter(_build_in_predicate(col(column), key_values))


def _is_exact_literal(value: object) -> bool:
    """Return whether a collected value is guaranteed to round-trip. Invalid UTF-8, for example, does not."""
    return (
        "\N{REPLACEMENT CHARACTER}" not in value
        if isinstance(value, str)
        else isinstance(value, int | None)
    )


def _build_in_predicate(column: Column, values: Sequence) -> Column:
    """Build an IN predicate in two forms: a hash lookup for fast row filtering and short lists for Parquet skipping."""
    non_null = [value for value in values if value is not None]
    in_lists = (
        column.isin(non_null[i : i + _KEYS_PER_IN_LIST])
        for i in range(0, len(non_null), _KEYS_PER_IN_LIST)
    )
    predicate = column.isin(non_null) & reduce(or_, in_lists, lit(False))
    return predicate | column.isNull() if None in values else predicate
