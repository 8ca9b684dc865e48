"""Equi-joins that handle skew by salting hot keys across many tasks.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle, which is not
the case when a DataFrame is joined back to its own aggregate. These joins salt the hot keys explicitly.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from evenkeel.operators.sizing import estimated_bytes, is_broadcastable
from evenkeel.storage.scratch import materialize

# Session config key: the minimum row count at which a key is considered hot.
HOT_KEY_ROWS = "spark.evenkeel.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLE_ROWS_PER_HOT_KEY = 20
# Maximum number of hot keys to inline in the query plan. Above this, a lookup table is joined instead.
_MOST_LISTED_KEYS = 1000
# Salt bucket counts. A key at the hot threshold gets the first; hotter keys get proportionally more.
_SALT_COUNTS = (4, 16, 256, 4096, 65_536)


@dataclass(frozen=True)
class KeyCounts:
    """A table's row ``count`` per key, used to find hot keys without scanning it. Rare keys may be omitted."""

    counts: DataFrame


KeyDistribution = DataFrame | KeyCounts


def equi_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with the same name on both sides, preserving the column order of ``rows``."""
    aliases = {key: f"_other_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    like: KeyDistribution | None = None,
) -> DataFrame:
    """Run an ``equi_join`` that salts the hot keys of ``rows``. Assumes ``other`` has few rows per key.

    Hot keys are detected by sampling when the join is declared, once per table and join key. Detection is skipped
    if either side is small: Spark broadcasts a small ``other``, and a small ``rows`` cannot overload a task.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        like: a table with the same key distribution as ``rows`` that is cheaper to sample, or its ``KeyCounts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted {how} join would repeat the unmatched rows of its right side"
        )
    hot_keys = not is_broadcastable(other) and find_hot_keys(
        rows if like is None else like, on
    )
    if not hot_keys:
        return equi_join(rows, other, on, how, null_safe=null_safe)
    salt_col = _unique_column_name("_salt", rows, other)
    rows, other = _salt(rows, other, on, hot_keys, salt_col)
    return equi_join(rows, other, [*on, salt_col], how, null_safe=null_safe).drop(
        salt_col
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, *, like: KeyDistribution | None = None
) -> DataFrame:
    """Return the rows that match one of the distinct ``keys`` on all key columns, using null-safe equality."""
    return salted_join(rows, keys, keys.columns, "left_semi", null_safe=True, like=like)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    like: tuple[KeyDistribution, KeyDistribution] | None = None,
) -> DataFrame:
    """Run an inner join like ``salted_join``, for keys that may be hot on either or both sides."""
    left_distribution, right_distribution = like or (left, right)
    salt_cols = []
    if hot_keys := not is_broadcastable(right) and find_hot_keys(left_distribution, on):
        salt_cols.append(_unique_column_name("_left_salt", left, right))
        left, right = _salt(left, right, on, hot_keys, salt_cols[-1])
    if hot_keys := not is_broadcastable(left) and find_hot_keys(right_distribution, on):
        salt_cols.append(_unique_column_name("_right_salt", left, right))
        right, left = _salt(right, left, on, hot_keys, salt_cols[-1])
    return equi_join(left, right, [*on, *salt_cols]).drop(*salt_cols)


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts by hot key hash, held as a list if there are few keys and as a DataFrame otherwise."""

    salts: list[Row] | DataFrame

    def mark(
        self, rows: DataFrame, key_hash: Column, name: str = "_salts"
    ) -> DataFrame:
        """Add each row's salt bucket count as the column ``name``. Keys that are not hot get 1."""
        if isinstance(self.salts, DataFrame):
            # Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed join partitions.
            hash_col = _unique_column_name("_key_hash", rows)
            joined = rows.join(
                self.salts.toDF(hash_col, name), key_hash == col(hash_col), "left"
            )
            return joined.drop(hash_col).withColumn(name, coalesce(name, lit(1)))
        hashes_by_salt_count = defaultdict(list)
        for hot_hash, salt_count in self.salts:
            hashes_by_salt_count[salt_count].append(hot_hash)
        branches = (
            when(key_hash.isin(hashes), salt_count)
            for salt_count, hashes in hashes_by_salt_count.items()
        )
        return rows.withColumn(name, coalesce(*branches, lit(1)))


def find_hot_keys(rows: KeyDistribution, on: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from counts or by sampling. Return None if there are none or the table to sample is small."""
    has_counts = isinstance(rows, KeyCounts)
    if not has_counts and is_broadcastable(rows):
        return None
    keys = rows.counts.select(*on, "count") if has_counts else rows.select(*on)
    threshold = int(
        keys.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = 1.0 if has_counts else min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    key_hash = xxhash64(*on).alias("_key_hash")
    counts = (
        keys.select(key_hash, "count")
        if has_counts
        else keys.sample(fraction, seed=0).groupBy(key_hash).count()
    )
    min_salts = col("count") * _SALT_COUNTS[0] / (threshold * fraction)
    salt_count = coalesce(
        *(when(min_salts <= count, count) for count in _SALT_COUNTS),
        lit(_SALT_COUNTS[-1]),
    )
    hot_df = counts.filter(col("count") >= round(threshold * fraction)).select(
        "_key_hash", salt_count.alias("_salts")
    )

    collected = _collect_hot_keys(
        _HotKeyQuery((keys.semanticHash(), estimated_bytes(keys), threshold), hot_df),
        _MOST_LISTED_KEYS + 1,
    )
    return (
        HotKeys(
            collected if len(collected) <= _MOST_LISTED_KEYS else materialize(hot_df)
        )
        if collected
        else None
    )


@dataclass(frozen=True)
class _HotKeyQuery:
    """A hot key query, cached by input plan, input size and threshold. A collision only affects performance."""

    identity: tuple[int, int, int]
    hot: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _collect_hot_keys(sample: _HotKeyQuery, count: int) -> list[Row]:
    return sample.hot.orderBy("_key_hash").take(count)


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Spread the skewed side's hot keys over salt buckets and replicate the other side's matches to every bucket.

    The salt hashes the input partition ID, which separates identical rows, with the first non-key column, which
    separates rows in the same partition. Unlike a random salt, it is deterministic across task retries.
    """
    # Cast first, or equal keys of different types, such as int and long, would hash differently on the two sides.
    key_hash = xxhash64(
        *(
            col(key).try_cast(skewed_df.schema[key].dataType.simpleString())
            for key in on
        )
    )
    non_key_cols = [
        name for name in skewed_df.columns if name not in on and name.isidentifier()
    ]
    salt_count_col = _unique_column_name("_salts", skewed_df, replicated_df)
    row_salt = pmod(F.hash(spark_partition_id(), *non_key_cols[:1]), salt_count_col)
    all_salts = explode(sequence(lit(0), col(salt_count_col) - 1))
    return (
        hot_keys.mark(skewed_df, key_hash, salt_count_col)
        .withColumn(salt_col, row_salt)
        .drop(salt_count_col),
        hot_keys.mark(replicated_df, key_hash, salt_count_col)
        .withColumn(salt_col, all_salts)
        .drop(salt_count_col),
    )


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column in any of the DataFrames."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name
