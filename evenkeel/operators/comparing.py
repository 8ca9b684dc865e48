"""Order-independent comparison of DataFrames as multisets of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_json, xxhash64

from evenkeel.operators.stacking import union_with_label


def row_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns`` as JSON, to distinguish rows that differ only in which columns are null."""
    return xxhash64(to_json(struct(*columns)))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the row count and an order-independent checksum of ``columns`` as a string. Collisions are very rare."""
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash(columns).cast("decimal(28,0)"))
    ).first()
    return f"{count} rows of checksum {checksum}"


def multiset_difference(
    previous: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations of ``columns`` whose row counts differ between the two DataFrames."""
    combined = union_with_label(
        "side",
        {"previous": previous.select(*columns), "current": current.select(*columns)},
    )
    counts = [
        count_if(col("side") == side).alias(f"{side}_rows")
        for side in ("previous", "current")
    ]
    return (
        combined.groupBy(*columns).agg(*counts).filter("previous_rows != current_rows")
    )
