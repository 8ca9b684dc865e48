"""Staging layer: typed forms and debts, split into admitted and quarantined records.

Records are never dropped or repaired. Each is either admitted or quarantined with its first failed validation rule.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    struct,
    trim,
    when,
)

from evenkeel import policy
from evenkeel.functions.conversions import parse_date, parse_integer, parse_money
from evenkeel.functions.text import clean_creditor_type, clean_id, fold_name
from evenkeel.operators.sieve import sparse_join

Cleaner = Callable[[str], Column]

FORM_CLEANERS: Mapping[str, Cleaner] = {
    "person_id": clean_id,
    "ref_month": parse_date,
    "department": fold_name,
    "net_income": parse_money,
    "basic_expense": parse_money,
}
DEBT_CLEANERS: Mapping[str, Cleaner] = {
    "debt_id": clean_id,
    "person_id": clean_id,
    "creditor": trim,
    "creditor_type": clean_creditor_type,
    "balance": parse_money,
    "installment": parse_money,
    "installment_count": parse_integer,
}


def form_requirements() -> dict[str, Column]:
    """Return the form validation rules in order of precedence, keyed by quarantine reason."""
    return {
        policy.MISSING_PERSON: col("person_id").isNotNull(),
        policy.INVALID_MONTH: col("ref_month").isNotNull(),
        policy.INVALID_INCOME: col("net_income") > 0,
        policy.INVALID_EXPENSE: col("basic_expense") >= 0,
    }


def debt_requirements() -> dict[str, Column]:
    """Return the debt validation rules in order of precedence, keyed by quarantine reason."""
    return {
        policy.MISSING_DEBT_ID: col("debt_id").isNotNull(),
        policy.MISSING_PERSON: col("person_id").isNotNull(),
        policy.DUPLICATE_DEBT_ID: col("id_occurrences") == 1,
        policy.INVALID_BALANCE: col("balance") > 0,
        policy.INVALID_INSTALLMENT: col("installment") >= 0,
        policy.INVALID_CREDITOR_TYPE: col("creditor_type").isin(*policy.CREDITOR_TYPES),
    }


def _meets_all(requirements: Mapping[str, Column]) -> Column:
    return coalesce(reduce(and_, requirements.values()), lit(False))


def _filter_without_pushdown(staged_df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows with ``explode`` to prevent predicate pushdown.

    Spark would push a regular filter below the conversions, where it prunes nothing and causes every amount to be
    parsed twice. Filters on other columns can still be pushed down to the scan.
    """
    return staged_df.withColumn(
        "_kept", explode(when(condition, array(lit(True))))
    ).drop("_kept")


def valid_records(staged_df: DataFrame) -> DataFrame:
    """Filter staged forms or cleaned debts to the valid records."""
    return _filter_without_pushdown(staged_df, col("is_valid"))


def _first_failure_reason(requirements: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in requirements.items()
        )
    )


def form_quarantine_reason() -> Column:
    """Return the quarantine reason for a staged form, or null if it is valid."""
    return _first_failure_reason(form_requirements())


def debt_quarantine_reason() -> Column:
    """Return the quarantine reason for a staged debt, or null if it is admitted."""
    return _first_failure_reason(debt_requirements())


def is_admitted() -> Column:
    """Return whether a staged debt is valid and has a unique ID."""
    return col("is_valid") & (col("id_occurrences") == 1)


def normalize(df: DataFrame, cleaners: Mapping[str, Cleaner]) -> DataFrame:
    """Apply each cleaner to its column, leaving other columns unchanged."""
    return df.withColumns({name: cleaner(name) for name, cleaner in cleaners.items()})


def stage_forms(raw_forms: DataFrame) -> DataFrame:
    """Clean and cast the form columns and add ``is_valid``. The department does not affect validity."""
    return normalize(raw_forms, FORM_CLEANERS).withColumn(
        "is_valid", _meets_all(form_requirements())
    )


def clean_debts(raw_debts: DataFrame) -> DataFrame:
    """Clean and cast the debt columns and add ``is_valid``, based on row-level rules only (no duplicate check)."""
    requirements = debt_requirements()
    del requirements[policy.DUPLICATE_DEBT_ID]
    return normalize(raw_debts, DEBT_CLEANERS).withColumn(
        "is_valid", _meets_all(requirements)
    )


def count_occurrences(
    debts: DataFrame, duplicate_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``id_occurrences`` to cleaned debts: the row count per ID, valid or not. Null IDs form one group.

    A window would be skewed by null and placeholder IDs, each landing in a single task. Instead, IDs are counted
    map-side and only the duplicates are joined back, so the remaining records are not shuffled.

    Args:
        duplicate_counts: optional precomputed ``count`` for every ``debt_id`` that occurs more than once.
    """
    if duplicate_counts is None:
        duplicate_counts = debts.groupBy("debt_id").count().filter("count > 1")
    joined_df = sparse_join(
        debts, duplicate_counts, ["debt_id"], null_safe=True, counted=True
    )
    occurrences = coalesce("count", lit(1)).alias("id_occurrences")
    return joined_df.select(*debts.drop("is_valid").columns, occurrences, "is_valid")


def stage_debts(raw_debts: DataFrame) -> DataFrame:
    """Clean, cast and validate debts, and count the occurrences of each ID across all batches."""
    return count_occurrences(clean_debts(raw_debts))


def count_validation_failures(
    staged_df: DataFrame, requirements: Mapping[str, Column]
) -> DataFrame:
    """Count the records that fail each rule, and those for which it is the first failure."""
    reason = _first_failure_reason(requirements)
    failure_counts = [
        struct(
            lit(name).alias("reason"),
            count_if(~condition.eqNullSafe(True)).alias("failing_rows"),
            count_if(reason == name).alias("quarantined_rows"),
        )
        for name, condition in requirements.items()
    ]
    return staged_df.agg(array(*failure_counts).alias("tallies")).select(
        inline("tallies")
    )


def quarantine_forms(staged_forms: DataFrame) -> DataFrame:
    """Return the invalid forms, with the first failed rule as ``reason``."""
    return _filter_without_pushdown(staged_forms, ~col("is_valid")).withColumn(
        "reason", form_quarantine_reason()
    )


def quarantine_debts(staged_debts: DataFrame) -> DataFrame:
    """Return the invalid debts and all rows with a duplicate ID, since the correct row cannot be determined."""
    return staged_debts.filter(~is_admitted()).withColumn(
        "reason", debt_quarantine_reason()
    )


def deduplicate_by_id(debts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate cleaned debts to one row per non-null ID and add ``id_occurrences``, in a single shuffle.

    Non-key columns are meaningful only when the ID occurs once. IDs are counted separately for each group of
    the ``within`` columns.
    """
    group_keys = [*within, "debt_id"]
    first_values = [
        first(name).alias(name) for name in debts.columns if name not in group_keys
    ]
    debts_with_id = debts.filter(col("debt_id").isNotNull())
    return debts_with_id.groupBy(*group_keys).agg(
        *first_values, count("*").alias("id_occurrences")
    )


def admit_forms(staged_forms: DataFrame) -> DataFrame:
    """Return all valid forms. Unlike debts, forms are never rejected as duplicates."""
    return valid_records(staged_forms).drop("is_valid")


def admit_debts(debts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the valid cleaned debts with unique IDs. Cheaper than staging when rejected rows are not needed."""
    return (
        deduplicate_by_id(debts, within)
        .filter(is_admitted())
        .drop("id_occurrences", "is_valid")
    )
