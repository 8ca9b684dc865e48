"""Normalization of identifiers and categories. Trimming removes ASCII spaces only; nulls are preserved."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

# Portuguese accented upper-case letters and their ASCII equivalents, matched by position.
ACCENTED_LETTERS = "ÁÀÃÂÉÊÍÓÔÕÚÜÇ"
PLAIN_LETTERS = "AAAAEEIOOOUUC"


def clean_id(text: Column | str) -> Column:
    """Trim an identifier, preserving case. Empty identifiers become null."""
    return nullif(trim(text), lit(""))


def fold_name(text: Column | str) -> Column:
    """Trim, upper-case and strip Portuguese accents so that variants of the same name match."""
    return translate(upper(trim(text)), ACCENTED_LETTERS, PLAIN_LETTERS)


def clean_creditor_type(text: Column | str) -> Column:
    """Trim and lower-case a creditor type. ``cartão`` is the only accented spelling accepted."""
    normalized = lower(trim(text))
    return when(normalized == "cartão", "cartao").otherwise(normalized)


def alphanumeric_name_key(text: Column | str) -> Column:
    """Build a matching key by normalizing a name and removing non-alphanumeric characters."""
    return regexp_replace(fold_name(text), "[^A-Z0-9]+", "")


def id_number(text: Column | str) -> Column:
    """Extract an identifier's digits and strip leading zeros. Return null if no digits remain."""
    return nullif(ltrim(regexp_replace(text, "[^0-9]+", ""), lit("0")), lit(""))


def descending_sort_key(text: Column | str) -> Column:
    """Build a key that sorts strings in descending code point order, for mixing sort directions in one struct."""
    return concat(
        translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), lit("Z")
    )


def is_non_empty(column_name: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return col(column_name).isNotNull() & (col(column_name) != "")


def count_null_fields(fields: Sequence[str]) -> Column:
    """Count the null values across ``fields`` in each row."""
    return sum(col(name).isNull().cast("long") for name in fields)


def count_empty_fields(fields: Sequence[str]) -> Column:
    """Count the empty strings across ``fields`` in each row."""
    return sum(col(name).eqNullSafe("").cast("long") for name in fields)


def total_text_length(fields: Sequence[str]) -> Column:
    """Sum the lengths of ``fields`` in each row, in code points. Nulls count as zero."""
    return sum(coalesce(length(name), lit(0)).cast("long") for name in fields)
