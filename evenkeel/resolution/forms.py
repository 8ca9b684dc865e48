"""Deduplicate forms to one per person, so that resubmitted and duplicate forms do not double-count debts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from evenkeel.functions.finance import payment_capacity
from evenkeel.functions.text import descending_sort_key
from evenkeel.plans.staging import valid_records
from evenkeel.policy import SUBSISTENCE_FLOOR
from evenkeel.schema import FORM_FIELDS


def select_current_forms(staged_forms: DataFrame) -> DataFrame:
    """Return each person's current valid form, with all staged columns and a ``valid_forms`` count.

    Forms are ranked by latest month, then latest capture. Ties go to the most conservative form:
    lowest income, then highest expense, then department in ascending order with nulls last.
    """
    sort_keys = [
        "ref_month",
        "captured_at",
        -col("net_income"),
        "basic_expense",
        descending_sort_key("department"),
    ]
    other_columns = staged_forms.drop(
        "person_id", "ref_month", "captured_at", "basic_expense"
    ).columns
    return (
        valid_records(staged_forms)
        .groupBy("person_id")
        .agg(
            F.max(struct(*sort_keys, *other_columns)).alias("form"),
            count("*").alias("valid_forms"),
        )
        .select("person_id", "form.*", "valid_forms")
        .select(*staged_forms.columns, "valid_forms")
    )


def current_forms(
    staged_forms: DataFrame, floor: Decimal = SUBSISTENCE_FLOOR
) -> DataFrame:
    """Return each person's current form fields and the payment capacity derived from them."""
    latest_forms = select_current_forms(
        staged_forms.select(*FORM_FIELDS, "captured_at", "is_valid")
    )
    return latest_forms.select(
        *FORM_FIELDS,
        "captured_at",
        payment_capacity(floor).alias("capacity"),
        "valid_forms"
    )
