"""Jobs that train and apply models on a data directory. Metrics are written to the store at ``store_dir``."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.learning import anomalies, creditor_types, expenses, risk, segments
from evenkeel.learning.holdout import log_model_metrics
from evenkeel.plans.jobs import admit_records, person_month
from evenkeel.plans.staging import clean_debts
from evenkeel.resolution.jobs import current_forms
from evenkeel.sources.tables import read_table
from evenkeel.storage.store import Store


def suggest_creditor_type(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Predict the creditor type for debts whose type is missing or unknown, and for the test set."""
    debts = clean_debts(read_table(spark, data_dir, "raw_debts"))
    suggestions, metrics = creditor_types.suggest_creditor_types(debts)
    log_model_metrics(Store(spark, store_dir), "suggest_creditor_type", metrics)
    return suggestions


def expected_expense(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Predict each person's basic expense from income and department, flagging declared expenses far above it."""
    predictions, metrics = expenses.review_expenses(current_forms(spark, data_dir))
    log_model_metrics(Store(spark, store_dir), "expected_expense", metrics)
    return predictions


def debtor_segments(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster cases into four segments by income, debt and income burden."""
    assignments, centroids = segments.segment_debtors(
        person_month(spark, data_dir), seed=seed
    )
    Store(spark, store_dir).overwrite("segment_centres", centroids)
    return assignments


def screen_unmatched_people(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Score each person's risk of unaffordable instalments from debt features alone, to prioritize outreach."""
    scored, metrics = risk.score_debtor_risk(
        current_forms(spark, data_dir), admit_records(spark, data_dir)
    )
    log_model_metrics(Store(spark, store_dir), "screen_unmatched_people", metrics)
    return scored


def anomalous_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank admitted debts by how far their balance, instalment and term deviate from the creditor's baseline."""
    return anomalies.rank_anomalies(admit_records(spark, data_dir))
