"""Build and write case documents for settlement hearings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    sort_array,
    struct,
    when,
)

from evenkeel.functions.finance import sum_money, proposal
from evenkeel.operators.joins import salted_join
from evenkeel.operators.ordered import top_k
from evenkeel.plans.portfolio import Portfolio, scale_by_form_count
from evenkeel.policy import CREDITOR_TYPES
from evenkeel.schema import CASE_KEY
from evenkeel.storage.store import Store

CASE_FILES = "case_files"


def build_case_documents(portfolio: Portfolio, max_listed_debts: int = 5) -> DataFrame:
    """Build one document per proposed case with its indicators, debt by creditor type and largest debts."""
    portfolio = portfolio.materialized("debt_id", "creditor_type")
    debt_by_type = {
        f"{name}_debt": sum_money(when(col("creditor_type") == name, col("balance")))
        for name in CREDITOR_TYPES
    }
    totals = [total.alias(name) for name, total in debt_by_type.items()]
    cases = portfolio.proposed_cases(count("*").alias("debts"), *totals)
    ranked_debt_ids = sort_array(collect_list(struct("row_no", "debt_id")))["debt_id"]
    largest_debts = (
        top_k(
            portfolio.debts,
            ["person_id"],
            [desc("balance"), "debt_id"],
            max_listed_debts,
        )
        .groupBy("person_id")
        .agg(ranked_debt_ids.alias("largest_debts"))
    )
    return salted_join(
        cases, largest_debts, ["person_id"], like=portfolio.forms
    ).select(
        *CASE_KEY,
        "capacity",
        "total_debt",
        "band",
        proposal().alias("proposal"),
        "debts",
        *(scale_by_form_count(name).alias(name) for name in debt_by_type),
        "largest_debts",
    )


def write_case_files(store: Store, documents: DataFrame) -> None:
    """Write the documents as JSON Lines partitioned by month, overwriting the previous output."""
    # Range partitioning keeps a small month in one file and spreads a large one across many tasks.
    partitioned = documents.repartitionByRange("ref_month", "person_id")
    with store.transaction() as transaction:
        transaction.overwrite(CASE_FILES, partitioned, "json", ["ref_month"])
