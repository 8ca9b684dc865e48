"""Source file lineage for each row of the settlement summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from evenkeel.functions.finance import sum_money
from evenkeel.operators.sieve import may_match
from evenkeel.operators.stacking import union_with_label, union_all
from evenkeel.plans import indicators
from evenkeel.plans.portfolio import Portfolio, scale_by_form_count
from evenkeel.policy import CREDITOR_TYPES
from evenkeel.schema import (
    CASE_KEY,
    DEBT_AMOUNTS,
    DEBTS,
    FORM_FIELDS,
    FORMS,
    MONEY_TOTAL,
    SUMMARY_KEY,
)
from evenkeel.storage.scratch import materialize, materialize_all

_LINEAGE_KEY = (*SUMMARY_KEY, "dataset", "source_file")
_LINEAGE_COLUMNS = (
    *_LINEAGE_KEY,
    "fact_rows",
    "records",
    *DEBT_AMOUNTS,
    "total_debt",
    "capacity",
)
# At this sampling fraction, a person with a few thousand debts almost certainly appears at least twice.
_SAMPLED_SHARE = 0.005


def summary_lineage(portfolio: Portfolio) -> DataFrame:
    """Attribute each proposal row once to its debt file and once to its form file, then aggregate by summary row.

    ``fact_rows`` counts the attributed rows and ``source_records`` counts the file's records that produced them.
    """
    forms, debts = materialize_all(
        portfolio.forms.select(*FORM_FIELDS, "source_file"),
        portfolio.debts.select(
            "person_id", *DEBT_AMOUNTS, "creditor_type", "source_file"
        ),
    )
    non_skewed, skewed = _split_skewed_people(Portfolio(forms, debts, portfolio.floor))
    lineage = _build_direct_lineage(non_skewed).unionByName(
        _build_preaggregated_lineage(skewed)
    )
    return (
        indicators.allocate_installments(lineage)
        .groupBy(*_LINEAGE_KEY)
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("records").alias("source_records"),
            sum_money("balance").alias("total_debt"),
            sum_money("installment").alias("current_installment"),
            F.sum("allocated_installment").alias("proposed_installment"),
        )
    )


def _split_skewed_people(portfolio: Portfolio) -> tuple[Portfolio, Portfolio]:
    """Split the portfolio into non-skewed people (never more than one form, and few debts) and everyone else.

    False positives from the sample or the filter produce the same lineage and only cost more to process.
    """
    forms, debts = portfolio.forms, portfolio.debts
    counts = union_all(
        df.groupBy("person_id").count()
        for df in (forms, debts.sample(_SAMPLED_SHARE, seed=0))
    )
    is_skewed = may_match(materialize(counts.filter("count > 1").select("person_id")))
    return tuple(
        Portfolio(forms.filter(cond), debts.filter(cond), portfolio.floor)
        for cond in (~is_skewed, is_skewed)
    )


def _build_direct_lineage(portfolio: Portfolio) -> DataFrame:
    """Build lineage for non-skewed people. Each debt is one proposal row, and the join and totals share one shuffle."""
    forms = portfolio.forms.filter("department is not null").withColumnRenamed(
        "source_file", FORMS
    )
    facts = portfolio.debts.withColumnRenamed("source_file", DEBTS).join(
        forms, "person_id"
    )
    person_window = Window.partitionBy("person_id")
    debt_sum, installment_sum = (
        F.sum(name).over(person_window).cast(MONEY_TOTAL) for name in DEBT_AMOUNTS
    )
    # A form counts once per creditor type. Debts can be numbered in any order, so skip orderBy to avoid an extra sort.
    running_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    type_filters = (
        col("creditor_type") == creditor_type for creditor_type in CREDITOR_TYPES
    )
    debt_no = coalesce(
        *(
            when(has_type, count_if(has_type).over(running_window))
            for has_type in type_filters
        )
    )
    with_totals = facts.withColumns(
        {
            "total_debt": debt_sum,
            "current_installment": installment_sum,
            "debt_no": debt_no,
        }
    )
    enriched = indicators.with_indicators(with_totals, portfolio.floor)
    lineage = enriched.unpivot(
        enriched.drop(DEBTS, FORMS).columns, [DEBTS, FORMS], "dataset", "source_file"
    )
    is_new_record = (col("dataset") == DEBTS) | (col("debt_no") == 1)
    return lineage.withColumns(
        {"fact_rows": lit(1), "records": is_new_record.cast("int")}
    ).select(*_LINEAGE_COLUMNS)


def _build_preaggregated_lineage(portfolio: Portfolio) -> DataFrame:
    """Build lineage for people with any number of debts and forms.

    Both sides are aggregated by person and file before the join, so individual proposal rows are never generated.
    """
    forms, debts = materialize_all(
        portfolio.forms, portfolio.totalled_by("creditor_type", "source_file").debts
    )
    stored = Portfolio(forms, debts, portfolio.floor)
    cases = materialize(
        stored.proposed_cases().select(*CASE_KEY, *indicators.CASE_INDICATORS, "forms")
    )

    form_counts = forms.groupBy(*CASE_KEY, "source_file").agg(count("*").alias("forms"))
    totals = debts.groupBy("person_id", "creditor_type").agg(
        *(F.sum(c).alias(c) for c in ("debts", *DEBT_AMOUNTS))
    )
    by_dataset = {
        DEBTS: stored.pair(debts, cases).withColumn("records", col("debts")),
        FORMS: stored.pair(
            totals, indicators.attach_indicators(form_counts, cases)
        ).withColumn("records", col("forms")),
    }
    lineage = union_with_label("dataset", by_dataset).withColumns(
        {c: scale_by_form_count(c) for c in DEBT_AMOUNTS}
    )
    return lineage.withColumn("fact_rows", col("debts") * col("forms")).select(
        *_LINEAGE_COLUMNS
    )
