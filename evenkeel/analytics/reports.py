"""Proposal reports for management, creditors and case workers."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    grouping,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from evenkeel.functions.finance import sum_money, integer_divide
from evenkeel.operators.joins import salted_join, equi_join
from evenkeel.operators.ordered import exact_medians, number_rows, top_k
from evenkeel.plans.indicators import (
    SHARE_COLUMNS,
    allocate_installments,
    summary_measures,
)
from evenkeel.plans.portfolio import Portfolio, scale_by_form_count
from evenkeel.policy import BANDS
from evenkeel.schema import CASE_KEY, DEBT_AMOUNTS, MONEY_TOTAL, SUMMARY_KEY
from evenkeel.storage.scratch import materialize


def summary_subtotals(portfolio: Portfolio) -> DataFrame:
    """Compute all summary subtotals within each month. Rolled-up dimensions are null.

    Distinct person counts are exact at every level, and the mean burden is reported both per debt and per person.
    """
    month, *dimensions = SUMMARY_KEY
    levels = [
        [month, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    shares = materialize(
        portfolio.type_shares().select(*SHARE_COLUMNS, "is_first_share")
    )
    person_counts = shares.groupingSets(levels, *SUMMARY_KEY).agg(
        count_distinct("person_id").alias("people")
    )

    # All measures except the distinct count are additive, so roll them up from the small finest-grain aggregate.
    burden = col("burden_pct")
    debt_rows = col("debt_rows")
    base_agg = shares.groupBy(*SUMMARY_KEY, "is_first_share").agg(
        *(
            F.sum(name).alias(name)
            for name in (*DEBT_AMOUNTS, "allocated_installment", "debt_rows")
        ),
        (F.sum(burden * debt_rows) / F.sum(debt_rows)).alias("burden_pct"),
        F.sum(burden).alias("case_burdens"),
        count("*").alias("cases"),
    )

    def mean_per_case(condition: Column) -> Column:
        return F.sum(when(condition, col("case_burdens"))) / F.sum(
            when(condition, col("cases"))
        )

    is_type_rollup = grouping("creditor_type") == 1
    case_avg = when(is_type_rollup, mean_per_case(col("is_first_share"))).otherwise(
        mean_per_case(lit(True))
    )
    totals = base_agg.groupingSets(levels, *SUMMARY_KEY).agg(
        *summary_measures(), case_avg.alias("person_avg_burden_pct")
    )
    return equi_join(person_counts, totals, SUMMARY_KEY, null_safe=True)


def creditor_statement(portfolio: Portfolio) -> DataFrame:
    """Report outstanding debt, current instalments and proposed instalments by month, creditor and creditor type."""
    creditor_key = ["creditor", "creditor_type"]
    portfolio = portfolio.totalled_by(*creditor_key).materialized(
        *creditor_key, "debts"
    )
    cases = portfolio.proposed_cases().select(
        *CASE_KEY, "forms", "total_debt", "capacity"
    )
    scaled_amounts = {name: scale_by_form_count(name) for name in DEBT_AMOUNTS}
    shares = allocate_installments(
        portfolio.pair(portfolio.debts, cases).withColumns(scaled_amounts)
    )

    # Count each debtor and their debts once, even if they have cases in several departments.
    debtors = shares.groupBy("ref_month", *creditor_key, "person_id").agg(
        F.max("debts").alias("debts"),
        *(F.sum(name).alias(name) for name in (*DEBT_AMOUNTS, "allocated_installment")),
        F.sum(when(col("capacity") == 0, col("balance"))).alias("unpayable"),
    )
    statement = materialize(
        debtors.groupBy("ref_month", *creditor_key).agg(
            count("*").alias("people"),
            F.sum("debts").alias("debts"),
            sum_money("balance").alias("total_debt"),
            sum_money("installment").alias("current_installment"),
            F.sum("allocated_installment").alias("proposed_installment"),
            sum_money("unpayable").alias("unpayable_debt"),
        )
    )
    monthly_totals = statement.groupBy("ref_month").agg(
        F.sum("total_debt").cast("double").alias("debt_of_month")
    )
    ratios = {
        "coverage": try_divide(
            "proposed_installment", col("current_installment").cast("double")
        ),
        "debt_share": col("total_debt").cast("double") / col("debt_of_month"),
    }
    return (
        salted_join(statement, monthly_totals, ["ref_month"])
        .withColumns(ratios)
        .drop("debt_of_month")
    )


def count_band_transitions(cases: DataFrame) -> DataFrame:
    """Count the people moving between bands from one calendar month to the next.

    A person's band for a month is the highest among their cases that month. ``from_band`` is ``none`` for
    anyone without a case in the previous month.
    """
    bands = lit(list(BANDS))
    highest_band = element_at(
        bands, F.max(array_position(bands, col("band"))).cast("int")
    )
    monthly = cases.groupBy(
        "person_id", trunc("ref_month", "month").alias("month_start")
    ).agg(highest_band.alias("to_band"))
    # Each window partition has at most one row per calendar month.
    window = Window.partitionBy("person_id").orderBy("month_start")
    consecutive = add_months(lag("month_start").over(window), 1) == col("month_start")
    transitions = monthly.withColumn(
        "from_band", when(consecutive, lag("to_band").over(window)).otherwise("none")
    )
    return transitions.groupBy("month_start", "from_band", "to_band").agg(
        count("*").alias("people")
    )


def priority_cases(cases: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` cases per month and department whose current instalments most exceed their capacity."""
    shortfall = (col("current_installment") - col("capacity")).cast(MONEY_TOTAL)
    over_capacity = cases.withColumn("shortfall", shortfall).filter("shortfall > 0")
    ranked = top_k(
        over_capacity,
        ["ref_month", "department"],
        [desc("shortfall"), "person_id"],
        top_n,
    )
    return ranked.select(
        "ref_month",
        "department",
        col("row_no").alias("priority_no"),
        "person_id",
        "shortfall",
        "capacity",
        "current_installment",
        "band",
    )


def income_deciles(cases: DataFrame) -> DataFrame:
    """Report debt, zero-capacity case counts and the exact median burden by month and income decile."""
    projected = cases.select(
        *CASE_KEY, "net_income", "total_debt", "capacity", "burden_pct"
    )
    ranked = number_rows(
        materialize(projected), ["ref_month"], ["net_income", "person_id", "department"]
    )
    decile = integer_divide((col("row_no") - 1) * 10, col("group_rows")).cast("int") + 1
    binned = materialize(
        ranked.withColumn("decile", decile).drop(
            "person_id", "department", "row_no", "group_rows"
        )
    )

    key = ["ref_month", "decile"]
    totals = binned.groupBy(*key).agg(
        count("*").alias("cases"),
        F.min("net_income").alias("min_income"),
        F.max("net_income").alias("max_income"),
        sum_money("total_debt").alias("total_debt"),
        count_if(col("capacity") == 0).alias("no_capacity"),
    )
    median = (col("lower_median") + col("upper_median")) / 2
    return totals.join(
        exact_medians(binned, key, "burden_pct").select(
            *key, median.alias("median_burden_pct")
        ),
        key,
    )
