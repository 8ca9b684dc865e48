"""Indicators computed directly from forms and debts, without building the intermediate layers."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    struct,
    when,
)

from evenkeel.operators.joins import salted_join, many_to_many_join
from evenkeel.plans import indicators, staging
from evenkeel.policy import CREDITOR_TYPES, SUBSISTENCE_FLOOR
from evenkeel.schema import CASE_KEY, DEBT_AMOUNTS, FORM_FIELDS, MONEY_TOTAL
from evenkeel.sources.tables import read_raw
from evenkeel.storage.scratch import materialize_all

_PERSON_TOTALS = {"total_debt": "balance", "current_installment": "installment"}


def scale_by_form_count(total_column: str) -> Column:
    """Multiply a per-person debt total by the case's ``forms`` count, since each debt is counted once per form."""
    # Nearly every case has one form, and multiplying high-precision decimals is slow.
    scaled_total = (col(total_column) * col("forms")).cast(MONEY_TOTAL)
    return when(col("forms") == 1, col(total_column).cast(MONEY_TOTAL)).otherwise(
        scaled_total
    )


@dataclass(frozen=True)
class Portfolio:
    """Valid forms and admitted debts, with the subsistence floor used to compute their indicators.

    The methods return the same rows as the stored layers. For results that are not at debt grain, debts are
    pre-aggregated per person before the join to forms. This reduces a hot key, such as a placeholder debtor,
    to one row map-side and avoids building the fact table.

    Attributes:
        unfiltered: the debts and forms before admission filtering, where hot keys are much cheaper to detect.
        within: grouping columns in both inputs that separate independent portfolios in the aggregated results.
    """

    forms: DataFrame
    debts: DataFrame
    floor: Decimal = SUBSISTENCE_FLOOR
    unfiltered: tuple[DataFrame, DataFrame] | None = None
    within: tuple[str, ...] = ()

    @classmethod
    def from_raw(
        cls,
        raw_forms: DataFrame,
        raw_debts: DataFrame,
        floor: Decimal = SUBSISTENCE_FLOOR,
    ) -> "Portfolio":
        forms = staging.stage_forms(raw_forms)
        debts = staging.clean_debts(raw_debts)
        return cls(
            staging.valid_records(forms),
            staging.admit_debts(debts),
            floor,
            unfiltered=(debts, forms),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, floor: Decimal = SUBSISTENCE_FLOOR
    ) -> "Portfolio":
        """Load a portfolio from the raw tables in ``data_dir``."""
        return cls.from_raw(*read_raw(spark, data_dir), floor)

    def totalled_by(self, *columns: str) -> "Portfolio":
        """Return a copy with debts aggregated per person and ``columns``, and the row count in a ``debts`` column."""
        totals = [F.sum(name).alias(name) for name in DEBT_AMOUNTS]
        grouped = self.debts.groupBy(*self._person_key, *columns)
        return replace(self, debts=grouped.agg(count("*").alias("debts"), *totals))

    def materialized(self, *debt_columns: str) -> "Portfolio":
        """Materialize both inputs for repeated reads, pruning debts to the join key, amounts and ``debt_columns``."""
        forms = self.forms.select(*self.within, *FORM_FIELDS)
        debts = self.debts.select(*self._person_key, *DEBT_AMOUNTS, *debt_columns)
        forms, debts = materialize_all(forms, debts)
        return replace(self, forms=forms, debts=debts, unfiltered=None)

    def cases(self, *person_aggs: Column) -> DataFrame:
        """Return ``person_month`` with each case's ``forms`` count and any extra per-person debt aggregates."""
        totals = [F.sum(amount).alias(name) for name, amount in _PERSON_TOTALS.items()]
        return self._judge(
            self.debts.groupBy(*self._person_key).agg(*totals, *person_aggs)
        )

    def proposed_cases(self, *person_aggs: Column) -> DataFrame:
        """Return the ``cases`` eligible for a proposal: those with a non-null department."""
        return self.cases(*person_aggs).filter(col("department").isNotNull())

    def pair(self, debts: DataFrame, cases: DataFrame) -> DataFrame:
        """Join debt-derived rows to form-derived rows, many-to-many on the person key."""
        return many_to_many_join(debts, cases, self._person_key, like=self._key_samples)

    def debt_fact(self) -> DataFrame:
        """Join each debt to every form of its debtor."""
        return self.pair(self.debts, self.forms.select(*FORM_FIELDS)).select(
            *indicators.FACT_COLUMNS
        )

    def person_month(self) -> DataFrame:
        """Compute the indicators for every case with at least one debt."""
        return self.cases().drop("forms")

    def debt_proposal(self) -> DataFrame:
        """Compute each fact row's installment. Indicators are joined to forms first, so debts are joined only once."""
        portfolio = self.materialized("debt_id", "creditor", "creditor_type")
        forms = indicators.attach_indicators(portfolio.forms, portfolio.cases())
        fact = portfolio.pair(portfolio.debts, forms).select(
            *indicators.FACT_COLUMNS, *indicators.CASE_INDICATORS
        )
        return indicators.allocate_installments(fact)

    def type_shares(self) -> DataFrame:
        """Return one share per proposed case and creditor type; ``is_first_share`` flags one row per case."""

        def aggregate_type(type_name: str) -> Column:
            has_type = col("creditor_type") == type_name
            amounts = (
                F.sum(when(has_type, col(name))).alias(name) for name in DEBT_AMOUNTS
            )
            return struct(
                lit(type_name).alias("creditor_type"),
                count_if(has_type).alias("debts"),
                *amounts
            )

        # Keep one row per person through the shuffle and the join, then explode to one row per creditor type.
        cases = self.proposed_cases(
            array(*map(aggregate_type, CREDITOR_TYPES)).alias("types")
        )
        first_type = coalesce(
            *(
                when(col("types")[i].debts > 0, type_name)
                for i, type_name in enumerate(CREDITOR_TYPES)
            )
        )
        type_totals = cases.select(
            "*", first_type.alias("first_type"), inline_outer("types")
        ).filter("debts > 0")
        type_totals = type_totals.withColumn(
            "is_first_share", col("creditor_type") == col("first_type")
        )

        scaled_amounts = {name: scale_by_form_count(name) for name in DEBT_AMOUNTS}
        shares = type_totals.withColumns(
            {**scaled_amounts, "debt_rows": col("debts") * col("forms")}
        )
        return indicators.allocate_installments(shares.drop("types", "first_type"))

    def settlement_summary(self) -> DataFrame:
        """Aggregate people, debt, installments and mean burden by month, department, band and creditor type."""
        return indicators.summarize(self.type_shares(), self.within)

    def _judge(self, debt_totals: DataFrame) -> DataFrame:
        """Join each person's debt totals to their cases and compute the indicators."""
        form_aggregates = self.forms.groupBy(*self.within, *CASE_KEY).agg(
            *indicators.declared_amounts(), count("*").alias("forms")
        )
        cases = salted_join(
            form_aggregates, debt_totals, self._person_key, like=self._key_samples[1]
        )
        scaled_cases = cases.withColumns(
            {name: scale_by_form_count(name) for name in _PERSON_TOTALS}
        )
        return indicators.with_indicators(scaled_cases, self.floor)

    @property
    def _key_samples(self) -> tuple[DataFrame, DataFrame]:
        return self.unfiltered or (self.debts, self.forms)

    @property
    def _person_key(self) -> Sequence[str]:
        return (*self.within, "person_id")
