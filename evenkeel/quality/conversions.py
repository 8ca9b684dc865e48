"""Reports on how raw values are normalized, and regression cases for the conversion rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dayofmonth, lit, trim, when

from evenkeel.functions.conversions import has_excess_precision, parse_date, parse_money
from evenkeel.operators.stacking import union_all, value_counts
from evenkeel.plans.staging import DEBT_CLEANERS, FORM_CLEANERS
from evenkeel.schema import DEBT_AMOUNTS, FORM_AMOUNTS
from evenkeel.session import create_small_dataframe

# Regression cases whose results must never change: (value type, raw value, expected result).
FIXED_CASES = (
    ("money", "R$ 1.234,56", "1234.56"),
    ("money", "3800.50", "3800.50"),
    ("money", "sem renda", None),
    ("date", "2026-08-01", "2026-08-01"),
    ("date", "01/08/2026", "2026-08-01"),
    ("date", "2026/08/01", "2026-08-01"),
    ("date", "2026-02-30", None),
)


def failing_cases(
    spark: SparkSession, cases: Sequence[tuple] = FIXED_CASES
) -> DataFrame:
    """Return the cases whose ``actual`` result differs from ``expected``."""
    cases_df = create_small_dataframe(
        spark, cases, "kind string, raw_value string, expected string"
    )
    as_money = parse_money("raw_value").cast("string")
    as_date = parse_date("raw_value").cast("string")
    converted_df = cases_df.withColumn(
        "actual", when(col("kind") == "money", as_money).otherwise(as_date)
    )
    return converted_df.filter(~col("actual").eqNullSafe(col("expected")))


def assert_fixed_cases_pass(
    spark: SparkSession, cases: Sequence[tuple] = FIXED_CASES
) -> None:
    """Raise a ``ValueError`` listing all failures if any regression case fails."""
    failures = failing_cases(spark, cases).take(len(cases))
    if failures:
        messages = (
            f"{case.raw_value!r} gave {case.actual}, not {case.expected}"
            for case in failures
        )
        raise ValueError(f"conversions have changed: {'; '.join(messages)}")


def normalization_mapping(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Return each distinct raw value in ``columns`` with its count and its cleaned value in ``output_column``."""
    cleaners = {**FORM_CLEANERS, **DEBT_CLEANERS}
    cleaned_values = [
        when(col("column_name") == name, cleaners[name]("raw_value"))
        for name in columns
    ]
    return value_counts(df, columns).withColumn(
        output_column, coalesce(*cleaned_values)
    )


def conversion_outcomes(raw_forms: DataFrame, raw_debts: DataFrame) -> DataFrame:
    """Count the dates and amounts that are missing, unparseable, suspicious or successfully converted."""

    def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.unpivot([], list(columns), "column_name", "raw_value")

    def classify(
        parsed_column: str, is_suspicious: Column, warning_label: str
    ) -> Column:
        return (
            when(coalesce(trim("raw_value"), lit("")) == "", "missing")
            .when(col(parsed_column).isNull(), "unreadable")
            .when(is_suspicious, warning_label)
            .otherwise("converted")
        )

    amounts = union_all(
        [
            unpivot_columns(raw_forms, FORM_AMOUNTS),
            unpivot_columns(raw_debts, DEBT_AMOUNTS),
        ]
    )
    amounts = amounts.withColumn("amount", parse_money("raw_value"))
    dates = unpivot_columns(raw_forms, ["ref_month"]).withColumn(
        "day", parse_date("raw_value")
    )
    classified_df = union_all(
        [
            amounts.withColumn(
                "outcome",
                classify("amount", has_excess_precision("raw_value"), "digits_cut"),
            ),
            dates.withColumn(
                "outcome", classify("day", dayofmonth("day") != 1, "mid_month")
            ),
        ]
    )
    return classified_df.groupBy("column_name", "outcome").agg(
        count("*").alias("value_count"), F.sum("amount").alias("amount")
    )
