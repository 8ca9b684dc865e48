"""Data quality checks that a build must pass, declared by table, column and rule."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from evenkeel.operators.stacking import union_all
from evenkeel.policy import BANDS, CREDITOR_TYPES, DEPARTMENTS
from evenkeel.quality import rules
from evenkeel.quality.conversions import failing_cases
from evenkeel.session import run_concurrently, create_small_dataframe
from evenkeel.storage.scratch import materialize, scratch_scope
from evenkeel.storage.store import Tables

Layers = Mapping[str, DataFrame] | Tables


@dataclass(frozen=True)
class Check:
    """A named query that returns violations. ``layer`` is the table whose build it gates.

    ``tally`` optionally builds an aggregate that counts violations in one pass with other checks on the same layer.
    If the query returns grouped violations, ``weight`` names the column that holds each group's count.
    """

    name: str
    layer: str | None
    violations: Callable[[Layers], DataFrame]
    tally: Callable[[], Column] | None = None
    weight: str | None = None

    def count(self, layers: Layers) -> int:
        """Count the violations in a standalone query."""
        violations_df = self.violations(layers)
        return (
            (violations_df.agg(F.sum(self.weight)).first()[0] or 0)
            if self.weight
            else violations_df.count()
        )


def not_null(layer: str, column: str) -> Check:
    name = f"{layer}.{column}.not_null"
    return Check(
        name,
        layer,
        lambda t: t[layer].filter(isnull(column)),
        lambda: count_if(isnull(column)),
    )


def unique(layer: str, column: str) -> Check:
    return Check(
        f"{layer}.{column}.unique",
        layer,
        lambda t: rules.duplicate_values(t[layer], column),
    )


def accepted_values(layer: str, column: str, accepted: Sequence[str]) -> Check:
    return Check(
        f"{layer}.{column}.accepted_values",
        layer,
        lambda t: rules.unaccepted_values(t[layer], column, accepted),
        lambda: count_distinct(when(~col(column).isin(*accepted), col(column))),
    )


def relationships(layer: str, column: str, parent: str) -> Check:
    def find_orphaned_keys(t: Layers) -> DataFrame:
        # Pre-aggregate to one row per key in a single scan, so only the aggregate is sampled and joined.
        key_counts = materialize(
            t[layer].groupBy(column).agg(F.count("*").alias("occurrences"))
        )
        return rules.orphaned_rows(key_counts, column, t[parent])

    return Check(
        f"{layer}.{column}.relationships",
        layer,
        find_orphaned_keys,
        weight="occurrences",
    )


def _leaked_ids(t: Layers) -> DataFrame:
    return rules.quarantine_leaks(
        t["debt_fact"].select("debt_id"), t["quarantine_debts"]
    )


SUITE = (
    not_null("debt_fact", "debt_id"),
    unique("debt_fact", "debt_id"),
    not_null("debt_fact", "person_id"),
    relationships("debt_fact", "person_id", parent="stage_forms"),
    not_null("debt_fact", "ref_month"),
    accepted_values("debt_fact", "creditor_type", CREDITOR_TYPES),
    not_null("person_month", "person_id"),
    unique("person_month", "person_id"),
    accepted_values("person_month", "band", BANDS),
    not_null("person_month", "capacity"),
    not_null("settlement_summary", "ref_month"),
    accepted_values("settlement_summary", "department", DEPARTMENTS),
    not_null("settlement_summary", "proposed_installment"),
    Check(
        "within_capacity",
        "debt_proposal",
        lambda t: rules.capacity_violations(t["debt_proposal"]),
    ),
    Check("quarantine_leak", "debt_fact", _leaked_ids),
    Check("conversions", None, lambda t: failing_cases(t["stage_forms"].sparkSession)),
)


def run_checks(
    spark: SparkSession, layers: Layers, checks: Sequence[Check] = SUITE
) -> DataFrame:
    """Count the violations of every check, so that one failure does not mask another.

    Checks without a ``tally`` run eagerly as separate queries. As branches of a single query they would
    share its partitions, leaving each with a few very large ones.
    """
    eager_checks = [check for check in checks if not check.tally]
    with scratch_scope():
        eager_counts = run_concurrently(
            spark, *(partial(check.count, layers) for check in eager_checks)
        )
    count_rows = [(check.name, 0) for check in checks] + [
        (check.name, count) for check, count in zip(eager_checks, eager_counts)
    ]
    count_dfs = [
        create_small_dataframe(spark, count_rows, "check_name string, found bigint")
    ]
    layer_aggs = defaultdict(list)
    for check in checks:
        if check.tally:
            layer_aggs[check.layer].append(
                struct(
                    lit(check.name).alias("check_name"), check.tally().alias("found")
                )
            )
    count_dfs += [
        layers[layer].agg(array(*aggs).alias("all")).select(inline("all"))
        for layer, aggs in layer_aggs.items()
    ]
    counts = (
        union_all(count_dfs)
        .groupBy("check_name")
        .agg(F.sum("found").alias("violations"))
    )
    return counts.withColumn("passed", col("violations") == 0)
