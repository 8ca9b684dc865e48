"""Incremental merge of new debts into the stored layers, equivalent to a full refresh without rewriting them."""

import logging
from decimal import Decimal
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from evenkeel.operators.comparing import fingerprint
from evenkeel.operators.joins import KeyCounts, semi_join
from evenkeel.operators.sieve import may_match, sparse_join
from evenkeel.operators.stacking import union_with_label
from evenkeel.plans import indicators, staging
from evenkeel.plans.layers import list_builds, get_build_floor, register_views
from evenkeel.plans.summary import adjust_summary
from evenkeel.policy import CREDITOR_TYPES
from evenkeel.schema import CASE_KEY, DEBT_FIELDS, FORM_AMOUNTS, MONEY_TOTAL, PROVENANCE
from evenkeel.session import run_concurrently
from evenkeel.storage.scratch import materialize, scratch_scope
from evenkeel.storage.store import Store, Transaction

log = logging.getLogger(__name__)

# Change feed of the cases modified by a merge; the table has one version per merge.
CASE_CHANGES = "case_changes"

# Indicators included in the change feed, mapped to their column names after the ``old_`` or ``new_`` prefix.
_REPORTED_COLUMNS = {
    "total_debt": "total_debt",
    "current_installment": "installment",
    "band": "band",
}
_STATES = ("old", "new")


def merge_debts(store: Store, raw_debts: DataFrame) -> DataFrame:
    """Merge a batch of raw debts into the stored layers and return the cases that changed.

    A new record that duplicates a stored ID moves that debt to quarantine. Only rows for the affected IDs and
    people are shuffled and written, the summary is adjusted by their delta, and all layers are updated in one
    transaction. The merge is idempotent: batches are identified by a content fingerprint, so a replay is a no-op.
    """
    floor = get_build_floor(store)
    build_no = len(list_builds(store, "stage_forms"))
    label = f"merge of {fingerprint(raw_debts, DEBT_FIELDS + PROVENANCE)} into build {build_no}"
    if store.has_committed(label):
        log.info("this batch has been merged before")
        return store[CASE_CHANGES].limit(0)
    with scratch_scope(), store.transaction(label) as transaction:
        _merge_records(transaction, staging.clean_debts(raw_debts), floor)
    register_views(store, salted=False)
    return store[CASE_CHANGES]


def changed_cases(cases: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted cases by comparing their ``old`` and ``new`` indicators (null if absent)."""
    changed = cases.filter(~col("old").eqNullSafe(col("new")))
    change_kind = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    reported_cols = [
        col(f"{state}.{column}").alias(f"{state}_{name}")
        for column, name in _REPORTED_COLUMNS.items()
        for state in _STATES
    ]
    return changed.select(*CASE_KEY, change_kind.alias("change_kind"), *reported_cols)


def _merge_records(
    transaction: Transaction, new_debts: DataFrame, floor: Decimal
) -> None:
    """Validate the new debts together with existing records that share their IDs, and update every layer."""
    # Find existing IDs using the ID column alone, so that full records are shuffled only for those IDs.
    id_counts = materialize(
        _count_duplicate_ids(transaction, new_debts.select("debt_id"))
    )
    existing_ids = id_counts.filter("stored > 0").select("debt_id")
    candidates = transaction.read("stage_debts", keys=existing_ids, exact=False)
    existing = materialize(
        semi_join(candidates, existing_ids, like=KeyCounts(id_counts))
    )
    staged = staging.count_occurrences(
        existing.drop("id_occurrences").unionByName(new_debts), id_counts.drop("stored")
    )
    staged = transaction.merge("stage_debts", staged, existing_ids)
    withdrawn = existing.filter(staging.is_admitted())
    admitted = staged.filter(staging.is_admitted())
    run_concurrently(
        transaction.spark,
        partial(_refresh_facts, transaction, withdrawn, admitted, floor),
        partial(
            transaction.merge,
            "quarantine_debts",
            staging.quarantine_debts(staged),
            existing_ids,
        ),
    )


def _count_duplicate_ids(transaction: Transaction, new_ids: DataFrame) -> DataFrame:
    """Return the incoming IDs that have duplicates, with their total record ``count`` and how many are ``stored``."""
    # Skip the Bloom filter: it would take two more passes over the batch, and IDs alone are cheap to shuffle.
    existing = transaction.read(
        "stage_debts", keys=new_ids.distinct(), exact=False, sieve=None
    )
    ids = union_with_label(
        "is_stored", {True: existing.select("debt_id"), False: new_ids}
    )
    counts = ids.groupBy("debt_id").agg(
        count("*").alias("count"), count_if("is_stored").alias("stored")
    )
    return counts.filter("count > 1 and count > stored")


def _refresh_facts(
    transaction: Transaction, withdrawn: DataFrame, admitted: DataFrame, floor: Decimal
) -> None:
    """Update the fact table and its downstream tables for people who have a debt added or removed.

    The inexact reads may include other people's rows, which belong to no affected case and are filtered out.
    """
    withdrawn_ids = withdrawn.select("debt_id")
    debts_by_person = materialize(
        withdrawn.unionByName(admitted).groupBy("person_id").count()
    )
    person_ids = debts_by_person.select("person_id")
    read_for_people = partial(
        transaction.read, keys=person_ids, exact=False, sieve=cache(may_match)
    )
    forms = read_for_people("stage_forms")
    existing_facts = read_for_people("debt_fact")
    added_facts = indicators.debt_fact(
        forms.filter("is_valid"), admitted, KeyCounts(debts_by_person)
    )
    added_facts = transaction.merge("debt_fact", added_facts, withdrawn_ids)
    existing_facts = sparse_join(
        existing_facts, withdrawn_ids.withColumn("in_new", lit(False)), ["debt_id"]
    )
    facts = existing_facts.unionByName(
        added_facts.withColumn("in_old", lit(False)), allowMissingColumns=True
    )
    facts = facts.fillna(True, ["in_old", "in_new"])

    # Materialize the cases with their indicators to avoid recomputing them for each table below.
    case_measures = _with_state_measures(_aggregate_affected_cases(facts), floor).drop(
        *FORM_AMOUNTS
    )
    cases = materialize(
        case_measures.withColumn("count", _case_total("new", "debt_rows"))
    )
    new_cases = transaction.merge(
        "person_month",
        cases.filter("new is not null").select(*CASE_KEY, "new.*"),
        person_ids,
    )
    new_facts = facts.filter("in_new").select(*indicators.FACT_COLUMNS)
    proposal = indicators.debt_proposal(new_facts, new_cases, KeyCounts(cases))
    run_concurrently(
        transaction.spark,
        partial(
            adjust_summary,
            transaction,
            _type_shares(cases, "old"),
            _type_shares(cases, "new"),
        ),
        partial(transaction.merge, "debt_proposal", proposal, person_ids),
        partial(transaction.overwrite, CASE_CHANGES, changed_cases(cases)),
    )


def _aggregate_affected_cases(facts: DataFrame) -> DataFrame:
    """Aggregate old and new totals by creditor type in one shuffle, for cases with added or removed fact rows."""
    type_totals = (
        indicators.totals_by_type(col(f"in_{state}")).alias(f"{state}_types")
        for state in _STATES
    )
    is_affected = bool_or(col("in_old") != col("in_new")).alias("touched")
    cases = facts.groupBy(*CASE_KEY).agg(
        *indicators.declared_amounts(), *type_totals, is_affected
    )
    return cases.filter("touched").drop("touched")


def _case_total(state: str, measure: str) -> Column:
    """Sum a case's ``measure`` across all creditor types in the given state."""
    return sum(col(f"{state}_types")[i][measure] for i in range(len(CREDITOR_TYPES)))


def _with_state_measures(cases: DataFrame, floor: Decimal) -> DataFrame:
    """Add ``old`` and ``new`` structs with the case's ``person_month`` measures, or null if it has no debt."""
    for state in _STATES:
        totals = {
            "total_debt": _case_total(state, "balance"),
            "current_installment": _case_total(state, "installment"),
        }
        consolidated = cases.withColumns(
            {name: amount.cast(MONEY_TOTAL) for name, amount in totals.items()}
        )
        enriched = indicators.with_indicators(consolidated, floor)
        measures = struct(
            *enriched.drop(*CASE_KEY, *_STATES, "old_types", "new_types").columns
        )
        cases = enriched.select(
            *cases.columns,
            when(_case_total(state, "debt_rows") > 0, measures).alias(state),
        )
    return cases


def _type_shares(cases: DataFrame, state: str) -> DataFrame:
    """Return the cases' ``type_shares`` in the given state. Cases without a department get no proposal."""
    shares = cases.filter("department is not null").select(
        *CASE_KEY, f"{state}.*", inline(f"{state}_types")
    )
    return indicators.allocate_installments(shares.filter("debt_rows > 0"))
