"""Table layout optimization for frequent incremental updates.

Merges and micro-batches look up rows by debt or person ID. A full build writes unsorted tables, which is cheapest
for reports but makes every lookup a full scan. Sorting them once by lookup key enables data skipping.
"""

from functools import partial

from evenkeel.session import run_concurrently
from evenkeel.storage.store import Store
from evenkeel.streaming.admission import ADMITTED_DEBTS
from evenkeel.streaming.indicators import TYPE_SHARES, UNCOVERED_DEBTS
from evenkeel.streaming.intake import VALID_FORMS

# Lookup key column for each table.
LOOKUP_KEYS = {
    "stage_debts": "debt_id",
    "stage_forms": "person_id",
    "debt_fact": "person_id",
    VALID_FORMS: "person_id",
    ADMITTED_DEBTS: "person_id",
    TYPE_SHARES: "person_id",
    UNCOVERED_DEBTS: "person_id",
}


def arrange(store: Store) -> dict[str, str]:
    """Sort the existing ``LOOKUP_KEYS`` tables in a single transaction and return their sort keys.

    Row contents are unchanged, and the sort order holds until the next full build. Any streaming pipeline on the
    store must be stopped while this runs.
    """
    with store.transaction("arrangement") as transaction:
        keys = {
            table: key for table, key in LOOKUP_KEYS.items() if table in transaction
        }
        run_concurrently(
            store.spark,
            *(partial(transaction.rewrite, table, [key]) for table, key in keys.items())
        )
    return keys
