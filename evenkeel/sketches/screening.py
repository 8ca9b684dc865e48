"""Low-cost checks on large datasets: a Bloom filter of known debt IDs, and samples for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, least, lit

from evenkeel.functions.text import clean_id
from evenkeel.operators.bloom import build_bloom_filter, probe_bloom_filter
from evenkeel.operators.sampling import stratified_sample
from evenkeel.plans.staging import debt_quarantine_reason


def known_id_digest(raw_debts: DataFrame) -> DataFrame:
    """Build a Bloom filter of all debt IDs, valid or not, using about 1.5 bytes per ID."""
    return build_bloom_filter(
        raw_debts.select(clean_id("debt_id").alias("debt_id")), "debt_id"
    )


def screen_ids(delivered_debts: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each delivered debt ID with its row count and a ``maybe_known`` flag, which has no false negatives."""
    ids = delivered_debts.groupBy(clean_id("debt_id").alias("debt_id")).agg(
        count("*").alias("delivered_rows")
    )
    return probe_bloom_filter(
        ids.filter(col("debt_id").isNotNull()), "debt_id", bloom_filter, "maybe_known"
    )


def audit_sample(
    staged_debts: DataFrame, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample from each quarantine reason and from the admitted debts.

    ``sample_weight`` is the number of records that each sampled record represents.
    """
    columns = ["debt_id", "person_id", "balance", "source_file"]
    records = staged_debts.select(
        coalesce(debt_quarantine_reason(), lit("admitted")).alias("stratum"), *columns
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    sample = stratified_sample(records, "stratum", per_stratum, seed)
    return sample.select(
        "stratum", "stratum_rows", weight.alias("sample_weight"), *columns
    )
