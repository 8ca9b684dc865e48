"""Exact deduplication by tree-merging sorted runs of digests, using only Spark built-in functions.

Each input partition is a leaf that sorts its text digests into runs. At each level of a binomial tree of
radix ``fan_in``, neighbouring nodes shuffle and merge their runs, keeping one entry per text with its
surviving ID and row count. Merging nodes also range-partition the digests, so a run never grows larger than
a leaf's, the root has the same parallelism as the leaves, and a merge sees each text at most ``fan_in``
times regardless of how often it occurs.

To guard against hash collisions, entries merge only if the length and a second, independent hash also match.
Finally, every duplicate is compared byte for byte with its group's surviving row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    conv,
    get,
    inline_outer,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from evenkeel.llm.common.frames import (
    document_key,
    filter_documents_by_key,
    materialize_and_clean_shuffle,
    text_or_empty,
)
from evenkeel.operators.joins import salted_join
from evenkeel.storage.scratch import materialize, scratch_scope

_LEAF_RANGE_BITS = 6
_KEEP_STRATEGIES = {"smallest": array_min, "largest": array_max}


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    fan_in: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose full texts are identical after lower-casing A-Z, and mark the row to keep in each group.

    Returns one row per input row: its ID, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of
    the lower-cased text. Null text is treated as empty. A null ID is kept only if every ID in its group is null.
    All rows in a group that share the surviving ID are marked ``kept``. Other columns are ignored, and empty input
    gives an empty result.

    Args:
        keep: whether to keep the ``smallest`` or the ``largest`` ID.
        fan_in: number of nodes merged at each level. Must be a power of two.
    """
    return _verdicts(docs, keep, fan_in, id_col, text_col).select(
        col("document.id").alias(id_col),
        col("survivor.id").alias("keep_id"),
        "group_size",
        col("document.id").eqNullSafe(col("survivor.id")).alias("kept"),
        lower(F.hex("identity.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    fan_in: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one row, with all its columns, for each group found by ``find_exact_duplicates``."""
    survivors = (
        _verdicts(docs, keep, fan_in, id_col, text_col)
        .filter("document = survivor")
        .select("document")
    )
    return filter_documents_by_key(docs, survivors, id_col, text_col)


def _verdicts(
    docs: DataFrame, keep: str, fan_in: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each ``document`` with its text fingerprint (``identity``), group ``survivor`` and ``group_size``."""
    if keep not in _KEEP_STRATEGIES or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and fan_in a power of two from 2"
        )
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    lowercased = texts.withColumn("text", _ascii_lower(col("text")))
    leaves = materialize(
        lowercased.select(
            spark_partition_id().alias("node"),
            _identity(col("text")).alias("identity"),
            "document",
        )
    )
    groups = _tree_merge(leaves, keep, fan_in)
    assignments = materialize_and_clean_shuffle(
        salted_join(leaves.drop("node"), groups, ["identity"])
    )
    _check_hash_collisions(texts, assignments)
    return assignments


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _identity(text: Column) -> Column:
    digest = unhex(sha2(text, 256))
    return struct(
        digest.alias("digest"),
        octet_length(text).alias("bytes"),
        xxhash64(text).alias("witness"),
    )


def _tree_merge(leaves: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """Merge the leaves level by level and return the root's entries, one per ``identity``."""
    max_node = leaves.agg(F.max("node")).first()[0] or 0
    entries = leaves.selectExpr(
        "node", "identity", "document as survivor", "1L as group_size"
    )
    range_bits = _LEAF_RANGE_BITS
    radix_bits = fan_in.bit_length() - 1
    entries = _merge_runs(entries, range_bits, keep)
    while max_node:
        max_node >>= radix_bits
        range_bits += radix_bits
        entries = _merge_runs(
            entries.withColumn("node", shiftright("node", radix_bits)), range_bits, keep
        )
    return entries.drop("node")


def _merge_runs(entries: DataFrame, range_bits: int, keep: str) -> DataFrame:
    """Merge entries into one sorted, deduplicated run per node and digest range."""
    leading_bits = conv(F.hex(substring("identity.digest", 1, 7)), 16, 10).cast("long")
    grouped = entries.groupBy("node", shiftright(leading_bits, 56 - range_bits))
    # Spark sorts an array of structs by merging its already sorted subsequences, which here are the incoming runs.
    runs = grouped.agg(
        sort_array(collect_list(struct("identity", "survivor", "group_size"))).alias(
            "run"
        )
    )
    run, bounds = col("run"), col("bounds")

    def is_group_boundary(index: Column) -> Column:
        return ~get(run, index - 1)["identity"].eqNullSafe(get(run, index)["identity"])

    def merge_group(start: Column, group_index: Column) -> Column:
        group = F.slice(run, start + 1, get(bounds, group_index + 1) - start)
        docs_with_id = F.filter(
            group["survivor"], lambda document: document["id"].isNotNull()
        )
        return struct(
            get(run, start)["identity"].alias("identity"),
            coalesce(
                _KEEP_STRATEGIES[keep](docs_with_id),
                _KEEP_STRATEGIES[keep](group["survivor"]),
            ).alias("survivor"),
            aggregate(
                group["group_size"], lit(0).cast("long"), lambda total, n: total + n
            ).alias("group_size"),
        )

    with_bounds = runs.withColumn(
        "bounds", F.filter(sequence(lit(0), size(run)), is_group_boundary)
    )
    return with_bounds.select(
        "node",
        inline_outer(transform(F.slice(bounds, 1, size(bounds) - 1), merge_group)),
    )


def _check_hash_collisions(texts: DataFrame, assignments: DataFrame) -> None:
    """Raise if two different texts collide on every hash, rather than silently dropping a document."""
    with scratch_scope():
        duplicates = (
            assignments.filter("group_size > 1")
            .select("document", "survivor")
            .distinct()
        )
        members = materialize_and_clean_shuffle(
            texts.join(duplicates, "document").withColumn(
                "text", _ascii_lower(col("text"))
            )
        )
        survivor_texts = (
            members.filter("document = survivor")
            .selectExpr("survivor", "text as kept_text")
            .distinct()
        )
        text_pairs = salted_join(
            members.filter("document != survivor"), survivor_texts, ["survivor"]
        )
        if n_collisions := text_pairs.filter("text != kept_text").count():
            raise RuntimeError(
                f"{n_collisions} documents differ from the text with which they share all hashes"
            )
