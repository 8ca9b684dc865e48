"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from evenkeel.llm.common.frames import text_or_empty
from evenkeel.storage.scratch import materialize

# Sort keys that give a sample a deterministic, pseudo-random order.
SAMPLE_ORDER = ("draw", "text_hash", "label")


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``features`` and ``label`` for up to ``max_examples`` documents, sampled independently of partitioning.

    Null labels and labels with no matching document are ignored. Labels are deduplicated, and a document with
    several distinct labels yields one example per label.

    Args:
        labels: a DataFrame with columns ``id_col`` and ``label``.
        features: an expression over the column ``text``.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    valid_labels = (
        labels.select(col(id_col).alias("id"), "label")
        .dropna()
        .distinct()
        .join(texts_df, "id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("id"))
        .orderBy("draw", "id", "label")
        .limit(max_examples)
    )
    # Broadcast the sampled labels (at most ``max_examples`` rows) to avoid shuffling the texts.
    examples_df = texts_df.join(broadcast(sampled_labels), "id").select(
        "draw", xxhash64("text").alias("text_hash"), "label", features.alias("features")
    )
    examples_df = materialize(examples_df)
    if examples_df.count() > max_examples:
        # Duplicate document IDs fanned out the join, so reapply the limit.
        return materialize(examples_df.orderBy(*SAMPLE_ORDER).limit(max_examples))
    return examples_df
