"""Probabilistic domain classification using naive Bayes on hashed words."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_position, col, explode, lit

from evenkeel.llm.classifiers.examples import sample_labelled_documents
from evenkeel.llm.common.arrays import (
    to_list_array,
    matrix_to_list_array,
    segmented_sum,
)
from evenkeel.llm.common.frames import map_text_batches
from evenkeel.llm.common.words import split_words
from evenkeel.storage.scratch import scratch_scope

_BUCKETS = 1 << 14
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Log priors and per-bucket log likelihoods for ``domains``. ``None`` is the catch-all for other domains."""

    domains: tuple[str | None, ...]
    priors: np.ndarray
    likelihoods: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        buckets, offsets = _word_buckets(texts)
        log_likelihoods = np.column_stack(
            [segmented_sum(row[buckets], offsets) for row in self.likelihoods]
        )
        # Words are far from independent, so divide the log likelihood by the square root of the word count.
        logits = (
            self.priors
            + log_likelihoods / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = matrix_to_list_array(
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), posteriors], ["tokens", "posteriors"]
        )


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    *,
    max_examples: int = 10_000,
    label_col: str = "domain",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DomainModel:
    """Fit a classifier for ``domains`` on the documents labelled in ``labels``.

    Labels outside ``domains`` are grouped into a catch-all domain. Null labels and labels with no matching document
    are ignored. Domains without examples are dropped. If there are no examples, every text gets the catch-all domain.

    Args:
        max_examples: maximum number of labelled documents to sample for word counts.
    """
    class_names = [None, *domains]
    label_index = array_position(
        lit(list(domains)).cast("array<string>"), col(label_col).cast("string")
    )
    indexed_labels = labels.select(id_col, label_index.alias("label"))
    features = map_text_batches(
        lambda texts: to_list_array(*_word_buckets(texts)), "text", "array<int>"
    )
    with scratch_scope():
        sample_df = sample_labelled_documents(
            docs, indexed_labels, features, max_examples, id_col, text_col
        )
        # Append a sentinel bucket to each example so the same aggregation also counts examples per label.
        buckets_df = sample_df.select(
            "label", explode(array_append("features", _BUCKETS)).alias("bucket")
        )
        bucket_counts = buckets_df.groupBy("label", "bucket").count().toArrow()
    counts = np.zeros((len(class_names), _BUCKETS + 1))
    counts[bucket_counts["label"].to_numpy(), bucket_counts["bucket"].to_numpy()] = (
        bucket_counts["count"].to_numpy()
    )

    class_indices = np.flatnonzero(counts[:, -1]) if bucket_counts.num_rows else [0]
    smoothed_counts = counts[class_indices, :-1] + _SMOOTHING
    log_likelihoods = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return DomainModel(
        tuple(class_names[i] for i in class_indices),
        np.log1p(counts[class_indices, -1]),
        log_likelihoods,
    )


def predict_domains(model: DomainModel, text_col: str = "text") -> Column:
    """Return a struct of ``tokens`` (word count) and ``posteriors`` per text. Texts without words get the priors."""
    return map_text_batches(
        model.judge, text_col, "struct<tokens: long, posteriors: array<double>>"
    )


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return (words.hashes & np.uint64(_BUCKETS - 1)).astype(np.int32), words.offsets
