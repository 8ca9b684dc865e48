"""Toxicity severity scoring using ordinal regression (``ordinal``) on words and stems.

Features record term presence regardless of position, so long texts do not dilute toxic terms. Spark aggregates the
training grades per term, and only terms significantly associated with the grade are selected as features.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    explode,
    sqrt,
    stddev_pop,
)

from evenkeel.llm.classifiers.examples import SAMPLE_ORDER, sample_labelled_documents
from evenkeel.llm.classifiers.ordinal import exceedance_probabilities, fit_ordinal
from evenkeel.llm.common.arrays import (
    to_list_array,
    flatten_lists,
    index_in,
    lengths_to_offsets,
    matrix_to_list_array,
    segmented_sum,
)
from evenkeel.llm.common.frames import map_text_batches
from evenkeel.llm.common.words import extract_term_sets
from evenkeel.storage.scratch import scratch_scope

# Minimum absolute z-score of the mean grade of texts containing a term, relative to the overall mean.
_MIN_TERM_SCORE = 3.0
_SEVERITY_SCHEMA = (
    "struct<expected: double, grade: int, score: double, probabilities: array<double>>"
)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model with weights for the hashed ``terms`` and thresholds between adjacent, ascending ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        terms, offsets = extract_term_sets(texts)
        prob_above = exceedance_probabilities(
            segmented_sum(
                np.append(self.weights, 0)[index_in(terms, self.terms)], offsets
            ),
            self.thresholds,
        )
        probabilities = np.abs(np.diff(prob_above, prepend=1, append=0))
        fields = {
            "expected": (probabilities * self.grades).sum(axis=1),
            "grade": self.grades[(prob_above >= 0.5).sum(axis=1)],
            "score": 1 - probabilities[:, self.grades <= 0].sum(axis=1),
            "probabilities": matrix_to_list_array(probabilities),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    split_top_grade: int = 1,
    max_examples: int = 30_000,
    max_terms: int = 4096,
    l1_penalty: float = 0.5,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SeverityModel:
    """Fit a model that predicts the integer grades in ``labels`` from text, where 0 means non-toxic.

    Null labels and labels with no matching document are ignored. If all examples have the same grade, the model
    always predicts it. If there are no examples, it predicts 0.

    Args:
        split_top_grade: number of grades to split the highest grade into, for use with binary labels. Its examples
            are scored by an initial fit and binned by quantile, so the new grades reflect the amount of toxic
            vocabulary in a text.
        max_examples: maximum number of labelled documents to sample for fitting.
        max_terms: maximum vocabulary size. The most informative terms are kept.
        l1_penalty: L1 regularisation strength, in log likelihood per unit of weight. Leaves most weights at 0.
    """
    grade_labels = labels.select(id_col, col(label_col).cast("int").alias("label"))
    term_sets = map_text_batches(
        lambda texts: to_list_array(*extract_term_sets(texts)), "text", "array<long>"
    )
    with scratch_scope():
        sample_df = sample_labelled_documents(
            docs, grade_labels, term_sets, max_examples, id_col, text_col
        )
        vocabulary = _select_informative_terms(sample_df, max_terms)
        examples = sample_df.withColumn("features", _term_indices(vocabulary)).toArrow()
    examples = examples.sort_by([(name, "ascending") for name in SAMPLE_ORDER])
    feature_indices, offsets = flatten_lists(examples["features"])

    def fit(targets: np.ndarray) -> SeverityModel:
        grades, grade_indices = np.unique(targets, return_inverse=True)
        grades = grades if len(grades) else np.zeros(1)
        weights, thresholds = fit_ordinal(
            feature_indices, offsets, grade_indices, len(vocabulary), l1_penalty
        )
        return SeverityModel(vocabulary, weights, thresholds, grades.astype(np.int32))

    targets = examples["label"].to_numpy().copy()
    model = fit(targets)
    if split_top_grade == 1 or len(model.grades) == 1:
        return model
    is_top_grade = targets == model.grades[-1]
    scores = segmented_sum(model.weights[feature_indices], offsets)[is_top_grade]
    targets[is_top_grade] += np.searchsorted(
        np.quantile(scores, np.arange(1, split_top_grade) / split_top_grade), scores
    )
    return fit(targets)


def predict_severity(model: SeverityModel, text_col: str = "text") -> Column:
    """Predict toxicity severity for each text, without truncating long texts.

    The result is a struct of the ``expected`` severity, the median ``grade``, the ``score`` (the probability of a
    grade above 0) and the ``probabilities`` of the model's grades. Null or empty text is scored as having no
    vocabulary terms. The result depends only on the text, so duplicate rows get the same result, other columns
    have no effect, empty input gives empty output, and no shuffle is needed.
    """
    return map_text_batches(model.judge, text_col, _SEVERITY_SCHEMA)


def _select_informative_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    mean, stddev = sample_df.agg(avg("label"), stddev_pop("label")).first()
    if not stddev:
        return np.empty(0, np.int64)
    occurrences_df = sample_df.select("label", explode("features").alias("term"))
    z_score = F.abs(avg("label") - mean) * sqrt(count("*")) / stddev
    significant_terms = (
        occurrences_df.groupBy("term")
        .agg(z_score.alias("evidence"))
        .filter(col("evidence") >= _MIN_TERM_SCORE)
    )
    return np.array(
        [
            row.term
            for row in significant_terms.orderBy(desc("evidence"), "term").take(
                max_terms
            )
        ],
        np.int64,
    )


def _term_indices(vocabulary: np.ndarray) -> Column:
    """Map the term hashes in ``features`` to indices in ``vocabulary``, dropping out-of-vocabulary terms."""

    def encode_terms(term_lists: pa.Array) -> pa.Array:
        terms, offsets = flatten_lists(term_lists)
        indices = index_in(terms, vocabulary)
        return to_list_array(
            indices[indices < len(vocabulary)],
            lengths_to_offsets(segmented_sum(indices < len(vocabulary), offsets)),
        )

    return arrow_udf(encode_terms, "array<int>")("features")
