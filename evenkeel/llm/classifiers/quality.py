"""Quality classification using an additive model (``additive``) on document-level statistics (``features``)."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from evenkeel.llm.classifiers.additive import AdditiveModel, fit_additive
from evenkeel.llm.classifiers.examples import SAMPLE_ORDER, sample_labelled_documents
from evenkeel.llm.classifiers.features import FEATURES, extract_text_features
from evenkeel.llm.common.arrays import flatten_lists, matrix_to_list_array
from evenkeel.llm.common.frames import map_text_batches
from evenkeel.storage.scratch import scratch_scope


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    num_interactions: int = 8,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """Fit a binary quality classifier to the 0/1 ``labels`` using only text features.

    Other values, null labels and labels with no matching document are ignored. If there are no examples, every text
    scores 0.5.

    Args:
        max_examples: maximum number of labelled documents whose features are collected to the driver for fitting.
        num_interactions: number of pairwise interaction terms.
    """
    binary_labels = labels.filter(col(label_col).cast("int").isin(0, 1))
    binary_labels = binary_labels.select(
        id_col, col(label_col).cast("int").alias("label")
    )
    features = map_text_batches(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "text",
        "array<double>",
    )
    with scratch_scope():
        examples = sample_labelled_documents(
            docs, binary_labels, features, max_examples, id_col, text_col
        ).toArrow()
    examples = examples.sort_by([(name, "ascending") for name in SAMPLE_ORDER])
    feature_matrix = flatten_lists(examples["features"])[0].reshape(-1, len(FEATURES))
    return fit_additive(feature_matrix, examples["label"].to_numpy(), num_interactions)


def predict_quality(model: AdditiveModel, text_col: str = "text") -> Column:
    """Return the probability of label 1 for each text, without truncating long texts.

    Null text is treated as empty. The score depends only on the text, so duplicate rows get the same score,
    other columns have no effect, empty input gives empty output, and no shuffle is needed.
    """
    return map_text_batches(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        text_col,
        "double",
    )
