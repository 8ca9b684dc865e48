"""Train/test splitting and logging of model evaluation metrics."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, substring, when

from evenkeel.session import create_small_dataframe
from evenkeel.storage.store import Store

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
MODEL_QUALITY = "model_quality"


def assign_split(id_column: str) -> Column:
    """Assign a deterministic split: ``test`` for IDs ending in 0 or 5 (about 20%), otherwise ``train``."""
    return when(substring(id_column, -1, 1).isin("0", "5"), TEST).otherwise(TRAIN)


def log_model_metrics(
    store: Store, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's test metrics and append them to the store's ``model_quality`` table."""
    log.info("%s on held-out rows: %s", model_name, dict(metrics))
    rows = [
        (model_name, name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    metrics_df = create_small_dataframe(
        store.spark, rows, "model string, measure string, value double"
    )
    store.append(
        MODEL_QUALITY, metrics_df.withColumn("measured_at", current_timestamp())
    )
