"""A ``foreachBatch`` sink that writes streams to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from evenkeel.operators.stacking import union_all
from evenkeel.storage.scratch import materialize, scratch_scope
from evenkeel.storage.store import Store

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Flow:
    """Streams that run as a single query, with a ``step`` callback that applies each micro-batch to stored tables.

    ``step`` receives a transaction and each stream's new rows, as keyword arguments named after the keys of
    ``streams``. For an aggregated stream, these rows are the groups updated by the micro-batch.

    Each transaction is labelled with its micro-batch ID. After a crash, Spark replays the last micro-batch,
    which is skipped if already committed. Checkpoints and state are kept in the store, so restarting the
    flow on the same store resumes it. A flow must be the only writer to its store.
    """

    name: str
    streams: Mapping[str, DataFrame]
    step: Callable[..., object]

    def start(
        self, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        combined = union_all(
            stream.select(struct("*").alias(name))
            for name, stream in self.streams.items()
        )
        writer = (
            combined.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(store, batch_df, batch_id)
            )
            .option("checkpointLocation", store.folder.path(f"_progress/{self.name}"))
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(combined.sparkSession):
            return writer.start()

    def catch_up(self, store: Store) -> Store:
        """Process all available input, blocking until the query finishes."""
        self.start(store).awaitTermination()
        return store

    def _apply(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        label = f"{self.name} micro-batch {batch_id}"
        # Spark updates its state as rows are consumed, so each batch must be consumed exactly once, even on replay.
        if store.has_committed(label):
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch_scope(), store.transaction(label) as transaction:
            combined = materialize(batch_df) if len(self.streams) > 1 else batch_df
            inputs = {
                name: combined.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in self.streams
            }
            self.step(transaction, **inputs)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is already configured."""
    if spark.conf.get(_STATE_PROVIDER, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER)
