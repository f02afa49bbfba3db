"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetchurn.sources import schemas
from fleetchurn.sources.store import TableStore


def transaction_stream(
    spark: SparkSession, folder: str, name_glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Transaction deliveries landing in ``folder`` as a stream.

    ``name_glob`` restricts the stream to matching file names, for a folder
    that also holds other tables; ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def checkpoint_location(store: TableStore, name: str) -> str:
    """Where a streaming query of this store keeps its progress and state."""
    return f"{store.root}/_streams/{name}"


def run_to_end(writer, name: str) -> None:
    """Start the query, process everything available, and stop."""
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
