"""Streaming per-card running totals and last activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetchurn.sources.store import TableStore
from fleetchurn.streaming.common import checkpoint_location, run_to_end, use_rocksdb_state

ACTIVITY_TABLE = "card_activity"
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("total_amount", T.LongType()),
        T.StructField("first_purchase", T.TimestampType()),
        T.StructField("last_purchase", T.TimestampType()),
    ]
)


def stream_card_activity(store: TableStore, stream: DataFrame, name: str = "card_activity") -> DataFrame:
    """Running purchase count, amount, first and last purchase per card.

    The streaming query drops re-delivered ids (``dropDuplicates`` keeps every
    id seen in its state store) and aggregates per card with the state kept in
    the checkpoint, so the totals survive restarts.  The id set grows with the
    data, so the state lives in RocksDB on local disk rather than in executor
    memory.  The aggregate is partial
    before the shuffle, so the busiest card is combined map-side and holds up
    no other card.  Each micro-batch's updated cards replace their stored rows.
    """
    prefix = f"stream-{name}"
    use_rocksdb_state(stream.sparkSession)
    per_card = (
        stream.dropDuplicates(["transaction_id"])
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("txn_count"),
            F.sum("transaction_amount").cast("bigint").alias("total_amount"),
            F.min("transaction_date_time").alias("first_purchase"),
            F.max("transaction_date_time").alias("last_purchase"),
        )
    )

    def write_batch(updated: DataFrame, epoch: int) -> None:
        tag = f"{prefix}:{epoch}"
        if store.has_tag(tag):
            return
        stored = store.read(ACTIVITY_TABLE, ACTIVITY_SCHEMA)
        # a NULL card id is a card of its own, matched null-safely
        keys = updated.select(F.col("card_id").alias("_k"))
        kept = stored.join(keys, stored["card_id"].eqNullSafe(keys["_k"]), "left_anti")
        store.overwrite(kept.unionByName(updated.select(*kept.columns)), ACTIVITY_TABLE, tag=tag)

    writer = (
        per_card.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location(store, name))
    )
    run_to_end(writer, name)
    return store.read(ACTIVITY_TABLE, ACTIVITY_SCHEMA)
