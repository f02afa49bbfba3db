"""Streaming daily purchase volume per country, with late records counted within an allowed delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetchurn.functions.timeutil import utc_date, utc_midnight
from fleetchurn.operators.dedup import first_deliveries
from fleetchurn.sources.store import TableStore
from fleetchurn.streaming.common import checkpoint_location, run_to_end

VOLUME_TABLE = "daily_country_volume"
SEEN_TABLE = "daily_country_volume_seen"

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("transaction_country", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("total_amount", T.LongType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("window_start", T.TimestampType())])


def stream_daily_country_volume(
    store: TableStore, stream: DataFrame, allowed_delay_days: int = 3, name: str = "daily_country_volume"
) -> DataFrame:
    """Per UTC day and transaction country: purchases and value counted so far.

    A purchase counts once, at its first arrival, and only if that arrival is
    at most ``allowed_delay_days`` after the end of its day window.  The ids
    seen so far are stored with their window; a micro-batch only compares
    against windows that can still accept records, so that comparison stays
    bounded as the table grows.  Counts are added into the stored totals and
    both tables are published in one commit per micro-batch.
    """
    prefix = f"stream-{name}"
    delay = F.expr(f"INTERVAL {int(allowed_delay_days) + 1} DAYS")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"{prefix}:{epoch}"
        if store.has_tag(tag):
            return
        first = first_deliveries(batch).withColumn(
            "window_start", utc_midnight(utc_date(F.col("transaction_date_time")))
        )
        seen = store.read(SEEN_TABLE, SEEN_SCHEMA)
        bounds = batch.agg(F.min("insert_timestamp").alias("lo")).first()
        if bounds["lo"] is not None:
            # windows ending more than the allowed delay before this batch can take nothing more
            oldest_open = F.lit(bounds["lo"]) - delay
            seen = seen.filter(F.col("window_start").isNull() | (F.col("window_start") >= oldest_open))
        fresh = first.join(seen.select("transaction_id"), "transaction_id", "left_anti").checkpoint(eager=True)
        counted = fresh.filter(
            F.col("transaction_date_time").isNotNull() & (F.col("insert_timestamp") <= F.col("window_start") + delay)
        )
        delta = counted.groupBy("window_start", "transaction_country").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("transaction_amount").alias("total_amount")
        )
        totals = (
            delta.unionByName(store.read(VOLUME_TABLE, VOLUME_SCHEMA))
            .groupBy("window_start", "transaction_country")
            .agg(F.sum("txn_count").cast("bigint").alias("txn_count"), F.sum("total_amount").cast("bigint").alias("total_amount"))
        )
        totals_path = store.write_files(totals, VOLUME_TABLE)
        seen_path = store.write_files(fresh.select("transaction_id", "window_start"), SEEN_TABLE)
        store.commit([(VOLUME_TABLE, totals_path, "overwrite"), (SEEN_TABLE, seen_path, "append")], tag=tag)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_location(store, name)
    )
    run_to_end(writer, name)
    return store.read(VOLUME_TABLE, VOLUME_SCHEMA)
