"""Streaming ingest: keep the stored transaction table current, one row per purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetchurn.plans.ingest import TRANSACTIONS_TABLE, append_new_records, restore_delivered_times
from fleetchurn.sources import schemas
from fleetchurn.sources.store import TableStore
from fleetchurn.streaming.common import checkpoint_location, run_to_end


def stream_transaction_ingest(store: TableStore, stream: DataFrame, table: str = TRANSACTIONS_TABLE, name: str = "transaction_ingest") -> DataFrame:
    """Append each micro-batch's new purchases (earliest record per id) to ``table``.

    Purchases already stored are skipped by an anti-join against the stored
    ids, so the stored table itself is the de-duplication state and no
    per-id state grows inside the streaming query.
    """
    restore_delivered_times(store, table)
    prefix = f"stream-{name}"

    def write_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"{prefix}:{epoch}"
        if store.has_tag(tag):
            return
        append_new_records(store, batch, table, tag)

    writer = stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_location(store, name)
    )
    run_to_end(writer, name)
    return store.read(table, schemas.TRANSACTIONS)
