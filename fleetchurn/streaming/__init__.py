"""Structured Streaming jobs over transaction deliveries.

All three read the transaction folder as a file stream and keep their
progress in a checkpoint folder inside the table store.  Results are
published through the store's commit log from ``foreachBatch``, tagged with
the micro-batch id, so a replayed micro-batch after a restart is recognised
and skipped: no record is lost or counted twice.
"""
