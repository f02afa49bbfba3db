"""The daily churn refresh: ingest, features, scoring and alerts, resumable.

Each stage replaces the stored table that other jobs read and is committed with
a tag of its run.  A stage starts only after the previous one is committed; after
a stop, the next call skips every committed stage and resumes at the first
unfinished one, and no stage's table is ever read half-written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import as_date, as_utc_datetime
from fleetchurn.operators import features, segments, wide
from fleetchurn.plans import ingest
from fleetchurn.plans.scoring import PREDICTIONS_TABLE, adjusted_cohort
from fleetchurn.plans.training import batch_score
from fleetchurn.sources import raw, schemas
from fleetchurn.sources.store import TableStore

#: The stages in order, and the stored table that each one publishes.
STAGES = {
    "load_customer_master": ingest.CUSTOMERS_TABLE,
    "load_card_master": ingest.CARDS_TABLE,
    "append_transaction_batches": ingest.TRANSACTIONS_TABLE,
    "build_transaction_wide": "transaction_wide",
    "customer_features": "customer_features",
    "churn_predictions": PREDICTIONS_TABLE,
    "daily_alerts": "daily_alerts",
}


def unfinished_run(store: TableStore) -> _dt.datetime | None:
    """The run time of the latest refresh, if it stopped before its last stage."""
    begun: dict[int, set[str]] = {}
    for tag in store.tags("refresh:"):
        _, run, stage = tag.split(":")
        begun.setdefault(int(run), set()).add(stage)
    if not begun or list(STAGES)[-1] in begun[max(begun)]:
        return None
    return _dt.datetime.fromtimestamp(max(begun), tz=_dt.timezone.utc)


def validate_raw(spark: SparkSession, source_dir: str) -> None:
    """Reject extracts whose keys are missing before anything is built from them."""
    ingest.require_present(raw.transactions(spark, source_dir), "transaction_id", "card_transactions")
    ingest.require_present(raw.transactions(spark, source_dir), "card_id", "card_transactions")


def churn_refresh_run(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    model: PipelineModel,
    as_of=None,
    run_ts=None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run the stages in order, each publishing its table before the next starts.

    Without ``run_ts`` an unfinished run is continued with its own run time, and
    otherwise a new one starts now; ``as_of`` is the day of the run by default.
    Purchases are appended to those already stored.  Returns the day's alerts, or
    ``None`` when ``stop_after`` names a stage to stop after (as a stop would).
    """
    if run_ts is None:
        run_ts = unfinished_run(store) or _dt.datetime.now(tz=_dt.timezone.utc)
    run_ts = as_utc_datetime(run_ts).replace(microsecond=0)
    as_of = as_date(as_of if as_of is not None else run_ts.date())
    run = f"refresh:{int(run_ts.timestamp())}"

    for stage, table in STAGES.items():
        tag = f"{run}:{stage}"
        if store.has_tag(tag):
            continue
        if stage == "load_customer_master":
            ingest.load_customer_master(spark, source_dir, store)
            store.commit([], tag=tag)
        elif stage == "load_card_master":
            ingest.load_card_master(spark, source_dir, store)
            store.commit([], tag=tag)
        elif stage == "append_transaction_batches":
            validate_raw(spark, source_dir)
            ingest.append_transaction_batches(store, raw.transactions(spark, source_dir))
            store.commit([], tag=tag)
        elif stage == "build_transaction_wide":
            purchases = store.read(ingest.TRANSACTIONS_TABLE, schemas.TRANSACTIONS)
            cards, customers = store.read(ingest.CARDS_TABLE), store.read(ingest.CUSTOMERS_TABLE)
            store.overwrite(wide.transaction_wide(purchases, cards, customers), table, tag=tag)
        elif stage == "customer_features":
            activity = features.activity_from_wide(store.read(STAGES["build_transaction_wide"]))
            base = features.base_features(activity, store.read(ingest.CUSTOMERS_TABLE), as_of).checkpoint(eager=True)
            store.overwrite(features.add_importance_score(base), table, tag=tag)
        elif stage == "churn_predictions":
            scored = batch_score(model, adjusted_cohort(store.read(STAGES["customer_features"])))
            store.overwrite(segments.stamp_predictions(scored, run_ts), table, tag=tag)
        elif stage == "daily_alerts":
            store.overwrite(segments.daily_alerts(store.read(PREDICTIONS_TABLE), as_of), table, tag=tag)
        if stop_after == stage:
            return None
    return store.read(STAGES["daily_alerts"])
