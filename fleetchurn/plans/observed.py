"""Training on observed churn, and testing on the customers of a later day.

The card-status label says nothing about whether a customer still buys.  Here the
label is what happened in the months after each snapshot, and the test is the
latest snapshot, as it would be in use.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_date
from fleetchurn.operators import metrics, models, prepare
from fleetchurn.plans.training import save_model
from fleetchurn.sources.schemas import LOGGED_FEATURES
from fleetchurn.sources.store import TableStore

OBSERVED_TABLE = "observed_churn"
OBSERVED_MODEL = "observed_churn_model"
MODEL_IN_USE = "observed_churn_model_in_use"
REPLACED_MODEL = "observed_churn_model_replaced"


def fit_observed(train: DataFrame) -> PipelineModel:
    """A logistic regression of ``stopped_buying``, with its preparation, fitted on these rows only."""
    rows = train.withColumn("label", F.col("stopped_buying").cast("double")).withColumn("weight", F.lit(1.0))
    prep = prepare.fit_preparation(rows, logged=[*LOGGED_FEATURES, "recent_txn_count"])
    return models.fit(prep, models.logistic(n_train=rows.count(), c=0.1), rows)


def backtest(store: TableStore, snapshots: DataFrame, test_day) -> DataFrame:
    """Fit on the snapshots before ``test_day``, save the model, and score that day's customers.

    ``observed_churn_metrics`` stores the model's test metrics beside those of the
    card-status rule.  Without any earlier snapshot there is nothing to learn from.
    """
    day = F.col("snapshot_date")
    model = fit_observed(snapshots.where(day < lit_date(test_day)))
    save_model(store, model, OBSERVED_MODEL)
    test = snapshots.where(day == lit_date(test_day))
    scored = models.churn_probability(model, test).select("customer_id", "stopped_buying", "churn", "probability", "prediction")
    scored = store.overwrite(scored, "observed_churn_backtest")
    rule = F.when(F.col("churn") == F.lit("Y"), F.lit(1.0)).otherwise(F.lit(0.0))
    rows = []
    for name, score in (("model", F.col("probability")), ("card_status_rule", rule)):
        judged = scored.select(F.col("stopped_buying").alias("label"), score.alias("score"))
        found = metrics.classification_metrics(judged).first()
        rows.append((name, *found, metrics.roc_auc_value(judged)))
    report = store.spark.createDataFrame(
        rows, "judge string, accuracy double, precision double, recall double, f1 double, roc_auc double"
    )
    store.overwrite(report.coalesce(1), "observed_churn_metrics")
    return scored


def promote_better(store: TableStore, snapshots: DataFrame, newer_day, test_day) -> DataFrame:
    """Compare the model of the snapshots before ``newer_day`` with one that also knows those up to ``test_day``.

    Both foretell the customers of ``test_day``.  What is in use stays so until the
    comparison is finished, and the first model is put in use if there is none.  If the
    second has the greater ROC AUC, it takes over in the same commit that keeps the
    first as the replaced one.  Rows of one class alone train no model and have no ROC AUC.
    """
    day = F.col("snapshot_date")
    test = snapshots.where(day == lit_date(test_day))
    test_rows = test.count()
    found, paths = {}, {}
    for name, until in (("current", newer_day), ("retrained", test_day)):
        train = snapshots.where(day < lit_date(until))
        classes = {r["stopped_buying"]: r["count"] for r in train.groupBy("stopped_buying").count().collect()}
        auc = None
        if len(classes) == 2:
            model = fit_observed(train)
            paths[name] = store.new_path(MODEL_IN_USE)
            model.save(paths[name])
            if name == "current" and not store.exists(MODEL_IN_USE):
                store.commit([(MODEL_IN_USE, paths[name], "overwrite")])
            scored = models.churn_probability(model, test)
            auc = metrics.roc_auc_value(scored.select(F.col("stopped_buying").alias("label"), F.col("probability").alias("score")))
        found[name] = (sum(classes.values()), test_rows, auc)
    old, new = found["current"][2], found["retrained"][2]
    better = new is not None and (old is None or new > old)
    chosen = "retrained" if better else "current"
    entries = [(MODEL_IN_USE, paths[chosen], "overwrite")] if chosen in paths else []
    if better and "current" in paths:
        entries.append((REPLACED_MODEL, paths["current"], "overwrite"))
    if entries:
        store.commit(entries)
    rows = [(name, *values, name == chosen) for name, values in found.items()]
    return store.spark.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, roc_auc double, in_use boolean"
    )
