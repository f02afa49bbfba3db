"""Model training, saving and scoring, the what-if scenario, and the resumable refresh."""

import datetime as dt
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetchurn.jobs.inputs import Inputs
from fleetchurn.operators import metrics, models, segments
from fleetchurn.plans import refresh, scoring, training
from fleetchurn.sources.store import TableStore


@pytest.fixture(scope="module")
def trained(spark, sf01):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-models-"))
    feats = Inputs(spark, sf01).features()
    report = training.churn_model_training(store, feats).first()
    return store, feats, report


def test_training_report(trained):
    _, _, report = trained
    for k in ("accuracy", "precision", "recall", "f1", "roc_auc"):
        assert 0.0 <= report[k] <= 1.0
    assert report["log_loss"] >= 0.0
    assert report["roc_auc"] >= 0.7


def test_nothing_fitted_on_test_rows(trained):
    store, _, _ = trained
    rows = store.read(training.ROWS_TABLE)
    prep = training.stored_preparation(store)
    train = rows.filter(F.col("split") == "train")
    mean = train.agg(F.avg(F.col("employee_count").cast("double"))).first()[0]
    assert prep.stats["employee_count"][0] == pytest.approx(mean)


def test_reloaded_model_scores_the_same_alone_and_in_batch(spark, trained):
    store, feats, _ = trained
    model = training.load_model(store)
    scored = {r.customer_id: r.predictions for r in training.batch_score(model, feats).collect()}
    reloaded = PipelineModel.load(store.paths(training.FINAL_MODEL)[-1])
    one = feats.orderBy("customer_id").limit(1)
    alone = training.batch_score(reloaded, one).first()
    assert scored[alone.customer_id] == alone.predictions
    assert set(scored.values()) <= {0.0, 1.0}
    assert len(scored) == feats.count()


def test_probabilities_in_unit_interval(trained):
    store, feats, _ = trained
    probs = models.churn_probability(training.load_model(store), feats).agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_decline_raises_predicted_churn(spark, trained):
    store, feats, _ = trained
    model = training.load_model(store)
    cohort = segments.retained_cohort(feats, fraction=1.0)
    declined = segments.merge_adjusted(cohort, segments.segment_decline(cohort, fraction=1.0))
    base = segments.merge_adjusted(cohort, cohort.select("customer_id").limit(0))
    before = training.batch_score(model, base).agg(F.sum("predictions")).first()[0]
    after = training.batch_score(model, declined).agg(F.sum("predictions")).first()[0]
    assert after >= before


def test_predictions_and_alerts(spark, trained):
    store, feats, _ = trained
    run = dt.datetime(2026, 1, 2, 8, 30, 15, 123456, tzinfo=dt.timezone.utc)
    preds = scoring.churn_predictions(store, feats, training.load_model(store), run)
    assert preds.filter(F.col("predictions") != 1.0).count() == 0
    assert preds.select("customer_id").distinct().count() == preds.count()
    stamps = {r[0] for r in preds.select(F.unix_micros("prediction_date_time")).distinct().collect()}
    assert stamps <= {int(run.replace(microsecond=0).timestamp()) * 1_000_000}
    assert scoring.daily_alerts(store, dt.date(2026, 1, 2)).count() == preds.count()
    assert scoring.daily_alerts(store, dt.date(2026, 1, 3)).count() == 0


def test_refresh_resumes_after_stop(spark, sf001, trained):
    store, _, _ = trained
    model = training.load_model(store)
    run_ts = dt.datetime(2026, 1, 1, 6, 0, tzinfo=dt.timezone.utc)
    fresh = TableStore(spark, tempfile.mkdtemp(prefix="store-refresh-"))
    assert refresh.churn_refresh_run(spark, sf001, fresh, model, dt.date(2026, 1, 1), run_ts, stop_after="build_transaction_wide") is None
    assert refresh.unfinished_run(fresh) == run_ts
    resumed = refresh.churn_refresh_run(spark, sf001, fresh, model)  # continues with the stopped run's time
    assert refresh.unfinished_run(fresh) is None
    assert scoring.daily_alerts(fresh, dt.date(2026, 1, 1)).count() == resumed.count()
    other = TableStore(spark, tempfile.mkdtemp(prefix="store-refresh-"))
    straight = refresh.churn_refresh_run(spark, sf001, other, model, dt.date(2026, 1, 1), run_ts)
    assert resumed.exceptAll(straight).count() == 0 and straight.exceptAll(resumed).count() == 0
