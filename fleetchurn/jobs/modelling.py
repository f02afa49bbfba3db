"""Preparation, evaluation, training and scoring queries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.jobs.inputs import DEFAULT_AS_OF, Inputs
from fleetchurn.operators import metrics, models, prepare
from fleetchurn.plans import training
from fleetchurn.sources.schemas import LOGGED_FEATURES, PLAIN_PREDICTORS
from fleetchurn.sources.store import TableStore


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).features()


def trim_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    kept, _ = prepare.trim_outliers(_features(spark, source_dir))
    return kept


def log_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.log_transform(_features(spark, source_dir), LOGGED_FEATURES)


def one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.one_hot(_features(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return prepare.stratified_split(_features(spark, source_dir)).select("customer_id", "churn", "split")


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    split = prepare.stratified_split(_features(spark, source_dir)).checkpoint(eager=True)
    train = split.filter(F.col("split") == F.lit("train"))
    return prepare.standard_scale(train, split, PLAIN_PREDICTORS, keep=["customer_id", "split"])


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    split = prepare.stratified_split(_features(spark, source_dir))
    return prepare.class_weights(split.filter(F.col("split") == F.lit("train")))


def training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model-ready table, stored with its fitted preparation."""
    store = TableStore.for_source(spark, source_dir)
    data = training.prepare_training_data(store, _features(spark, source_dir))
    return store.overwrite(data.table(), "training_table")


def _scored(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.scored_rows(_features(spark, source_dir))


def threshold_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.threshold_predictions(_scored(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_scored(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.classification_metrics(_scored(spark, source_dir))


def log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.log_loss(_scored(spark, source_dir))


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, source_dir))


def approx_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, source_dir), bins=1000)


def _train(spark: SparkSession, source_dir: str, family: str, **params) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    data = training.prepare_training_data(store, _features(spark, source_dir))
    model, _ = training.train_family(store, data, family, **params)
    if family == "neural_net":
        history = model.stages[-1].summary().objectiveHistory
        loss = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(history)], "iteration int, loss double")
        store.overwrite(loss, "neural_net_training_loss")
    return training.test_predictions(model, data).select("customer_id", "probability", "prediction")


def train_neural_net(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train(spark, source_dir, "neural_net")


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train(spark, source_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train(spark, source_dir, "boosted_trees")


def train_logistic(spark: SparkSession, source_dir: str, penalty: str = "l2", c: float = 1.0) -> DataFrame:
    return _train(spark, source_dir, "logistic", penalty=penalty, c=c)


def train_decision_tree(spark: SparkSession, source_dir: str, impurity: str = "gini", max_depth: int = 5) -> DataFrame:
    return _train(spark, source_dir, "decision_tree", impurity=impurity, max_depth=max_depth)


def model_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    return training.model_grid_search(store, _features(spark, source_dir))


def churn_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    return training.churn_model_training(store, _features(spark, source_dir))


def batch_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every customer of the feature table with the saved final model."""
    store = TableStore.for_source(spark, source_dir)
    features = _features(spark, source_dir)
    model = training.saved_final_model(spark, store, features)
    return training.batch_score(model, features).select("customer_id", "predictions")


def churn_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The features that the saved churn model relies on, strongest first."""
    store = TableStore.for_source(spark, source_dir)
    model = training.saved_final_model(spark, store, _features(spark, source_dir))
    return training.churn_drivers(store, model)
