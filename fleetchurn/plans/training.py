"""Training, evaluating and saving churn models.

The trimmed and split feature rows are written to the store first (a written
table cuts the lineage before the repeated passes of fitting), together with
the fitted preparation; models are saved as ``PipelineModel`` folders and
published through the store's commit log.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.operators import importance, metrics, models, prepare
from fleetchurn.sources.schemas import NUMERIC_FEATURES, ONE_HOT_VALUES
from fleetchurn.sources.store import TableStore

ROWS_TABLE = "training_rows"
PREP_TABLE = "preparation"
FINAL_MODEL = "churn_model"

# The settings compared per model family: 9 forests and 162 boosted-tree candidates.  A least number of
# rows for splitting a node is not among them: two leaves of 3 rows take 6 anyway.
GRIDS = {
    "random_forest": {"minInstancesPerNode": [3, 4, 5], "maxDepth": [3, 4, 5]},
    "boosted_trees": {
        "stepSize": [0.1, 0.2, 0.3],
        "maxDepth": [3, 4, 5],
        "minInstancesPerNode": [3, 4],
        "subsamplingRate": [1.0, 0.5, 0.1],
        "maxIter": [25, 50, 75],
    },
}


class TrainingData:
    """Trimmed, split feature rows and the preparation fitted on their 'train' rows."""

    def __init__(self, rows: DataFrame, prep: prepare.Preparation):
        self.rows = rows
        self.prep = prep

    @property
    def train(self) -> DataFrame:
        return models.labelled(self.rows.filter(F.col("split") == F.lit("train")))

    @property
    def test(self) -> DataFrame:
        return models.labelled(self.rows.filter(F.col("split") == F.lit("test")))

    def table(self) -> DataFrame:
        """The model-ready table: id, split, label and the scaled predictors."""
        label = F.when(F.col("churn") == F.lit("Y"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label")
        return self.rows.select(
            "customer_id", "split", label,
            *[F.expr(e).alias(n) for n, e in self.prep.scaled_sql().items()],
        )


def prepare_training_data(
    store: TableStore,
    features: DataFrame,
    trim_columns: list[str] | None = None,
    q: float = 0.95,
    test: float = 0.3,
    seed: int = 100,
) -> TrainingData:
    """Trim and split the features, fit the preparation on 'train' rows, store both."""
    trimmed, cuts = prepare.trim_outliers(features, trim_columns, q)
    split = prepare.stratified_split(trimmed, test=test, seed=seed)
    rows_path = store.write_files(split, ROWS_TABLE)
    rows = store.spark.read.parquet(rows_path)
    prep = prepare.fit_preparation(rows.filter(F.col("split") == F.lit("train")), trim_cuts=cuts)
    prep_df = store.spark.createDataFrame([(prep.to_json(),)], "preparation string")
    prep_path = store.write_files(prep_df.coalesce(1), PREP_TABLE)
    store.commit([(ROWS_TABLE, rows_path, "overwrite"), (PREP_TABLE, prep_path, "overwrite")])
    return TrainingData(rows, prep)


def stored_preparation(store: TableStore) -> prepare.Preparation:
    text = store.read(PREP_TABLE).first()["preparation"]
    return prepare.Preparation.from_json(text)


def save_model(store: TableStore, model: PipelineModel, name: str, tag: str | None = None) -> str:
    path = store.new_path(name)
    model.save(path)
    store.commit([(name, path, "overwrite")], tag=tag)
    return path


def load_model(store: TableStore, name: str = FINAL_MODEL) -> PipelineModel:
    paths = store.paths(name)
    if not paths:
        raise FileNotFoundError(f"no saved model {name!r}")
    return PipelineModel.load(paths[-1])


def classifier_for(family: str, data: TrainingData, **params):
    """The MLlib estimator and the class-weight mode for a model family."""
    if family == "boosted_trees":
        return models.boosted_trees(**params), "ratio"
    if family == "random_forest":
        return models.random_forest(**params), "balanced"
    if family == "decision_tree":
        return models.decision_tree(**params), "balanced"
    if family == "logistic":
        n_train = data.train.count()
        return models.logistic(n_train=n_train, **params), "balanced"
    if family == "neural_net":
        return models.neural_net(len(data.prep.predictors), **params), None
    raise ValueError(f"unknown model family {family!r}")


def train_family(store: TableStore, data: TrainingData, family: str, **params) -> tuple[PipelineModel, str]:
    """Fit one model family on the training rows and save it under ``model_<family>``."""
    classifier, weight_mode = classifier_for(family, data, **params)
    train = data.train
    train = models.with_weights(train, weight_mode) if weight_mode else train.withColumn("weight", F.lit(1.0))
    model = models.fit(data.prep, classifier, train)
    path = save_model(store, model, f"model_{family}")
    return model, path


def test_predictions(model: PipelineModel, data: TrainingData) -> DataFrame:
    """Probability of churn and the 0.5 prediction for every 'test' row."""
    scored = models.churn_probability(model, data.test)
    return scored.select("customer_id", "probability", "prediction", "label")


def evaluate(predictions: DataFrame) -> DataFrame:
    """One row of test metrics with their proper names."""
    scored = predictions.select(F.col("label").cast("int").alias("label"), F.col("probability").alias("score"))
    scored = scored.checkpoint(eager=True)
    cls = metrics.classification_metrics(scored).first()
    loss = metrics.log_loss(scored).first()
    auc = metrics.roc_auc_value(scored)
    row = (loss["rows"], cls["accuracy"], cls["precision"], cls["recall"], cls["f1"], auc, loss["log_loss"])
    return predictions.sparkSession.createDataFrame(
        [row],
        "test_rows bigint, accuracy double, precision double, recall double, f1 double, roc_auc double, log_loss double",
    )


def churn_model_training(store: TableStore, features: DataFrame) -> DataFrame:
    """Build the training data, fit the final boosted model, evaluate it and save it."""
    data = prepare_training_data(store, features)
    model, _ = train_family(store, data, "boosted_trees")
    save_model(store, model, FINAL_MODEL)
    return evaluate(test_predictions(model, data))


def model_grid_search(store: TableStore, features: DataFrame, grids: dict | None = None, folds: int = 3) -> DataFrame:
    """Per family: the best settings with their cross-validated ROC AUC, and the refitted model's test ROC AUC.

    ``model_search`` stores how far every candidate came, and its ROC AUC there.
    """
    grids = grids or GRIDS
    data = prepare_training_data(store, features)
    rows, tried = [], []
    for family, grid in grids.items():
        classifier, weight_mode = classifier_for(family, data)
        train = models.with_weights(data.train, weight_mode) if weight_mode else data.train.withColumn("weight", F.lit(1.0))
        train = models.prepared(data.prep, train)
        scores = models.halving_search(classifier, grid, train, folds=folds)
        tried += [(family, json.dumps(params, sort_keys=True), number, auc) for params, number, auc in scores]
        params, _, cv_auc = max(scores, key=lambda x: x[1:])
        best = classifier.fit(train, {classifier.getParam(name): value for name, value in params.items()})
        model = PipelineModel([data.prep.transformer(models.PREFIX), models.assembler(data.prep), best])
        save_model(store, model, f"best_{family}")
        scored = models.churn_probability(model, data.test)
        test_auc = metrics.roc_auc_value(
            scored.select(F.col("label").cast("int").alias("label"), F.col("probability").alias("score"))
        )
        candidates = math.prod(len(values) for values in grid.values())
        rows.append((family, json.dumps(params, sort_keys=True), candidates, cv_auc, test_auc))
    search = store.spark.createDataFrame(tried, "model_family string, params string, last_round int, roc_auc double")
    store.overwrite(search.coalesce(1), "model_search")
    return store.spark.createDataFrame(
        rows, "model_family string, best_params string, candidates int, cv_roc_auc double, test_roc_auc double"
    )


def churn_drivers(store: TableStore, model: PipelineModel, seed: int = 0) -> DataFrame:
    """The features by how much the model's test ROC AUC drops when their values are shuffled.

    Scores the stored 'test' rows.  A feature the model does not use drops nothing;
    without both classes among the rows there is nothing to compare.
    """
    features = [*NUMERIC_FEATURES, *ONE_HOT_VALUES]
    test = models.labelled(store.read(ROWS_TABLE).where(F.col("split") == F.lit("test")))
    cases = importance.shuffled_features(test, features, "customer_id", seed)
    scored = models.churn_probability(model, cases).select(
        "shuffled", F.col("label").cast("int").alias("label"), F.col("probability").alias("score")
    )
    areas = {name: None if value is None else round(value, 12) for name, value in metrics.roc_auc_by_group(scored, "shuffled").items()}
    baseline = areas.get(None)
    found = [(name, areas.get(name)) for name in features]
    rows = [(name, baseline, value, None if value is None else baseline - value) for name, value in found]
    rows.sort(key=lambda r: (-(r[3] or 0.0), r[0]))
    ranked = [(*r, place if baseline is not None else None) for place, r in enumerate(rows, 1)]
    return store.spark.createDataFrame(
        ranked, "feature string, baseline_auc double, shuffled_auc double, auc_drop double, driver_rank int"
    )


def batch_score(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``predictions`` 1.0 when the churn probability exceeds 0.5, else 0.0, per input row."""
    scored = models.churn_probability(model, customers)
    return scored.select(*customers.columns, F.col("prediction").cast("double").alias("predictions"))


def saved_final_model(spark: SparkSession, store: TableStore, features: DataFrame) -> PipelineModel:
    """The final model of this store, training and saving it first if there is none."""
    if not store.exists(FINAL_MODEL):
        churn_model_training(store, features)
    return load_model(store, FINAL_MODEL)
