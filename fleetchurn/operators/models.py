"""Churn models on Spark MLlib.

Each trainer fits ``Pipeline([preparation, assembler, classifier])`` on the
trimmed 'train' feature rows.  The preparation stage is the fitted
``Preparation`` rendered as a ``SQLTransformer``, so the saved
``PipelineModel`` carries its log flags, vocabularies and scaling statistics
and scores any customer table shaped like the features without refitting.
Scoring is plain JVM code inside the pipeline: no Python UDF.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.functions.hashing import hash32, uniform
from fleetchurn.operators.prepare import Preparation, class_weight_values

PREFIX = "p_"
SEED = 42

# Every level of every tree is a job of its own: smaller tasks would mostly wait to be scheduled.
ROWS_PER_TASK = 100_000

# The final boosted-tree settings: 25 trees of depth 5, learning rate 0.2,
# half the rows per tree, at least 3 rows per leaf.
BOOSTED_TREE_SETTINGS = {"maxIter": 25, "maxDepth": 5, "stepSize": 0.2, "subsamplingRate": 0.5, "minInstancesPerNode": 3}


def labelled(rows: DataFrame) -> DataFrame:
    """Feature rows with a 0/1 double ``label`` from ``churn``."""
    return rows.withColumn("label", F.when(F.col("churn") == F.lit("Y"), F.lit(1.0)).otherwise(F.lit(0.0)))


def with_weights(rows: DataFrame, mode: str) -> DataFrame:
    """Add ``weight`` by class: ``ratio`` or ``balanced`` weights from these (training) rows."""
    w = class_weight_values(rows)
    wy, wn = w[(mode, "Y")], w[(mode, "N")]
    wy = 1.0 if wy is None else wy
    wn = 1.0 if wn is None else wn
    return rows.withColumn("weight", F.when(F.col("churn") == F.lit("Y"), F.lit(float(wy))).otherwise(F.lit(float(wn))))


def assembler(prep: Preparation) -> VectorAssembler:
    return VectorAssembler(inputCols=[PREFIX + n for n in prep.predictors], outputCol="features")


def fit(prep: Preparation, classifier, train_rows: DataFrame) -> PipelineModel:
    """Fit preparation + assembler + classifier on labelled training feature rows."""
    pipeline = Pipeline(stages=[prep.transformer(PREFIX), assembler(prep), classifier])
    return pipeline.fit(train_rows)


def boosted_trees(**overrides) -> GBTClassifier:
    settings = {**BOOSTED_TREE_SETTINGS, **overrides}
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED, **settings)


def random_forest(**overrides) -> RandomForestClassifier:
    settings = {"numTrees": 100, "featureSubsetStrategy": "sqrt", **overrides}
    return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=SEED, **settings)


def decision_tree(impurity: str = "gini", max_depth: int = 5, **overrides) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", seed=SEED,
        impurity=impurity, maxDepth=max_depth, minInstancesPerNode=1, **overrides,
    )


def logistic(penalty: str = "l2", c: float = 1.0, n_train: int = 1, **overrides) -> LogisticRegression:
    """Regularised logistic regression with penalty weight ``1 / (C * n)`` on the coefficients.

    MLlib's objective averages the (weighted) loss over rows, so a
    scikit-learn style ``C`` becomes ``regParam = 1 / (C * n)``; the intercept is
    never penalised.
    """
    return LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight",
        regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False, maxIter=200, **overrides,
    )


def neural_net(n_inputs: int, hidden=(6, 6, 6), iterations: int = 15, batch: int = 32) -> MultilayerPerceptronClassifier:
    """Feed-forward network with the given hidden layers and a two-class output."""
    return MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", layers=[n_inputs, *hidden, 2],
        maxIter=iterations, blockSize=batch, seed=SEED,
    )


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of churn and the strict 0.5 ``prediction``."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("probability", p).withColumn(
        "prediction", (F.col("probability") > F.lit(0.5)).cast("int")
    )


def seeded_folds(rows: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Add an integer ``fold`` from a seeded hash of the customer id."""
    h = hash32(seed, "fold", F.col("customer_id"))
    return rows.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


def prepared(prep: Preparation, rows: DataFrame) -> DataFrame:
    """``customer_id, label, weight, features`` of labelled, weighted feature rows."""
    ready = assembler(prep).transform(prep.transformer(PREFIX).transform(rows))
    return ready.select("customer_id", "label", "weight", "features")


def first_trees(model: GBTClassificationModel, count: int) -> GBTClassificationModel:
    """The model of the first ``count`` trees: what boosting for ``count`` iterations gives with the same seed."""
    java, jvm = model._java_obj, SparkContext._active_spark_context._jvm
    shorter = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        f"{model.uid}_{count}",
        java.trees()[:count],
        java.treeWeights()[:count],
        model.numFeatures,
        model.numClasses,
    )
    return GBTClassificationModel(java.copyValues(shorter, jvm.org.apache.spark.ml.param.ParamMap()))


def _settings(grid: dict) -> list[dict]:
    return [dict(zip(grid, values, strict=True)) for values in product(*grid.values())]


def _scores(classifier, settings: list[dict], lengths: list[int], parts: DataFrame, folds: list[int], parallelism: int) -> list[list[float]]:
    """Per setting, its mean ROC AUC over the held-out ``folds``; one for each of ``lengths``, if there are any."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")

    def score(task: tuple[dict, int]) -> list[float]:
        chosen, fold = task
        longest = {"maxIter": max(lengths)} if lengths else {}
        params = {classifier.getParam(name): value for name, value in {**chosen, **longest}.items()}
        model = classifier.fit(parts.where(F.col("fold") != F.lit(fold)), params)
        held_out = parts.where(F.col("fold") == F.lit(fold))
        return [evaluator.evaluate(m.transform(held_out)) for m in ([first_trees(model, n) for n in lengths] or [model])]

    with ThreadPool(parallelism) as pool:
        tasks = [(chosen, fold) for chosen in settings for fold in folds]
        found = pool.map(inheritable_thread_target(parts.sparkSession)(score), tasks, chunksize=1)
    count = len(folds)
    return [[sum(v) / count for v in zip(*found[i : i + count], strict=True)] for i in range(0, len(found), count)]


def grid_search(classifier, grid: dict, train: DataFrame, folds: int = 3, parallelism: int = 8) -> list[tuple[dict, float]]:
    """Every combination in ``grid`` with its cross-validated ROC AUC.

    ``grid`` maps classifier parameter names to candidate lists, and ``train``
    holds ``prepared`` rows.  Boosted trees that differ in ``maxIter`` only come
    from one fit, of which the first trees are scored.
    """
    lengths = grid.get("maxIter", []) if isinstance(classifier, GBTClassifier) else []
    settings = _settings({name: values for name, values in grid.items() if not (lengths and name == "maxIter")})
    parts = seeded_folds(train, folds).persist()
    try:
        means = _scores(classifier, settings, lengths, parts, list(range(folds)), parallelism)
    finally:
        parts.unpersist()
    named = [[{**chosen, "maxIter": n} for n in lengths] or [chosen] for chosen in settings]
    return [pair for names, values in zip(named, means, strict=True) for pair in zip(names, values, strict=True)]


def halving_search(
    classifier, grid: dict, train: DataFrame, folds: int = 3, finalists: int = 2, least_rows: int = 2000, parallelism: int = 8
) -> list[tuple[dict, int, float]]:
    """Find the best combination in ``grid`` without fitting all of them in full: successive halving.

    All combinations start on a small seeded share of the customers with few
    trees.  The best third goes on to three times as many of both, and so on; at
    most ``finalists`` are cross-validated on everything.  Tables of up to
    ``least_rows`` customers are used whole from the start.  Returns every
    combination with the last round it took part in (from 1) and its ROC AUC
    there; those with the highest round are cross-validated.
    """
    boosted = isinstance(classifier, GBTClassifier)
    lengths = grid.get("maxIter", [classifier.getOrDefault("maxIter")]) if boosted else []
    settings = _settings({name: values for name, values in grid.items() if not (boosted and name == "maxIter")})
    rounds = 1
    while len(settings) > finalists * 3 ** (rounds - 1):
        rounds += 1
    rows = train.count()
    whole = seeded_folds(train, folds).coalesce(max(1, rows // ROWS_PER_TASK)).persist()
    draw = uniform(SEED, "search", F.col("customer_id"))
    results = []
    try:
        for number in range(1, rounds + 1):
            part, last = 3 ** (rounds - number), number == rounds
            share = max(1 / part, least_rows / max(rows, 1))
            sample = whole if share >= 1 else whole.where(draw < share)
            if boosted:
                trees = lengths if last else [max(2, max(lengths) // part)]
                means = _scores(classifier, settings, trees, sample, list(range(folds if last else 1)), parallelism)
            else:
                fewer = {} if last or not classifier.hasParam("numTrees") else {"numTrees": max(5, classifier.getNumTrees() // part)}
                tried = classifier.copy({classifier.getParam(name): value for name, value in fewer.items()})
                means = _scores(tried, settings, [], sample, list(range(folds if last else 1)), parallelism)
            if last:
                named = [[{**chosen, "maxIter": n} for n in lengths] or [chosen] for chosen in settings]
                return results + [(s, number, v) for names, values in zip(named, means, strict=True) for s, v in zip(names, values, strict=True)]
            ranked = sorted(zip(settings, means, strict=True), key=lambda found: -found[1][0])
            kept = -(-len(ranked) // 3)
            settings = [chosen for chosen, _ in ranked[:kept]]
            results += [(chosen, number, value) for chosen, (value,) in ranked[kept:]]
    finally:
        whole.unpersist()
    return results
