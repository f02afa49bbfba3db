"""Evaluation of churn scores: thresholds, confusion counts, metrics, AUC.

Every metric is one aggregate over the scored rows (no driver loop); the exact
ROC AUC uses MLlib's evaluator with binning switched off, which sorts the
scores on the cluster.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPSILON = 1e-7


def scored_rows(features: DataFrame) -> DataFrame:
    """A reusable scored table from the features: label 1 for churn 'Y', score importance / 6."""
    return features.select(
        "customer_id",
        F.when(F.col("churn") == F.lit("Y"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        (F.col("importance_score") / F.lit(6.0)).alias("score"),
    )


def threshold(score: Column, t: float = 0.5) -> Column:
    """1 when the score is strictly above ``t``, 0 otherwise, NULL for a NULL score."""
    return F.when(score.isNull(), F.lit(None)).otherwise((score > F.lit(t)).cast("int")).cast("int")


def threshold_predictions(scored: DataFrame, t: float = 0.5) -> DataFrame:
    return scored.withColumn("prediction", threshold(F.col("score"), t))


def _complete(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("label").isNotNull() & F.col("score").isNotNull())


def confusion_matrix(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """Counts per (actual, predicted) in {0, 1} x {0, 1}, zero cells included."""
    pred = threshold(F.col("score"), t)
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = _complete(scored).agg(
        *[F.count_if((F.col("label") == a) & (pred == p)).alias(f"c{a}{p}") for a, p in cells]
    )
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").cast("bigint").alias("count")) for a, p in cells])
        ).alias("c")
    ).select("c.actual", "c.predicted", "c.count")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def classification_metrics(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """Accuracy, and precision, recall and F1 for class 1; 0 where undefined."""
    pred = threshold(F.col("score"), t)
    y = F.col("label")
    counts = _complete(scored).agg(
        F.count_if((y == 1) & (pred == 1)).cast("double").alias("tp"),
        F.count_if((y == 0) & (pred == 1)).cast("double").alias("fp"),
        F.count_if((y == 1) & (pred == 0)).cast("double").alias("fn"),
        F.count_if((y == 0) & (pred == 0)).cast("double").alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return counts.select(
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(F.col("score").cast("double"), F.lit(EPSILON)), F.lit(1 - EPSILON))
    y = F.col("label").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return _complete(scored).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(loss).alias("log_loss")
    )


def roc_auc_value(scored: DataFrame, bins: int = 0) -> float | None:
    """Area under the ROC curve; ``bins=0`` is exact (ties count one half)."""
    rows = _complete(scored).select(F.col("score").cast("double").alias("score"), F.col("label").cast("double").alias("label"))
    classes = rows.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    if not classes["p"] or not classes["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=bins
    )
    return float(evaluator.evaluate(rows))


def roc_auc_by_group(scored: DataFrame, group: str) -> dict[str | None, float | None]:
    """The exact ROC AUC of every value of ``group``, null included, from one sort of all the scores.

    Counts per score are range-partitioned, so a group of any size spreads over many
    tasks; one row per partition and group reaches the driver.
    """
    kinds = [F.count_if(F.col("label") == kind).cast("decimal(18,0)").alias(name) for kind, name in ((1, "p"), (0, "n"))]
    counts = _complete(scored).groupBy(group, "score").agg(*kinds).repartitionByRange(group, "score")
    counts = counts.withColumn("_part", F.spark_partition_id()).checkpoint()
    lower = Window.partitionBy("_part", group).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(lower), F.lit(0)).cast("decimal(18,0)")
    # twice the number of pairs that are in order; equal scores count one half
    parts = counts.withColumn("pairs", F.col("p") * (2 * below + F.col("n"))).groupBy("_part", group)
    found: dict[str | None, tuple[int, int, int]] = {}
    for r in sorted(parts.agg(F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum("pairs").alias("pairs")).collect(), key=lambda r: r["_part"]):
        p, n, pairs = found.get(r[group], (0, 0, 0))
        found[r[group]] = p + int(r["p"]), n + int(r["n"]), pairs + int(r["pairs"]) + 2 * int(r["p"]) * n
    return {name: pairs / (2 * p * n) if p and n else None for name, (p, n, pairs) in found.items()}


def roc_auc(scored: DataFrame, bins: int = 0) -> DataFrame:
    """One-row table holding the ROC AUC of the scored rows."""
    value = roc_auc_value(scored, bins)
    return scored.sparkSession.createDataFrame([(value,)], "roc_auc double")
