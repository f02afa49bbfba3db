"""Profiles of the customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.jobs.inputs import Inputs
from fleetchurn.operators import prepare, profile
from fleetchurn.sources.schemas import LOGGED_FEATURES, NUMERIC_FEATURES


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).features()


def column_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_info(_features(spark, source_dir))


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.distinct_counts(_features(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_counts(_features(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.describe_numeric(_features(spark, source_dir), NUMERIC_FEATURES)


def approx_describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.approx_describe_numeric(_features(spark, source_dir), NUMERIC_FEATURES)


def describe_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    features = _features(spark, source_dir)
    return profile.describe_categorical(features, profile.categorical_columns(features))


def skew_kurtosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.skew_kurtosis(_features(spark, source_dir), NUMERIC_FEATURES)


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.histogram(_features(spark, source_dir), NUMERIC_FEATURES)


def box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.box_stats(_features(spark, source_dir), NUMERIC_FEATURES)


def density_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.density_curve(_features(spark, source_dir), NUMERIC_FEATURES)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.correlation_matrix(_features(spark, source_dir), NUMERIC_FEATURES)


def shape_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skewness and kurtosis of the logged columns before and after trimming and logging."""
    features = _features(spark, source_dir)
    before = profile.skew_kurtosis(features, LOGGED_FEATURES, digits=None)
    trimmed, _ = prepare.trim_outliers(features, ["Fuel_txn_cnt"])
    logged = prepare.log_transform(trimmed, LOGGED_FEATURES)
    logged = logged.select(*[F.col(f"{c}_log").alias(c) for c in LOGGED_FEATURES])
    after = profile.skew_kurtosis(logged, LOGGED_FEATURES, digits=None)
    b, a = before.alias("b"), after.alias("a")
    return b.join(a, "column_name").select(
        "column_name",
        F.round(F.col("b.skew"), 2).alias("skew_before"),
        F.round(F.col("b.kurtosis"), 2).alias("kurtosis_before"),
        F.round(F.col("a.skew"), 2).alias("skew_after"),
        F.round(F.col("a.kurtosis"), 2).alias("kurtosis_after"),
    )
