"""Customers over time: versions, feature changes, retention, and a check of what a refresh stored."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetchurn.functions.timeutil import as_date, lit_date, lit_utc_timestamp, utc_date
from fleetchurn.sources.schemas import CUSTOMERS

FIRST_START = _dt.datetime(1900, 1, 1)
OPEN_END = _dt.datetime(2099, 1, 1)
TEXT_FEATURES = ["registered_country", "SIC_code", "banding", "office_head_quarter", "company_stage", "legal_structure"]


def version_periods(versions: DataFrame) -> DataFrame:
    """Each customer version once, with the period it was valid in (start included, end excluded)."""
    rows = versions.where(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id", "update_timestamp"])
    in_time = Window.partitionBy("customer_id").orderBy("update_timestamp")
    following = F.lead("update_timestamp").over(in_time)
    oldest = F.row_number().over(in_time) == 1
    return rows.select(
        *CUSTOMERS.fieldNames(),
        F.when(oldest, lit_utc_timestamp(FIRST_START)).otherwise(F.col("update_timestamp")).alias("effective_start"),
        F.coalesce(following, lit_utc_timestamp(OPEN_END)).alias("effective_end"),
        following.isNull().alias("is_current"),
    )


def feature_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per customer of either feature table: churn and text features before and after, and numeric changes.

    Changes are later minus earlier, to two places; null where a value or the
    customer is missing on one side.
    """
    numeric = [f for f in later.schema.fields if isinstance(f.dataType, T.NumericType)]

    def change(field: T.StructField) -> Column:
        difference = F.col(f"new.{field.name}") - F.col(f"old.{field.name}")
        return F.round(difference, 2).cast(field.dataType).alias(f"{field.name}_change")

    def sides(name: str) -> list[Column]:
        return [F.col(f"old.{name}").alias(f"{name}_before"), F.col(f"new.{name}").alias(f"{name}_after")]

    both = earlier.alias("old").join(later.alias("new"), F.col("old.customer_id") == F.col("new.customer_id"), "full")
    return both.select(
        F.coalesce("new.customer_id", "old.customer_id").alias("customer_id"),
        *sides("churn"),
        *[change(f) for f in numeric],
        *[c for name in TEXT_FEATURES for c in sides(name)],
    )


def _months(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(wide: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Per joining month and month since: the cohort's size and how many of it bought then.

    Covers customers created before ``as_of`` and every month before it, also
    those in which nobody bought.
    """
    end = as_date(as_of)
    joined = customers.where(F.col("created_date") < lit_date(end)).select(
        "customer_id", F.trunc("created_date", "month").alias("cohort_month")
    )
    last = F.lit(end.year * 12 + end.month - (1 if end.day == 1 else 0))
    grid = (
        joined.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), last - _months(F.col("cohort_month")))))
    )
    months = wide.select("customer_id", _months(utc_date(F.col("transaction_date_time"))).alias("month")).dropna().distinct()
    active = (
        months.join(joined, "customer_id")
        .groupBy("cohort_month", (F.col("month") - _months(F.col("cohort_month"))).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "customers",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("customers")).alias("retention"),
    )


def reconciliation(delivered: DataFrame, stored: DataFrame, wide: DataFrame, features: DataFrame) -> DataFrame:
    """Number and value of the purchases at each stage of a refresh, one row a stage.

    ``delivered`` holds each purchase's first delivery; the others are the stored
    tables.  After a sound refresh the first three stages agree, and the wide
    table equals its rows without a customer plus the features.
    """

    def totals(stage: str, rows: DataFrame, count: Column, value: Column) -> DataFrame:
        return rows.agg(
            F.coalesce(count, F.lit(0)).cast("bigint").alias("txn_count"),
            F.coalesce(value, F.lit(0)).cast("bigint").alias("txn_value"),
        ).select(F.lit(stage).alias("stage"), "txn_count", "txn_value")

    each, amount = F.count(F.lit(1)), F.sum("transaction_amount")
    return (
        totals("delivered", delivered, each, amount)
        .union(totals("stored", stored, each, amount))
        .union(totals("wide", wide, each, amount))
        .union(totals("no_customer", wide.where(F.col("customer_id").isNull()), each, amount))
        .union(totals("features", features, F.sum("total_txn_count"), F.sum("total_transaction_value")))
    )
