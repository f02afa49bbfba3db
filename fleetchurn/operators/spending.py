"""Customers' monthly spending, and the month from which it fell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import as_date, lit_utc_timestamp, utc_month_start


def customer_months(purchases: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id, month, spend`` of every UTC month in which a known customer bought.

    Purchases are summed per card and month before the cards' owners join them.
    """
    per_card = (
        purchases.where(F.col("transaction_date_time").isNotNull())
        .groupBy("card_id", utc_month_start(F.col("transaction_date_time")).alias("month"))
        .agg(F.sum("transaction_amount").alias("amount"))
    )
    owners = cards.select("card_id", "customer_id").where(F.col("customer_id").isNotNull())
    return (
        per_card.join(owners, "card_id")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", "month")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"))
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def spend_drops(purchases: DataFrame, cards: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Per customer who bought before ``as_of`` (the first of a month): where its monthly spend fell most clearly.

    A customer's months run from its creation, or its first purchase if that is
    earlier, to the last one before ``as_of``.  They are split in two so that the
    means of both parts explain most of the variance, and the later mean is lower.

    While nothing is bought, the variance explained by a fall is greatest at one end
    of that time, so only the splits just before and just after each month with
    purchases are compared; months without any need no rows.
    """
    end = as_date(as_of)
    before_end = purchases.where(F.col("transaction_date_time") < lit_utc_timestamp(end))
    created = customers.select("customer_id", F.trunc("created_date", "month").alias("created_month"))
    whole = Window.partitionBy("customer_id")
    so_far = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = _month_number(F.col("month")) - F.col("first")
    rows = (
        customer_months(before_end, cards, customers)
        .join(created, "customer_id")
        .select(
            "customer_id",
            "month",
            "spend",
            F.sum("spend").over(so_far).alias("spent"),
            F.sum("spend").over(whole).alias("total"),
            F.sum(F.col("spend").cast("decimal(19,0)") * F.col("spend")).over(whole).cast("decimal(38,0)").alias("squares"),
            _month_number(F.least(F.min("month").over(whole), "created_month")).alias("first"),
        )
        .withColumn("months", F.lit(end.year * 12 + end.month) - F.col("first"))
    )
    splits = F.array(
        F.struct(place.alias("n"), (F.col("spent") - F.col("spend")).alias("sum"), F.col("month").alias("month")),
        F.struct((place + 1).alias("n"), F.col("spent").alias("sum"), F.add_months("month", 1).alias("month")),
    )
    n, rest = F.col("split.n"), F.col("months") - F.col("split.n")
    # Both measures are kept whole, so that equal splits compare as equal.
    fall = (F.col("split.sum") * F.col("months") - n * F.col("total")).cast("decimal(19,0)")
    parts = (n * rest).cast("decimal(10,0)")
    spread = F.col("months").cast("decimal(5,0)") * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total")
    found = F.when(
        (n > 0) & (rest > 0) & (fall > 0),
        F.struct(
            (fall * fall / parts).alias("gain"),
            (-F.unix_date("split.month")).alias("earliest"),
            F.col("split.month").alias("drop_month"),
            (F.col("split.sum") / n).alias("mean_before"),
            ((F.col("total") - F.col("split.sum")) / rest).alias("mean_after"),
            ((fall * fall).cast("double") / (parts.cast("double") * spread.cast("double"))).alias("explained"),
        ),
    )
    return (
        rows.withColumn("split", F.explode(splits))
        .groupBy("customer_id")
        .agg(F.max(found).alias("best"))
        .select("customer_id", "best.drop_month", "best.mean_before", "best.mean_after", "best.explained")
    )
