"""How long cards stay in use, by customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_date


def card_lives(cards: DataFrame, as_of) -> DataFrame:
    """``customer_id, days, closed`` per card: its days in use, and whether it closed after them.

    An active card is still in use on ``as_of`` and a suspended one may be used
    again, so their ends are unknown.  Cards with another status, a missing date or
    an end before their start are left out.
    """
    end = (
        F.when(F.col("card_status") == "Inactive", F.col("card_inactive_date"))
        .when(F.col("card_status") == "Suspended", F.col("card_suspend_date"))
        .when(F.col("card_status") == "Active", lit_date(as_of))
    )
    days = F.date_diff(end, F.col("card_start_date"))
    closed = (F.col("card_status") == "Inactive").cast("int")
    return cards.select("customer_id", days.alias("days"), closed.alias("closed")).where(F.col("days") >= 0)


def survival_by_segment(lives: DataFrame, customers: DataFrame, segments: list[str]) -> DataFrame:
    """Kaplan-Meier curves: per value of each segment column, the share of cards in use after each closing day.

    Cards are counted per value and number of days first, so the windows run over
    one row a day, however many cards a segment has.
    """
    owned = lives.join(customers.select("customer_id", *segments), "customer_id")
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in segments])
    per_day = (
        owned.select("days", "closed", F.explode(values).alias("segment"))
        .groupBy("segment.feature", "segment.value", "days")
        .agg(F.count(F.lit(1)).alias("ended"), F.sum("closed").alias("closed"))
    )
    segment = Window.partitionBy("feature", "value")
    running = (Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("ended").over(segment.orderBy(F.desc("days")).rowsBetween(*running))
    kept = F.product(1 - F.col("closed") / F.col("at_risk")).over(segment.orderBy("days").rowsBetween(*running))
    return (
        per_day.withColumn("at_risk", at_risk)
        .where("closed > 0")
        .select("feature", "value", "days", "at_risk", "closed", kept.alias("survival"))
    )
