"""The customer feature table on a hand-sized fixture with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetchurn.operators import features, wide

from .fixtures import feature_fixture

AS_OF = dt.date(2024, 1, 1)

# customer: age, count, value, monthly value, monthly count, cards (all, active, inactive,
# suspended), sites, (Fee, Fuel, Service), churn, importance
EXPECTED = {
    "c1": (12.0, 3, 330, 27.5, 0.25, (2, 1, 1, 0), 2, (1, 2, 0), "Y", 2.92),
    "c2": (3.0, 3, 600, 200.0, 1.0, (3, 1, 1, 1), 3, (1, 1, 1), "N", 3.46),
    "c3": (0.0, 1, 120, None, None, (1, 1, 0, 0), 1, (0, 1, 0), "N", 1.17),
    "c4": (24.0, 1, 303, 12.63, 0.04, (1, 0, 1, 0), 1, (0, 0, 1), "Y", 2.0),
}


def test_age_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1) - dt.timedelta(days=d),) for d in (45, 44, 14, -45)], "d date")
    ages = [r[0] for r in df.select(features.age_months(F.col("d"), AS_OF)).collect()]
    assert ages == [2.0, 1.0, 0.0, -2.0]


def test_monthly_average_rounds_exact_quotient(spark):
    df = spark.createDataFrame([(23, 40.0), (5, 0.0), (5, None)], "t bigint, a double")
    got = [r[0] for r in df.select(features.monthly_average(F.col("t"), F.col("a"))).collect()]
    assert got == [0.58, None, None]


def test_stage_score_matches_exactly(spark):
    df = spark.createDataFrame([("decline",), ("stable",), ("growing",), ("Growing",), (" stable",), (None,)], "s string")
    got = [r[0] for r in df.select(features.company_stage_score(F.col("s"))).collect()]
    assert got == [1, 2, 3, 0, 0, 0]


def test_features_from_wide_rows_shuffle_purchases_once(spark):
    customers, cards, purchases = feature_fixture(spark)
    w = wide.transaction_wide(purchases, cards, customers).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = features.base_features(features.activity_from_wide(w), customers, AS_OF)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # purchases by card, the cards' totals by customer, and the customers
    assert plan.count("Exchange hashpartitioning") == 3
