"""Cleaned inputs shared by the published queries."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetchurn.operators import dedup, features, wide
from fleetchurn.session import tuned_session
from fleetchurn.sources import raw

# The extract day: activity is measured up to it and ages are taken at it.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)


class Inputs:
    """The raw extracts of one folder, cleaned once and reused by a query.

    * ``customers`` - each customer's current version;
    * ``cards``     - one row per card;
    * ``purchases`` - each purchase's first delivery.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        tuned_session(spark)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return raw.customers(self.spark, self.source_dir)

    @cached_property
    def raw_cards(self) -> DataFrame:
        return raw.cards(self.spark, self.source_dir)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return raw.transactions(self.spark, self.source_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return dedup.current_customers(self.raw_customers)

    @cached_property
    def cards(self) -> DataFrame:
        return dedup.unique_cards(self.raw_cards)

    @cached_property
    def purchases(self) -> DataFrame:
        return dedup.first_deliveries_of_many(self.raw_transactions)

    @cached_property
    def sites(self) -> DataFrame:
        return raw.sites(self.spark, self.source_dir)

    @cached_property
    def products(self) -> DataFrame:
        return raw.products(self.spark, self.source_dir)

    @cached_property
    def countries(self) -> DataFrame:
        return raw.countries(self.spark, self.source_dir)

    def wide(self) -> DataFrame:
        return wide.transaction_wide(self.purchases, self.cards, self.customers, sample_source=self.raw_transactions)

    def activity(self) -> DataFrame:
        return features.activity_from_purchases(self.purchases, self.cards, self.customers)

    def features(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        key = f"_features_{as_of}"
        if key not in self.__dict__:
            self.__dict__[key] = features.customer_features(
                self.purchases, self.cards, self.customers, as_of
            )
        return self.__dict__[key]
