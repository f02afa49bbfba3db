"""Hand-sized raw tables for unit tests (made-up customers, cards and purchases)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetchurn.sources import schemas

LOAD = dt.datetime(2024, 1, 1, 0, 0)


def customer(cid, country, created, strengths, stage, **extra):
    e, t, i = strengths
    row = {
        "customer_id": cid, "registered_country": country, "region": "EU", "account_manager": 100,
        "SIC_code": "delivery", "created_date": created, "valid_upto_date": dt.date(2030, 1, 1),
        "banding": "Gold", "office_head_quarter": country, "employee_count": 500,
        "net_worth_million_dollar": 2000, "profit_loss_million_dollar": 10,
        "energy_buying_strength": e, "transportation_buying_strength": t, "IT_buying_strength": i,
        "company_stage": stage, "legal_structure": "NGO", "insert_timestamp": LOAD, "update_timestamp": LOAD,
    }
    row.update(extra)
    return row


def card(kid, cid, status, **extra):
    row = {
        "customer_id": cid, "card_id": kid, "card_status": status,
        "effective_start_date": dt.date(1900, 1, 1), "effective_end_date": dt.date(2099, 1, 1),
        "insert_timestamp": LOAD, "update_timestamp": LOAD, "card_start_date": None,
        "customer_valid_upto_date": None, "card_inactive_date": None, "card_suspend_date": None,
        "card_valid_upto_date": None,
    }
    row.update(extra)
    return row


def purchase(tid, kid, ptype, amount, site, **extra):
    row = {
        "transaction_id": tid, "card_id": kid, "product_name": "x", "product_type": ptype,
        "purchase_quantity": 1, "unit": "Count", "transaction_amount": amount,
        "transaction_currency": "EUR", "transaction_country": "Poland", "transaction_city": "",
        "site_id": site, "transaction_date_time": dt.datetime(2023, 6, 1), "insert_timestamp": LOAD,
        "update_timestamp": LOAD,
    }
    row.update(extra)
    return row


def frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def feature_fixture(spark: SparkSession):
    """Five customers: exact 0.5 ratio, rounding, age 0, missing stage, and one without purchases."""
    customers = [
        customer("c1", "UK", dt.date(2023, 1, 1), (30, 60, 90), "growing"),
        customer("c2", "Netherlands", dt.date(2023, 10, 18), (10, 10, 10), "decline"),
        customer("c3", "Germany", dt.date(2023, 12, 25), (50, 50, 50), "stable"),
        customer("c4", "Poland", dt.date(2022, 1, 1), (90, 90, 90), None),
        customer("c5", "Ukraine", dt.date(2022, 6, 1), (20, 20, 20), "stable"),
    ]
    cards = [
        card("k1", "c1", "Active"), card("k2", "c1", "Inactive"),
        card("k3", "c2", "Active"), card("k4", "c2", "Suspended"), card("k5", "c2", "Inactive"),
        card("k6", "c2", "Inactive"), card("k7", "c3", "Active"), card("k8", "c4", "Inactive"),
        card("k9", "c5", "Active"),
    ]
    purchases = [
        purchase("t1", "k1", "Fuel", 100, 66), purchase("t2", "k1", "Fuel", 200, 66),
        purchase("t3", "k2", "Fee", 30, 81), purchase("t4", "k3", "Fuel", 150, 110),
        purchase("t5", "k4", "Service", 400, 111), purchase("t6", "k5", "Fee", 50, 112),
        purchase("t7", "k7", "Fuel", 120, 81), purchase("t8", "k8", "Service", 303, 1),
        purchase("t9", "kX", "Fuel", 110, 1),
        # a later re-delivery of t1 must not count twice
        purchase("t1", "k1", "Fuel", 100, 66, insert_timestamp=dt.datetime(2024, 1, 5), update_timestamp=dt.datetime(2024, 1, 5)),
    ]
    return (
        frame(spark, customers, schemas.CUSTOMERS),
        frame(spark, cards, schemas.CARDS),
        frame(spark, purchases, schemas.TRANSACTIONS),
    )
