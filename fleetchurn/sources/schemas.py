"""Declared schemas of the raw extracts and the stored tables.

Raw files are read with these schemas instead of inferring types, so a
changed file fails loudly and timestamps load as absolute (UTC) instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, DBL = T.StringType(), T.LongType(), T.DateType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_FIELDS = [
    ("customer_id", S), ("registered_country", S), ("region", S), ("account_manager", L),
    ("SIC_code", S), ("created_date", D), ("valid_upto_date", D), ("banding", S),
    ("office_head_quarter", S), ("employee_count", L), ("net_worth_million_dollar", L),
    ("profit_loss_million_dollar", L), ("energy_buying_strength", L),
    ("transportation_buying_strength", L), ("IT_buying_strength", L), ("company_stage", S),
    ("legal_structure", S), ("insert_timestamp", TS), ("update_timestamp", TS),
]
CUSTOMERS = _schema(*CUSTOMER_FIELDS)

CARD_FIELDS = [
    ("customer_id", S), ("card_id", S), ("card_status", S), ("effective_start_date", D),
    ("effective_end_date", D), ("insert_timestamp", TS), ("update_timestamp", TS),
    ("card_start_date", D), ("customer_valid_upto_date", D), ("card_inactive_date", D),
    ("card_suspend_date", D), ("card_valid_upto_date", D),
]
CARDS = _schema(*CARD_FIELDS)

TRANSACTION_FIELDS = [
    ("transaction_id", S), ("card_id", S), ("product_name", S), ("product_type", S),
    ("purchase_quantity", L), ("unit", S), ("transaction_amount", L),
    ("transaction_currency", S), ("transaction_country", S), ("transaction_city", S),
    ("site_id", L), ("transaction_date_time", TS), ("insert_timestamp", TS),
    ("update_timestamp", TS),
]
TRANSACTIONS = _schema(*TRANSACTION_FIELDS)

SITES = _schema(("site_id", L), ("site_name", S), ("site_country", S), ("site_city", S),
                ("opened_date", D), ("lanes", L))
COUNTRIES = _schema(("name", S), ("region", S), ("iso_code", S))
PRODUCTS = _schema(("product_id", L), ("product_name", S), ("product_type", S), ("product_unit", S))

RAW = {
    "fleet_customers": CUSTOMERS,
    "fuel_cards": CARDS,
    "card_transactions": TRANSACTIONS,
    "fuel_sites": SITES,
    "countries": COUNTRIES,
    "fuel_products": PRODUCTS,
}

TRANSACTION_COLUMNS = [n for n, _ in TRANSACTION_FIELDS]
CUSTOMER_COLUMNS = [n for n, _ in CUSTOMER_FIELDS]
CARD_COLUMNS = [n for n, _ in CARD_FIELDS]

# The wide transaction table: purchase, card and customer columns, in order.
WIDE_COLUMNS = [
    "transaction_id", "card_id", "product_name", "product_type", "purchase_quantity", "unit",
    "transaction_amount", "transaction_currency", "transaction_country", "transaction_city",
    "site_id", "transaction_date_time", "card_status", "card_inactive_date",
    "card_suspend_date", "customer_id", "registered_country", "region", "account_manager",
    "SIC_code", "customer_created_date", "banding", "office_head_quarter", "employee_count",
    "net_worth_million_dollar", "profit_loss_million_dollar", "energy_buying_strength",
    "transportation_buying_strength", "IT_buying_strength", "company_stage", "legal_structure",
]

# Customer attributes copied onto each feature row, in order.
PROFILE_COLUMNS = [
    "customer_id", "registered_country", "SIC_code", "banding", "office_head_quarter",
    "employee_count", "net_worth_million_dollar", "profit_loss_million_dollar",
    "energy_buying_strength", "transportation_buying_strength", "IT_buying_strength",
    "company_stage", "legal_structure", "customer_created_date",
]

# The 29-column customer feature table, in order.
FEATURE_COLUMNS = PROFILE_COLUMNS + [
    "age_months", "total_txn_count", "total_transaction_value", "avg_mnthly_txn_value",
    "avg_mnthly_txn_count", "total_card_count", "active_card_count", "inactive_card_count",
    "suspended_card_count", "visiting_site_count", "Fee_txn_cnt", "Fuel_txn_cnt",
    "Service_txn_cnt", "churn", "importance_score",
]

NUMERIC_FEATURES = [
    "employee_count", "net_worth_million_dollar", "profit_loss_million_dollar",
    "energy_buying_strength", "transportation_buying_strength", "IT_buying_strength",
    "age_months", "total_txn_count", "total_transaction_value", "avg_mnthly_txn_value",
    "avg_mnthly_txn_count", "total_card_count", "active_card_count", "inactive_card_count",
    "suspended_card_count", "visiting_site_count", "Fee_txn_cnt", "Fuel_txn_cnt",
    "Service_txn_cnt", "importance_score",
]

CATEGORICAL_FEATURES = [
    "customer_id", "registered_country", "SIC_code", "banding", "office_head_quarter",
    "company_stage", "legal_structure", "customer_created_date", "churn",
]

# Columns that are skewed counts or values and are logged before training.
LOGGED_FEATURES = [
    "total_txn_count", "total_transaction_value", "avg_mnthly_txn_value", "avg_mnthly_txn_count",
    "visiting_site_count", "Fee_txn_cnt", "Fuel_txn_cnt", "Service_txn_cnt",
    "total_card_count", "active_card_count", "inactive_card_count", "suspended_card_count",
]

# Numeric columns used as they are (after scaling) by the churn models.
PLAIN_PREDICTORS = [
    "employee_count", "net_worth_million_dollar", "profit_loss_million_dollar",
    "energy_buying_strength", "transportation_buying_strength", "IT_buying_strength",
    "age_months", "importance_score",
]

# The categorical columns profiled by frequency and label encoding.
FREQUENCY_COLUMNS = [
    "registered_country", "SIC_code", "banding", "office_head_quarter", "company_stage",
    "legal_structure", "churn",
]

# Declared values of the six one-hot encoded columns, as the feature table shows them
# (the registered country spells the United Kingdom out; the head office keeps 'UK').
ONE_HOT_VALUES = {
    "registered_country": ["Germany", "Netherlands", "Poland", "Ukraine", "United Kingdom"],
    "SIC_code": [
        "agriculture", "business process", "delivery", "energy", "manufacturing",
        "real estate", "service", "transportation", "whole sale trading",
    ],
    "banding": ["Bronze", "Gold", "Silver"],
    "office_head_quarter": ["Germany", "Netherlands", "Poland", "UK", "Ukraine"],
    "company_stage": ["decline", "growing", "stable"],
    "legal_structure": [
        "NGO", "Private ltd.", "cooperation", "government", "partnership", "proprietary",
    ],
}

# Product types that get their own purchase-count column.
PRODUCT_TYPES = ["Fee", "Fuel", "Service"]

# Card statuses.
ACTIVE, INACTIVE, SUSPENDED = "Active", "Inactive", "Suspended"

# The graph's customer telemetry: the fifteen measures from age_months on.
TELEMETRY_MEASURES = FEATURE_COLUMNS[FEATURE_COLUMNS.index("age_months"):]
