"""Declared schemas of the input tables and of the exported star schema."""

from __future__ import annotations

from pyspark.sql import types as T

PAYMENTS = T.StructType(
    [
        T.StructField("tx_id", T.LongType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("community_id", T.LongType()),
        T.StructField("node_labels", T.ArrayType(T.StringType())),
    ]
)

# Raw extract pages: every payment value arrives as text.
PAYMENT_PAGES = T.StructType(
    [
        T.StructField("cursor", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("oldbalanceOrg", T.StringType()),
        T.StructField("newbalanceOrig", T.StringType()),
        T.StructField("oldbalanceDest", T.StringType()),
        T.StructField("newbalanceDest", T.StringType()),
    ]
)

SIGNAL_WEIGHTS = T.StructType(
    [
        T.StructField("signal", T.StringType()),
        T.StructField("flag_column", T.StringType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("pass_no", T.IntegerType()),
    ]
)

PAYMENT_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("tx_id", T.LongType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
    ]
)

_FLAGS = [
    T.StructField(name, T.IntegerType(), False)
    for name in (
        "fan_out_flag",
        "fan_in_flag",
        "drain_flag",
        "transfer_cashout_flag",
        "dense_community_flag",
        "cycles_flag",
        "association_flag",
        "ringtoring_flag",
    )
]

DIM_ACCOUNT = T.StructType(
    [
        T.StructField("account_id", T.StringType(), False),
        T.StructField("community_id", T.StringType()),
        T.StructField("indegree", T.IntegerType()),
        T.StructField("outdegree", T.IntegerType()),
        *_FLAGS,
        T.StructField("risk_score", T.DoubleType(), False),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

DIM_TRANSACTION_TYPE = T.StructType(
    [
        T.StructField("type_key", T.IntegerType(), False),
        T.StructField("type_name", T.StringType(), False),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("datetime", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("hour", T.IntegerType(), False),
        T.StructField("day_of_week", T.StringType(), False),
    ]
)

STAR = {
    "dim_account": DIM_ACCOUNT,
    "dim_transaction_type": DIM_TRANSACTION_TYPE,
    "dim_date": DIM_DATE,
    "fact_transactions": FACT_TRANSACTIONS,
}
