"""A hand-built payment graph that sits on both sides of every detection threshold.

All accounts and payments here are made up for the tests. Communities R, S
and U are numbered 1, 2 and 3; every other account has none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ringwatch import schemas

# tx_id, nameOrig, nameDest, step, type, amount, newbalanceOrig; the other balances are null.
ROWS = [
    (1, "A1", "B1", 1, "PAYMENT", 1000.0, 500.0),  # inflow
    (2, "B1", "C1", 3, "PAYMENT", 950.0, 99.0),  # drain at gap 2
    (3, "A2", "B2", 1, "PAYMENT", 1000.0, 500.0),  # inflow
    (4, "B2", "C2", 4, "PAYMENT", 950.0, 0.0),  # no drain: gap 3
    (5, "B2", "C2", 1, "PAYMENT", 950.0, 0.0),  # no drain: same step
    (6, "B2", "C2", 2, "PAYMENT", 900.0, 100.0),  # no drain: exactly 10%
    (7, "B2", "C2", 2, "PAYMENT", 900.0, None),  # no drain: null balance
    (8, "T1", "T2", 10, "TRANSFER", 1000.0, 500.0),  # transfer
    (9, "T2", "T3", 14, "CASH_OUT", 1400.0, 500.0),  # cash-out at gap 4 and 140%
    (10, "T2", "T4", 15, "CASH_OUT", 1000.0, 500.0),  # no match: gap 5
    (11, "T2", "T4", 11, "CASH_OUT", 500.0, 500.0),  # no match: exactly 50%
    (12, "T5", "T2", 10, "TRANSFER", 0.0, 500.0),  # zero divisor must not fail
    (13, "R1", "R2", 20, "TRANSFER", 50000000.0, 500.0),  # three-cycle
    (14, "R2", "R3", 30, "TRANSFER", 50000000.0, 500.0),
    (15, "R3", "R1", 40, "TRANSFER", 50000000.0, 500.0),
    (16, "R3", "R4", 50, "TRANSFER", 40000000.0, 500.0),  # receive-only member
    (17, "R1", "S1", 60, "TRANSFER", 1.0, 500.0),  # ring to ring; ratio exactly 95,000,000
    (18, "S1", "S2", 70, "TRANSFER", 40000000.0, 500.0),  # closed ring
    (19, "S2", "S3", 80, "TRANSFER", 40000000.0, 500.0),
    (20, "S3", "S4", 90, "TRANSFER", 40000000.0, 500.0),
    (21, "U1", "U2", 100, "TRANSFER", 100000000.0, 500.0),  # not dense: two senders
    (22, "U2", "U3", 110, "TRANSFER", 100000000.0, 500.0),
    (23, "L1", "L1", 120, "PAYMENT", 10.0, 500.0),  # one-cycle
    (24, "X1", "B1", 130, "PAYMENT", 10.0, 500.0),  # first flagged recipient
    (25, "X1", "R4", 130, "PAYMENT", 10.0, 500.0),  # second flagged recipient
    (26, "X2", "L1", 0, "", 10.0, 500.0),  # dropped from the fact; cycles do not seed association
]
_F = [f"F{i:02d}" for i in range(1, 24)]
ROWS += [(27 + i, f, "H1", 200, "PAYMENT", 10.0, 500.0) for i, f in enumerate(_F)]
ROWS += [(50 + i, f, "H2", 200, "PAYMENT", 10.0, 500.0) for i, f in enumerate(_F[:22])]
ROWS += [(72, "F01", "H2", 200, "PAYMENT", 10.0, 500.0), (73, "F23", "H2", 201, "PAYMENT", 10.0, 500.0)]

COMMUNITY = {"R": 1, "S": 2, "U": 3}

EXPECTED_SCORES = {
    50.0: ["R1"],
    40.0: ["R2", "R3"],
    30.0: ["S1"],
    20.0: ["L1", "R4", "S2", "S3", "S4"],
    15.0: ["B1", "T1", "T2", "T3"],
    10.0: ["A1", "T5", "X1", "H1", *_F],
    0.0: ["C1", "A2", "B2", "C2", "T4", "U1", "U2", "U3", "X2", "H2", "Z1"],
}

LOADED = dt.datetime(2026, 3, 1, 0, 30)


def payments(spark: SparkSession, rows=ROWS) -> DataFrame:
    data = [(t, o, d, s, ty, a, None, nb, None, None, LOADED) for (t, o, d, s, ty, a, nb) in rows]
    return spark.createDataFrame(data, schemas.PAYMENTS)


def accounts(spark: SparkSession, rows=ROWS, extra=("Z1",)) -> DataFrame:
    ids = sorted({r[1] for r in rows} | {r[2] for r in rows} | set(extra))
    data = [(i, COMMUNITY.get(i[0]), ["Account"]) for i in ids]
    return spark.createDataFrame(data, schemas.ACCOUNTS)
