"""Thresholds, weights and names shared by the detectors, the score and the export.

Every number here is a default that a caller may override by passing its own
``DetectionConfig``; the values are the ones the fraud rules were tuned with.
"""

from __future__ import annotations

from dataclasses import dataclass

# The eight account flag columns, in the order of the exported account layout.
FLAG_COLUMNS = (
    "fan_out_flag",
    "fan_in_flag",
    "drain_flag",
    "transfer_cashout_flag",
    "dense_community_flag",
    "cycles_flag",
    "association_flag",
    "ringtoring_flag",
)

# Signal name -> score weight, used when no signal table is supplied.
DEFAULT_WEIGHTS = {
    "fan_out": 10,
    "fan_in": 10,
    "drain": 15,
    "transfer_cashout": 15,
    "dense_community": 20,
    "cycles": 20,
    "association": 10,
    "ringtoring": 10,
}

# First-pass flags that make a recipient "bad" for the association signal.
ASSOCIATION_SEED_FLAGS = ("fan_in_flag", "drain_flag", "transfer_cashout_flag", "dense_community_flag")

# Payment types the payment system issues; anything else is a data problem.
KNOWN_TYPES = ("TRANSFER", "CASH_OUT", "CASH_IN", "PAYMENT", "DEBIT")

# Exported account layout (the dim_account columns), in order.
ACCOUNT_COLUMNS = ("account_id", "community_id", "indegree", "outdegree", *FLAG_COLUMNS, "risk_score")

# Payment properties carried on every graph edge, in order.
BALANCE_COLUMNS = ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
EDGE_COLUMNS = ("tx_id", "nameOrig", "nameDest", "step", "type", "amount", *BALANCE_COLUMNS)

# Step 1 is the hour starting at this moment (no time zone); the calendar is artificial.
START_DATE = "2026-03-01"


@dataclass(frozen=True)
class DetectionConfig:
    """Parameters of one detection and scoring run."""

    fan_in_threshold: int = 22
    fan_out_mode: str = "off"  # "off" or "percentile"
    fan_out_percentile: float = 0.999
    drain_max_gap: int = 2
    drain_residual: float = 0.1
    drain_scope: str = "middle"  # "middle" or "all"
    cashout_max_gap: int = 4
    cashout_tolerance: float = 0.5
    dense_min_ratio: float = 95_000_000.0
    dense_min_members: int = 3
    dense_max_members: int = 15
    cycle_max_len: int = 8
    association_min_neighbors: int = 1
    # Accounts with more distinct counterparties than this on either side are
    # searched for cycles one at a time instead of pairwise (see operators.cycles).
    cycle_hub_degree: int = 200
    # Decimal places money is summed at, so that totals do not depend on order.
    # Amounts normally have two; finer ones are not rounded away.
    money_scale: int = 6
