"""Payment-fraud analytics on Spark: account signals, risk scores and a reporting star schema."""

__version__ = "0.1.0"
