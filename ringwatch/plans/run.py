"""One detection run over a folder of input tables, with its shared intermediate results.

Most reports read the same payment graph and the same scored accounts. A run
builds each once, checkpoints it to the session's checkpoint folder, and hands
the same result to every query of the session that reads the same folder, until
new data arrives there.
"""

from __future__ import annotations

from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from ringwatch.config import START_DATE, DetectionConfig
from ringwatch.plans import star
from ringwatch.plans.scoring import first_pass_builders, score_accounts
from ringwatch.session import materialize
from ringwatch.sources import tables
from ringwatch.sources.graph import scan_transactions


class PaymentRun:
    """Inputs and shared results of one run over the tables in ``root``."""

    _open: ClassVar[dict] = {}

    def __init__(self, spark: SparkSession, root: str, config: DetectionConfig = DetectionConfig()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.config = config

    @classmethod
    def open(cls, spark: SparkSession, root: str, config: DetectionConfig = DetectionConfig()) -> PaymentRun:
        """The run for this session, folder and configuration, created on first use and again when an input changes."""
        key = (spark.sparkContext.applicationId, root.rstrip("/"), config, tables.versions(spark, root))
        run = cls._open.get(key)
        if run is None:
            run = cls._open[key] = cls(spark, root, config)
        return run

    @property
    def payments(self) -> DataFrame:
        return tables.read_payments(self.spark, self.root)

    @property
    def accounts(self) -> DataFrame:
        return tables.read_accounts(self.spark, self.root)

    @property
    def weights(self) -> DataFrame:
        return tables.read_signal_weights(self.spark, self.root)

    @property
    def pages(self) -> DataFrame:
        return tables.read_payment_pages(self.spark, self.root)

    @cached_property
    def graph(self) -> DataFrame:
        """The payment graph, checkpointed: every detector reads it."""
        return materialize(scan_transactions(self.payments, self.accounts))

    def signal(self, flag: str) -> DataFrame:
        """One first-pass signal as an account id set, written once per run.

        The signal queries and the scoring run read the same sets, so a session
        that asks for both computes each signal (cycles above all) only once.
        """
        done = self.__dict__.setdefault("_signals", {})
        if flag not in done:
            build = first_pass_builders(self.graph, self.accounts, self.config)[flag]
            done[flag] = materialize(build().select("account_id"))
        return done[flag]

    @property
    def signals(self) -> dict[str, DataFrame]:
        """Every first-pass signal of this run's configuration, keyed by flag column."""
        flags = first_pass_builders(self.graph, self.accounts, self.config)
        return {flag: self.signal(flag) for flag in flags}

    @cached_property
    def scored(self) -> DataFrame:
        """Every account with degrees, eight flags and the risk score, checkpointed."""
        return score_accounts(self.graph, self.accounts, self.weights, self.config, self.signals)

    @cached_property
    def star(self) -> RunStar:
        """The four star tables, each built when it is first asked for."""
        return RunStar(self)


class RunStar:
    """The tables of ``Star`` for a run. Only the account dimension needs the detectors."""

    def __init__(self, run: PaymentRun):
        self._run = run

    @cached_property
    def _conformed(self) -> DataFrame:
        return star.conform_transactions(self._run.graph)

    @cached_property
    def dim_account(self) -> DataFrame:
        return star.dim_account(self._run.scored)

    @cached_property
    def dim_transaction_type(self) -> DataFrame:
        return star.dim_transaction_type(self._conformed)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self._conformed, START_DATE)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return star.fact_transactions(self._conformed, START_DATE)
