"""Batch views of the stored events, used as input to backfills, reports and models."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.decisions import (
    correlate,
    passes_payment_rules,
    with_decision,
    pair_by_currency_and_amount,
    release_candidates,
)
from tillstream.operators.groups import min_row_per_key
from tillstream.operators.validation import validate
from tillstream.policy import DEFAULT_POLICY, Policy
from tillstream.schemas import CHECKOUT, PAYMENT
from tillstream.sources.inputs import Inputs


class History:
    """Lazy DataFrames over the full event tables. Spark prunes the columns a job does not use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
    ):
        self.inputs = Inputs(spark, data_dir)
        self.policy = policy

    def valid(self, kind: str) -> DataFrame:
        """Return the valid checkouts or payments, including `received_at`."""
        return validate(self.inputs.events(kind), kind, self.policy)

    def checkouts(self) -> DataFrame:
        return self.valid(CHECKOUT)

    def payments(self) -> DataFrame:
        return self.valid(PAYMENT)

    def decisions(self) -> DataFrame:
        """Return the decision for every matched pair, including those with late-arriving events."""
        return correlate(self.checkouts(), self.payments(), self.policy)

    def ready_decisions(self) -> DataFrame:
        """Return the fulfillment-ready decisions without computing the other pairs."""
        payments = self.payments().filter(passes_payment_rules(self.policy))
        return with_decision(
            pair_by_currency_and_amount(self.checkouts(), payments, self.policy),
            self.policy,
        )

    def releases(self) -> DataFrame:
        """Return one row per fulfillment-ready order, from its earliest ready pair."""
        return min_row_per_key(release_candidates(self.ready_decisions()), "order_id")
