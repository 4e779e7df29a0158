"""The business parameters of the shop, in one place."""

from dataclasses import dataclass

from tillstream.functions.times import MINUTE_MS


@dataclass(frozen=True)
class Policy:
    """Thresholds for validating, pairing, deciding and summarizing events.

    Attributes:
        match_interval_ms: How far apart, either way, a checkout and its payment may lie.
        grace_ms: How far out of order a live event may arrive and still count.
        window_ms: Length of a window of the outcome table.
        amount_tolerance: Greatest accepted difference between the amounts due and paid.
        fraud_limit: Fraud score from which a payment goes to the fraud team.
        medium_value: Net amount from which an order is in the MEDIUM band.
        high_value: Net amount from which an order is in the HIGH band.
        time_zone: Zone of printed times and business dates. The session's zone is never used.
    """

    match_interval_ms: int = 10 * MINUTE_MS
    grace_ms: int = 2 * MINUTE_MS
    window_ms: int = 5 * MINUTE_MS
    amount_tolerance: float = 1.0
    fraud_limit: float = 0.8
    medium_value: float = 5_000.0
    high_value: float = 20_000.0
    time_zone: str = "Asia/Kolkata"

    def __post_init__(self) -> None:
        if self.match_interval_ms <= 0 or self.window_ms <= 0:
            raise ValueError("match_interval_ms and window_ms must be positive")
        if self.grace_ms < 0 or self.amount_tolerance < 0:
            raise ValueError("grace_ms and amount_tolerance must not be negative")
        if self.medium_value > self.high_value:
            raise ValueError("medium_value must not exceed high_value")


DEFAULT_POLICY = Policy()
