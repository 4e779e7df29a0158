"""Batch and streaming correlation of checkouts and payments on Apache Spark."""

from tillstream.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
