"""Batch reports on data quality, settlement, rule tuning and sales."""
