"""Batch jobs that maintain stored tables: backfills, incremental loads and publishing."""
