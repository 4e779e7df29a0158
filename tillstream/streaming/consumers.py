"""Readers that let external consumers access a job's outputs given only its output directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import OUTCOME_KEY, OUTCOMES
from tillstream.sources.filesystem import Location
from tillstream.sources.tables import AppendedTable, KeyedTable


def subscribe(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Stream each existing and new row of an append-only output once, until cancelled."""
    return AppendedTable(Location(spark, output_dir) / name).follow()


def _outcome_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(Location(spark, output_dir) / OUTCOMES, OUTCOME_KEY)


def outcome_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Stream the outcome table's changed rows with their window bounds; `version` orders them."""
    return _outcome_table(spark, output_dir).follow()


def outcome_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return a snapshot of the current outcome table, unaffected by later changes."""
    return _outcome_table(spark, output_dir).read()
