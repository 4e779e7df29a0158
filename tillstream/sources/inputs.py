"""Batch and streaming readers for the input tables, using their declared schemas."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.sources.filesystem import Location


def path_to_glob(path: str) -> str:
    """Return a glob matching only this file, as streaming sources require a directory or glob."""
    return f"{path[:-1]}[{path[-1]}]"


def glob_to_path(path: str) -> str:
    """Reverse `path_to_glob`. Other paths are returned unchanged."""
    return re.sub(r"\[(.)\]$", r"\1", path)


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in `data_dir`, each a Parquet file or directory named `NAME.parquet`.

    With `streaming`, all existing data is read in the first micro-batch, so no backlog rows are
    treated as late. Files added afterwards are picked up in subsequent micro-batches.
    """

    spark: SparkSession
    data_dir: str
    streaming: bool = False

    def as_streams(self) -> "Inputs":
        return Inputs(self.spark, self.data_dir, streaming=True)

    def events(self, kind: str) -> DataFrame:
        """Read decoded, unvalidated checkout or payment events, one row per delivery."""
        return self._read(
            f"{kind}_events", schemas.delivered(schemas.EVENT_SCHEMAS[kind])
        )

    def messages(self, kind: str) -> DataFrame:
        """Read the raw JSON messages of the checkout or payment topic."""
        return self._read(f"{kind}_messages", schemas.MESSAGE)

    def carts(self) -> DataFrame:
        return self._read("cart_requests", schemas.delivered(schemas.CART_REQUEST))

    def catalogue(self) -> DataFrame:
        return self._read("product_catalog", schemas.PRODUCT)

    def fraud_labels(self) -> DataFrame:
        return self._read("fraud_labels", schemas.FRAUD_LABEL)

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = self.path(table)
        if self.streaming and Location(self.spark, path).is_file():
            path = path_to_glob(path)
        reader = self.spark.readStream if self.streaming else self.spark.read
        # Select only the declared columns to drop any added by partition discovery.
        return reader.schema(schema).parquet(path).selectExpr(*schema.names)
