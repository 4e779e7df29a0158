"""Kafka sources and sinks. Requires the `spark-sql-kafka-0-10` package at runtime.

`connection` holds Spark's Kafka connector options, such as `kafka.bootstrap.servers` and the
security settings.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstream.functions.times import epoch_millis

_OFFSET_BITS = 48


def start_options(start_time: datetime | None) -> dict[str, str]:
    """Return options that start a new consumer at `start_time`, or the earliest offset if None."""
    if start_time is None:
        return {"startingOffsets": "earliest"}
    return {
        "startingTimestamp": str(epoch_millis(start_time)),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message table schema.

    Offsets are unique only within a partition, so `message_id` stores the partition in its
    high bits.
    """
    partition_bits = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def as_kafka_records(records: DataFrame) -> DataFrame:
    """Map encoded records to the Kafka sink schema. Kafka partitions them by key."""
    return records.select(
        F.col("record_key").alias("key"), F.col("record_value").alias("value")
    )


def read_topic(
    spark: SparkSession,
    topic: str,
    connection: Mapping[str, str],
    start_time: datetime | None = None,
) -> DataFrame:
    """Read a topic as a message stream, including messages produced before the query started."""
    reader = spark.readStream.format("kafka").options(
        **connection, **start_options(start_time)
    )
    return as_messages(reader.option("subscribe", topic).load())


def topic_writer(
    records: DataFrame, topic: str, connection: Mapping[str, str]
) -> DataStreamWriter:
    """Build a stream writer that sends encoded records to a topic with at-least-once delivery."""
    writer = as_kafka_records(records).writeStream.format("kafka")
    return writer.options(**connection).option("topic", topic)
