"""Streaming sources: landing folders of files and message-broker topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing folder as a stream (files already there are read too)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def text_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files in a folder (one row per line, column ``value``)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load()
            .select(F.col("value").alias("line"), F.col("timestamp").alias("recv_ts")))


def kafka_options(bootstrap_servers: str, topics: Sequence[str],
                  starting_offsets: str = "earliest", extra: dict | None = None) -> dict:
    """Reader options for a topic subscription; offsets are tracked by the checkpoint,
    never committed back to the broker."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest", extra: dict | None = None) -> DataFrame:
    """Broker messages in the feed layout: topic, kafka_partition, kafka_offset,
    msg_key, value (text) and ts (broker time). Needs the Kafka connector."""
    raw = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topics, starting_offsets, extra)).load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("ts"))
