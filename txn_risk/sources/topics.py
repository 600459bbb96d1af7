"""Topics of keyed messages, backed by Kafka or by a directory.

Both implementations return the columns of `schemas.MESSAGE_SCHEMA`, so jobs are independent of the backend.
"""

import time
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from txn_risk.functions.times import as_utc, utc_now
from txn_risk.schemas import MESSAGE_SCHEMA
from txn_risk.sources.inputs import read_table, stream_files
from txn_risk.sources.tables import AppendTable

KAFKA_SCHEME = "kafka://"
MESSAGES_PER_BATCH = 5_000_000

# Kafka stores one timestamp per record. On topics that use LogAppendTime, this header
# preserves the producer's send time so that late messages can be detected.
SENT_AT_HEADER = "sent_at"

# FolderTopic offsets are based on wall-clock time, with more reserved per millisecond than a task can use.
_OFFSETS_PER_MILLISECOND = 2**20


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest message. `batch_size` counts messages for Kafka and files for a directory."""

    def publish(self, messages: DataFrame, load_name: str) -> None:
        """Append a micro-batch of `msg_key` and `msg_value` rows under `load_name`."""

    def publish_all(self, messages: DataFrame) -> int:
        """Append messages and return the count. Raise if any message was not stored."""


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other path."""
    location = str(location)
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {location}")
    return KafkaTopic(spark, servers, name)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per load name."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, "transaction_messages")

    def stream(self, batch_size: int | None = None) -> DataFrame:
        return stream_files(
            self.spark, self.path, MESSAGE_SCHEMA, batch_size or self.files_per_batch
        )

    def publish(self, messages: DataFrame, load_name: str) -> None:
        self._append(messages, load_name)

    def publish_all(self, messages: DataFrame) -> int:
        observation = Observation()
        path = self._append(messages.observe(observation, count("*").alias("messages")))
        stored_count = self.spark.read.schema(MESSAGE_SCHEMA).parquet(path).count()
        if stored_count != observation.get["messages"]:
            raise RuntimeError(
                f"sent {observation.get['messages']} messages, but {path} holds {stored_count}"
            )
        return stored_count

    def _append(self, messages: DataFrame, load_name: str | None = None) -> str:
        table = AppendTable(self.spark, self.path)
        base_offset = int(time.time() * 1000) * _OFFSETS_PER_MILLISECOND
        index_in_partition = monotonically_increasing_id() % 2**33
        records = messages.select(
            col("msg_key").cast("binary"),
            col("msg_value").cast("binary"),
            lit(table.folder.name).alias("topic"),
            spark_partition_id().alias("msg_partition"),
            (index_in_partition + base_offset).alias("msg_offset"),
            utc_now().alias("msg_time"),
            utc_now().alias("arrived_at"),
        )
        return table.append(records, load_name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Replaying a load publishes duplicate messages."""

    spark: SparkSession
    servers: str
    name: str

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self.read_options()))

    def stream(self, batch_size: int | None = None) -> DataFrame:
        options = self.read_options(batch_size or MESSAGES_PER_BATCH)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, load_name: str | None = None) -> None:
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.write_options()
        )

    def publish_all(self, messages: DataFrame) -> int:
        # The write itself fails unless all in-sync replicas acknowledge every record.
        observation = Observation()
        self.publish(messages.observe(observation, count("*").alias("messages")))
        return observation.get["messages"]

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **rate_limit,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    header = get(F.filter("headers", lambda entry: entry["key"] == SENT_AT_HEADER), 0)
    sent_at = header["value"].cast("string").try_cast("timestamp_ntz")
    stored_at = as_utc("timestamp")
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        coalesce(sent_at, stored_at).alias("msg_time"),
        stored_at.alias("arrived_at"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink."""
    sent_at = utc_now().cast("string").cast("binary")
    header = struct(lit(SENT_AT_HEADER).alias("key"), sent_at.alias("value"))
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(header).alias("headers"),
    )
