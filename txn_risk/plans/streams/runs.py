"""Setup for running a streaming job over the archived tables in a data directory."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from txn_risk.functions.times import truncate_to_week
from txn_risk.schemas import INPUT_TABLE_SCHEMAS
from txn_risk.session import new_workspace
from txn_risk.sources.files import Folder
from txn_risk.sources.inputs import get_input_path, read_input, stream_files
from txn_risk.sources.replay import ReplaySource
from txn_risk.sources.tables import AppendTable
from txn_risk.sources.topics import FolderTopic
from txn_risk.streaming.runner import StreamOptions


class ArchiveRun:
    """Context for a streaming run: a new output directory, a checkpoint and archive-backed sources.

    Jobs that do not depend on arrival order read an archive in place. Order-dependent jobs
    read a replay of it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.output = new_workspace(spark, "stream")
        self.replay = ReplaySource(spark, f"{self.output}/replay")
        self.options = StreamOptions(f"{self.output}/checkpoint")

    def archive(self, table_name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table_name)

    def stored_topic(self, table_name: str) -> FolderTopic:
        """Return a message archive as a topic, with no ordering guarantee."""
        return FolderTopic(self.spark, get_input_path(self.data_dir, table_name))

    def stored_stream(self, table_name: str) -> DataFrame:
        """Read an archived table as a stream, with no ordering guarantee."""
        path = get_input_path(self.data_dir, table_name)
        return stream_files(self.spark, path, INPUT_TABLE_SCHEMAS[table_name])

    def replayed_transactions(self) -> FolderTopic:
        """Return a topic that replays the transaction messages in arrival order."""
        self.replay.deliver(self.archive("transaction_messages"))
        return self.replay.topic

    def weekly_deliveries(self, table_name: str) -> Iterator[FolderTopic]:
        """Partition an archive by arrival week and yield the same topic after adding each partition to it."""
        staging_dir, topic_dir = (
            Folder(self.spark, f"{self.output}/{name}")
            for name in ("staged", "delivered")
        )
        self.archive(table_name).withColumn(
            "week", truncate_to_week("arrived_at")
        ).write.partitionBy("week").parquet(staging_dir.path)
        topic_dir.create()
        for partition in staging_dir.names("week="):
            (staging_dir / partition).rename_to(topic_dir / partition)
            yield self.topic("delivered")

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.output}/{name}")

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}")
