"""The message topic between the refresh job and the speed layer, backed by Kafka or a directory."""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.sources.files import Folder, staging_folder
from candlemill.sources.tables import SCHEMAS


class Topic(Protocol):
    """A topic of messages with the schema ``msg_offset, published_at, payload``."""

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish the messages without keys. A retried batch reuses the same ``batch_id``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a stream of size-limited micro-batches."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for deployments without a broker and for replaying an archive."""

    path: str
    files_per_batch: int = 1000

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append the messages atomically, unless ``batch_id`` has already been published."""
        batch_dir = Folder(
            messages.sparkSession, f"{self.path}/batch={batch_id or uuid.uuid4()}"
        )
        if not batch_dir.exists():
            with staging_folder(
                messages.sparkSession, f"{self.path}.incoming-"
            ) as staging_dir:
                messages.select("msg_offset", "published_at", "payload").write.mode(
                    "append"
                ).parquet(staging_dir.path)
                staging_dir.publish_as(batch_dir)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all files under the topic directory, oldest first."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": "true",
        }
        return (
            spark.readStream.schema(SCHEMAS["feed_messages"])
            .options(**options)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Offsets are ordered only within a ``msg_partition``."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int = 1_000_000

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish the payloads with at-least-once delivery. The broker assigns offsets and timestamps."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select(F.col("payload").alias("value")).write.save(
            format="kafka", **options
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic. Broker timestamps use the session time zone, which should match the exchange's."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return spark.readStream.load(format="kafka", **options).select(
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
            F.col("value").alias("payload"),
            F.col("partition").alias("msg_partition"),
        )
