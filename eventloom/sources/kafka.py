"""Read a Kafka topic as a stream of frames. Requires the ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp


@dataclass(frozen=True)
class Topic:
    """Connection and rate limit settings for a Kafka topic.

    Attributes:
        bootstrap_servers: Comma-separated ``host:port`` broker addresses.
        name: The topic to subscribe to.
        max_records_per_batch: Limits micro-batch size so a backlog is processed incrementally.
        options: Additional options for Spark's Kafka source, such as ``kafka.security.protocol``.
    """

    bootstrap_servers: str
    name: str
    max_records_per_batch: int = 10_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return the source options. Reads start at the checkpoint, or else the latest offset."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.allow.auto.create.topics": "false",
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
            **self.options,
        }


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream the topic's frames, setting ``received_at`` to the micro-batch timestamp."""
    reader = spark.readStream.format("kafka")
    # Allow a high-volume Kafka partition to be split across multiple tasks.
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    return to_frames(
        reader.options(**topic.source_options()).load(), current_timestamp()
    )


def to_frames(kafka_df: DataFrame, received_at: Column) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``topic_frames`` schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("partition_no"),
        col("timestamp").alias("event_time"),
        received_at.alias("received_at"),
        col("key").alias("msg_key"),
        "topic",
        col("timestampType").alias("time_type"),
        col("value").alias("msg_value"),
    )
