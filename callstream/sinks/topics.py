"""Writing keyless records to a topic (Kafka or a stand-in folder), in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from callstream.sources.topics import Topic


def write_topic(records: DataFrame, topic: Topic) -> None:
    """Append records (key, value, topic) to the topic."""
    if topic.bootstrap_servers:
        (
            records.select("key", "value", "topic").write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .save()
        )
    else:
        records.write.mode("append").parquet(topic.folder)


def sink_kafka(records: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """Stream writer that appends records to the topic; the checkpoint makes restarts lose nothing."""
    if topic.bootstrap_servers:
        records = records.select("key", "value", "topic")
    writer = records.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if topic.bootstrap_servers:
        return (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
        )
    return writer.format("parquet").option("path", topic.folder)
