"""Topic streams: Kafka, or a folder of recorded topic files replayed as a stream.

Both produce the same columns -- (topic, part_id, msg_offset, msg_key, msg_value,
msg_time) -- so every downstream operator is source-agnostic. Extra columns of a
recorded feed (such as a ``batch_id`` assigned when the feed was cut) pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import TOPIC_SCHEMA


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str | None = None, **options: str) -> DataFrame:
    """Subscribe to ``topics``; key and value are decoded as UTF-8 strings.

    Without ``starting_offsets`` the connector default (latest) applies. ``options`` pass
    straight through (e.g. ``maxOffsetsPerTrigger``, ``kafka.security.protocol``).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)))
    if starting_offsets:
        reader = reader.option("startingOffsets", starting_offsets)
    for k, v in options.items():
        reader = reader.option(k, v)
    return kafka_columns(reader.load())


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka source rows -> the topic message columns used everywhere in this package."""
    return raw.select(F.col("topic"), F.col("partition").cast("int").alias("part_id"),
                      F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("msg_time"))


def file_topic_stream(spark: SparkSession, path: str, schema: str = TOPIC_SCHEMA,
                      files_per_trigger: int = 1) -> DataFrame:
    """Replay recorded topic files (Parquet) under ``path`` as a stream, oldest file first.

    With ``files_per_trigger=1`` every file becomes one micro-batch, which makes batch
    boundaries reproducible.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(path))


def publish(df: DataFrame, bootstrap_servers: str, topic: str | None = None,
            producer_options: dict[str, str] | None = None) -> None:
    """Write rows with ``value`` (and optional ``key``, ``partition``, ``topic``) to Kafka.

    Producer settings such as acks, retries, batch.size, linger.ms and buffer.memory are
    passed as ``kafka.<name>`` options; a failed send fails the task, and Spark retries it.
    """
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in (producer_options or {}).items():
        writer = writer.option(k if k.startswith("kafka.") else f"kafka.{k}", v)
    writer.save()


def read_topic_range(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Batch read of a topic between two positions (used to read back what was written)."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("endingOffsets", ending_offsets).load())
    return kafka_columns(raw)


def resume_offsets_json(topic: str, positions: list[tuple[int, int]],
                        all_partitions: list[int] | None = None, default: str = "latest") -> str:
    """``startingOffsets`` JSON: saved (part_id, offset) pairs, other partitions at ``default``.

    Kafka's JSON form uses -1 for latest and -2 for earliest. ``positions`` has one row per
    partition of one topic (collected from a resume-offset DataFrame; it never grows with
    the data).
    """
    import json
    marker = {"latest": -1, "earliest": -2}[default]
    offsets = {str(p): marker for p in (all_partitions or [])}
    offsets.update({str(int(p)): int(o) for p, o in positions})
    return json.dumps({topic: offsets})


def kafka_resume_stream(spark: SparkSession, bootstrap_servers: str, topic: str, positions: DataFrame,
                        all_partitions: list[int] | None = None, default: str = "latest",
                        **options: str) -> DataFrame:
    """Subscribe to ``topic`` starting at saved offsets (inclusive); others at ``default``.

    Starting offsets apply only when the query has no checkpoint yet; afterwards the
    checkpoint decides where it continues.
    """
    pairs = [(r["part_id"], r["resume_offset"]) for r in positions.select("part_id", "resume_offset").collect()]
    return kafka_stream(spark, bootstrap_servers, [topic],
                        resume_offsets_json(topic, pairs, all_partitions, default), **options)
