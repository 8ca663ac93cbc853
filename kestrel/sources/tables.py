"""Named Parquet tables in a folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = ["topic", "part_id", "msg_offset", "msg_key", "msg_value", "msg_time"]
TOPIC_SCHEMA = ("topic STRING, part_id INT, msg_offset BIGINT, msg_key STRING, "
                "msg_value STRING, msg_time TIMESTAMP")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; later projections and filters prune columns and push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic_table(spark: SparkSession, data_dir: str, name: str = "topic_messages",
                     topics: list[str] | None = None) -> DataFrame:
    """A recorded topic (topic, part_id, msg_offset, msg_key, msg_value, msg_time).

    ``topics`` restricts the read; the filter reaches the Parquet scan as a pushed predicate.
    """
    df = read_table(spark, data_dir, name).select(*TOPIC_COLUMNS)
    if topics:
        df = df.where(df.topic.isin(list(topics)))
    return df
