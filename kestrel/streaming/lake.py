"""Landing topics in a lake table and event-time window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.times import utc_date
from kestrel.operators.cdc import MESSAGE_KEY
from kestrel.sources.tables import TOPIC_COLUMNS
from kestrel.streaming.dedup import distinct_stream

LATENESS = "4 days"


def archive_rows(stream: DataFrame) -> DataFrame:
    """Distinct messages with msg_date (UTC date of msg_time), ready for a partitioned file sink.

    Copies are removed however late they arrive; the file sink's commit log makes the output
    exactly-once across restarts.
    """
    return (distinct_stream(stream)
            .select(*TOPIC_COLUMNS, utc_date(F.col("msg_time")).alias("msg_date")))


def archive_writer(rows: DataFrame, path: str):
    return (rows.writeStream.format("parquet").option("path", path)
            .partitionBy("topic", "msg_date").outputMode("append"))


def windowed_counts(stream: DataFrame, width: str = "10 minutes", lateness: str = LATENESS) -> DataFrame:
    """Messages and distinct keys per (topic, tumbling window), emitted once the window is final.

    Three chained stateful steps in append mode: de-duplicate messages, count per
    (window, topic, key), then fold keys per (window, topic). A window is emitted when the
    watermark (max msg_time - ``lateness``) passes its end. Rows whose topic is NULL are
    heartbeats: they advance event time (e.g. to flush the last windows of a finite replay)
    but are never counted.
    """
    timed = stream.withWatermark("msg_time", lateness)
    # The predicate names the event-time column so the optimizer keeps it above the
    # watermark; otherwise heartbeats would be filtered out before they move event time.
    real = timed.where(F.col("topic").isNotNull() | F.col("msg_time").isNull())
    distinct = real.dropDuplicatesWithinWatermark(MESSAGE_KEY)
    per_key = (distinct.groupBy(F.window("msg_time", width).alias("window"), "topic", "msg_key")
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_key.groupBy("window", "topic")
            .agg(F.sum("_n").cast("bigint").alias("messages"),
                 F.count("msg_key").cast("bigint").alias("distinct_keys"))
            .select("topic", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "messages", "distinct_keys"))
