"""Bounded-memory frequency summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.cdc import distinct_messages


def frequent_values(messages: DataFrame, max_rows: int = 20, min_share: float = 0.0075,
                    counters: int = 10_000) -> DataFrame:
    """Heavy hitters per topic in one pass over the distinct messages.

    A sketch per topic tracks at most ``counters`` values and merges across tasks. Values whose
    estimate reaches ``min_share`` of the topic's messages are listed, at most ``max_rows`` per topic. The default leaves
    a quarter of a percent for the estimate's error on either side: all values above 1 % are listed and none below 0.5 %.
    """
    found = F.expr(f"approx_top_k(msg_value, {max_rows}, {counters}) FILTER (WHERE msg_value IS NOT NULL)")
    return (distinct_messages(messages, ["msg_value"]).groupBy("topic")
            .agg(found.alias("found"), F.count("*").alias("messages"))
            .select("topic", "messages", F.inline("found"))
            .where(F.col("count") >= F.col("messages") * min_share)
            .select("topic", F.col("item").alias("msg_value"), F.col("count").alias("est_count"), "messages"))
