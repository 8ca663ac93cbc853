"""Publishing text lines to a topic and reconciling what landed there.

Kafka's sink reports no per-record metadata, so delivery is checked by reading the
written range back and matching each sent line to a message with the same text. Equal
texts are matched by occurrence number: the n-th line with a text claims the n-th
message with that text, so matched positions are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.files import DEFAULT_PAIRS, keyed_fanout

OFFSET_CHUNK = 1_000_000


def line_messages(lines: DataFrame) -> DataFrame:
    """Unkeyed messages: NULL key, the line as value (blank lines included)."""
    return lines.select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))


def fanout_messages(lines: DataFrame, pairs=DEFAULT_PAIRS, partition: int | None = None) -> DataFrame:
    """Six fixed keyed messages per line, optionally pinned to one partition."""
    rows = keyed_fanout(lines, pairs).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if partition is not None:
        rows = rows.withColumn("partition", F.lit(int(partition)))
    return rows


def occurrence_number(df: DataFrame, text: str, group: str, order: str, chunk: Column | None = None) -> DataFrame:
    """Number rows with equal ``text`` 1, 2, ... in (group, chunk, order) order, without a hot task.

    Rows are counted per (text, group, chunk); a window over those counts -- one row per
    group and chunk -- gives each slice its starting number, and ``row_number`` runs only
    inside a slice. A text repeated everywhere therefore never sits in one task whole.
    """
    chunk = chunk if chunk is not None else F.lit(0)
    d = df.withColumn("_chunk", chunk)
    sizes = d.groupBy(text, group, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy(text).orderBy(group, "_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.withColumn("_base", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = Window.partitionBy(text, group, "_chunk").orderBy(order)
    return (d.withColumn("_rn", F.row_number().over(inside))
            .join(sizes, [text, group, "_chunk"])
            .withColumn("occurrence", F.col("_base") + F.col("_rn"))
            .drop("_rn", "_base", "_chunk"))


def receipts(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per sent line (file_name, line_no, line): delivered flag and the matched partition/offset.

    ``landed`` is the written range read back (part_id, msg_offset, msg_value). Lines
    without a match are reported with delivered = false, never dropped.
    """
    sent = occurrence_number(lines.select("file_name", "line_no", F.col("line").alias("_text")),
                             "_text", "file_name", "line_no")
    got = occurrence_number(landed.select("part_id", "msg_offset", F.col("msg_value").alias("_text")),
                            "_text", "part_id", "msg_offset",
                            F.floor(F.col("msg_offset") / F.lit(OFFSET_CHUNK)))
    return (sent.join(got, ["_text", "occurrence"], "left")
            .select("file_name", "line_no", F.col("msg_offset").isNotNull().alias("delivered"),
                    "part_id", "msg_offset"))


def copies(landed: DataFrame, keyed: bool = False) -> DataFrame:
    """Messages read back, counted per value (and key): how many copies of each landed."""
    cols = ["msg_key", "msg_value"] if keyed else ["msg_value"]
    return landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
