"""Saved consumer offsets: parsing the offset text, resume points, lag and resumed reads.

A save is (zk_path, saved_at, offsets_text) where the text lists 'partition:offset'
entries separated by commas; the topic is the last '/'-separated segment of the path.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.convert import strip_ws
from kestrel.operators.cdc import MESSAGE_KEY, distinct_messages

_ENTRY = r"^\d+:\d+\z"


def topic_of_path(path_col: str = "zk_path"):
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def parse_saves(saves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split saves into valid entries (zk_path, topic, part_id, offset, saved_at) and invalid saves.

    Entries are trimmed and empty ones ignored; a save is invalid when its text is NULL,
    has no entries, has an entry other than digits:digits (or out of range), or names a
    partition twice.
    """
    entries = F.filter(F.transform(F.split(F.coalesce(F.col("offsets_text"), F.lit("")), ","),
                                   lambda e: strip_ws(e)), lambda e: e != "")
    parsed = F.transform(entries, lambda e: F.struct(
        F.split_part(e, F.lit(":"), F.lit(1)).try_cast("int").alias("part_id"),
        F.split_part(e, F.lit(":"), F.lit(2)).try_cast("bigint").alias("offset"),
        e.rlike(_ENTRY).alias("ok")))
    s = saves.select("zk_path", "saved_at", "offsets_text", parsed.alias("_e"))
    all_ok = F.forall(F.col("_e"), lambda x: x["ok"] & x["part_id"].isNotNull() & x["offset"].isNotNull())
    unique_parts = F.size(F.array_distinct(F.transform(F.col("_e"), lambda x: x["part_id"]))) == F.size(F.col("_e"))
    valid = F.col("offsets_text").isNotNull() & (F.size(F.col("_e")) > 0) & all_ok & unique_parts
    s = s.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = (s.where("_valid")
            .select("zk_path", topic_of_path().alias("topic"), "saved_at", F.inline("_e"))
            .select("zk_path", "topic", F.col("part_id").cast("int"), "offset", "saved_at"))
    bad = s.where(~F.col("_valid")).select("zk_path", "saved_at", "offsets_text")
    return good, bad


def resume_offsets(saves: DataFrame) -> DataFrame:
    """Per (zk_path, part_id): the entry of the latest valid save (tie: greater offset)."""
    good, _ = parse_saves(saves)
    best = F.max(F.struct("saved_at", "offset")).alias("_b")
    return (good.groupBy("zk_path", "topic", "part_id").agg(best)
            .select("zk_path", "topic", "part_id", F.col("_b.offset").alias("resume_offset"),
                    F.col("_b.saved_at").alias("saved_at")))


def consumer_lag(saves: DataFrame, messages: DataFrame) -> DataFrame:
    """Per saved path and partition of its topic: log end, resume offset and the gap."""
    ends = (messages.groupBy("topic", "part_id").agg((F.max("msg_offset") + 1).alias("log_end")))
    paths = saves.select("zk_path", topic_of_path().alias("topic")).distinct()
    resume = resume_offsets(saves).select("zk_path", "part_id", "resume_offset")
    return (paths.join(ends, "topic")
            .join(resume, ["zk_path", "part_id"], "left")
            .select("zk_path", "topic", "part_id", "log_end", "resume_offset",
                    (F.col("log_end") - F.col("resume_offset")).alias("lag")))


def resume_positions(saves: DataFrame, zk_path: str) -> DataFrame:
    """Resume offsets of one consumer path: at most one row per partition of its topic."""
    return resume_offsets(saves).where(F.col("zk_path") == zk_path).select("part_id", "resume_offset")


def read_from_positions(messages: DataFrame, positions: DataFrame, topic: str,
                        start: str = "latest") -> DataFrame:
    """Messages of ``topic`` at or after each partition's resume offset (inclusive).

    Partitions without a saved offset start at ``start``: 'latest' reads none of the
    recorded messages, 'earliest' reads all. ``positions`` has one row per partition of a
    single topic. They become plain conditions on the topic, partition and offset, by which a Parquet scan
    skips what was read before. Works on batch and streaming input.
    """
    if start not in ("latest", "earliest"):
        raise ValueError("start must be 'latest' or 'earliest'")
    saved = [(r["part_id"], r["resume_offset"]) for r in positions.where(F.col("resume_offset").isNotNull()).collect()]
    wanted = [(F.col("part_id") == part) & (F.col("msg_offset") >= offset) for part, offset in saved]
    if start == "earliest":
        wanted.append(~F.col("part_id").isin([part for part, _ in saved]))
    return messages.where((F.col("topic") == topic) & functools.reduce(operator.or_, wanted, F.lit(False)))


def topic_resume(saves: DataFrame, messages: DataFrame, zk_path: str, start: str = "latest") -> DataFrame:
    topic = zk_path.rstrip("/").split("/")[-1]
    narrow = messages.select(*MESSAGE_KEY, "msg_key", "msg_value")
    rows = read_from_positions(narrow, resume_positions(saves, zk_path), topic, start)
    return distinct_messages(rows)
