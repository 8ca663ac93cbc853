"""Text files as rows: lines, whole files, fixed fan-out pairs and JSON-lines records.

A file is a (file_name, content) row -- from ``sources.files`` or from a table. Splitting a
file is a projection plus ``posexplode``; files are independent, so work spreads across
tasks by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.json import member_if_number, member_if_string, parse_once
from kestrel.functions.times import parse_wall_clock
from kestrel.session import checkpoint_root

LINE_BREAK = r"\r\n|\r|\n"
# The six (key, value) pairs the line publisher sends for every line, in order.
DEFAULT_PAIRS = [("key1", "test11"), ("key2", "test22"), ("key3", "test33"),
                 ("key4", "test44"), ("key5", "test55"), ("key6", "test66")]


def split_lines(files: DataFrame) -> DataFrame:
    """One row per line: breaks at \\r\\n, \\r or \\n; a final break adds no empty line.

    Empty content has no lines; blank lines, white space and a byte-order mark are kept.
    """
    content = F.col("content")
    body = F.regexp_replace(content, r"(\r\n|\r|\n)\z", "")
    ends_with_break = content.rlike(r"(\r\n|\r|\n)\z")
    parts = F.when((content == "") | content.isNull(), F.array().cast("array<string>")) \
        .when(ends_with_break & (body == ""), F.array(F.lit(""))) \
        .otherwise(F.split(body, LINE_BREAK, -1))
    return (files.select("file_name", F.posexplode(parts).alias("_pos", "line"))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"))


def keyed_fanout(lines: DataFrame, pairs: list[tuple[str, str]] = DEFAULT_PAIRS) -> DataFrame:
    """Each line becomes len(pairs) (key, value) rows; the line's own text is not carried."""
    arr = F.array(*[F.struct(F.lit(i + 1).alias("pair_index"), F.lit(k).alias("msg_key"),
                             F.lit(v).alias("msg_value")) for i, (k, v) in enumerate(pairs)])
    return lines.select("file_name", "line_no", F.inline(arr)).select(
        "file_name", "line_no", F.col("pair_index").cast("int"), "msg_key", "msg_value")


def json_lines(lines: DataFrame, suffix: str = ".json") -> tuple[DataFrame, DataFrame]:
    """Typed records of JSON-lines files and the rejected lines (not one JSON object).

    Blank lines are skipped. Members are typed by their JSON kind through a variant, so a
    number written as a string does not pass as a number.
    """
    candidates = (lines.where(F.col("file_name").endswith(suffix))
                  .where(~F.col("line").rlike(r"^\s*\z")))
    members = ["app_code", "event", "amount", "note"]
    marked = parse_once(candidates, F.col("line"), ", ".join(f"{m} VARIANT" for m in members), "_doc")
    code, event, amount, note = (F.col(f"_doc.{m}") for m in members)
    good = (marked.where(F.col("_doc").isNotNull())
            .select("file_name", "line_no", member_if_string(code, "$").alias("app_code"), member_if_string(event, "$").alias("event"),
                    member_if_number(amount, "$", "decimal(38,18)").try_cast("decimal(12,2)").alias("amount"),
                    member_if_string(note, "$").alias("note")))
    rejected = marked.where(F.col("_doc").isNull()).select("file_name", "line_no", F.col("line").alias("text"))
    return good, rejected


def chat_messages(lines: DataFrame, prefix: str = "chat_export_", chunk_lines: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Chat messages of exported files, and the lines before a file's first message.

    A line 'time<tab>sender<tab>text' begins a message; blank lines are skipped and all others continue the message
    before them. The line where each one's message began is looked up within chunks of lines first and then among the last
    beginnings of earlier chunks, so that one very large file is worked on by many tasks.
    """
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    parts = lambda k: F.regexp_extract("line", r"(?s)^([^\t]*)\t([^\t]*)\t(.*)\z", k)
    marked = (lines.where(F.element_at(F.split("file_name", "/"), -1).startswith(prefix)).withColumn("line", line)
              .where(~F.col("line").rlike(r"(?U)^\s*\z"))
              .withColumn("sent_at", parse_wall_clock(parts(1)))
              .withColumn("_begins", F.when(F.col("sent_at").isNotNull(), F.col("line_no")))
              .withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines)))
    inside = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (marked.groupBy("file_name", "_chunk").agg(F.max("_begins").alias("_last"))
              .select("file_name", "_chunk", F.max("_last").over(before).alias("_before")))
    owned = (marked.withColumn("_own", F.max("_begins").over(inside)).join(chunks, ["file_name", "_chunk"])
             .withColumn("_own", F.coalesce("_own", "_before")))
    checkpoint_root(owned.sparkSession)
    owned = owned.checkpoint()
    text = F.when(F.col("_begins").isNotNull(), parts(3)).otherwise(F.col("line"))
    pieces = F.array_sort(F.collect_list(F.struct("line_no", text.alias("text"))))
    messages = (owned.where(F.col("_own").isNotNull()).groupBy("file_name", F.col("_own").alias("line_no"))
                .agg(F.max("sent_at").alias("sent_at"), F.max(F.when(F.col("_begins").isNotNull(), parts(2))).alias("sender"),
                     F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("message")))
    return messages, owned.where(F.col("_own").isNull()).select("file_name", "line_no", F.col("line").alias("text"))
