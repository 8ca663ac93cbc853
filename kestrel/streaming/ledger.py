"""Offset ledger: both ends of every partition's range per batch, kept outside the checkpoint.

Ledger rows (job, batch_id, topic, part_id, from_offset, until_offset) are written only
after the batch's own output succeeded. Each batch owns the folder
``<ledger>/job=<job>/run=<run>/epoch=<n>`` and overwrites it, so a replayed batch rewrites the
same rows and never adds different ones. A run is the life of a checkpoint: batches of a new
checkpoint, numbered from 0 again, never touch those of an earlier one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.cdc import MESSAGE_KEY
from kestrel.operators.messages import labelled_line, offset_ranges
from kestrel.operators.offsets import read_from_positions
from kestrel.session import path_exists

LEDGER_SCHEMA = ("job STRING, batch_id BIGINT, topic STRING, part_id INT, "
                 "from_offset BIGINT, until_offset BIGINT")


def batch_label(df: DataFrame, epoch_id: int) -> DataFrame:
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
    return df


def run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint from its first start on."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def write_ledger(batch: DataFrame, epoch_id: int, ledger_path: str, job: str, run: str) -> None:
    """Save from/until offsets per (topic, partition) of this micro-batch."""
    ranges = offset_ranges(batch_label(batch, epoch_id).select("batch_id", *MESSAGE_KEY))
    (ranges.select("batch_id", "topic", "part_id", "from_offset", "until_offset")
     .coalesce(1).write.mode("overwrite")
     .parquet(f"{ledger_path}/job={job}/run={run}/epoch={epoch_id}"))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """All ledger rows (the folder may be empty or missing)."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    df = spark.read.option("basePath", ledger_path).parquet(ledger_path)
    return df.select(F.col("job").cast("string"), F.col("batch_id").cast("bigint"), "topic", F.col("part_id").cast("int"),
                     "from_offset", "until_offset")


def positions_from_ledger(ledger: DataFrame, job: str, topic: str, resume: str = "until") -> DataFrame:
    """Where ``job`` resumes in ``topic``: per partition the greatest until offset, or the from offset of its batch.

    A partition idle in the latest batch keeps its last saved position.
    """
    if resume not in ("until", "from"):
        raise ValueError("resume must be 'until' or 'from'")
    col = "until_offset" if resume == "until" else "from_offset"
    return (ledger.where((F.col("job") == job) & (F.col("topic") == topic))
            .groupBy("part_id").agg(F.max_by(col, "until_offset").alias("resume_offset")))


def merge_positions(saved: DataFrame, from_ledger: DataFrame) -> DataFrame:
    """Resume points: the ledger's where it has a partition, the saved consumer offset elsewhere."""
    return (saved.withColumnRenamed("resume_offset", "_saved")
            .join(from_ledger.withColumnRenamed("resume_offset", "_ledger"), "part_id", "full_outer")
            .select("part_id", F.coalesce("_ledger", "_saved").alias("resume_offset")))


def resumable_reader(stream: DataFrame, positions: DataFrame, topic: str, out_path: str,
                     ledger_path: str, job: str, checkpoint: str, start: str = "latest", output_format: str = "parquet",
                     output_partitions: int = 1):
    """foreachBatch job: labelled lines through ``output_partitions`` outputs, then the ledger.

    ``positions`` (one row per partition, loaded once at start) decides where each
    partition begins; rows before it are skipped. ``output_format`` 'parquet' keeps the
    message columns with the line, 'text' writes the lines alone. Returns (filtered
    stream, batch function).
    """
    if output_format not in ("parquet", "text"):
        raise ValueError("output_format must be 'parquet' or 'text'")
    rows = read_from_positions(stream, positions, topic, start)
    extra = ["batch_id"] if "batch_id" in stream.columns else []
    rows = rows.select(*MESSAGE_KEY, "msg_key", "msg_value", *extra)

    def process(df: DataFrame, epoch_id: int) -> None:
        batch = df.dropDuplicates(MESSAGE_KEY)
        lines = batch.select(*MESSAGE_KEY, "msg_key", "msg_value",
                             labelled_line(F.col("msg_key"), F.col("msg_value")).alias("line"))
        run = run_id(df.sparkSession, checkpoint)
        target = f"{out_path}/run={run}/epoch={epoch_id}"
        if output_format == "text":
            lines.select("line").coalesce(output_partitions).write.mode("overwrite").text(target)
        else:
            lines.coalesce(output_partitions).write.mode("overwrite").parquet(target)
        write_ledger(batch, epoch_id, ledger_path, job, run)
    return rows, process
