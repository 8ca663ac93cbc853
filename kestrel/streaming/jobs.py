"""Runnable streaming jobs. Each takes a topic stream (Kafka or a replayed folder), its sink
locations and its own checkpoint, and returns the started (or drained) query.

``drain=True`` processes what is available and stops -- the batch-style run mode;
otherwise the job runs on a processing-time trigger until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.cdc import MESSAGE_KEY, decode
from kestrel.operators.messages import offset_ranges
from kestrel.sources.jdbc import JdbcConnection
from kestrel.streaming import cdc as cdc_stream
from kestrel.streaming import console, counts, lake, latest, ledger, loan_table, payouts, routing
from kestrel.streaming.runner import DEFAULT_TRIGGER, run_to_end, start

#: Columns of the loan database that hold personal values.
PERSONAL_COLUMNS = ("user_name", "MOBILE_MASKED", "REMARKS", "SYSA_REMARKS")


def _go(writer, checkpoint, drain, trigger=DEFAULT_TRIGGER, name=None):
    if drain:
        return run_to_end(writer, checkpoint, name)
    return start(writer, checkpoint, trigger, name=name)


def running_counts_to_jdbc(stream: DataFrame, conn: JdbcConnection, table: str, checkpoint: str,
                           topics: list[str] | None = None, drain: bool = False,
                           trigger: str = DEFAULT_TRIGGER):
    """Lifetime count per message value; every batch appends its updated totals with batch_id."""
    totals = counts.running_totals(stream, topics)
    w = totals.writeStream.outputMode("update").foreachBatch(counts.jdbc_history_sink(conn, table))
    return _go(w, checkpoint, drain, trigger)


def running_counts_to_files(stream: DataFrame, path: str, checkpoint: str,
                            topics: list[str] | None = None, drain: bool = False,
                            trigger: str = DEFAULT_TRIGGER):
    """Lifetime count per value; each batch writes the values it touched, with their totals."""
    totals = counts.running_totals(stream, topics)
    w = totals.writeStream.outputMode("update").foreachBatch(counts.parquet_history_sink(path))
    return _go(w, checkpoint, drain, trigger)


def running_totals_upsert(stream: DataFrame, conn: JdbcConnection, table: str, checkpoint: str,
                          topics: list[str] | None = None, drain: bool = False,
                          trigger: str = DEFAULT_TRIGGER):
    """Lifetime count per message value, upserted in place (one row per value)."""
    counts.ensure_totals_table(stream.sparkSession, conn, table)
    totals = counts.running_totals(stream, topics)
    w = totals.writeStream.outputMode("update").foreachBatch(counts.jdbc_totals_sink(conn, table))
    return _go(w, checkpoint, drain, trigger)


def counts_with_ledger(stream: DataFrame, counts_path: str, ledger_path: str, job: str,
                       checkpoint: str, topics: list[str] | None = None, drain: bool = False,
                       trigger: str = DEFAULT_TRIGGER):
    """Per-batch value counts as output, then the batch's offset ranges saved to the ledger."""
    from pyspark.sql import functions as F
    if topics:
        stream = stream.where(F.col("topic").isin(list(topics)))

    def process(df: DataFrame, epoch_id: int) -> None:
        batch = ledger.batch_label(df, epoch_id).persist()
        try:
            out = (batch.dropDuplicates(["topic", "part_id", "msg_offset"])
                   .groupBy("batch_id", "msg_value").count())
            run = ledger.run_id(df.sparkSession, checkpoint)
            out.write.mode("overwrite").parquet(f"{counts_path}/run={run}/epoch={epoch_id}")
            ledger.write_ledger(batch, epoch_id, ledger_path, job, run)
        finally:
            batch.unpersist()
    w = stream.writeStream.foreachBatch(process)
    return _go(w, checkpoint, drain, trigger)


def resumable_reader(spark: SparkSession, stream: DataFrame, positions: DataFrame, topic: str,
                     out_path: str, ledger_path: str, job: str, checkpoint: str,
                     start_at: str = "latest", drain: bool = False, trigger: str = "10 seconds",
                     output_format: str = "parquet", output_partitions: int = 1):
    """Resume ``topic`` at ``positions``, write labelled lines, then save offsets to the ledger.

    On a restart, pass ``ledger.positions_from_ledger(...)`` as ``positions``.
    ``output_partitions`` gathers each batch into that many output files (1 by default).
    """
    rows, process = ledger.resumable_reader(stream, positions, topic, out_path, ledger_path, job, checkpoint, start_at,
                                            output_format, output_partitions)
    return _go(rows.writeStream.foreachBatch(process), checkpoint, drain, trigger)


def print_messages(stream: DataFrame, checkpoint: str, topics: list[str] | None = None, drain: bool = False,
                   trigger: str = "10 seconds"):
    """Print every message once to standard output, as 'key:<key>   value:<value>' and a line break."""
    rows = console.message_lines(stream, topics)
    return _go(rows.writeStream.foreachBatch(console.print_batch), checkpoint, drain, trigger)


def latest_to_jdbc(stream: DataFrame, conn: JdbcConnection, table: str, checkpoint: str, topics: list[str] | None = None,
                   drain: bool = False, trigger: str = DEFAULT_TRIGGER):
    """Keep the latest message of every key in a database table."""
    latest.ensure_table(stream.sparkSession, conn, table)
    rows = latest.keyed_messages(stream, topics)
    return _go(rows.writeStream.foreachBatch(latest.upsert_batch(conn, table)), checkpoint, drain, trigger)


def archive(stream: DataFrame, path: str, checkpoint: str, drain: bool = False,
            trigger: str = DEFAULT_TRIGGER):
    return _go(lake.archive_writer(lake.archive_rows(stream), path), checkpoint, drain, trigger)


def window_counts(stream: DataFrame, path: str, checkpoint: str, width: str = "10 minutes",
                  lateness: str = lake.LATENESS, drain: bool = False, trigger: str = DEFAULT_TRIGGER):
    rows = lake.windowed_counts(stream, width, lateness)
    w = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    return _go(w, checkpoint, drain, trigger)


def change_capture(stream: DataFrame, change_path: str, quarantine_path: str, checkpoint: str,
                   strict: bool = False, drain: bool = False, trigger: str = DEFAULT_TRIGGER):
    decoded = cdc_stream.decoded_stream(stream)
    w = decoded.writeStream.foreachBatch(cdc_stream.capture_batch(change_path, quarantine_path, strict))
    return _go(w, checkpoint, drain, trigger)


def mask_changes(stream: DataFrame, masked_path: str, quarantine_path: str, checkpoint: str, secret: str,
                 columns: tuple[str, ...] = PERSONAL_COLUMNS, drain: bool = False, trigger: str = DEFAULT_TRIGGER):
    """A copy of the change topic for wider use: personal values become pseudonyms that only ``secret`` can reproduce."""
    decoded = cdc_stream.decoded_stream(stream, cdc_stream.ENVELOPE_HEADER_FIELDS)
    w = decoded.writeStream.foreachBatch(cdc_stream.mask_batch(masked_path, quarantine_path, list(columns), secret))
    return _go(w, checkpoint, drain, trigger)


def enrich_changes(stream: DataFrame, staff: DataFrame, positions: DataFrame, path: str,
                   checkpoint: str, drain: bool = False, trigger: str = DEFAULT_TRIGGER):
    rows = cdc_stream.enriched_changes(cdc_stream.decoded_stream(stream), staff, positions)
    w = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    return _go(w, checkpoint, drain, trigger)


def route_tables(stream: DataFrame, lake_path: str, checkpoint: str, drain: bool = False,
                 trigger: str = DEFAULT_TRIGGER):
    decoded = cdc_stream.decoded_stream(stream)
    return _go(decoded.writeStream.foreachBatch(routing.route_batch(lake_path)), checkpoint, drain, trigger)


def quarantine_only(stream: DataFrame, quarantine_path: str, checkpoint: str, drain: bool = False,
                    trigger: str = DEFAULT_TRIGGER):
    """Unreadable change messages, with their reason, into their own table (its own query)."""
    from kestrel.operators import cdc

    def write(df: DataFrame, epoch_id: int) -> None:
        cdc.quarantine(df).write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch_id}")
    return _go(cdc_stream.decoded_stream(stream).writeStream.foreachBatch(write), checkpoint, drain, trigger)


def payout_totals(stream: DataFrame, totals_path: str, checkpoint: str, drain: bool = False,
                  trigger: str = DEFAULT_TRIGGER, quarantine_path: str | None = None):
    """Day totals with retractions; with ``quarantine_path`` a second query sets unreadable messages apart."""
    if quarantine_path:
        q = quarantine_only(stream, quarantine_path, f"{checkpoint}_quarantine", drain, trigger)
    distinct = stream.dropDuplicates(MESSAGE_KEY)  # Spark allows one function with state of its own in a query, and payouts need it
    deltas = payouts.payout_deltas(payouts.payout_inputs(decode(distinct)))
    w = deltas.writeStream.outputMode("append").foreachBatch(payouts.totals_batch(totals_path))
    main = _go(w, checkpoint, drain, trigger)
    return main if not quarantine_path or drain else (main, q)


def maintain_loan_table(stream: DataFrame, start: DataFrame, conn: JdbcConnection, table: str, checkpoint: str, drain: bool = False,
                        trigger: str = DEFAULT_TRIGGER, quarantine_path: str | None = None):
    """Keep the loan table in a database current; ``loan_table.read_current`` reads it.

    The rows of ``start`` are written only when there is no table yet, so the same call also resumes the job.
    """
    loan_table.ensure_table(start, conn, table)
    write = loan_table.upsert_batch(conn, table, loan_table.table_schema(start), quarantine_path)
    return _go(cdc_stream.decoded_stream(stream).writeStream.foreachBatch(write), checkpoint, drain, trigger)


__all__ = ["maintain_loan_table", "running_counts_to_jdbc", "running_totals_upsert", "counts_with_ledger", "resumable_reader", "print_messages", "latest_to_jdbc",
           "archive", "window_counts", "change_capture", "mask_changes", "enrich_changes", "route_tables",
           "payout_totals", "offset_ranges"]
