"""Streaming jobs on tiny recorded feeds: one Parquet file per micro-batch, restarts included."""

import datetime as dt
import json
import os
import uuid

import pytest
from kestrel.sources.topics import file_topic_stream
from kestrel.streaming import jobs, ledger

SCHEMA = ("topic string, part_id int, msg_offset bigint, msg_key string, msg_value string, "
          "msg_time timestamp, batch_id bigint")
UTC = dt.timezone.utc


def feed(spark, root, batch_id, rows):
    """Append one batch file; its modification time orders it after earlier batches."""
    path = os.path.join(root, f"b{batch_id:04d}")
    spark.createDataFrame([r + (batch_id,) for r in rows], SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + batch_id, 1_700_000_000 + batch_id))


def msg(offset, value, day=1, part=0, topic="t", key=None):
    return (topic, part, offset, key, value, dt.datetime(2026, 1, day, 12, tzinfo=UTC))


def test_ledger_resume_modes(spark, tmp_path):
    root, ck, out, led = (str(tmp_path / n) for n in ("feed", "ck", "out", "ledger"))
    feed(spark, root, 0, [msg(o, "x", part=0) for o in range(5)] + [msg(o, "y", part=1) for o in range(7)])
    feed(spark, root, 1, [msg(o, "x", 2, part=0) for o in range(5, 8)])
    jobs.counts_with_ledger(file_topic_stream(spark, root, SCHEMA), out, led, "job", ck, drain=True)
    rows = ledger.read_ledger(spark, led)
    assert sorted((r.batch_id, r.part_id, r.from_offset, r.until_offset) for r in rows.collect()) == [
        (0, 0, 0, 5), (0, 1, 0, 7), (1, 0, 5, 8)]
    until = {r.part_id: r.resume_offset for r in ledger.positions_from_ledger(rows, "job", "t").collect()}
    since = {r.part_id: r.resume_offset for r in ledger.positions_from_ledger(rows, "job", "t", "from").collect()}
    assert until == {0: 8, 1: 7} and since == {0: 5, 1: 0}


def test_reader_restarted_with_new_checkpoints_writes_every_message_once(spark, tmp_path):
    out, led = str(tmp_path / "out"), str(tmp_path / "ledger")
    saved = spark.createDataFrame([(0, 0), (1, 0)], "part_id int, resume_offset long")
    for run in range(3):
        root = str(tmp_path / f"feed{run}")  # the source begins at the saved offset
        feed(spark, root, 0, [msg(2 * run, f"v{2 * run}"), msg(2 * run + 1, f"v{2 * run + 1}")])
        positions = ledger.merge_positions(saved, ledger.positions_from_ledger(ledger.read_ledger(spark, led), "job", "t"))
        jobs.resumable_reader(spark, file_topic_stream(spark, root, SCHEMA).drop("batch_id"), positions, "t", out, led, "job",
                              str(tmp_path / f"ck{run}"), drain=True)
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == list(range(6))
    assert {r.part_id: r.resume_offset for r in ledger.positions_from_ledger(ledger.read_ledger(spark, led), "job", "t").collect()} == {0: 6}


def test_every_source_table_lands_typed_in_its_own_place(spark, tmp_path):
    from decimal import Decimal

    from kestrel.streaming.routing import read_routed

    def change(table, row, types=None, db="core"):  # made up for the test
        return json.dumps({"type": "UPDATE", "es": 5, "database": db, "table": table, "data": [row], "mysqlType": types}, ensure_ascii=False)
    root, lake, ck = str(tmp_path / "feed"), str(tmp_path / "lake"), str(tmp_path / "ck")
    first = [change("loans", {"n": "7", "t": "2026-01-02 03:04:05"}, {"n": "int(11)", "t": "datetime"}), change("plain", {"a": "x"}),
             change("客户", {"a": "1"}, {"a": "int"}), change("订单", {"a": "2"}, {"a": "int"}), change(None, {"a": "lost"}),
             change("loans", {"n": "other"}, {"n": "varchar(9)"}, db="archive")]
    second = [change("loans", {"n": "1.25", "new": "y"}, {"n": "decimal(10,2)", "new": "char(1)"}), change("loans", {"n": "3"})]
    for number, rows in enumerate((first, second)):
        feed(spark, root, number, [msg(10 * number + k, text) for k, text in enumerate(rows)])
        jobs.route_tables(file_topic_stream(spark, root, SCHEMA), lake, ck, drain=True)
    read = lambda table, db="core": read_routed(spark, lake, db, table)
    loans = read("loans")
    assert dict(loans.dtypes)["n"] == "decimal(12,2)"
    assert sorted((r.n, str(r.t), r.new) for r in loans.collect()) == [
        (Decimal("1.25"), "None", "y"), (Decimal("3.00"), "None", None), (Decimal("7.00"), "2026-01-02 03:04:05", None)]
    assert [r.a for t in ("plain", "客户", "订单", None) for r in read(t).collect()] == ["x", 1, 2, "lost"]
    assert [r.n for r in read("loans", "archive").collect()] == ["other"]


def test_types_widen_without_loss():
    from pyspark.sql import types as T

    from kestrel.streaming.routing import declared_type, wider
    kinds = {k: declared_type(k) for k in ("tinyint(4)", "int(10) unsigned", "bigint", "bigint(20) unsigned", "decimal(10,4)", "date", "timestamp", "text", None)}
    assert [t.simpleString() for t in kinds.values()] == ["tinyint", "bigint", "bigint", "decimal(20,0)", "decimal(10,4)", "date", "timestamp_ntz", "string", "string"]
    assert wider(kinds["bigint"], kinds["decimal(10,4)"]) == T.DecimalType(23, 4)
    assert wider(T.DecimalType(38, 0), T.DecimalType(10, 4)) == wider(kinds["date"], kinds["bigint"]) == T.StringType()


def test_python_gets_few_messages_at_once(spark, tmp_path):
    from kestrel.streaming.runner import run_to_end
    root, key, seen = str(tmp_path / "feed"), "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(key)
    feed(spark, root, 0, [msg(0, "a")])

    def note(batch, epoch):
        seen.append(int(batch.sparkSession.conf.get(key)))
    run_to_end(file_topic_stream(spark, root, SCHEMA).writeStream.foreachBatch(note), str(tmp_path / "ck"))
    assert seen == [1000] and spark.conf.get(key) == before
