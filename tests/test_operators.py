"""Operators on small hand-built inputs, including the awkward rows real data carries."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.operators import cdc, files, hierarchy, loans, messages, offsets

UTC = dt.timezone.utc
TOPIC = "topic string, part_id int, msg_offset bigint, msg_key string, msg_value string, msg_time timestamp"


def _t(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def topic_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC)


def test_whole_value_is_the_word(spark):
    vals = ["A", "a", "a ", "", None]
    df = topic_df(spark, [("t", 0, i, None, v, _t(2)) for i, v in enumerate(vals)])
    out = messages.batch_value_count(messages.with_batch_id(df)).collect()
    assert sorted((r.msg_value is None, r.msg_value or "", r.n) for r in out) == sorted(
        (v is None, v or "", 1) for v in vals)


def test_running_total_only_for_values_in_batch(spark):
    rows = [("t", 0, 0, None, "a", _t(1, 18)), ("t", 0, 1, None, "a", _t(1, 18)),
            ("t", 0, 1, None, "a", _t(1, 18)),  # redelivered copy of offset 1
            ("t", 0, 2, None, "b c", _t(1, 18)),
            ("t", 0, 3, None, "a", _t(2, 18)), ("t", 0, 4, None, "d", _t(2, 18))]
    out = messages.running_value_count(messages.with_batch_id(topic_df(spark, rows))).collect()
    got = sorted((r.batch_id, r.msg_value, r.total) for r in out)
    assert got == [(1, "a", 2), (1, "b c", 1), (2, "a", 3), (2, "d", 1)]


def test_offset_range_is_exclusive(spark):
    df = topic_df(spark, [("t", 0, o, None, "x", _t(3)) for o in (5, 6, 7)])
    r = messages.offset_ranges(messages.with_batch_id(df)).first()
    assert (r.from_offset, r.until_offset) == (5, 8)


def test_format_prints_null_and_keeps_breaks(spark):
    df = topic_df(spark, [("t", 0, 0, None, "v\r\n w ", _t(3)), ("t", 0, 1, "", None, _t(3))])
    lines = sorted(r.line for r in messages.format_records(df).collect())
    assert lines == sorted(["key:null   value:v\r\n w ", "key:   value:null"])


def _envelope(data, old=None, typ="UPDATE", es=1_767_000_000_000, table="loan_application", **extra):
    env = {"data": data, "old": old, "type": typ, "database": "loan_core", "table": table,
           "es": es, "ts": es + 500, "id": 1, "isDdl": False, "sql": ""}
    env.update(extra)
    return json.dumps(env, ensure_ascii=False)


def test_unreadable_messages_are_set_apart(spark):
    # Broken payloads made up for the test: truncated, blank, array, trailing text, byte-order mark.
    vals = ["{bad", "", "   ", None, "{}", "[1]", '{"type":"INSERT"} trailing', "﻿{}"]
    df = topic_df(spark, [("b", 0, i, None, v, _t(3)) for i, v in enumerate(vals)])
    d = cdc.decode(df)
    reasons = {r.msg_offset: r.reason for r in cdc.quarantine(d).collect()}
    assert reasons == {0: "malformed", 1: "empty", 2: "empty", 3: "null", 5: "malformed",
                       6: "malformed", 7: "malformed"}
    types = [(r.msg_offset, r.change_type) for r in cdc.event_types(d).collect()]
    assert types == [(4, None)]


def test_row_images_keep_values_intact(spark):
    text = '{"data":[{"A":"x[1]","B":null},{"A":"2"}],"type":"UPDATE"}'
    df = topic_df(spark, [("b", 0, 0, None, text, _t(3)),
                          ("b", 0, 1, None, '{"data":null,"isDdl":true}', _t(3)),
                          ("b", 0, 2, None, '{"data":[]}', _t(3))])
    rows = cdc.row_images(cdc.decode(df)).orderBy("row_index").collect()
    assert [r.row_index for r in rows] == [0, 1]
    assert rows[0].row_image == {"A": "x[1]", "B": None}
    assert rows[1].row_image == {"A": "2"} and rows[1].old_image is None


def test_select_fields_match_key_case_exactly(spark):
    # A made-up row: lower-case status key, an impossible date and a time with a line break.
    text = _envelope([{"status": "20", "APP_CODE": "A1", "LOAN_TIME": "2026-02-30 10:00:00",
                       "first_submit": "2026-01-05 08:09:10\n"}])
    df = topic_df(spark, [("b", 0, 0, None, text, _t(3))])
    r = cdc.select_fields(cdc.row_images(cdc.decode(df))).first()
    assert (r.app_code, r.status, r.loan_time, r.first_submit) == ("A1", None, None, None)


def test_replayed_delivery_is_dropped_once(spark):
    a = _envelope([{"APP_CODE": "A", "STATUS": "10"}])
    b = _envelope([{"APP_CODE": "A", "STATUS": "20"}])
    df = topic_df(spark, [("b", 0, 0, None, a, _t(3)), ("b", 0, 1, None, b, _t(3)),
                          ("b", 0, 2, None, a, _t(3)), ("b", 1, 0, None, a, _t(3))])
    images = cdc.row_images(cdc.decode(df))
    kept = sorted((r.part_id, r.msg_offset) for r in cdc.delivery_dedup(images).collect())
    assert kept == [(0, 0), (0, 1), (1, 0)]
    again = cdc.delivery_dedup(cdc.delivery_dedup(images))
    assert again.count() == 3


def _loan_changes(spark, envelopes):
    df = topic_df(spark, [("b", 0, i, None, e, _t(3)) for i, e in enumerate(envelopes)])
    return loans.loan_changes(cdc.row_images(cdc.decode(df)))


def test_corrected_amount_is_counted_once(spark):
    paid = {"APP_CODE": "A", "APP_NO": "1", "LOAN_TIME": "2026-01-10 09:00:00", "R_LOAN_AMOUNT": "100.00"}
    fixed = dict(paid, R_LOAN_AMOUNT="120.00")
    ch = _loan_changes(spark, [_envelope([paid], es=1), _envelope([fixed], [{"R_LOAN_AMOUNT": "100.00"}], es=2)])
    r = loans.payout_totals(ch).collect()
    assert [(x.loan_date, x.loan_count, x.loan_amount) for x in r] == [(dt.date(2026, 1, 10), 1, Decimal("120.00"))]
    c = loans.payout_corrections(ch).collect()
    assert [(x.app_code, x.paid_amount, x.final_amount, x.corrections) for x in c] == [
        ("A", Decimal("100.00"), Decimal("120.00"), 1)]


def test_deleted_loan_is_not_paid_out(spark):
    paid = {"APP_CODE": "A", "APP_NO": "1", "LOAN_TIME": "2026-01-10 09:00:00", "R_LOAN_AMOUNT": "1"}
    ch = _loan_changes(spark, [_envelope([paid], es=1), _envelope([paid], typ="DELETE", es=2)])
    assert loans.payout_totals(ch).count() == 0
    d = loans.deleted_applications(ch).first()
    assert (d.app_code, d.app_no, d.was_paid_out) == ("A", 1, True)


def test_current_state_applies_changes_in_order(spark):
    start = spark.createDataFrame(
        [(1, "A", "10", Decimal("5.00")), (2, "B", "10", None), (3, "C", "10", None)],
        "APP_NO bigint, APP_CODE string, STATUS string, R_LOAN_AMOUNT decimal(10,2)")
    ch = _loan_changes(spark, [
        _envelope([{"APP_NO": " 1 ", "APP_CODE": "A", "STATUS": "30", "R_LOAN_AMOUNT": "78000.005"}], es=5),
        _envelope([{"APP_NO": "1", "APP_CODE": "A", "STATUS": "20"}], es=4),      # older, arrives later
        _envelope([{"APP_NO": "2", "APP_CODE": "B"}], typ="DELETE", es=6),
        _envelope([{"APP_NO": "4", "APP_CODE": "D", "STATUS": "00", "risk_grade": "A"}], typ="INSERT", es=7),
        _envelope([{"APP_NO": "x", "APP_CODE": "E"}], typ="INSERT", es=8)])
    rows = {r.APP_NO: r for r in loans.current_state(start, ch).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert (rows[1].STATUS, rows[1].R_LOAN_AMOUNT, rows[1].risk_grade) == ("30", Decimal("78000.01"), None)
    assert rows[3].STATUS == "10" and rows[4].risk_grade == "A"
    as_of = {r.APP_NO: r.STATUS for r in loans.current_state(start, ch, as_of_ms=4).collect()}
    assert as_of == {1: "20", 2: "10", 3: "10"}


def test_version_history_intervals(spark):
    start = spark.createDataFrame([(1, "10", None, None)],
                                  "APP_NO bigint, STATUS string, R_LOAN_AMOUNT decimal(10,2), LOAN_TIME timestamp_ntz")
    ch = _loan_changes(spark, [_envelope([{"APP_NO": "1", "STATUS": "20"}], es=1000),
                               _envelope([{"APP_NO": "1", "STATUS": "30"}], es=2000)])
    v = loans.version_history(start, ch).orderBy("version").collect()
    assert [(r.version, r.status) for r in v] == [(0, "10"), (1, "20"), (2, "30")]
    assert v[0].valid_from is None and v[0].valid_to == v[1].valid_from and v[2].valid_to is None


STAFF = "id bigint, top_id bigint, position string"
TITLES = "id string, name string"


def test_chain_through_cycle_and_dangling_pointer(spark):
    staff = spark.createDataFrame([(1, 2, "5"), (2, 1, "5"), (9, 77, "6"), (10, 1, "6")], STAFF)
    titles = spark.createDataFrame([("5", "销售主管"), ("6", "服务代表")], TITLES)
    chain = {r.id: tuple(r)[1:] for r in hierarchy.management_chain(staff, titles).collect()}
    assert chain[9] == (77, None, None, None, None)
    assert chain[10] == (1, 2, 1, 2, 1)
    smp = {r.id: r for r in hierarchy.staff_manager_positions(staff, titles).collect()}
    assert smp[9].top_id is None and smp[10].top_position_name == "销售主管"


def test_title_match_is_exact(spark):
    titles = spark.createDataFrame([("1", "服務代表"), ("2", "服务 代表"), ("3", "高级服务代表"),
                                    ("4", "服务代表 "), ("5", None)], TITLES)
    staff = spark.createDataFrame([(i, None, str(i)) for i in range(1, 6)] + [(6, None, None)], STAFF)
    assert sorted(r.id for r in hierarchy.position_filter(staff, titles).collect()) == [3, 4]


def test_closure_cycles_and_headcount(spark):
    # 1 <- 2 <- 3, 4 <-> 5, 6 self-managed, 7 -> missing, 8 -> 4 (leads into the cycle)
    staff = spark.createDataFrame([(1, None, "1"), (2, 1, "2"), (3, 2, "3"), (4, 5, "x"), (5, 4, "x"),
                                   (6, 6, "x"), (7, 99, "x"), (8, 4, "x")], STAFF)
    closure, cycles = hierarchy.walk_managers(staff)
    got = sorted(tuple(r) for r in closure.collect())
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 5, 1), (5, 4, 1), (8, 4, 1), (8, 5, 2)]
    assert sorted(tuple(r) for r in cycles.collect()) == [(4, 2, 4), (5, 2, 4), (6, 1, 6)]
    heads = {r.id: (r.direct_reports, r.total_reports) for r in hierarchy.team_headcount(staff, closure).collect()}
    assert heads[1] == (1, 2) and heads[4] == (2, 2) and heads[6] == (0, 0) and heads[3] == (0, 0)
    reports = hierarchy.direct_reports(staff, spark.createDataFrame([], TITLES)).collect()
    assert (6, 6) in {(r.manager_id, r.report_id) for r in reports}
    assert 3 not in {r.manager_id for r in reports}


def test_lines_and_fanout(spark):
    f = spark.createDataFrame([("a", "x\n\ny\n"), ("b", ""), ("c", "﻿p\r\nq\rr"), ("d", "\n"),
                               ("e", "a\n\n")], "file_name string, content string")
    lines = sorted((r.file_name, r.line_no, r.line) for r in files.split_lines(f).collect())
    assert lines == [("a", 1, "x"), ("a", 2, ""), ("a", 3, "y"), ("c", 1, "﻿p"), ("c", 2, "q"),
                     ("c", 3, "r"), ("d", 1, ""), ("e", 1, "a"), ("e", 2, "")]
    two = files.split_lines(f.where("file_name = 'a'")).where("line_no <> 2")
    fan = files.keyed_fanout(two).collect()
    assert len(fan) == 12 and {r.msg_value for r in fan} == {f"test{i}{i}" for i in range(1, 7)}


def test_json_lines_types_by_kind(spark):
    # Made-up JSON lines, including a truncated one and a non-object line.
    content = "\n".join(['{"app_code":"A","event":"e","amount":1.005,"note":"\\u4e2d"}',
                         "  ", '{"app_code":7,"amount":"3"}', "[1]", '{"amount":2', ""])
    f = spark.createDataFrame([("x.json", content), ("y.txt", "{}")], "file_name string, content string")
    good, bad = files.json_lines(files.split_lines(f))
    g = {r.line_no: r for r in good.collect()}
    assert (g[1].app_code, g[1].amount, g[1].note) == ("A", Decimal("1.01"), "中")
    assert (g[3].app_code, g[3].amount) == (None, None)
    assert sorted(r.line_no for r in bad.collect()) == [4, 5]


def test_offset_saves_parsing_and_resume(spark):
    # Made-up saves, including malformed offset texts.
    saves = spark.createDataFrame([
        ("/c/x/t", _t(1), "0:5, 1:7,"), ("/c/x/t", _t(2), "0:8"), ("/c/x/t", _t(3), "0:x"),
        ("/c/x/t", _t(4), "7"), ("/c/x/t", _t(5), None), ("/c/x/t", _t(6), "1:2,1:3"), ("/c/x/t", _t(7), "")],
        "zk_path string, saved_at timestamp, offsets_text string")
    got = {r.part_id: r.resume_offset for r in offsets.resume_offsets(saves).collect()}
    assert got == {0: 8, 1: 7}
    _, bad = offsets.parse_saves(saves)
    assert bad.count() == 5
    msgs = topic_df(spark, [("t", p, o, None, "v", _t(3)) for p in (0, 1, 2) for o in range(10)])
    latest = offsets.read_from_positions(msgs, offsets.resume_positions(saves, "/c/x/t"), "t", "latest")
    assert sorted((r.part_id, r.msg_offset) for r in latest.collect()) == [(0, 8), (0, 9), (1, 7), (1, 8), (1, 9)]
    earliest = offsets.read_from_positions(msgs, offsets.resume_positions(saves, "/c/x/t"), "t", "earliest")
    assert earliest.where("part_id = 2").count() == 10


def test_receipts_match_equal_lines_to_distinct_messages(spark):
    from kestrel.operators import publish
    lines = spark.createDataFrame([("f", 1, "a"), ("f", 2, ""), ("f", 3, "a"), ("g", 1, "a"), ("g", 2, "z")],
                                  "file_name string, line_no int, line string")
    # A stand-in for the topic read back: two copies of "a", one blank line, nothing for "z".
    landed = spark.createDataFrame([(0, 10, "a"), (1, 3, "a"), (1, 4, ""), (0, 11, "b")],
                                   "part_id int, msg_offset bigint, msg_value string")
    got = {(r.file_name, r.line_no): (r.delivered, r.part_id, r.msg_offset)
           for r in publish.receipts(lines, landed).collect()}
    assert got[("f", 2)] == (True, 1, 4) and got[("g", 2)] == (False, None, None)
    matched = [v[1:] for v in got.values() if v[0]]
    assert len(matched) == len(set(matched)) == 3
    assert sum(1 for v in got.values() if not v[0]) == 2
    fan = publish.fanout_messages(lines, partition=3).collect()
    assert len(fan) == 30 and {r.partition for r in fan} == {3}


def test_kafka_resume_offsets_json():
    from kestrel.sources.topics import resume_offsets_json
    text = resume_offsets_json("t", [(0, 8), (1, 7)], all_partitions=[0, 1, 2], default="earliest")
    assert json.loads(text) == {"t": {"0": 8, "1": 7, "2": -2}}


def test_loan_jobs_read_the_stored_change_table(spark, tmp_path):
    from kestrel.plans import cdc as cdc_plans
    from kestrel.plans import loans as loan_plans
    from tests.helpers import data_dir
    folder = data_dir("sf0.01")
    path = str(tmp_path / "changes")
    cdc_plans.cdc_change_rows(spark, folder).write.parquet(path)
    stored = loans.changes_from_table(spark.read.parquet(path))
    from_table = loans.payout_totals(stored)
    direct = loan_plans.loan_payout_totals(spark, folder)
    assert from_table.exceptAll(direct).count() == 0 and direct.exceptAll(from_table).count() == 0


STRICT_CASES = {  # made-up payloads: whether each is one JSON object
    '{"type":"INSERT"}': True, ' {"type":"INSERT","x":{"a":[1,2]}} ': True, '{"type":"INSERT","es":"1767000000000"}': True,
    '{"type":"INSERT","isDdl":"false"}': True, '{"type":"INSERT","mysqlType":"x"}': True, '{"type":"INSERT","data":["x"]}': True,
    '{"type":"INSERT"}}': False, '{"type":"INSERT"} , "x":1': False, "{'type':'INSERT'}": False, '{"type":NaN}': False,
    '{"type":"INSERT"} garbage': False, '{"type":"INSERT"': False, '[{"type":"INSERT"}]': False, '"type"': False, '{}': True}


@pytest.mark.parametrize("fields", ["ENVELOPE_FIELDS", "ENVELOPE_HEADER_FIELDS"])
def test_one_json_object_is_told_strictly(spark, fields):
    from kestrel.functions import json
    df = spark.createDataFrame([(k, t) for k, t in enumerate(STRICT_CASES)], "k int, t string")
    rows = json.parse_once(df, df.t, getattr(json, fields), "env").collect()
    assert {r.t: r.env is not None for r in rows} == STRICT_CASES
    assert all(r.env.type == "INSERT" for r in rows if r.env is not None and r.t != "{}")


def test_walks_along_chains_into_cycles_equal_single_steps(spark):
    import random
    rng = random.Random(7)
    top = {k: rng.choice([None, -1, rng.randrange(120)]) if rng.random() < 0.3 else rng.randrange(max(k - 4, 0), k + 1) for k in range(120)}
    top |= {200 + k: 199 + k for k in range(1, 61)} | {200: None} | {300 + k: 300 + (k + 1) % 7 for k in range(7)} | {310: 303, 311: 310}
    closure, cycles = set(), set()
    for start in top:
        path, at = [start], top[start]
        while at in top and at not in path:
            closure.add((start, at, len(path)))
            path.append(at)
            at = top[at]
        if at == start:
            cycles.add((start, len(path), min(path)))
    staff = spark.createDataFrame([(k, t, "1") for k, t in top.items()], "id long, top_id long, position string")
    found = hierarchy.walk_managers(staff)
    assert [sorted(map(tuple, f.collect())) for f in found] == [sorted(closure), sorted(cycles)]


def test_resumed_reads_push_offsets_into_the_scan(spark, tmp_path):
    path = str(tmp_path / "topic")
    spark.range(100).selectExpr("'t' AS topic", "int(id % 3) AS part_id", "id AS msg_offset").write.parquet(path)
    saved = spark.createDataFrame([(0, 90), (1, None)], "part_id int, resume_offset long")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for start, count in (("latest", 4), ("earliest", 4 + 66)):
        rows = offsets.read_from_positions(spark.read.parquet(path), saved, "t", start)
        assert rows.count() == count
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(msg_offset,90)" in plan.split("PushedFilters")[1]


def test_fields_are_cut_out_as_written(spark):
    from kestrel.functions.json import object_fields
    cases = {  # made-up payloads
        '{"a": 1.50, "b" : [1, 2] , "c":{"x": "}"},"d":null,"e":"q\\"\\u00e9","a":2}': {"a": "1.50", "b": "[1, 2]", "c": '{"x": "}"}', "d": None, "e": 'q"é'},
        ' {"k\\"": true,"k\\"":1e400,"s":"\\ud800"} ': {'k"': "true", "s": "?"}, "{}": {}, "{ }": {}}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.f for r in df.select("t", object_fields("t").alias("f")).collect()} == cases


def test_documents_of_every_kind_are_told(spark):
    from kestrel.functions.json import one_document
    cases = {"[1,2]": True, "42": True, '"x"': True, "null": True, ' {"a":[]} ': True, "": False, " ": False, "1 2": False, "1,2": False, "[1],[2]": False,
             '{"a":1}}': False, '{"a":1,"a":2}': False, "nul": False, '{"a":1} x': False, None: False}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.ok for r in df.select("t", one_document(df.t).isNotNull().alias("ok")).collect()} == cases


def test_one_bad_element_leaves_its_neighbours(spark):
    # Change messages made up for the test.
    df = spark.createDataFrame([("t", 0, 0, '{"type":"UPDATE","data":[{"A":"1"},"x",{"A":"3"}],"old":[{"A":"0"},5,{"A":"2"}]}'), ("t", 0, 1, '{"data":null}')],
                               "topic string, part_id int, msg_offset long, msg_value string")
    rows = cdc.row_images(cdc.decode(df)).orderBy("row_index").collect()
    assert [(r.row_index, r.row_image, r.old_image) for r in rows] == [(0, {"A": "1"}, {"A": "0"}), (1, None, None), (2, {"A": "3"}, {"A": "2"})]


def test_unrelated_repeated_key_spoils_nothing(spark):
    f = spark.createDataFrame([("x.json", '{"app_code":"A","z":1,"z":2,"amount":1.005,"event":3}')], "file_name string, content string")  # made up
    good, bad = files.json_lines(files.split_lines(f))
    assert [(r.app_code, r.event, str(r.amount)) for r in good.collect()] == [("A", None, "1.01")] and bad.count() == 0


def test_second_sixty_and_wide_spaces(spark):
    from kestrel.functions.convert import text_to_bigint
    from kestrel.functions.times import parse_wall_clock
    df = spark.createDataFrame([("2026-01-01 09:00:60", "　12　"), ("2026-01-01 09:00:59", " 12 "), ("2026-02-30 09:00:00", "1 2")], "t string, n string")
    rows = df.select(parse_wall_clock(df.t).cast("string"), text_to_bigint(df.n)).collect()
    assert [tuple(r) for r in rows] == [(None, 12), ("2026-01-01 09:00:59", 12), (None, None)]
