"""Lost changes, loans to hand over, masked change messages and the app funnel, against plain Python."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from kestrel.functions.json import mask_members, object_members, pseudonym
from kestrel.operators.sequences import event_funnel
from kestrel.plans import loans, topics
from kestrel.sources.tables import read_table
from kestrel.sources.topics import file_topic_stream
from kestrel.streaming import jobs
from tests.helpers import data_dir
from tests.test_streaming import SCHEMA, feed, msg


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_changes_equal_a_walk_through_each_application(spark, folder):
    known = {r.APP_NO for r in read_table(spark, data_dir(folder), "loan_applications").select("APP_NO").collect()}
    by_loan = defaultdict(list)
    for r in loans.changes(spark, data_dir(folder), dedup=True).collect():
        if r.loan_no is not None and r.change_type in ("INSERT", "UPDATE", "DELETE"):
            by_loan[r.loan_no].append(r)
    expected = {}
    for no, own in by_loan.items():
        own.sort(key=lambda r: (r.es, r.part_id, r.msg_offset, r.row_index))
        for last, r in zip([None, *own], own):
            there = last.change_type != "DELETE" if last else None if r.change_type == "INSERT" else no in known
            started = {**r.row_image, **(r.old_image or {})}
            names = sorted(k for k in started if k in last.row_image and k != "risk_grade" and started[k] != last.row_image[k]) if last else []
            if r.change_type == "INSERT":
                reason, names = ("row exists" if there else None), []
            else:
                reason, names = ("values" if names else None, names) if there else ("row missing", [])
            if reason:
                expected[r.topic, r.part_id, r.msg_offset, r.row_index] = (no, reason, names)
    found = loans.cdc_lost_changes(spark, data_dir(folder)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:7] for r in found} == expected and len(found) == len(expected)
    assert folder == "odd" or expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_loans_go_to_the_nearest_manager_on_the_job(spark, folder):
    staff = {r.id: r for r in read_table(spark, data_dir(folder), "sale_staff").collect()}
    expected = {}
    for r in loans.loan_current_state(spark, data_dir(folder)).select("APP_NO", "STATUS", "BELONG_SALE").collect():
        text = (r.BELONG_SALE or "").strip()
        rep = int(text) if text.isdecimal() else None
        if r.STATUS not in ("00", "10", "20") or rep in staff and staff[rep].on_job == "1":
            continue
        owner, distance, seen, at = None, None, {rep}, staff.get(rep)
        while at and at.top_id in staff and at.top_id not in seen:
            seen.add(at.top_id)
            at = staff[at.top_id]
            if at.on_job == "1":
                owner, distance = at.id, len(seen) - 1
                break
        expected[r.APP_NO] = (rep, "none" if rep is None else "left" if rep in staff else "unknown", owner, distance)
    found = loans.open_loan_handover(spark, data_dir(folder)).collect()
    assert {r.APP_NO: (r.rep_id, r.rep_state, r.new_owner_id, r.distance) for r in found} == expected and len(found) == len(expected)


def plain_funnel(messages, steps, span_us):
    """All runs of each user, step by step: (start, end)."""
    by_user = defaultdict(set)
    for key, value, at in messages:
        if key is not None and value is not None:
            by_user[key].add((value.split(" ")[0].lower(), at))
    took = [[] for _ in steps]
    for events in by_user.values():
        runs = {(t, t) for name, t in events if name == steps[0]}
        for k, step in enumerate(steps):
            if k:
                runs = {(a, t) for a, b in runs for name, t in events if name == step and b < t <= a + span_us}
            if runs:
                took[k].append(min(b - a for a, b in runs) // 1000)
    return [(k, step, len(ms), sorted(ms)[math.ceil(len(ms) / 2) - 1] if ms else None) for k, (step, ms) in enumerate(zip(steps, took), 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_equals_all_runs_of_each_user(spark, folder):
    rows = (read_table(spark, data_dir(folder), "topic_messages").where("topic = 'app_events'")
            .selectExpr("msg_key", "msg_value", "unix_micros(msg_time)").distinct().collect())
    found = sorted(tuple(r) for r in topics.app_event_funnel(spark, data_dir(folder)).collect())
    assert found == plain_funnel(rows, list(topics.FUNNEL_STEPS), 7 * 86_400_000_000)


def test_funnel_needs_later_steps_within_the_span(spark):
    day = lambda d, ms=0: dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    rows = [("at once", "a", day(1)), ("at once", "b", day(1)), ("to the last", "A 1", day(6)), ("to the last", "b x", day(8)),
            ("too late", "a", day(6)), ("too late", "b", day(8, 1)), ("again", "a", day(1)), ("again", "a", day(3)), ("again", "B", day(3, 7)),
            (None, "a", day(1)), ("null", None, day(1)), ("wrong way", "b", day(1))]
    messages = spark.createDataFrame(rows, "msg_key string, msg_value string, msg_time timestamp")
    assert sorted(map(tuple, event_funnel(messages, ["a", "b", "c"], "2 days").collect())) == [(1, "a", 4, 0), (2, "b", 2, 7), (3, "c", 0, None)]
    assert [r.users for r in event_funnel(messages.limit(0), ["a", "b"]).collect()] == [0, 0]


def test_only_personal_values_change_in_masked_messages():
    # Made up for the test: names and remarks that look like those of customers.
    text = '''{ "data" : [ {"USER_NAME":"A\\u006ena", "n": 1.50,"remarks":null,"Remarks": [1, 2] }, "user_name", {} ],"old":[{"user_name":"Anna"}],
        "user_name":"stays", "more": [{"user_name":"stays"}], "data": {"user_name":"stays"}}'''
    anna, numbers = pseudonym("Anna", "s"), pseudonym("[1, 2]", "s")
    assert mask_members(text, ("data", "old"), frozenset({"user_name", "remarks"}), "s") == (
        text.replace('"A\\u006ena"', f'"{anna}"').replace('"Anna"', f'"{anna}"').replace("[1, 2]", f'"{numbers}"'))
    assert anna != pseudonym("Anna", "t") and len(anna) == 20


def test_masked_copy_survives_a_restart_and_sets_unreadable_messages_apart(spark, tmp_path):
    # Made up for the test: a customer's name.
    change = lambda name: json.dumps({"type": "INSERT", "data": [{"user_name": name, "STATUS": "10"}], "old": None})
    root, out, bad = (str(tmp_path / name) for name in ("feed", "out", "bad"))
    for batch, rows in enumerate([[msg(0, change("Anna")), msg(0, change("Anna")), msg(1, '{"data":[{"user_name":"An')],
                                  [msg(0, change("Anna")), msg(2, change("Anna")), msg(3, change(None)), msg(4, None)]]):
        feed(spark, root, batch, rows)
        jobs.mask_changes(file_topic_stream(spark, root, SCHEMA), out, bad, str(tmp_path / "ck"), "s", drain=True)
    found = {r.msg_offset: r.msg_value for r in spark.read.parquet(out).collect()}
    assert found == {0: change(pseudonym("Anna", "s")), 2: change(pseudonym("Anna", "s")), 3: change(None)}
    assert spark.read.parquet(out).count() == 3 and {r.msg_offset for r in spark.read.parquet(bad).collect()} == {1, 4}


def test_members_read_alike_however_they_are_written():
    text = '{ "a" : "x" ,"b":-1.50e+3, "c":null,"d" : true ,"e\\u0066":"g\\n", "h":{"a":[1,"}"]},"a":"", "K":[],"n":12 }'  # made up for the test
    members = list(object_members(text))
    assert [(key, text[start:end]) for key, _, start, end in members] == [
        ("a", '"x"'), ("b", "-1.50e+3"), ("c", "null"), ("d", "true"), ("ef", '"g\\n"'), ("h", '{"a":[1,"}"]}'), ("a", '""'), ("K", "[]"), ("n", "12")]
    assert [value for _, value, _, _ in members] == ["x", "-1.50e+3", None, True, "g\n", {"a": ["1", "}"]}, "", [], "12"]
    assert list(object_members(" { } ")) == []
