"""Messages printed, kept by key and rejoined, against plain Python on small feeds."""

import datetime as dt
import random
import re

import numpy as np

from kestrel.operators.files import chat_messages, split_lines
from kestrel.operators.sequences import lateness_allowance
from kestrel.sources.topics import file_topic_stream
from kestrel.streaming import jobs
from tests.test_streaming import SCHEMA, UTC, feed, msg


def test_every_message_is_printed_once_and_whole(spark, tmp_path, capsys):
    root = str(tmp_path / "feed")
    long = "漢字 " * 5000 + "end"
    feed(spark, root, 0, [msg(0, "a\nb", key="k"), msg(1, None), msg(1, None), msg(2, long, key="")])
    feed(spark, root, 1, [msg(2, long, key=""), msg(0, "late ", 1, part=1, key=None), msg(3, "other", topic="u")])
    jobs.print_messages(file_topic_stream(spark, root, SCHEMA), str(tmp_path / "ck"), ["t"], drain=True)
    expected = ["key:k   value:a\nb\n", "key:null   value:null\n", f"key:   value:{long}\n", "key:null   value:late \n"]
    printed = capsys.readouterr().out
    assert all(printed.count(record) == 1 for record in expected) and len(printed) == sum(map(len, expected))


def test_missed_messages_equal_a_plain_count(spark):
    rng = random.Random(3)
    minute = 60_000_000
    rows = [("t" if k % 3 else "u", k % 2, k, rng.randrange(0, 4000) * minute // 7, rng.randrange(300)) for k in range(400)]
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    base = int(start.timestamp()) * 10**6
    messages = spark.createDataFrame([(t, p, o, start + dt.timedelta(microseconds=m)) for t, p, o, m, _ in rows] * 2,
                                     "topic string, part_id int, msg_offset long, msg_time timestamp")
    arrivals = spark.createDataFrame([(t, p, o, start + dt.timedelta(seconds=5 * a + late)) for t, p, o, _, a in rows[:380] for late in (0, 90)],
                                     "topic string, part_id long, msg_offset long, received_at timestamp")
    want = set()
    for topic in "tu":
        own = [(a, base + m) for t, _, _, m, a in rows[:380] if t == topic]
        late = [max((t for a, t in own if a < at), default=None) for at, _ in own]
        over = [n - (m // (10 * minute) + 1) * 10 * minute for n, (_, m) in zip(late, own) if n is not None]
        want |= {(topic, w, len(own), sum(x >= w * minute for x in over), max(over) // 1000) for w in (1, 60, 500)}
    assert set(map(tuple, lateness_allowance(messages, arrivals, [1, 60, 500], chunk="2 minutes").collect())) == want


def plain_reader(name: str, content: str) -> tuple[list, list]:
    found, rejected = [], []
    lines = re.split(r"\r\n|\r|\n", content.removeprefix("\ufeff"))
    for number, line in enumerate(lines, 1):
        begin = re.fullmatch(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\t([^\t]*)\t(.*)", line, re.S)
        try:
            time = begin and dt.datetime.strptime(begin[1], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            time = None
        if time:
            found.append([name, number, time, begin[2], begin[3]])
        elif line.strip() and found:
            found[-1][4] += "\n" + line
        elif line.strip():
            rejected.append((name, number, line))
    return sorted(map(tuple, found)), rejected


def test_chat_exports_equal_a_plain_reader(spark):
    # Chat lines made up for the test.
    rng = random.Random(4)
    kinds = ["2026-01-02 03:04:05\tAn\thello", "2026-01-02 03:04:05\tAn\t", "2026-02-30 03:04:05\tBo\tno such day", " more ", "", " \t", "\u3000",
             "2026-01-02 03:04:06\tCy \ta\tb", "tab\tbed", "2026-01-02\tshort\ttime", "x\u2028y"]
    files = [(f"in/chat_export_{k}.txt", rng.choice(["", "\ufeff"]) + "".join(rng.choice(kinds) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(60)))
             for k in range(6)] + [("in/chat_export_empty", ""), ("in/notes_chat_export_.txt", kinds[0])]
    table = spark.createDataFrame(files, "file_name string, content string")
    messages, rejected = chat_messages(split_lines(table), chunk_lines=7)
    wanted = [plain_reader(*f) for f in files[:-1]]
    assert sorted(map(tuple, messages.collect())) == sorted(m for found, _ in wanted for m in found)
    assert sorted(map(tuple, rejected.collect())) == sorted(r for _, lines in wanted for r in lines)
