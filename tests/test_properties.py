"""Jobs without exact reference SQL, checked against brute force in plain Python or by their laws."""

import json
import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from kestrel.plans import cdc, loans, topics
from tests.helpers import data_dir

FOLDERS = ["sf0.01", "odd"]


def table(folder, name):
    return pd.read_parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


def distinct(df):
    return df.drop_duplicates(["topic", "part_id", "msg_offset"])


def _rank_ok(sorted_vals, value, q, tolerance):
    n = len(sorted_vals)
    exact = max(1, math.ceil(q * n))
    slack = max(1, int(tolerance * n))
    positions = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(p - exact) <= slack for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_length_quantiles_within_rank_error(spark, folder):
    m = distinct(table(folder, "topic_messages"))
    m = m[m.msg_value.notna()]
    lens = {t: sorted(len(v) for v in g.msg_value) for t, g in m.groupby("topic")}
    for r in topics.value_length_quantiles(spark, data_dir(folder)).collect():
        vals = lens[r.topic]
        assert r.messages == len(vals) and r.max_len == vals[-1]
        for q, got in ((0.5, r.p50_len), (0.9, r.p90_len), (0.99, r.p99_len)):
            assert _rank_ok(vals, got, q, 0.005), (r.topic, q, got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_capture_lag_within_rank_error(spark, folder):
    m = distinct(table(folder, "loan_binlog"))
    lags = defaultdict(list)
    for v in m.msg_value.dropna():
        try:
            env = json.loads(v)
        except ValueError:
            continue
        if isinstance(env, dict) and isinstance(env.get("es"), int) and isinstance(env.get("ts"), int):
            lags[env["es"] // 3_600_000].append(env["ts"] - env["es"])
    got = {int(r.event_hour.timestamp()) // 3600: r for r in cdc.cdc_capture_lag(spark, data_dir(folder)).collect()}
    assert set(got) == set(lags)
    for h, vals in lags.items():
        vals.sort()
        r = got[h]
        assert r.messages == len(vals) and r.max_lag_ms == vals[-1]
        assert _rank_ok(vals, r.p50_lag_ms, 0.5, 0.01) and _rank_ok(vals, r.p95_lag_ms, 0.95, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_keys_within_five_percent(spark, folder):
    m = distinct(table(folder, "topic_messages"))
    m["msg_date"] = pd.to_datetime(m.msg_time, utc=True).dt.date
    exact = m.groupby(["topic", "msg_date"]).agg(messages=("msg_offset", "size"), keys=("msg_key", "nunique"))
    rows = topics.distinct_keys_approx(spark, data_dir(folder)).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact.loc[(r.topic, r.msg_date)]
        assert r.messages == e.messages
        assert abs(r.approx_keys - e["keys"]) <= 0.05 * e["keys"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_values_bounds(spark, folder):
    m = distinct(table(folder, "topic_messages"))
    n = m.groupby("topic").size()
    counts = m[m.msg_value.notna()].groupby(["topic", "msg_value"]).size()
    rows = topics.top_values_approx(spark, data_dir(folder)).collect()
    listed = defaultdict(dict)
    for r in rows:
        listed[r.topic][r.msg_value] = r.est_count
        assert r.messages == n[r.topic]
        true = counts[(r.topic, r.msg_value)]
        assert abs(r.est_count - true) <= 0.005 * n[r.topic] and true >= 0.005 * n[r.topic]
    for (t, v), c in counts.items():
        if c > 0.01 * n[t]:
            assert v in listed[t], (t, v, c)
    assert all(len(v) <= 20 for v in listed.values())


def test_sample_is_reproducible_subset(spark):
    d = data_dir("sf0.01")
    a = topics.message_sample(spark, d, 0.05, 7).collect()
    b = topics.message_sample(spark, d, 0.05, 7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    keys = [(r.topic, r.part_id, r.msg_offset) for r in a]
    assert len(keys) == len(set(keys))
    m = distinct(table("sf0.01", "topic_messages"))
    for t, g in m.groupby("topic"):
        k = sum(1 for x in keys if x[0] == t)
        exp = len(g) * 0.05
        assert abs(k - exp) <= 4 * math.sqrt(exp) + 1


def _json_object(text):
    if text is None:
        return None
    try:
        pairs_seen = []
        doc = json.loads(text, object_pairs_hook=lambda p: pairs_seen.append(p) or dict(p))
    except ValueError:
        return None
    return doc, pairs_seen


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_documents_against_python(spark, folder):
    m = distinct(table(folder, "topic_messages"))
    m = m[m.topic == "sensor_feed"]
    expect = {}
    for r in m.itertuples():
        parsed = _json_object(r.msg_value)
        valid = parsed is not None and all(len({k for k, _ in p}) == len(p) for p in parsed[1])
        doc = parsed[0] if valid else None
        obj = doc if isinstance(doc, dict) else {}

        def num(x):
            return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
        spd = obj.get("spd")
        expect[(r.part_id, r.msg_offset)] = (
            valid, obj.get("dev") if isinstance(obj.get("dev"), str) else None, num(obj.get("lat")),
            num(obj.get("lon")), spd if isinstance(spd, int) and not isinstance(spd, bool) else None)
    got = {(r.part_id, r.msg_offset): (r.valid, r.dev, r.lat, r.lon, r.spd)
           for r in topics.json_documents(spark, data_dir(folder)).collect()}
    assert got == expect


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_fields_first_key_wins(spark, folder):
    m = distinct(table(folder, "topic_messages"))
    m = m[m.topic == "sensor_feed"]
    expect, rejected = {}, set()
    for r in m.itertuples():
        parsed = _json_object(r.msg_value)
        if parsed is None or not isinstance(parsed[0], dict):
            rejected.add((r.part_id, r.msg_offset))
            continue
        first = {}
        for k, v in json.loads(r.msg_value, object_pairs_hook=list, parse_float=str, parse_int=str):  # numbers as written
            first.setdefault(k, v if v is None or isinstance(v, str) else json.dumps(v))
        expect[(r.part_id, r.msg_offset)] = first
    good, bad = topics.json_fields_split(spark, data_dir(folder))
    got = {(r.part_id, r.msg_offset): r.fields for r in good.collect()}
    assert set(got) == set(expect)
    for k, v in expect.items():
        assert set(got[k]) == set(v)
        assert got[k] == v
    assert {(r.part_id, r.msg_offset) for r in bad.collect()} == rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_images_round_trip(spark, folder):
    m = distinct(table(folder, "loan_binlog"))
    expect = {}
    for r in m.itertuples():
        parsed = _json_object(r.msg_value)
        if parsed is None or not isinstance(parsed[0], dict):
            continue
        for i, el in enumerate(parsed[0].get("data") or []):
            expect[(r.part_id, r.msg_offset, i)] = {
                k: None if v is None else v if isinstance(v, str) else json.dumps(v) for k, v in el.items()}
    got = {(r.part_id, r.msg_offset, r.row_index): r.row_image
           for r in cdc.cdc_row_images(spark, data_dir(folder)).collect()}
    assert got == expect


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_against_python(spark, folder):
    m = distinct(table(folder, "loan_binlog"))
    seen = defaultdict(list)
    for r in m.itertuples():
        parsed = _json_object(r.msg_value)
        if parsed is None or not isinstance(parsed[0], dict):
            continue
        env = parsed[0]
        if isinstance(env.get("mysqlType"), dict):
            for c, t in env["mysqlType"].items():
                seen[(env.get("table"), c, t)].append(env.get("es"))
    got = {(r.table_name, r.column_name, r.mysql_type): r for r in cdc.cdc_schema_drift(spark, data_dir(folder)).collect()}
    assert set(got) == set(seen)
    for k, es in seen.items():
        assert got[k].messages == len(es)
        assert int(got[k].first_seen.timestamp() * 1000) == min(es)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_laws(spark, folder):
    d = data_dir(folder)
    images = cdc.cdc_row_images(spark, d).select("topic", "part_id", "msg_offset", "row_index")
    kept = cdc.cdc_delivery_dedup(spark, d).select("topic", "part_id", "msg_offset", "row_index")
    assert kept.subtract(images).count() == 0
    assert kept.count() <= images.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_loan_state_laws(spark, folder):
    import datetime as dt
    d = data_dir(folder)
    current = loans.loan_current_state(spark, d)
    assert current.count() == current.select("APP_NO").distinct().count()
    late = loans.loan_state_as_of(spark, d, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    cols = late.columns
    assert late.exceptAll(current.select(*cols)).count() == 0
    assert current.select(*cols).exceptAll(late).count() == 0
    paid = current.where("LOAN_TIME IS NOT NULL").count()
    per_level = {r.level: r.n for r in loans.loan_payout_by_manager(spark, d)
                 .groupBy("level").agg({"loans": "sum"}).withColumnRenamed("sum(loans)", "n").collect()}
    assert all(v == paid for v in per_level.values()) and sorted(per_level) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rep_top10_against_pandas(spark, folder):
    d = data_dir(folder)
    cur = loans.loan_current_state(spark, d).where("LOAN_TIME IS NOT NULL") \
        .select("LOAN_TIME", "BELONG_SALE", "R_LOAN_AMOUNT").toPandas()
    cur["rep"] = cur.BELONG_SALE.str.strip()
    cur = cur[cur.rep.notna() & (cur.rep != "")]
    cur["month"] = pd.to_datetime(cur.LOAN_TIME).dt.strftime("%Y-%m")
    g = cur.groupby(["month", "rep"]).agg(amount=("R_LOAN_AMOUNT", lambda s: sum(x for x in s if x is not None)),
                                          loans=("rep", "size")).reset_index()
    expect = Counter()
    for month, grp in g.groupby("month"):
        grp = sorted(grp.itertuples(), key=lambda r: (-r.amount, r.rep))[:10]
        for i, r in enumerate(grp, 1):
            expect[(month, i, r.rep, r.loans)] += 1
    got = Counter((r.month, r.rank, r.rep, r.loans) for r in loans.rep_payout_top10(spark, d).collect())
    assert got == expect


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_has_a_version_per_change(spark, folder):
    d = data_dir(folder)
    h = loans.loan_version_history(spark, d)
    assert h.count() == h.select("APP_NO", "version").distinct().count()
    bad = h.where("version > 0 AND valid_from IS NULL AND change_type IS NOT NULL AND valid_to IS NOT NULL "
                  "AND valid_to < valid_from")
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_mismatch_string_columns(spark, folder):
    m = distinct(table(folder, "loan_binlog"))
    first = {}
    for r in m.itertuples():
        parsed = _json_object(r.msg_value)
        if parsed is None or not isinstance(parsed[0], dict) or parsed[0].get("table") != "loan_application":
            continue
        env = parsed[0]
        olds = env.get("old") or []
        for i, el in enumerate(env.get("data") or []):
            try:
                no = int(str(el.get("APP_NO")).strip())
            except (TypeError, ValueError):
                continue
            es = env.get("es") if isinstance(env.get("es"), int) else -(1 << 62)
            key = (es, r.part_id, r.msg_offset, i)
            if no not in first or key < first[no][0]:
                first[no] = (key, env.get("type"), el, olds[i] if i < len(olds) else None)
    apps = table(folder, "loan_applications")
    cols = ["STATUS", "BELONG_SALE_MANAGER", "COMPANY_NAME", "loan_status", "make_send", "APP_CODE"]
    expect = set()
    for a in apps.to_dict("records"):
        f = first.get(a["APP_NO"])
        if not f or f[1] not in ("UPDATE", "DELETE"):
            continue
        pre = dict(f[2])
        for k, v in (f[3] or {}).items():
            if k in pre:
                pre[k] = v
        for c in cols:
            if c in pre:
                tv = a[c] if isinstance(a[c], str) else None
                if tv != pre[c]:
                    expect.add((a["APP_NO"], c))
    got = {(r.app_no, r.column_name) for r in loans.snapshot_change_mismatch(spark, data_dir(folder)).collect()
           if r.column_name in cols}
    assert got == expect


def _loan_rows(folder, dedup):
    """Decoded loan rows in change order, optionally without redeliveries and replays."""
    m = distinct(table(folder, "loan_binlog"))
    rows = []
    for r in m.itertuples():
        parsed = _json_object(r.msg_value)
        if parsed is None or not isinstance(parsed[0], dict) or parsed[0].get("table") != "loan_application":
            continue
        env = parsed[0]
        olds = env.get("old") or []
        es = env.get("es") if isinstance(env.get("es"), int) else None
        for i, el in enumerate(env.get("data") or []):
            rows.append({"topic": r.topic, "part_id": r.part_id, "msg_offset": r.msg_offset, "i": i, "es": es,
                         "type": env.get("type"), "el": el, "old": olds[i] if i < len(olds) else None})
    if dedup:
        first = {}
        for row in rows:
            k = (row["topic"], row["part_id"], row["type"], row["es"],
                 json.dumps(row["el"], sort_keys=True, ensure_ascii=False))
            if k not in first or (row["msg_offset"], row["i"]) < (first[k]["msg_offset"], first[k]["i"]):
                first[k] = row
        rows = list(first.values())
    rows.sort(key=lambda x: (x["es"] if x["es"] is not None else -(1 << 62), x["part_id"], x["msg_offset"], x["i"]))
    return rows


def _dec(text):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
    try:
        return Decimal(str(text)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except (InvalidOperation, TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_payout_corrections_against_python(spark, folder):
    from decimal import Decimal, InvalidOperation
    by_app = defaultdict(list)
    for row in _loan_rows(folder, dedup=True):
        if row["el"].get("APP_CODE") is not None:
            by_app[row["el"]["APP_CODE"]].append(row)

    def num(text):
        try:
            return Decimal(str(text)) if text is not None else None
        except InvalidOperation:
            return None
    expect = {}
    for app, rows in by_app.items():
        pay = next((k for k, r in enumerate(rows) if r["el"].get("LOAN_TIME") is not None), None)
        if pay is None:
            continue
        fixes = sum(1 for r in rows[pay + 1:]
                    if r["type"] == "UPDATE" and isinstance(r["old"], dict) and "R_LOAN_AMOUNT" in r["old"]
                    and num(r["old"]["R_LOAN_AMOUNT"]) != num(r["el"].get("R_LOAN_AMOUNT")))
        if fixes:
            expect[app] = (_dec(rows[pay]["el"].get("R_LOAN_AMOUNT")), _dec(rows[-1]["el"].get("R_LOAN_AMOUNT")), fixes)
    got = {r.app_code: (r.paid_amount, r.final_amount, r.corrections)
           for r in loans.loan_payout_corrections(spark, data_dir(folder)).collect()}
    assert got == expect


@pytest.mark.parametrize("folder", FOLDERS)
def test_version_history_against_python(spark, folder):
    import datetime as dt
    apps = table(folder, "loan_applications")
    expect = set()
    start_nos = set()
    for a in apps.to_dict("records"):
        start_nos.add(a["APP_NO"])
        expect.add((a["APP_NO"], 0, None, a["STATUS"] if isinstance(a["STATUS"], str) else None))
    counters = defaultdict(int)
    last_from = {}
    for row in _loan_rows(folder, dedup=True):
        try:
            no = int(str(row["el"].get("APP_NO")).strip())
        except (TypeError, ValueError):
            continue
        counters[no] += 1
        expect.add((no, counters[no], row["type"], row["el"].get("STATUS")))
        last_from[no] = row["es"]
    got_rows = loans.loan_version_history(spark, data_dir(folder)).collect()
    got = {(r.APP_NO, r.version, r.change_type, r.status) for r in got_rows}
    assert got == expect
    for r in got_rows:
        if r.valid_to is None and r.APP_NO in last_from and r.version > 0:
            es = last_from[r.APP_NO]
            assert es is None or int(r.valid_from.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == es


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_state_against_python(spark, folder):
    apps = table(folder, "loan_applications")
    state = {a["APP_NO"]: (a["STATUS"] if isinstance(a["STATUS"], str) else None,
                           None if pd.isna(a["R_LOAN_AMOUNT"]) else a["R_LOAN_AMOUNT"])
             for a in apps.to_dict("records")}
    latest = {}
    for row in _loan_rows(folder, dedup=False):
        try:
            no = int(str(row["el"].get("APP_NO")).strip())
        except (TypeError, ValueError):
            continue
        latest[no] = row
    for no, row in latest.items():
        if row["type"] == "DELETE":
            state.pop(no, None)
        else:
            state[no] = (row["el"].get("STATUS"), _dec(row["el"].get("R_LOAN_AMOUNT")))
    got = {r.APP_NO: (r.STATUS, r.R_LOAN_AMOUNT)
           for r in loans.loan_current_state(spark, data_dir(folder)).select("APP_NO", "STATUS", "R_LOAN_AMOUNT").collect()}
    assert got == state


def test_results_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    from kestrel.plans import cdc as cdc_plans

    def fingerprint(df):
        cols = [(F.unix_micros(F.col(f.name)) if isinstance(f.dataType, T.TimestampType)
                 else F.col(f.name).cast("string")).alias(f.name) for f in df.schema.fields]
        return sorted(repr(tuple(r)) for r in df.select(*cols).collect())
    utc, east = spark.newSession(), spark.newSession()
    utc.conf.set("spark.sql.session.timeZone", "UTC")
    east.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    folder = data_dir("odd")
    for job in (loans.loan_payout_totals, topics.distinct_keys_approx, cdc_plans.change_type_statistics,
                topics.late_messages, loans.loan_state_as_of, cdc_plans.cdc_select_fields):
        assert fingerprint(job(utc, folder)) == fingerprint(job(east, folder)), job.__name__
