"""How long loans stay in a status, and how many stand in each at a day's end."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from kestrel.plans import loans
from tests.helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_equal_the_table_as_of_their_midnight(spark, folder):
    found = loans.loan_status_daily(spark, data_dir(folder)).collect()
    for day in (dt.date(2026, 1, 1), dt.date(2026, 2, 17), dt.date(2026, 3, 31)):
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone(dt.timedelta(hours=8)))
        count, amount = Counter(), defaultdict(Decimal)
        for r in loans.loan_state_as_of(spark, data_dir(folder), midnight - dt.timedelta(milliseconds=1)).collect():
            count[r.STATUS] += 1
            amount[r.STATUS] += r.R_LOAN_AMOUNT or 0
        assert {r.status: (r.applications, r.amount) for r in found if r.day == day} == {s: (n, amount[s]) for s, n in count.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_durations_equal_those_of_each_application(spark, folder):
    rows = loans.changes(spark, data_dir(folder), dedup=True).collect()
    by_app = defaultdict(list)
    for r in rows:
        if r.app_code is not None:
            by_app[r.app_code].append(r)
    entered, stays = Counter(), defaultdict(list)
    for own in by_app.values():
        now = None
        for r in sorted(own, key=lambda r: (r.es, r.part_id, r.msg_offset, r.row_index)):
            new = r.row_image.get("STATUS")
            enters = r.change_type == "INSERT" or r.change_type == "UPDATE" and "STATUS" in (r.old_image or {}) and r.old_image["STATUS"] != new
            if enters or r.change_type == "DELETE":
                if now:
                    stays[now[0]].append(r.es - now[1])
                now = (new, r.es) if enters else None
                entered[new] += enters
    rank = lambda d, share: sorted(d)[math.ceil(share * len(d)) - 1] if d else None
    expected = {s: (n, len(stays[s]), rank(stays[s], 0.5), rank(stays[s], 0.9)) for s, n in entered.items() if n}
    assert {r.status: tuple(r)[1:] for r in loans.loan_status_durations(spark, data_dir(folder)).collect()} == expected
