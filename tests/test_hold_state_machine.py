"""The replay over counts of held rows against the day-by-day loop, for many random small histories."""

import datetime as dt
import random
from collections import Counter

import pytest

import brute_hold
from lakeshore.operators import hold as H
from lakeshore.plans import retail

DAYS = [dt.date(2026, 1, d) for d in range(1, 9)]
TS = dt.datetime(2026, 1, 1)
HISTORIES = 1500


def _histories(seed):
    """Made-up lines and held rows; every id is a history of its own."""
    pick = random.Random(seed)
    lines, hold = [], []
    for i in range(HISTORIES):
        gaps = pick.choice([0.2, 0.5, 0.8])
        value = lambda *options: None if pick.random() < gaps else pick.choice(options)
        for _ in range(pick.randint(0, 9)):
            lines.append((f"id{i}", pick.choice(["p1", "p2"]), value(-1, 0, 3), value("v1", "v2"), TS, 2.0, "EUR",
                          pick.choice(DAYS)))
        for _ in range(pick.choice([0, 0, 1, 3])):
            qty, vendor = value(0, 2), value("v1", "v3")
            vendor = None if qty is not None else vendor
            reason = H.QTY_REASON if qty is None else H.VENDOR_REASON
            hold.append((f"id{i}", "p0", qty, vendor, TS, 1.0, "USD", reason, dt.date(2025, 12, 31)))
    return lines, hold


@pytest.mark.parametrize("null_days", [None, [], DAYS[2:3], DAYS[1:7:3]])
@pytest.mark.parametrize("with_hold", [False, True])
def test_replay_matches_loop(spark, null_days, with_hold):
    lines, hold = _histories(f"{null_days}{with_hold}")
    # Made-up lines without an id decide when the NOT IN rule empties the hold.
    lines += [(None, "px", None if i % 2 else 1, "v1", TS, 0.0, "USD", d) for i, d in enumerate(null_days or [])]
    hold = hold + [(None, "p0", None, "v1", TS, 1.0, "USD", H.QTY_REASON, dt.date(2025, 12, 31))] if with_hold else []
    names = brute_hold.SALE + ("Batch_Date",)
    want_valid, want_hold, want_sizes, _, _ = brute_hold.replay(
        [dict(zip(names, row)) for row in lines], null_aware=null_days is not None,
        hold=[dict(zip(brute_hold.SALE + ("Hold_Reason", "Held_Date"), row)) for row in hold])

    frame = spark.createDataFrame(lines, H.LANDING_DDL + ", Batch_Date DATE")
    start = spark.createDataFrame(hold, H.HOLD_DDL) if with_hold else None
    records = H.replay_holds(frame, null_aware=null_days is not None, initial_hold=start)
    assert Counter(map(tuple, H.valid_by_day(records).collect())) == want_valid
    assert Counter(map(tuple, H.hold_backlog(records).collect())) == want_hold
    if not with_hold:
        sizes = H.hold_size_by_day(records, frame.select("Batch_Date")).collect()
        assert {(r[0], r[1]): r[2] for r in sizes} == dict(+want_sizes)


def test_replay_runs_without_python(spark, odd):
    plan = H.replay_holds(retail.landing_lines(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "EvalPython" not in plan
