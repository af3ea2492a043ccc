"""Randomised checks against brute-force Python versions of the rules, on small made-up event sets
with many ties (events on whole minutes, repeated time stamps, equal gaps)."""

import datetime as dt
import random

from gridmetrics.plans import automation as A
from gridmetrics.sources.schemas import DDL

LOCAL = dt.timezone(dt.timedelta(hours=8))
DAY = dt.date(2024, 5, 6)
BASE = dt.datetime(2024, 5, 6, 10, 0, tzinfo=LOCAL)
WINDOW_MIN = 15


def _ts(minute: int) -> dt.datetime:
    return (BASE + dt.timedelta(minutes=minute)).astimezone(dt.timezone.utc)


def _random_signals(rng: random.Random, n_signals: int):
    rows, expected = [], {}
    eid = 0
    for s in range(n_signals):
        sig = f"S{s:03d}"
        changes, records = [], []
        for _ in range(rng.randint(1, 6)):
            eid += 1
            action = rng.choice(["分闸", "合闸", "分闸动作", "其他"])
            minute = rng.randint(0, 120)
            changes.append((eid, minute, action))
            rows.append((eid, DAY, "signal_change", None, sig, _ts(minute), 1, f"站 线 开关 {action}"))
        for _ in range(rng.randint(0, 6)):
            eid += 1
            status = rng.choice([0, 1])
            minute = rng.randint(0, 120)
            records.append((eid, minute, "分闸" if status == 0 else "合闸"))
            rows.append((eid, DAY, "soe", None, sig, _ts(minute), status, "站 线 开关 x"))
        for cid, cmin, cact in changes:
            pairs = [
                (abs(cmin - rmin), rmin, rid)
                for rid, rmin, ract in records
                if abs(cmin - rmin) < WINDOW_MIN and cact.startswith(ract)
            ]
            expected[cid] = min(pairs)[2] if pairs else None
    return rows, expected, eid


def test_nearest_record_matches_brute_force(spark):
    rng = random.Random(20240506)
    rows, expected, _ = _random_signals(rng, 60)
    events = spark.createDataFrame(rows, DDL["scada_events"])
    signals = sorted({r[4] for r in rows})
    devices = spark.createDataFrame(
        [(f"B{s}", "breaker", "b", None, s, None, "L", "U", "C", "0", "1", None) for s in signals], DDL["field_devices"]
    )
    got = {r.change_event_id: r.soe_event_id for r in A.signal_soe_match_per_change(events, devices).collect()}
    assert got == expected


def _brute_availability(events, start, end):
    """Online hours and longest offline spell of one window, straight from the rule."""
    inside = sorted((t, i, on) for t, i, on in events if start <= t < end)
    before = sorted((t, i, on) for t, i, on in events if t < start)
    length, zero = end - start, dt.timedelta(0)
    if not inside:
        if not before:
            return None
        on = before[-1][2]
        return (length, zero) if on else (zero, length)
    kept = []
    for k, (t, i, on) in enumerate(inside):
        prev = inside[k - 1][2] if k > 0 else None
        nxt = inside[k + 1][2] if k + 1 < len(inside) else None
        if (on and prev is not True) or (not on and nxt is not False):
            kept.append((t, on))
    spans = [(start, kept[0][0], not kept[0][1])]
    for k, (t, on) in enumerate(kept):
        spans.append((t, kept[k + 1][0] if k + 1 < len(kept) else end, on))
    online = sum((b - a for a, b, on in spans if on), zero)
    offline = max([b - a for a, b, on in spans if not on] or [zero])
    return online, offline


def test_daily_availability_matches_brute_force(spark):
    rng = random.Random(7)
    days = [dt.date(2024, 5, d) for d in range(1, 6)]
    day_start = {d: dt.datetime(d.year, d.month, d.day, tzinfo=LOCAL) for d in days}
    rows, per_terminal, eid = [], {}, 0
    for term in range(40):
        evs = []
        for _ in range(rng.randint(0, 12)):
            eid += 1
            hour = rng.choice([rng.randint(-30, 5 * 24), rng.randint(0, 48)])
            t = day_start[days[0]] + dt.timedelta(hours=hour)
            online = rng.random() < 0.5
            evs.append((t, eid, online))
            rows.append((f"T{term:02d}", t.astimezone(dt.timezone.utc), eid, online))
        per_terminal[f"T{term:02d}"] = evs
    links = spark.createDataFrame(rows, "terminal_id string, ts timestamp, event_id bigint, online boolean")
    got = {
        (r.terminal_id, r.day): (round(r.online_hours, 6), round(r.longest_offline_hours, 6))
        for r in A.daily_terminal_availability(links, (str(days[0]), str(days[-1]))).collect()
    }
    want = {}
    for term, evs in per_terminal.items():
        for d in days:
            start, end = day_start[d], day_start[d] + dt.timedelta(days=1)
            res = _brute_availability(evs, start, end)
            if res is not None:
                want[(term, d)] = tuple(round(x.total_seconds() / 3600, 6) for x in res)
    assert got == want


def test_weekly_availability_across_day_chunks_matches_brute_force(spark):
    rng = random.Random(11)
    monday = dt.datetime(2024, 4, 29, tzinfo=LOCAL)
    rows, per_terminal, eid = [], {}, 0
    for term in range(30):
        evs = []
        for _ in range(rng.randint(0, 20)):
            eid += 1
            t = monday + dt.timedelta(hours=rng.randint(-20, 14 * 24 - 1), minutes=rng.choice([0, 30]))
            online = rng.random() < 0.6
            evs.append((t, eid, online))
            rows.append((f"W{term:02d}", t.astimezone(dt.timezone.utc), eid, online))
        per_terminal[f"W{term:02d}"] = evs
    links = spark.createDataFrame(rows, "terminal_id string, ts timestamp, event_id bigint, online boolean")
    got = {
        (r.terminal_id, str(r.pstart)): (round(r.online_hours, 6), round(r.longest_offline_hours, 6))
        for r in A.terminal_availability(links, "week", ("2024-04-29", "2024-05-12")).collect()
    }
    want = {}
    for term, evs in per_terminal.items():
        for w in range(2):
            start = monday + dt.timedelta(days=7 * w)
            res = _brute_availability(evs, start, start + dt.timedelta(days=7))
            if res is not None:
                want[(term, str(start.date()))] = tuple(round(x.total_seconds() / 3600, 6) for x in res)
    assert got == want
