"""Hand-worked cases on tiny tables built here; all ids, times and codes are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from gridmetrics.operators.hierarchy import credit_units
from gridmetrics.plans import automation as A
from gridmetrics.plans import benchmark as B
from gridmetrics.plans import reliability as R
from gridmetrics.plans import workorders as W
from gridmetrics.sources.schemas import DDL

UTC = dt.timezone.utc
LOCAL = dt.timezone(dt.timedelta(hours=8))
DAY = dt.date(2024, 3, 10)
START = dt.datetime(2024, 3, 10, tzinfo=LOCAL)


def at(hours: float) -> dt.datetime:
    return (START + dt.timedelta(hours=hours)).astimezone(UTC)


def local(h: int, m: int) -> dt.datetime:
    return dt.datetime(2024, 3, 10, h, m, tzinfo=LOCAL).astimezone(UTC)


def test_availability_cases(spark):
    events = {
        "A": [(2, True), (10, False), (14, True)],
        "B": [(6, False)],
        "C": [(2, True), (3, True), (8, False), (10, False), (20, True)],
        "D": [(3, False), (5, False)],
        "E": [(-5, True)],
        "F": [(-5, False)],
        "G": [(-5, True), (30, False)],
    }
    rows, eid = [], 0
    for term, evs in events.items():
        for h, online in evs:
            eid += 1
            rows.append((term, at(h), eid, online))
    links = spark.createDataFrame(rows, "terminal_id string, ts timestamp, event_id bigint, online boolean")
    got = {
        r.terminal_id: (round(r.online_hours, 6), round(r.longest_offline_hours, 6))
        for r in A.daily_terminal_availability(links, (str(DAY), str(DAY))).collect()
    }
    assert got == {
        "A": (18, 4), "B": (6, 18), "C": (12, 10), "D": (5, 19), "E": (24, 0), "F": (0, 24), "G": (24, 0),
    }


def _signal_events(spark):
    # one made-up breaker signal with three changes and four sequence-of-events records
    def ev(eid, source, status, ts, msg):
        return (eid, DAY, source, None, "SIG1", ts, status, msg)

    rows = [
        ev(1, "signal_change", 1, local(10, 0), "站 线 1号开关 分闸"),
        ev(2, "signal_change", 1, local(12, 0), "站 线 1号开关 分闸"),
        ev(3, "signal_change", 1, local(14, 0), "站 线 1号开关 分闸"),
        ev(11, "soe", 0, local(9, 58), "站 线 1号开关 分闸(SOE)"),
        ev(12, "soe", 0, local(10, 5), "站 线 1号开关 分闸(SOE)"),
        ev(13, "soe", 0, local(12, 15), "站 线 1号开关 分闸(SOE)"),
        ev(14, "soe", 0, local(14, 10), "站 线 1号开关 分闸(SOE)"),
        ev(14, "soe", 0, local(14, 10), "站 线 1号开关 分闸(SOE)"),
    ]
    events = spark.createDataFrame(rows, DDL["scada_events"])
    devices = spark.createDataFrame(
        [("BRK1", "breaker", "b", None, "SIG1", None, "L1", "U1", "C1", "0", "1", None)], DDL["field_devices"]
    )
    return events, devices


def test_signal_matching_per_change_and_per_signal(spark):
    events, devices = _signal_events(spark)
    per_change = {r.change_event_id: r.soe_event_id for r in A.signal_soe_match_per_change(events, devices).collect()}
    assert per_change == {1: 11, 2: None, 3: 14}
    per_signal = A.signal_soe_match_per_signal(events, devices).collect()
    assert [(r.change_event_id, r.matched, r.soe_action) for r in per_signal] == [(2, False, None)]


def test_outage_classes_and_totals(spark):
    base = dict(scope="transformer", transformer_id="T1", line_id="L1", org_id="U1", crew_id="C1", notice_id=None,
                off_at=at(1), on_at=at(2), onoff="0")
    cases = [("2", "1", "1", 2.0), ("2", "2", "1", 1.0), ("1", "1", "1", 4.0), ("1", "2", "1", 0.5),
             ("3", None, "1", 1.0), ("2", "1", "0", 9.0)]
    rows = []
    for i, (cat, plan, valid, dur) in enumerate(cases):
        rows.append(dict(base, event_id=i, day=DAY, duration=dur, category=cat, plan_flag=plan, valid=valid))
    cols = [c.split()[0] for c in DDL["outage_records"].split(", ")]
    outages = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], DDL["outage_records"])
    register = spark.createDataFrame([("T1", "0", 100.0)], "transformer_id string, area string, capacity_kva double")
    classified = {r.event_id: (r["class"], r.lost_energy) for r in R.classify_outages(outages, register).collect()}
    assert classified == {0: (1, 160.0), 1: (1, 80.0), 2: (2, 320.0), 3: (3, 40.0), 4: (0, 80.0)}
    t = R.transformer_outage_totals(R.classify_outages(outages, register)).first()
    assert (t.total_count, t.count_1, t.hours_1, t.energy_1) == (5, 2, 3.0, 240.0)


def test_roll_up_counts_a_county_without_crews_in_its_city(spark):
    # a made-up tree: province P, city X, counties Y (with crew K) and Z (no crew)
    orgs = spark.createDataFrame(
        [("P", "p", 3, None, None), ("X", "x", 4, "P", "p"), ("Y", "y", 5, "X", "x"),
         ("Z", "z", 5, "X", "x"), ("K", "k", 8, "Y", "y")],
        DDL["org_units"],
    )
    facts = spark.createDataFrame([("X",), ("Y",), ("Z",), ("K",), ("nowhere",)], "org_id string")
    counts = {r.unit_id: r["count"] for r in credit_units(facts, orgs, "org_id", root="P").groupBy("unit_id").count().collect()}
    assert counts == {"K": 1, "Y": 2, "Z": 1, "X": 4, "P": 5}


def test_ticket_timeline_and_service_levels(spark):
    # a made-up repair ticket with two acknowledgements
    ticket = {
        "ticket_id": "TK1", "org_id": "U1", "crew_id": "C1", "source": "04", "impact": "01", "status": "12",
        "site_class": 1, "cause": None, "auto_intake": "0", "outage_id": None, "description": "d",
        "reported_at": local(16, 0), "registered_at": local(16, 2), "notified_at": local(16, 10),
        "arrived_at": local(16, 45), "repaired_at": local(18, 10), "closed_at": local(18, 32),
        "customer_nos": [], "steps": [],
        "acks": [(1, "CMS003", local(16, 2), local(16, 3)), (1, "CMS003", local(16, 2), local(16, 6))],
        "dispatches": [],
    }
    cols = ["ticket_id", "org_id", "crew_id", "source", "impact", "status", "site_class", "cause", "auto_intake",
            "outage_id", "description", "reported_at", "registered_at", "notified_at", "arrived_at", "repaired_at",
            "closed_at", "customer_nos", "steps", "acks", "dispatches"]
    tickets = spark.createDataFrame([tuple(ticket[c] for c in cols)], DDL["repair_tickets"])
    t = W.ticket_timeline(tickets).first()
    got = [round(x, 6) for x in (t.arrive_min, t.ack_min, t.close_min, t.notice_repair_min, t.arrive_repair_min, t.report_repair_min)]
    assert got == [45, 4, 150, 120, 85, 130]
    s = W.ticket_sla(tickets).first()
    assert (s.ack_late, s.arrive_late, s.night, s.intake_mode) == (True, False, True, 302)
    summary = W.repair_summary(tickets).first()
    assert summary.late_arrivals == 1 and summary.late_acks == 1


def test_alarm_scores(spark):
    # ten made-up in-service public transformers under one county
    orgs = spark.createDataFrame([("P", "p", 3, None, None), ("Y", "y", 5, "P", "p"), ("K", "k", 8, "Y", "y")],
                                 DDL["org_units"])
    tx_rows = [(f"T{i}", i, "Y", "K", "L1", "01", "0", 100.0, 100.0, "pole", "发布", "01", "20", "03", "21", "01", "1")
               for i in range(10)]
    transformers = spark.createDataFrame(tx_rows, DDL["transformers"])
    d = dt.date(2024, 12, 22)
    alarms = [("overload", "00130", 160.0, "T0"), ("alarm", "00139", None, "T1"), ("alarm", "00139", None, "T2"),
              ("alarm", "00112", None, "T3"), ("alarm", "00112", None, "T4"), ("alarm", "00110", None, "T5"),
              ("alarm", "00111", None, "T6"), ("alarm", "00111", None, "T7")]
    alarm_rows = [(i, d, d, t, "Y", "1", kind, code, rate) for i, (kind, code, rate, t) in enumerate(alarms)]
    al = spark.createDataFrame(alarm_rows, DDL["transformer_alarms"])
    row = B.alarm_scores(al, transformers, orgs, ("2024-12-22", "2024-12-22")).where(
        (F.col("unit_id") == "Y") & (F.col("area_code") == 1)
    ).first()
    assert (row.severe, row.heavy, row.overloaded, row.n_transformers) == (1, 2, 1, 10)
    assert [round(x, 6) for x in (row.load_score, row.balance_score, row.voltage_score, row.composite)] == [84, 80, 79, 81.8]


@pytest.mark.parametrize("message,third,last", [
    ("a b 控合成功 d", "控合成功", "d"),
    ("a b 控合成功   ", "控合成功", "控合成功"),
    (" a b c", "b", "c"),
    ("a b", None, "b"),
])
def test_tokens(spark, message, third, last):
    from gridmetrics.functions.text import last_token, token

    r = spark.createDataFrame([(message,)], "m string").select(token("m", 3).alias("t"), last_token("m").alias("l")).first()
    assert (r.t, r.l) == (third, last)


def test_matches_across_an_hour_boundary(spark):
    # made-up events: pairs straddling 11:00 and 12:00 local, and one record just too far
    def ev(eid, source, status, ts):
        msg = "站 线 1号开关 合闸" if source == "signal_change" else "站 线 1号开关 合闸(SOE)"
        return (eid, DAY, source, None, "SIG1", ts, status, msg)

    rows = [
        ev(1, "signal_change", 2, local(10, 59)), ev(11, "soe", 1, local(11, 5)),
        ev(2, "signal_change", 2, local(12, 1)), ev(12, "soe", 1, local(11, 50)),
        ev(3, "signal_change", 2, local(13, 30)), ev(13, "soe", 1, local(13, 45)),
    ]
    events = spark.createDataFrame(rows, DDL["scada_events"])
    devices = spark.createDataFrame(
        [("BRK1", "breaker", "b", None, "SIG1", None, "L1", "U1", "C1", "0", "1", None)], DDL["field_devices"]
    )
    got = {r.change_event_id: r.soe_event_id for r in A.signal_soe_match_per_change(events, devices).collect()}
    assert got == {1: 11, 2: 12, 3: None}


def test_ticket_cause_category(spark):
    # a made-up fault-cause dictionary: two top-level causes, children, an inactive and a foreign entry
    codes = spark.createDataFrame(
        [("1", "E", "-1", "500001", "1"), ("2", "E1", "1", "500001", "1"), ("3", "W", "-1", "500001", "1"),
         ("4", "W7", "3", "500001", "1"), ("5", "X1", "1", "500001", "0"), ("6", "E1", "9", "600000", "1")],
        "code_id string, code string, parent_id string, class string, active string",
    )
    base = {c: None for c in DDL["repair_tickets"].split(", ")}
    cols = [c.split()[0] for c in DDL["repair_tickets"].split(", ")]
    rows = []
    for tid, cause in (("T1", "E1"), ("T2", "W"), ("T3", "X1"), ("T4", None)):
        r = {c: None for c in cols}
        r.update(ticket_id=tid, source="04", cause=cause, customer_nos=[], steps=[], acks=[], dispatches=[])
        rows.append(tuple(r[c] for c in cols))
    tickets = spark.createDataFrame(rows, DDL["repair_tickets"])
    got = {r.ticket_id: r.cause_category for r in W.ticket_cause_category(tickets, codes).collect()}
    assert got == {"T1": "E", "T2": "W", "T3": None, "T4": None}


def test_ticket_detail_of_two_tickets(spark):
    def rows(table, *values):
        schema = spark.createDataFrame([], DDL[table]).schema
        empty = dict.fromkeys(schema.names)
        return spark.createDataFrame([tuple((empty | value).values()) for value in values], schema)

    def dispatch(team, voided, *crews):
        return {"team_id": team, "voided": voided, "member_crew_ids": list(crews)}

    def step(code, moment, note=None):
        return {"code": code, "step_at": moment, "note": note}

    def ack(moment, success=1):
        return {"success": success, "interface": "CMS003", "acked_at": moment}

    lists = {"customer_nos": [], "steps": [], "acks": [], "dispatches": []}
    tickets = rows(
        "repair_tickets",
        lists | {
            "ticket_id": "T1", "source": "04", "status": "12", "site_class": 1, "cause": "0102", "outage_id": "N1", "auto_intake": "1",
            "reported_at": local(9, 0), "registered_at": local(9, 10), "notified_at": local(9, 20), "arrived_at": local(10, 0),
            "repaired_at": local(11, 30), "closed_at": local(12, 10), "customer_nos": ["C1", "C2", "C1", "C9"],
            "steps": [step("03", local(9, 15)), step("05", local(10, 5)), step("07", local(10, 10), "first"), step("07", local(11, 0), "last")],
            "acks": [ack(local(9, 12)), ack(local(9, 14)), ack(local(9, 50), 0)],
            "dispatches": [dispatch("B", "F", "k2", None, "k1"), dispatch("A", "F", "k1"), dispatch("C", "T", "k9")],
        },
        lists | {"ticket_id": "T2", "source": "88", "status": "01", "cause": "none", "registered_at": local(8, 0)},
        lists | {"ticket_id": "T3", "source": "01"},
    )
    points = rows("meter_points", {"meter_point_id": "1", "customer_no": "C1"}, {"meter_point_id": "2", "customer_no": "C1"}, {"meter_point_id": "3", "customer_no": "C2"})
    outages = rows("outage_records", *({"event_id": k, "notice_id": "N1", "transformer_id": t} for k, t in enumerate(["x", "x", "y", "z"])))
    transformers = rows("transformers", *({"transformer_id": t, "use_code": u} for t, u in (("x", "01"), ("y", "03"), ("z", "03"))))
    codes = rows(
        "fault_cause_codes",
        {"code_id": 1, "code": "01", "parent_id": -1, "class": "500001", "active": "1"},
        {"code_id": 2, "code": "0102", "parent_id": 1, "class": "500001", "active": "1"},
        {"code_id": 3, "code": "0102", "parent_id": -1, "class": "9", "active": "1"},
    )
    found = {r["ticket_id"]: r.asDict() for r in W.repair_ticket_detail(tickets, points, outages, transformers, codes).collect()}
    assert found.keys() == {"T1", "T2"}
    first, second = found["T1"], found["T2"]
    assert {k: first[k] for k in (
        "registration_day", "reassigned", "work_note", "arrive_min", "ack_min", "close_min", "notice_repair_min", "arrive_repair_min",
        "report_repair_min", "dispatch_min", "status_code", "stage", "team_ids", "crew_ids", "team_count", "customer_rows",
        "dedicated_transformers", "public_transformers", "registered_customers", "cause_category", "ack_late", "arrive_late", "intake_mode",
    )} == {
        "registration_day": DAY, "reassigned": False, "work_note": "last", "arrive_min": 60, "ack_min": 4, "close_min": 180,
        "notice_repair_min": 130, "arrive_repair_min": 90, "report_repair_min": 150, "dispatch_min": 5, "status_code": "02", "stage": 104,
        "team_ids": ["A", "B"], "crew_ids": ["k1", "k2"], "team_count": 2, "customer_rows": 4, "dedicated_transformers": 1,
        "public_transformers": 2, "registered_customers": 2, "cause_category": "01", "ack_late": True, "arrive_late": True, "intake_mode": 301,
    }
    assert (second["stage"], second["status_code"], second["team_ids"], second["cause_category"]) == (100, "01", None, None)
    assert (second["registered_customers"], second["dedicated_transformers"], second["intake_mode"]) == (0, None, 302)
