"""Declared schemas of the raw operational extracts.

Every reader applies these on read, so that ids stay strings, channel ids stay
decimals and timestamps are instants, whatever a file's writer chose.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STEP = "struct<code:string,step_at:timestamp,recorded_at:timestamp,note:string>"
_ACK = "struct<success:int,interface:string,started_at:timestamp,acked_at:timestamp>"
_DISPATCH = (
    "struct<team_id:string,team_name:string,leader:string,contact:string,"
    "voided:string,member_crew_ids:array<string>>"
)

DDL = {
    "org_units": "org_id string, name string, level int, parent_id string, parent_name string",
    "feeder_lines": (
        "line_id string, line_name string, org_id string, crew_id string, area string, "
        "line_class int, construction int, length_km double, configured int, "
        "supply_radius_m double, trunk boolean"
    ),
    "transformers": (
        "transformer_id string, zone_id bigint, org_id string, crew_id string, line_id string, "
        "kind string, area string, capacity_kva double, rated_kva double, mount string, "
        "publication string, ownership string, state string, use_code string, voltage string, "
        "monitor_mode string, transformer_type string"
    ),
    "field_devices": (
        "device_id string, device_type string, device_name string, channel_id decimal(38,0), "
        "signal_id string, terminal_id string, line_id string, org_id string, crew_id string, "
        "area string, in_scope string, role string"
    ),
    "meter_points": (
        "meter_point_id string, customer_id string, customer_no string, customer_name string, "
        "address string, zone_id bigint, transformer_id string, status string, usage string"
    ),
    "outage_records": (
        "event_id bigint, day date, scope string, transformer_id string, line_id string, "
        "org_id string, crew_id string, notice_id string, off_at timestamp, on_at timestamp, "
        "duration double, category string, plan_flag string, valid string, onoff string"
    ),
    "customer_outages": (
        "event_id bigint, day date, customer_no string, transformer_id string, org_id string, "
        "crew_id string, off_at timestamp, on_at timestamp, duration double"
    ),
    "scada_events": (
        "event_id bigint, day date, source string, channel_id decimal(38,0), device_id string, "
        "ts timestamp, status int, message string"
    ),
    "load_curves": "day date, zone_id bigint, channel string, readings array<double>",
    "transformer_alarms": (
        "event_id bigint, day date, occurred_on date, transformer_id string, org_id string, "
        "transformer_type string, kind string, code string, load_rate double"
    ),
    "fault_cause_codes": "code_id bigint, code string, name string, parent_id bigint, class string, active string",
    "repair_tickets": (
        "ticket_id string, org_id string, crew_id string, source string, impact string, "
        "status string, site_class int, cause string, auto_intake string, outage_id string, "
        "description string, reported_at timestamp, registered_at timestamp, "
        "notified_at timestamp, arrived_at timestamp, repaired_at timestamp, "
        f"closed_at timestamp, customer_nos array<string>, steps array<{_STEP}>, "
        f"acks array<{_ACK}>, dispatches array<{_DISPATCH}>"
    ),
    "crew_tasks": (
        "task_id string, kind string, crew_id string, status string, title string, "
        "scheduled_at timestamp"
    ),
}


def schema(name: str) -> T.StructType:
    """The declared StructType of a raw table (needs an active Spark session)."""
    return T.StructType.fromDDL(DDL[name])
