"""SQL fragments shared by the DuckDB statements of the reports' expected results.

The queries run on DuckDB over the raw tables, registered as views under the
table names; they state each report's result independently of the Spark plans.
"""

# Local (UTC+8) date and month key of an instant, via epoch microseconds.
LOCAL_DATE = "(DATE '1970-01-01' + CAST(floor((epoch_us({ts}) + 28800000000) / 86400000000) AS INTEGER))"
MONTH_KEY = "strftime(" + LOCAL_DATE + ", '%Y%m')"

# Every (unit, ancestor) pair of the organisation tree, the unit itself at depth 0.
CLOSURE = """
closure(org_id, ancestor_id, depth, ancestor_level) AS (
    SELECT org_id, org_id, 0, level FROM org_units
    UNION ALL
    SELECT w.org_id, p.org_id, w.depth + 1, p.level
    FROM closure w
    JOIN org_units c ON w.ancestor_id = c.org_id
    JOIN org_units p ON c.parent_id = p.org_id
)"""

OUTAGE_CLASS = """CASE WHEN category = '2' THEN 1
         WHEN category = '1' AND plan_flag = '1' THEN 2
         WHEN category = '1' AND plan_flag = '2' THEN 3 ELSE 0 END"""

CLEAN_DURATION = "CASE WHEN duration IS NULL OR isnan(duration) OR duration < 0 THEN NULL ELSE duration END"


def local_date(ts: str) -> str:
    return LOCAL_DATE.format(ts=ts)


def month_key(ts: str) -> str:
    return MONTH_KEY.format(ts=ts)


def dedup(table: str, key: str = "event_id") -> str:
    """The table with one row per key (rows sharing the key are copies)."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"


def credited(facts: str, unit_col: str, levels: str | None = None, crew_col: str | None = None) -> str:
    """Facts expanded to the units that count them, as column unit_id.

    Needs the CLOSURE CTE in scope. Unknown or NULL units count at the root.
    """
    level_ok = "TRUE" if levels is None else f"cl.ancestor_level IN ({levels})"
    if crew_col is not None and levels is None:
        level_ok = "cl.ancestor_level <> 8"
    parts = [
        f"""SELECT f.*, COALESCE(cl.ancestor_id, '6400000000') AS unit_id
        FROM {facts} f LEFT JOIN closure cl ON f.{unit_col} = cl.org_id
        WHERE cl.org_id IS NULL OR {level_ok}"""
    ]
    if crew_col is not None:
        parts.append(
            f"""SELECT f.*, u.org_id AS unit_id FROM {facts} f
            JOIN org_units u ON f.{crew_col} = u.org_id AND u.level = 8"""
        )
    return "(" + " UNION ALL ".join(parts) + ")"
