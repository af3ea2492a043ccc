from pyspark.sql import functions as F

from gridmetrics.operators.rollups import roll_up_entities

TREE = [("r", 3, None), ("a", 4, "r"), ("b", 4, "r"), ("a1", 5, "a"), ("a2", 5, "a")]


def test_strays_count_once_where_their_places_meet(spark):
    orgs = spark.createDataFrame(TREE, "org_id string, level int, parent_id string")
    # x stays in one unit, y moves within a, z between a1 and b; one row has no id and one no unit
    rows = [("x", "a1"), ("x", "a1"), ("y", "a1"), ("y", "a2"), ("z", "a1"), ("z", "b"), (None, "b"), (None, "b"), ("x2", None)]
    facts = spark.createDataFrame([(1, *row) for row in rows], "day int, entity string, own string")
    found = roll_up_entities(
        facts, orgs, ["day"], "entity", ["own"], {"n": F.lit(1)}, {"affected": ("n", 1), "repeated": ("n", 2)}, unit_col="own", root="r"
    )
    assert {r["unit_id"]: (r["n"], r["affected"], r["repeated"]) for r in found.collect()} == {
        "a1": (4, 3, 1),
        "a2": (1, 1, 0),
        "b": (3, 1, 0),
        "a": (5, 3, 2),
        "r": (9, 4, 3),
    }
