"""Merkle manifest of a corpus: one root digest for all documents, and a proof for each of them.

Documents are the leaves of one tree per source, and the sources' roots are the
leaves of a tree on top. Every run of FAN_OUT neighbours becomes one node. The
levels are kept as rows that name their parent, so a recursive query can climb
from every leaf to the root, collecting siblings and folding the digest of the
text that was received. A text that was changed folds into another root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmetrics.llm.tables import stored

#: Neighbouring nodes that have one parent.
FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = "top"

CLIMB = """
WITH RECURSIVE climb(start, node, lane, folded, siblings, subroot) AS (
  SELECT node, node, lane, folded, X'', subroot FROM {runs}
  UNION ALL
  SELECT climb.start, up.parent, climb.lane,
         transform(folded, digest -> sha2(concat(up.before, digest, up.after), 256)),
         concat(siblings, unhex(concat(up.before, up.after))), coalesce(climb.subroot, up.subroot)
  FROM climb JOIN {links} up ON climb.node = up.node AND climb.lane = up.lane)
SELECT start, folded, lower(hex(siblings)) AS siblings, coalesce(subroot, {root}) AS subroot FROM climb WHERE node = {top}
"""


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows look alike."""
    values = (F.col(c).cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """`rows` with `place`, their position in their group from 0, and `part`, an ascending number of a stretch of rows.

    Rows are sorted in stretches over the whole cluster, and a stretch begins to count where
    the one before it ends. So a group of any size is numbered by many tasks.
    """
    keys = [F.asc_nulls_first(c) for c in order]
    ranges = stored(
        rows.repartitionByRange(F.asc_nulls_first(group), *keys).withColumn("part", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy(group, "part")
        .count()
        .select(F.col(group).alias("_group"), F.col("part").alias("_part"), F.sum("count").over(earlier).alias("_before"))
    )
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*keys)) - 1
    return (
        ranges.withColumn("place", place)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
        .withColumn("place", F.col("place") + F.coalesce("_before", F.lit(0)))
        .drop("_group", "_part", "_before")
    )


def _in_runs(nodes: DataFrame, *columns: str) -> DataFrame:
    """One row per FAN_OUT neighbours; `alone` tells that a tree has no other node on this level."""
    runs = nodes.groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("place", *columns))).alias("members"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return runs.withColumn("alone", (F.col("run") == 0) & (F.size("members") == 1))


def _node(height: int) -> Column:
    return F.concat_ws("/", "tree", F.lit(height), "run")


def grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over `nodes` up to their roots.

    Returns the links (node, parent, before, after, low, high, subroot) of every
    level, with the digests of the siblings on both sides, and the roots.
    """
    links, roots = [], []
    while not roots or not nodes.isEmpty():
        runs = stored(_in_runs(nodes, "node", "digest", "low", "high", "subroot", "source"), "tree-level")
        one = F.col("members")[0]
        roots.append(runs.where("alone").select("tree", *(one[c].alias(c) for c in ("node", "digest", "low", "high", "source"))))
        shared = runs.where("not alone").withColumn("digests", F.col("members.digest"))
        links.append(
            shared.select(_node(height).alias("parent"), "digests", F.posexplode("members").alias("at", "own")).select(
                "own.node",
                "parent",
                F.array_join(F.expr("slice(digests, 1, at)"), "").alias("before"),
                F.array_join(F.expr(f"slice(digests, at + 2, {FAN_OUT})"), "").alias("after"),
                "own.low",
                "own.high",
                "own.subroot",
            )
        )
        nodes = shared.select(
            "tree",
            F.col("run").alias("place"),
            _node(height).alias("node"),
            F.sha2(F.array_join("digests", ""), 256).alias("digest"),
            "low",
            "high",
            F.lit(None).cast("string").alias("subroot"),
            one["source"].alias("source"),
        )
        height += 1
    return links, _all(roots)


def _all(parts: list[DataFrame]) -> DataFrame:
    whole, *others = parts
    for part in others:
        whole = whole.unionByName(part)
    return whole


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Recursive queries stop at a million rows unless told otherwise."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def merkle_manifest(documents: DataFrame, received: str = "text") -> DataFrame:
    """Digests, proof and verdict of every row of `documents` (doc_id, source, lang, n_chars, text).

    The column `received` holds the text to check against the manifest of `text`.
    Returns doc_id, leaf, subroot (of its source), root, siblings (their digests
    from the leaf up, joined), folded_root and verified. Leaves stand by doc_id,
    NULL first, repeated rows side by side; each row is a leaf of its own. NULLs in
    any column are values like others. An empty table gives an empty result.
    """
    leaves = documents.select(
        "doc_id",
        "source",
        leaf_digest(FIELDS).alias("leaf"),
        leaf_digest([*FIELDS[:-1], received]).alias("folded"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = numbered(leaves, "source", ["doc_id", "leaf", "row"]).withColumns(
        {"tree": leaf_digest(["source"]), "low": F.col("part"), "high": F.col("part")}
    )
    # The lowest runs climb as one row each, as their leaves share all siblings further up.
    bottom = stored(_in_runs(leaves, "doc_id", "leaf", "folded", "source"), "leaf-runs")
    digests = F.array_join("members.leaf", "")
    nodes = bottom.select(
        "tree",
        "run",
        "members",
        "alone",
        F.when(F.col("alone"), _node(0)).otherwise(_node(1)).alias("node"),
        F.when(F.col("alone"), F.col("members")[0]["leaf"]).otherwise(F.sha2(digests, 256)).alias("digest"),
        F.col("low").alias("lane"),
    )
    level = nodes.select(
        "tree",
        F.col("run").alias("place"),
        "node",
        "digest",
        F.col("lane").alias("low"),
        F.col("lane").alias("high"),
        F.lit(None).cast("string").alias("subroot"),
        F.col("members")[0]["source"].alias("source"),
    )
    links, subroots = grow(level, 2)
    ordered = numbered(subroots.withColumn("tree", F.lit(TOP)), "tree", ["source"]).withColumn("subroot", F.col("digest"))
    upper, roots = grow(ordered.drop("part"), 1)
    root = roots.first()
    top, digest = (root["node"], root["digest"]) if root else ("", "")

    # A node is stored once for each stretch of leaves below it, so that no join key meets more than one stretch.
    lanes = F.explode(F.sequence("low", "high")).alias("lane")
    links = stored(_all(links + upper).select("node", "parent", "before", "after", "subroot", lanes), "tree-links")
    fold = F.expr(
        f"""transform(members, (own, at) -> if(alone, own.folded, sha2(concat(array_join(slice(members.leaf, 1, at), ''), own.folded,
                                                                         array_join(slice(members.leaf, at + 2, {FAN_OUT}), '')), 256)))"""
    )
    runs = nodes.select("node", "lane", fold.alias("folded"), F.lit(None).cast("string").alias("subroot"))
    with _any_number_of_rows(documents.sparkSession):
        climbed = stored(
            documents.sparkSession.sql(CLIMB, runs=runs, links=links, root=digest, top=top), "climbed"
        )
    others = F.array_join(F.expr("filter(members.leaf, (other, k) -> k <> at)"), "")
    folded = F.col("folded")[F.col("at")]
    joined = climbed.join(nodes.select("node", "members"), F.col("start") == F.col("node"))
    return joined.select("*", F.posexplode("members").alias("at", "own")).select(
        "own.doc_id",
        "own.leaf",
        "subroot",
        F.lit(digest).alias("root"),
        F.concat(others, "siblings").alias("siblings"),
        folded.alias("folded_root"),
        (folded == digest).alias("verified"),
    )
