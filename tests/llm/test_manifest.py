import hashlib

import pytest
from pyspark.sql import functions as F

from gridmetrics.llm.manifest import merkle_manifest
from tests.llm.rows import ODD, documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*(row[c] for c in ("doc_id", "source", "lang", "n_chars")), text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root of a tree, and for each leaf the digests before and after it on every level."""
    paths, below = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        parents, covered = [], []
        for at in range(0, len(leaves), 16):
            run = leaves[at : at + 16]
            for k in range(len(run)):
                for own in below[at + k]:
                    paths[own].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest(*run))
            covered.append(sum(below[at : at + 16], []))
        leaves, below = parents, covered
    return leaves[0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda source: (source is not None, (source or "").encode()))
    trees = []
    for source in order:
        own = sorted(sources[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees.append((own, *tree([leaf(r, r["text"]) for r in own])))
    root, tops = tree([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, paths), top in zip(trees, tops, strict=True):
        for row, path in zip(own, paths, strict=True):
            folded = leaf(row, row["received"])
            for before, after in path + top:
                folded = digest(before, folded, after)
            siblings = "".join(before + after for before, after in path + top)
            found.append((row["doc_id"], leaf(row, row["text"]), subroot, root, siblings, folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [[1], [2], [17, 1], [300, 16, 1, 40], [1] * 20], ids=str)
def test_equals_trees_built_in_one_piece(spark, sizes):
    texts = {k: f"Text {k}" for k in range(sum(sizes))}
    sources = F.lit([f"é{s}" if s else "" for s, n in enumerate(sizes) for _ in range(n)])
    rows = documents(spark, texts).withColumn("source", F.nullif(sources[F.col("doc_id")], F.lit("")))
    rows = rows.withColumn("received", F.when(F.col("doc_id") % 3 == 1, F.lower("text")).otherwise(F.col("text")))
    found = merkle_manifest(rows, "received").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows.collect())


def test_odd_and_repeated_rows_are_leaves_like_others(spark):
    rows = documents(spark, {**ODD, None: "without id"})
    rows = rows.unionByName(rows).withColumn("received", F.col("text")).withColumn("lang", F.lit(None).cast("string"))
    found = merkle_manifest(rows, "received")
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows.collect())
    assert found.where("not verified").count() == 0
    assert merkle_manifest(rows.limit(0)).collect() == []


def test_climbs_with_more_rows_than_recursive_queries_return(spark):
    before = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", 3)
    try:
        assert merkle_manifest(documents(spark, {k: "same" for k in range(100)})).where("verified").count() == 100
        assert spark.conf.get("spark.sql.cteRecursionRowLimit") == "3"
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", before)
