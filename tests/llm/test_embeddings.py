import numpy as np
import pytest

from gridmetrics.llm import embeddings as near

SCHEMA = "vec_id long, embedding array<float>, label int, first string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)


def expected(rows):
    """Links and components by comparing all pairs."""
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and None not in r[1]]
    usable = sorted((r for r in usable if np.isfinite(r[1]).all() and any(r[1])), key=lambda r: r[0])
    found = {row[0]: (0, row[0]) for row in rows}
    for length in {len(r[1]) for r in usable}:
        own = [r for r in usable if len(r[1]) == length]
        vectors = np.array([r[1] for r in own], dtype=np.float32).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        labels = np.array([r[2] for r in own])
        linked = (vectors @ vectors.T >= near.LEAST_COSINE) & (labels[:, None] == labels)
        np.fill_diagonal(linked, False)
        root = np.arange(len(own))
        near.unite(root, *np.nonzero(linked))
        found |= {r[0]: (int(n), own[k][0]) for r, n, k in zip(own, linked.sum(1), root, strict=True)}
    return found


def pairs_at(cosine, count, seed=0, size=64):
    """Random vectors, each followed by one with just this cosine."""
    chance = np.random.default_rng(seed)
    first = near.unit(chance.normal(size=(count, size)))
    other = chance.normal(size=first.shape)
    other = near.unit(other - (other * first).sum(1, keepdims=True) * first)
    return np.stack([first, cosine * first + np.sqrt(1 - cosine**2) * other], axis=1).reshape(-1, size)


def got(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near.near_embeddings(df).collect()}


@pytest.mark.parametrize("cosine,least", [(0.931, 0.95), (0.95, 0.97), (0.99, 0.99)])
def test_recall_against_all_pairs(spark, cosine, least, monkeypatch):
    monkeypatch.setattr(near, "LEAST_LISTS", 64)
    rows = [(k, v.tolist(), k // 2 % 3) for k, v in enumerate(pairs_at(cosine, 3_000))]
    found, want = got(table(spark, rows)), expected(rows)
    assert sum(n for n, _ in want.values()) == 6_000
    assert all(found[key][0] <= want[key][0] for key in want)
    assert sum(n for n, _ in found.values()) >= least * 6_000


def test_large_groups_and_long_lists(spark, monkeypatch):
    """A third of the rows are copies or near copies of one vector, and lists are cut into many blocks."""
    monkeypatch.setattr(near, "BLOCK", 100)
    chance = np.random.default_rng(1)
    base = near.unit(chance.normal(size=(1, 32)))
    copies = np.repeat(base, 200, axis=0)
    close = near.unit(base + 0.02 * chance.normal(size=(300, 32)))
    others = near.unit(chance.normal(size=(1_000, 32)))
    rows = [(k, v.tolist(), 1) for k, v in enumerate(np.concatenate([others, copies, close]))]
    assert got(table(spark, rows)) == expected(rows)


def test_odd_rows_link_with_nothing(spark):
    ones = [1.0] * 16
    rows = [
        (1, ones, 0), (2, ones, 0), (3, [2.0] * 16, 0), (4, ones, 1), (5, ones, None), (6, None, 0), (7, [], 0),
        (8, [0.0] * 16, 0), (9, [None, *ones[1:]], 0), (10, [float("nan"), *ones[1:]], 0), (11, [float("inf"), *ones[1:]], 0),
        (12, [1.0] * 3, 0), (13, [3.0] * 3, 0), (14, [1e-30] * 16, 0), (15, [1e30] * 16, 0),
    ]
    found = got(table(spark, rows))
    assert found == expected(rows)
    assert found[1] == (4, 1) and found[13] == (1, 12) and found[5] == (0, 5)
    assert got(table(spark, [(None, ones, 0), (3, ones, 0)])) == {None: (0, None), 3: (0, 3)}
    assert got(table(spark, rows).limit(0)) == {}
