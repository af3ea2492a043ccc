from itertools import combinations

import numpy as np
import xxhash

from gridmetrics.llm import near_duplicates as near
from tests.llm.rows import ODD, documents, words


def expected(texts):
    """Fingerprints and components by comparing all pairs."""
    prints = {}
    for key, text in texts.items():
        own = near.shingle_hashes(text, 3)
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))
    component = {key: key for key in texts}
    for _ in texts:
        for a, b in combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                component[a] = component[b] = min(component[a], component[b])
    return {key: (prints[key], component[key]) for key in texts}


def test_shingles_keep_repeats_and_short_texts():
    assert near.shingle_hashes("A b B", 3) == [xxhash.xxh64_intdigest("a b b".encode(), 42)]
    assert len(near.shingle_hashes("x x x x x", 3)) == 3
    assert near.shingle_hashes(" \n", 3) == []


def test_masks_hide_every_pair_of_bits():
    masks = near.covering_masks(2)
    for i, j in combinations(range(64), 2):
        assert any(not mask >> i & 1 and not mask >> j & 1 for mask in masks)


def test_links_equal_all_pairs(spark):
    texts = dict(ODD)
    for k in range(60):
        base = words(300, k % 12)
        texts[100 + k] = base if k < 24 else " ".join([*base.split()[: 300 - k // 12], "end"])
    found = near.near_duplicates(documents(spark, texts)).collect()
    got = {r["doc_id"]: (int(np.int64(r["fingerprint"]).astype(np.uint64)), r["component_id"]) for r in found}
    assert got == expected(texts)


def test_near_fingerprints_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    prints += [p ^ 1 << int(a) ^ 1 << int(b) for p, a, b in zip(prints, rng.integers(0, 63, 40), rng.integers(0, 63, 40))]
    groups = spark.createDataFrame([(p, k) for k, p in enumerate(dict.fromkeys(prints))], "fingerprint long, first long")
    links = {(r["a"], r["b"]) for r in near.near_fingerprint_links(groups, 2).collect()}
    component = list(range(groups.count()))
    for _ in range(5):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    own = list(dict.fromkeys(prints))
    for a, b in combinations(range(len(own)), 2):
        if (own[a] ^ own[b]).bit_count() <= 2:
            assert component[a] == component[b]
    assert all((own[a] ^ own[b]).bit_count() <= 2 for a, b in links)


def test_one_document_of_each_group_stays(spark):
    texts = {3: words(90, 1), 5: words(90, 1), 8: words(90, 2), 9: None}
    kept = near.keep_one_per_group(spark, documents(spark, texts), "")
    assert kept.columns == documents(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 8, 9]
    assert near.near_duplicates(documents(spark, texts).limit(0)).collect() == []


def test_repeated_rows_of_the_kept_document_become_one(spark):
    rows = documents(spark, {3: words(90, 1), 5: words(90, 1), 8: words(90, 2), None: words(90, 3)})
    kept = near.keep_one_per_group(spark, rows.unionByName(rows).unionByName(rows.where("doc_id = 3")), "")
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 3, 8]
