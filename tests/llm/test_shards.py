from collections import defaultdict

from gridmetrics.llm import shards
from tests.llm.rows import ODD, documents, words


def test_shards_fit_and_cover_each_hash_once(spark):
    texts = ODD | {100 + k: words(1 + k % 37, k) for k in range(400)}
    rows = shards.assign_shards(documents(spark, texts), shard_bytes=5_000).collect()
    sizes, keys = defaultdict(int), defaultdict(set)
    for row in rows:
        assert row["n_bytes"] == len((texts[row["doc_id"]] or "").encode())
        sizes[row["shard"]] += row["n_bytes"]
        keys[row["shard"]].add(row["doc_id"])
    assert len(rows) == len(texts) and len(sizes) > 5
    assert all(size <= 5_000 or len(keys[shard]) == 1 for shard, size in sizes.items())
    assert all(row["shard_size"] == sizes[row["shard"]] for row in rows)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert {r["shard"] for r in shards.assign_shards(documents(spark, texts)).collect()} == {""}
    assert shards.assign_shards(documents(spark, texts).limit(0)).collect() == []
