import random
from collections import Counter

from gridmetrics.llm import decontamination
from tests.llm.rows import ODD, documents, words


def test_copied_and_slightly_changed_items_are_found(spark):
    items = {k: words(30 + 9 * k, 700 + k) for k in range(12)}
    changed = items[9].split()
    changed[50] = "other"
    texts = ODD | {100 + k: f"{words(70 + k, k)} {item.upper()}. {words(40, 50 + k)}" for k, item in items.items()}
    texts |= {200: f"{words(31, 90)} {' '.join(changed)} {words(20, 91)}", 201: words(500, 92), 202: " ".join(items[9].split()[:50])}
    rows = [*items.items(), (None, "a b c d e f"), (50, None), (51, "too short")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = documents(spark, texts).select("doc_id", decontamination.benchmark_passages(benchmark).alias("f")).collect()
    got = {row["doc_id"]: row["f"]["items"] for row in found}
    assert got == dict.fromkeys(ODD, []) | {100 + k: [k] for k in items} | {200: [9], 201: [], 202: []}


def test_exact_copies_of_short_items_are_found():
    """The items and texts are made up."""
    index = decontamination.Benchmark(["Boil the kettle", "三角形の内角の和は何度ですか", " ", words(30, 1)])
    texts = ["First boil\nthe kettle, then wait", "boil the kettles", "問題:三角形の内角の和は何度ですか。答え", None, "", words(30, 1)]
    assert [sorted(own) for own in index.search(texts)] == [[0], [], [1], [], [], [3]]


def test_a_long_benchmark_is_searched_in_parts(spark):
    items = {k: words(40, 300 + k) for k in range(9)}
    texts = ODD | {100 + k: f"{words(30, k)} {items[k]} {items[(k + 4) % 9]}" for k in range(9)}
    benchmark = spark.createDataFrame([*items.items(), *items.items(), (None, "a b c d e f")], "item_id long, text string")
    asked = documents(spark, texts)
    whole, parts = (
        {r["doc_id"]: r["hit"] for r in decontamination.with_passages(asked, benchmark, "hit", held_characters=most).collect()} for most in (10**6, 600)
    )
    assert whole == parts
    assert {k: hit["items"] for k, hit in parts.items()} == dict.fromkeys(ODD, []) | {100 + k: sorted((k, (k + 4) % 9)) for k in range(9)}
    assert decontamination.with_passages(asked, benchmark.limit(0), "hit").where("size(hit.items) > 0").isEmpty()
    assert decontamination.with_passages(asked.limit(0), benchmark, "hit").isEmpty()


def test_equals_a_window_slid_over_every_word():
    """Items with a few changed words, among texts of other words; all are made up."""
    rng = random.Random(4)
    items = [words(rng.randrange(20, 120), 900 + k) for k in range(80)]
    texts = []
    for k, item in enumerate(items):
        copy = item.split()
        for _ in range(k % 4):
            copy[rng.randrange(len(copy))] = "other"
        texts.append(f"{words(rng.randrange(60), k)} {' '.join(copy)} {words(rng.randrange(60), k + 50)}")
    found = decontamination.Benchmark(items).search(texts)
    expected = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            own, size = text.split(), len(item.split())
            wanted = grams(item.split())
            if any((grams(own[at : at + size]) & wanted).total() >= 0.8 * (grams(own[at : at + size]) | wanted).total() for at in range(len(own) - size + 1)):
                expected.add((t, i))
    got = {(t, i) for t, own in enumerate(found) for i in own}
    assert len(expected) >= 20
    assert got <= expected and len(got) >= 0.9 * len(expected)


def grams(own):
    return Counter(zip(*(own[k:] for k in range(5))))
