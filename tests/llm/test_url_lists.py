import random
from datetime import datetime

from gridmetrics.llm import url_lists


def day(k):
    return datetime(2024, 1, k)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    # Hosts and list entries are made up for the test.
    entries = [
        ("bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("Bad.Example/docs/", "allow", day(6)),
        ("example", None, day(1)), ("new.example", "block", day(20)), ("new.example", "allow", day(20)),
    ]
    captures = [
        (1, "http://www.bad.example/a", day(4), True), (2, "http://www.bad.example/a", day(5), False),
        (3, "https://u@BAD.example.:80/docs/x?y", day(7), True), (4, "http://bad.example/", day(10), True),
        (5, "http://notbad.example/", day(7), True), (6, None, day(7), True), (7, "http://bad.example/", None, True),
        (8, "no url", day(7), True), (9, "http://new.example", day(21), True), (9, "http://new.example", day(21), True),
    ]
    listed = spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp")
    frame = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    found = url_lists.judge_captures(frame, listed).collect()
    assert sorted((r["page_id"], r["kept"]) for r in found) == sorted({(c[0], c[3]) for c in captures})
    assert url_lists.judge_captures(frame, listed.limit(0)).where("not kept").collect() == []


def test_a_very_long_url_is_judged_like_others(spark):
    # Hosts and list entries are made up for the test.
    listed = [("long.example/x/x/", "block", day(1)), ("a.a", "block", day(1))]
    urls = ["http://long.example/" + "x/" * 500_000, "http://" + "a." * 100_000 + "a/", "http://long.example/x/", "http://long.example//x//x/y"]
    frame = spark.createDataFrame([(k, url, day(2)) for k, url in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    found = url_lists.judge_captures(frame, spark.createDataFrame(listed, "pattern string, action string, listed_at timestamp"))
    assert sorted((r["page_id"], r["kept"]) for r in found.collect()) == [(0, False), (1, False), (2, True), (3, False)]


def test_equals_a_search_through_the_whole_list(spark):
    # Hosts and list entries are made up for the test.
    rng = random.Random(6)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "example", "other.test"]
    folders = ["", "/x/", "/x/y/", "/y/"]
    entries = [(rng.choice(hosts) + rng.choice(folders), rng.choice(["block", "allow", "remove"]), day(rng.randrange(1, 28))) for _ in range(60)]
    captures = [(k, f"http://{rng.choice(hosts)}{rng.choice(folders) or '/'}page", day(rng.randrange(1, 29))) for k in range(300)]

    def kept(url, at):
        host, path = url.removeprefix("http://").split("/", 1)
        rules = []
        for pattern in {entry[0] for entry in entries}:
            listed_host, _, folder = pattern.partition("/")
            covers = host == listed_host and path.startswith(folder) if folder else f".{host}".endswith(f".{listed_host}")
            past = [(since, {"allow": 0, "block": 1, "remove": 2}[action], action) for own, action, since in entries if own == pattern and since <= at]
            if covers and past:
                newest = max(since for since, *_ in past)
                action = min(entry for entry in past if entry[0] == newest)[2]
                rules += [(len(pattern), action)] if action != "remove" else []
        return not rules or max(rules)[1] == "allow"

    listed = spark.createDataFrame(entries, "pattern string, action string, listed_at timestamp")
    found = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), listed).collect()
    assert {r["page_id"]: r["kept"] for r in found} == {k: kept(url, at) for k, url, at in captures}
    assert len({r["kept"] for r in found}) == 2
