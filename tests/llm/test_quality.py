import re
from collections import Counter

from gridmetrics.llm import quality
from tests.llm.rows import ODD, documents, words


def by_hand(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(found[k : k + 8]) for k in range(len(found) - 7))
    marked = {j for k in range(len(found) - 7) if windows[tuple(found[k : k + 8])] > 1 for j in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(marked)


def test_measures_and_verdicts(spark):
    good = words(80, 1)
    texts = ODD | {10: good, 11: "# " * 60 + good, 12: f"{good}\n{good}\né   x", 13: good.upper(), 14: f"{good}\nsame\nsame"}
    rows = {r["doc_id"]: r for r in quality.assess_quality(documents(spark, texts)).collect()}
    for key, text in texts.items():
        n_words, *_, repeated = measures = by_hand(text)
        failed = n_words < 20 or 100 * repeated > 30 * n_words
        assert (*rows[key][1:6], rows[key]["base_failed"]) == (*measures, failed)
        assert not (failed and rows[key]["kept"])
    assert rows[10]["kept"] and not rows[11]["kept"] and not rows[13]["kept"]
    assert quality.assess_quality(documents(spark, texts).limit(0)).collect() == []


def test_cheap_and_selective_rules_run_first():
    names = list(quality.RULES)
    trials = [(tuple(k == 2 or k == 4 for k in range(len(names))), tuple(9.0 if k == 2 else 1.0 for k in range(len(names))))] * 5
    assert quality.order_rules(trials)[0] == names[4]
    assert sorted(quality.order_rules([])) == sorted(names)
