import random
import re

from gridmetrics.llm import secrets
from tests.llm.rows import ODD, documents, words

# All credentials here are made up for the test.
KEY = "AKIA" + "Q7ZT" * 4
FORMS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<v>[A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("(?P<v>AKIA[A-Z0-9]+)"),
    "hex": re.compile("(?P<v>[0-9a-f]+)"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def by_form(text):
    return {k: [m.span() for m in form.finditer(text or "") if len(m["v"]) >= LEAST[k]] for k, form in FORMS.items()}


def test_known_formats_equal_python(spark):
    texts = ODD | {
        10: f'é𝄞 PassWord = "hunter22" and api_key:{"ab12" * 8}, token=short',
        11: f"{KEY} {KEY[:19]} AKIA{KEY} secret secret: abcdef",
        12: f"{'0f' * 12}g{'0f' * 11} token='{'0f' * 20}'",
        13: "password=password=secretsecret",
        14: " ".join(f"{k:024x} token={k:06d}" for k in range(20_000)),
    }
    for row in secrets.find_secrets(documents(spark, texts)).collect():
        assert {k: [(s["start"], s["end"]) for s in row[k]] for k in FORMS} == by_form(texts[row["doc_id"]])


def test_random_runs_are_found_among_written_ones(spark):
    rng = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = {k: f"{words(6, k)} {words(4, k + 500).replace(' ', '')} the" for k in range(300)}
    for k in range(0, 300, 10):
        texts[k] += " " + "".join(rng.choices(alphabet, k=40))
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["random"]] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert sum(texts[k].split()[-1] in found[k] for k in range(0, 300, 10)) >= 27
    assert sum(bool(found[k]) for k in range(300) if k % 10) <= 3
    assert secrets.find_secrets(documents(spark, texts).limit(0)).collect() == []


def test_random_runs_within_known_formats_are_not_repeated(spark):
    rng = random.Random(8)
    made_up = ["".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789", k=44)) for _ in range(60)]
    texts = {1: " ".join(f"token={m}" if k % 3 == 0 else m for k, m in enumerate(made_up))}
    row = secrets.find_secrets(documents(spark, texts)).first()
    assert [texts[1][s["start"] : s["end"]] for s in row["random"]] == [m for k, m in enumerate(made_up) if k % 3]
    assert len(row["assign"]) == 20
