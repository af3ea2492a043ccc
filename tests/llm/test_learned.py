"""Toxicity and language: accuracy on texts that the fit hasn't seen."""

import numpy as np

from gridmetrics.llm import language, toxicity
from tests.llm.rows import ODD, documents, words


def test_severity_follows_the_grade(spark):
    # "vile" and "foul" stand for insults in these invented texts.
    texts = {k: words(30, k) + (" vile foul" if k % 6 == 0 else " vile" if k % 3 == 0 else " kind") for k in range(600)}
    grades = spark.createDataFrame([(k, 2 if k % 6 == 0 else int(k % 3 == 0)) for k in range(300)], "doc_id long, grade int")
    model = toxicity.fit_severity(documents(spark, texts), grades)
    assert list(model.thresholds) == sorted(model.thresholds)
    severity = np.array([model.severity(texts[k]) for k in range(300, 600)])
    grade = np.array([2 if k % 6 == 0 else int(k % 3 == 0) for k in range(300, 600)])
    assert severity[grade == 0].max() < 0.5 < severity[grade == 1].min()
    assert severity[grade == 1].mean() < severity[grade == 2].mean()
    odd = documents(spark, ODD).select("doc_id", toxicity.expected_severity(model).alias("severity")).collect()
    assert all(0 <= row["severity"] <= 2 for row in odd)


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, grade int")
    assert toxicity.fit_severity(documents(spark, ODD), none).severity("vile") == 0


def test_language_of_unseen_texts(spark):
    letters = {"xa": "aeiolmnr", "xb": "uytkgpzs"}

    def text(lang, k):
        rng = np.random.default_rng(k)
        return " ".join("".join(rng.choice(list(letters[lang]), 5)) for _ in range(20))

    rows = [(text(lang, k), lang) for lang in letters for k in range(40)] + [(None, "xa"), ("abc", None)]
    profiles = language.language_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(profiles) == ["xa", "xb"]
    texts = ODD | {100 + k: text("xa" if k % 2 else "xb", 1_000 + k) for k in range(40)}
    found = documents(spark, texts).select("doc_id", language.predicted_language(profiles).alias("p")).collect()
    got = {row["doc_id"]: row["p"] for row in found}
    assert all(got[100 + k]["lang_pred"] == ("xa" if k % 2 else "xb") for k in range(40))
    assert all(got[k]["lang_pred"] == "und" and got[k]["score"] == 0 for k in (1, 2, 3))
    assert all(0 <= p["score"] <= 1 for p in got.values())
