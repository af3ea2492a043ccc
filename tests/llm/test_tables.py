from gridmetrics.llm.tables import among
from gridmetrics.llm.toxicity import severity_grades


def test_a_sample_has_about_the_size_asked_for(spark):
    rows = spark.range(200_000).toDF("doc_id")
    assert abs(rows.where(among("doc_id", 20_000, 200_000)).count() - 20_000) <= 500
    assert rows.where(among("doc_id", 20_000, 300)).count() == 200_000


def test_a_share_of_less_than_a_millionth_still_chooses_rows(spark):
    chosen = spark.range(40_000_000).toDF("doc_id").where(among("doc_id", 20_000, 50_000_000_000))
    assert 4 <= chosen.count() <= 40


def test_documents_without_a_toxic_label_have_no_grade(spark):
    labels = spark.createDataFrame([(1, 0, None), (2, 0, 1), (3, None, 1), (4, 1, 1), (5, 0, 0), (6, 0, 7)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"]: r["grade"] for r in severity_grades(labels).collect()} == {1: None, 2: 2, 3: 1, 4: 1, 5: 0, 6: None}
