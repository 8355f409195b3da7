"""The quality classifier: accuracy on documents it did not learn from, and odd inputs."""

from pyspark.sql import functions as F

from headcount.llm import jobs
from headcount.llm.quality import fit_quality, score_quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def test_held_out_documents(spark, sf01):
    scored = jobs.score_quality(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    assert scored.count() == docs.count()
    judged = scored.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    right = judged.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.93


def test_odd_texts_get_a_score(spark):
    rows = [(i, f"clear and plain words number {i} in a row", None) for i in range(40)]
    rows += [(100 + i, f"$$$ ### {i} !!! @@@ %%% " * 3, None) for i in range(40)]
    rows += [(200, None, None), (201, "", None), (202, "plain words " * 100_000, None), (202, "again", "")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame(
        [(i, int(i < 100)) for i, _, _ in rows if i < 200] + [(200, 1), (201, None), (999, 0)], LABELS
    )
    scores = [(r.doc_id, r.score) for r in score_quality(docs, fit_quality(docs, labels)).collect()]
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    by_id = dict(scores)
    assert by_id[200] == by_id[201]
    assert min(by_id[i] for i in range(40)) > max(by_id[100 + i] for i in range(40))


def test_without_labels_every_score_is_one_half(spark):
    docs = spark.createDataFrame([(1, "some text", None)], DOCS)
    model = fit_quality(docs, spark.createDataFrame([], LABELS))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5]
    assert score_quality(docs.limit(0), model).collect() == []
