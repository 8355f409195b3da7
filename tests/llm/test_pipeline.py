"""The pipeline on a small folder of tables."""

import corpus_pipeline


def test_stages_in_turn(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf001), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    raw, good, single, cut, mixed = counts
    assert raw > good > single == cut
    assert docs.select("doc_id").distinct().count() < mixed
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() == mixed


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_rows(ids):
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(len(ids))]
    return [(i, text, "en", "web", len(text)) for i, text in zip(ids, texts)]


def test_rows_that_repeat_an_id_count_once(spark):
    rows = made_rows(range(8))
    smaller = (3, "a", "en", "web", 1)  # another text under an id
    docs = spark.createDataFrame(rows * 3 + [smaller], SCHEMA).repartition(4)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows * 2, SCHEMA), "")
    assert sorted(map(tuple, cut.collect())) == sorted(rows * 2)


def test_documents_without_an_id_are_kept(spark):
    rows = made_rows([1, 2, 3, None, None, None])
    copies = [(None, *row[1:]) for row in rows[:2]]
    docs = spark.createDataFrame(rows + copies + rows[-1:], SCHEMA)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.staged(stage(spark, docs, ""), "test")
        assert sorted(row.text for row in docs.collect()) == sorted(row[1] for row in rows)
    ids = [row.doc_id for row in docs.orderBy("doc_id").collect()]
    assert ids[:3] == [1, 2, 3] and len(set(ids)) == 6 and None not in ids
    # One source makes up one and a half times its size: every document comes at least once.
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert {row.doc_id for row in mixed.collect()} == set(ids)


def test_extra_columns_pass_through(spark):
    """Names that the stages use for columns of their own."""
    names = ["id", "col", "copies", "starts", "counts", "n_bytes", "row", "sign", "taken_id", "size"]
    rows = [(*row, *[f"{name}{row[0]}" for name in names]) for row in made_rows(range(6))]
    schema = SCHEMA + "".join(f", {name} string" for name in names)
    docs = spark.createDataFrame(rows, schema)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.staged(stage(spark, docs, ""), "test")
        assert docs.columns[5:] == names and sorted(map(tuple, docs.collect())) == rows
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) == set(rows)
    assert corpus_pipeline.tokenize(spark, mixed, "").count() == mixed.count()


def test_no_documents(spark, sf001):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, sf001), "test")
        assert docs.collect() == []
