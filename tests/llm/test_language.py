"""Page languages: accuracy without the declaration, and how the evidence adds up."""

from pyspark.sql import functions as F

from headcount.llm.language import fit_languages, identify_languages, visible_text


def test_pages_without_a_declaration(spark, sf01):
    model = fit_languages(spark.read.parquet(f"{sf01}/documents.parquet"))
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    bare = pages.withColumn("html", F.regexp_replace("html", "<html[^>]*>", "<html>"))
    truth = pages.select("page_id", F.regexp_extract("html", '<html lang="(..)"', 1).alias("lang"))
    got = identify_languages(bare, model).join(truth, "page_id").where("lang != ''")
    right = got.select(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0]
    assert got.count() > 100 and right > 0.9


def test_hosts_and_declarations_decide_where_the_text_does_not(spark):
    words = {"en": "the house and the garden were there", "de": "das Haus und der Garten waren dort"}
    docs = spark.createDataFrame(
        [(i, words[lang], lang) for i, lang in enumerate(["en", "de"] * 30)], "doc_id long, text string, lang string"
    )
    pages = [(i, f"http://a.example.de/{i}", f"<html lang='de'><p>{words['de']}</p>", 0) for i in range(30)]
    pages += [(100 + i, f"http://b.example.org/{i}", f"<html lang=en>{words['en']}", 0) for i in range(30)]
    pages += [(200, "http://a.example.de/x", "", 0), (201, "http://b.example.org/x", None, 0),
              (202, None, '<HTML class="x" LANG="de-AT">', 0), (203, "no address", "<p>", None)]
    pages.append(pages[0])
    table = spark.createDataFrame(pages, "page_id long, url string, html string, language int")
    got = {r.page_id: r.language for r in identify_languages(table, fit_languages(docs)).collect()}
    assert len(got) == 64
    assert [got[i] for i in (0, 100, 200, 201, 202)] == ["de", "en", "de", "en", "de"]
    assert identify_languages(table.limit(0), fit_languages(docs)).collect() == []
    unknown = identify_languages(table, fit_languages(docs.limit(0))).collect()
    assert len(unknown) == 64 and {r.language for r in unknown} == {None}


def test_visible_text():
    page = "<style>p{}</style><script>var t='</p>';</script><!-- no --><p>Fish &amp; chips</p>"
    assert visible_text(page).split() == ["Fish", "&", "chips"]
