"""From raw documents to a mixed and tokenized training set, in five stages.

Each stage takes what the one before kept. In between, the documents are written as a table, so
a stage can be repeated without those before it. Documents without a doc_id are kept like any
other and get an id in the second stage, which later stages tell them apart by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm import bpe, jaccard_join, jobs, mixing, quality, repeats
from headcount.llm.tables import staged, word_count

#: Repeated passages are cut from this many bytes on; shorter ones are ordinary phrases.
PASSAGE_BYTES = 150


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out())
    return quality.keep_good(docs, quality.fit_quality(docs, labels), jobs.GOOD)


def with_ids(docs: DataFrame) -> DataFrame:
    """Give rows without a doc_id one made from their content.

    Made ids are above 2 ** 62, so that documents with an id of their own come first. Rows that are
    equal in every column get the same one.
    """
    made = F.xxhash64(F.to_json(F.struct(*docs.columns)))
    made = made.bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that share a doc_id, keep the one with the greatest text.

    Only rows whose id is repeated move; the others stay where they are.
    """
    repeated = staged(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids"
    )
    greatest = F.max(F.struct("text", *[c for c in docs.columns if c != "text"])).alias("row")
    single = staged(
        docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(greatest).select("row.*"),
        "single",
    )
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of each document.

    Documents without a doc_id take part; those that stay have one from here on.
    """
    docs = one_row_per_id(with_ids(docs))
    groups = jaccard_join.similar_groups(docs, width=5, percent=80)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too."""
    # In one column, so that no name can clash with those of the search.
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    found = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType),
    }
    return repeats.remove_repeats(whole, PASSAGE_BYTES, carried=["row"]).select(
        *[found.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source by weight, some of them repeatedly."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return mixing.repeat_documents(docs, mixing.mix_sources(sized, jobs.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into token ids."""
    return bpe.tokenize(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
