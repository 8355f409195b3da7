"""Runnable jobs: each applies one operator to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm import (
    backoff,
    bpe,
    byte_bpe,
    codebooks,
    jaccard_join,
    language,
    mixing,
    quality,
    repeats,
    vectors,
    warc,
)
from headcount.llm.tables import staged, word_count

#: Sources of a corpus weigh these in turn, in code-point order.
SOURCE_WEIGHTS = (3, 1, 2)
#: A document is good from this probability on.
GOOD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """Content of the vocabulary file word_bpe_49k.json in the folder $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def byte_ranks() -> bytes:
    """Content of the vocabulary file byte_bpe_multi_50k.tiktoken in the folder $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document.

    The mix has 150 % of the corpus' words, and no source more than twice.
    """
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs.select("doc_id", "source", word_count("text").alias("size")), SOURCE_WEIGHTS
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages and read every record back by range."""
    packages = warc.write_packages(_table(spark, data_dir, "pages"), warc.archive_folder(spark))
    number = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).try_cast("long")
    return warc.read_records(warc.read_index(packages)).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
        "url",
    )


def held_out() -> F.Column:
    """Whether a document is kept for measuring and never learnt from; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier learnt from the labels not held out."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; counts and digests of both."""
    return bpe.tokenize(_table(spark, data_dir, "documents"), tokenizer_file(), with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % similar."""
    docs = _table(spark, data_dir, "documents")
    return jaccard_join.similar_groups(docs, width=4, percent=85)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that 50-byte strings of earlier documents cover."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), length=50, with_text=False)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with the same label and a cosine of at least 0.98: links and components."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of every 50th embedding, the five others with the highest inner product, in steps of 1/256."""
    table = _table(spark, data_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    whole = table.select(
        F.col("vec_id").alias("id"), F.when(vectors.usable("embedding"), steps).alias("vector")
    )
    return vectors.top_products(whole, whole.where("id % 50 = 0"), k=5)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, with text likelihoods learnt from documents of known language."""
    model = language.fit_languages(_table(spark, data_dir, "documents"))
    return language.identify_languages(_table(spark, data_dir, "pages"), model)


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log score per word of every document under a model of all documents."""
    return backoff.score_documents(_table(spark, data_dir, "documents"))


def tokenize_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document at byte level and decode it again; counts and digests of both."""
    ranks = byte_ranks()
    return byte_bpe.digests(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)


def compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, and the error of each embedding and of each label."""
    table = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = codebooks.fit_codebooks(table, parts=16, entries=64, rounds=2)
    coded = staged(codebooks.encode(table, books), "codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    by_label = by_label.withColumnRenamed("label", "of")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest(books)).alias("codebooks_sha256"),
    )
