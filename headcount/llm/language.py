"""Language of web pages from their text, their markup, and where they are served.

Three kinds of evidence are multiplied: how likely the text is in each language, how often pages in
that language declare what this one declares, and how common the language is on the page's host.
Host shares are smoothed by those of the domain, these by those of the address suffix, and these by
the whole table's, so a host with few pages leans on the levels above it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.llm.tables import passage, staged

_SLOTS = 1 << 16
#: Letter triples in a text depend on each other, so a text counts as this many at most.
_TRIPLES = 60
#: Pages that the level above is worth when a level's shares are estimated.
_PRIOR_PAGES = 5.0
_SCRIPTS = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)


def visible_text(page: str | None) -> str:
    """Text of a page without markup, scripts, styles and comments."""
    return html.unescape(re.sub(r"<[^>]*>", " ", _SCRIPTS.sub(" ", page or "")))


def _triples(text: str) -> np.ndarray:
    letters = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    mix = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    return (mix >> np.uint64(7)) % np.uint64(_SLOTS) if letters else np.empty(0, np.uint64)


def fit_languages(docs: DataFrame, texts_per_language: int = 400, chars: int = 4000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log share of each letter triple in them, from docs (doc_id, text, lang).

    The driver gathers at most `texts_per_language` texts of each language, chosen by a hash, and
    of each at most `chars` characters from anywhere in it. Rows without a language or text are left out.
    """
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    sample = F.struct(F.xxhash64("doc_id").alias("place"), passage("text", chars).alias("text"))
    known = docs.where("lang is not null and text is not null")
    # Each of 64 shares keeps its own smallest hashes, so no task gathers a whole language.
    few = known.select("lang", spread.alias("share"), sample.alias("row"))
    first = Window.partitionBy("lang", "share").orderBy("row.place")
    rows = few.withColumn("n", F.row_number().over(first)).where(F.col("n") <= -(-texts_per_language // 64)).collect()
    names = sorted({row.lang for row in rows})
    counts = np.full((len(names), _SLOTS), 0.05)
    for row in rows:
        np.add.at(counts[names.index(row.lang)], _triples(row.row.text), 1)
    return names, np.log(counts / counts.sum(1, keepdims=True))


def identify_languages(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The likeliest language of each page (page_id, url, html): page_id, language, probability.

    Also returns declared, the language that the markup names, and host. Missing evidence counts
    for nothing: a page without text, declaration and address gets the commonest language. Without
    any language to choose from, language is null. One row per page_id; other columns are ignored.
    """
    names, shares = model
    if not names:
        return pages.select(
            "page_id", *[F.lit(None).cast(t).alias(c) for c, t in
                         [("language", "string"), ("probability", "double"), ("declared", "string"), ("host", "string")]]
        ).distinct()
    shared = pages.sparkSession.sparkContext.broadcast(shares)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for page in batch.column("html"):
                found = _triples(visible_text(page.as_py()))
                weight = min(len(found), _TRIPLES) / max(len(found), 1)
                fits.append((shared.value[:, found].sum(1) * weight).tolist())
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in ("page_id", "declared", "host")} | {"fits": pa.array(fits, pa.list_(pa.float64()))}
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    # Of pages that share an id, the one with the greatest text counts.
    pages = pages.groupBy("page_id").agg(F.max(F.struct("html", "url")).alias("row")).select("page_id", "row.*")
    read_pages = staged(
        pages.select("page_id", "html", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"))
        .mapInArrow(read, f"page_id {kind}, declared string, host string, fits array<double>"),
        "pages",
    )
    best = F.array_max("fits")
    chance = F.transform("fits", lambda x: F.exp(x - best))
    total = F.aggregate(chance, F.lit(0.0), lambda a, b: a + b)
    rows = read_pages.select(
        "page_id", "declared", "host",
        F.coalesce(F.element_at(F.split("host", r"\."), -1), F.lit("")).alias("suffix"),
        F.coalesce(F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), F.lit("")).alias("domain"),
        F.posexplode(F.transform(chance, lambda x: x / total)).alias("language", "text"),
    ).withColumn("host_key", F.coalesce("host", F.lit(""))).withColumn("said", F.coalesce("declared", F.lit("")))

    def grouped(keys: list[str], name: str) -> DataFrame:
        """Expected pages of each language per key, and pages of all languages."""
        table = rows.groupBy(*keys, "language").agg(F.sum("text").alias(name))
        return table.withColumn(f"{name}_all", F.sum(name).over(Window.partitionBy(*keys)))

    overall = rows.groupBy("language").agg(F.sum("text").alias("overall"))
    overall = overall.withColumn("overall_all", F.sum("overall").over(Window.partitionBy()))
    joined = rows.join(F.broadcast(overall), "language")  # one row per language
    levels = [("suffix", "n_suffix"), ("domain", "n_domain"), ("host_key", "n_host")]
    for column, name in levels:
        joined = joined.join(grouped([column], name), [column, "language"])
    # What a page adds to its own host's share is taken out again.
    prior = F.col("overall") / F.col("overall_all")
    for _, name in levels:
        own, everything = F.col(name) - F.col("text"), F.col(f"{name}_all") - 1
        prior = (F.greatest(own, F.lit(0.0)) + _PRIOR_PAGES * prior) / (F.greatest(everything, F.lit(0.0)) + _PRIOR_PAGES)
    saying = rows.groupBy("said", "language").agg(F.sum("text").alias("n_said"))
    said = (F.col("n_said") + 0.5) / (F.col("overall") + 1)
    name = F.array(*[F.lit(n) for n in names])
    return (
        joined.join(saying, ["said", "language"])
        .withColumn("weight", (F.col("text") + 1e-12) * said * prior)
        .groupBy("page_id")
        .agg(
            F.max(F.struct("weight", (-F.col("language")).alias("place"))).alias("top"),
            F.sum("weight").alias("total"), F.first("declared").alias("declared"), F.first("host").alias("host"),
        )
        .select(
            "page_id", F.get(name, -F.col("top.place")).alias("language"),
            (F.col("top.weight") / F.col("total")).alias("probability"), "declared", "host",
        )
    )
