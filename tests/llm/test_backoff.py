"""Backoff scores against counting by hand."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from headcount.llm import backoff
from headcount.llm.packing import joined_counts, packed_counts

TEXTS = [
    (1, "a b a c"), (2, "A b\tb c d"), (3, None), (4, ""), (5, "x"), (6, "a b " * 9000), (7, "é z"),
    (None, "b c d a b a"), (8, "c d a b"), (8, "c d a b"), (9, "d a b a c"),
]


def grams(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def by_hand(order):
    """Scores in the order of TEXTS, each row a document of its own."""
    texts = [(t or "").lower().split() for _, t in TEXTS]
    counts = Counter(g for words in texts for n in range(1, order + 1) for g in grams(words, n))
    size = sum(map(len, texts))
    for words in texts:
        own = Counter(g for n in range(2, order + 1) for g in grams(words, n))
        total = 0.0
        for i in range(len(words)):
            factor = 1.0
            for first in range(max(0, i - order + 1), i + 1):
                gram = tuple(words[first : i + 1])
                if first == i:
                    total += math.log(factor * counts[gram] / size)
                elif counts[gram] > own[gram]:
                    total += math.log(factor * (counts[gram] - own[gram]) / counts[gram[:-1]])
                    break
                factor *= 0.4
        yield len(words), total / len(words) if words else None


def key(row):
    return tuple((v is None, v or 0) for v in row)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores(spark, order, monkeypatch):
    monkeypatch.setattr(backoff, "_RANGE", 5000)  # several ranges of hashes
    rows = [(i, t, "x", 1) for i, t in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, block int")
    got = sorted((tuple(r) for r in backoff.score_documents(docs, order).collect()), key=key)
    want = sorted(((i, n, s) for (i, _), (n, s) in zip(TEXTS, by_hand(order))), key=key)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [r[2] for r in got] == [s if s is None else pytest.approx(s) for _, _, s in want]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert backoff.score_documents(docs).collect() == []


def test_small_totals_take_one_byte_each(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b c d")], "doc_id long, text string")
    blocks = backoff._blocks(docs.coalesce(1)).withColumn("block", F.lit(0).cast("long"))
    (row,) = backoff._totals(blocks, 1, 1).collect()
    assert sorted(joined_counts([row["totals"]])) == [1, 1, 2, 2]
    assert len(row["totals"]) == 1 + 4


def test_packed_counts():
    lists = [[], [0, 3], [255, 256, 70_000], [2**40], [2**63 - 1, 1]]
    packed = [packed_counts(np.array(numbers, np.int64)) for numbers in lists]
    assert joined_counts(packed).tolist() == sum(lists, [])
    assert len(joined_counts([])) == 0
