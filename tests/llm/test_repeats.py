"""Removal of repeated passages against looking up every string."""

import hashlib
import random

import numpy as np
import pytest

from headcount.llm import jobs, repeats
from headcount.llm.repeats import equal_strings, remove_repeats

SCHEMA = "doc_id long, text string, start long, id string"


def by_hand(texts, length):
    first = {}
    data = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(data):
        for at in range(len(data[i]) - length + 1):
            first.setdefault(data[i][at : at + length], i)
    result = {}
    for i, text in data.items():
        gone = [False] * (len(text) + 1)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False] + gone))
        result[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("length", [8, 50])
def test_repeats_equal_those_found_by_hand(spark, length):
    rng = random.Random(length)
    alphabet = "ab é🎉" if length == 8 else "abcdefgh \n\0éü"
    passages = ["".join(rng.choices(alphabet, k=rng.randint(length // 2, 4 * length))) for _ in range(12)]
    texts = {1: None, 2: "", 3: "short", 4: "x" * 300, 5: "x" * (length + 9), 6: "xy" * 90}
    for i in range(10, 90):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices(alphabet, k=30))
                 for _ in range(rng.randint(1, 6))]
        texts[i] = "".join(parts)
    texts |= {200: texts[20], 201: texts[20], -5: texts[30]}
    rows = [(i, t, 0, "") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(6)
    got = remove_repeats(docs, length).collect()
    assert len(got) == len(rows) + 1
    want = by_hand(texts, length)
    for row in got:
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == want[row.doc_id]
        assert "�" not in row.text
    assert remove_repeats(docs.limit(0), length).collect() == []


def test_a_common_line_is_not_searched_in_one_piece(spark, monkeypatch):
    rng, limit, search = random.Random(3), 3000, repeats._first_documents
    line, passage = "all rights reserved by the owner", "".join(rng.choices("abcdefgh", k=40))

    def bounded(segments, owners, length):
        assert sum(map(len, segments)) <= 2 * limit
        return search(segments, owners, length)

    monkeypatch.setattr(repeats, "_SEARCH_BYTES", limit)
    monkeypatch.setattr(repeats, "_first_documents", bounded)
    words = lambda: "".join(rng.choices("abcdefgh ", k=80))
    texts = {i: words() + line + (passage if i % 9 == 0 else "") + words() for i in range(200)}
    got = remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 50)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()} == by_hand(
        texts, 50
    )


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in jobs.remove_repeats(spark, sf001).collect()}
    assert got == by_hand(dict(map(tuple, docs)), 50)


def test_equal_strings():
    text = np.random.default_rng(1).integers(0, 3, 3000)
    numbers = equal_strings(text, 7)
    strings = [tuple(text[i : i + 7]) for i in range(2994)]
    assert len(set(zip(strings, numbers))) == len(set(strings)) == len(set(numbers[:2994]))


def test_only_strings_that_may_repeat_are_searched(monkeypatch):
    rng, searched, search = random.Random(5), [], repeats.equal_strings
    monkeypatch.setattr(repeats, "equal_strings", lambda text, n: searched.append(len(text)) or search(text, n))
    segments = [bytes(rng.choices(range(256), k=90)) for _ in range(50)]
    passage = segments[7][10:40]
    first = repeats._first_documents([*segments, b"-" + passage], np.arange(51), 20)
    assert first[-12:].tolist() == [50] + [7] * 11
    assert sum(searched) == 2 * len(passage) + 2
