"""Similar groups against comparing every pair."""

import random

import numpy as np
import pytest

from headcount.llm import jobs
from headcount.llm.jaccard_join import PartSignatures, similar_groups

SCHEMA = "doc_id long, text string, n string, component long"


def shingle_set(text, width):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        folded = folded.replace(space, " ")
    words = [w for w in folded.split(" ") if w]
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def by_hand(texts, width, percent):
    sets = {i: shingle_set(text, width) for i, text in texts.items()}
    group = {i: i for i in texts}
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def made_texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = {100: None, 101: "", 102: " \n", 103: "One", 104: "one ", 105: "ONE", 106: "É a", 107: "é a"}
    for i in range(60):
        original = rng.choices(words, k=rng.choice([3, 5, 9, 14, 30, 80, 300, 1500]))
        texts[200 + i * 20] = " ".join(original)
        for j in range(1, rng.choice([2, 4, 12])):
            copy = list(original)
            for _ in range(rng.randint(0, 1 + len(copy) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[200 + i * 20 - j] = "\t".join(copy).upper() if j % 3 else " ".join(copy)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, width, percent):
    texts = made_texts()
    rows = [(i, text, None, 1) for i, text in texts.items()]
    got = similar_groups(spark.createDataFrame(rows + rows[:9], SCHEMA).repartition(5), width, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == by_hand(
        texts, width, percent
    )
    assert got.count() == len(texts)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicates(spark, sf001).collect()}
    assert got == by_hand(dict(map(tuple, docs)), 4, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_signature(percent):
    """Of the signatures that two similar sets share, more are left than either set may ignore."""
    rng, sign = np.random.default_rng(2), PartSignatures(percent)
    for size in [4, 5, 6, 7, 8, 12, 13, 20, 26, 40, 100, 700]:
        for _ in range(300):
            extra = size // 5 + 1
            base = rng.integers(0, 2**63, size + extra, dtype=np.uint64)
            changed = int(rng.integers(0, extra + 1))
            one, other = np.unique(base[:size]), np.unique(base[changed // 2 : size + changed - changed // 2])
            both = len(np.intersect1d(one, other))
            if 100 * both >= percent * (len(one) + len(other) - both) and len(one) + len(other) > 2 * both:
                (signs, spare), (others, spare_other) = sign(one), sign(other)
                shared = [sum(int(s) % 2 == odd for s in set(signs) & set(others)) for odd in (0, 1)]
                assert any(shared[odd] > max(spare[odd], spare_other[odd]) for odd in (0, 1))


def test_short_texts_that_differ_by_one_word_link(spark):
    """Nine and ten words: 5 of 6 shingles are the same, which is more than 80 %."""
    texts = {2 * i + j: " ".join(f"x{i}w{k}" for k in range(9 + j)) for i in range(300) for j in (0, 1)}
    got = similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 5, 80)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in texts}


def test_a_document_without_an_id_changes_nothing_for_others(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text), (1, text), (2, text + " more"), (None, "alone")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        got = {r.doc_id: r.component_id for r in similar_groups(docs, 5, 80).collect()}
        assert got == {None: None, 1: 1, 2: 1}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []
