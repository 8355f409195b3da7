"""Runs against a plain search through all periods and starts."""

import hashlib
import random

from headcount.llm import runs


def plain_runs(words):
    """All runs (start, length, period) by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts():
    rng = random.Random(11)
    texts = [None, "", "  ", "a", "a " * 5, "a " * 6, "\n a\tb a b\x0ba b a b", "a b " * 3, "x\x85y x y x y x y x y"]
    for _ in range(400):
        parts = []
        for _ in range(rng.randint(1, 4)):
            part = rng.choices("abcd", k=rng.randint(1, 12))
            parts += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[: rng.randint(0, 5)]
        texts.append(" ".join(parts))
    for period in (63, 64, 65, 700, 2100):
        part = [f"w{rng.randint(0, 5000)}" for _ in range(period)]
        texts.append(" ".join(["lead"] * rng.randint(0, 9) + part * 5 + part[:period // 3] + ["end"]))
    texts.append("same " * 9000 + "a b c " * 3000)
    return texts


def test_all_runs_are_found(spark):
    texts = made_texts()
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4)
    got = {row.doc_id: row for row in runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    short = {row.doc_id: row for row in runs.describe_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 15_000:
            want = [(0, 9000, 1), (9000, 9000, 3)]
        else:
            want = plain_runs(words)
        assert [tuple(run) for run in got[i].runs] == want, text
        gone = {j for start, length, period in want for j in range(start + period, start + length)}
        kept = " ".join(word.decode() for j, word in enumerate(words) if j not in gone)
        assert got[i].text == kept
        assert short[i].n_runs == len(want)
        assert short[i].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in want)
        assert short[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        most = min(want, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert (short[i].start, short[i].length, short[i].period) == most
        assert short[i].exponent_milli == (1000 * most[1] // most[2] if want else None)


def test_rows_without_an_id_or_with_the_same_one_stay_apart(spark):
    rows = [(None, "a " * 8), (None, "b " * 8), (1, "c " * 8), (1, "c " * 8), (1, "d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(row.text for row in runs.collapse_runs(docs).collect())
    assert got == ["a", "b", "c", "c", "d e"]
    assert runs.describe_runs(docs.limit(0)).collect() == []
