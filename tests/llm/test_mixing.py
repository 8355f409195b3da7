"""Source mixing against a plain statement of the same rules."""

import random

import pytest

from headcount.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, size long, taken string"


def expected_targets(sizes, weights, share, epochs):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (
        None in sizes
    )
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] >= epochs * sizes[s]}
        if not full:
            target |= {s: unit * weight[s] for s in free}
            break
        target |= {s: epochs * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_budgets_are_met_exactly(spark):
    rng = random.Random(5)
    names = ["a", "b", "", "é", "Z", None]
    rows = [
        (i, rng.choices(names, [60, 5, 5, 5, 5, 20])[0], rng.choice([None, 0, 1, 7, 40, 900]), "x")
        for i in range(1200)
    ]
    rows += rows[:3]  # repeated rows count each by itself
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    want = expected_targets(sizes, (3, 1, 2), 1.5, 2)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, (3, 1, 2)).collect()
    assert len(got) == len(rows)
    taken = {}
    for row in got:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source])
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] = taken.get(row.source, 0) + row.taken
    assert taken == {s: round(t) for s, t in want.items()}
    again = mix_sources(docs.repartition(7), (3, 1, 2)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_empty_table_and_sources_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), (3, 1, 2)).collect() == []
    only_empty = spark.createDataFrame([(1, "a", 0, None), (2, None, None, None)], SCHEMA)
    assert [(r.target, r.taken) for r in mix_sources(only_empty, (3, 1, 2)).collect()] == [(0, 0)] * 2
