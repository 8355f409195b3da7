"""Finding records of one and the same person, with learnt match weights.

Two records agree in some fields, differ in others, and lack the rest. How often fields agree by
chance follows from how frequent their values are. How often they agree for the same person is learnt,
without labels, from the patterns of agreement among pairs that share a block: expectation maximisation
splits the pairs into matches and others. Both give a weight for each field, and the weights of a pair
add up to the chance that it is one person.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Agreement of matches that is assumed before any are seen, as so many imagined pairs.
_AGREE, _PAIRS = 0.95, 20.0
_ROUNDS = 200


def _chance_agreement(people: DataFrame, fields: Sequence[str]) -> dict[str, float]:
    """Per field, the share of all pairs with values that have equal ones."""
    values = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    )
    n = F.col("n").cast("double")
    found = (
        people.select(values.alias("v"))
        .where("v.value is not null")
        .groupBy("v.field", "v.value")
        .agg(F.count("*").alias("n"))
        .groupBy("field")
        .agg(F.sum(n * (n - 1)), F.sum(n))
        .collect()
    )
    chance = {field: (equal + 1) / (all_ * max(all_ - 1, 1) + 2) for field, equal, all_ in found}
    return {field: chance.get(field, 0.5) for field in fields}


def _learn(patterns: list, fields: Sequence[str], chance: Mapping[str, float]) -> dict[str, tuple[float, float]]:
    """Per field, expected matches with a value on both sides, and those that agree.

    `patterns` has rows of agreements (true, false, or null for a missing value) and a count.
    """
    share, agree = 0.1, dict.fromkeys(fields, _AGREE)
    sums = {f: (0.0, 0.0) for f in fields}
    total = sum(row["n"] for row in patterns)
    for _ in range(_ROUNDS if total else 0):
        matches, sums = 0.0, {f: [0.0, 0.0] for f in fields}
        for row in patterns:
            odds = share / (1 - share)
            for f in fields:
                if row[f] is not None:
                    odds *= agree[f] / chance[f] if row[f] else (1 - agree[f]) / (1 - chance[f])
            expected = row["n"] * odds / (1 + odds)
            matches += expected
            for f in fields:
                if row[f] is not None:
                    sums[f][0] += expected
                    sums[f][1] += expected * row[f]
        share = min(max(matches / total, 1e-9), 1 - 1e-9)
        agree = {f: (sums[f][1] + _AGREE * _PAIRS) / (sums[f][0] + _PAIRS) for f in fields}
    return {f: (sums[f][0], sums[f][1]) for f in fields}


def matching_records(
    records: DataFrame,
    key: str,
    fields: Sequence[str],
    blocks: Sequence[Sequence[str]],
    repeated: float = 0.01,
    probability: float = 0.9,
) -> DataFrame:
    """Pairs of records that are one person with at least that probability.

    `records` has one row per key, columns to compare (`fields`) and columns to meet by: two records are
    compared if they have equal values, none of them null, in all columns of a block. Choose blocks
    that few people share, since each pair in one is compared. `repeated` is the share of records
    expected to have another of the same person. Returns `<key>`, `other` (the greater key),
    probability, and agreeing, the names of the fields that agree.
    """
    fields = list(fields)
    chance = _chance_agreement(records, fields)
    own, others = records.alias("a"), records.alias("b")

    def pairs(block: Sequence[str]) -> DataFrame:
        same = reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in block])
        return own.join(others, same & (F.col(f"a.{key}") < F.col(f"b.{key}"))).select(
            F.col(f"a.{key}").alias(key),
            F.col(f"b.{key}").alias("other"),
            *[(F.col(f"a.{f}") == F.col(f"b.{f}")).alias(f) for f in fields],
        )

    seen = {f: [_PAIRS, _PAIRS * _AGREE] for f in fields}
    for block in blocks:
        # In a block, its own columns agree for everyone and tell nothing.
        free = [f for f in fields if f not in block]
        patterns = pairs(block).groupBy(*free).agg(F.count("*").alias("n")).collect()
        for f, (matches, agreed) in _learn(patterns, free, chance).items():
            seen[f][0] += matches
            seen[f][1] += agreed
    agree = {f: agreed / matches for f, (matches, agreed) in seen.items()}
    count = max(records.count(), 2)
    odds: Column = F.lit(math.log(repeated / (count - 1)))
    for f in fields:
        alike, apart = math.log(agree[f] / chance[f]), math.log((1 - agree[f]) / (1 - chance[f]))
        odds = odds + F.when(F.col(f), alike).when(~F.col(f), apart).otherwise(0.0)
    return (
        reduce(DataFrame.unionByName, map(pairs, blocks))
        .distinct()
        .select(
            key,
            "other",
            (1 / (1 + F.exp(-odds))).alias("probability"),
            F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in fields])).alias("agreeing"),
        )
        .where(F.col("probability") >= probability)
    )
