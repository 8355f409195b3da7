"""Mixing sources to target weights.

Every document gets a pseudo-random key from its id, so a source's documents have a random
but repeatable order. A running sum of sizes along that order says where each document lies,
and a source is cut exactly where its budget ends; a budget above the source's size repeats the
source from the start. The running sum is built from three levels of key ranges, so no task ever
holds a whole source, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.llm.tables import staged

#: Bits of the key that number the outer and the inner ranges: 1,024 of 1,024 for each source.
RANGE_BITS = 10


def weigh_sources(
    sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Word budgets per source: source, source_size, target.

    Sources in code-point order (null last) take `weights` in turn. They divide `share` times
    the size of everything by weight. No target exceeds `max_epochs` times its source's size;
    what that cuts off is divided among the others by weight, again until none is above.

    The result solves that in one pass: when sources are ordered by size over weight, those that
    hit their limit come first, so running sums tell where the common level lies. The table has
    one row per source.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("budget") - F.col("limits_before")) / (
        F.sum("weight").over(everything) - F.col("weights_before")
    )
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(named) - 1)
        .withColumn("weight", F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("weights_before", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        # Taking out a source that hits its limit raises the level for the rest, any other lowers it.
        .withColumn("level", F.max(level).over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _running_total(size: Column, within: list[str], order: list[str]) -> Column:
    """Sum of `size` over the rows before this one."""
    window = Window.partitionBy(*within).orderBy(*order)
    return F.coalesce(
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")
    )


def mix_sources(
    sized: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How much of each document a weighted mix of the sources takes.

    `sized` has doc_id, source (may be null, a source of its own) and size (null counts as 0);
    other columns are ignored. Returns one row per input row: doc_id, source, size, source_size,
    target (its source's budget) and taken, the size the mix takes from it, repeats counted. The
    document that the budget ends in is taken in part. The same input and seed give the same mix.
    Rows that repeat an id count each by itself; equal keys are ordered by id, then size.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    keyed = staged(
        sized.select(
            "doc_id",
            "source",
            F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")).alias("size"),
        ),
        "sizes",
    ).select(
        "*",
        key.alias("key"),
        F.shiftright(key, 63 - RANGE_BITS).alias("outer"),
        F.shiftright(key, 63 - 2 * RANGE_BITS).alias("inner"),
    )
    ranges = keyed.groupBy("source", "outer", "inner").agg(F.sum("size").alias("size"))
    outer = (
        ranges.groupBy("source", "outer")
        .agg(F.sum("size").alias("size"))
        .select(
            F.col("source").alias("s"),
            F.col("outer").alias("o"),
            _running_total(F.col("size"), ["source"], ["outer"]).alias("outer_start"),
        )
    )
    starts = (
        ranges.withColumn("start", _running_total(F.col("size"), ["source", "outer"], ["inner"]))
        .join(outer, F.col("source").eqNullSafe(F.col("s")) & (F.col("outer") == F.col("o")))
        .select(
            F.col("source").alias("s"),
            F.col("inner").alias("i"),
            (F.col("start") + F.col("outer_start")).alias("range_start"),
        )
    )
    targets = weigh_sources(keyed, weights, share, max_epochs).withColumnRenamed("source", "t")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start")
    return (
        keyed.withColumn(
            "within", _running_total(F.col("size"), ["source", "inner"], ["key", "doc_id", "size"])
        )
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("inner") == F.col("i")))
        .withColumn("start", F.col("range_start") + F.col("within"))
        .join(targets, F.col("source").eqNullSafe(F.col("t")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
            .cast("long")
            .alias("taken"),
        )
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix as documents: each row of `docs` as often as `mix` takes it, rounded to whole texts.

    Documents that are not taken, and those without words, are left out.
    """
    copies = F.round(F.col("taken") / F.nullif("size", F.lit(0))).cast("int").alias("copies")
    times = mix.select(F.col("doc_id").alias("taken_id"), copies).where("copies > 0").distinct()
    # In one column, so that no name of `docs` can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return (
        rows.join(times, F.col("row.doc_id") == F.col("taken_id"))
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
