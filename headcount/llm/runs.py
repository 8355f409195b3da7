"""Finding stretches of a text that repeat themselves, and keeping one round of each.

A run is a stretch of words with period q: words q apart are the same. Periods are sought by octave,
from P up to 2 P. A run of at least four rounds has a place at a multiple of P from which 2 P words
occur again one period later. Equal hashes show where such places may be, and only tiles of text
around them are taken out. A tile is solved by itself: the Z-function from a place on says how far
the text goes on like itself at every shift, so it gives the place's shortest period. Tiles overlap by
more than a period, so pieces of one run overlap as well, and are stitched together for each document and
period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from headcount.llm.shingles import mixed
from headcount.llm.tables import staged

#: Rounds of a run, and its words, at least.
ROUNDS, WORDS = 4, 6
#: A tile takes places from this many words, or from one octave's period if that is more.
_TILE = 2048
_RUNS = "array<struct<start:long,length:long,period:long>>"


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def numbered(text: str | None) -> np.ndarray:
    """A number for each word of a text; equal words have equal numbers."""
    words = (text or "").encode("utf-8", "replace").split()
    return np.fromiter(map(_Numbers().__getitem__, words), np.int32, len(words))


def _places(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per octave, its least period P and the places from which a run may go on for 2 P words.

    Every run of the octave has such a place within its first P words. Others are found too.
    """
    octave, hashes = 1, mixed(words.astype(np.uint64) + np.uint64(1))
    while len(words) >= max(WORDS, ROUNDS * octave):
        hashes = mixed(hashes[:-octave] * np.uint64(3) + hashes[octave:])  # of 2 P words
        later = hashes[octave:]
        later = np.pad(later, (0, -len(later) % octave)).reshape(-1, octave)
        again = (later == hashes[::octave][: len(later), None]).any(1)
        if again.any():
            yield octave, np.flatnonzero(again) * octave
        octave *= 2


def _z(words: list[int]) -> list[int]:
    """For each position, how many words from there on equal those from the start on."""
    size, left, right = len(words), 0, 0
    z = [0] * size
    for i in range(1, size):
        n = min(right - i, z[i - left]) if i < right else 0
        while i + n < size and words[n] == words[i + n]:
            n += 1
        z[i] = n
        if i + n > right:
            left, right = i, i + n
    return z


def _solve(octave: int, places: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches (start, end, period) of a tile that hold a place and have a period of the octave.

    None has a shorter period as well.
    """
    plain, done = words.tolist(), 0
    for at in places.tolist():
        if at < done:
            continue
        z = _z(plain[at : at + 4 * octave])
        # With a shorter period p, a longer one that holds for p words more is a multiple of it.
        enough = 3 * octave
        period = next((p for p in range(1, min(octave, len(z))) if p + z[p] >= enough), None)
        shorter = period is not None
        if not shorter:
            longer = range(octave, min(2 * octave, len(z)))
            period = next((q for q in longer if z[q] >= 2 * octave), None)
            if period is None:
                continue  # only the hashes were equal
            enough = period + 2 * octave
        differ = np.flatnonzero(words[at:-period] != words[at + period :])
        end = at + period + int(differ[0]) if len(differ) else len(words)
        # Later places of this stretch would find the same.
        done = end - enough + 1
        if not shorter:
            differ = np.flatnonzero(words[:at] != words[period : at + period])
            yield int(differ[-1]) + 1 if len(differ) else 0, end, period


@F.arrow_udf(BooleanType())
def _may_repeat(text: pa.Array) -> pa.Array:
    found = [next(_places(numbered(value.as_py())), None) is not None for value in text]
    return pa.array(found, pa.bool_())


def _tiles(docs: DataFrame) -> DataFrame:
    """Tiles of texts in which runs may be: row, octave, start, places, words."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text")):
                words = numbered(text.as_py())
                for octave, places in _places(words):
                    groups = np.flatnonzero(np.diff(places // max(_TILE, octave))) + 1
                    for own in np.split(places, groups):
                        start = max(int(own[0]) - octave, 0)
                        tile = words[start : own[-1] + 5 * octave]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "row": pa.array([row.as_py()], pa.int64()),
                                "octave": pa.array([octave], pa.int64()),
                                "start": pa.array([start], pa.int64()),
                                "places": pa.array([own - start], pa.list_(pa.int64())),
                                "words": pa.array([tile], pa.list_(pa.int32())),
                            }
                        )

    return docs.select("row", "text").mapInArrow(
        tiles, "row long, octave long, start long, places array<long>, words array<int>"
    )


def _stretches(tiles: DataFrame) -> DataFrame:
    """Solve every tile by itself: row, period, start, end."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                row, octave, at = (batch.column(c)[i].as_py() for c in ("row", "octave", "start"))
                places, words = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("places", "words")
                )
                for start, end, period in _solve(octave, places, words):
                    found.append((row, period, at + start, at + end))
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["row", "period", "start", "end"]
            )

    return tiles.mapInArrow(solve, "row long, period long, start long, end long")


def _stitched(stretches: DataFrame) -> DataFrame:
    """Runs of each document: row, runs.

    Pieces of one run have at least a period in common, two runs with the same period have less.
    """
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("long")
    length = F.col("end") - F.col("start")
    run = F.struct("start", length.alias("length"), "period")
    return (
        stretches.withColumn("fresh", fresh)
        .withColumn("run", F.sum("fresh").over(order))
        .groupBy("row", "period", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(length >= F.greatest(F.lit(WORDS), ROUNDS * F.col("period")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(run)).alias("runs"))
    )


@F.arrow_udf(StringType())
def _one_round(text: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for value, found in zip(text, runs):
        words = (value.as_py() or "").split(" ")
        stays = np.ones(len(words), bool)
        for run in found.as_py():
            stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
        kept.append(" ".join([words[i] for i in np.flatnonzero(stays)]))
    return pa.array(kept, pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Keep one round of every run: doc_id, text, runs.

    `docs` has doc_id and text; other columns are ignored. Words end at ASCII white space. A run is a
    stretch of at least four rounds and six words that cannot be made longer; its period is
    its shortest one. `runs` has the start, length and period of each in words, by start, then
    period. The new text is the words that are left, joined by single spaces; a word goes if it is
    in any run after that run's first round. Null texts count as empty, and every input row gives
    a row, whether its id is null, repeated or neither.

    Only texts in which a run is possible leave their task, and their tiles are spread over all tasks.
    """
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    docs = docs.select("doc_id", words.alias("text"))
    possible = staged(
        docs.where(_may_repeat("text")).withColumn("row", F.monotonically_increasing_id()), "repeating"
    )
    tiles = _tiles(possible).repartition("row", "octave", "start")
    runs = _stitched(_stretches(tiles))
    none = F.array().cast(_RUNS)
    collapsed = possible.join(runs, "row", "left").withColumn("runs", F.coalesce("runs", none))
    return (
        docs.where(~_may_repeat("text"))
        .withColumn("runs", none)
        .unionByName(collapsed.select("doc_id", _one_round("text", "runs").alias("text"), "runs"))
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """The result of `collapse_runs` in short, a row for each row of `docs`.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (rounds, in thousandths) of the run
    with the most rounds, of several the first and then the one with the shortest period, or nulls;
    runs_sha256, of a line `start,length,period` for each run; collapsed_sha256, of the new text.
    """
    rounds = lambda run: run["length"] / run["period"]
    most = F.array_max(
        F.transform(
            "runs", lambda run: F.struct(rounds(run), -run["start"], -run["period"], run["length"])
        )
    )
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (
        collapse_runs(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("most.col2")).alias("start"),
            F.col("most.length").alias("length"),
            (-F.col("most.col3")).alias("period"),
            F.expr("1000 * most.length div -most.col3").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
