"""Scoring documents with an n-gram model and stupid backoff, by joins with tables of counts.

A word is scored by how often it follows the words before it in other documents, as a share of all
places where those words occur. Where it never does, fewer words before it count, times a constant for
each word given up; in the end the word's own share of all words.

Documents are put in blocks, and a block sends each of its n-grams only once, with a count. So an n-gram
that nearly all documents have is a small number of entries. N-grams travel in lists by ranges of their
hash, one length after the other, and the totals of a range return to the blocks in the same order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from headcount.llm.packing import joined_counts, packed, packed_counts, unpacked
from headcount.llm.shingles import mixed
from headcount.llm.tables import free_shuffles, staged

#: Words from which a block is full, and words of the corpus for each range of hashes.
_BLOCK, _RANGE = 1 << 20, 1 << 20
#: Most tasks that a step deals its blocks or ranges to; below that, each has a task to itself or nearly so.
_TASKS = 10_000


def _blocks(docs: DataFrame) -> DataFrame:
    """Words of many documents in one row: ids, sizes, vocabulary (a hash of each word), words."""
    kind = docs.schema["doc_id"].dataType

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            return pa.RecordBatch.from_pydict(
                {
                    "ids": pa.array([ids], pa.list_(to_arrow_type(kind))),
                    "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                    "vocabulary": pa.array([hashes.tobytes()], pa.binary()),
                    "words": pa.array([packed(np.concatenate(texts))], pa.binary()),
                }
            )

        ids, texts, size = [], [], 0
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                words = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                ids.append(doc_id.as_py())
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= _BLOCK:
                    yield row()
                    ids, texts, size = [], [], 0
                    numbers.clear()
        if ids:
            yield row()

    layout = f"ids array<{kind.simpleString()}>, sizes array<long>, vocabulary binary, words binary"
    return docs.select("doc_id", "text").mapInArrow(blocks, layout)


def _grams(block: dict, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the words at which an n-gram of one document ends, and the n-grams' hashes."""
    words = np.frombuffer(block["vocabulary"], np.uint64)[unpacked(block["words"], np.int32)]
    sizes = np.array(block["sizes"], np.int64)
    place = np.arange(len(words), dtype=np.int32)
    place -= np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    hashes = np.zeros(len(words), np.uint64)
    for length in range(longest):
        hashes = mixed(np.r_[np.zeros(1, np.uint64), hashes[:-1]][: len(words)] * np.uint64(3) + words)
        ends = np.flatnonzero(place >= length).astype(np.int32)
        yield ends, hashes[ends]


def _ranks(hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the sorted distinct ones.

    As the inverse of np.unique, in a third of its memory.
    """
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.r_[False, ordered[1:] != ordered[:-1]][: len(hashes)]
    del ordered
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


def _totals(blocks: DataFrame, length: int, ranges: int) -> DataFrame:
    """How often all blocks together have each n-gram of each block: block, length, range, totals.

    Totals are in order of the n-grams' hashes.
    """
    width = np.uint64(2**64 // ranges + 1) if ranges > 1 else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                *_, (_, hashes) = _grams(block, length)
                hashes, counts = np.unique(hashes, return_counts=True)
                owner = hashes // width if width else np.zeros_like(hashes)
                starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
                ends = np.r_[starts[1:], len(owner)][: len(starts)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array(owner[starts].astype(np.int64)),
                        "block": pa.array([block["block"]] * len(starts), pa.int64()),
                        "grams": pa.array([packed(hashes[s:e]) for s, e in zip(starts, ends)], pa.binary()),
                        "counts": pa.array([packed_counts(counts[s:e]) for s, e in zip(starts, ends)], pa.binary()),
                    }
                )

    def add(lists: pa.Table) -> pa.Table:
        grams = [unpacked(data.as_py(), np.uint64) for data in lists["grams"]]
        counts = joined_counts(data.as_py() for data in lists["counts"])
        gram = _ranks(np.concatenate(grams))
        totals = np.bincount(gram, counts).astype(np.int64)[gram]
        own = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
        return pa.table(
            {
                "block": lists["block"],
                "length": pa.array([length] * len(own), pa.int64()),
                "range": lists["range"],
                "totals": pa.array([packed_counts(t) for t in own], pa.binary()),
            }
        )

    return (
        blocks.select("block", "sizes", "vocabulary", "words")
        .mapInArrow(count, "range long, block long, grams binary, counts binary")
        .repartition(min(ranges, _TASKS), "range")
        .groupBy("range")
        .applyInArrow(add, "block long, length long, range long, totals binary")
    )


def _scores(
    block: dict, totals: Iterator[np.ndarray], order: int, size: int, backoff: float
) -> np.ndarray:
    """Sum of the log scores of each document's words. Totals come for one length after the other."""
    sizes = np.array(block["sizes"], np.int64)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    before = score = np.zeros(0)
    for (ends, hashes), total in zip(_grams(block, order), totals):
        everywhere = np.zeros(len(owner), np.int64)
        everywhere[ends] = total[_ranks(hashes)]
        if not len(before):
            score = np.log(everywhere / max(size, 1))
        else:
            own = _ranks(mixed(hashes + owner[ends].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            elsewhere = everywhere[ends] - np.bincount(own)[own]
            seen = elsewhere > 0
            score[ends[~seen]] += np.log(backoff)
            score[ends[seen]] = np.log(elsewhere[seen] / before[ends[seen] - 1])
        before = everywhere
    return np.bincount(owner, score, len(sizes))


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Mean log score per word: doc_id, n_words, log_score.

    A word is scored with up to `order` - 1 words before it. Counts come from all of `docs` (doc_id,
    text; other columns are ignored); a document's own n-grams of two words or more do not count for
    itself. A-Z count as a-z. The first word is scored by its own share. Without words, log_score is
    null. Every row is a document of its own and gives a row, whether its id is null or repeated.
    """
    blocks = staged(_blocks(docs).withColumn("block", F.monotonically_increasing_id()), "words")
    words = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    size = blocks.agg(F.sum(words)).first()[0] or 0
    ranges = size // _RANGE + 1
    totals = []
    for length in range(1, order + 1):
        totals.append(staged(_totals(blocks, length, ranges), "totals"))
        free_shuffles(docs.sparkSession)

    def score(block: pa.Table, lists: pa.Table) -> pa.Table:
        (row,) = block.select(["sizes", "vocabulary", "words"]).to_pylist()
        lists = lists.sort_by([("length", "ascending"), ("range", "ascending")])
        known = (
            joined_counts(data.as_py() for data in lists.filter(pc.field("length") == length)["totals"])
            for length in range(1, order + 1)
        )
        sizes = np.array(row["sizes"], np.int64)
        sums = _scores(row, known, order, size, backoff)
        return pa.table(
            {
                "doc_id": block["ids"].combine_chunks().flatten(),
                "n_words": pa.array(sizes),
                "log_score": pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    tasks = min(ranges, _TASKS)
    return (
        blocks.repartition(tasks, "block")
        .groupBy("block")
        .cogroup(reduce(DataFrame.unionAll, totals).repartition(tasks, "block").groupBy("block"))
        .applyInArrow(score, f"doc_id {kind}, n_words long, log_score double")
    )
