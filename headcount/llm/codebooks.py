"""Compressing vectors to short codes, in whole numbers throughout.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in a codebook
for its position. Entries are searched as a geometric near-neighbour access tree: some of them are
split points, the others belong to the nearest one. Each node stores how near and how far the entries
below each split point are from every split point. A part that is closer to one of its entries than
those distances allow for a whole subtree need not look into it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.vectors import usable

#: Components are counted in steps of 1 / 256.
STEPS = 256
#: Squared distances of parts stay whole 64-bit numbers while steps are below this.
_LARGEST = 1 << 28
#: Split points of a node, and entries up to which a node is not split.
_SPLITS, _LEAF = 6, 6
#: Share by which distances are widened before a subtree is left out, far above rounding errors.
_SLACK = 1e-9


class _Node:
    """Entries of a codebook below one split point, or all of them."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray):
        """`numbers` are the positions in `entries` of those that belong here, ascending."""
        self.splits, self.children = numbers, []
        if len(numbers) <= _LEAF:
            return
        # The first entry, then again and again the one farthest from those chosen.
        chosen = [0]
        apart = _squares(entries[numbers], entries[numbers])
        while len(chosen) < _SPLITS:
            chosen.append(int(apart[chosen].min(0).argmax()))
        chosen = np.unique(chosen)
        self.splits = numbers[chosen]
        rest = np.setdiff1d(np.arange(len(numbers)), chosen)
        nearest = apart[np.ix_(chosen, rest)].argmin(0)
        for i in np.unique(nearest):
            below = rest[nearest == i]
            distances = np.sqrt(apart[np.ix_(chosen, below)].astype(np.float64))
            self.children.append(
                (_Node(entries, numbers[below]), distances.min(1), distances.max(1))
            )


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of every row of `left` to every row of `right`."""
    return ((left[:, None, :] - right[None, :, :]) ** 2).sum(2)


class Codebook:
    """Finds the nearest entry, of several the first."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._root = _Node(entries, np.arange(len(entries)))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row, and the squared distance to it."""
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), len(self._entries))
        self._search(self._root, rows, np.arange(len(rows)), best, number)
        return number, best

    def _search(self, node, rows, active, best, number) -> None:
        squares = _squares(rows[active], self._entries[node.splits])
        # Split points are in order, so the first of the nearest ones is found.
        first = squares.argmin(1)
        least = squares[np.arange(len(active)), first]
        found = node.splits[first]
        better = (least < best[active]) | ((least == best[active]) & (found < number[active]))
        best[active[better]], number[active[better]] = least[better], found[better]
        distances = np.sqrt(squares.astype(np.float64))
        for child, low, high in node.children:
            reach = np.sqrt(best[active].astype(np.float64))[:, None]
            slack = _SLACK * (distances + reach + high) + _SLACK
            # Equally near entries may have a smaller number, so only farther subtrees are left out.
            near = ((distances - reach <= high + slack) & (distances + reach >= low - slack)).all(1)
            if near.any():
                self._search(child, rows, active[near], best, number)


def _parts(batch: pa.RecordBatch, parts: int, width: int) -> np.ndarray:
    """Vectors of a batch in steps: rows, parts, components."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.floor(values * STEPS)
    if (np.abs(steps) >= _LARGEST).any():
        raise ValueError(f"vectors may have components up to {_LARGEST // STEPS}")
    return steps.astype(np.int64).reshape(batch.num_rows, parts, width)


def fit_codebooks(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks of all part positions: an array of parts, entries and components.

    `table` has vec_id and embedding. The vectors with the smallest ids are the first entries. In each
    round, every part of every vector goes to its nearest entry, and each entry becomes the
    mean of its parts, rounded down; entries without parts stay. Only sums per entry leave
    the tasks. Vectors that are null or hold null or non-finite components take no part, nor do those of
    another length than the first. Without vectors, the codebooks have no entries.
    """
    first = (
        table.where(usable("embedding") & F.col("vec_id").isNotNull())
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .orderBy("vec_id", "embedding")
        .limit(entries)
        .collect()
    )
    size = len(first[0].embedding) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    seeds = np.array([row.embedding for row in first if len(row.embedding) == size])
    seeds = np.floor(seeds * STEPS).astype(np.int64).reshape(len(seeds), parts, size // parts)
    books = np.ascontiguousarray(seeds.transpose(1, 0, 2))
    for _ in range(rounds if size else 0):
        books = _means(table, books)
    return books


def _means(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of the parts nearest to those of `books`."""
    parts, entries, width = books.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(book) for book in books]
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            vectors = _parts(batch, parts, width)
            for part, tree in enumerate(trees):
                nearest, _ = tree.nearest(vectors[:, part])
                counts[part] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[part], nearest, vectors[:, part])
        part, entry = np.nonzero(counts)
        columns = {"part": part, "entry": entry, "n": counts[part, entry]}
        columns |= {f"x{i}": sums[part, entry, i] for i in range(width)}
        yield pa.RecordBatch.from_pydict({name: pa.array(c, pa.int64()) for name, c in columns.items()})

    names = ["n", *[f"x{i}" for i in range(width)]]
    found = (
        table.where(usable("embedding") & (F.size("embedding") == parts * width))
        .select("embedding")
        .mapInArrow(gather, "part long, entry long, " + ", ".join(f"{n} long" for n in names))
        .groupBy("part", "entry")
        .agg(*[F.sum(n).alias(n) for n in names])
    )
    books = books.copy()
    for part, entry, n, *sums in found.collect():  # at most one row an entry
        books[part, entry] = [total // n for total in sums]
    return books


def encode(table: DataFrame, books: np.ndarray) -> DataFrame:
    """Codes of all vectors: the columns of `table` without embedding, then code and error.

    `code` has one byte a part, the number of its nearest entry (the first, if several are), so a
    codebook may have 256 entries. `error` is the sum of the parts' squared distances. Vectors that
    are null or hold null or non-finite components are left out. Those of another length than the
    codebooks' have a null code and error.
    """
    parts, _, width = books.shape
    others = [c for c in table.columns if c != "embedding"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Codebook(book) for book in books]
        for batch in batches:
            vectors = _parts(batch, parts, width)
            codes, errors = zip(*[tree.nearest(vectors[:, i]) for i, tree in enumerate(trees)])
            codes = np.stack(codes, 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others]
                + [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(sum(errors))],
                [*others, "code", "error"],
            )

    kinds = ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in others)
    usual = F.size("embedding") == parts * width
    coded = table.where(usable("embedding") & usual).select(*others, "embedding")
    unusual = table.where(usable("embedding") & ~usual).select(
        *others, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error")
    )
    return coded.mapInArrow(assign, f"{kinds}, code binary, error long").unionAll(unusual)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of all entries, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
