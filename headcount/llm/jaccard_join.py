"""Joining documents whose shingle sets have a high Jaccard similarity, without missing any.

Two sets that are similar enough differ in few elements, in proportion to their sizes. Sets are
put in bands of nearly equal size. For each band the space of shingles is cut into more parts
than two similar sets can differ in, so at least one part, or one combination of parts, is equal
in both. The hash of that part is a signature they share. Signatures give candidates; candidates
are compared exactly.

There are some parts to spare, so similar sets share several signatures, and each set may ignore
as many of its own, the most frequent ones first: of the signatures that two sets share, both keep
the rarest. This sets aside parts that hold nothing but a passage common to many documents.

A signature may be shared by very many documents, so its members are not paired with each other.
One of them is compared with all, and links found join their components. That settles nearly all.
Where members are still apart, they are compared in blocks of bounded size, block with block
inside a task, and only links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from headcount.llm.components import connected_components
from headcount.llm.shingles import Shingler, mixed
from headcount.llm.tables import drop_staged, free_shuffles, release_kept, staged

#: Up to this many differing elements, signatures combine two parts each.
_FEW = 3
#: Documents in a block, and characters if their texts are long.
_BLOCK, _BLOCK_CHARS = 256, 1 << 22
#: Signatures are sorted in so many slices, one after another. Each leaves the disk before the next.
_SLICES = 4


class PartSignatures:
    """Signatures of shingle sets for a similarity of at least `percent` %."""

    def __init__(self, percent: int):
        self._percent = percent
        self._ends = [1 * 100 // percent]

    def _band(self, size: int) -> int:
        while self._ends[-1] < size:
            self._ends.append((self._ends[-1] + 1) * 100 // self._percent)
        return int(np.searchsorted(self._ends, size))

    def __call__(self, shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Signatures, and how many the set may ignore of those that are even, and odd.

        Similar sets lie in the same band or in neighbouring ones, so each set signs for two.
        """
        if not len(shingles):
            return shingles, [0, 0]
        band = self._band(len(shingles))
        self._band(self._ends[band] + 1)
        signs, spare = zip(*[self._sign(shingles, b) for b in (band + band % 2, band + 1 - band % 2)])
        return np.concatenate(signs), list(spare)

    def _sign(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        differ = (100 - self._percent) * 2 * self._ends[band] // (100 + self._percent)
        if not differ:  # only equal sets are similar
            return np.empty(0, np.uint64), 0
        few = differ <= _FEW
        equal = 6 if few else 5 + differ // 4  # parts that similar sets have in common at least
        parts = differ + equal
        salt = np.uint64(band * 0x9E3779B97F4A7C15 % 2**64)
        place = (mixed(shingles ^ salt) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        filled, starts = np.unique(place[order], return_index=True)
        signs = np.zeros(parts, np.uint64)
        signs[filled] = np.add.reduceat(mixed(shingles + salt)[order], starts)
        signs = mixed(signs + salt + np.arange(parts, dtype=np.uint64))
        full = np.zeros(parts, bool)
        full[filled] = True
        if few:
            left, right = np.array(list(combinations(range(parts), 2))).T
            signs, full = mixed(signs[left] * np.uint64(3) + signs[right]), full[left] | full[right]
            equal = equal * (equal - 1) // 2
        signs = signs & ~np.uint64(1) | np.uint64(band % 2)
        # All sets ignore signatures without elements first, in order of their parts. Only what may be
        # ignored beyond them is chosen by how common it is.
        empty = np.flatnonzero(~full)[: equal - 1]
        return np.delete(signs, empty), equal - 1 - len(empty)


def _describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: id, size and hash of its set, signatures, and how many it may ignore.

    Equal sets share everything, so a task signs only the first of them that it meets. Documents without
    an id are not signed.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        shingler, signatures, met = Shingler(width), PartSignatures(percent), set()
        for batch in batches:
            sizes, hashes, signs, spare = [], [], [], []
            for id_, text in zip(batch.column("id"), batch.column("text")):
                shingles = shingler(text.as_py())
                sizes.append(len(shingles))
                whole = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
                hashes.append(int(whole.astype(np.int64)) if len(shingles) else None)
                new = len(shingles) and id_.is_valid and hashes[-1] not in met
                own, ignored = signatures(shingles)
                signs.append(own.astype(np.int64) if new else np.empty(0, np.int64))
                spare.append(ignored)
                if new:
                    met.add(hashes[-1])
            ends = np.cumsum([0] + [len(s) for s in signs])
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n": pa.array(sizes, pa.int64()),
                    "whole": pa.array(hashes, pa.int64()),
                    "spare": pa.array(spare, pa.list_(pa.int32())),
                    "signs": pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.concatenate(signs))
                    ),
                }
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, n long, whole long, spare array<int>, signs array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few documents are compared with many, so most sets are at hand.
        shingles = lru_cache(maxsize=2000)(Shingler(width))
        for batch in batches:
            keep = []
            for one, other in zip(batch.column("text_a"), batch.column("text_b")):
                left, right = shingles(one.as_py()), shingles(other.as_py())
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, f"a {kind}, b {kind}")
    )


def _compare_blocks(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between members of different components.

    `members` has sign, id, component and b, the smallest id with that signature. Signatures that
    overlap form a cluster, whose members are compared once. A large component fills blocks of its
    own, which need not be compared with each other.
    """
    clusters = connected_components(members.select(F.col("id").alias("a"), "b"))
    nodes = (
        members.select("id", "component")
        .distinct()
        .join(clusters.withColumnRenamed("component", "cluster"), "id", "left")
        .withColumn("cluster", F.coalesce("cluster", "id"))
    )
    nodes = nodes.join(texts.select("id", F.length("text").alias("chars")), "id")
    room = F.greatest(F.count("*") / _BLOCK, F.sum("chars") / _BLOCK_CHARS)
    sizes = nodes.groupBy("cluster", "component").agg(F.count("*").alias("n"), room.alias("room"))
    own = F.when(F.col("n") >= _BLOCK // 2, F.col("component"))
    sizes = sizes.withColumn("own", own)
    shares = sizes.groupBy("cluster", "own").agg(F.ceil(F.sum("room")).alias("shares"))
    shares = shares.withColumnRenamed("cluster", "c").withColumnRenamed("own", "o")
    blocks = staged(
        nodes.join(sizes.select("cluster", "component", "own"), ["cluster", "component"])
        .join(shares, (F.col("cluster") == F.col("c")) & F.col("own").eqNullSafe(F.col("o")))
        .withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
        .join(texts, "id")
        .groupBy("cluster", "own", "share")
        .agg(F.collect_list(F.struct("id", "component", "text")).alias("rows"))
        .withColumn("block", F.struct(F.col("own").isNull().alias("pooled"), "own", "share")),
        "blocks",
    )
    other = blocks.select("cluster", *[F.col(c).alias(f"{c}_2") for c in ("own", "block", "rows")])
    # Every pair of blocks once, and pooled blocks with themselves.
    met = F.col("block") < F.col("block_2")
    met = (met & ~F.coalesce(F.col("own") == F.col("own_2"), F.lit(False))) | (
        (F.col("block") == F.col("block_2")) & F.col("own").isNull()
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (batch.column(name)[i].as_py() for name in ("rows", "rows_2"))
                sets = [shingler(row["text"]) for row in right]
                sizes = np.array([len(s) for s in sets])
                starts, every = np.cumsum(sizes) - sizes, np.concatenate(sets)
                groups = np.unique([row["component"] for row in right], return_inverse=True)[1]
                found = []
                for row in left:
                    own = shingler(row["text"])
                    place = np.minimum(np.searchsorted(own, every), len(own) - 1)
                    both = np.add.reduceat((own[place] == every).astype(np.int64), starts)
                    near = np.flatnonzero(100 * both >= percent * (len(own) + sizes - both))
                    # One link to each component is enough.
                    for j in near[np.unique(groups[near], return_index=True)[1]]:
                        found.append({"a": row["id"], "b": right[j]["id"]})
                yield pa.RecordBatch.from_pylist(found, pa.schema([("a", kind), ("b", kind)]))

    kind = to_arrow_type(members.schema["id"].dataType)
    name = members.schema["id"].dataType.simpleString()
    return staged(
        blocks.join(other, "cluster")
        .where(met)
        .select("rows", "rows_2")
        .repartition(F.xxhash64(F.col("rows")[0]["id"], F.col("rows_2")[0]["id"]))
        .mapInArrow(compare, f"a {name}, b {name}"),
        "similar",
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts: doc_id, n_shingles, component_id.

    Two documents link when the Jaccard similarity of their sets of `width`-word shingles is at
    least `percent` %. A text of fewer words is one shingle. component_id is the smallest doc_id
    that links lead to, its own included. Texts that are null or have no words link with nothing
    and have 0 shingles. Repeated rows give one row. Of an id with several texts, the greatest text
    is compared, and any of them links to its equals. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    described = staged(_describe(docs, width, percent), "signatures")
    sets = described.where("whole is not null").groupBy("whole").agg(F.min("id").alias("first"))
    owners = staged(
        described.select("id", "n", "whole", "spare").join(sets, "whole", "left"), "owners"
    )
    equal = owners.where("first != id").select(F.col("id").alias("a"), F.col("first").alias("b"))

    named = owners.where("first is not null").select("id", "first", "spare").distinct()
    slices = []
    for i in range(_SLICES):
        # Both uses of the signatures below read the same shuffle.
        signed = (
            described.select("id", F.explode("signs").alias("sign"))
            .where(F.pmod(F.shiftright("sign", 1), F.lit(_SLICES)) == i)
            .repartition("sign")
        )
        shared = signed.groupBy("sign").agg(F.min("id").alias("low"), F.max("id").alias("high"))
        slices.append(
            staged(
                signed.join(shared.where("low != high").select("sign"), "sign")
                .join(named, "id")
                .select(
                    "sign",
                    F.col("first").alias("id"),
                    F.get("spare", F.pmod("sign", F.lit(2))).alias("spare"),
                )
                .distinct(),
                "shared",
            )
        )
        del signed, shared
        free_shuffles(docs.sparkSession)
    members = reduce(DataFrame.unionAll, slices)
    drop_staged(described)
    del described
    commonest = Window.partitionBy("id", F.pmod("sign", F.lit(2))).orderBy(F.desc("n"), "sign")
    members = (
        members.join(members.groupBy("sign").agg(F.count("*").alias("n")), "sign")
        .withColumn("place", F.row_number().over(commonest))
        .where("place > spare")
        .select("sign", "id")
    )
    # Near copies share many signatures. Of signatures with the same members one is enough.
    alike = members.groupBy("sign").agg(
        F.count("*").alias("n"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("all"),
    )
    kept = alike.where("n > 1").groupBy("n", "low", "high", "all").agg(F.min("sign").alias("sign"))
    members = members.join(kept.select("sign", "n"), "sign")
    # An original shares more signatures with its copies than they do among each other.
    weight = members.groupBy("id").agg(F.sum("n").alias("weight"))
    members = staged(
        members.drop("n").join(weight, "id"), "members"
    )
    texts = staged(
        docs.join(members.select("id").distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("text").alias("text")),
        "texts",
    )
    free_shuffles(docs.sparkSession)
    hub = members.groupBy("sign").agg(F.max(F.struct("weight", "id")).alias("hub"))
    pairs = (
        members.join(hub, "sign")
        .where("id != hub.id")
        .select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))
        .distinct()
    )
    links = staged(_similar(pairs, texts, width, percent), "similar")
    joined = (
        members.select("sign", "id")
        .join(connected_components(links), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    apart = joined.groupBy("sign").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("b")
    )
    open_members = staged(
        joined.join(apart.where("low != high").select("sign", "b"), "sign"), "apart"
    )
    more = _compare_blocks(open_members, texts, width, percent)
    components = connected_components(links.unionAll(more).unionAll(equal))
    return (
        owners.groupBy("id")
        .agg(F.max("n").alias("n_shingles"))
        .join(components, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
        )
    )
