"""Near-duplicate vectors by binary codes, and exact search by distance to pivots."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.llm.components import connected_components
from headcount.llm.tables import staged

#: Vectors in a block.
_BLOCK = 512
#: Widths of the confidence bound, in standard errors of the estimate.
_ERRORS = 5.0


def usable(vector: str) -> F.Column:
    """Whether a vector is there, not empty, and has only finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & ~F.coalesce(odd, F.lit(True))


def _rotation(size: int, seed: int) -> np.ndarray:
    """A random rotation, the same for equal arguments."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors, and how well each code points along its vector."""
    turned = rows @ _rotation(rows.shape[1], 0)
    return turned >= 0, np.abs(turned).sum(1) / math.sqrt(rows.shape[1])


def _close(left: dict, right: dict, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs with at least that cosine.

    The inner product of a rotated vector with another's code, over that code's correction factor,
    estimates their cosine without bias. Only pairs whose confidence bound reaches the threshold are
    computed exactly.
    """
    size = left["unit"].shape[1]
    signs = np.where(right["code"], 1.0, -1.0) / math.sqrt(size)
    estimate = (left["unit"] @ _rotation(size, 0)) @ signs.T / right["factor"]
    spread = np.sqrt(np.maximum(1 / right["factor"] ** 2 - 1, 0) / max(size - 1, 1))
    i, j = np.nonzero(estimate + _ERRORS * spread + 1e-6 >= cosine)
    exact = np.einsum("ij,ij->i", left["vector"][i], right["vector"][j])
    near = exact / (left["norm"][i] * right["norm"][j]) >= cosine
    return i[near], j[near]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, miss: float = 1e-3) -> DataFrame:
    """Vectors with equal labels and a cosine of at least `cosine`: links and components.

    `vectors` has vec_id, embedding and label; other columns are ignored. Vectors meet if some of
    their keys are equal: each key holds the sides of several random planes that a vector is on. There
    are enough keys that a pair right at the threshold is missed with a chance of `miss`; closer
    pairs are missed less. Vectors that meet are compared in blocks inside tasks, and a pair
    counts where its first common key is, so no pairs leave the tasks.

    Returns per row vec_id, n_links, component_id and kept (whether it is its component's first).
    Vectors that are null, empty, zero or hold null or non-finite components, and those without a label,
    link with nothing. Vectors of different lengths do not link.
    """
    source = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    valid = source.where(usable("vector") & F.col("label").isNotNull()).where(
        F.exists("vector", lambda x: x != 0)
    )
    count = max(valid.count(), 1)
    planes = max(6, math.ceil(math.log2(count / 64)) if count > 64 else 6)
    together = (1 - math.acos(cosine) / math.pi) ** planes
    tables = math.ceil(math.log(miss) / math.log(1 - together))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v) for v in batch.column("vector").to_pylist()]
            codes, factors, keys = [], [], []
            for row in rows:
                unit = (row / np.abs(row).max())[None, :]
                unit = unit / np.linalg.norm(unit)
                code, factor = _codes(unit)
                codes.append(np.packbits(code[0]).tobytes())
                factors.append(float(factor[0]))
                if len(row) not in sides:
                    rng = np.random.default_rng([1, len(row)])
                    sides[len(row)] = rng.standard_normal((len(row), planes * tables))
                side = (unit @ sides[len(row)] >= 0).reshape(tables, planes)
                keys.append((side @ (1 << np.arange(planes, dtype=np.int64))).tolist())
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "label": batch.column("label"),
                    "vector": batch.column("vector"),
                    "code": pa.array(codes, pa.binary()),
                    "factor": pa.array(factors, pa.float64()),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    sides: dict[int, np.ndarray] = {}
    kind = source.schema["label"].dataType.simpleString()
    coded = staged(
        valid.mapInArrow(
            encode, f"id long, label {kind}, vector array<double>, code binary, factor double, keys array<long>"
        ),
        "codes",
    )
    met = coded.select("*", F.posexplode("keys").alias("table", "key")).withColumn(
        "bucket", F.struct("label", F.size("vector").alias("size"), "table", "key")
    )
    sizes = met.groupBy("bucket").agg(F.ceil(F.count("*") / _BLOCK).alias("shares"), F.count("*").alias("n"))
    blocks = staged(
        met.join(sizes.where("n > 1"), "bucket")
        .groupBy("bucket", F.pmod(F.xxhash64("id"), "shares").alias("share"))
        .agg(F.collect_list(F.struct("id", "vector", "code", "factor", "keys")).alias("rows")),
        "blocks",
    )

    def unpack(rows: list[dict]) -> dict:
        vector = np.array([row["vector"] for row in rows])
        vector = vector / np.abs(vector).max(1, keepdims=True)
        norm = np.linalg.norm(vector, axis=1)
        code = np.array([np.frombuffer(row["code"], np.uint8) for row in rows])
        return {
            "id": np.array([row["id"] for row in rows]),
            "keys": np.array([row["keys"] for row in rows]),
            "vector": vector,
            "norm": norm,
            "unit": vector / norm[:, None],
            "code": np.unpackbits(code, axis=1, count=vector.shape[1]).astype(bool),
            "factor": np.array([row["factor"] for row in rows]),
        }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left = unpack(batch.column("rows")[row].as_py())
                same = batch.column("rows_2")[row].as_py() is None
                right = left if same else unpack(batch.column("rows_2")[row].as_py())
                i, j = _close(left, right, cosine)
                if same:
                    i, j = i[i < j], j[i < j]
                equal = left["keys"][i] == right["keys"][j]
                new = equal.argmax(1) == batch.column("table")[row].as_py()
                i, j = i[new], j[new]
                ids, counts = np.unique(np.r_[left["id"][i], right["id"][j]], return_counts=True)
                # A tree that holds the same vectors together stands for their links.
                tree = np.unique(np.r_[np.c_[left["id"][i], right["id"][j]]], axis=0) if len(i) else np.empty((0, 2), np.int64)
                tree = _forest(tree)
                yield pa.RecordBatch.from_pydict(
                    {
                        "a": pa.array(np.r_[ids, tree[:, 0]].astype(np.int64)),
                        "b": pa.array(np.r_[ids, tree[:, 1]].astype(np.int64)),
                        "n": pa.array(np.r_[counts, np.zeros(len(tree), np.int64)].astype(np.int64)),
                    }
                )

    other = blocks.select("bucket", F.col("share").alias("share_2"), F.col("rows").alias("rows_2"))
    pairs = blocks.select("bucket", "rows", F.lit(None).cast(blocks.schema["rows"].dataType).alias("rows_2")).unionAll(
        blocks.join(other, "bucket").where("share < share_2").select("bucket", "rows", "rows_2")
    )
    found = staged(
        pairs.select("bucket.table", "rows", "rows_2").mapInArrow(compare, "a long, b long, n long"), "links"
    )
    links = found.where("n > 0").groupBy("a").agg(F.sum("n").alias("n_links"))
    return (
        source.select("id")
        .join(links.withColumnRenamed("a", "id"), "id", "left")
        .join(connected_components(found.select("a", "b")), "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id") == F.col("id")).alias("kept"),
        )
    )


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Links that keep together what all of `pairs` tie together."""
    top: dict[int, int] = {}

    def find(x: int) -> int:
        while top.setdefault(x, x) != x:
            top[x] = x = top[top[x]]
        return x

    kept = []
    for a, b in pairs.tolist():
        one, other = find(a), find(b)
        if one != other:
            top[max(one, other)] = min(one, other)
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64) -> DataFrame:
    """The k highest inner products of each query with all other vectors, exactly.

    Both tables have id (long) and vector (whole numbers, all of one length); null vectors are
    left out. One more component, made from the largest norm M, gives every vector the length M
    and every query 0 there, so the highest product is the nearest vector. Vectors are
    keyed by their nearest pivot and the distance to it, and stored in rings. Each query
    first looks at the ring around its own distance at its nearest pivot. The k-th score so far
    and the triangle inequality then say which other rings may hold a better one; the rest are
    not read. Ties go to the smaller id.

    Returns query_id, rank (from 1), vec_id and score, fewer than k rows where there are
    fewer vectors. A bounded sample of `pivots` vectors is gathered to serve as pivots.
    """
    vectors = vectors.where("vector is not null").withColumn(
        "norm2", F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    )
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector", "norm2").collect()
    limit = vectors.agg(F.max("norm2")).first()[0] or 0
    schema = "query_id long, rank int, vec_id long, score long"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    centres = np.array([[*row.vector, math.sqrt(limit - row.norm2)] for row in sample])

    def distances(rows: np.ndarray, last: np.ndarray) -> np.ndarray:
        full = np.c_[rows, last]
        squares = (full**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * full @ centres.T
        return np.sqrt(np.maximum(squares, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("vector").to_pylist(), dtype=float)
            if len(rows):
                away = distances(rows, np.sqrt(limit - batch.column("norm2").to_numpy()))
                near = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), pa.array(near), pa.array(away.min(1))],
                    names=["id", "vector", "pivot", "distance"],
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ring() -> pa.RecordBatch:
            first, last = held[0], held[-1]
            return pa.RecordBatch.from_pylist(
                [{"ring": first["id"], "pivot": first["pivot"], "low": first["distance"], "high": last["distance"],
                  "ids": [r["id"] for r in held], "vectors": [r["vector"] for r in held]}], layout)

        layout = pa.schema([("ring", pa.int64()), ("pivot", pa.int64()), ("low", pa.float64()), ("high", pa.float64()),
                            ("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.list_(pa.int64())))])
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == _BLOCK or row["pivot"] != held[0]["pivot"]):
                    yield ring()
                    held = []
                held.append(row)
        if held:
            yield ring()

    rings = staged(
        vectors.select("id", "vector", "norm2")
        .mapInArrow(key, "id long, vector array<long>, pivot long, distance double")
        .repartitionByRange("pivot", "distance", "id")
        .sortWithinPartitions("pivot", "distance", "id")
        .mapInArrow(pack, "ring long, pivot long, low double, high double, ids array<long>, vectors array<array<long>>"),
        "rings",
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("vector").to_pylist(), dtype=float)
            if len(rows):
                away = distances(rows, np.zeros(len(rows)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), pa.array((rows**2).sum(1)), pa.array(away.tolist())],
                    names=["query", "vector", "norm2", "away"],
                )

    asked = staged(
        queries.where("vector is not null").select("id", "vector")
        .mapInArrow(measure, "query long, vector array<long>, norm2 double, away array<double>"),
        "queries",
    )
    places = asked.select("query", "norm2", F.posexplode("away").alias("pivot", "away"))
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("away"), F.col("away") - F.col("high"))
    reach = places.join(rings.select("ring", "pivot", "low", "high"), "pivot").select("query", "norm2", "ring", gap.alias("gap"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, found = np.array(row["ids"]), []
                data = np.array(row["vectors"], dtype=np.int64)
                for query in row["asked"]:
                    products = data @ np.array(query["vector"], dtype=np.int64)
                    order = np.lexsort((ids, -products))[: k + 1]
                    found += [(query["query"], int(ids[i]), int(products[i])) for i in order if ids[i] != query["query"]][:k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"]
                )

    def visit(chosen: DataFrame) -> DataFrame:
        groups = (
            chosen.select("query", "ring").join(asked.select("query", "vector"), "query")
            .groupBy("ring", F.pmod(F.xxhash64("query"), F.lit(16)).alias("share"))
            .agg(F.collect_list(F.struct("query", "vector")).alias("asked"))
        )
        return staged(
            groups.join(rings.select("ring", "ids", "vectors"), "ring").select("asked", "ids", "vectors")
            .mapInArrow(score, "query_id long, vec_id long, score long"),
            "scores",
        )

    nearest = reach.groupBy("query").agg(F.min(F.struct("gap", "ring")).alias("first"))
    begun = visit(nearest.select("query", F.col("first.ring").alias("ring")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bar = begun.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    bar = bar.select(F.col("query_id").alias("query"), F.col("score").alias("bar"))
    # The best product that a ring at that distance can hold, with room for rounding.
    bound = (F.col("norm2") + F.lit(float(limit)) - F.col("gap") * F.col("gap")) / 2
    more = (
        reach.join(nearest, "query").where(F.col("ring") != F.col("first.ring"))
        .join(bar, "query", "left")
        .where(F.col("bar").isNull() | (bound * (1 + 1e-9) + 1 >= F.col("bar")))
    )
    return (
        begun.unionAll(visit(more))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
