"""Text quality from compression.

A compressor primed with good text packs good text tighter than one primed with bad text. Two
zstandard dictionaries are built, one from labelled good and one from labelled bad passages. The
difference between the sizes they compress a document to, over the sum of the sizes, tells the
two apart; a logistic curve fitted on other labelled passages turns it into a probability. The
compression ratio goes into the curve too, since text that repeats itself is short under both.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.tables import passage, release_kept

#: Texts are compressed in blocks, so that the dictionary matters all through a long text.
BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112_640


class QualityModel(NamedTuple):
    """Two dictionaries, and the curve's intercept and slopes."""

    good: bytes
    bad: bytes
    curve: tuple[float, ...]


def _dictionary(passages: list[bytes]) -> bytes:
    """A zstandard dictionary; for too few passages to train one, the passages themselves."""
    blocks = [p[i : i + BLOCK_BYTES] for p in passages for i in range(0, len(p), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
    if len(dictionary) >= 8:
        primed = zstandard.ZstdCompressionDict(dictionary)
        primed.precompute_compress(level=3)
        options["dict_data"] = primed
    return zstandard.ZstdCompressor(**options)


class _Features:
    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = _compressor(good).compress, _compressor(bad).compress

    def __call__(self, text: bytes) -> tuple[float, float, float]:
        as_good = as_bad = 0
        for start in range(0, len(text) or 1, BLOCK_BYTES):
            block = text[start : start + BLOCK_BYTES]
            as_good += len(self._good(block))
            as_bad += len(self._bad(block))
        ratio = as_good / (len(text) + 20)
        return (as_bad - as_good) / (as_bad + as_good), ratio, float(np.log(ratio))


def _logistic(features: np.ndarray, label: np.ndarray) -> tuple[float, ...]:
    """Intercept and slopes of a lightly regularised logistic regression."""
    middle, spread = features.mean(0), features.std(0) + 1e-9
    rows = np.c_[np.ones(len(features)), (features - middle) / spread]
    weights, ridge = np.zeros(rows.shape[1]), 0.01
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = rows.T @ (rows * (chance * (1 - chance) + 1e-6)[:, None])
        slope = rows.T @ (label - chance) - ridge * weights
        weights += np.linalg.solve(bend + ridge * np.eye(len(weights)), slope)
    slopes = weights[1:] / spread
    return float(weights[0] - slopes @ middle), *map(float, slopes)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    passages_per_label: int = 3000,
    passage_chars: int = 8192,
) -> QualityModel:
    """Learn from labelled documents; `labels` has doc_id and quality (1 good, 0 bad).

    The driver gathers a sample that two parameters bound, whatever the size of the tables: at
    most `passages_per_label` documents of each label, chosen by a hash of the id, and of each at
    most `passage_chars` characters from anywhere in the text. Half of them make the dictionaries, the rest the curve.
    Other labels, null texts and repeated texts are left out. Without both kinds of label, every
    text scores the share of good ones (one half without any).
    """
    chosen = None
    for quality in (0, 1):
        some = (
            labels.where(F.col("quality") == quality)
            .select("doc_id", F.col("quality").cast("int").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(passages_per_label)
        )
        chosen = some if chosen is None else chosen.unionAll(some)
    sample = (
        docs.select("doc_id", passage("text", passage_chars).alias("passage"))
        .where(F.col("passage").isNotNull())
        .join(F.broadcast(chosen.distinct()), "doc_id")
        .groupBy("passage", "quality")
        .agg(F.min(F.xxhash64("doc_id", F.lit(1))).alias("place"))
        .collect()
    )
    sample = [
        (row.passage.encode("utf-8", "replace"), row.quality)
        for row in sorted(sample, key=lambda row: (row.place, row.passage))
    ]
    counts = [sum(quality == q for _, quality in sample) for q in (0, 1)]
    if min(counts) < 2:
        share = (counts[1] + 0.5) / (sum(counts) + 1)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    halves: tuple[dict[int, list[bytes]], dict[int, list[bytes]]] = ({0: [], 1: []}, {0: [], 1: []})
    for text, quality in sample:
        for_dictionary, for_curve = (half[quality] for half in halves)
        (for_curve if len(for_dictionary) > len(for_curve) else for_dictionary).append(text)
    bad, good = _dictionary(halves[0][0]), _dictionary(halves[0][1])
    features = _Features(good, bad)
    curve = _logistic(
        np.array([features(p) for q in (0, 1) for p in halves[1][q]]),
        np.array([q for q in (0, 1) for _ in halves[1][q]], dtype=float),
    )
    return QualityModel(good, bad, curve)


def _scores(texts: pa.Array, features: _Features, curve: tuple[float, ...]) -> np.ndarray:
    found = [features((text.as_py() or "").encode("utf-8", "replace")) for text in texts]
    line = np.array(found).reshape(-1, 3) @ np.array(curve[1:]) + curve[0]
    return 1 / (1 + np.exp(-np.clip(line, -30, 30)))


def keep_good(docs: DataFrame, model: QualityModel, at_least: float) -> DataFrame:
    """Rows of `docs`, with all their columns, whose text scores `at_least` that much."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        good, bad, curve = shared.value
        features = _Features(good, bad)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), features, curve) >= at_least))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that a document is good, from its whole text: doc_id, score.

    One row per row of `docs` (doc_id, text; other columns are ignored). A null text scores like
    an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad, curve = shared.value
        features = _Features(good, bad)
        for batch in batches:
            scores = _scores(batch.column("text"), features, curve)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())}
            )

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
