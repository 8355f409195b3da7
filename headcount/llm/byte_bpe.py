"""Byte-level BPE of whole documents, long ones in chunks side by side.

A splitting pattern cuts a text into pieces, and each piece is merged into tokens by itself. Where a
piece ends depends only on where it starts, so a text can be split from any place: after a few
characters its pieces are those of the whole text. Long texts are cut into chunks that overlap, and
all chunks are split at once. From the first boundary that a chunk has in common with the one
before it, its pieces count. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headcount.llm.tables import staged

#: The pattern that belongs to the vocabularies: contractions, then letters, digits or other
#: characters, each with a space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and those that it shares with the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 9
#: A worker remembers the tokens of so many pieces, up to so many characters each: about 40 MB.
_REMEMBERED, _SHORT = 200_000, 24


class ByteCodec:
    """Splits, encodes and decodes by the ranks of a vocabulary file: a token in base64 and its rank
    on each line."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._split = regex.compile(PATTERN)
        self._merges = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}
        )
        self._known: dict[str, list[int]] = {}
        self._bytes = [b""] * (max(table.values(), default=-1) + 1)
        for token, rank in table.items():
            self._bytes[rank] = token

    def pieces(self, text: str, start: int = 0, end: int | None = None) -> list[str]:
        """Pieces of a text between two of their boundaries; what follows still counts as context."""
        pieces = self._split.findall(text, start)
        reached = len(text)
        while end is not None and reached > end:
            reached -= len(pieces.pop())
        return pieces

    def boundaries(self, text: str) -> np.ndarray:
        """Places where pieces of a text end."""
        return np.cumsum([len(piece) for piece in self.pieces(text)], dtype=np.int64)

    def encode(self, pieces: list[str]) -> list[int]:
        """Token ids of pieces, each encoded by itself."""
        ids: list[int] = []
        known = self._known
        if len(known) > _REMEMBERED:
            known.clear()
        for piece in pieces:
            found = known.get(piece)
            if found is None:
                found = self._merges.encode_ordinary(piece)
                if len(piece) <= _SHORT:
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of tokens, joined."""
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> ByteCodec:
    return ByteCodec(ranks)


def _cut(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks of texts: row, doc_id, part, text, last."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text")[i].as_py()
                for part, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pydict(
                        {
                            "row": batch.column("row").slice(i, 1),
                            "doc_id": batch.column("doc_id").slice(i, 1),
                            "part": pa.array([part], pa.int64()),
                            "text": pa.array([text[at : at + chunk + overlap]]),
                            "last": pa.array([at + chunk >= len(text)]),
                        }
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "text").mapInArrow(
        cut, f"row long, doc_id {kind}, part long, text string, last boolean"
    )


def _starts(chunks: DataFrame, shared, chunk: int, overlap: int) -> DataFrame:
    """Where the pieces of each chunk begin and cease to count: row, part, start, end.

    `start` is null where a chunk has no boundary in common with the one before it.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text"):
                # The last piece may go on behind the chunk.
                ends = codec.boundaries(text.as_py())[:-1]
                heads.append(ends[ends < overlap])
                tails.append(ends[ends >= chunk] - chunk)
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch.column("row"),
                    "part": batch.column("part"),
                    "head": pa.array(heads, pa.list_(pa.int64())),
                    "tail": pa.array(tails, pa.list_(pa.int64())),
                }
            )

    found = chunks.select("row", "part", "text").mapInArrow(
        split, "row long, part long, head array<long>, tail array<long>"
    )
    order = Window.partitionBy("row").orderBy("part")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    start = F.when(F.col("part") == 0, F.lit(0).cast("long")).otherwise(common)
    return found.select("row", "part", start.alias("start")).withColumn(
        "end", F.lead("start").over(order) + chunk
    )


def _encode(parts: DataFrame, shared) -> DataFrame:
    """Token ids of the pieces from `start` to `end` of each text (null: to its end)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = batch.slice(first, 64)
                spans = zip(*[rows.column(c).to_pylist() for c in ("text", "start", "end")])
                ids = [codec.encode(codec.pieces(text or "", start, end)) for text, start, end in spans]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in ("row", "doc_id", "part")]
                    + [pa.array(ids, pa.list_(pa.int32()))],
                    ["row", "doc_id", "part", "ids"],
                )

    kind = parts.schema["doc_id"].dataType.simpleString()
    return parts.select("row", "doc_id", "part", "text", "start", "end").mapInArrow(
        encode, f"row long, doc_id {kind}, part long, ids array<int>"
    )


def _encode_long(docs: DataFrame, shared, chunk: int, overlap: int) -> DataFrame:
    """Parts of long texts, encoded side by side.

    Texts with chunks that do not meet the one before them, such as one endless word, are cut anew
    into chunks four times as long.
    """
    docs, encoded = docs.withColumn("row", F.monotonically_increasing_id()), None
    while True:
        chunks = staged(_cut(docs, chunk, overlap).repartition("row", "part"), "chunks")
        starts = staged(_starts(chunks, shared, chunk, overlap), "starts")
        apart = starts.where("start is null").select("row").distinct()
        met = chunks.join(starts, ["row", "part"]).join(apart, "row", "left_anti")
        parts = _encode(met, shared)
        encoded = parts if encoded is None else encoded.unionAll(parts)
        if apart.isEmpty():
            return encoded
        own = F.struct("part", F.substring("text", 1, chunk).alias("text"))
        docs = (
            chunks.join(apart, "row", "left_semi")
            .groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(own)).alias("parts"))
            .select("row", "doc_id", F.array_join("parts.text", "").alias("text"))
        )
        chunk, overlap = 4 * chunk, 4 * overlap


def encode(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every whole text: doc_id, part, ids.

    `docs` has doc_id and text; other columns are ignored. `ranks` is the content of a vocabulary
    file. A text of up to `chunk` characters is one part, 0; longer ones have several. Parts of a
    text follow one another in one partition, in order. A null or empty text has one part without
    ids. Rows that repeat an id, or have none, are encoded each by itself. Only long texts move
    between tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    whole = docs.where(~long).select(
        "doc_id", "text", none.alias("row"), zero.alias("part"), zero.alias("start"), none.alias("end")
    )
    parts = _encode_long(docs.where(long), shared, chunk, overlap)
    parts = parts.repartition("row").sortWithinPartitions("row", "part")
    return _encode(whole, shared).unionAll(parts).drop("row")


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Decode the result of `encode` and digest it, a row for each text: doc_id, n_tokens,
    ids_sha256 (ids as little-endian unsigned 32-bit integers), decoded_sha256.

    Takes one part at a time, so a text of any length fits.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, text = _codec(shared.value), None

        def finished() -> dict:
            doc_id, n, ids, decoded = text
            return {
                "doc_id": doc_id,
                "n_tokens": n,
                "ids_sha256": ids.hexdigest(),
                "decoded_sha256": decoded.hexdigest(),
            }

        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                if batch.column("part")[i].as_py() == 0:
                    if text:
                        done.append(finished())
                    text = [batch.column("doc_id")[i].as_py(), 0, hashlib.sha256(), hashlib.sha256()]
                ids = batch.column("ids")[i].values.to_numpy(zero_copy_only=False)
                text[1] += len(ids)
                text[2].update(ids.astype("<u4").tobytes())
                text[3].update(codec.decode(ids.tolist()))
            fields = zip(["n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()])
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *fields])
            yield pa.RecordBatch.from_pylist(done, schema)
        if text:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    return encoded.mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
