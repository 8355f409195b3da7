"""Removing passages that repeat across documents, byte by byte.

Every string of `length` bytes contains one n-gram whose hash is the smallest in it, its anchor.
Equal strings have equal anchors, so texts are cut into segments by anchor and only segments whose
anchor occurs in several documents are compared. Their strings that may have an equal one, as their
hashes are equal, are joined into one text. Its Burrows-Wheeler transform is searched breadth first:
intervals of suffixes that share a prefix are extended backwards by one byte at a time, which finds
common prefixes by increasing length, and the search stops at `length`. What still shares an
interval then is equal.

A line that very many documents have, each between other words, gives its anchors more segments
than fit into one text. Their strings are dealt to several texts by a hash, which equal strings
share, and each text is searched in the same way.

Documents travel in blocks. A block sends each of its anchors and each different segment once,
however many of its documents have them, and gets back which strings are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headcount.llm.packing import joined, packed
from headcount.llm.shingles import mixed
from headcount.llm.tables import free_shuffles, staged

#: Bytes of segments from which a text is searched. Anchors with more are split.
_SEARCH_BYTES = 1 << 20

#: Any large odd number, to mix hashes with.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of text in a block, and for each range of anchors.
_BLOCK_BYTES, _RANGE_BYTES = 1 << 23, 1 << 25


def _hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of each string of `length` bytes, from the words of eight bytes that cover it."""
    count = max(len(text) - length + 1, 0)
    words = np.ndarray(len(text), "<u8", text.tobytes() + bytes(8), strides=(1,))
    if length < 8:
        return mixed(words[:count] & np.uint64(256**length - 1))
    hashes = words[:count]
    for at in range(8, length, 8):
        at = min(at, length - 8)
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + words[at : at + count]
    return mixed(hashes)


def _least(hashes: np.ndarray, window: int) -> np.ndarray:
    """Minimum of each `window` hashes in a row; those of 1, 2, 4, ... hashes give any window."""
    width = 1
    while width < window:
        step = min(width, window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.r_[0, edges][: len(values)], np.r_[edges, len(values)][: max(len(values), 0)]


def equal_strings(text: np.ndarray, length: int) -> np.ndarray:
    """Number the strings of `length` symbols that start at each position; equal ones alike.

    `text` holds numbers from 0 to 30,000. At its end, strings are shorter.
    """
    text = np.r_[text.astype(np.int64) + 1, 0]  # a smallest symbol marks the end
    size, bits = len(text), int(text.max() + 1).bit_length()
    # Suffixes in order of their first `length` symbols at least: first of as many as fit into one
    # number, then of twice as many each time.
    width = max(1, min(62 // bits, length))
    key = np.zeros(size, np.int64)
    for i in range(width):
        key[: size - i] |= (text[i:] + 1)[: size - i] << (bits * (width - 1 - i))
    while True:
        order = np.argsort(key)
        if width >= length:
            break
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        later = np.zeros(size, np.int64)
        later[: max(size - width, 0)] = rank[width:]
        key = rank * (size + 1) + later
        width *= 2
    transform = text[order - 1]
    # Row j starts with the j-th smallest symbol of the transform, followed by row follow[j].
    follow = np.argsort(transform.astype(np.int16), kind="stable").astype(np.int32)
    first = transform[follow]
    begins = np.r_[True, first[1:] != first[:-1]]
    joined = np.flatnonzero(~begins)
    for _ in range(length - 1):
        interval = np.cumsum(begins, dtype=np.int32)
        split = interval[follow[joined]] != interval[follow[joined - 1]]
        if not split.any():
            break
        begins[joined[split]] = True
        joined = joined[~split]
    found = np.empty(size, np.int64)
    found[order] = np.cumsum(begins) - 1
    return found[:-1]


def _first_documents(segments: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """For each string of all segments, one after the other, the smallest owner of an equal one."""
    sizes = np.array([len(s) for s in segments])
    counts = sizes - length + 1
    text = np.frombuffer(b"".join(segments), np.uint8)
    places = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    first = np.repeat(owners, counts)
    # Strings whose hash occurs once have no equal one. The others are searched.
    hashes = _hashes(text, length)[places]
    order = np.argsort(hashes)
    same = np.flatnonzero(np.diff(hashes[order]) == 0)
    again = np.zeros(len(places), bool)
    again[order[same]] = again[order[same + 1]] = True
    again = np.flatnonzero(again)
    if not len(again):
        return first
    starts, ends = _runs(places[again] - np.arange(len(again)))
    sizes = ends - starts + length  # with a mark behind each run of strings
    begins = np.cumsum(sizes) - sizes
    symbols = np.arange(sizes.sum()) + np.repeat(places[again[starts]] - begins, sizes)
    symbols = text[np.minimum(symbols, len(text) - 1)].astype(np.int64) + 1
    symbols[begins + sizes - 1] = 0
    inside = np.arange(len(again)) + np.repeat(begins - starts, ends - starts)
    numbers = equal_strings(symbols, length)[inside]
    lowest = np.full(len(symbols), np.iinfo(np.int64).max)
    np.minimum.at(lowest, numbers, first[again])
    first[again] = lowest[numbers]
    return first


def _segments(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Strings that follow each other and share an anchor: anchor, first start, end of the starts.

    Also gives a hash of each segment's bytes. None has more than `length` starts.
    """
    gram = max(1, length // 2)
    hashes = _hashes(text, gram)
    found = _least(hashes, length - gram + 1)
    starts, ends = _runs(found)
    if len(starts) and (ends - starts).max() > length:
        starts = np.flatnonzero((np.arange(len(found)) - np.repeat(starts, ends - starts)) % length == 0)
        ends = np.r_[starts[1:], len(found)]
    content = (ends - starts).astype(np.uint64)
    for step in range(0, 2 * length, gram):
        content = mixed(content * np.uint64(3) + hashes[np.minimum(starts + step, ends + length - 1 - gram)])
    return mixed(found[starts]), starts, ends, content


def _block_segments(block: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Segments of all documents of a block that have an id: row, anchor, start, end, hash."""
    kinds = np.int64, np.uint64, np.int64, np.int64, np.uint64
    found = [tuple(np.empty(0, kind) for kind in kinds)]
    for row, (number, text) in enumerate(zip(block["id"], block["text"])):
        text = np.frombuffer(text.as_py(), np.uint8)
        if number.is_valid and len(text) >= length:
            segments = _segments(text, length)
            found.append((np.full(len(segments[0]), row), *segments))
    return tuple(map(np.concatenate, zip(*found)))


def _shared_segments(block: pa.Table, parts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Distinct segments with a shared anchor, their groups, and where they are.

    `parts` holds, for each anchor of the block in order, into how many groups its strings are
    split, or 0 if no other document has it. Returns segments, groups, and for each place the
    segment's number, row and start.
    """
    row, anchor, start, end, _ = _block_segments(block, length)
    parts = parts[np.unique(anchor, return_inverse=True)[1]]
    # Strings of a split anchor stand alone, as each goes to the group that its own hash chooses.
    pieces = np.where(parts > 1, end - start, parts)
    row, anchor, end, parts = (np.repeat(c, pieces) for c in (row, anchor, end, parts))
    inside = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + inside
    end = np.where(parts > 1, start + 1, end) + length - 1
    texts, numbers = block["text"].to_pylist(), {}
    number = np.fromiter(
        (
            numbers.setdefault(texts[r][s:e], len(numbers))
            for r, s, e in zip(row.tolist(), start.tolist(), end.tolist())
        ),
        np.int64,
        len(row),
    )
    _, first = np.unique(number, return_index=True)
    segments, parts = list(numbers), parts[first]
    salts = [xxhash.xxh3_64_intdigest(s) % p if p > 1 else 0 for s, p in zip(segments, parts.tolist())]
    group = mixed(anchor[first] + np.array(salts, np.uint64))
    return segments, group, number, row, start


def _places(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in `ordered` of each wanted number: which of the wanted ones, and the place."""
    begin, end = (np.searchsorted(ordered, wanted, side) for side in ("left", "right"))
    times = end - begin
    place = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())
    return np.repeat(np.arange(len(wanted)), times), place


def _closed(rows: pa.Table) -> bytes:
    """Rows as compressed Arrow data."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def _opened(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def _ranges(values: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of `ranges` equal ranges of hashes occur in sorted `values`, with their start and end."""
    owner = values // np.uint64(2**64 // ranges + 1) if ranges > 1 else np.zeros_like(values)
    starts, ends = _runs(owner)
    return owner[starts].astype(np.int64), starts, ends


def _blocks(docs: DataFrame) -> DataFrame:
    """Many documents in one row, as compressed Arrow data, with their size and a number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            size = pc.sum(pc.binary_length(rows["text"])).as_py()
            return pa.RecordBatch.from_pydict(
                {"rows": pa.array([_closed(rows)], pa.binary()), "size": pa.array([size], pa.int64())}
            )

        held, size, current = [], 0, 0
        for batch in batches:
            sizes = size + np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
            for start, end in zip(*_runs(sizes // _BLOCK_BYTES)):
                if held and sizes[start] // _BLOCK_BYTES != current:
                    yield block()
                    held = []
                current = sizes[start] // _BLOCK_BYTES
                held.append(batch.slice(start, end - start))
            size = sizes[-1] if len(sizes) else size
        if held:
            yield block()

    blocks = docs.mapInArrow(pack, "rows binary, size long")
    return staged(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _groups(blocks: DataFrame, length: int, ranges: int) -> DataFrame:
    """For each block and range of anchors, the number of groups of each anchor: block, range, parts.

    An anchor that only one document has gets 0. One whose segments fit into a text to be searched
    gets 1, others as many as it takes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column("block"), batch.column("rows")):
                row, anchor, _, _, content = _block_segments(_opened(rows), length)
                anchors, first, place = np.unique(anchor, return_index=True, return_inverse=True)
                last = np.zeros(len(anchors), np.int64)
                np.maximum.at(last, place, row)
                _, distinct = np.unique(content, return_index=True)
                segments = np.bincount(place[distinct], minlength=len(anchors))
                segments = (2 * segments + (row[first] != last)).astype(np.uint32)
                owner, starts, ends = _ranges(anchors, ranges)
                lists = [
                    pa.array([packed(values[s:e]) for s, e in zip(starts, ends)], pa.binary())
                    for values in (anchors, segments)
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array(owner),
                        "block": pa.array([number.as_py()] * len(starts), pa.int64()),
                        "anchors": lists[0],
                        "segments": lists[1],
                    }
                )

    def split(lists: pa.Table) -> pa.Table:
        sizes = [len(data.as_py()) // 8 for data in lists["anchors"]]
        anchors = joined((data.as_py() for data in lists["anchors"]), np.uint64)
        segments = joined((data.as_py() for data in lists["segments"]), np.uint32)
        _, place, blocks_with = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = (blocks_with > 1) | (np.bincount(place, segments & 1) > 0)
        total = np.bincount(place, segments >> 1)
        parts = np.where(total * 2 * length > _SEARCH_BYTES, total * length * length // _SEARCH_BYTES + 1, 1)
        parts = (parts * shared).astype(np.int64)[place]
        return pa.table(
            {
                "block": lists["block"],
                "range": lists["range"],
                "parts": pa.array([packed(p) for p in np.split(parts, np.cumsum(sizes)[:-1])], pa.binary()),
            }
        )

    counted = blocks.mapInArrow(count, "range long, block long, anchors binary, segments binary")
    return staged(
        counted.groupBy("range").applyInArrow(split, "block long, range long, parts binary"), "anchors"
    )


def _parts(lists: pa.Table) -> np.ndarray:
    return joined((data.as_py() for data in lists.sort_by("range")["parts"]), np.int64)


def _repeats(blocks: DataFrame, groups: DataFrame, length: int, ranges: int) -> DataFrame:
    """For each block, runs of strings that an earlier document has: block, found.

    `found` holds for each run the number of the segment, its offset there, the count of strings and
    the smallest id of a document with them.
    """

    def cut(block: pa.Table, lists: pa.Table) -> pa.Table:
        rows = _opened(block["rows"][0])
        segments, group, number, row, _ = _shared_segments(rows, _parts(lists), length)
        ids = rows["id"].fill_null(0).to_numpy()[row]
        low = np.full(len(segments), np.iinfo(np.int64).max)
        high = np.full(len(segments), np.iinfo(np.int64).min)
        np.minimum.at(low, number, ids)
        np.maximum.at(high, number, ids)
        order = np.argsort(group)
        found = pa.table(
            {
                "group": pa.array(group),
                "segment": pa.array(segments, pa.binary()),
                "low": pa.array(low),
                "high": pa.array(high),
                "block": pa.array(np.full(len(segments), block["block"][0].as_py(), np.int64)),
                "number": pa.array(np.arange(len(segments))),
            }
        ).take(order)
        owner, starts, ends = _ranges(group[order], ranges)
        lists = [_closed(found.slice(s, e - s)) for s, e in zip(starts, ends)]
        return pa.table({"range": pa.array(owner), "segments": pa.array(lists, pa.binary())})

    def search(lists: pa.Table) -> pa.Table:
        rows = pa.concat_tables(map(_opened, lists["segments"])).combine_chunks()
        group, low, high, block, own = (
            rows[name].to_numpy() for name in ("group", "low", "high", "block", "number")
        )
        coded = rows["segment"].combine_chunks().dictionary_encode()
        number, segments = coded.indices.to_numpy(), coded.dictionary
        del rows, coded
        counts = pc.binary_length(segments).to_numpy().astype(np.int64) - length + 1
        owner = np.full(len(segments), np.iinfo(np.int64).max)
        np.minimum.at(owner, number, low)
        group = group[np.unique(number, return_index=True)[1]]
        order = np.argsort(group, kind="stable")
        starts, ends = _runs(group[order])
        # A segment alone in its group has nothing to compare with: all its strings first occur together.
        lone = order[starts[ends - starts == 1]]
        found = [(lone, np.zeros(len(lone), np.int64), counts[lone], owner[lone])]
        starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
        sizes = np.r_[0, np.cumsum(counts[order] + length - 1)]
        while len(starts):
            last = np.searchsorted(sizes[ends] - sizes[starts[0]], _SEARCH_BYTES)
            text = np.concatenate([order[s:e] for s, e in zip(starts[: last + 1], ends[: last + 1])])
            first = _first_documents(segments.take(pa.array(text)).to_pylist(), owner[text], length)
            begins = np.cumsum(counts[text]) - counts[text]
            edge = np.r_[True, first[1:] != first[:-1]]
            edge[begins] = True
            edge = np.flatnonzero(edge)
            at = np.searchsorted(begins, edge, "right") - 1
            found.append((text[at], edge - begins[at], np.diff(np.r_[edge, len(first)]), first[edge]))
            starts, ends = starts[last + 1 :], ends[last + 1 :]
        segment, offset, count, first = map(np.concatenate, zip(*found))
        # Each run of strings goes to all blocks with its segment where a later document has it.
        order = np.argsort(number, kind="stable")
        run, place = _places(number[order], segment)
        place = order[place]
        later = first[run] < high[place]
        run, place = run[later], place[later]
        order = np.argsort(block[place], kind="stable")
        run, place = run[order], place[order]
        rows = np.column_stack([own[place], offset[run], count[run], first[run]])
        starts, ends = _runs(block[place])
        return pa.table(
            {
                "block": pa.array(block[place[starts]]),
                "found": pa.array([packed(rows[s:e].ravel()) for s, e in zip(starts, ends)], pa.binary()),
            }
        )

    return staged(
        blocks.groupBy("block")
        .cogroup(groups.groupBy("block"))
        .applyInArrow(cut, "range long, segments binary")
        .groupBy("range")
        .applyInArrow(search, "block long, found binary"),
        "repeats",
    )


def _without(
    text: bytes, starts: np.ndarray, counts: np.ndarray, length: int
) -> tuple[list, bytes, str]:
    """Maximal removed runs, the other bytes, and the rest as text that keeps whole characters."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    at, kept, readable = 0, [], []
    for start, end in runs:
        kept.append(text[at:start])
        # A character that is only partly covered stays.
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        last = end
        while last > start and last < len(text) and text[last] & 0xC0 == 0x80:
            last -= 1
        readable.append((start, last))
        at = end
    kept.append(text[at:])
    at, parts = 0, []
    for start, end in readable:
        parts.append(text[at:start])
        at = end
    parts.append(text[at:])
    return runs, b"".join(kept), b"".join(parts).decode("utf-8", "replace")


def remove_repeats(
    docs: DataFrame, length: int = 50, with_text: bool = True, carried: Sequence[str] = ()
) -> DataFrame:
    """Remove every byte that a `length`-byte string covers which an earlier document has too.

    Earlier means a smaller doc_id (a whole number). All strings are judged on the input; matches
    within one document do not count, nor do rows that repeat an id, which should repeat its text.
    Returns per row of `docs` (doc_id, text): doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 of the remaining bytes, and with `with_text` the remaining text, in which
    characters that a run cuts in two stay whole. A null text counts as empty and gives an empty
    one. The columns named in `carried` follow unchanged; others are ignored.
    """
    plain = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        *[F.col(name).alias(f"carried_{i}") for i, name in enumerate(carried)],
    )
    layout = StructType()
    for name in ("doc_id", "n_bytes", "n_removed", "n_spans"):
        layout.add(name, "long")
    for name in ["kept_sha256"] + ["text"] * with_text:
        layout.add(name, "string")
    own = len(layout)
    for name in carried:
        layout.add(docs.schema[name])
    names = layout.names

    def remove(block: pa.Table, lists: pa.Table) -> pa.Table:
        docs = _opened(block["rows"][0])
        counted = lists["parts"].is_valid()
        _, _, number, row, start = _shared_segments(docs, _parts(lists.filter(counted)), length)
        found = (data.as_py() for data in lists.filter(pc.invert(counted))["found"])
        segment, offset, count, first = joined(found, np.int64).reshape(-1, 4).T
        # Every place of each segment that has repeated strings.
        order = np.argsort(number, kind="stable")
        run, place = _places(number[order], segment)
        row, start = row[order[place]], start[order[place]] + offset[run]
        later = first[run] < docs["id"].fill_null(0).to_numpy()[row]
        row, start, count = row[later], start[later], count[run][later]
        order = np.argsort(row, kind="stable")
        edges = np.searchsorted(row[order], np.arange(docs.num_rows + 1))
        rows = []
        for i, text in enumerate(docs["text"]):
            text, own_spans = text.as_py(), order[edges[i] : edges[i + 1]]
            runs, kept, rest = _without(text, start[own_spans], count[own_spans], length)
            digest = hashlib.sha256(kept).hexdigest()
            rows.append((len(text), len(text) - len(kept), len(runs), digest, rest))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        values = [pa.array(v, k) for v, k in zip(zip(*rows), kinds)]
        return pa.Table.from_arrays([docs["id"], *values][:own] + docs.columns[2:], names=names)

    spark = docs.sparkSession
    blocks = _blocks(plain)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    ranges = size // _RANGE_BYTES + 1
    groups = _groups(blocks, length, ranges)
    free_shuffles(spark)
    repeats = _repeats(blocks, groups, length, ranges)
    free_shuffles(spark)
    lists = groups.unionByName(repeats, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(remove, layout)
