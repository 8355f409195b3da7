"""Chunked byte-level BPE against the tiktoken library."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from headcount.llm import byte_bpe
from headcount.llm.jobs import byte_ranks

ODD = [
    "", " ", "\n\n\n", "  two  spaces\t\n \n end  ", "a" * 9000, "?!" * 700, " " * 3000 + "x", "'s't're",
    "don't WE'LL 12345", "日本語 🎉🎉👩‍👩‍👧", "\x00\x1c\x85\xa0  x", "é é", "١٢٣ ½ Ⅷ",
]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_ranks().splitlines())}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def made_texts():
    rng = random.Random(5)
    short = ["".join(rng.choices("abst' .,\n\t 12é", k=rng.randint(1, 80))) for _ in range(300)]
    return ODD + short + ["".join(rng.choices("abt's' !\n 7", k=n)) for n in (500, 4000, 9000)]


def test_every_character_is_split_as_the_library_does(library):
    codec = byte_bpe.ByteCodec(byte_ranks())
    characters = [chr(i) for i in range(0x3100) if not 0xD800 <= i < 0xE000]
    text = "".join(f"a{c}1 {c}{c}." for c in characters)
    assert codec.encode(codec.pieces(text)) == library.encode_ordinary(text)


@pytest.mark.parametrize("chunk, overlap", [(50, 10), (700, 60), (byte_bpe.CHUNK, byte_bpe.OVERLAP)])
def test_chunks_give_the_library_s_ids(spark, library, chunk, overlap):
    texts = [None, *made_texts()]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    encoded = byte_bpe.encode(docs, byte_ranks(), chunk, overlap)
    parts = {}
    for row in encoded.collect():
        parts.setdefault(row.doc_id, []).append(row)
    assert len(parts) == len(texts)
    for doc_id, found in parts.items():
        assert [row.part for row in found] == list(range(len(found)))
        assert sum((row.ids for row in found), []) == library.encode_ordinary(texts[doc_id] or "")
    for row in byte_bpe.digests(encoded, byte_ranks()).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_rows_without_an_id_or_with_the_same_one_stay_apart(spark, library):
    texts = ["first " * 40, "second " * 40, "second " * 40, "short"]
    for doc_id in (None, 1):
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")
        found = byte_bpe.digests(byte_bpe.encode(docs, byte_ranks(), 100, 20), byte_ranks()).collect()
        assert sorted(r.decoded_sha256 for r in found) == sorted(
            hashlib.sha256(t.encode()).hexdigest() for t in texts
        )
    assert byte_bpe.digests(byte_bpe.encode(docs.limit(0), byte_ranks()), byte_ranks()).collect() == []
