"""The encoder against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from headcount.llm.bpe import Codec, tokenize
from headcount.llm.jobs import tokenizer_file

ODD = [
    "", "   ", "a" * 700, "ab" * 300, "<|endoftext|> Hi <|startoftext|>x", "</w> </w>x", "ΑΣ Σ ΟΔΟΣ",
    "İstanbul ǅ ﬁ", "日本語 🎉🎉👩‍👩‍👧", "\x00\x01\x1c x y", "don't WE'LL 12345", "é é",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(library):
    codec, rng = Codec(tokenizer_file()), random.Random(3)
    texts = ODD + ["".join(rng.choices("abthein's 1!é", k=rng.randint(1, 60))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_documents_are_encoded_whole(spark, library):
    rows = [(i, text, "x") for i, text in enumerate([None, *ODD, "word " * 60_000])]
    rows.append(rows[2])
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted(tokenize(docs, tokenizer_file()).collect())
    assert len(got) == len(rows)
    texts = {i: text or "" for i, text, _ in rows}
    for row in got:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tokenize(docs.limit(0), tokenizer_file()).collect() == []
