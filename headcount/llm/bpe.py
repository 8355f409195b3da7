"""Byte-pair encoding in linear time, and decoding from an offset table.

Merging pairs in order of their rank, as the vocabulary was trained, takes many passes over a
word. The encoder here walks a word once: an Aho-Corasick automaton gives the longest token at
each position, and a token may follow another only if merging would have left a boundary between
them. Where it would not, the encoder steps back to a shorter token. The result equals that of
the merges.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from headcount.llm.tables import kept_between_tasks

#: A worker remembers the encoding of so many words, up to so many characters each: about 220 MB. The
#: store is emptied when it is full, and goes when the worker begins a step of another kind.
REMEMBERED_WORDS, SHORT_WORD = 1_000_000, 24
#: Moves the last character of a word, which carries the end mark, out of the plain alphabet.
_LAST = 0x10000


class WordEncoder:
    """Merges the characters of single words into tokens of a BPE vocabulary with word ends."""

    def __init__(self, vocab: dict[str, int], merges: list, end: str):
        self._end = end
        spelled = {token: self._spell(token) for token in vocab}
        ids = {spelled[token]: number for token, number in vocab.items()}
        #: Per token id: when merging makes it (-1: a single character), and of which two tokens.
        self._made = dict.fromkeys(ids.values(), -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, (list, tuple)) else merge.split(" ")
            pair = vocab[left], vocab[right]
            made = vocab[left + right]
            self._rank[pair] = rank
            self._made[made], self._parts[made] = rank, pair
        self._automaton = ahocorasick.Automaton()
        self._length: dict[int, int] = {}
        self._shorter: dict[int, int | None] = {}
        for text, number in ids.items():
            if len(text) == 1 or number in self._parts:
                self._automaton.add_word(text, number)
                self._length[number] = len(text)
                self._shorter[number] = next(
                    (ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None
                )
        self._automaton.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}

    def _spell(self, token: str) -> str:
        if self._end and token.endswith(self._end) and token != self._end:
            token = token.removesuffix(self._end)
            return token[:-1] + chr(ord(token[-1]) + _LAST)
        return token

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two tokens that stand side by side.

        Goes back through the merges that made both, latest first. A merge across the boundary
        must not have come before the merge that took one of its two sides away. Equal merges
        run from left to right, so one on the right side loses against its equal.
        """
        made, before = self._made, math.inf
        while True:
            if self._rank.get((left, right), math.inf) < before:
                return False
            if made[left] > made[right]:
                before, left = made[left], self._parts[left][1]
            elif made[right] >= 0:
                before, right = made[right] + 1, self._parts[right][0]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's own alphabet."""
        if self._end:
            word = word[:-1] + chr(ord(word[-1]) + _LAST)
        tokens: list[int] = []
        at, size, apart = 0, len(word), self._apart
        blocked: set[int] = set()  # positions from which the rest cannot be encoded
        longest = self._automaton.iter_long
        token: int | None = next(longest(word, 0))[1]
        while True:
            after = at + self._length[token]
            fits = after not in blocked
            if fits and tokens:
                pair = tokens[-1], token
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= REMEMBERED_WORDS:
                        apart.clear()
                    fits = apart[pair] = self._stay_apart(*pair)
            if fits:
                tokens.append(token)
                if after == size:
                    return tokens
                at = after
                token = next(longest(word, at))[1]
                continue
            token = self._shorter[token]
            while token is None:
                blocked.add(at)
                last = tokens.pop()
                at -= self._length[last]
                token = self._shorter[last]


class Codec:
    """Encodes texts with a tokenizer file and decodes ids again.

    The file's own normaliser and splitting rules prepare the words; special tokens that occur
    in a text get their own id, as is the tokenizers library's default.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._rules = Tokenizer.from_str(tokenizer_json)
        self._words = WordEncoder(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._split = re.compile(
            "(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")"
        )
        names = {number: token for token, number in (model["vocab"] | special).items()}
        #: All token texts in one string; token i lies between offsets i and i + 1.
        self._offsets = [0]
        for number in range(max(names) + 1):
            self._offsets.append(self._offsets[-1] + len(names.get(number, "")))
        self._texts = "".join(names.get(number, "") for number in range(max(names) + 1))
        self.digits = [str(number) for number in range(max(names) + 1)]
        self._known: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> list[int]:
        """Ids of a piece of text that holds no special token."""
        ids: list[int] = []
        piece = self._rules.normalizer.normalize_str(piece)
        for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(piece):
            ids += self._words.encode(word)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for null."""
        ids: list[int] = []
        known = self._known
        for part in self._split.split(text or ""):
            if part in self._special:
                ids.append(self._special[part])
                continue
            # No rule reaches across a space or line feed, so what lies between is encoded once.
            for piece in part.replace("\n", " ").split(" "):
                found = known.get(piece)
                if found is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    found = self._piece(piece)
                    if len(piece) <= SHORT_WORD:
                        known[piece] = tuple(found)
                ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by spaces, as the library decodes a file without a decoder."""
        texts, offsets = self._texts, self._offsets
        return " ".join([texts[offsets[i] : offsets[i + 1]] for i in ids])


@kept_between_tasks
def shared_codec(tokenizer_json: str) -> Codec:
    """The codec of a tokenizer file, kept with the words it knows for a worker's later tasks."""
    return Codec(tokenizer_json)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def tokenize(docs: DataFrame, tokenizer_json: str, with_ids: bool = True) -> DataFrame:
    """Encode every document's whole text and decode it again.

    Returns per row of `docs` (doc_id, text; other columns are ignored): doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by spaces), decoded_sha256, and with `with_ids` the
    ids themselves. A null text counts as empty: no tokens. One text at a time is in memory.
    `tokenizer_json` is the content of the file, which travels to the tasks as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                counts, hashes, decoded, kept = [], [], [], []
                for text in rows.column("text"):
                    ids = codec.encode(text.as_py())
                    counts.append(len(ids))
                    hashes.append(_sha256(" ".join([codec.digits[i] for i in ids])))
                    decoded.append(_sha256(codec.decode(ids)))
                    if with_ids:
                        kept.append(pa.array(ids, pa.int32()))
                out = {
                    "doc_id": rows.column("doc_id"),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": pa.array(hashes, pa.string()),
                    "decoded_sha256": pa.array(decoded, pa.string()),
                }
                if with_ids:
                    sizes = [0]
                    for ids in kept:
                        sizes.append(sizes[-1] + len(ids))
                    out["ids"] = pa.ListArray.from_arrays(
                        pa.array(sizes, pa.int32()), pa.concat_arrays(kept)
                    )
                yield pa.RecordBatch.from_pydict(out)

    return docs.select("doc_id", "text").mapInArrow(
        encode, columns + (", ids array<int>" if with_ids else "")
    )
