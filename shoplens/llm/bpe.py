"""Byte-pair encoding and decoding with a published vocabulary.

The encoder finds every vocabulary token inside a word in one Aho-Corasick
pass, then walks from the left taking the longest token at each position.  A
token is accepted only if it may follow the previous one: two tokens are
compatible if merging their joined text by the merge rules gives back exactly
these two.  A position from which no compatible token leads on is left for
good, so each is visited at most once and the walk is linear in the word's
length, yet the result equals applying the merges one by one.

Decoding looks ids up in an Arrow string array, one buffer of token texts with
an offset table.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shoplens.llm.common import map_rows

# Stands for the end-of-word mark inside the encoder; no byte maps to it.
END = "￿"
# White space as the tokenizer's pattern language defines it.
WORDS = regex.compile(r"[^\t-\r \x85\xa0  -     　]+")
# str.split() also splits at these four, which are ordinary symbols to the tokenizer.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# Words, and pieces of words, remembered per Python worker; about 200 bytes each.
CACHED_TEXTS = 400_000
CACHED_CHARS = 64
CACHED_PAIRS = 500_000  # about 100 bytes each


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others are
    numbered upwards from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        self.spec = json.loads(spec)
        model = self.spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.bytes = byte_characters()
        self.rank = {(self._mark(a), self._mark(b)): i
                     for i, (a, b) in enumerate(map(self._pair, model["merges"]))}
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.text = {i: self._mark(t) for t, i in model["vocab"].items()
                     if t not in self.special}
        self.matcher = ahocorasick.Automaton()
        for i, text in self.text.items():
            self.matcher.add_word(text, (i, len(text)))
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        names = [""] * size
        for text, i in [*model["vocab"].items(), *self.special.items()]:
            names[i] = text
        self.names = pa.array(names)
        steps = self.spec["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(
            next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split"))
        self.piece_ids = Cache(lambda piece: self.encode_piece(piece.encode()))
        self.words = Cache(lambda word: np.array(self.encode_word(word), np.int32).tobytes())

    @staticmethod
    def _pair(merge) -> tuple[str, str]:
        return tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge)

    def _mark(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix):
            return token[:-len(self.suffix)] + END
        return token

    def merge(self, text: str) -> list[str]:
        """Apply the merge rules one by one, lowest rank first.  Defines which
        tokens are compatible; used on the joined text of two tokens only."""
        parts = list(text)
        if len(parts) > 1 and parts[-1] == END:
            parts[-2:] = [parts[-2] + END]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether token ``right`` may follow ``left`` (-1: starts the word)."""
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            parts = [self.text[right]] if left < 0 else [self.text[left], self.text[right]]
            known = self.merge("".join(parts)) == parts
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            self.pairs[key] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text, which ends a word."""
        text = "".join([self.bytes[b] for b in piece]) + (END if self.suffix else "")
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, match in self.matcher.iter(text):
            starts[last - match[1] + 1].append(match)
        found: list[tuple[int, int]] = []
        closed = bytearray(len(text) + 1)
        at, left = 0, -1
        while at < len(text):
            matches = starts[at]
            while matches:
                match = matches.pop()  # the longest that is left
                token, length = match
                if not closed[at + length] and self.compatible(left, token):
                    found.append(match)
                    at += length
                    left = token
                    break
            else:
                closed[at] = 1
                at -= found.pop()[1]
                left = found[-1][0] if found else -1
        return [token for token, _ in found]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a text without white space, special tokens included."""
        ids: list[int] = []
        rest = word
        while rest:
            at, name = min(((rest.find(s), s) for s in self.special if s in rest),
                           default=(len(rest), ""))
            # Upper-case sigma has two lower-case forms; the tokenizer always takes this one.
            plain = _nfc(rest[:at]).replace("Σ", "σ").lower()
            for piece in self.pieces.findall(plain):
                ids += self.piece_ids[piece]
            if name:
                ids.append(self.special[name])
            rest = rest[at + len(name):]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32) of a whole text."""
        words = WORDS.findall(text) if SEPARATORS.search(text) else text.split()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def encode_batch(self, texts: list[str]) -> pa.ListArray:
        """Token ids of several texts as one Arrow list array."""
        ids = [self.encode(text) for text in texts]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) for x in ids], out=offsets[1:])
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Texts of token id lists: the tokens' texts joined by a space, as
        for every vocabulary that names no decoder of its own."""
        tokens = self.names.take(ids.flatten())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


class Cache(dict):
    """Results of ``make`` by text.  When half of the room is used, the results
    so far become old: those still asked for are kept, the others are dropped
    the next time."""

    def __init__(self, make):
        self.make, self.old = make, {}

    def __missing__(self, text: str):
        value = self.old.get(text)
        if value is None:
            value = self.make(text)
        if len(text) <= CACHED_CHARS:
            if len(self) >= CACHED_TEXTS // 2:
                self.old = dict(self)
                self.clear()
            self[text] = value
        return value


def _nfc(text: str) -> str:
    return text if text.isascii() else normalize("NFC", text)


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's JSON text, built once per process."""
    return Vocabulary(spec)


def read_spec(path: str) -> str:
    """Read a tokenizer file on the driver; its text travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _texts(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of every text: one row ``(id, ids array<int>)`` per input row.

    A null or empty text has no tokens; repeated and null ids keep one row
    each; other columns are ignored, whatever their names."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = vocabulary(spec.value).encode_batch(_texts(batch.column(1)))
        return pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return map_rows(rows, run, "id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Texts of the rows of :func:`encode`: one row ``(id, text)`` each."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pc.fill_null(batch.column(1), [])
        return pa.RecordBatch.from_arrays(
            [batch.column(0), vocabulary(spec.value).decode_batch(ids)], ["id", "text"])

    return map_rows(encoded.select("id", "ids"), run, "id bigint, text string")


def _sha256(texts: pa.Array) -> list[str]:
    return [hashlib.sha256(t).hexdigest() for t in texts.cast(pa.binary()).to_pylist()]


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text in one pass and report digests of both:
    ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``, to prove that two
    corpora, or two tokenizer releases, give the same training tokens.

    The ids are hashed as decimal numbers joined by one space.  Nulls, empty
    texts and repeated rows are treated as by :func:`encode`."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab = vocabulary(spec.value)
        ids = vocab.encode_batch(_texts(batch.column(1)))
        decimals = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), ids.value_lengths().cast(pa.int64()),
             pa.array(_sha256(pc.binary_join(decimals, " ")), pa.string()),
             pa.array(_sha256(vocab.decode_batch(ids)), pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs["doc_id"].cast("bigint").alias("id"), docs["text"].alias("text"))
    return map_rows(rows, run, "doc_id bigint, n_tokens bigint, ids_sha256 string, "
                               "decoded_sha256 string")
