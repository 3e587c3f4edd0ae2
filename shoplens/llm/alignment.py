"""How two tokenizers cut the same texts, and which of their tokens go together.

Both tokenizers' tokens cover the same bytes, so a text falls into groups at the
byte offsets where tokens of both end.  Two tokens are linked wherever their
bytes overlap.  Most groups are one token on either side with the same bytes:
an array from each id of the first vocabulary to the id with the same bytes in
the second recognises such links, and they are counted in one vector as long as
the vocabulary.  Only the other links are counted as pairs in a shuffle.

The first vocabulary is a byte-level one (JSON file of the ``tokenizers``
library), the second a SentencePiece model with byte fallback.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bpe import byte_characters
from shoplens.llm.common import map_rows, parts, saved

# How the byte-level vocabulary splits texts into words.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
LINKS_AT_ONCE = 2_000_000  # links counted together in a task, or sent to it at once (32 MB)


class Tokenizers:
    """Both tokenizers, the bytes of their tokens and the ids of equal bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        spec = json.loads(byte_level)
        special = {token["content"] for token in spec["added_tokens"]}
        byte = {c: i for i, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte.get, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i)
            else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece,
                                          range(self.second.get_piece_size())))]
        ordinary = {token: i for i, token in enumerate(self.second_bytes)
                    if not (self.second.is_byte(i) or self.second.is_control(i)
                            or self.second.is_unknown(i))}
        self.same = np.array([ordinary.get(token, -1) for token in self.first_bytes], np.int64)
        self.lengths = [np.array(list(map(len, tokens)), np.int64)
                        for tokens in (self.first_bytes, self.second_bytes)]
        # Each id as text, followed by what may follow it in a description of groups.
        self.texts = [f"{i}{end}" for tokens, ends in ((self.first_bytes, ",|"),
                                                       (self.second_bytes, ",;"))
                      for i in range(len(tokens)) for end in ends]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a text after a space in both vocabularies; none if they do
        not give back its bytes."""
        if not text:
            return [], []
        first, second = self.first.encode_ordinary(" " + text), self.second.encode(text)
        whole = b" " + text.encode()
        if (b"".join(map(self.first_bytes.__getitem__, first)) != whole
                or b"".join(map(self.second_bytes.__getitem__, second)) != whole):
            return [], []
        return first, second


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """The two tokenizers, built once per process."""
    return Tokenizers(byte_level, pieces)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each text's ids start (and the last ends)."""
    return (np.array([i for text in ids for i in text], np.int64),
            np.cumsum([0, *map(len, ids)]))


def align_texts(both: Tokenizers, texts: list[str | None]) -> dict[str, pa.Array]:
    """Columns that describe how the tokens of each text go together.

    The texts are handled as one: tokens of both kinds end wherever a text does."""
    encoded = [both.encode(text) for text in texts]
    a, a_starts = _flat([first for first, _ in encoded])
    b, b_starts = _flat([second for _, second in encoded])
    a_ends, b_ends = np.cumsum(both.lengths[0][a]), np.cumsum(both.lengths[1][b])
    # Bytes between two neighbouring cuts belong to one token of each kind: a link.
    cuts = np.union1d(a_ends, b_ends)
    a_cut, b_cut = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    is_a, is_b = np.zeros(len(cuts), bool), np.zeros(len(cuts), bool)
    is_a[a_cut], is_b[b_cut] = True, True
    end = is_a & is_b
    links = a[np.cumsum(is_a) - is_a] * len(both.second_bytes) + b[np.cumsum(is_b) - is_b]
    group = np.cumsum(end) - end
    # Position of each token if the groups' tokens stand one group after the other.
    a_group, b_group = group[a_cut], group[b_cut]
    text = np.empty(len(a) + len(b), np.int64)
    text[np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")] = 2 * a + end[a_cut]
    text[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
        2 * (len(both.first_bytes) + b) + end[b_cut])
    digests, distinct, times = [], [], []
    starts = a_starts + b_starts
    last = np.append(0, a_cut + 1)[a_starts]
    for i in range(len(texts)):
        described = "".join(map(both.texts.__getitem__, text[starts[i]:starts[i + 1]].tolist()))
        digests.append(hashlib.sha256(described[:-1].encode()).hexdigest() if described else "")
        found, n = np.unique(links[last[i]:last[i + 1]], return_counts=True)
        distinct.append(found)
        times.append(n.astype(np.int32))
    offsets = np.cumsum([0, *map(len, distinct)]).astype(np.int32)
    return {"n_a": pa.array(np.diff(a_starts)), "n_b": pa.array(np.diff(b_starts)),
            "n_groups": pa.array(np.diff(np.append(0, np.cumsum(end))[last])),
            "n_links": pa.array(np.diff(last)), "groups_sha256": pa.array(digests, pa.string()),
            "links": pa.ListArray.from_arrays(offsets, np.concatenate(distinct)),
            "times": pa.ListArray.from_arrays(offsets, np.concatenate(times))}


def count_links(aligned: DataFrame, same: np.ndarray, width: int) -> DataFrame:
    """How often each pair of tokens is linked: ``(link, n)``.  ``same`` has the
    second vocabulary's id for each id of the first, or -1; a link is the first
    id times ``width``, the second vocabulary's size, plus the second id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal = np.zeros(len(same), np.int64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def others() -> pa.RecordBatch:
            links, at = np.unique(np.concatenate([np.empty(0, np.int64), *[x for x, _ in held]]),
                                  return_inverse=True)
            n = np.bincount(at, np.concatenate([np.empty(0), *[n for _, n in held]]), len(links))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n.astype(np.int64))],
                                              ["link", "n"])

        for batch in batches:
            links, times = (batch.column(i).flatten().to_numpy() for i in range(2))
            a, b = links // width, links % width
            fast = same[a] == b
            equal += np.bincount(a[fast], times[fast], len(same)).astype(np.int64)
            held.append((links[~fast], times[~fast]))
            if sum(len(x) for x, _ in held) > LINKS_AT_ONCE:
                yield others()
        yield others()
        a = np.flatnonzero(equal)
        yield pa.RecordBatch.from_arrays([pa.array(a * width + same[a]), pa.array(equal[a])],
                                         ["link", "n"])

    return (aligned.select("links", "times").mapInArrow(run, "link bigint, n bigint")
                   .groupBy("link").agg(F.sum("n").alias("n")))


def _add_counts(aligned: DataFrame, table: pa.Table, best: np.ndarray) -> DataFrame:
    """Add the counts of the table's links to ``n_best`` and ``count_sum``."""
    table = table.sort_by("link")
    sent = aligned.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(), table["n"].to_numpy(), best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for batch in batches:
            lists = batch.column("links")
            links, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            hit = known[place] == links if len(known) else np.zeros(len(links), bool)
            count = np.zeros(len(links), np.int64)
            count[hit] = n[place[hit]]
            highest = hit & (count == best[links % len(best)])
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for name, value in (("n_best", times * highest), ("count_sum", times * count)):
                total = np.diff(np.append(0, np.cumsum(value, dtype=np.int64))[ends])
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, name, pa.array(
                    total + batch.column(at).to_numpy()))
            yield batch

    return aligned.mapInArrow(run, aligned.schema)


def align(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Compare the tokens of two vocabularies in every text: ``(doc_id, n_a,
    n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``.

    ``n_best`` counts the links whose pair of tokens is linked in all texts at
    least as often as any other pair with the same second token; ``count_sum``
    adds up how often the pairs are linked in all texts.  The digest is that of
    the groups, as in ``1,2|3;4|5``.

    A text that is null, empty or not given back exactly by both tokenizers has
    no tokens.  Repeated rows count and are returned each time; other columns
    are ignored, whatever their names."""
    spark = docs.sparkSession
    with open(byte_level_path, encoding="utf-8") as file, open(pieces_path, "rb") as model:
        files = file.read(), model.read()
    sent = spark.sparkContext.broadcast(files)
    both = tokenizers(*files)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = align_texts(tokenizers(*sent.value), batch.column(1).to_pylist())
        nothing = pa.array(np.zeros(batch.num_rows, np.int64))
        return pa.RecordBatch.from_pydict(
            {"doc_id": batch.column(0), **columns, "n_best": nothing, "count_sum": nothing})

    rows = docs.select(docs["doc_id"].cast("bigint").alias("id"), docs["text"].alias("text"))
    aligned = saved(map_rows(
        rows, run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                   "groups_sha256 string, links array<bigint>, times array<int>, "
                   "n_best bigint, count_sum bigint"), "token-links")
    width = len(both.second_bytes)
    counts = saved(count_links(aligned, both.same, width), "link-counts")
    # One row for each token of the second vocabulary.
    highest = counts.groupBy((F.col("link") % width).alias("b")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(width, np.int64)
    best[highest["b"].to_numpy()] = highest["n"].to_numpy()
    for table, last in parts(counts, ["link"], LINKS_AT_ONCE):
        aligned = _add_counts(aligned, table, best)
        aligned = aligned if last else saved(aligned, "token-links")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          "groups_sha256")
