"""Training-order materialisation: token ids in shuffled, fixed-length sequences.

Documents are tokenized and cut into pieces of equal length.  A keyed Feistel
permutation gives each piece a place in one global random order.  A piece's
number, which is permuted, comes from its document alone, so the order is the
same in every run and for any split of the input.  Each range of places is
written by one task to one file; the documents' shorter last pieces are packed
end to end there.  All records have the same length, so a reader finds any slot
by its offset and resumes there.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import map_rows, saved

LENGTH = 2048
# How byte-level vocabularies of this kind split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A piece's number: so many bits of its document's hash, then its own number
# within the document.
DOCUMENT_BITS = 40
PIECE_BITS = 20
PLACES = 1 << DOCUMENT_BITS + PIECE_BITS
MANIFEST = "shard int, file string, n_sequences bigint, n_tokens bigint, sha256 string"


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer of a rank file's content."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in pairs})


def permute(numbers: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Places of ``numbers`` in a pseudo-random order of ``range(size)``.

    A Feistel network permutes the smallest square power of two that holds
    ``size``; a result outside the range is permuted again until it is inside."""
    half = np.uint64(max((size - 1).bit_length() + 1, 2) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    places = numbers.astype(np.uint64)
    outside = np.ones(len(places), bool)
    while outside.any():
        left, right = places[outside] >> half, places[outside] & mask
        for i in range(rounds):
            mixed = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % 2 ** 64)) \
                * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        places[outside] = (left << half) | right
        outside = places >= size
    return places.astype(np.int64)


def pieces(docs: DataFrame, ranks: bytes, key: int, length: int = LENGTH) -> DataFrame:
    """Pieces of all documents, ``(place, tokens)``; ``tokens`` are up to
    ``length`` little-endian 16-bit ids.  Each document ends with the first id
    that the vocabulary leaves free."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(part: pa.RecordBatch) -> pa.RecordBatch:
        encoding = tokenizer(shared.value)
        end = encoding.max_token_value + 1
        numbers, tokens = [], []
        for document, text in zip(*[column.to_pylist() for column in part.columns]):
            data = np.array([*encoding.encode_ordinary(text or ""), end], "<u2").tobytes()
            own = [data[at:at + 2 * length] for at in range(0, len(data), 2 * length)]
            numbers.extend(range(document << PIECE_BITS, (document << PIECE_BITS) + len(own)))
            tokens.extend(own)
        places = permute(np.array(numbers, np.int64), PLACES, key)
        return pa.RecordBatch.from_arrays([pa.array(places), pa.array(tokens, pa.binary())],
                                          ["place", "tokens"])

    document = F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << DOCUMENT_BITS))
    return map_rows(docs.select(document.alias("document"), docs["text"]), encoded,
                    "place bigint, tokens binary")


def packed(batches: Iterator[pa.RecordBatch], end: int, length: int) -> Iterator[tuple[bytes, int]]:
    """Whole sequences of the pieces in turn, and how many tokens each lot of
    pieces had.  ``end`` fills up the last sequence."""
    stride, rest = 2 * length, b""
    for batch in batches:
        full, n_bytes = [], 0
        for tokens in batch.column(0).to_pylist():
            n_bytes += len(tokens)
            if len(tokens) < stride:
                rest += tokens
                if len(rest) < stride:
                    continue
                tokens, rest = rest[:stride], rest[stride:]
            full.append(tokens)
        yield b"".join(full), n_bytes // 2
    if rest:
        yield rest + np.full(length - len(rest) // 2, end, "<u2").tobytes(), 0


def write_shards(docs: DataFrame, ranks_path: str, folder: str, key: int = 1,
                 shards: int | None = None, length: int = LENGTH) -> DataFrame:
    """Write all documents as shuffled token sequences to ``folder``.

    Returns the manifest ``(shard, file, n_sequences, n_tokens, sha256,
    first_slot)``: slot ``s`` lies in the last shard with ``first_slot <= s``,
    ``2 * length * (s - first_slot)`` bytes into its file.  There are as many
    shards as shuffle partitions unless stated; the same number of shards gives
    the same files, however the input is split.  A null text is an empty
    document (only its end token); repeated rows are written as often as they
    occur, next to each other; no documents give an empty manifest.

    A file appears under its name once complete.  A task that runs again
    writes the same bytes, so lost executors leave no trace."""
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    end = tokenizer(ranks).max_token_value + 1
    files, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    files.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if ":" in folder else fs.LocalFileSystem()
        shard, n_sequences, n_tokens, digest = TaskContext.get().partitionId(), 0, 0, hashlib.sha256()
        name = f"shard-{shard:06d}.bin"
        unfinished = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
        out = None
        for data, n in packed(batches, end, length):
            n_tokens += n
            if data:
                out = out or store.open_output_stream(unfinished, compression=None)
                out.write(data)
                digest.update(data)
                n_sequences += len(data) // (2 * length)
        if out:
            out.close()
            store.move(unfinished, posixpath.join(root, name))
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "file": name, "n_sequences": n_sequences, "n_tokens": n_tokens,
                "sha256": digest.hexdigest()}], pa.schema([
                    ("shard", pa.int32()), ("file", pa.string()), ("n_sequences", pa.int64()),
                    ("n_tokens", pa.int64()), ("sha256", pa.string())]))

    # Places are spread evenly, so equal ranges of them hold equal shares.
    share = F.expr(f"int(place div {-(-PLACES // shards)})")
    written = (pieces(docs, ranks, key, length)
               .repartitionById(shards, share).sortWithinPartitions("place", "tokens")
               .select("tokens").mapInArrow(run, MANIFEST))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return saved(written, "manifest").withColumn(
        "first_slot", F.coalesce(F.sum("n_sequences").over(before), F.lit(0)))


def read_slots(folder: str, manifest: list, start: int, count: int,
               length: int = LENGTH) -> np.ndarray:
    """Token ids of ``count`` sequences from slot ``start`` on, one per row.
    ``manifest`` holds the rows that :func:`write_shards` returned."""
    files, root = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    found = [np.empty((0, length), "<u2")]
    for row in sorted(manifest, key=lambda row: row["first_slot"]):
        skip = max(start - row["first_slot"], 0)
        take = min(start + count - row["first_slot"], row["n_sequences"]) - skip
        if take > 0:
            with files.open_input_file(posixpath.join(root, row["file"])) as file:
                data = file.read_at(take * 2 * length, skip * 2 * length)
            found.append(np.frombuffer(data, "<u2").reshape(take, length))
    return np.concatenate(found)
