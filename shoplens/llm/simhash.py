"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles.  Fingerprints that differ in few bits are
linked, and linked documents form groups.

Links are found by multi-index hashing.  The 64 bits are cut into three
segments.  If two fingerprints differ in at most ``r`` bits, then some segment
differs in at most its share of ``r`` bits, so every fingerprint is stored
under its value of each segment and looked up under all values within that
small Hamming ball.  Fingerprints that meet are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import map_rows, saved, utf8_texts
from shoplens.operators.components import connected_components

SEED = 42
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over its shingles of ``shingle`` words, with
    A-Z lower-cased; a shorter text is one shingle, one without words is 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, last)],
                      np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row ``(id, print)`` per document; ``print`` holds the 64 bits as a
    signed integer.  A null text counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(text, shingle) for text in utf8_texts(batch.column(1))]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
            ["id", "print"])

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return map_rows(rows, run, "id bigint, print bigint")


def _lookups(prints: DataFrame, distance: int) -> DataFrame:
    """Rows ``(key, print)``: each fingerprint under the values of each segment
    it is stored or looked up under.

    The segments' radii add up to ``distance - 2``: were every segment to
    differ by more than its radius, the total would exceed ``distance``.  Of
    two values that differ in one bit, only the one where it is 0 looks the
    other up, and likewise the smaller one for more bits."""
    total = max(distance - len(SEGMENTS) + 1, 0)
    keys = []
    for i, (first, width) in enumerate(SEGMENTS):
        radius = total // len(SEGMENTS) + (i < total % len(SEGMENTS))
        value = F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << width) - 1))
        masks = [sum(1 << bit for bit in bits)
                 for size in range(radius + 1) for bits in combinations(range(width), size)]
        others = F.transform(F.array(*[F.lit(m).cast("bigint") for m in masks]),
                             lambda mask: value.bitwiseXOR(mask))
        keys.append(F.transform(F.filter(others, lambda other: other >= value),
                                lambda other: other + F.lit(i << 32)))
    return prints.select(F.explode(F.concat(*keys)).alias("key"), "print")


def _spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """Links that join all fingerprints reachable from each other: at most one
    per fingerprint.  Each step compares one fingerprint with those not yet
    reached, so a dense group is used up in a few steps."""
    links = []
    unseen = prints
    while len(unseen) > 1:
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            start = reached.pop()
            near = np.bitwise_count(unseen ^ start) <= distance
            if near.any():
                links.append((start, unseen[near]))
                reached.extend(unseen[near])
                unseen = unseen[~near]
    return links


def _compare(keys: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links between the fingerprints that share a key (rows sorted by key)."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    sizes = np.diff(starts, append=len(keys))
    pairs = starts[sizes == 2]
    near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance
    a, b = [prints[pairs[near]]], [prints[pairs[near] + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        for one, others in _spanning_links(prints[start:start + size], distance):
            a.append(np.full(len(others), one))
            b.append(others)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)], ["a", "b"])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in at most
    ``distance`` bits, enough of them to connect all that are connected.

    Rows are dealt by segment value and sorted, then compared key by key as
    they stream by.  A worker holds the distinct fingerprints of one key, 8
    bytes each, never the documents that share them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:cut], prints[:cut]))
                yield _compare(*map(np.concatenate, zip(*held)), distance)
                held = []
            held.append((keys[cut:], prints[cut:]))
        if held:
            yield _compare(*map(np.concatenate, zip(*held)), distance)

    lookups = _lookups(prints.select("print").where("print is not null").distinct(), distance)
    return (lookups.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most
    ``distance`` bits: rows ``(doc_id, fingerprint, component_id)`` with the
    fingerprint as 16 hexadecimal digits and the smallest doc_id of the group.

    Every input row gives one row; equal fingerprints, those of empty texts
    included, are always in one group.  A null doc_id stays null and names a
    group only if no other member has an id.  Extra columns are ignored."""
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("id").alias("least"))
    roots = connected_components(near_links(prints, distance)).withColumnRenamed("node", "print")
    rooted = saved(nodes.join(roots, "print", "left")
                   .select("print", "least", F.coalesce("root", "print").alias("root")), "groups")
    groups = (rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
              .select("print", "component_id"))
    return prints.join(groups, "print").select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one document of each group: the one with the smallest doc_id.

    Rows without a doc_id cannot be told apart and are all kept; of several
    rows with the kept doc_id, all are kept.  All columns are returned."""
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
