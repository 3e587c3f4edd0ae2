"""Near duplicates, fingerprints and licence notices against brute force."""

import hashlib
import random
import re

import pytest
import xxhash

from shoplens.llm import licences, simhash, sketches
from shoplens.operators.components import connected_components


def texts(seed, n=120):
    """Made-up texts: random ones, near copies of one, exact copies, odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(200)]
    found = [None, "", " \n ", "one", "one two", "ONE two"]
    while len(found) < n:
        copy = list(base) if len(found) % 2 else [rng.choice(words) for _ in range(50)]
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        found.append(" ".join(copy))
    return found


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            break
    return root


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_groups_equal_all_pairs(spark, distance):
    rows = list(enumerate(texts(distance)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id bigint, text string, print string")
    prints = {i: slow_fingerprint(t) for i, t in rows}
    linked = [(a, b) for a in prints for b in prints
              if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
    want = groups_of(prints, linked)
    got = simhash.near_duplicate_groups(docs, 4, distance).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs, 4, distance).collect()}
    assert kept == set(want.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert sketches.edit_resemblance(docs).count() == 0
    assert licences.scan(docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(rows) == 301 and len({r.root for r in rows}) == 2
    assert len({r.root for r in rows if r.node <= 200}) == 1


def test_edited_texts_and_estimates(spark):
    rows = [(i * 3, t) for i, t in enumerate(texts(1))]
    got = {r.doc_id: r for r in sketches.edit_resemblance(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    grams = lambda t: {tuple(w[i:i + 5]) for w in [t.lower().split()]
                       for i in range(max(len(w) - 4, 1)) if w}
    for (i, text), (_, following) in zip(rows, [*rows[1:], rows[0]]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = grams(text), grams(edited)
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(got[i].near_edited - exact) < 0.2


def test_sketches_of_parts_merge(spark):
    from pyspark.sql import functions as F
    half = " ".join(f"w{i}" for i in range(400))
    other = " ".join(f"v{i}" for i in range(400))
    a, b = sketches.sketch(F.lit(half)), sketches.sketch(F.lit(other))
    row = spark.range(1).select(
        sketches.distinct_shingles(sketches.merge(a, b)).alias("n"),
        sketches.containment(a, sketches.merge(a, b)).alias("part")).first()
    assert 600 < row.n < 1000 and row.part > 0.7


def test_licence_notices(spark):
    # Made-up documents around well-known notices.
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT license\nmore text"), (2, None), (3, ""),
        (4, "We met under the old licence office, version two of the story."),
        (5, "This program is free software: you can redistribute it and/or modify it under the "
            "terms\nof the GNU General Public License as published by the Free Software "
            "Foundation, either\nversion 3 of the License, or (at your option) any later version."),
    ], "doc_id bigint, text string")
    assert {(r.doc_id, r.licence) for r in licences.scan(docs).collect()} == {
        (1, "MIT"), (5, "GPL-3.0")}


def best_run(text, pairs):
    """Highest Dice coefficient of any run of words with the pairs."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    own = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return max((2 * len(pairs & {*own[i:j]}) / (len(pairs) + len({*own[i:j]}))
                for i in range(len(own)) for j in range(i + 1, len(own) + 1)), default=0)


def test_notices_inside_longer_passages(spark):
    # Made-up documents: well-known notices with other words around and inside them.
    notices = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]
    rng, texts = random.Random(5), []
    for i in range(60):
        words = notices[i % len(notices)][1].split(" ")
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "the", "new word"])
        around = [" ".join(rng.choices(["shop", "of", "the", "software", "license"], k=20))
                  for _ in range(2)]
        texts.append("\n".join([around[0] + " " + " ".join(words[:5]), " ".join(words[5:])])
                     + " " + around[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {}
    for row in licences.scan(docs).collect():
        got[row.doc_id] = max(got.get(row.doc_id, 0), row.similarity)
    want = {}
    for i, text in enumerate(texts):
        best = max(best_run(text, {*licences.word_pairs(notice)}) for _, notice in notices)
        if best >= 0.8:
            want[i] = best
    assert len(want) > 30 and got.keys() == want.keys()
    assert all(abs(got[i] - want[i]) < 1e-9 for i in want)


def test_adjacent_overlapping_and_repeated_notices(spark):
    # Made-up documents.
    text = ("Copyright 2024 Example Ltd. All rights reserved. Released under the MIT License. "
            "Licensed under CC BY-SA 4.0.\n")
    docs = spark.createDataFrame(
        [(1, text, "x"), (1, text, "x"), (2, text * 300, "y"),
         (3, "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
             "International License.", "z")], "doc_id bigint, text string, licence string")
    assert {(r.doc_id, r.licence, r.similarity) for r in licences.scan(docs).collect()} == {
        (1, "MIT", 1.0), (1, "CC-BY-SA-4.0", 1.0), (2, "MIT", 1.0), (2, "CC-BY-SA-4.0", 1.0),
        (3, "CC-BY-NC-4.0", 1.0)}
    assert licences.scan(docs.limit(0)).count() == 0
