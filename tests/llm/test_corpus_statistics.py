"""Collocations, token alignment and nearest neighbours against brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import alignment, bpe, collocations, nearest

# Made-up rows with nulls, odd white space, punctuation and repeats; the last
# column's name clashes with one of the results.
ODD = [(None, None), ("", "en"), (" \t\n", None), ("One, two. ONE two!one two", "en"),
       ("one\x0btwo\x1cthree one two", ""), ("été une Été", "fr"), ("a b " * 3000, "de")]


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, -1.0) for i, (text, lang) in enumerate(rows)],
                                 "doc_id bigint, text string, lang string, n double")


def random_texts(seed, n=150):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(40)]
    texts = []
    for _ in range(n):
        ends = [" "] * 8 + [", ", ".\n"]
        texts.append(("".join(rng.choice(words) + rng.choice(ends)
                              for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None])))
    return texts + texts[:20] + ODD


def collocations_by_hand(rows, min_count, max_words, limit):
    counts, totals = defaultdict(Counter), Counter()
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(capitals)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p))
                 for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        found = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k)
                               for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(found)[:limit])]
    return sorted(result)


@pytest.mark.parametrize("small_parts", [False, True])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, small_parts):
    if small_parts:  # several translation tables, dense tiles and early partial counts
        for name, value in (("WORDS_AT_ONCE", 11), ("PAIRS_AT_ONCE", 17), ("TILE", 4),
                            ("COUNTED_AT_ONCE", 500), ("DENSE_PAIRS", 3)):
            monkeypatch.setattr(collocations, name, value)
    rows = random_texts(3)
    got = collocations.mine(documents(spark, rows), min_count=6, max_words=4, limit=25)
    want = collocations_by_hand(rows, 6, 4, 25)
    assert len(want) > 60
    assert sorted(map(tuple, got.collect())) == want


def test_scores_beyond_64_bits(spark):
    # Counts as a corpus of 10^14 words would give them.
    a, n = 9 * 10**12, 10**14
    pairs = spark.createDataFrame([(0, "en", "x y", a, [a, a], [a + 7, a], n)],
                                  "id int, lang string, phrase string, n bigint, "
                                  "heads array<bigint>, tails array<bigint>, total bigint")
    assert collocations._scored(pairs, None, 2).first().score == 1000 * a * n // (a * (a + 7))


def alignment_by_hand(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(bpe.byte_characters())}
    names = {i: name for name, i in first.get_vocab().items()}
    per_text, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(map(byte.get, names[i])) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
            a = b = []
        # The token of each byte; a link is every pair found at some byte.
        a_at = [i for i in range(len(a)) for _ in a_bytes[i]]
        b_at = [i for i in range(len(b)) for _ in b_bytes[i]]
        links = sorted(set(zip(a_at, b_at)))
        groups, end_a, end_b = [], 0, 0
        for at in range(1, len(a_at) + 1):
            if at == len(a_at) or (a_at[at] != a_at[at - 1] and b_at[at] != b_at[at - 1]):
                i, j = a_at[at - 1] + 1, b_at[at - 1] + 1
                groups.append(f"{','.join(map(str, a[end_a:i]))}|{','.join(map(str, b[end_b:j]))}")
                end_a, end_b = i, j
        linked = [(a[i], b[j]) for i, j in links]
        counts.update(linked)
        per_text.append((len(a), len(b), groups, linked))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, n_a, n_b, len(groups), len(linked),
             sum(counts[pair] == best[pair[1]] for pair in linked),
             sum(counts[pair] for pair in linked),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for i, (n_a, n_b, groups, linked) in enumerate(per_text)]


@pytest.mark.parametrize("at_once", [2_000_000, 40])
def test_alignment_equals_comparing_bytes(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    folder = os.environ["TOKENIZER_DIR"]
    rows = [*ODD, ("<|endoftext|> and <s> are text ﬁ 梦 \U0001F600\x00", "en"), ("a▁b", "en"),
            ("  two  spaces ", "en"), (" " * 50_000, "en"), ("x" * 5000, "en"),
            *[("unbelievably tokenised Überraschungen, l'été!", "de")] * 3]
    got = alignment.align(documents(spark, rows), os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "piece_bpe_32k.model"))
    assert sorted(map(tuple, got.collect())) == alignment_by_hand([t for t, _ in rows], folder)


def vectors(spark, matrix, extra=()):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(matrix)]
    return spark.createDataFrame([*rows, *extra],
                                 "vec_id bigint, embedding array<float>, score string")


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_neighbours_found(spark, spread):
    # Random directions are the hardest case; lengths are equal or differ widely.
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((4000, 32)) * np.exp(spread * rng.standard_normal((4000, 1)))
    matrix = matrix.astype(np.float32).astype(float)
    table = vectors(spark, matrix)
    got = defaultdict(list)
    for row in nearest.search(table, table.where("vec_id % 20 = 0"), k=10).orderBy("rank").collect():
        assert row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12)
        got[row.query_id].append(row.vec_id)
    found = 0
    for i in range(0, 4000, 20):
        exact = matrix @ matrix[i]
        exact[i] = -np.inf
        assert len(got[i]) == 10
        found += len(set(got[i]) & set(np.argsort(-exact)[:10].tolist()))
    assert found >= 0.93 * 2000


def test_odd_vectors(spark):
    nan = float("nan")
    table = vectors(spark, [[1, 0], [1, 0], [0, 1], [2, 0]], [
        (4, None, "x"), (5, [nan, 1.0], "x"), (6, [0.0, 0.0], "x"), (7, [None, 1.0], "x"),
        (8, [], "x"), (None, [1.0, 1.0], "x"), (3, [2.0, 0.0], "x"), (9, [1.0], "x")])
    got = nearest.search(table, table, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got if r.query_id in (0, 9)] == [
        (0, 3, 2.0), (0, 1, 1.0), (0, 9, 1.0), (9, 3, 2.0), (9, 0, 1.0), (9, 1, 1.0)]
    assert {r.query_id for r in got} == {0, 1, 2, 3, 9}


def test_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(spark, [("x", "en")]).limit(0)
    assert collocations.mine(docs).count() == 0
    assert alignment.align(docs, os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    table = vectors(spark, [[1.0]]).limit(0)
    assert nearest.search(table, table).count() == 0
