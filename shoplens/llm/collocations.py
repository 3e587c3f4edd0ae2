"""Phrases whose words stand together more often than chance puts them there.

Words that occur often enough are numbered by frequency and the texts become
arrays of these numbers.  Neighbouring numbers are counted inside tasks: the
table of all pairs is cut into square tiles of frequency ranks, tiles with many
pairs are counted by direct address in a dense array, the others as sorted
pairs.  Frequent pairs are numbered by frequency in turn and replace the words
in the arrays, so that counting neighbours again gives phrases of one more
word.  A phrase can only be frequent if both phrases it overlaps are, so
nothing is lost.

The tables that translate words and pairs to numbers are sent to the tasks in
parts of bounded size, with one pass over the arrays for each.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import ROWS_AT_ONCE, parts, ranked, saved, utf8_texts

# Punctuation and line ends, which no phrase crosses, become one byte that UTF-8 never uses.
BREAK = b"\xff"
PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FOLD = bytes.maketrans(CAPITALS + PUNCTUATION, CAPITALS.lower() + BREAK * len(PUNCTUATION))

WORDS_AT_ONCE = 500_000      # words held in a task at once, about 60 MB
PAIRS_AT_ONCE = 2_000_000    # pairs of one translation table, 24 MB
COUNTED_AT_ONCE = 4_000_000  # neighbours counted together in a task
TILE = 1024                  # ranks along a tile's side
TILES = 64                   # tiles along each side of the part that may be counted densely
DENSE_PAIRS = TILE * TILE // 8


def tokens(text: bytes) -> list[bytes]:
    """Words of a text with ASCII capitals folded, and :data:`BREAK` between pieces."""
    return text.translate(FOLD).replace(BREAK, b" \xff ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word: ``(lang, word, n)``."""
    def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            counts.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()),
                 pa.array(list(counts), pa.binary()).cast(pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])
        found.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                found[lang].update(tokens(text))
                if sum(map(len, found.values())) > WORDS_AT_ONCE:
                    yield from rows(found)
        yield from rows(found)

    return (docs.mapInArrow(run, "lang string, word string, n bigint")
                .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *arrays]))


def _tidy(lists: pa.ListArray, ids: np.ndarray) -> pa.ListArray:
    """``ids`` in rows like those of ``lists``, with one -1 after each run of
    ids and no other.  Every row of ids ends with -1, so rows may be joined."""
    gap = np.append(True, ids < 0)
    keep = ~(gap[1:] & gap[:-1])
    ends = np.append(0, np.cumsum(keep))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return pa.ListArray.from_arrays(ends[offsets].astype(np.int32), ids[keep])


def number_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Every text as an array of its words' ids; -1 stands for punctuation and
    words without an id, and ends every array."""
    def translate(rows: DataFrame, table: pa.Table, last: bool) -> DataFrame:
        sent = rows.sparkSession.sparkContext.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids: dict[str, dict[bytes, int]] = defaultdict(dict)
            columns = [sent.value[name].to_pylist() for name in ("lang", "word", "id")]
            for lang, word, i in zip(*columns):
                ids[lang][word.encode()] = i
            for whole in batches:
                for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                    batch = whole.slice(start, ROWS_AT_ONCE)
                    found = []
                    for lang, text in zip(batch.column(0).to_pylist(),
                                          utf8_texts(batch.column(1))):
                        words = [*tokens(text), BREAK]
                        found.append(np.fromiter(map(ids[lang].get, words, repeat(-1)),
                                                 np.int32, len(words)))
                    lists = _lists(found)
                    known = batch.column(2).flatten().to_numpy()
                    new = lists.values.to_numpy()
                    new = np.maximum(new, known) if len(known) else new
                    if last:
                        yield pa.RecordBatch.from_arrays([_tidy(lists, new)], ["ids"])
                    else:
                        lists = pa.ListArray.from_arrays(lists.offsets, new)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0), batch.column(1), lists], ["lang", "text", "ids"])

        columns = "ids array<int>" if last else "lang string, text string, ids array<int>"
        return rows.mapInArrow(run, columns)

    rows = docs.withColumn("ids", F.expr("cast(array() as array<int>)"))
    for table, last in parts(words.select("lang", "word", "id"), ["word"], WORDS_AT_ONCE):
        rows = saved(translate(rows, table, last), "word-ids")
    return rows


def _neighbours(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose id and next id are both known, and the two as one number."""
    at = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    return at, ids[at].astype(np.int64) << 32 | ids[at + 1]


def tally(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs (``left << 32 | right``) and their counts."""
    left, right = (pairs >> 32) // TILE, (pairs & 0xFFFFFFFF) // TILE
    tile = np.where((left < TILES) & (right < TILES), left * TILES + right, TILES * TILES)
    dense = np.flatnonzero(np.bincount(tile, minlength=1)[:TILES * TILES] >= DENSE_PAIRS)
    for t in dense:
        inside = pairs[tile == t]
        counts = np.bincount((inside >> 32) % TILE * TILE + (inside & 0xFFFFFFFF) % TILE)
        cells = np.flatnonzero(counts)
        yield ((t // TILES * TILE + cells // TILE) << 32 | (t % TILES * TILE + cells % TILE),
               counts[cells])
    yield np.unique(pairs[~np.isin(tile, dense)] if len(dense) else pairs, return_counts=True)


def count_neighbours(texts: DataFrame) -> DataFrame:
    """How often each pair of ids stands together: ``(left, right, n)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> Iterator[pa.RecordBatch]:
            for pairs, counts in tally(np.concatenate([np.empty(0, np.int64), *held])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)),
                     pa.array(counts)], ["left", "right", "n"])
            held.clear()

        for batch in batches:
            held.append(_neighbours(batch.column(0).flatten().to_numpy())[1])
            if sum(map(len, held)) > COUNTED_AT_ONCE:
                yield from rows()
        yield from rows()

    return (texts.select("ids").mapInArrow(run, "left int, right int, n bigint")
                 .groupBy("left", "right").agg(F.sum("n").alias("n")))


def number_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The arrays with each id replaced by that of the pair it begins, or -1."""
    def translate(rows: DataFrame, table: pa.Table, last: bool) -> DataFrame:
        keys = table["left"].to_numpy().astype(np.int64) << 32 | table["right"].to_numpy()
        order = np.argsort(keys)
        sent = rows.sparkSession.sparkContext.broadcast(
            (keys[order], table["id"].to_numpy()[order]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, ids = sent.value
            for batch in batches:
                lists = batch.column(0)
                old = lists.flatten().to_numpy()
                known = batch.column(1).flatten().to_numpy()
                new = known.copy() if len(known) else np.full(len(old), -1, np.int32)
                if len(keys):
                    at, pair = _neighbours(old)
                    place = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
                    hit = keys[place] == pair
                    new[at[hit]] = ids[place[hit]]
                if last:
                    yield pa.RecordBatch.from_arrays([_tidy(lists, new)], ["ids"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [lists, pa.ListArray.from_arrays(lists.offsets, new)], ["ids", "new"])

        return rows.mapInArrow(run, "ids array<int>" + ("" if last else ", new array<int>"))

    rows = texts.withColumn("new", F.expr("cast(array() as array<int>)"))
    for table, last in parts(pairs.select("left", "right", "id"), ["left", "right"],
                             PAIRS_AT_ONCE):
        rows = saved(translate(rows, table, last), "phrase-ids")
    return rows


def _phrases(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Text and counts of phrases, each given by the two that it overlaps."""
    left = shorter.select(F.col("id").alias("left"), "lang", "phrase", "heads")
    right = shorter.select(F.col("id").alias("right"), "last", "tails")
    count = F.array("n")
    return (pairs.join(left, "left").join(right, "right")
                 .select("id", "left", "right", "lang", "n", "last",
                         F.concat_ws(" ", "phrase", "last").alias("phrase"),
                         F.concat("heads", count).alias("heads"),
                         F.concat("tails", count).alias("tails")))


def _scored(phrases: DataFrame, longer: DataFrame | None, words: int) -> DataFrame:
    """Weakest cut of every phrase that is not always part of a longer one."""
    if longer is not None:
        around = (longer.select(F.col("left").alias("id"), F.col("n").alias("m"))
                  .unionByName(longer.select(F.col("right").alias("id"), F.col("n").alias("m")))
                  .groupBy("id").agg(F.max("m").alias("m")))
        phrases = phrases.join(around, "id", "left").where("m is null or m < n")
    cuts = [F.expr(f"""struct(
                (1000 * cast(n as decimal(18, 0)) * cast(total as decimal(16, 0)))
                    div (cast(heads[{k - 1}] as decimal(19, 0))
                         * cast(tails[{words - k - 1}] as decimal(19, 0))) as score,
                {k} as k, heads[{k - 1}] as l, tails[{words - k - 1}] as r)""")
            for k in range(1, words)]
    return (phrases.withColumn("cut", F.array_min(F.array(*cuts)))
                   .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                           F.col("total").alias("n"), "cut.score"))


def mine(docs: DataFrame, min_count: int = 100, max_words: int = 5,
         limit: int = 2000) -> DataFrame:
    """The ``limit`` strongest collocations of every language:
    ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase of 2 to ``max_words`` words is a candidate if it occurs ``a >=
    min_count`` times without punctuation or a line end inside.  Cut in two
    parts that occur ``l`` and ``r`` times among the language's ``n`` words, its
    score is ``floor(1000 * a * n / (l * r))``, for the cut with the lowest one
    (the first of these).  A phrase that occurs only inside one longer
    candidate is left out.  Ties go to the more frequent phrase, then in order
    of the text.

    A null text has no words and a null language is ``und``; repeated rows
    count each time; other columns are ignored, whatever their names."""
    docs = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"),
                       docs["text"].alias("text"))
    counts = saved(count_words(docs), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= min_count)
    words = ranked(frequent, [F.desc("n"), "lang", "word"], "frequent-words")
    texts = number_words(docs, words)
    levels = [words.select("id", "lang", "n", F.col("word").alias("last"),
                           F.col("word").alias("phrase"), F.array("n").alias("heads"),
                           F.array("n").alias("tails"))]
    for size in range(2, max_words + 1):
        pairs = ranked(count_neighbours(texts).where(F.col("n") >= min_count),
                       [F.desc("n"), "left", "right"], "frequent-pairs")
        levels.append(saved(_phrases(pairs, levels[-1]), "phrases"))
        if size < max_words:
            texts = number_pairs(texts, pairs)
    levels.append(None)
    scored = None
    for size in range(2, max_words + 1):
        phrases = levels[size - 1].join(F.broadcast(totals), "lang")
        found = _scored(phrases, levels[size], size)
        scored = found if scored is None else scored.unionByName(found)
    return best_per_language(scored, limit)


def best_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` phrases by score, first within shares of a language."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in ([F.col("lang"), share], [F.col("lang")]):
        scored = (scored.withColumn("rank", F.row_number().over(
                      Window.partitionBy(*keys).orderBy(*order)))
                  .where(F.col("rank") <= limit))
    numbers = [F.col(name).cast("bigint") for name in ("rank", "a", "l", "r", "n", "score")]
    return scored.select("lang", numbers[0].alias("rank"), "phrase",
                         *[c.alias(name) for c, name in zip(numbers[1:], ("a", "l", "r", "n",
                                                                          "score"))])
