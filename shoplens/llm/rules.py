"""Quality rules: a decision list learned from labelled documents.

Every document is described by a few counts.  From documents labelled good or
bad, sequential covering learns an ordered list of rules such as
``symbols_per_word >= 0.4 AND word_length >= 5.1``: a rule is grown one
threshold at a time, pruned on held-out documents, kept if it is precise
there, and the documents it covers are set aside before the next one.  The
list is applied as one conditional Spark expression that a person can read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.llm.common import utf8_texts

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_exclamations")

# What rules may test, from the counts above.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "capital_share": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
}

# Documents with fewer words, or with more than this percentage of their words
# in repeated three-word windows, are rejected whatever the rules say.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(set(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)
    _, windows, counts = np.unique(pairs * len(number) + ids[2:], return_inverse=True,
                                   return_counts=True)
    repeated = np.concatenate([counts[windows] > 1, [False, False]])
    repeated[1:] |= repeated[:-1].copy()
    repeated[2:] |= np.concatenate([counts[windows] > 1])
    return int(repeated.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    without = lambda characters: len(text) - len(text.translate(None, characters))
    continuation = len(text) - len(text.decode("utf-8", "replace"))
    return (len(words), len(text) - continuation - without(SPACE), without(SYMBOLS),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            without(CAPITALS), text.count(b"!"))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def counts(texts: pa.Array) -> pa.Array:
    """The numbers named in ``COUNTS`` of each text; a null text has no words."""
    rows = np.array([text_counts(text) for text in utf8_texts(texts)], np.int64)
    return pa.StructArray.from_arrays([*map(pa.array, rows.reshape(-1, len(COUNTS)).T)], COUNTS)


# Otherwise a filter on the numbers makes a second Python worker count everything again.
counts = counts.asNondeterministic()


@dataclass(frozen=True)
class Test:
    """One threshold: ``feature >= value`` or ``feature < value``."""

    feature: str
    at_least: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value:.6g}"

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        above = rows[self.feature].to_numpy() >= self.value
        return above if self.at_least else ~above


def _covered(rule: list[Test], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *[t.holds(rows) for t in rule]])


def _best_test(rows: pd.DataFrame, bad: np.ndarray) -> tuple[float, Test | None]:
    """The threshold with the highest information gain on the bad documents."""
    best: tuple[float, Test | None] = (0.0, None)
    before = np.log2(bad.mean())
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(np.diff(ordered) > 0)
        if not len(cuts):
            continue
        below, size = hits[cuts], cuts + 1
        for at_least, p, n in ((False, below, size), (True, hits[-1] - below, len(bad) - size)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
            i = int(np.argmax(gain))
            if gain[i] > best[0]:
                middle = (ordered[cuts[i]] + ordered[cuts[i] + 1]) / 2
                best = (float(gain[i]), Test(feature, at_least, float(middle)))
    return best


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, min_precision: float = 0.97,
                min_covered: int = 3, max_tests: int = 4) -> list[list[Test]]:
    """Learn rules that recognise bad documents.  Every third row is held out
    for pruning; a rule must be right on ``min_precision`` of the held-out rows
    it covers, and cover at least ``min_covered``."""
    held = np.arange(len(rows)) % 3 == 2
    grow, grow_bad, prune, prune_bad = rows[~held], bad[~held], rows[held], bad[held]
    rules: list[list[Test]] = []
    while grow_bad.any():
        rule: list[Test] = []
        inside = np.ones(len(grow), bool)
        while len(rule) < max_tests and not grow_bad[inside].all():
            _, test = _best_test(grow[inside], grow_bad[inside])
            if test is None:
                break
            rule.append(test)
            inside &= test.holds(grow)

        def worth(tests: list[Test]) -> float:
            covered = _covered(tests, prune)
            return 2 * prune_bad[covered].mean() - 1 if covered.any() else -1.0

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])
        covered = _covered(rule, prune)
        if (not rule or covered.sum() < min_covered
                or prune_bad[covered].mean() < min_precision):
            break
        rules.append(rule)
        for_grow = _covered(rule, grow)
        grow, grow_bad = grow[~for_grow], grow_bad[~for_grow]
        prune, prune_bad = prune[~covered], prune_bad[~covered]
    return rules


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` documents labelled good (1) or bad (0), the same ones in
    every run: rows ``(doc_id, text, lang, quality)``.  Documents with
    contradictory labels, a null label or no id are left out."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").alias("id"))
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").orderBy(F.xxhash64("id"), "id").limit(size))
    joined = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"])
    return joined.select(docs["doc_id"], docs["text"], docs["lang"], chosen["quality"])


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[list[Test]]:
    """Learn the decision list from at most ``max_labelled`` labelled documents
    with enough words.  Without labelled bad documents there are no rules."""
    sample = labelled_sample(docs, labels, max_labelled)
    rows = (sample.select("doc_id", "quality", counts(sample["text"]).alias("of"))
            .select("doc_id", "quality", "of.*").where(f"n_words >= {MIN_WORDS}")
            .selectExpr("doc_id", "quality",
                        *[f"double({how}) as {name}" for name, how in FEATURES.items()])
            .toPandas().sort_values("doc_id", ignore_index=True))
    return learn_rules(rows, (rows["quality"] == 0).to_numpy())


def rule_column(rules: list[list[Test]]) -> Column:
    """The decision list as a conditional expression over the features: the
    text of the first rule that holds, null if none does."""
    column = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = " AND ".join(f"({FEATURES[t.feature]}) {'>=' if t.at_least else '<'} {t.value!r}D"
                             for t in rule)
        column = F.when(F.expr(holds), F.lit(" AND ".join(map(str, rule)))).otherwise(column)
    return column


def _judged(docs: DataFrame, rules: list[list[Test]], *columns: Column) -> DataFrame:
    base = F.expr(f"n_words < {MIN_WORDS} OR "
                  f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    return (docs.select(*columns, counts(docs["text"]).alias("of")).select("*", "of.*").drop("of")
            .withColumn("base_failed", base)
            .withColumn("rejected_by", F.when(~F.col("base_failed"), rule_column(rules)))
            .withColumn("kept", F.expr("NOT base_failed AND rejected_by IS NULL")))


def judge(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Counts and verdict of every document: ``(doc_id, counts..., base_failed,
    rejected_by, kept)``.

    Null and empty texts have no words and fail the base check.  Each input row
    gives one row; other columns are ignored."""
    return _judged(docs, rules, docs["doc_id"])


def keep_passing(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    return _judged(docs, rules, F.struct("*").alias("row")).where("kept").select("row.*")
