"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the ``k`` smallest hashes of a text's distinct shingles, in
order.  Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much their texts share.  Everything here is a Spark column
expression, so sketches can be used in any query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
SHINGLE = 5
ROWS_IN_RANGE = 5_000  # documents of neighbouring ids handled by one task
MOST_RANGES = 5_000    # beyond, ranges hold more rows; tasks sort them on disk if need be


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = K, shingle: int = SHINGLE) -> Column:
    """Sketch (``array<bigint>``) of a text's shingles of ``shingle`` words.

    Words are separated by white space and compared in lower case.  A shorter
    text is one shingle; a null text, or one without words, has an empty sketch."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), "")
    shingles = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - shingle + 1, F.lit(1))),
        lambda word, i: F.xxhash64(word, *[F.get(w, i + j) for j in range(1, shingle)])))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of the union of two sketches' shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both texts (0
    to 1).  Two empty sketches resemble each other fully."""
    def estimate(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(both, a), b))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))
    return let(merge(a, b, k), estimate)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too (0 to 1); an
    empty ``a`` is contained in everything."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(common / distinct_shingles(a, k), F.lit(1.0)))


def to_text(a: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def id_ranges(ids: DataFrame) -> Column:
    """A column that deals the rows of ``ids(id)`` into ranges of about
    ``ROWS_IN_RANGE`` rows, numbered in ascending order of ``id``.  Rows without
    an id are spread over numbers below 0."""
    ranges = min(ids.count() // ROWS_IN_RANGE + 1, MOST_RANGES)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = ids.agg(F.percentile_approx("id", shares or [0.5], 10 * MOST_RANGES)).first()[0]
    bounds = sorted(set(bounds or [])) if shares else []
    below = F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b <= F.col("id"))
    return F.when(F.col("id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(ranges))
                  ).otherwise(F.size(below))


def with_next(texts: DataFrame) -> DataFrame:
    """``texts(id, text)`` with the text ``next`` of the next higher id, the
    lowest id's after the highest; the smallest text stands for a repeated id.

    Texts move once, into ranges of ids.  Only each range's lowest id, one row,
    is looked up by the range before it."""
    texts = texts.withColumn("range", id_ranges(texts).cast("bigint"))
    across = Window.orderBy("range")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lowest = texts.where("id is not null").groupBy("range").agg(F.min("id").alias("low"))
    following = lowest.select("range", F.coalesce(
        F.lead("low").over(across), F.first("low").over(whole)).alias("low"))
    found = (texts.select("id", "text").join(F.broadcast(following), F.col("id") == F.col("low"))
             .groupBy("range").agg(F.min("text").alias("after")))
    # From the highest id down, each id's last row has its smallest text.
    down = Window.partitionBy("range").orderBy(F.desc("id"), F.desc("text"))
    last = F.lead("id").over(down)
    smallest = F.when(last.isNull() | (last != F.col("id")), F.col("text"))
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    return (texts.withColumn("smallest", smallest)
            .withColumn("next", F.last("smallest", ignorenulls=True).over(before))
            .join(found, "range", "left")
            .select("id", "text", F.when(F.col("id").isNotNull(), F.coalesce("next", "after"))
                    .alias("next")))


def edit_resemblance(docs: DataFrame) -> DataFrame:
    """Measure how fingerprints react to an edit: every document is compared
    with a copy whose last quarter is replaced by the start of the next
    document (by ascending ``doc_id``; the first follows the last), and with
    the next document itself.

    Rows ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``, one per input row.  A null text counts as empty.
    If several rows share an id, the smallest text stands for the id as a
    neighbour.  A row without an id has no next document: its copy just loses
    the last quarter and ``near_next`` is null.  Other columns are ignored."""
    texts = docs.select(docs["doc_id"].cast("bigint").alias("id"),
                        F.coalesce(docs["text"], F.lit("")).alias("text"))
    edited = F.expr("concat(substring(text, 1, length(text) - length(text) div 4), "
                    "coalesce(substring(next, 1, length(text) div 4), ''))")
    return (with_next(texts)
            .select("id", "text", edited.alias("edited"), "next")
            .select("id", F.length("text").cast("bigint").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("other"),
                    F.when(F.col("next").isNotNull(), sketch(F.col("next"))).alias("next"))
            .select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
                    to_text(F.col("own")).alias("fingerprint"),
                    to_text(F.col("other")).alias("edited_fingerprint"),
                    resemblance(F.col("own"), F.col("other")).alias("near_edited"),
                    F.when(F.col("next").isNotNull(), resemblance(F.col("own"), F.col("next")))
                    .alias("near_next")))
