"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form a queue of blocks of equal size.  Block ``j`` of a
source with weight ``w`` may start at time ``(j-1)/w`` and is due at ``j/w``.
Of the blocks that may start, the one due first is served.  At any moment every
source is then less than one block away from its target share.

Weights are rounded to whole blocks per period, so one period's timetable is
computed once and repeated.  When a source runs out, its slots fall away and
the others keep their proportions; no document is dropped or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks in a period: weights are met to one part in so many.
PERIOD = 1000
BLOCK_CHARS = 10_000
# Each source's queue is cut into so many parts, numbered separately, so that
# no task orders a whole source.
PARTS = 4096


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weight per source, ``(source, weight)``: its share of all
    characters raised to ``exponent``, which lifts small sources."""
    return (docs.groupBy(F.coalesce(docs["source"], F.lit("")).alias("source"))
            .agg(F.sum(F.length(F.coalesce(docs["text"], F.lit("")))).alias("chars"))
            .select("source", F.pow(F.greatest("chars", F.lit(1)), F.lit(exponent))
                    .alias("weight")))


def timetable(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """One period of the schedule: ``(source, turn, slot, turns, slots)``.

    ``turns`` is the number of blocks the source gets in a period of ``slots``
    slots (at least one) and ``turn`` counts them from 0.  The sources' weights
    are brought together in one row: there is one number per source.  Sources
    without a positive weight get the smallest share."""
    total = F.sum("weight").over(Window.partitionBy(F.lit(0)))
    turns = F.greatest(F.round(F.col("weight") / total * period), F.lit(1)).cast("bigint")
    shares = (weights.where("weight > 0").select("source", turns.alias("turns"))
              .union(weights.where("weight is null or weight <= 0")
                     .select("source", F.lit(1).cast("bigint"))))
    shares = shares.groupBy().agg(F.sort_array(F.collect_list(F.struct("turns", "source")), False)
                                  .alias("sources")).where("size(sources) > 0")
    shares = shares.withColumn("slots", F.expr(
        "aggregate(sources, 0L, (sum, s) -> sum + s.turns)"))
    # served: blocks served so far per source; order: the source served in each slot.
    # A block that may not start yet is no candidate; array_min leaves nulls out.
    schedule = F.expr("""
        aggregate(
            sequence(0L, slots - 1),
            named_struct('served', transform(sources, s -> 0L), 'order', cast(array() as array<int>)),
            (state, slot) -> transform(
                array(array_min(transform(sources, (s, i) ->
                    if(state.served[i] < s.turns AND state.served[i] * slots div s.turns <= slot,
                       struct(((state.served[i] + 1) * slots + s.turns - 1) div s.turns as due,
                              i as source),
                       null))).source),
                next -> named_struct(
                    'served', transform(state.served, (n, i) -> if(i = next, n + 1, n)),
                    'order', concat(state.order, array(next))))[0]).order""")
    slots = shares.select("sources", "slots", F.posexplode(schedule).alias("slot", "i"))
    turn = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return slots.select(F.expr("sources[i].source").alias("source"), turn.alias("turn"),
                        F.col("slot").cast("bigint").alias("slot"),
                        F.expr("sources[i].turns").alias("turns"), "slots")


def schedule(docs: DataFrame, weights: DataFrame, size: Column | None = None,
             block: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    """Give every document its slot: ``(row, source, size, start, block, slot)``.

    ``row`` is the whole input row as a struct, so its columns may have any
    names.  Documents queue in a fixed pseudo-random order; ``start`` is the
    total ``size`` (characters by default) ahead of it in its source, and
    ``slot`` the place of its block in the mix.  Sorting by ``(slot, start)``
    gives the mixed corpus.  Null texts have size 0, a null source is a source
    of its own, equal rows follow each other, and a source that ``weights``
    does not name gets the smallest share."""
    size = F.length(docs["text"]) if size is None else size
    rows = docs.select(F.struct("*").alias("row"),
                       F.coalesce(docs["source"], F.lit("")).alias("source"),
                       F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
                       F.xxhash64(docs["doc_id"]).alias("draw"),
                       F.pmod(F.xxhash64(docs["doc_id"]), F.lit(PARTS)).alias("part"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source", "part").agg(F.sum("size").alias("total"))
             .select("source", "part", F.coalesce(F.sum("total").over(before), F.lit(0))
                     .alias("ahead")))
    inside = Window.partitionBy("source", "part").orderBy("draw").rowsBetween(
        Window.unboundedPreceding, -1)
    queued = (rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(parts, ["source", "part"])
              .withColumn("start", F.col("ahead") + F.col("within"))
              .withColumn("block", F.expr(f"start div {block}")))
    named = weights.select(F.coalesce("source", F.lit("")).alias("source"), "weight")
    others = rows.select("source").distinct().join(named, "source", "left_anti")
    table = timetable(named.union(others.select("source", F.lit(0.0))), period)
    turns = table.select("source", "turns", "slots").distinct()
    # One row per slot of a period, and one per source: both small by definition.
    return (queued.join(F.broadcast(turns), "source")
            .withColumn("turn", F.expr("int(block % turns)"))
            .join(F.broadcast(table.select("source", "turn", F.col("slot").alias("place"))),
                  ["source", "turn"])
            .select("row", "source", "size", "start", "block",
                    F.expr("block div turns * slots + place").alias("slot")))


def mix(docs: DataFrame, weights: DataFrame | None = None, block: int = BLOCK_CHARS,
        period: int = PERIOD) -> DataFrame:
    """The documents, all columns and rows, in mixed order: written to files,
    the files in name order hold the mix from start to end."""
    weights = tempered_weights(docs) if weights is None else weights
    placed = schedule(docs, weights, block=block, period=period)
    return (placed.repartitionByRange("slot", "start").sortWithinPartitions("slot", "start")
            .select("row.*"))
