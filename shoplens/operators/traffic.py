"""Site traffic over the behaviour log: trending items, page views and
unique visitors (exact, bitmap-estimated, running and sketch-based).

All operators take a DataFrame with the behaviour log's columns
(``user_id, item_id, category_id, behavior, timestamp``); the column names
and the page-view literal are parameters.  Behaviour values are compared
exactly as stored, so stray spellings such as ``'PV'`` or ``'pv '`` are not
page views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import bitmap_offset
from shoplens.functions.timecols import floor_to, ticks, to_timestamp_col, utc_text
from shoplens.operators.sliding import sliding_counts, sliding_top_n

PAGE_VIEW = "pv"
BEHAVIORS = ("pv", "cart", "fav", "buy")


def page_view_rows(df: DataFrame, behavior_col: str = "behavior",
                   page_view: str = PAGE_VIEW) -> DataFrame:
    """Rows whose behaviour is exactly the page-view value (pushed to the scan)."""
    return df.where(F.col(behavior_col) == F.lit(page_view))


def _hour_start(time_col: str, size) -> Column:
    return floor_to(time_col, ticks(size))


def item_view_counts(df: DataFrame, size="1 hour", slide="5 minutes",
                     item_col: str = "item_id", time_col: str = "timestamp",
                     behavior_col: str = "behavior") -> DataFrame:
    """Page views per item in every sliding window holding one:
    ``window_end, item_id, view_count``."""
    counts = sliding_counts(page_view_rows(df, behavior_col), [item_col], time_col, size, slide)
    return counts.select(to_timestamp_col("window_end").alias("window_end"),
                         F.col(item_col),
                         F.col("count").alias("view_count"))


def hot_items(df: DataFrame, size="1 hour", slide="5 minutes", n: int = 3,
              item_col: str = "item_id", time_col: str = "timestamp",
              behavior_col: str = "behavior") -> DataFrame:
    """The ``n`` most viewed items of each sliding window, ties to the smaller
    id: ``window_end, rank, item_id, view_count``."""
    top = sliding_top_n(page_view_rows(df, behavior_col), item_col, time_col, size, slide, n)
    return top.select(to_timestamp_col("window_end").alias("window_end"), "rank",
                      F.col(item_col), F.col("count").alias("view_count"))


def hot_categories(df: DataFrame, size="1 hour", slide="5 minutes", n: int = 3,
                   category_col: str = "category_id", time_col: str = "timestamp",
                   behavior_col: str = "behavior") -> DataFrame:
    """The ``n`` categories with most page views in each sliding window; rows
    without a category are ignored: ``window_end, rank, category_id, view_count``."""
    rows = page_view_rows(df, behavior_col).where(F.col(category_col).isNotNull())
    top = sliding_top_n(rows, category_col, time_col, size, slide, n)
    return top.select(to_timestamp_col("window_end").alias("window_end"), "rank",
                      F.col(category_col), F.col("count").alias("view_count"))


def hot_items_per_category(df: DataFrame, size="1 hour", slide="5 minutes", n: int = 3,
                           item_col: str = "item_id", category_col: str = "category_id",
                           time_col: str = "timestamp",
                           behavior_col: str = "behavior") -> DataFrame:
    """The ``n`` most viewed items of each sliding window within each category
    (as carried on each row): ``window_end, category_id, rank, item_id, view_count``."""
    rows = page_view_rows(df, behavior_col).where(F.col(category_col).isNotNull())
    top = sliding_top_n(rows, item_col, time_col, size, slide, n, scope=[category_col])
    return top.select(to_timestamp_col("window_end").alias("window_end"), F.col(category_col),
                      "rank", F.col(item_col), F.col("count").alias("view_count"))


def leaderboard_text(ranked: DataFrame, window_col: str = "window_end_epoch",
                     rank_col: str = "rank", item_col: str = "item_id",
                     count_col: str = "view_count") -> DataFrame:
    """One text block per window from ranked rows: a ``window_end:`` line in
    UTC, then ``NO.<rank> item=<id> views=<count>`` lines in rank order.
    Rows per window are at most the ranking depth, so the block is small."""
    line = F.format_string("NO.%d item=%d views=%d", F.col(rank_col),
                           F.col(item_col), F.col(count_col))
    lines = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l"))))
    return (ranked.groupBy(window_col)
                  .agg(lines.alias("lines"))
                  .select(to_timestamp_col(window_col).alias("window_end"),
                          F.concat_ws("\n",
                                      F.concat(F.lit("window_end: "), utc_text(window_col)),
                                      F.array_join(F.transform("lines", lambda x: x["l"]), "\n"))
                          .alias("report")))


def hot_items_report(df: DataFrame, size="1 hour", slide="5 minutes", n: int = 3,
                     item_col: str = "item_id", time_col: str = "timestamp",
                     behavior_col: str = "behavior") -> DataFrame:
    """Leaderboard text per sliding window: ``window_end, report``."""
    top = sliding_top_n(page_view_rows(df, behavior_col), item_col, time_col, size, slide, n)
    ranked = top.select(F.col("window_end").alias("window_end_epoch"), "rank",
                        F.col(item_col).alias("item_id"), F.col("count").alias("view_count"))
    return leaderboard_text(ranked)


def page_views(df: DataFrame, size="1 hour", time_col: str = "timestamp",
               behavior_col: str = "behavior") -> DataFrame:
    """Page views per tumbling window: ``window_end, pv``."""
    size_t = ticks(size)
    return (page_view_rows(df, behavior_col)
            .groupBy(_hour_start(time_col, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("pv"))
            .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"), "pv"))


def unique_visitors(df: DataFrame, size="1 hour", user_col: str = "user_id",
                    time_col: str = "timestamp", behavior_col: str = "behavior") -> DataFrame:
    """Exact distinct page-view users per tumbling window: ``window_end, uv``."""
    size_t = ticks(size)
    return (page_view_rows(df, behavior_col)
            .groupBy(_hour_start(time_col, size).alias("w"))
            .agg(F.count_distinct(user_col).alias("uv"))
            .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"), "uv"))


BITMAP_BITS = 1 << 29


def unique_visitors_bloom(df: DataFrame, size="1 hour", bits: int = BITMAP_BITS,
                          user_col: str = "user_id", time_col: str = "timestamp",
                          behavior_col: str = "behavior", hash_method: str = "xxhash64",
                          seed: int = 61) -> DataFrame:
    """Distinct page-view users per tumbling window estimated with one
    ``bits``-bit bitmap per window: each user sets the bit chosen by a hash
    of its id and ``uv`` is the number of set bits.  It never exceeds the
    exact count, and repeats and row order do not change it.

    The bitmap is held as one set of bits per (window, chunk of 32,768 bits), so
    memory per window is bounded by the bitmap size, not by the number of users:
    ``window_end, uv``.  Repeated bits are removed before anything is shuffled."""
    size_t = ticks(size)
    pos = bitmap_offset(F.col(user_col), bits, hash_method, seed) + 1
    chunks = (page_view_rows(df, behavior_col)
              .select(_hour_start(time_col, size).alias("w"),
                      F.bitmap_bucket_number(pos).alias("chunk"),
                      F.bitmap_bit_position(pos).alias("bit"))
              .groupBy("w", "chunk")
              .agg(F.size(F.collect_set("bit")).alias("set_bits")))
    return (chunks.groupBy("w").agg(F.sum("set_bits").alias("uv"))
                  .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"), "uv"))


def unique_visitors_running(df: DataFrame, size="1 hour", bits: int = BITMAP_BITS,
                            user_col: str = "user_id", time_col: str = "timestamp",
                            behavior_col: str = "behavior") -> DataFrame:
    """Running bitmap estimate of the window's distinct page-view users after
    each second that has page views: ``window_end, timestamp, uv``.

    A bit counts from the first second that sets it, so the estimate is the
    running sum of newly set bits; the last second of a window equals
    :func:`unique_visitors_bloom`."""
    size_t = ticks(size)
    rows = (page_view_rows(df, behavior_col)
            .select(_hour_start(time_col, size).alias("w"),
                    F.col(time_col).alias("t"),
                    bitmap_offset(F.col(user_col), bits).alias("bit")))
    first_set = (rows.groupBy("w", "bit").agg(F.min("t").alias("t"))
                     .groupBy("w", "t").agg(F.count(F.lit(1)).alias("new_bits")))
    seconds = rows.select("w", "t").distinct()
    w = (Window.partitionBy("w").orderBy("t")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (seconds.join(first_set, ["w", "t"], "left")
                   .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"),
                           F.col("t").alias(time_col),
                           F.sum(F.coalesce("new_bits", F.lit(0))).over(w).cast("bigint")
                           .alias("uv")))


def unique_visitor_sketches(df: DataFrame, size="1 hour", lg_config_k: int = 12,
                            user_col: str = "user_id", time_col: str = "timestamp",
                            behavior_col: str = "behavior") -> DataFrame:
    """Mergeable HyperLogLog sketch of page-view users per tumbling window:
    ``window_start, window_end, sketch``.  Sketches of several windows can be
    combined with ``hll_union_agg`` for cheap rollups (days, weeks)."""
    size_t = ticks(size)
    return (page_view_rows(df, behavior_col)
            .groupBy(_hour_start(time_col, size).alias("w"))
            .agg(F.hll_sketch_agg(user_col, lg_config_k).alias("sketch"))
            .select(F.col("w").alias("window_start"),
                    (F.col("w") + size_t).alias("window_end"), "sketch"))


def unique_visitors_hll(df: DataFrame, size="1 hour", lg_config_k: int = 12,
                        user_col: str = "user_id", time_col: str = "timestamp",
                        behavior_col: str = "behavior") -> DataFrame:
    """Estimated distinct page-view users per tumbling window from its
    HyperLogLog sketch: ``window_end, uv``."""
    sketches = unique_visitor_sketches(df, size, lg_config_k, user_col, time_col, behavior_col)
    return sketches.select(to_timestamp_col("window_end").alias("window_end"),
                           F.hll_sketch_estimate("sketch").alias("uv"))


def rollup_sketches(sketches: DataFrame, size="1 day") -> DataFrame:
    """Merge window sketches into coarser windows (for example hours into
    days) without rereading events: ``window_end, uv``."""
    size_t = ticks(size)
    return (sketches.groupBy(floor_to("window_start", size_t).alias("w"))
                    .agg(F.hll_union_agg("sketch").alias("sketch"))
                    .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"),
                            F.hll_sketch_estimate("sketch").alias("uv")))


def behavior_counts(df: DataFrame, size="1 hour", user_col: str = "user_id",
                    time_col: str = "timestamp", behavior_col: str = "behavior") -> DataFrame:
    """Rows and distinct users per tumbling window and behaviour value as
    stored (stray spellings are their own groups): ``window_end, behavior,
    events, users``."""
    size_t = ticks(size)
    return (df.groupBy(_hour_start(time_col, size).alias("w"), F.col(behavior_col))
              .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(user_col).alias("users"))
              .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"),
                      F.col(behavior_col), "events", "users"))


def traffic_summary(df: DataFrame, size="1 hour", user_col: str = "user_id",
                    time_col: str = "timestamp", behavior_col: str = "behavior") -> DataFrame:
    """One line per tumbling window with any row: ``window_end, pv, uv,
    views_per_visitor, cart, fav, buy``."""
    size_t = ticks(size)
    b = F.col(behavior_col)

    def rows_of(value: str) -> Column:
        return F.count(F.when(b == value, 1)).alias(value)

    uv = F.count_distinct(F.when(b == PAGE_VIEW, F.col(user_col))).alias("uv")
    return (df.groupBy(_hour_start(time_col, size).alias("w"))
              .agg(rows_of("pv"), uv, rows_of("cart"), rows_of("fav"), rows_of("buy"))
              .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"),
                      "pv", "uv",
                      F.when(F.col("uv") > 0, F.col("pv") / F.col("uv")).alias("views_per_visitor"),
                      "cart", "fav", "buy"))


def item_daily_behavior_counts(df: DataFrame, item_col: str = "item_id",
                               user_col: str = "user_id", time_col: str = "timestamp",
                               behavior_col: str = "behavior") -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases and distinct
    buyers: ``item_id, day, pv, cart, fav, buy, buyers``."""
    from shoplens.functions.timecols import epoch_day
    b = F.col(behavior_col)
    known = df.where(b.isin(*BEHAVIORS))
    return (known.groupBy(F.col(item_col), epoch_day(time_col).alias("day"))
                 .agg(*[F.count(F.when(b == v, 1)).alias(v) for v in BEHAVIORS],
                      F.count_distinct(F.when(b == "buy", F.col(user_col))).alias("buyers")))
