"""Exact nearest neighbours of items, by the Jaccard similarity of their basket sets.

Baskets are split by size, and both kinds are counted exactly:

- Regular baskets add one to the count of every item pair they contain, which is bounded work per
  item. Baskets are partitioned by item before pairs are exploded and counted, so most pairs are
  never shuffled.
- Oversized baskets are never exploded into pairs. They are encoded as per-item bitmasks, and tasks
  compare tiles of bitmasks and return only each item's top-k neighbours.

A true neighbour either shares a regular basket or is in the top k by oversized baskets alone,
because additional shared baskets can only raise the scores of the candidates ranked above it. The
first kind sets each item's score threshold, which prunes tiles whose upper bound falls below it.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from playtally.functions.aggregates import jaccard, set_digest, total
from playtally.operators.counting import count_by_keys
from playtally.operators.joins import skew_safe_join, union_tables
from playtally.operators.ordering import top_per_group, with_row_index
from playtally.workspace import materialize

MAX_REGULAR_BASKET_ITEMS = 128
TILE_ITEMS = 2048
BASKETS_PER_PART = 50_000
PAIRS_PER_TASK = 1_000_000


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("b").alias("a"), col("a").alias("b"))
    return pairs.select(
        inline(array(struct("a", "b"), reversed_pair)), "shared", "jaccard"
    )


def _count_regular_basket_pairs(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    min_shared: int,
    codes: int,
    max_pairs: int,
) -> DataFrame:
    """Count the `shared` baskets of item code pairs `a` < `b` that can reach `min_shared`.

    `is_masked` flags items that also appear in an oversized basket. Identical baskets are
    pre-aggregated, and hot items are salted. `codes` is the number of items, and `max_pairs` is an
    upper bound on the pairs across all baskets, used to size partitions so that tasks do not spill.
    """
    num_partitions = max(
        basket_items.sparkSession.sparkContext.defaultParallelism,
        max_pairs // PAIRS_PER_TASK,
    )
    num_salts = ceil(col("baskets") / BASKETS_PER_PART).alias("parts")
    tag_type = "int" if codes <= 2**30 else "long"
    tag = (2 * col("code") + col("is_masked").cast("int")).cast(tag_type).alias("tag")
    sorted_items = sort_array(collect_list(struct(tag, num_salts))).alias("held")
    baskets = count_by_keys(
        basket_items.groupBy(*basket_cols).agg(sorted_items), ["held"], "weight"
    )
    following_tags = F.slice("tags", col("place") + 2, F.size("tags")).alias("later")
    return (
        baskets.select("weight", "held", col("held.tag").alias("tags"))
        .select("weight", "tags", posexplode("held").alias("place", "own"))
        .select("weight", col("own.tag").alias("a"), "own.parts", following_tags)
        .where(F.size("later") > 0)
        .withColumn("part", pmod(xxhash64("later"), "parts"))
        .repartition(num_partitions, "a", "part")
        .withColumn("b", explode("later"))
        .groupBy("a", "part", "parts", "b")
        .agg(F.sum("weight").alias("shared"))
        .withColumn("both_masked", expr("a & b & 1 = 1"))
        .where(f"shared >= {min_shared} OR parts > 1 OR both_masked")
        .groupBy(
            *(shiftright(side, 1).cast("long").alias(side) for side in "ab"),
            "both_masked",
        )
        .agg(F.sum("shared").alias("shared"))
    )


def _build_basket_bitmasks(
    basket_items: DataFrame, oversized: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Encode each item's oversized baskets as `bits`, with 64 consecutive baskets per `word`."""
    indexed_df = skew_safe_join(
        basket_items, with_row_index(oversized, basket_cols, "number"), basket_cols
    )
    return materialize(
        indexed_df.groupBy("code", shiftright("number", 6).alias("word")).agg(
            bit_or(expr("shiftleft(1L, int(number % 64))")).alias("bits")
        )
    )


def _add_oversized_counts(counts: DataFrame, masks: DataFrame) -> DataFrame:
    """Add oversized baskets to the materialized `counts`, joining first on `a`, the rarer item."""
    masked_pairs = counts.where("both_masked")
    complete_pairs = counts.where("NOT both_masked")
    with_a = skew_safe_join(
        masked_pairs.select("a", "b"), masks.toDF("a", "word", "a_bits"), "a"
    )
    with_both = skew_safe_join(with_a, masks.toDF("b", "word", "b_bits"), ["b", "word"])
    shared_count = bit_count(col("a_bits").bitwiseAND(col("b_bits"))).cast("long")
    partial_counts = union_tables(
        [masked_pairs, with_both.select("a", "b", shared_count.alias("shared"))]
    )
    total_counts = partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return union_tables([complete_pairs.drop("both_masked"), total_counts])


def _top_k_in_tile(rows: pd.DataFrame, places: int, min_shared: int) -> pd.DataFrame:
    """Return the top `places` neighbours of each query item, breaking ties by lowest item."""
    queries = rows[~rows.is_partner]
    candidates = rows[rows.is_partner].sort_values("item")
    a = queries.drop_duplicates("code")
    b = candidates.drop_duplicates("code")
    a_index = pd.Index(a.code)
    b_index = pd.Index(b.code)
    shared = np.zeros((len(a), len(b)), np.int32)
    candidates_by_word = candidates.groupby("word")
    for word, left in queries.groupby("word"):
        right = candidates_by_word.get_group(word)
        cells = np.ix_(a_index.get_indexer(left.code), b_index.get_indexer(right.code))
        shared_bits = left.bits.to_numpy()[:, None] & right.bits.to_numpy()
        shared[cells] += np.bitwise_count(shared_bits.view(np.uint64))
    shared[
        (shared < min_shared) | (a.code.to_numpy()[:, None] == b.code.to_numpy())
    ] = 0

    scores = shared / (a.baskets.to_numpy()[:, None] + b.baskets.to_numpy() - shared)
    kth_index = max(len(b) - places, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = places - is_above.sum(axis=1, keepdims=True)
    i, j = np.nonzero(
        (is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
        & (shared > 0)
    )
    return pd.DataFrame(
        {"a": a_index[i], "b": b_index[j], "shared": shared[i, j].astype(np.int64)}
    )


def _top_k_by_bitmasks(
    masks: DataFrame, items: DataFrame, places: int, min_shared: int, tile_items: int
) -> DataFrame:
    """Find the top neighbours `b` of each item `a`, counting only oversized baskets in `shared`.

    Neighbours that score below the item's threshold (`bar`) may be omitted or undercounted.
    """
    masked_items = materialize(
        masks.groupBy("code")
        .agg(
            F.min("word").alias("first_word"),
            F.sum(bit_count("bits")).alias("held"),
            set_digest("word", "bits").alias("pattern"),
        )
        .where(col("held") >= min_shared)
        .join(items, "code")
    )
    # Among items with identical masks the rarest score highest. Keep one extra for the self-match.
    candidates = top_per_group(masked_items, ["pattern"], ["code"], places + 1)
    queries = masked_items.where(col("held") / col("baskets") >= col("bar"))
    item_cols = [*items.columns, "held"]

    def assign_tiles(df: DataFrame, tile_col: str) -> DataFrame:
        indexed_df = with_row_index(
            df.select(*item_cols, "first_word"), ["first_word", "code"]
        )
        tiled_df = indexed_df.select(
            *item_cols, floor(col("index") / tile_items).alias(tile_col)
        )
        return skew_safe_join(masks, tiled_df, "code").withColumn(
            "is_partner", lit(df is candidates)
        )

    left = assign_tiles(queries, "a_tile")
    right = assign_tiles(candidates, "b_tile")
    # Compare two tiles only on the bitmask words they have in common.
    tile_bounds = right.groupBy("b_tile", "word").agg(
        F.max("held").alias("most_held"), F.min("baskets").alias("fewest_baskets")
    )
    tile_pairs = skew_safe_join(
        left.select("a_tile", "word").distinct(), tile_bounds, "word"
    )
    max_shared = least("held", "most_held")
    upper_bound = max_shared / (
        col("baskets") + greatest("fewest_baskets", max_shared) - max_shared
    )
    query_rows = skew_safe_join(left, tile_pairs, ["a_tile", "word"]).where(
        upper_bound >= col("bar")
    )
    candidate_rows = skew_safe_join(
        right,
        query_rows.select("a_tile", "b_tile", "word").distinct(),
        ["b_tile", "word"],
    )
    tile_rows = union_tables([query_rows, candidate_rows]).drop(
        "bar", "held", "most_held", "fewest_baskets"
    )
    num_partitions = 4 * masks.sparkSession.sparkContext.defaultParallelism
    return (
        tile_rows.repartition(num_partitions, "a_tile", "b_tile")
        .groupBy("a_tile", "b_tile")
        .applyInPandas(
            lambda tile: _top_k_in_tile(tile, places, min_shared),
            "a long, b long, shared long",
        )
    )


def _top_k_with_ties(pairs: DataFrame, items: DataFrame, places: int) -> DataFrame:
    """Return each item's top `places` pairs, including ties, using only item codes."""
    basket_counts = items.select("code", "baskets")
    with_a = skew_safe_join(pairs, basket_counts.toDF("a", "a_baskets"), "a")
    scored_pairs = skew_safe_join(
        with_a, basket_counts.toDF("b", "b_baskets"), "b"
    ).withColumn("jaccard", jaccard("shared", "a_baskets", "b_baskets"))
    rank = F.rank().over(Window.partitionBy("a").orderBy(desc("jaccard")))
    return (
        _symmetrize_pairs(scored_pairs)
        .withColumn("rank", rank)
        .where(col("rank") <= places)
        .drop("rank")
    )


def _rank_top_k_pairs(
    candidates: DataFrame, items: DataFrame, places: int
) -> DataFrame:
    """Return the top `places` pairs for each `a`, with `item`, `partner`, `jaccard` and `rank`."""
    with_a = skew_safe_join(candidates, items.toDF("a", "item", "a_baskets"), "a")
    scored_pairs = skew_safe_join(
        with_a, items.toDF("b", "partner", "b_baskets"), "b"
    ).withColumn("jaccard", jaccard("shared", "a_baskets", "b_baskets"))
    return top_per_group(scored_pairs, ["a"], [desc("jaccard"), "partner"], places)


def find_similar_items(
    rows: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    places: int,
    *,
    min_shared: int = 1,
    ordinary_items: int = MAX_REGULAR_BASKET_ITEMS,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return each item's top `places` neighbours as `item`, `rank`, `partner`, `shared`, `jaccard`.

    Neighbours share at least `min_shared` baskets, and ties are broken by lowest `partner`.
    `ordinary_items` and `tile_items` only tune performance; they don't change the result.
    """
    distinct_df = rows.select(*basket_cols, col(item_col).alias("item")).distinct()
    # Sorting by item improves compression in both the materialized table and downstream shuffles.
    basket_items = materialize(distinct_df.sortWithinPartitions("item"))
    frequent_items = count_by_keys(basket_items, ["item"], "baskets").where(
        col("baskets") >= min_shared
    )
    items = with_row_index(frequent_items, ["baskets", "item"], "code")
    basket_sizes = materialize(count_by_keys(basket_items, basket_cols, "size"))
    size = col("size")
    oversized = materialize(
        basket_sizes.where(size > ordinary_items).select(*basket_cols)
    )
    max_pairs = (
        basket_sizes.where(size <= ordinary_items)
        .agg(total(size * (size - 1)))
        .first()[0]
        // 2
    )

    def encode_items(df: DataFrame) -> DataFrame:
        return skew_safe_join(df, items, "item").select(*basket_cols, "code", "baskets")

    meets_min_shared = col("shared") >= min_shared
    if oversized.isEmpty():
        regular_df = encode_items(basket_items).withColumn("is_masked", lit(False))
        counts = _count_regular_basket_pairs(
            regular_df, basket_cols, min_shared, items.count(), max_pairs
        )
        candidates = _top_k_with_ties(counts.where(meets_min_shared), items, places)
    else:
        masks = _build_basket_bitmasks(
            encode_items(
                skew_safe_join(basket_items, oversized, basket_cols, "left_semi")
            ),
            oversized,
            basket_cols,
        )
        regular_df = encode_items(
            skew_safe_join(basket_items, oversized, basket_cols, "left_anti")
        )
        regular_df = skew_safe_join(
            regular_df, count_by_keys(masks, ["code"], "words"), "code", "left"
        )
        regular_df = regular_df.withColumn("is_masked", isnotnull("words"))
        counts = _count_regular_basket_pairs(
            regular_df, basket_cols, min_shared, items.count(), max_pairs
        )
        total_counts = _add_oversized_counts(materialize(counts), masks).where(
            meets_min_shared
        )
        top_pairs = materialize(_top_k_with_ties(total_counts, items, places))
        min_scores = top_pairs.groupBy("a").agg(
            F.min("jaccard"), count("*").alias("leaders")
        )
        thresholds = (
            min_scores.where(col("leaders") >= places)
            .drop("leaders")
            .toDF("code", "bar")
        )
        items_with_thresholds = skew_safe_join(
            items, thresholds, "code", "left"
        ).fillna({"bar": 0.0})
        bitmask_pairs = _top_k_by_bitmasks(
            masks, items_with_thresholds, places, min_shared, tile_items
        )
        candidates = (
            union_tables([top_pairs, bitmask_pairs])
            .groupBy("a", "b")
            .agg(F.max("shared").alias("shared"))
        )
    return _rank_top_k_pairs(candidates, items, places).select(
        "item", "rank", "partner", "shared", "jaccard"
    )
