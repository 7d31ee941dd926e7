"""Exact frequent pair and frequent itemset mining for baskets of any size.

Both operators take `line_items` with a non-null `basket` and `item`; duplicate rows count once.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import lookup
from starmart.operators.skew import shuffle_partitions
from starmart.runtime import (
    IterationCheckpointer,
    with_pushdown_barrier,
    materialize,
    materialize_all,
)

_PAIR_COLUMNS = ("item_a", "item_b")


def frequent_pairs(
    line_items: DataFrame, min_baskets: int, large_basket_threshold: int = 32
) -> DataFrame:
    """Find the item pairs (`item_a` < `item_b`) that co-occur in at least `min_baskets` baskets.

    The columns `pair_baskets`, `a_baskets`, `b_baskets` and `all_baskets` count the baskets with
    both items, with each item, and in total.

    Only baskets with at most `large_basket_threshold` line items are expanded into all their pairs.
    Among larger baskets, each item is pruned from the `min_baskets` - 1 largest that contain it
    (prefix filtering, as in set-similarity joins). A pair loses at most that many baskets, so every
    frequent pair is still generated as a candidate, and the pruned baskets are then probed for
    candidate pairs only. `large_basket_threshold` never changes the result.
    """
    basket_sizes = line_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.where(F.col("size") > large_basket_threshold)
    )
    small_baskets, large_basket_items = materialize_all(
        _weighted_baskets(lookup(line_items, large_baskets, "basket", "anti")),
        lookup(line_items, large_baskets, "basket").distinct(),
    )

    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    pruned_items, item_counts = materialize_all(
        large_basket_items.withColumn("rank", rank)
        .where(F.col("rank") < min_baskets)
        .select("basket", "item"),
        _item_counts(small_baskets, large_basket_items),
    )
    retained_items = lookup(
        large_basket_items, pruned_items, ["basket", "item"], "anti"
    )
    candidates = materialize(
        _merge_pair_counts(
            _count_small_basket_pairs(small_baskets),
            _count_large_basket_pairs(retained_items, large_basket_threshold),
        )
    )

    pairs = _merge_pair_counts(
        candidates,
        _pruned_pair_occurrences(
            candidates, pruned_items, large_basket_items, min_baskets
        ),
    )
    pairs = pairs.where(F.col("pair_baskets") >= min_baskets)
    for item_col, count_col in zip(_PAIR_COLUMNS, ("a_baskets", "b_baskets")):
        pairs = lookup(
            pairs, item_counts.toDF(item_col, count_col), item_col, skew_of=candidates
        )
    weights = small_baskets.select("baskets").union(large_baskets.select(F.lit(1)))
    return pairs.withColumn("all_baskets", weights.agg(F.sum("baskets")).scalar())


def _item_counts(small_baskets: DataFrame, large_basket_items: DataFrame) -> DataFrame:
    small_basket_items = small_baskets.select(
        F.explode("items").alias("item"), "baskets"
    )
    return (
        small_basket_items.union(large_basket_items.select("item", F.lit(1)))
        .groupBy("item")
        .agg(F.sum("baskets"))
    )


def _weighted_baskets(line_items: DataFrame) -> DataFrame:
    """Count the `baskets` for each distinct sorted array of `items`. Callers must bound the array length."""
    itemsets = line_items.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    return itemsets.groupBy("items").agg(F.count("*").alias("baskets"))


def _explode_with_suffix(baskets: DataFrame) -> DataFrame:
    """Explode sorted `items` into one row per `item` except the last, replacing `items` with the suffix after it."""
    return (
        baskets.select("*", F.posexplode("items").alias("position", "item"))
        .where(F.col("position") + 1 < F.size("items"))
        .withColumn("items", F.slice("items", F.col("position") + 2, F.size("items")))
    )


def _count_small_basket_pairs(baskets: DataFrame) -> DataFrame:
    return _explode_with_suffix(baskets).select(
        F.col("item").alias("item_a"),
        F.explode("items").alias("item_b"),
        F.col("baskets").alias("pair_baskets"),
    )


def _count_large_basket_pairs(items: DataFrame, items_per_salt: int) -> DataFrame:
    """Generate the pairs left after pruning, using a salted self-join to spread each basket across tasks."""
    num_partitions = shuffle_partitions(items)
    num_salts = F.least(F.ceil(F.col("size") / items_per_salt), F.lit(num_partitions))
    salted = items.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_salts).alias("lane"),
        F.col("item").alias("item_a"),
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
    replicated = items.select("basket", all_salts, F.col("item").alias("item_b"))
    joined = salted.repartition(num_partitions, "basket", "lane").join(
        replicated.hint("shuffle_merge"), ["basket", "lane"]
    )
    return joined.where(F.col("item_a") < F.col("item_b")).select(
        *_PAIR_COLUMNS, F.lit(1).alias("pair_baskets")
    )


def _merge_pair_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )


def _pruned_pair_occurrences(
    candidates: DataFrame,
    pruned_items: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but had at least one of them pruned."""
    pruned_baskets = pruned_items.groupBy("item").agg(F.collect_list("basket"))
    pairs = lookup(candidates, pruned_baskets.toDF("item_a", "a_out"), "item_a")
    pairs = lookup(
        pairs, pruned_baskets.toDF("item_b", "b_out"), "item_b", skew_of=candidates
    )
    pairs = pairs.where(
        F.col("pair_baskets") + F.least(F.size("a_out"), F.size("b_out")) >= min_baskets
    )

    probes = pairs.withColumn("basket", F.explode(F.array_union("a_out", "b_out")))
    other_item = F.when(
        F.array_contains("a_out", F.col("basket")), F.col("item_b")
    ).otherwise(F.col("item_a"))
    matches = lookup(
        probes.select(*_PAIR_COLUMNS, "basket", other_item.alias("item")),
        large_basket_items,
        ["basket", "item"],
        "semi",
    )
    return matches.select(*_PAIR_COLUMNS, F.lit(1).alias("pair_baskets"))


def frequent_itemsets(
    line_items: DataFrame, min_baskets: int, min_share: Fraction
) -> DataFrame:
    """Find the itemsets that occur in at least `min_baskets` baskets and `min_share` of all baskets.

    Each row holds the sorted `items` and their support count, `baskets`.

    Itemsets grow by one item per iteration. For every frequent prefix that it contains, a basket is
    projected onto the later items that could still extend the prefix, and identical projections are
    merged into one weighted row. `min_share` bounds the array lengths: at most (line items per
    basket) / `min_share` items can be frequent, regardless of the input size.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive")
    min_support = max(
        min_baskets,
        math.ceil(line_items.select("basket").distinct().count() * min_share),
    )
    frequent_items = materialize(
        line_items.groupBy("item").count().where(F.col("count") >= min_support)
    )
    baskets = _weighted_baskets(lookup(line_items, frequent_items, "item", "semi"))
    checkpointer = IterationCheckpointer(line_items.sparkSession)
    projected_baskets = checkpointer.advance(
        baskets.withColumn("prefix", F.slice("items", 1, 0))
    )

    levels = []
    while True:
        levels.append(materialize(_frequent_extensions(projected_baskets, min_support)))
        if levels[-1].where(F.size("next") > 1).isEmpty():
            itemsets = reduce(DataFrame.unionByName, levels).select(
                "prefix", F.inline("next")
            )
            return itemsets.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
        projected_baskets = checkpointer.advance(
            _extend_prefixes(projected_baskets, levels[-1])
        )


def _frequent_extensions(projected_baskets: DataFrame, min_support: int) -> DataFrame:
    """Return each `prefix` with the `next` items that extend it to a frequent itemset."""
    return (
        projected_baskets.select("prefix", F.explode("items").alias("item"), "baskets")
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_support)
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("item", "baskets")).alias("next"))
    )


def _extend_prefixes(projected_baskets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Append each frequent item to the prefix, keeping the frequent items after it as the new suffix."""
    frequent_items = extensions.select("prefix", F.col("next.item").alias("frequent"))
    filtered_baskets = lookup(
        projected_baskets.where(F.size("items") > 1), frequent_items, "prefix"
    ).select(
        "prefix",
        F.sort_array(F.array_intersect("frequent", "items")).alias("items"),
        "baskets",
    )
    return (
        _explode_with_suffix(with_pushdown_barrier(filtered_baskets))
        .groupBy(F.array_append("prefix", F.col("item")).alias("prefix"), "items")
        .agg(F.sum("baskets").alias("baskets"))
    )
