"""Tests for the generic operators against brute-force results, on skewed input where one key has a third of the rows."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import components
from starmart.operators.as_of import DailyVersions
from starmart.operators.baskets import frequent_pairs, frequent_itemsets
from starmart.operators.calendar import DateRange, date_series
from starmart.operators.keys import assign_surrogate_keys
from starmart.operators.lookup import lookup
from starmart.operators.ordering import Timelines, with_running_totals
from starmart.operators.series import fill_gaps
from starmart.operators.skew import (
    KeySample,
    find_hot_keys,
    fits_broadcast,
    may_fit_broadcast,
)
from starmart.runtime import materialize, settings
from starmart.sources.schemas import STORED_PRODUCTS
from starmart.star import PRODUCT
from tests.support import (
    bag,
    counted_reads,
    get_executed_plan,
    create_source_df,
    get_physical_plan,
)

ROW_COUNT = 60_000


def table(spark, column_names: str, rows) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    return spark.range(0, ROW_COUNT, numPartitions=32).withColumn("key", key)


@pytest.fixture
def members(spark) -> DataFrame:
    return table(
        spark, "key value", [(None, 0), (7, -1), *((key, key) for key in range(900))]
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, members, as_if_large, how, null_safe):
    right_df = members.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        right_df, F.expr("key <=> other" if null_safe else "key = other"), how
    ).drop("other")
    salted_df = lookup(skewed, members, "key", how, null_safe=null_safe)
    assert "_salt" in get_executed_plan(salted_df)
    assert bag(salted_df) == bag(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_uses_broadcast_join_for_dominant_keys(
    spark, skewed, members, as_if_large, how
):
    expected_df = skewed.join(
        members.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        result_df = lookup(skewed, members, "key", how, null_safe=True)
        plan = get_executed_plan(result_df)
    assert "Union" in plan and "BroadcastHashJoin" in plan and "_salt" not in plan
    assert bag(result_df) == bag(expected_df)


def test_lookup_measures_small_join_result_to_avoid_shuffle(
    spark, skewed, members, as_if_large
):
    joined_df = members.join(members.toDF("key", "second_value"), "key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert "hashpartitioning" not in get_executed_plan(
            lookup(skewed, joined_df, "key")
        )


def test_salting_distributes_identical_rows_without_aqe(
    spark, skewed, members, as_if_large
):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        assert largest_task_share(skewed.join(members, "key", "left")) > 0.33
        assert (
            largest_task_share(lookup(skewed.drop("id"), members, "key", "left")) < 0.12
        )
        assert (
            largest_task_share(lookup(skewed.coalesce(2), members, "key", "left"))
            < 0.12
        )


def test_lookup_broadcasts_only_tables_within_threshold(spark, skewed, members):
    assert "BroadcastHashJoin" in get_executed_plan(lookup(skewed, members, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(lookup(skewed, members, "key"))


def test_small_files_with_high_row_count_fail_broadcast_size_check(spark):
    value = F.when(F.col("id") < 500_000, F.xxhash64("id")).otherwise(0).alias("value")
    small_df, large_df = (
        materialize(spark.range(count).select(value)) for count in (500_000, 12_000_000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert may_fit_broadcast(large_df) and not fits_broadcast(large_df)
        assert fits_broadcast(small_df)


@pytest.mark.parametrize(
    ("count", "value"),
    [
        (50_000, "repeat('x', 2000)"),
        (50_000, "array(repeat('x', 2000))"),
        (8_000_000, "0L"),
    ],
)
def test_small_files_with_large_uncompressed_size_are_not_broadcast(
    spark, skewed, count, value
):
    compressible_df = materialize(
        spark.range(count).selectExpr("7L AS key", f"{value} AS value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert may_fit_broadcast(compressible_df) and not fits_broadcast(
            compressible_df
        )
        assert "Broadcast" not in get_physical_plan(
            lookup(skewed, compressible_df, "key")
        )


def test_key_sample_detects_hot_keys_for_multiple_joins_in_one_scan(
    spark, skewed, as_if_large
):
    sample = KeySample(materialize(skewed), ["id"], ["key"])
    with counted_reads(spark) as reads:
        assert sample.hot_keys(["key"]).share > 0.6 and not sample.hot_keys(["id"])
    assert reads == [ROW_COUNT]


def test_lookup_rejects_mismatched_join_key_types(skewed, members):
    with pytest.raises(TypeError, match="bigint in the rows but int"):
        lookup(skewed, members.withColumn("key", F.col("key").cast("int")), "key")


def test_find_hot_keys_returns_only_skewed_keys(skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert set(bag(skewed.where(hot_keys.is_hot()), "key")) == {(7,), (None,)}


def test_surrogate_keys_are_unique_new_and_independent_of_partitioning(spark):
    existing_df = table(spark, "key", [(3,), (9000,)])
    new_df = spark.range(20_000)
    keyed_df = assign_surrogate_keys(new_df, existing_df, "key", ["id"])
    keys = {row.key for row in keyed_df.collect()}
    assert len(keys) == 20_000 and min(keys) > 9000
    assert bag(keyed_df) == bag(
        assign_surrogate_keys(new_df.repartition(5), existing_df, "key", ["id"])
    )


def test_sliced_timelines_match_plain_window(skewed, as_if_large):
    sparse_id = F.when(F.col("id") % 14_001 == 0, F.col("id"))
    timelines = Timelines.of(skewed, "key", [F.col("id")])
    assert (
        timelines.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 6
    )

    asc_window, desc_window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("id"), F.desc("id"))
    )
    expected_df = skewed.select(
        "*",
        F.last("id").over(asc_window),
        F.last(sparse_id, True).over(asc_window),
        F.last(sparse_id, True).over(desc_window),
    )
    assert bag(
        timelines.with_previous(before=F.col("id"), earlier=sparse_id)
        .with_next(later=sparse_id)
        .rows()
    ) == bag(expected_df)


def test_running_totals_avoid_single_partition(spark):
    amounts = [random.Random(i).choice([0, 0, -5, i]) for i in range(5000)]
    df = table(spark, "id amount", enumerate(amounts))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(
            df, [F.desc("amount"), F.col("id")], rank=F.lit(1), total=F.col("amount")
        )
    assert "SinglePartition" not in get_executed_plan(totals_df)

    ranked = sorted(totals_df.collect(), key=lambda row: (-row.amount, row.id))
    assert [row.rank for row in ranked] == list(range(1, 5001))
    assert [row.total for row in ranked] == list(
        accumulate(sorted(amounts, reverse=True))
    )
    assert {row.total_overall for row in ranked} == {sum(amounts)}


def test_gaps_are_filled_with_zeros(spark):
    totals_df = table(
        spark, "key period value", [(None, 1, 5), (None, 3, 6), ("a", 0, 7)]
    )
    filled_df = fill_gaps(totals_df, ["key"], "period", 5)
    series = {None: [0, 5, 0, 6, 0], "a": [7, 0, 0, 0, 0]}
    assert bag(filled_df) == Counter(
        (key, *point) for key, values in series.items() for point in enumerate(values)
    )


def test_as_of_lookup_selects_latest_of_overlapping_versions(spark):
    rng = random.Random(1)
    date_range = DateRange(date(2018, 1, 1), date(2020, 6, 30))
    versions = []
    for key in range(400):
        start = datetime(2017, 12, 1) + timedelta(hours=12 * rng.randrange(2000))
        end = start + timedelta(
            hours=rng.choice([-24, 0, 12, 24, 48, 48, 120, 120, 1500])
        )
        versions.append(
            {
                "product_key": key,
                "product_id_nk": key % 2,
                "start_date": start,
                "end_date": end,
            }
        )

    probe_df = date_series(spark, date_range).withColumn(
        "product_id", F.explode(F.lit([0, 1, 2]).cast("array<bigint>"))
    )
    history = DailyVersions.of(
        create_source_df(spark, STORED_PRODUCTS, versions),
        PRODUCT,
        ["product_key"],
        date_range,
    )
    result_rows = history.add_to(probe_df, "product_id", "date").collect()
    assert len(result_rows) == 3 * date_range.day_count
    for day, product_id, key in result_rows:
        midnight = datetime(day.year, day.month, day.day)
        valid_versions = [
            (version["start_date"], version["product_key"])
            for version in versions
            if version["product_id_nk"] == product_id
            and version["start_date"] <= midnight < version["end_date"]
        ]
        assert key == max(valid_versions, default=(None, None))[1]


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    spark, monkeypatch, shuffled
):
    chain = random.Random(2).sample(range(3000), 3000) if shuffled else range(3000)
    star_edges = [(9000, leaf) for leaf in range(5000, 6500)]
    materialized_dfs = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    edges_df = table(
        spark,
        "a b",
        [*zip(chain, chain[1:]), *star_edges, (-1, -1), (-2, -3), (-3, -2)],
    )
    expected = (
        dict.fromkeys(range(1, 3000), 0)
        | dict.fromkeys([*range(5001, 6500), 9000], 5000)
        | {-2: -3}
    )
    assert bag(components.connected_components(edges_df)) == Counter(expected.items())
    assert len(materialized_dfs) <= 16


@pytest.fixture
def baskets() -> list[list[int]]:
    rng = random.Random(3)
    return [
        rng.choices(range(-3, 60), k=rng.choice([1, 2, 2, 3, 5, 8, 25]))
        for _ in range(90)
    ]


def create_basket_items_df(spark, baskets) -> DataFrame:
    return table(
        spark,
        "basket item",
        [(str(index), item) for index, items in enumerate(baskets) for item in items],
    )


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        itemset
        for items in baskets
        for itemset in combinations(sorted(set(items)), size)
    )


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(3, 1), (3, 6), (3, 100), (1, 6), (5, 4)]
)
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, baskets, min_baskets, large_basket
):
    item_counts = count_itemsets(baskets, 1)
    expected = Counter(
        (a, b, count, item_counts[a,], item_counts[b,], len(baskets))
        for (a, b), count in count_itemsets(baskets, 2).items()
        if count >= min_baskets
    )
    assert (
        bag(
            frequent_pairs(
                create_basket_items_df(spark, baskets), min_baskets, large_basket
            )
        )
        == expected
    )


def test_large_baskets_avoid_combinatorial_explosion(spark):
    items_df = create_basket_items_df(
        spark,
        [range(100_000), range(100_000), range(100_000, 200_000), [1, 2], [1, 100_001]],
    )
    assert frequent_pairs(items_df, 3).collect() == [(1, 2, 3, 4, 3, 5)]
    assert sorted(frequent_itemsets(items_df, 3, Fraction(1, 100)).collect()) == [
        ([1], 4),
        ([1, 2], 3),
        ([2], 3),
    ]


def test_frequent_itemsets_of_every_size_are_exact(spark, baskets):
    baskets = [items for items in baskets if len(items) < 9] + [
        [-1, 2, 10, 11, 30, extra] for extra in range(40, 44)
    ]
    itemset_counts = sum(
        (count_itemsets(baskets, size) for size in range(1, 9)), Counter()
    )
    result_rows = frequent_itemsets(
        create_basket_items_df(spark, baskets), 2, Fraction(4, len(baskets))
    ).collect()
    assert sorted((tuple(items), count) for items, count in result_rows) == sorted(
        (items, count) for items, count in itemset_counts.items() if count >= 4
    )
    assert max(len(row["items"]) for row in result_rows) == 5


@pytest.mark.parametrize("how", ["left", "semi"])
def test_salted_lookup_preserves_columns_that_collide_with_internal_names(
    spark, as_if_large, how
):
    df = spark.range(6_000).selectExpr(
        "id % 3 AS code", "1 AS _salt", "2 AS __SALT", "3 AS _table_code"
    )
    result_df = lookup(df, spark.range(3).toDF("code"), "code", how)
    assert result_df.columns == df.columns and bag(result_df) == bag(df)
