"""Test generic operators against brute-force results, using multi-partition data with a hot key."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators import graphs, itemsets, joins, ordered
from tallyhouse.operators.edits import PartitionUpdate
from tallyhouse.operators.frames import create_local_df, repeat_rows, row_counts
from tallyhouse.operators.graphs import (
    connected_components,
    shortest_paths,
    roll_up_hierarchy,
)
from tallyhouse.operators.joins import (
    as_of_join,
    semi_join_on_key,
    join_in_order,
    join_aggregate,
    filter_by_key_ranges,
)
from tallyhouse.sources.scratch import materialize
from tests.support.compare import assert_rows_equal, execute_and_get_plan


@pytest.fixture(scope="module")
def groups():
    """Return (id, amount) rows by key, ordered by id. One key holds about half the rows, and one key is null."""
    rng, rows_by_key = Random(3), defaultdict(list)
    for row_id in range(600):
        rows_by_key[rng.choice([7] * 20 + [None, *range(19)])].append(
            (row_id, rng.randrange(-5, 40))
        )
    return rows_by_key


@pytest.fixture
def rows(cluster_like, groups):
    records = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    return create_local_df(
        cluster_like, records, "key int, id int, amount int"
    ).repartition(5)


def test_row_numbers_are_consecutive(rows):
    sorted_rows = sorted(rows.collect(), key=lambda row: (-row.amount, row.id))
    numbered_df = ordered.with_row_number(rows, [desc("amount"), "id"], "number")
    assert_rows_equal(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, start=1)]
    )


def test_previous_row_crosses_block_boundaries(rows, groups, monkeypatch):
    monkeypatch.setattr(ordered, "_BLOCK_BITS", 3)
    expected = [
        (row_id, group_rows[index - 1][0] if index else None)
        for group_rows in groups.values()
        for index, (row_id, _) in enumerate(group_rows)
    ]
    assert_rows_equal(
        ordered.with_previous_row(rows, ["key"], ["id"], ["id"]).select(
            "id", "previous.id"
        ),
        expected,
    )


def test_running_totals_carry_over_between_slices(rows, groups):
    expected = []
    for group_rows in groups.values():
        ids, amounts = zip(*group_rows, strict=True)
        expected += [
            (row_id, running_total, sum(amounts))
            for row_id, running_total in zip(ids, accumulate(amounts), strict=True)
        ]
    totals_df = ordered.with_running_totals(rows, ["key"], ["id"], ["amount"])
    assert_rows_equal(
        totals_df.select("id", "running_amount", "total_amount"), expected
    )


def test_medians_are_exact(rows, groups):
    expected = [
        (key, median_low(amount for _, amount in group_rows), len(group_rows))
        for key, group_rows in groups.items()
    ]
    assert_rows_equal(ordered.lower_medians(rows, ["key"], "amount"), expected)


def test_top_n_per_group_limits_rows_before_shuffle(rows, groups):
    top_df = ordered.top_n_per_group(rows, ["key"], ["id"], 2, "rank").select("id")
    assert_rows_equal(
        top_df,
        [(row_id,) for group_rows in groups.values() for row_id, _ in group_rows[:2]],
    )
    assert "row_number(), 2, Partial" in execute_and_get_plan(top_df)


def test_join_aggregate_uses_skew_join_for_hot_key(cluster_like):
    skewed_df = cluster_like.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    assert "skew=true" in execute_and_get_plan(
        join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_as_of_join_selects_latest_version_at_or_before_event(spark):
    events_df = create_local_df(
        spark,
        [(1, 4), (1, 5), (1, 8), (1, 9), (1, None), (None, 9), (2, 9)],
        "key int, day int",
    )
    version_rows = [(1, 5, "a"), (1, 5, "b"), (1, 9, "c"), (None, 1, "d")]
    versions_df = create_local_df(
        spark, version_rows, "key int, since int, name string"
    )
    joined_df = as_of_join(
        events_df, versions_df, "key", col("day"), col("since"), ["since", "name"]
    )
    expected = [
        (1, 4, None),
        (1, 5, "b"),
        (1, 8, "b"),
        (1, 9, "c"),
        (1, None, None),
        (None, 9, None),
        (2, 9, None),
    ]
    assert_rows_equal(joined_df.drop("since"), expected)


def test_semi_join_pushes_down_batch_key_ranges(spark):
    stored_df = materialize(spark.range(10_000))
    batch_df = spark.range(9000, 9020, 10).union(spark.range(1))
    matched_df = semi_join_on_key(stored_df, batch_df, "id")
    assert_rows_equal(matched_df, [(0,), (9000,), (9010,)])
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id,0)" in execute_and_get_plan(
        matched_df
    )
    assert filter_by_key_ranges(stored_df, batch_df, "id").count() == 12
    sparse_keys_df = spark.range(0, 10_000, 7).union(
        spark.range(-(2**63), -(2**63) + 1)
    )
    assert semi_join_on_key(stored_df, sparse_keys_df, "id").count() == 1429
    assert semi_join_on_key(stored_df, spark.range(0), "id").isEmpty()


def test_repeat_rows_handles_any_count(spark):
    counts = [None, -1, 0, 1, 4096, 4097, 10_000]
    repeated_df = repeat_rows(
        create_local_df(spark, [(count,) for count in counts], "count int"),
        "count",
        "copy",
    )
    assert_rows_equal(
        repeated_df,
        [(count, copy + 1) for count in counts for copy in range(count or 0)],
    )


def test_row_counts_include_empty_dataframes(spark):
    assert row_counts({"some": spark.range(3), "none": spark.range(0)}) == {
        "some": 3,
        "none": 0,
    }


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = Random(5).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(200, 500)),
        (150, 150),
    ]
    expected = [(node, min(chain)) for node in sorted(chain)[1:]] + [
        (node, 200) for node in (*range(201, 500), 900)
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_shortest_paths_terminate_on_cycle(spark):
    cycle_df = create_local_df(
        spark, [(node, (node + 1) % 7) for node in range(7)], "source int, target int"
    )
    assert_rows_equal(
        shortest_paths(cycle_df),
        [(node, (node + hops) % 7, hops) for node in range(7) for hops in range(1, 8)],
    )


def test_deep_hierarchy_rolls_up_without_materializing_all_paths(spark, monkeypatch):
    materialized_counts = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: materialized_counts.append(
            (materialized_df := materialize(df)).count()
        )
        or materialized_df,
    )
    chain_edges = [(node, node - 1) for node in range(1, 300)]
    diamond_and_cycle_edges = [(900, 901), (900, 902), (901, 2), (902, 2), (902, 900)]
    edges_df = create_local_df(
        spark, chain_edges + diamond_and_cycle_edges, "source int, target int"
    )
    amounts_df = create_local_df(
        spark,
        [*((node, 1) for node in range(300)), (900, 1000)],
        "node int, amount int",
    )
    chain_totals = [(node, 300 - node + 1000 * (node <= 2)) for node in range(300)]
    assert_rows_equal(
        roll_up_hierarchy(edges_df, amounts_df),
        [*chain_totals, (900, 1000), (901, 1000), (902, 1000)],
    )
    assert max(materialized_counts) < 400


@pytest.mark.parametrize("min_baskets", [1, 4])
def test_frequent_itemsets_are_exact_for_large_baskets(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_STRIPE", 4)
    rng = Random(8)
    baskets = [
        sorted(rng.sample(range(20), size))
        for size in [20, 19, 15, 15, 12] + [1, 2, 3, 4] * 10
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    itemsets_by_size = itemsets.find_frequent_itemsets(
        create_local_df(spark, basket_items, "basket bigint, item bigint"),
        min_baskets,
        3,
    )
    for size, itemsets_df in enumerate(itemsets_by_size, start=1):
        support_counts = Counter(
            subset for items in baskets for subset in combinations(items, size)
        )
        assert_rows_equal(
            itemsets_df,
            [
                (*subset, count)
                for subset, count in support_counts.items()
                if count >= min_baskets
            ],
        )


@pytest.mark.parametrize("broadcast_keys", [0, 1, 100])
def test_partition_update_result_is_independent_of_broadcast_threshold(
    cluster_like, broadcast_keys
):
    stored_df = cluster_like.range(40).selectExpr("id", "id DIV 10 AS part")
    changes = [(1, 0, None), (11, 1, None), (12, 1, 2), (25, 2, 2), (99, None, 5)]
    upserts_df = create_local_df(
        cluster_like, [(12, 2), (25, 2), (99, 5)], "id bigint, part bigint"
    )
    update = PartitionUpdate(
        create_local_df(cluster_like, changes, "id long, leaving long, entering long"),
        "id",
        "part",
        broadcast_keys,
    )
    assert update.partitions == [0, 1, 2, 5]
    assert_rows_equal(update.removed(stored_df), [(1, 0), (11, 1), (12, 1), (25, 2)])
    unchanged_rows = [
        (key, key // 10) for key in range(30) if key not in (1, 11, 12, 25)
    ]
    assert_rows_equal(
        update.content(stored_df, upserts_df), unchanged_rows + upserts_df.collect()
    )


def test_partition_update_avoids_shuffle_for_small_deletes(cluster_like):
    stored_df = cluster_like.range(40).selectExpr("id", "id DIV 10 AS part")
    update = PartitionUpdate(
        create_local_df(
            cluster_like, [(1, 0, None)], "id long, leaving long, entering long"
        ),
        "id",
        "part",
    )
    assert "ShuffleQueryStage" not in execute_and_get_plan(
        update.content(stored_df, stored_df.limit(0))
    )


@pytest.mark.parametrize("hot_key_rows", [100, 1000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_in_order_matches_standard_join(
    cluster_like, rows, monkeypatch, how, hot_key_rows
):
    monkeypatch.setattr(joins, "_HOT_KEY_ROWS", hot_key_rows)
    parent_rows = [
        (1, "one"),
        (2, None),
        (3, "twice"),
        (3, "again"),
        (7, "hot"),
        (99, "unused"),
        (None, "no key"),
    ]
    parents_df = create_local_df(cluster_like, parent_rows, "key int, name string")
    assert_rows_equal(
        join_in_order(rows, parents_df, ["key"], how), rows.join(parents_df, "key", how)
    )


@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_in_order_avoids_collect_list(
    cluster_like, rows, monkeypatch, how, copies
):
    monkeypatch.setattr(joins, "_HOT_KEY_ROWS", 100)
    parent_rows = [(1, "one"), (2, None), (7, "hot"), (99, "unused"), (None, "no key")]
    parents_df = create_local_df(
        cluster_like, parent_rows * copies, "key int, name string"
    )
    joined_df = join_in_order(rows, parents_df, ["key"], how)
    assert_rows_equal(joined_df, rows.join(parents_df, "key", how))
    assert "collect_list" not in execute_and_get_plan(joined_df)


def test_join_in_order_shuffles_once(spark):
    children_df = spark.range(900).selectExpr("id % 90 AS key", "id")
    parents_df = spark.range(90).selectExpr("id AS key")
    joined_df = join_in_order(
        children_df, parents_df.withColumn("name", lit("parent")), ["key"]
    )
    assert execute_and_get_plan(joined_df).count("Exchange") == 1
    assert [row.key for row in joined_df.collect()] == sorted([*range(90)] * 10)
