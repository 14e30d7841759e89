"""Test market basket analysis and account linking against brute-force reference results."""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_matches_sql, sorted_rows
from tests.shops import create_df, create_shop, write_shop
from tradeloom.mining import sql
from tradeloom.mining.accounts import find_duplicate_groups
from tradeloom.mining.baskets import (
    BasketPartitionConfig,
    prepare_baskets,
    build_basket_items,
    pair_members,
)
from tradeloom.mining.centrality import copurchase_rank
from tradeloom.mining.itemsets import bought_together, frequent_sets
from tradeloom.operators.components import connected_components
from tradeloom.sources.shop import open_shop

MINING_QUERIES = {
    bought_together: sql.PRODUCTS_BOUGHT_TOGETHER,
    frequent_sets: sql.FREQUENT_PRODUCT_SETS,
    copurchase_rank: sql.PRODUCT_COPURCHASE_RANK,
}


@pytest.fixture(scope="module")
def lopsided_shop(spark, tmp_path_factory):
    """Write a skewed dataset: small baskets, 12 large ones, one with products unique to it, and orphaned line items."""
    rng = Random(4)
    baskets = [rng.sample(range(14), rng.randint(1, 5)) for _ in range(80)]
    baskets += [rng.sample(range(24), rng.randint(11, 16)) for _ in range(12)] + [
        range(40),
        [40],
    ]
    valid_lines = [
        (f"o{n}", f"v{product}{size}")
        for n, basket in enumerate(baskets)
        for product in basket
        for size in "SM"
    ]
    lines = [
        *valid_lines,
        (None, "v1S"),
        (None, "v2S"),
        ("o1", None),
        ("empty", "unknown"),
        ("empty", "orphan"),
    ]
    variants = [
        ("orphan",),
        *(
            (f"v{product}{size}", f"p,{product}")
            for product in range(41)
            for size in "SM"
        ),
    ]
    tables = {
        "line_item": [(f"l{n}", *line) for n, line in enumerate(lines)],
        "product_variant": variants,
    }
    return write_shop(tmp_path_factory.mktemp("baskets"), tables)


@pytest.mark.parametrize("miner", MINING_QUERIES)
def test_basket_partitioning_does_not_change_results(spark, lopsided_shop, miner):
    shop = open_shop(spark, lopsided_shop)
    result_df = miner(
        build_basket_items(shop["line_item"], shop["product_variant"]),
        sizes=BasketPartitionConfig(block=3, huge=10),
    )
    assert_matches_sql(result_df, MINING_QUERIES[miner], lopsided_shop)


@pytest.mark.parametrize("miner", MINING_QUERIES)
def test_empty_input_returns_no_rows(spark, miner):
    assert miner(create_df("order_id string, product_id string", [])).count() == 0


def test_single_oversized_basket_is_not_exploded_into_pairs(spark):
    ids_df = spark.range(50_002)
    items_df = ids_df.selectExpr(
        "if(id < 2, 'small', 'huge') AS order_id", "string(id % 50000) AS product_id"
    )
    baskets = prepare_baskets(
        items_df, min_baskets=1, max_huge=2, sizes=BasketPartitionConfig()
    )
    assert baskets.huge_sizes == [50_000]
    assert sorted_rows(
        pair_members(baskets.members), "partner_id", "product_id", "huge"
    ) == [("0", "1", 1)]


def test_pairs_from_additional_oversized_baskets_are_distributed_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    items_df = spark.range(3000).selectExpr(
        "string(id % 3) AS order_id", "string(id div 3) AS product_id"
    )
    pairs_df = pair_members(
        prepare_baskets(
            items_df, min_baskets=1, max_huge=2, sizes=BasketPartitionConfig()
        ).members
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 999 / 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = Random(5).sample(range(200), 200)
    hub = [(399, spoke) for spoke in range(300, 399)]
    cycle = [(500, 501), (501, 502), (502, 500), (501, 500)]
    edges_df = create_df(
        "a int, b int", [*zip(chain, chain[1:]), *hub, *cycle, (600, 600), (601, None)]
    )
    components = {0: range(1, 200), 300: range(301, 400), 500: range(501, 503)}
    assert sorted_rows(connected_components(edges_df)) == [
        (node, root) for root, nodes in components.items() for node in nodes
    ]


def test_accounts_are_linked_only_by_valid_phones_and_names(spark):
    # The shop names and phone numbers are synthetic.
    linked_accounts = [
        ("a", "North Wear", "+999 555-000-0001", "100001"),
        ("b", "ÉLAN ", "5550000001", "100002"),
        ("c", "élan", None, "100002"),
    ]
    unlinkable = [
        ("None", "0000000000", "100003"),
        ("Tees", "555000001", "888888"),
        ("Caps", "", " 100004"),
    ]
    singletons = [(f"x{i}", *account) for i, account in enumerate(unlinkable * 2)]
    groups_df = find_duplicate_groups(
        create_shop({"shop_customer": linked_accounts + singletons})["shop_customer"]
    )
    assert sorted_rows(groups_df) == [(account_id, "a", 3) for account_id in "abc"] + [
        (account_id, account_id, 1) for account_id, *_ in singletons
    ]
