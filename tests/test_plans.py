"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tradeloom.cli import package_queries
from tradeloom.operators.joins import expand_children, skew_join
from tradeloom.plans.batches import build_headers_with_payment_counts, join_latest_lines
from tradeloom.plans.order_lines import cleaned_order_lines, order_lines
from tradeloom.plans.rules import DEFAULT_RULES, START_OF_HISTORY
from tradeloom.sources.shop import open_shop

LAZY_QUERIES = {
    **package_queries("plans"),
    **package_queries("audits"),
    **package_queries("reports"),
}


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_broadcast(
    spark, small_data, plan_of, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast",
        plan_of(LAZY_QUERIES[name](spark, small_data)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data, plan_of):
    plan = plan_of(order_lines(open_shop(spark, small_data)))
    assert "GreaterThan(updated_at,2000-01-01T00:00)" in plan
    assert "EqualTo(provider_id,payu)" in plan
    assert "ReadSchema: struct<id:string,ts_style:string>" in plan


def test_variants_are_joined_once_and_no_shuffle_follows_final_join(
    spark, small_data, plan_of
):
    shop = open_shop(spark, small_data)
    for df in (
        order_lines(shop),
        join_latest_lines(
            build_headers_with_payment_counts(shop, START_OF_HISTORY, DEFAULT_RULES),
            shop,
        ),
    ):
        plan = plan_of(df)
        assert len(re.findall(r"Join \[variant_link", plan)) == 1
        post_join_plan = plan[: plan.index("SortMergeJoin")]
        assert not re.search("Exchange|Aggregate", post_join_plan)


def test_partial_deduplication_runs_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(cleaned_order_lines(open_shop(spark, small_data)))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, keys_df: skew_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ),
        lambda skewed_df, keys_df: expand_children(
            keys_df, skewed_df, "key", parent_keys=keys_df
        ),
    ],
    ids=["against an aggregate", "parents to children"],
)
def test_skewed_join_key_is_split_across_tasks(spark, configure, plan_of, join):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    joined_df = join(skewed_df, spark.range(30_000).toDF("key"))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
