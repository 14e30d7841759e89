"""Test that models beat their baselines on holdout data, avoid data leakage, and handle unusual or missing history."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import assert_matches_sql, sorted_rows, run_sql
from tests.shops import (
    at,
    create_df,
    order,
    create_shop,
    make_paid_order_tables,
    write_shop,
)
from tradeloom.cli import package_queries
from tradeloom.models import queries
from tradeloom.models.anomalies import compute_order_metrics, rank_unusual_orders
from tradeloom.models.churn import ChurnModel, build_retailer_snapshots
from tradeloom.models.delivery import DeliveryTimeModel, completed_deliveries
from tradeloom.models.demand import forecast_demand
from tradeloom.models.recommendations import recommend
from tradeloom.models.segments import segment_retailers
from tradeloom.reports.sql import PLACED_LINES, RETAILER_ACTIVITY

MODELS = package_queries("models")


@pytest.mark.parametrize("name", MODELS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert MODELS[name](spark, write_shop(tmp_path, {})).collect() == []


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_zero_variance_input(spark, tmp_path, name):
    orders = order(1, "2023-12-01", delivered_at="2023-12-03"), order(
        2, "2024-05-01", delivered_at="2024-05-03"
    )
    predictions = MODELS[name](
        spark, write_shop(tmp_path, make_paid_order_tables(*orders))
    ).toPandas()
    assert predictions.notna().all(axis=None)
    # The only retailer has already bought the only product.
    assert predictions.empty == (name == "product_recommendations")


def test_delivery_time_model_beats_median_baseline(spark, medium_data):
    predictions = queries.delivery_time_model(spark, medium_data).toPandas()
    days_sql = "SELECT epoch(delivered_at - created_at) / 86400 AS days FROM shop_order WHERE delivered_at >= created_at"
    median = np.median(
        run_sql(f"{days_sql} AND delivered_at < '2024-04-01'", medium_data)["days"]
    )
    actual = run_sql(
        f"{days_sql} AND created_at >= '2024-04-01' ORDER BY id", medium_data
    )["days"].to_numpy()

    assert predictions.sort_values("id").actual_days.tolist() == pytest.approx(actual)
    assert (
        predictions.predicted_days - predictions.actual_days
    ).abs().mean() <= 0.8 * np.abs(actual - median).mean()


def test_null_and_unseen_categories_get_intermediate_delivery_time(spark):
    delivery_dates = {"fast": "2024-01-02", "slow": "2024-01-10"}
    train_orders = [
        order(1, "2024-01-01", distributor_id=name, delivered_at=day)
        for name, day in delivery_dates.items()
    ] * 50
    model = DeliveryTimeModel.fit(
        completed_deliveries(create_shop({"shop_order": train_orders})["shop_order"])
    )
    test_shop = create_shop(
        {
            "shop_order": [
                order(1, "2024-02-06", distributor_id=d)
                for d in (None, "fast", "new", "slow")
            ]
        }
    )
    days = dict(
        sorted_rows(
            model.predict(test_shop["shop_order"]), "distributor_id", "predicted_days"
        )
    )
    assert (days["fast"], days["slow"]) == pytest.approx((1, 9), abs=0.3)
    assert days["fast"] < days[None] == days["new"] < days["slow"]


def test_churn_model_meets_auc_threshold(spark, medium_data):
    retailers = queries.retailer_churn_model(spark, medium_data).toPandas()
    num_churned = retailers.churned.sum()
    num_retained = (~retailers.churned).sum()
    auc = (
        (
            retailers.churn_probability.rank()[retailers.churned].sum()
            - num_churned * (num_churned + 1) / 2
        )
        / num_churned
        / num_retained
    )
    assert retailers.churn_probability.between(0, 1).all()
    assert auc >= 0.75


def test_future_orders_affect_churn_label_but_not_probability(spark):
    next_order_dates = {
        "at start": "2024-04-01",
        "at end": "2024-06-30",
        "undated": None,
    }
    repeat_orders = [
        order(1, day, customer_id=name)
        for name in next_order_dates
        for day in ("2024-03-01", next_order_dates[name])
    ]
    single_order_dates = {
        "lapsed": "2023-01-01",
        "new": "2024-04-01",
        "unknown": "2024-01-01",
    }
    single_orders = [
        order(1, day, customer_id=name) for name, day in single_order_dates.items()
    ]
    shop = create_shop(
        {
            "shop_order": repeat_orders + single_orders,
            "shop_customer": [(name,) for name in [*next_order_dates, "lapsed", "new"]],
        }
    )

    snapshots_df = build_retailer_snapshots(shop, [at("2024-04-01")])
    predictions = {
        row.customer_id: row
        for row in ChurnModel.fit(snapshots_df).predict(snapshots_df).collect()
    }
    outcomes = {
        name: (row.prior_orders, row.churned) for name, row in predictions.items()
    }
    assert outcomes == {
        "at start": (1, False),
        "at end": (1, True),
        "undated": (1, True),
        "lapsed": (1, True),
    }
    assert len({predictions[name].churn_probability for name in next_order_dates}) == 1
    assert (
        ChurnModel.fit(snapshots_df.where("churned"))
        .predict(snapshots_df)
        .first()
        .churn_probability
        == 0.8
    )


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    purchases_sql = f"""
    SELECT DISTINCT customer_id, product_id, ordered_at < '2024-04-01' AS known, deleted_at IS NULL AS live
    FROM ({PLACED_LINES}) JOIN product ON product.id = product_id
    WHERE quantity > 0 AND ordered_at IS NOT NULL AND customer_id IN (SELECT id FROM shop_customer)
    """
    purchases = run_sql(purchases_sql, medium_data).to_pandas()
    train = purchases[purchases.known].groupby("customer_id").product_id.agg(set)
    holdout = purchases[~purchases.known].groupby("customer_id").product_id.agg(set)
    buyer_counts = (
        purchases[purchases.known & purchases.live].groupby("product_id").size()
    )
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index

    recommendations = (
        queries.product_recommendations(spark, medium_data)
        .toPandas()
        .sort_values("position")
    )
    assert set(recommendations.customer_id) == set(train.index)
    hits = baseline_hits = 0
    for customer, rows in recommendations.groupby("customer_id"):
        candidates = [
            product for product in best_sellers if product not in train[customer]
        ]
        assert rows.position.tolist() == list(range(1, min(10, len(candidates)) + 1))
        assert rows.product_id.is_unique and rows.product_id.isin(candidates).all()
        assert rows.score.is_monotonic_decreasing
        hits += len(holdout.get(customer, set()) & set(rows.product_id))
        baseline_hits += len(holdout.get(customer, set()) & set(candidates[:10]))
    assert hits > 1.5 * baseline_hits


def test_recommendations_beat_popularity_baseline_on_large_catalog(spark):
    rng = np.random.default_rng(0)
    catalog_size = 200_000

    def generate_purchases(retailer):
        """Generate synthetic purchases, mostly from the retailer's preferred eighth of the catalog."""
        categories = np.where(
            rng.random(60) < 0.8, retailer % 8, rng.integers(0, 8, 60)
        )
        return {
            f"p{product}"
            for product in ((catalog_size // 8) ** rng.random(60) ** 0.5).astype(int)
            * 8
            + categories
        }

    train, holdout = (
        {f"c{retailer}": generate_purchases(retailer) for retailer in range(2000)}
        for _ in range(2)
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    assert len(buyer_counts) > 40_000
    rows = [
        (customer, product, 1)
        for customer, products in train.items()
        for product in products
    ]
    active_products_df = create_df(
        "id string, deleted_at timestamp_ntz", [(product,) for product in buyer_counts]
    )
    recommendations = recommend(
        create_df("customer_id string, product_id string, lines int", rows),
        active_products_df,
    ).collect()
    best_sellers = [product for product, _ in buyer_counts.most_common(70)]
    baseline = {
        customer: [name for name in best_sellers if name not in train[customer]][:10]
        for customer in train
    }
    baseline_hits = sum(
        len(holdout[customer].intersection(baseline[customer])) for customer in train
    )
    assert (
        sum(row.product_id in holdout[row.customer_id] for row in recommendations)
        > 2 * baseline_hits
    )


def test_recommend_returns_up_to_top_k_unpurchased_products(spark):
    products_by_customer = {
        "all": "abcdex",
        "most": "abcx",
        "some": "ac",
        "one": "a",
        "retired only": "x",
    }
    rows = [
        (customer, product, 1)
        for customer in products_by_customer
        for product in products_by_customer[customer]
    ]
    purchases_df = create_df("customer_id string, product_id string, lines int", rows)
    shop = create_shop(
        {
            "product": [
                *((name,) for name in "abcdef"),
                {"id": "x", "deleted_at": "2024-01-01"},
            ]
        }
    )
    recommendations = sorted_rows(
        recommend(purchases_df, shop["product"], top=5, tastes=2)
    )
    actual = {
        customer: "".join(
            sorted(row[2] for row in recommendations if row[0] == customer)
        )
        for customer in products_by_customer
    }
    assert actual == {
        "all": "",
        "most": "de",
        "some": "bde",
        "one": "bcde",
        "retired only": "abcde",
    }


def test_segments_form_compact_clusters(spark, medium_data):
    segments_df = queries.retailer_segments(spark, medium_data)
    assert_matches_sql(segments_df.drop("segment"), RETAILER_ACTIVITY, medium_data)
    retailers = segments_df.toPandas()
    features = np.log1p(
        retailers[["recency_days", "order_count", "line_amount"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(retailers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == retailers.segment).mean() >= 0.95
    assert (
        squared_distances[retailers.index, retailers.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_retailers_with_equivalent_features_share_a_segment(spark):
    schema = "customer_id string, recency_days int, order_count bigint, line_amount int"
    segments = sorted_rows(
        segment_retailers(
            create_df(schema, [("a", 1, 1, -5), ("b", 1, 1, 0), ("c", 1, 1, 900)])
        )
    )
    assert segments[0][-1] == segments[1][-1] != segments[2][-1]


def test_demand_forecast_halves_squared_error_of_zero_baseline(spark, large_data):
    forecast_df = queries.product_demand_forecast(spark, large_data)
    actuals_sql = f"""
    WITH sold AS (FROM ({PLACED_LINES}) WHERE quantity > 0 AND product_id IN (SELECT id FROM product))
    SELECT product_id, week_start,
        coalesce(sum(quantity) FILTER (ordered_at::DATE - week_start BETWEEN 0 AND 6), 0)::BIGINT AS actual_quantity
    FROM (SELECT *, DATE '2024-06-03' + unnest([0, 7, 14, 21]) AS week_start FROM sold)
    GROUP BY product_id, week_start
    HAVING min(ordered_at) < '2024-06-03'
    """
    assert_matches_sql(forecast_df.drop("forecast_quantity"), actuals_sql, large_data)
    forecasts = forecast_df.toPandas()
    assert (forecasts.forecast_quantity >= 0).all()
    assert (
        (forecasts.forecast_quantity - forecasts.actual_quantity) ** 2
    ).sum() <= 0.5 * (forecasts.actual_quantity**2).sum()


def test_future_sales_do_not_leak_into_forecast(spark):
    past_sales = [
        ("p1", "2024-03-01", 4),
        ("p1", "2024-06-02 23:59:59", 10),
        ("p2", "1999-01-01", 1),
    ]
    future_sales = [("p1", "2024-06-03", 500), ("p3", "2024-06-04", 7)]
    schema = "product_id string, ordered_at timestamp_ntz, quantity int"
    origin = at("2024-06-03")
    past_only_df, with_future_df = (
        forecast_demand(create_df(schema, sales), origin, weeks=2)
        for sales in (past_sales, past_sales + future_sales)
    )
    assert sorted_rows(past_only_df.drop("actual_quantity")) == sorted_rows(
        with_future_df.drop("actual_quantity")
    )
    assert sorted_rows(with_future_df, "product_id", "actual_quantity") == [
        ("p1", 0),
        ("p1", 500),
        ("p2", 0),
        ("p2", 0),
    ]


def test_order_anomalies_are_scored_per_retailer(spark):
    # Orders 0-39 belong to a kiosk and 40-79 to a chain. One kiosk order has a quantity that is normal for the chain.
    quantities = [
        100,
        *(2 + n % 2 for n in range(39)),
        *(100 + n % 5 for n in range(40)),
    ]
    payments = [*(quantity * 1000 for quantity in quantities[:-1]), None]
    orders = [
        order(n, "2024-01-01", customer_id="kiosk" if n < 40 else "chain")
        for n in range(80)
    ]
    tables = make_paid_order_tables(
        *orders,
        order(80, "2024-01-01", customer_id=None),
        line_item=[
            (f"l{n}", f"o{n}", "v1", "M", quantity, 1000)
            for n, quantity in enumerate(quantities)
        ],
        payment_session=[
            (f"s{n}", f"k{n}", "payu", amount) for n, amount in enumerate(payments)
        ],
    )
    ranked_df = rank_unusual_orders(compute_order_metrics(create_shop(tables)))
    assert sorted_rows(ranked_df.where("position <= 2"), "id", "reason") == [
        ("o0", "quantity"),
        ("o79", "payment"),
    ]
    assert tuple(ranked_df.agg(count("score"), F.max("position")).first()) == (80, 80)
