"""Evaluate models on held-out data and check for leakage of post-cutoff data into predictions."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date

from tests import support
from tests.support import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.models import carts, categories, churn, demand, recommendations, segments
from tillroll.sources.tables import Shop

CUTOFF = date(2024, 6, 3)


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_learnable(shop, large_shop) -> bool:
    """Whether the dataset has signal. `awkward_shop` is pure noise, but models must still run on it."""
    return shop == large_shop


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def assert_same_predictions(actual_df, expected_df, outcome: str) -> None:
    actual, expected = (
        collect_sorted_rows(df.drop(outcome)) for df in (actual_df, expected_df)
    )
    assert actual and [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-6
    )


def before(shop: Shop, cutoff: date) -> tuple:
    """Return the activity and transactions with event timestamps before the cutoff date."""
    return (
        shop.activity.where(to_date("activity_ts") < cutoff),
        shop.transactions.where(to_date("transaction_ts") < cutoff),
    )


def make_skewed_visits(spark):
    """Build activity where 200 users view product 0 plus three more, and a crawler views most products."""
    rng = Random(8)
    visits = [
        [rng.randrange(1, 90), 0, *rng.sample(range(1, 25), 2)] for _ in range(200)
    ]
    views = [
        (user, "Browse", product, datetime(2024, 1, 1) + timedelta(minutes=step))
        for user, visit in enumerate([*visits, rng.sample(range(90), 70)])
        for step, product in enumerate(visit)
    ]
    return support.activity(spark, views)


def test_cart_conversion(spark, shop, is_learnable):
    result = carts.cart_conversion_model_query(spark, shop).toArrow()
    holdout_sql = (
        f"FROM ({load_crosscheck_sql('cart_outcomes')}) WHERE cart_ts >= '{CUTOFF}'"
    )
    assert_matches_sql(result.drop_columns("probability"), holdout_sql, shop)
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    if is_learnable:
        assert compute_roc_auc(pdf.converted, pdf.probability) >= 0.62
        assert pdf.probability.mean() == pytest.approx(pdf.converted.mean(), abs=0.1)


def test_cart_conversion_ignores_data_at_or_after_cart_timestamp(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    cart_date = date(2024, 6, 10)
    existing_sale = shop.transactions.dropna().first()
    user = existing_sale.user_id
    product = existing_sale.product_id
    cart_ts = f"{cart_date} 00:00:00"
    cart_df = support.activity(spark, [(user, "AddToCart", product, cart_ts)])
    sale_df = support.transactions(spark, [(user, "A", product, 1, "1.00", cart_ts)])
    past_activity_df, past_sales_df = before(shop, cart_date)
    past_catalog_df = shop.catalog.where(col("file_date") < cart_date)
    point_in_time_df = carts.predict_cart_conversion(
        past_activity_df.union(cart_df), past_sales_df, past_catalog_df, CUTOFF
    )
    full_history_df = carts.predict_cart_conversion(
        shop.activity.union(cart_df).union(cart_df),
        shop.transactions.union(sale_df),
        shop.catalog,
        CUTOFF,
    )
    assert_same_predictions(
        full_history_df.where(col("cart_ts") <= cart_ts),
        point_in_time_df,
        outcome="converted",
    )


def test_churn(spark, shop, is_learnable):
    result = churn.user_churn_model_query(spark, shop).toArrow()
    assert_matches_sql(
        result.drop_columns("probability"), load_crosscheck_sql("churn_outcomes"), shop
    )
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    if is_learnable:
        assert compute_roc_auc(pdf.churned, pdf.probability) >= 0.8
        assert pdf.probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.15)


def test_churn_has_no_future_data_leakage(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    full_history_df = churn.predict_user_churn(shop.activity, shop.transactions, CUTOFF)
    assert_same_predictions(
        full_history_df,
        churn.predict_user_churn(*before(shop, CUTOFF), CUTOFF),
        "churned",
    )


def test_demand_forecast(spark, shop, is_learnable):
    forecast_rows = collect_sorted_rows(
        demand.hourly_demand_forecast_query(spark, shop)
    )
    baseline_rows = collect_sorted_rows(
        connect_duckdb(shop).sql(load_crosscheck_sql("flat_hourly_forecast")).fetchall()
    )
    assert [row[:3] for row in forecast_rows] == [row[:3] for row in baseline_rows]
    assert all(0 <= forecast < np.inf for *_, forecast in forecast_rows)

    def sum_squared_errors(rows: list[tuple]) -> float:
        return sum((actual - forecast) ** 2 for *_, actual, forecast in rows)

    if is_learnable:
        assert sum_squared_errors(forecast_rows) <= 0.8 * sum_squared_errors(
            baseline_rows
        )


def test_demand_forecast_has_no_future_data_leakage(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    full_history_df, point_in_time_df = (
        demand.hourly_demand_forecast(sales_df, CUTOFF)
        for sales_df in (shop.transactions, before(shop, CUTOFF)[1])
    )
    assert_same_predictions(full_history_df, point_in_time_df, outcome="actual")


def test_recommendations(spark, shop, is_learnable):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, product, is_holdout in (
        connect_duckdb(shop).sql(load_crosscheck_sql("touched_products")).fetchall()
    ):
        (holdout if is_holdout else history)[user].add(product)
    for user, *rec in collect_sorted_rows(
        recommendations.recommend_products_query(spark, shop)
    ):
        recs_by_user[user].append(rec)
    user_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )

    assert recs_by_user.keys() <= history.keys()
    hits = baseline_hits = 0
    for user, seen in history.items():
        baseline = list(
            islice((product for product in popular_products if product not in seen), 10)
        )
        ranks, products, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, len(baseline) + 1)) and len(
            set(products)
        ) == len(ranks)
        assert all(
            product in user_counts and product not in seen for product in products
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout[user].intersection(products))
        baseline_hits += len(holdout[user].intersection(baseline))
    if is_learnable:
        assert hits > baseline_hits


def test_recommendations_have_no_future_data_leakage(spark, awkward_shop):
    shop = Shop(spark, awkward_shop)
    full_history_rows, point_in_time_rows = (
        collect_sorted_rows(recommendations.recommend_products(activity_df, CUTOFF))
        for activity_df in (shop.activity, before(shop, CUTOFF)[0])
    )
    assert full_history_rows == point_in_time_rows


def test_recommendations_match_brute_force_top_k_with_hub_product(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_FIRST_STRONG_AFFINITY", 1 / 8)
    rng, num_products = Random(6), 120
    visits = [
        [rng.randrange(1, num_products), 0, *rng.sample(range(1, 30), 2)]
        for _ in range(500)
    ]
    visits += [[0], list(range(num_products - 4))]
    views = [
        (user, "Browse", product, datetime(2024, 1, 1) + timedelta(minutes=step))
        for user, visit in enumerate(visits)
        for step, product in enumerate(visit)
    ]
    weights = np.zeros((num_products, num_products))
    interactions = np.zeros((len(visits), num_products))
    for user, visit in enumerate(visits):
        np.add.at(interactions[user], visit, 1)
        np.add.at(weights, (visit[:-1] + visit[1:], visit[1:] + visit[:-1]), 1)
    affinity = np.maximum(weights - 1, 0) / (weights.sum(axis=1, keepdims=True) + 10)
    preferences = np.log1p(interactions) / np.log1p(interactions).sum(
        axis=1, keepdims=True
    )
    expected_scores = (
        preferences @ affinity
        + 2 * (interactions > 0).sum(axis=0) / (interactions > 0).sum()
    )

    result_df = recommendations.recommend_products(
        support.activity(spark, views), CUTOFF
    )
    actual_scores = defaultdict(list)
    for user, _, product, score in collect_sorted_rows(result_df):
        assert (
            score == pytest.approx(expected_scores[user, product])
            and not interactions[user, product]
        )
        actual_scores[user].append(score)
    for user, view_counts in enumerate(interactions):
        assert actual_scores[user] == pytest.approx(
            sorted(expected_scores[user, view_counts == 0], reverse=True)[:10]
        )


def test_recommendations_are_independent_of_batching_and_partitioning(
    spark, monkeypatch
):
    activity_df = make_skewed_visits(spark)
    single_batch_rows = collect_sorted_rows(
        recommendations.recommend_products(activity_df, CUTOFF, k=3)
    )
    monkeypatch.setattr(recommendations, "_FIRST_STRONG_AFFINITY", 1 / 64)
    monkeypatch.setattr(recommendations, "_FIRST_MOST_CONTENDERS_PER_PLACE", 1)
    monkeypatch.setattr(recommendations, "_LANE_OFFERS", 50)
    monkeypatch.setattr(recommendations, "_PORTION_OFFERS", 10_000)
    monkeypatch.setattr(recommendations, "_PORTION_PROBES", 300)
    assert len(single_batch_rows) == 201 * 3
    assert (
        collect_sorted_rows(
            recommendations.recommend_products(activity_df, CUTOFF, k=3)
        )
        == single_batch_rows
    )


def test_segments(spark, shop, is_learnable):
    result = segments.user_segments_query(spark, shop).toArrow()
    counts_sql = f"""SELECT user_id, browses, carts, purchases
                 FROM ({load_crosscheck_sql("user_interactions")}) WHERE user_id IS NOT NULL"""
    assert_matches_sql(result.drop_columns("segment"), counts_sql, shop)
    users_pdf = result.to_pandas()
    features = np.log1p(users_pdf[["browses", "carts", "purchases"]])
    centroids = features.groupby(users_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    if is_learnable:
        inertia = squared_distances[users_pdf.index, users_pdf.segment].sum()
        assert inertia <= 0.3 * ((features - features.mean()) ** 2).values.sum()


def test_users_with_identical_features_share_one_segment(spark):
    activity_df = support.activity(
        spark, [(user, "Browse", 1, None) for user in range(5)]
    )
    assert collect_sorted_rows(
        segments.segment_users(activity_df).select("segment").distinct()
    ) == [(0,)]


def test_categories_from_names(spark, shop, is_learnable):
    result = categories.category_from_name_query(spark, shop).toArrow()
    products_sql = (
        f"SELECT product_id, category FROM ({load_crosscheck_sql('current_products')})"
    )
    assert_matches_sql(result.select(["product_id", "category"]), products_sql, shop)
    pdf = result.to_pandas()
    assert pdf.predicted_category.isin(pdf.category[pdf.role == "train"]).all()
    if is_learnable:
        assert (pdf.predicted_category == pdf.category)[
            pdf.role == "test"
        ].mean() >= 0.7


def test_predicted_category_depends_only_on_name_and_training_set(spark):
    def predict_categories(products: list[tuple]) -> dict:
        catalog_df = support.catalog(
            spark, [(*product, None, "2024-01-01") for product in products]
        )
        predictions_df = categories.predict_catalog_categories(catalog_df)
        return dict(
            collect_sorted_rows(
                predictions_df.select("product_id", "predicted_category")
            )
        )

    training = [
        (1, "oak desk", "Home"),
        (2, "pine desk", "Home"),
        (3, "red kite", "Toys"),
    ]
    holdout = [(5, "RED Kite", "Sports"), (-10, "red kite", "Sports")]
    unlabelled = [(6, None, None), (7, "", ""), (8, "x " * 5000 + "red kite", None)]
    assert predict_categories(training + holdout + unlabelled) == {
        **dict.fromkeys([1, 2, 6, 7], "Home"),
        **dict.fromkeys([3, 5, -10, 8], "Toys"),
    }
    assert set(predict_categories(holdout + unlabelled).values()) == {None}
