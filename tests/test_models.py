"""Test that the models beat simple baselines on held-out data without target leakage."""

import datetime
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ordermill.definitions import expand_placeholders
from ordermill.functions.orders import DELIVERED_AT_COL, DISPATCHED_AT_COL
from ordermill.models import comments, delivery, forecast, offers, queries, segments
from ordermill.schemas import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS, SELLERS
from ordermill.sources.exports import read_typed
from tests.support import assert_same_rows, run_sql, sample_dir, values


@pytest.fixture(scope="module")
def exports():
    return sample_dir("sf0.01")


def frame(sql, data_dir):
    return run_sql(expand_placeholders(sql), data_dir).to_pandas()


def area_under_curve(labels, scores):
    positives = (labels == 1).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_late_deliveries_get_higher_probabilities(spark, exports):
    predictions = queries.predict_late_delivery(spark, exports).toPandas()
    expected = frame(
        """SELECT order_id,
                  (order_delivered_customer_date > order_estimated_delivery_date)::INT AS is_late
           FROM {{unique_orders}}
           WHERE order_purchase_timestamp >= '2018-03-01' AND is_late IS NOT NULL""",
        exports,
    )
    assert sorted(zip(predictions.order_id, predictions.is_late)) == sorted(
        expected.itertuples(index=False)
    )
    assert area_under_curve(predictions.is_late, predictions.late_probability) >= 0.75


def test_delivery_days_model_beats_median_baseline(spark, exports):
    predictions = queries.predict_delivery_days(spark, exports).toPandas()
    delivered = frame(
        """SELECT *, epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS took
           FROM {{unique_orders}} WHERE took >= 0""",
        exports,
    )
    holdout = delivered[delivered.order_purchase_timestamp >= queries.CUTOFF]
    median = delivered.took[
        delivered.order_delivered_customer_date < queries.CUTOFF
    ].median()
    assert sorted(predictions.order_id) == sorted(holdout.order_id)
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.85 * (holdout.took - median).abs().mean()


def test_order_features_do_not_leak_post_purchase_data(spark, sample_exports):
    orders, *other_dfs = read_typed(
        spark, sample_exports, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS
    )
    null_timestamps = dict.fromkeys(
        [DISPATCHED_AT_COL, DELIVERED_AT_COL], lit(None).cast("timestamp")
    )
    orders_at_purchase = orders.withColumns(
        {**null_timestamps, "order_status": lit("created")}
    )
    assert_same_rows(
        *(
            delivery.build_order_features(df, *other_dfs).drop(DELIVERED_AT_COL)
            for df in (orders, orders_at_purchase)
        )
    )


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.predict_late_delivery, "late_probability", 1),
        (queries.predict_delivery_days, "predicted_days", 90),
        (queries.score_review_comments, "low_probability", 1),
        (queries.forecast_category_sales, "forecast_items", 1000),
        (queries.segment_customers, "segment", 4),
    ],
)
def test_edge_case_rows_get_predictions_in_range(
    spark, awkward_exports, query, column, highest
):
    predictions = values(query(spark, awkward_exports), column)
    assert predictions
    assert all(0 <= value <= highest for (value,) in predictions)


def test_low_score_comments_get_higher_probabilities(spark, exports):
    predictions = queries.score_review_comments(spark, exports).toPandas()
    labelled = predictions.dropna(subset="is_low")
    assert len(labelled) < len(predictions)
    assert area_under_curve(labelled.is_low, labelled.low_probability) >= 0.9


def test_long_comments_are_scored_without_truncation(table_of, tmp_path):
    def make_reviews(*rows):
        columns = ("review_id", "score", "review_comment_message")
        records = (dict(zip(columns, row), created="2018-01-01") for row in rows)
        return comments.get_commented_reviews(table_of(REVIEWS, *records))

    # The review texts are synthetic.
    model_dir = str(tmp_path / "model")
    filler = "parcel " * 10_000
    train_df = make_reviews(
        *[("a", "1", "broken parcel"), ("b", "5", "lovely parcel")] * 10
    )
    comments.train_comment_model(train_df, "2018-02-01", model_dir)
    test_df = make_reviews(
        ("bad", None, filler + "Broken!"), ("good", None, filler + "lovely")
    )
    scores = dict(
        values(
            comments.score_comments(test_df, model_dir), "review_id", "low_probability"
        )
    )
    assert scores["good"] < 0.2 < 0.8 < scores["bad"]


def test_empty_training_set_raises(spark, empty_exports):
    with pytest.raises(ValueError, match="nothing to learn"):
        queries.score_review_comments(spark, empty_exports)


def test_forecast_beats_category_mean_baseline(spark, exports):
    means = frame(
        """SELECT category,
                  count(*) / (DATE '2018-06-03' - min(min(order_purchase_timestamp::DATE)) OVER ())
                      AS usual
           FROM {{dated_items}} WHERE order_purchase_timestamp < '2018-06-03' GROUP BY category""",
        exports,
    )
    predictions = (
        queries.forecast_category_sales(spark, exports)
        .toPandas()
        .merge(means, how="left")
    )
    assert len(predictions) == 28 * len(means)
    error = (predictions.actual_items - predictions.forecast_items).abs().sum()
    assert error < 0.9 * (predictions.actual_items - predictions.usual).abs().sum()


def test_forecast_captures_weekly_seasonality_without_leakage(table_of):
    monday = datetime.date(2018, 6, 4)
    weekday_units = [10, 8, 8, 6, 6, 2, 0]
    history = [
        (monday - datetime.timedelta(lag), weekday_units[-lag % 7])
        for lag in range(1, 22)
    ]
    rows = [
        {"category": "toys", "date_key": day, "units": units}
        for day, units in history
        if units
    ]
    rows += [
        {"category": name, "date_key": monday, "units": 999}
        for name in ("toys", "unseen")
    ]
    daily_df = table_of("category string, date_key date, units bigint", *rows)
    predictions = values(forecast.forecast_units(daily_df, str(monday), days=7))
    assert [row[2] for row in predictions] == [999, 0, 0, 0, 0, 0, 0]
    assert [row[3] for row in predictions] == pytest.approx(weekday_units)


def test_recommendations_match_brute_force_scoring(table_of):
    rng = random.Random(2)
    products = [f"p{i:02}" for i in range(30)]
    sizes = [30, 28, 15] + [rng.randint(1, 4) for _ in range(80)]
    purchases = {
        f"c{i}": set(rng.sample(products, size)) for i, size in enumerate(sizes)
    }
    pairs = (
        {"customer": customer, "product": p}
        for customer in purchases
        for p in purchases[customer]
    )
    history = table_of("customer_id string, product_id string", *pairs)
    groups = {
        row.customer_id: row.groups
        for row in offers.assign_minhash_groups(history).collect()
    }

    def smoothed_purchase_rate(group, product):
        members = [customer for customer in purchases if group in groups[customer]]
        buyers = sum(product in purchases[member] for member in members)
        return (
            buyers / (len(members) + 5)
            if buyers > 1 or group == offers.GLOBAL_GROUP
            else 0
        )

    def score_product(customer, product):
        return max(smoothed_purchase_rate(group, product) for group in groups[customer])

    expected = [
        (customer, rank, product)
        for customer in sorted(purchases)
        for rank, product in enumerate(
            sorted(
                set(products) - purchases[customer],
                key=lambda p: (-score_product(customer, p), p),
            )[:3],
            1,
        )
    ]
    assert values(offers.recommend_products(history, offers=3)) == expected


def test_recommends_only_unpurchased_products_for_large_histories(spark):
    all_pairs = spark.range(60_000).selectExpr(
        "id % 3 AS customer", "id div 3 AS product"
    )
    history = all_pairs.where("customer != product").selectExpr(
        "string(customer) AS customer_id", "string(product) AS product_id"
    )
    assert values(offers.recommend_products(history)) == [(n, 1, n) for n in "012"]


def test_recommendation_hit_rate_beats_popularity_baseline(spark):
    data_dir = sample_dir("sf0.1")
    purchases = frame(
        """SELECT DISTINCT customer_id, product_id, order_purchase_timestamp < '2018-03-01' AS past
           FROM {{dated_items}} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL""",
        data_dir,
    )
    train, holdout = (
        purchases[purchases.past == is_past]
        .groupby("customer_id")
        .product_id.agg(set)
        .to_dict()
        for is_past in (True, False)
    )
    popularity = Counter(purchases.product_id[purchases.past])
    bestsellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    predictions = queries.recommend_products(spark, data_dir).toPandas()
    recommended = predictions.groupby("customer_id").product_id.agg(set).to_dict()

    assert recommended.keys() == train.keys()
    assert all(len(recommended[customer] - train[customer]) == 10 for customer in train)
    hits = Counter()
    for customer in train.keys() & holdout.keys():
        unpurchased = [
            product for product in bestsellers if product not in train[customer]
        ]
        hits["bestsellers"] += bool(holdout[customer].intersection(unpurchased[:10]))
        hits["offers"] += bool(holdout[customer] & recommended[customer])
    assert hits["offers"] > 1.5 * hits["bestsellers"]


def test_five_segments_explain_most_of_the_variance(spark, exports):
    segmented = queries.segment_customers(spark, exports).toPandas()
    features = segmented[["recency_days"]].assign(
        orders=np.log(segmented.orders),
        paid=np.log1p(segmented.paid.astype(float).clip(lower=0)),
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residual = features - features.groupby(segmented.segment).transform("mean")
    assert set(segmented.segment) == set(range(5))
    assert math.fsum((residual**2).sum()) <= 0.35 * math.fsum((features**2).sum())


def test_identical_customers_share_a_segment(table_of):
    customer = {"recency_days": 3, "orders": 3, "paid": "0.10"}
    df = table_of(
        "recency_days int, orders bigint, paid decimal(18,2)", *[customer] * 7
    )
    assert values(segments.segment_customers(df).distinct(), "segment") == [(0,)]
