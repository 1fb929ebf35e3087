"""Test the models against brute-force results and holdout data, and check for data leakage."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from storekpi.definitions import definition_sql
from storekpi.models.convergence import ConvergenceError
from storekpi.models.demand import store_demand_forecast
from storekpi.models.effects import prep_time_store_brand_effects
from storekpi.models.factors import FactorModel
from storekpi.models.orders import (
    ORDER_FEATURES,
    cancellation_risk_model,
    prep_time_model,
)
from storekpi.models.reviews import complaint_validity_model
from storekpi.models.segments import store_daypart_segments
from storekpi.sources.literals import create_literal_table
from storekpi.sources.schemas import SCHEMAS
from tests.support.comparison import assert_same_rows, rows_of, fetch_sql_rows
from tests.support.tables import (
    make_cancellation,
    make_merchant,
    make_order,
    read_rows,
    make_review,
    make_sale,
    utc,
)

# Start of the holdout period and of the forecast horizon (local midnight, expressed in UTC).
HOLDOUT_START = utc("2025-09-30 17:00")
FORECAST_START = utc("2025-12-28 17:00")


@pytest.fixture
def altered(messy, tables):
    """Return a function that copies the messy tables and updates one table from a cutoff time on."""

    def copy_with_updates(table: str, time_column: str, cutoff, **updates) -> str:
        rows_by_table = {name: read_rows(messy, name) for name in SCHEMAS}
        for row in rows_by_table[table]:
            if row[time_column] and row[time_column] >= cutoff:
                row.update(updates)
        return tables(**rows_by_table)

    return copy_with_updates


def area_under_roc(labels, scores) -> float:
    is_positive = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def split_order_examples(
    folder: str, label_expr: str, condition: str
) -> tuple[list, list]:
    examples = fetch_sql_rows(
        folder,
        f"""
        SELECT external_id, merchant_id, ordered_at, {label_expr}
        FROM ({definition_sql("merchant_orders")})
        WHERE external_id IS NOT NULL AND ordered_at IS NOT NULL AND {condition}
        GROUP BY ALL
        """,
    )
    return [e for e in examples if e[2] < HOLDOUT_START], [
        e for e in examples if e[2] >= HOLDOUT_START
    ]


def test_prep_time_model_beats_median_baseline(spark, supplied):
    valid_prep_filter = (
        "status = 'completed' AND prep BETWEEN 21 AND 3600 AND channel_id IN (1, 2, 3)"
    )
    training, holdout = split_order_examples(supplied, "max(prep)", valid_prep_filter)
    rows = rows_of(prep_time_model(spark, supplied))
    assert_same_rows([row[:4] for row in rows], holdout)
    actual, predicted = np.array([row[3:] for row in rows]).T
    median = np.median([example[3] for example in training])
    assert np.abs(actual - predicted).mean() < 0.9 * np.abs(actual - median).mean()


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, supplied):
    _, holdout = split_order_examples(supplied, "bool_or(at_fault)", "true")
    rows = rows_of(cancellation_risk_model(spark, supplied))
    assert_same_rows([row[:4] for row in rows], holdout)
    cancelled, risk = np.array([row[3:] for row in rows]).T
    assert 0 <= risk.min() and risk.max() <= 1
    assert area_under_roc(cancelled, risk) >= 0.6
    assert 0.5 < risk.mean() / cancelled.mean() < 2


def test_holdout_labels_do_not_leak_into_cancellation_risk(spark, messy, altered):
    modified_folder = altered(
        "platform_orders", "ordered_at", HOLDOUT_START, status="completed"
    )
    before_df, after_df = [
        cancellation_risk_model(spark, folder) for folder in (messy, modified_folder)
    ]
    assert_same_rows(
        rows_of(before_df.drop("was_cancelled")),
        rows_of(after_df.drop("was_cancelled")),
    )


def test_holdout_labels_do_not_leak_into_prep_time_predictions(spark, altered):
    prediction_dfs = [
        prep_time_model(
            spark,
            altered(
                "platform_orders",
                "ordered_at",
                HOLDOUT_START,
                kitchen_preparation_duration=n,
            ),
        ).drop("actual_seconds")
        for n in (21, 3600)
    ]
    assert_same_rows(*map(rows_of, prediction_dfs))
    assert not prediction_dfs[0].isEmpty()


def test_unconverged_review_model_is_not_saved(spark, supplied, tmp_path):
    with pytest.raises(ConvergenceError, match="2 iterations"):
        complaint_validity_model(
            spark, supplied, model_folder=f"{tmp_path}/model", max_iterations=2
        )
    assert not list(tmp_path.iterdir())


def test_segments_converge_or_raise(spark, tables):
    # Stores 1 and 3 peak at midday, but store 1 is much closer to store 2, which peaks in the morning.
    hours_by_store = {1: [9] * 19 + [12] * 21, 2: [9] * 21 + [12] * 19, 3: [15] * 40}
    sales = [
        make_sale("A", utc(f"2025-01-02 {hour - 7:02d}:00"), store_id=store_id)
        for store_id in hours_by_store
        for hour in hours_by_store[store_id]
    ]
    folder = tables(salesorders=sales)
    with pytest.raises(ConvergenceError, match="after 1 steps"):
        store_daypart_segments(spark, folder, max_steps=1)
    segments_df = store_daypart_segments(spark, folder).select("store_id", "segment")
    assert sorted(rows_of(segments_df)) == [(1, 0), (2, 0), (3, 1)]


def test_saved_model_falls_back_to_store_for_unseen_merchant(spark, tables, tmp_path):
    training_orders = [make_order(str(n), prep=900) for n in range(300)]
    training_orders += [
        make_order(str(n), prep=100, merchant_id=20) for n in range(300)
    ]
    folder = tables(
        merchants=[make_merchant(10), make_merchant(20, 2), make_merchant(12, 1, None)],
        platform_orders=[
            *training_orders,
            make_order("new", HOLDOUT_START, 21, merchant_id=12),
        ],
    )
    [(*_, predicted_seconds)] = rows_of(
        prep_time_model(spark, folder, model_folder=str(tmp_path))
    )
    assert predicted_seconds == pytest.approx(900, rel=0.1)

    schema = ", ".join(f"{feature} bigint" for feature in ORDER_FEATURES)
    new_order_df = create_literal_table(spark, [(0, 1, None, 12)], schema)
    scored_df = FactorModel(spark, str(tmp_path)).predict(new_order_df, ORDER_FEATURES)
    assert math.exp(scored_df.first().prediction) == pytest.approx(predicted_seconds)


def test_models_handle_empty_training_data(spark, tables):
    folder = tables(
        platform_orders=[
            make_order("A", HOLDOUT_START),
            make_cancellation("B", HOLDOUT_START),
        ],
        reviews=[make_review(1, None)],
    )
    assert [
        21 <= row[-1] <= 3600 for row in rows_of(prep_time_model(spark, folder))
    ] == [True]
    assert [row[-1] for row in rows_of(cancellation_risk_model(spark, folder))] == [
        0.5,
        0.5,
    ]
    assert rows_of(complaint_validity_model(spark, folder)) == [(1, True, 0.5)]
    for model in (
        prep_time_store_brand_effects,
        store_daypart_segments,
        store_demand_forecast,
    ):
        assert model(spark, tables()).isEmpty()


def test_complaint_validity_meets_auc_threshold_on_holdout(spark, supplied):
    holdout_sql = f"""
        SELECT id, bool_or(is_valid_complaint) AS verdict FROM reviews
        WHERE review_category = 'warning' GROUP BY id
        HAVING (verdict IS NOT NULL AND min(reviewed_at) < '{HOLDOUT_START}') IS NOT TRUE
    """
    rows = rows_of(complaint_validity_model(spark, supplied))
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(supplied, holdout_sql))
    assert all(0 <= row[2] <= 1 for row in rows)
    assert (
        area_under_roc(*zip(*[row[1:] for row in rows if row[1] is not None])) >= 0.75
    )


def test_complaint_validity_uses_full_text_and_ignores_holdout_labels(spark, tables):
    # Synthetic review texts.
    training_reviews = [
        make_review(
            n, is_valid_complaint=n % 2 == 0, review_text="rain" if n % 2 else "Raw"
        )
        for n in range(60)
    ]
    padding = "and then " * 3000
    holdout_reviews = [
        make_review(
            100, HOLDOUT_START, is_valid_complaint=False, review_text=f"{padding} RAW!"
        ),
        make_review(
            101, HOLDOUT_START, is_valid_complaint=True, review_text=f"{padding} RAW!"
        ),
        make_review(102, is_valid_complaint=None, review_text=f"{padding} rain"),
        make_review(103, None, review_text=None),
    ]
    rows = rows_of(
        complaint_validity_model(
            spark, tables(reviews=training_reviews + holdout_reviews)
        )
    )
    scores = {review_id: score for review_id, _, score in rows}
    assert scores[100] == scores[101] > 0.7 > scores[103] > 0.3 > scores[102]


@pytest.mark.parametrize("data", ["supplied", "messy"])
def test_effects_match_closed_form_ridge_solution(spark, request, data):
    folder = request.getfixturevalue(data)
    orders_sql = f"""
        SELECT store_id, brand_id, prep FROM ({definition_sql("delivery_orders")})
        WHERE has_brand AND prep BETWEEN 21 AND 3600
    """
    stores, brands, seconds = np.array(fetch_sql_rows(folder, orders_sql)).T
    indicators = {("store", int(n)): stores == n for n in set(stores)}
    indicators |= {("brand", int(n)): brands == n for n in set(brands)}
    design = np.array(list(indicators.values()), dtype=float)
    normal_matrix = design @ design.T + 10 * np.eye(len(indicators))
    adjusted = seconds.mean() + np.linalg.solve(
        normal_matrix, design @ (seconds - seconds.mean())
    )
    expected = [
        (*key, mask.sum(), value)
        for (key, mask), value in zip(indicators.items(), adjusted)
    ]
    assert_same_rows(rows_of(prep_time_store_brand_effects(spark, folder)), expected)


@pytest.mark.parametrize("data", ["supplied", "messy"])
def test_segments_converge_and_beat_daypart_baseline(
    spark, spark_without_broadcast, request, data
):
    folder = request.getfixturevalue(data)
    hours_sql = f"""
        SELECT store_id, list(hour(local_at)) FROM ({definition_sql("completed_sales")})
        WHERE ordered_at IS NOT NULL AND store_id IN (SELECT id FROM stores)
        GROUP BY store_id HAVING count(*) >= 30 ORDER BY store_id
    """
    stores = fetch_sql_rows(folder, hours_sql)
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in stores]
    )

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in labels]
        )
        return np.linalg.norm(profiles[:, None] - centroids[None], axis=2)

    rows = sorted(rows_of(store_daypart_segments(spark, folder)))
    assert [row[:2] for row in rows] == [
        (store_id, len(hours)) for store_id, hours in stores
    ]
    segments = np.array([row[2] for row in rows])
    assert (
        list(dict.fromkeys(segments)) == list(range(segments.max() + 1))
        and segments.max() < 4
    )
    assigned_distances = compute_centroid_distances(segments).diagonal()
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert assigned_distances == pytest.approx(
        compute_centroid_distances(segments).min(axis=1)
    )
    dayparts = np.add.reduceat(
        np.roll(profiles, -5, axis=1), [0, 6, 11, 17], axis=1
    ).argmax(axis=1)
    assert (assigned_distances**2).sum() <= (
        compute_centroid_distances(dayparts).diagonal() ** 2
    ).sum() + 1e-9
    assert (
        sorted(rows_of(store_daypart_segments(spark_without_broadcast, folder))) == rows
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, supplied):
    sales_sql = f"""
        SELECT store_id, local_at::DATE FROM ({definition_sql("completed_sales")})
        WHERE ordered_at IS NOT NULL AND store_id IN (SELECT id FROM stores)
    """
    counts = Counter(fetch_sql_rows(supplied, sales_sql))
    active_stores = {
        store for store, day in counts if date(2025, 12, 1) <= day <= date(2025, 12, 28)
    }
    forecast_days = [date(2025, 12, 29) + timedelta(days=n) for n in range(28)]

    rows = rows_of(store_demand_forecast(spark, supplied))
    expected = [
        (store, day, counts[store, day])
        for store in active_stores
        for day in forecast_days
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    actual, forecast = np.array([row[2:] for row in rows]).T
    last_week = np.array(
        [counts[row[0], date(2025, 12, 22 + row[1].weekday())] for row in rows]
    )
    assert forecast.min() >= 0
    assert np.linalg.norm(actual - forecast) <= 0.95 * np.linalg.norm(
        actual - last_week
    )


def test_future_orders_do_not_leak_into_forecast(spark, messy, altered):
    modified_folder = altered("salesorders", "ordered_at", FORECAST_START, store_id=1)
    before_df, after_df = [
        store_demand_forecast(spark, folder) for folder in (messy, modified_folder)
    ]
    assert not before_df.isEmpty()
    assert_same_rows(
        rows_of(before_df.drop("actual_orders")),
        rows_of(after_df.drop("actual_orders")),
    )


def test_high_volume_store_without_recent_sales_is_treated_as_closed(spark, tables):
    days = [FORECAST_START - timedelta(days=n) for n in range(1, 71)]
    sales = [make_sale("A", day) for day in days] + [
        make_sale("B", day, store_id=2) for day in days[14:]
    ]
    forecast_df = store_demand_forecast(spark, tables(salesorders=sales * 100))
    max_by_store = dict(rows_of(forecast_df.groupBy("store_id").max("forecast_orders")))
    assert max_by_store == pytest.approx({1: 100, 2: 0}, abs=0.01)
