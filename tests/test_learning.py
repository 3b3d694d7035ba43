"""Tests for the ML models. Predictions are evaluated on held-out data."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning import inputs_sql
from tallyhouse.learning.forecast import monthly_sales_forecast
from tallyhouse.learning.late_delivery import late_delivery_model
from tallyhouse.learning.segments import customer_segments
from tallyhouse.sources.specs import CUSTOMERS, DISTRIBUTOR_ORDERS, SALES
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.tables import add_bronze, add_part, make_sales_row


def log_loss(is_late: pd.Series, probability) -> float:
    return -np.log(np.where(is_late, probability, 1 - probability)).mean()


def test_late_delivery_model_meets_auc_threshold_and_beats_baseline(
    spark, large_sample_dir
):
    predictions = late_delivery_model(spark, large_sample_dir).toPandas()
    outcomes = run_sql(inputs_sql.DELIVERY_OUTCOMES, large_sample_dir).to_pandas()
    n_late = predictions.is_late.sum()
    n_on_time = (~predictions.is_late).sum()
    auc = (
        predictions.p_late.rank()[predictions.is_late].mean() - (n_late + 1) / 2
    ) / n_on_time
    assert auc >= 0.70
    base_rate = outcomes.is_late[outcomes.is_past].mean()
    assert log_loss(predictions.is_late, predictions.p_late) < log_loss(
        predictions.is_late, base_rate
    )


def test_late_delivery_model_has_no_target_leakage(spark, sample_dir, data_dir):
    altered_outcomes_sql = f"""
        WITH scored AS (SELECT order_id FROM ({inputs_sql.DELIVERY_OUTCOMES}) WHERE NOT is_past)
        SELECT * FROM distributor_orders ANTI JOIN scored USING (order_id)
        UNION ALL
        SELECT * REPLACE ('2030-01-01' AS actual_delivery_date, 'N' AS ontime_delivery,
            'Lost' AS delivery_status, '0' AS qty_delivered, '0' AS fill_rate_pct,
            '0' AS delivered_amount)
        FROM distributor_orders SEMI JOIN scored USING (order_id)"""
    add_part(data_dir, "distributor_orders", run_sql(altered_outcomes_sql, sample_dir))
    original, altered = (
        dict(late_delivery_model(spark, folder).select("order_id", "p_late").collect())
        for folder in (sample_dir, data_dir)
    )
    assert altered == pytest.approx(original, abs=1e-9)


def test_edge_case_orders_have_valid_probabilities(spark, awkward_dir):
    predictions_df = late_delivery_model(spark, awkward_dir)
    expected = f"SELECT order_id, is_late FROM ({inputs_sql.DELIVERY_OUTCOMES}) WHERE NOT is_past"
    assert_matches_sql(
        predictions_df.where("p_late BETWEEN 0 AND 1").drop("p_late"),
        expected,
        awkward_dir,
    )


def test_probability_defaults_to_half_without_training_data(spark, data_dir):
    date_columns = ["order_date", "expected_delivery_date", "actual_delivery_date"]
    order = {"order_id": "1", **dict.fromkeys(date_columns, "2025-08-01")}
    add_bronze(data_dir, DISTRIBUTOR_ORDERS, [order])
    assert late_delivery_model(spark, data_dir).collect() == [("1", False, 0.5)]


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    forecast = monthly_sales_forecast(spark, large_sample_dir).toPandas()
    months = run_sql(inputs_sql.FORECAST_MONTHS, large_sample_dir).to_pandas()
    error = (forecast.forecast_sales - forecast.actual_sales.astype(float)).abs().sum()
    assert error <= 0.95 * float(
        (months.sales_year_ago - months.actual_sales).abs().sum()
    )


def test_forecast_extrapolates_seasonality_and_trend_and_ignores_holdout_sales(
    spark, data_dir
):
    def simulate_sales(step: int) -> float:
        return 1000 * 1.01**step * (2 if step % 12 == 11 else 1)

    days = [f"{2023 + step // 12}-{step % 12 + 1:02d}-15" for step in range(30)]
    history = [
        make_sales_row(day, day, str(simulate_sales(step)))
        for step, day in enumerate(days)
    ]
    add_bronze(
        data_dir, SALES, [*history, make_sales_row("later", "2025-07-01", "1e12")]
    )
    forecast = monthly_sales_forecast(spark, data_dir).orderBy("month").collect()
    expected = [simulate_sales(step) for step in range(30, 36)]
    assert [row.forecast_sales for row in forecast] == pytest.approx(expected, rel=1e-4)


def test_edge_case_sellers_have_valid_forecasts(spark, awkward_dir):
    forecast_df = monthly_sales_forecast(spark, awkward_dir).where(
        "forecast_sales BETWEEN 0 AND 1e30"
    )
    expected = f"SELECT * EXCLUDE (sales_year_ago) FROM ({inputs_sql.FORECAST_MONTHS})"
    assert_matches_sql(forecast_df.drop("forecast_sales"), expected, awkward_dir)


def test_segments_are_compact(spark, large_sample_dir):
    customers = customer_segments(spark, large_sample_dir).toPandas()
    features = customers[["recency_days", "order_count", "net_amount"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(scaled_features)), customers.segment
    ]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.9


def test_edge_case_customers_have_valid_segments(spark, awkward_dir):
    customers_df = customer_segments(spark, awkward_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(
        customers_df.drop("segment"), inputs_sql.CUSTOMER_PURCHASES, awkward_dir
    )


def test_identical_customers_share_a_segment(spark, data_dir):
    add_bronze(
        data_dir, CUSTOMERS, [{"customer_id": customer_id} for customer_id in "abc"]
    )
    add_bronze(
        data_dir,
        SALES,
        [make_sales_row(c, "2024-01-01", "-5", customer_id=c) for c in "abc"],
    )
    assert [row.segment for row in customer_segments(spark, data_dir).collect()] == [
        0,
        0,
        0,
    ]
