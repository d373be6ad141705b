"""Tests for the predictive models on held-out data and with limited training data."""

from datetime import date, datetime
from decimal import Decimal
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from ordermill.models import category, delivery, forecast, unusual_lines
from ordermill.operators.kpis import monthly_state_sales
from ordermill.queries import predictions
from ordermill.queries.catalog import load_expected_sql
from ordermill.rules import VALID_CATEGORIES
from ordermill.schema import FACTS, LINE_KEY, GEOGRAPHIES, PRODUCTS, STAGING
from ordermill.sources.tables import DataFolder
from ordermill.storage import materialize
from tests.builders import make_df
from tests.support import run_sql, get_sample_dir


@pytest.fixture(scope="module")
def sample(spark):
    return DataFolder(spark, get_sample_dir("sf0.1"))


def test_category_model_beats_majority_class_baseline(spark, sample):
    labels = dict(sample.read(PRODUCTS).select("product_id", "category").collect())
    rows = predictions.suggest_category(spark, sample.path).collect()
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = fmean(
        row.suggested_category == labels[row.product_id] for row in test_rows
    )
    baseline = max(
        fmean(labels[row.product_id] == c for row in test_rows)
        for c in VALID_CATEGORIES
    )
    assert len(rows) == len(labels)
    assert accuracy > baseline + 0.25
    assert all(
        r.suggested_category in VALID_CATEGORIES and 0 < r.confidence <= 1 for r in rows
    )


def test_category_model_ignores_case_and_held_out_labels(spark):
    holdout_ts = datetime(2023, 1, 1)
    products = [
        ("Große Desk", "Furniture", None),
        ("Cable", "Technology", None),
        ("Mouse", "Technology", None),
        ("GROSSE DESK", "Office Supplies", holdout_ts),
        ("große desk", "Misc", None),
        (None, None, None),
        ("Unheard", "Furniture", holdout_ts),
    ]
    rows = [
        {
            "product_sk": key,
            "product_name": name,
            "category": label,
            "effective_from": effective_from,
        }
        for key, (name, label, effective_from) in enumerate(products)
    ]
    products_df = category.assign_splits(make_df(spark, "dim_product", rows))
    suggestions_df = category.predict(products_df, category.fit(products_df))
    suggestions = suggestions_df.orderBy("product_sk").collect()
    assert [row.suggested_category[0] for row in suggestions] == list("FTTFFTT")
    assert (
        suggestions[0].confidence
        == suggestions[3].confidence
        == suggestions[4].confidence
    )
    assert category.evaluate(suggestions_df).first() == (3, 2, 0.0, 0.0)

    non_train_df = products_df.where("role != 'train'")
    null_suggestions = category.predict(
        non_train_df, category.fit(non_train_df)
    ).collect()
    assert [(row.suggested_category, row.confidence) for row in null_suggestions] == [
        (None, None)
    ] * 4


def test_delivery_model_beats_median_baseline(spark, sample):
    rows = predictions.estimate_delivery_days(spark, sample.path).collect()
    median_days = median(row.actual_days for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    mae = fmean(abs(row.estimated_days - row.actual_days) for row in test_rows)
    assert mae < 0.7 * fmean(abs(median_days - row.actual_days) for row in test_rows)
    assert len(rows) == sample.read(FACTS).count()
    assert all(row.estimated_days >= 0 for row in rows)


def test_delivery_model_fits_on_training_rows_only(spark):
    shipments = [
        ("Ground", date(2022, 12, 27), date(2022, 12, 31)),
        ("Ground", date(2022, 12, 27), date(2022, 12, 1)),
        (None, date(2022, 12, 27), None),
        ("Drone", date(2023, 1, 1), date(2023, 6, 1)),
    ]
    rows = [
        {"ship_mode": mode, "order_date": order_date, "ship_date": ship_date}
        for mode, order_date, ship_date in shipments
    ]
    geographies_df = make_df(spark, "dim_geography", [])
    features_df = delivery.with_features(
        make_df(spark, "fact_sales_order", rows), geographies_df
    )
    estimates_df = delivery.estimate(features_df, delivery.learn(features_df))
    assert sorted(estimates_df.select("role", "estimated_days").collect()) == [
        ("test", 4.0),
        ("train", 4.0),
        ("unknown", 4.0),
        ("unknown", 4.0),
    ]
    assert delivery.evaluate(estimates_df).first() == (1, 147.0, 147.0)
    non_train_df = features_df.where("role != 'train'")
    null_estimates = delivery.estimate(
        non_train_df, delivery.learn(non_train_df)
    ).collect()
    assert [row.estimated_days for row in null_estimates] == [None] * 3


def test_forecast_covers_every_state_and_beats_mean_baseline(spark, sample):
    trend = run_sql(load_expected_sql("state_sales_trend"), sample.path).fetchall()
    actual_sales = {(state, month): sales for state, month, sales, *_ in trend}
    rows = predictions.forecast_state_sales(spark, sample.path).collect()
    assert len(rows) == 6 * len({state for state, _ in actual_sales})
    forecast_months = {row.month for row in rows if row.role == "forecast"}
    assert forecast_months == {"2024-01", "2024-02", "2024-03"}
    assert all(
        r.actual_sales == actual_sales.get(r[:2]) and r.predicted_sales >= 0
        for r in rows
    )

    monthly_sales_df = materialize(
        monthly_state_sales(sample.read(FACTS), sample.read(GEOGRAPHIES))
    )
    sales, error, baseline_error = forecast.evaluate(
        forecast.forecast(monthly_sales_df)
    ).first()
    assert error < 0.5 * float(sales)
    assert error < 0.9 * baseline_error


def create_monthly_sales_df(spark, amounts):
    rows = [
        ("A", date(2020 + n // 12, n % 12 + 1, 1), Decimal(v))
        for n, v in enumerate(amounts)
    ]
    return spark.createDataFrame(
        rows, "state string, order_month date, total_sales decimal(38,2)"
    )


def get_predicted_sales(spark, amounts):
    rows = (
        forecast.forecast(create_monthly_sales_df(spark, amounts))
        .orderBy("month")
        .collect()
    )
    return [row.predicted_sales for row in rows]


def test_forecast_captures_seasonality_without_backtest_leakage(spark):
    seasonal_sales = [10, 20, 30, 40, 40, 40, 40, 40, 40, 70, 80, 90]
    assert get_predicted_sales(spark, seasonal_sales * 3) == pytest.approx(
        [70, 80, 90, 10, 20, 30]
    )
    assert get_predicted_sales(spark, (seasonal_sales * 3)[:-3] + [999] * 3)[
        :3
    ] == pytest.approx([70, 80, 90])


def test_forecast_falls_back_to_mean_or_zero_for_short_or_negative_series(spark):
    assert get_predicted_sales(spark, [6, 12]) == [0, 0, 0, 9, 9, 9]
    assert get_predicted_sales(spark, [-5] * 30) == [0] * 6


def test_injected_errors_are_flagged_as_anomalies(spark, sample):
    history_df = sample.read(STAGING)
    prices_df = materialize(unusual_lines.fit_prices(history_df))
    feature_counts_df = materialize(
        unusual_lines.fit_feature_counts(history_df, prices_df)
    )
    # Exclude re-sent lines from the valid set because their amounts have been altered.
    valid_df = (
        sample.incoming_batch()
        .dropna()
        .where("sales > 0 AND quantity > 0 AND ship_date >= order_date")
        .where(F.col("category").isin(*VALID_CATEGORIES))
        .join(history_df, list(LINE_KEY), "left_anti")
        .join(prices_df, "product_id", "left_semi")
    )
    # Synthetic errors that none of the audit rules detect.
    injected_errors = {
        "none": {},
        "slipped point": {"sales": F.col("sales") * 100},
        "discount in percent": {"discount": F.lit(20)},
        "wrong year": {"ship_date": F.date_add("ship_date", 365)},
        "bar code": {"quantity": F.lit(4006381333931)},
    }
    anomaly_rates = {}
    for name, overrides in injected_errors.items():
        scores_df = unusual_lines.score(
            valid_df.withColumns(overrides), prices_df, feature_counts_df
        )
        anomaly_rates[name] = scores_df.selectExpr("avg(int(is_unusual))").first()[0]
    assert anomaly_rates.pop("none") < 0.03
    assert min(anomaly_rates.values()) > 0.95


def test_every_incoming_line_is_scored(spark, awkward_folder):
    rows = predictions.score_unusual_lines(spark, awkward_folder).collect()
    assert len(rows) == DataFolder(spark, awkward_folder).incoming_batch().count()
    assert all(row.score >= 0 for row in rows)
