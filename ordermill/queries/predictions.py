"""Queries that train, save, apply and evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import category, delivery, forecast, unusual_lines
from ordermill.operators.kpis import monthly_state_sales
from ordermill.queries.workspace import new_run
from ordermill.schema import FACT_KEY, FACTS, GEOGRAPHIES, PRODUCTS, STAGING
from ordermill.sources.tables import DataFolder


def suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names, to replace missing or unexpected values."""
    run = new_run(spark)
    products = category.assign_splits(DataFolder(spark, data_dir).read(PRODUCTS))
    products = products.select(
        "product_sk", "product_id", "product_name", "category", "role"
    )
    model = run.write("category_model", category.fit(products))
    predictions = run.write("category_suggestions", category.predict(products, model))
    run.report("category_accuracy", category.evaluate(predictions))
    return predictions.select("product_id", "role", "suggested_category", "confidence")


def estimate_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery days for facts whose ship date is missing or before the order date."""
    read = DataFolder(spark, data_dir).read
    run = new_run(spark)
    facts = delivery.with_features(read(FACTS), read(GEOGRAPHIES))
    estimates = delivery.estimate(
        facts, run.write("delivery_model", delivery.learn(facts))
    )
    run.report("delivery_error", delivery.evaluate(estimates))
    return estimates.select(*FACT_KEY, "role", "actual_days", "estimated_days")


def forecast_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales per state three months ahead and backtest on the last three months."""
    read = DataFolder(spark, data_dir).read
    run = new_run(spark)
    series = run.write(
        "monthly_state_sales", monthly_state_sales(read(FACTS), read(GEOGRAPHIES))
    )
    forecasts = run.write("forecasts", forecast.forecast(series))
    run.report("backtest_error", forecast.evaluate(forecasts))
    return forecasts.drop("baseline_sales")


def score_unusual_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lines against staging history to detect anomalies that the rules miss."""
    data = DataFolder(spark, data_dir)
    run = new_run(spark)
    history = data.read(STAGING)
    prices = run.write("usual_prices", unusual_lines.fit_prices(history))
    feature_counts = run.write(
        "trait_counts", unusual_lines.fit_feature_counts(history, prices)
    )
    return unusual_lines.score(data.incoming_batch(), prices, feature_counts)
