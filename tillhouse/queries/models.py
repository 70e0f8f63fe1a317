"""Machine learning models trained on the staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import anomalies, classifiers, forecast, recommendations, segments
from tillhouse.queries.inputs import staged_lines


def predict_client_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on client purchases to predict gender where it is unknown."""
    return classifiers.predict_client_gender(staged_lines(spark, data_dir))


def predict_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's top-level category from its name, brand and price."""
    return classifiers.predict_item_category(staged_lines(spark, data_dir))


def segment_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by the mix of categories they buy."""
    return segments.segment_clients(staged_lines(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten items each client is most likely to buy in the holdout period (the last eight weeks)."""
    return recommendations.recommend_items(staged_lines(spark, data_dir))


def forecast_daily_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the daily quantity sold over the last four weeks and compare it with actuals."""
    return forecast.forecast_daily_amount(staged_lines(spark, data_dir))


def score_unusual_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly detection model and score each receipt for review."""
    return anomalies.score_unusual_receipts(staged_lines(spark, data_dir))
