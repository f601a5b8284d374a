"""Model jobs over silver bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import models as M
from candlewick.plans.market import load_silver


def next_day_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict whether each pair's next bar closes above its open, scoring the latest bars."""
    return M.next_day_direction(load_silver(spark, base_dir))


def pair_return_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Cluster pairs by the shape of their daily return series."""
    return M.return_shape_clusters(load_silver(spark, base_dir), k=k)


def volume_forecast(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """Seven-day volume forecast per pair from level and weekday effects."""
    return M.volume_forecast(load_silver(spark, base_dir), horizon=horizon)
