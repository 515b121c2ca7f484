"""Queries that fit models to the flight data."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import models as jobs
from skyledger.models import anomalies, effects, regression
from skyledger.scratch import scratch_folder
from skyledger.sources.tables import read_table, table_path

# Default first prediction date. Models are trained on data before this date.
PREDICTION_START = datetime.date(2008, 4, 1)


def popularity_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare power-law and exponential fits of airport popularity."""
    return regression.popularity_distribution_fit(
        read_table(spark, data_dir, "flights")
    )


def delay_carryover_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay for each carrier."""
    return regression.delay_carryover_regression(read_table(spark, data_dir, "flights"))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress afternoon departure delay on morning arrival delay for each airport."""
    return regression.delay_propagation(read_table(spark, data_dir, "flights"))


def delay_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each carrier, origin and destination on arrival delay, in minutes."""
    return effects.fit_delay_effects(read_table(spark, data_dir, "flights"))


def unusual_delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's daily delays against its baseline and flag anomalies."""
    return anomalies.detect_delay_anomalies(read_table(spark, data_dir, "flights"))


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into four groups by their weekly departure delay profile."""
    return jobs.airport_delay_clusters(
        spark, table_path(data_dir, "flights"), scratch_folder(spark, "clusters")
    )


def late_arrival_classifier(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICTION_START
) -> DataFrame:
    """Predict each upcoming flight's probability of arriving late, using only schedule features."""
    output_dir = scratch_folder(spark, "late-arrivals")
    return jobs.late_arrival_classifier(
        spark, table_path(data_dir, "flights"), start, output_dir
    )


def predicted_best_legs(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICTION_START
) -> DataFrame:
    """Return the upcoming flight with the lowest predicted delay per route, date and half-day slot."""
    output_dir = scratch_folder(spark, "predicted-legs")
    return jobs.predicted_best_legs(
        spark, table_path(data_dir, "flights"), start, output_dir
    )


def airport_traffic_forecast(
    spark: SparkSession, data_dir: str, start: datetime.date = PREDICTION_START
) -> DataFrame:
    """Forecast each airport's daily traffic over a four-week horizon."""
    output_dir = scratch_folder(spark, "forecast")
    return jobs.airport_traffic_forecast(
        spark, table_path(data_dir, "flights"), start, output_dir
    )
