"""Queries on monthly carrier performance and route changes."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import services
from skyledger.sources.tables import read_table


def carrier_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly on-time arrival rate, counting cancellations as not on time."""
    return services.carrier_on_time_performance(read_table(spark, data_dir, "flights"))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's failed flights per month and its consecutive months of chronic delay."""
    return services.service_reliability(read_table(spark, data_dir, "flights"))


def route_service_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each carrier opened, dropped or resumed in each month."""
    return services.route_service_changes(read_table(spark, data_dir, "flights"))
