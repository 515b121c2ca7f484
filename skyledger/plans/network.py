"""Graph queries on the flight network."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import communities, network, pagerank
from skyledger.sources.tables import read_table


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the flight network."""
    return pagerank.airport_pagerank(read_table(spark, data_dir, "flights"))


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    return network.carrier_network_components(read_table(spark, data_dir, "flights"))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of connected airports."""
    return network.fewest_legs(read_table(spark, data_dir, "flights"))


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path, weighted by expected delay, for each requested airport pair."""
    requests = read_table(spark, data_dir, "trip_requests")
    return network.least_delay_paths(read_table(spark, data_dir, "flights"), requests)


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airports."""
    return communities.detect_airport_communities(
        read_table(spark, data_dir, "flights")
    )
