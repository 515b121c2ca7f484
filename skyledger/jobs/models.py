"""Jobs that fit, save and apply models and sketches. ``flights`` is the address of a flight table."""

import datetime
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.models import clusters, forecast, timetable
from skyledger.operators import sketches
from skyledger.scratch import materialize
from skyledger.session import session_settings
from skyledger.sinks.files import write_summary
from skyledger.sinks.tables import write_result_table
from skyledger.sources.tables import read_stored

# By default, a task falls back to sort-based aggregation above 128 groups. 8192 sketches use at most 128 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}


def _split_flights_by_date(
    spark: SparkSession, flights: str, start: datetime.date
) -> tuple[DataFrame, DataFrame]:
    table = read_stored(spark, flights)
    return table.filter(F.col("flight_date") < start), table.filter(
        F.col("flight_date") >= start
    )


def _train_and_save_model(
    train_fn: Callable[[DataFrame, str], None], training_df: DataFrame, output: str
) -> str:
    """Train a model and save it to a unique path, so that jobs scoring with an earlier model are unaffected."""
    path = storage.unique_path(output, "model")
    train_fn(training_df, path)
    return path


def late_arrival_classifier(
    spark: SparkSession,
    flights: str,
    start: datetime.date,
    output: str,
    *,
    model: str | None = None
) -> DataFrame:
    """Predict the late-arrival probability of each flight on or after ``start``, and write ``<output>/table``.

    A model is trained on the earlier flights and saved, unless ``model`` is the path of a saved one.
    ``<output>/summary.json`` records the model path and the ROC AUC on flights with a known delay.
    """
    training_df, scoring_df = _split_flights_by_date(spark, flights, start)
    model = model or _train_and_save_model(
        timetable.train_late_arrival_model, training_df, output
    )
    scored = timetable.score_late_arrivals(scoring_df, model).select(
        "flight_id", "late_probability", "arr_delay"
    )
    stored = write_result_table(scored, storage.join(output, "table"))
    write_summary(
        spark, output, model=model, area_under_roc=timetable.area_under_roc(stored)
    )
    return stored.drop("arr_delay")


def predicted_best_legs(
    spark: SparkSession,
    flights: str,
    start: datetime.date,
    output: str,
    *,
    model: str | None = None
) -> DataFrame:
    """Write the flight with the lowest predicted delay per slot, date and route from ``start`` to ``<output>/table``.

    A model is trained on the earlier flights and saved, unless ``model`` is the path of a saved one.
    ``<output>/summary.json`` records the model path.
    """
    training_df, scoring_df = _split_flights_by_date(spark, flights, start)
    model = model or _train_and_save_model(
        timetable.train_delay_model, training_df, output
    )
    write_summary(spark, output, model=model)
    return write_result_table(
        timetable.predicted_best_legs(scoring_df, model), storage.join(output, "table")
    )


def airport_delay_clusters(
    spark: SparkSession, flights: str, output: str, *, k: int = 4
) -> DataFrame:
    """Cluster airports by weekly departure delay profile, and write ``<output>/table`` and ``<output>/centres``."""
    profiles = materialize(
        clusters.weekly_profiles(read_stored(spark, flights)), "profiles"
    )
    centres = clusters.fit_centres(profiles, k)
    centres_table = pa.table(
        {
            "cluster": pa.array(range(len(centres)), pa.int32()),
            "centre": pa.array(centres, pa.list_(pa.float64())),
        }
    )
    write_result_table(
        spark.createDataFrame(centres_table), storage.join(output, "centres")
    )
    assignments = clusters.assign_clusters(profiles, centres).drop("profile")
    return write_result_table(assignments, storage.join(output, "table"))


def airport_traffic_forecast(
    spark: SparkSession,
    flights: str,
    start: datetime.date,
    output: str,
    *,
    weeks: int = 4
) -> DataFrame:
    """Forecast each airport's daily traffic for ``weeks`` weeks from ``start``, and write ``<output>/table``.

    ``<output>/summary.json`` compares the forecast and baseline with any actual traffic available for those days.
    """
    daily = materialize(
        forecast.daily_traffic(read_stored(spark, flights)), "daily-traffic"
    )
    decay = forecast.fit_decay(daily, start, weeks)
    stored = write_result_table(
        forecast.forecast_traffic(daily, start, decay, weeks),
        storage.join(output, "table"),
    )
    write_summary(spark, output, decay=decay, **forecast.squared_errors(stored, daily))
    return stored


def approx_distinct_services(
    spark: SparkSession, flights: str, output: str
) -> DataFrame:
    """Estimate monthly and cumulative distinct services per origin airport, and write ``<output>/table``.

    ``<output>/sketches`` stores one sketch per origin and month, which ``estimate_services_between`` can query over
    any range.
    """
    monthly_sketches = sketches.build_service_sketches(read_stored(spark, flights))
    with session_settings(spark, _SKETCH_AGGREGATION_CONF):
        stored = write_result_table(monthly_sketches, storage.join(output, "sketches"))
    return write_result_table(
        sketches.estimate_services_by_month(stored), storage.join(output, "table")
    )
