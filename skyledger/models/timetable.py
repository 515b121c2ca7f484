"""Delay prediction from timetable features only: carrier, airports, weekday and time of day.

Both models are additive in these features, with a ridge penalty that shrinks rare categories towards the mean.
Flights with identical features are aggregated into one weighted row before training, so the history is scanned once
and the training set size is bounded by the timetable. Each category in the history gets its own coefficient; unseen
or missing categories contribute nothing.
"""

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import storage
from skyledger.functions.schedule import LATE_MINUTES, departure_hour
from skyledger.operators.cleaning import filter_complete_rows
from skyledger.operators.legs import KEY_COLUMNS, LEG_KEY, tag_departure_slot
from skyledger.scratch import materialize_with_metrics

# Ridge penalties. Each shrinks the effect of a category with 100 flights by about half.
_CLASSIFIER_PENALTY = 15.0
_REGRESSION_PENALTY = 100.0

# Convergence tolerance on the relative loss improvement. Further iterations do not change the ranking of flights.
_TOLERANCE = 1e-4

_CODES = ["carrier", "origin", "dest", "weekday", "origin_weekday", "hour"]
_FEATURES = [*_CODES, "time_of_day"]
_TERMS_FILE = "terms.json"


def _with_features(flights: DataFrame) -> DataFrame:
    hour = departure_hour(F.col("crs_dep_time"))
    weekday = F.coalesce("day_of_week", F.weekday("flight_date") + 1).cast("string")
    return flights.withColumns(
        {
            "weekday": weekday,
            # Interaction feature: each airport has its own congested days of the week.
            "origin_weekday": F.concat("origin", weekday),
            "hour": hour.cast("string"),
            # Delays build up through the day. The feature is centred so that imputing 0 gives an average time.
            "time_of_day": F.when(hour <= 24, hour - 13.0).otherwise(0.0),
        }
    )


def _categorical_terms() -> Column:
    return F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in _CODES))
    )


def _encode_features(df: DataFrame, terms: list[str]) -> DataFrame:
    """Add a ``features`` vector: the categories one-hot encoded against ``terms``, plus the time of day."""
    # MLlib rejects an empty vocabulary, so pad it with an empty string, which never matches a category.
    vectorizer = CountVectorizerModel.from_vocabulary(
        ["", *terms], inputCol="terms", outputCol="codes"
    )
    assembler = VectorAssembler(
        inputCols=["codes", "time_of_day"], outputCol="features"
    )
    return assembler.transform(
        vectorizer.transform(df.withColumn("terms", _categorical_terms()))
    )


def _fit(train_df: DataFrame, estimator: Predictor, penalty: float, path: str) -> None:
    """Fit ``estimator`` on rows of features, ``label`` and ``weight``, then save the model and its vocabulary."""
    spark = train_df.sparkSession
    train_df, metrics = materialize_with_metrics(
        train_df, "cells", flights=F.sum("weight")
    )
    terms = sorted(
        term
        for (term,) in train_df.select(F.explode(_categorical_terms()))
        .distinct()
        .collect()
    )
    # Two featureless pseudo-observations, labelled 0 and 1, keep the fit defined for empty or constant-label data.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1 AS weight", "0D AS time_of_day"
    )
    reg_param = penalty / ((metrics["flights"] or 0) + 2)
    estimator.setParams(
        weightCol="weight", standardization=False, regParam=reg_param, tol=_TOLERANCE
    )
    estimator.fit(
        _encode_features(train_df.unionByName(prior, allowMissingColumns=True), terms)
    ).save(path)
    storage.write_json(spark, storage.join(path, _TERMS_FILE), terms)


def _predict(
    model_class: type[PredictionModel], path: str, flights: DataFrame
) -> DataFrame:
    terms = storage.read_json(flights.sparkSession, storage.join(path, _TERMS_FILE))
    return model_class.load(path).transform(
        _encode_features(_with_features(flights), terms)
    )


def train_late_arrival_model(history: DataFrame, path: str) -> None:
    """Train a classifier for arrivals at least 15 minutes late and save it to ``path``, which must not exist."""
    label = (F.col("arr_delay") >= LATE_MINUTES).cast("double").alias("label")
    features_df = _with_features(filter_complete_rows(history, ["arr_delay"]))
    train_df = features_df.groupBy(*_FEATURES, label).agg(F.count("*").alias("weight"))
    _fit(train_df, LogisticRegression(), _CLASSIFIER_PENALTY, path)


def score_late_arrivals(flights: DataFrame, model_path: str) -> DataFrame:
    """Add ``late_probability``, which is never null."""
    scored = _predict(LogisticRegressionModel, model_path, flights)
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``late_probability`` on flights with a known delay, or None unless both classes occur."""
    outcomes = (
        filter_complete_rows(scored, ["arr_delay"])
        .groupBy(
            "late_probability",
            (F.col("arr_delay") >= LATE_MINUTES).cast("double").alias("label"),
        )
        .count()
    )
    outcomes, metrics = materialize_with_metrics(
        outcomes, "outcomes", both=F.min("label") < F.max("label")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", weightCol="count", numBins=0
    )
    return evaluator.evaluate(outcomes) if metrics["both"] else None


def train_delay_model(history: DataFrame, path: str) -> None:
    """Train a regression model for expected arrival delay and save it to ``path``, which must not exist."""
    features_df = _with_features(filter_complete_rows(history, ["arr_delay"]))
    train_df = features_df.groupBy(*_FEATURES).agg(
        F.avg("arr_delay").alias("label"), F.count("*").alias("weight")
    )
    _fit(train_df, LinearRegression(solver="l-bfgs"), _REGRESSION_PENALTY, path)


def predicted_best_legs(flights: DataFrame, model_path: str) -> DataFrame:
    """Return the flight with the lowest ``predicted_delay`` per slot, date and route, breaking ties by lowest ID."""
    candidates = filter_complete_rows(
        flights,
        ["flight_date", "crs_dep_time", "carrier", "flight_num", "origin", "dest"],
    )
    sort_key = F.struct(F.col("prediction").alias("predicted_delay"), "flight_id")
    return (
        tag_departure_slot(_predict(LinearRegressionModel, model_path, candidates))
        .groupBy(*LEG_KEY)
        .agg(F.count("*").alias("candidates"), F.min(sort_key).alias("best"))
        .select(*KEY_COLUMNS, "candidates", "best.flight_id", "best.predicted_delay")
    )
