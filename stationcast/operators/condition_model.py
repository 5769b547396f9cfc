"""Learn the weather condition from observed rainfall.

A day without rain counts as Sunny; a day with rain as Snow if the morning was cold,
else as Rain. A multinomial logistic regression learns how likely each is from what
a scoring request knows too: the time of year and the station's place and altitude.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.conditions import RAIN, SNOW, SUNNY
from stationcast.functions.hashing import uniform
from stationcast.functions.parsing import decimal_or_null, finite
from stationcast.operators.observations import enrich_with_stations, readings_from_fields, split_fields

CONDITIONS = (SUNNY, RAIN, SNOW)
RAINFALL_FIELD = 4
COLD_MORNING = 7


def observed_conditions(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Days of current lines with a date, a 9 am temperature and a rainfall, with
    the condition observed."""
    days = readings_from_fields(
        split_fields(current).withColumn("rainfall", decimal_or_null(F.get("fields", F.lit(RAINFALL_FIELD)))),
        keep=["file_path", "line_no", "rainfall"]).withColumn("rainfall", finite(F.col("rainfall")))
    observed = (F.when(F.col("rainfall") <= 0, SUNNY).when(F.col("temp_9am") <= COLD_MORNING, SNOW).otherwise(RAIN))
    return (enrich_with_stations(days.dropna(subset=["obs_date", "temp_9am", "rainfall"]), stations)
            .select("file_path", "line_no", "station_id", "obs_date", "latitude", "longitude", "altitude",
                    observed.alias("observed")))


def is_held_out(seed: int, share: float = 0.2) -> Column:
    """Whether a station's day is kept for testing, by seed, station and date alone."""
    return uniform(seed, "condition", F.col("station_id"), F.col("obs_date")) < share


def _with_features(days: DataFrame, date: Column) -> DataFrame:
    """The season as waves over the year, the place, and how they act together."""
    turn = F.dayofyear(date) * (2 * math.pi / 365.25)
    place = {"place_lat": F.col("latitude"), "place_lon": F.col("longitude"), "place_alt": F.col("altitude") / 1000.0}
    season = {"sin_1": F.sin(turn), "cos_1": F.cos(turn), "sin_2": F.sin(2 * turn), "cos_2": F.cos(2 * turn)}
    both = {f"{p}_{s}": place[p] * season[s] for p in ("place_lat", "place_alt") for s in ("sin_1", "cos_1")}
    columns = place | season | both | {"lat_squared": F.pow(F.col("latitude"), 2)}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        days.withColumns({name: column.cast("double") for name, column in columns.items()})).drop(*columns)


def fit_condition_model(days: DataFrame) -> LogisticRegressionModel:
    """Fit on days with their observed condition. The model's own writer keeps it:
    ``model.write().save(path)``."""
    label = F.array_position(F.array(*[F.lit(c) for c in CONDITIONS]), F.col("observed")) - 1
    rows = _with_features(days, F.col("obs_date")).select("features", label.cast("double").alias("label"))
    return LogisticRegression(family="multinomial", maxIter=60).fit(rows)


def load_condition_model(path: str) -> LogisticRegressionModel:
    """A model kept by its writer, for later scoring jobs."""
    return LogisticRegressionModel.load(path)


def add_condition_chances(rows: DataFrame, model: LogisticRegressionModel, date: Column) -> DataFrame:
    """Add p_sunny, p_rain, p_snow and predicted (the likeliest, the first of equal
    ones) to rows with latitude, longitude and altitude: days, or scoring requests
    with the date of their local time."""
    chances = vector_to_array("probability")
    scored = (model.transform(_with_features(rows, date))
              .withColumns({f"p_{name.lower()}": F.coalesce(F.get(chances, F.lit(i)), F.lit(0.0))
                            for i, name in enumerate(CONDITIONS)}))
    most = F.greatest("p_sunny", "p_rain", "p_snow")
    predicted = F.when(F.col("p_sunny") == most, SUNNY).when(F.col("p_rain") == most, RAIN).otherwise(SNOW)
    return scored.withColumn("predicted", predicted).select(*rows.columns, "p_sunny", "p_rain", "p_snow", "predicted")
