"""Score (station, time) requests with the per-measure models.

A request is valid when its ts is present and its station is in the
station dimension; repeated deliveries of one request_id count once.
Scoring is a lookup of station geography (broadcast when the caller marks
the dimension with ``broadcast_if_small``) followed by arithmetic on
literal model coefficients, so the requests are never shuffled except for
the de-duplication by request_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.conditions import condition
from stationcast.functions.formatting import rounded_text, shortest_decimal
from stationcast.functions.timefns import local_wall_clock, utc_minute_text
from stationcast.operators.regression import LinearModel

DEFAULT_ZONE = "UTC"
REPORT_ZONE = "Australia/Sydney"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Rows equal in request_id are copies; keep one per request."""
    return requests.dropDuplicates(["request_id"])


def timed_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests that have a time, whether or not their station is known."""
    return distinct_requests(requests).filter(F.col("ts").isNotNull())


def classify_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Each distinct request with ``reason``: null when valid, else
    'no_time' or 'unknown_station', and the station's columns."""
    dim = stations.select("station_id", "name", "latitude", "longitude", "altitude")
    reqs = distinct_requests(requests).join(dim, "station_id", "left")
    reason = (F.when(F.col("ts").isNull(), "no_time")
              .when(F.col("latitude").isNull(), "unknown_station"))
    return reqs.withColumn("reason", reason)


def request_validation(requests: DataFrame, stations: DataFrame) -> DataFrame:
    return (classify_requests(requests, stations)
            .filter(F.col("reason").isNotNull())
            .select("request_id", "station_id", "ts", "reason"))


def valid_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    return classify_requests(requests, stations).filter(F.col("reason").isNull()).drop("reason")


def add_local_time(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """month (1-12) and hour (0-23) of ts on the wall clock of ``zone``."""
    local = local_wall_clock(F.col("ts"), zone)
    return df.withColumn("month", F.month(local)).withColumn("hour", F.hour(local))


def request_features(requests: DataFrame, stations: DataFrame,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    return (add_local_time(valid_requests(requests, stations), zone)
            .select("request_id", "station_id", "ts", "month", "hour",
                    "latitude", "longitude", "altitude"))


def add_predictions(features: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """temperature, pressure and humidity from each measure's model, unclamped."""
    out = features
    for name in ("temperature", "pressure", "humidity"):
        model = models.get(name)
        pred = model.predict() if model else F.lit(None).cast("double")
        out = out.withColumn(name, pred)
    return out


def add_condition(scored: DataFrame) -> DataFrame:
    return scored.withColumn("condition", condition(F.col("temperature"),
                                                    F.col("humidity"), F.col("hour")))


def report_line():
    """name|latitude,longitude|time|condition|temperature|pressure|humidity."""
    return F.concat(
        F.col("name"), F.lit("|"),
        shortest_decimal(F.col("latitude")), F.lit(","),
        shortest_decimal(F.col("longitude")), F.lit("|"),
        utc_minute_text(F.col("ts")), F.lit("|"),
        F.col("condition"), F.lit("|"),
        rounded_text(F.col("temperature"), 2), F.lit("|"),
        rounded_text(F.col("pressure"), 1), F.lit("|"),
        rounded_text(F.col("humidity"), 0))


def score(features: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """Predictions, condition and report line for feature rows that carry
    name, latitude, longitude, altitude, ts, month and hour."""
    return add_condition(add_predictions(features, models)).withColumn("line", report_line())


def weather_report(requests: DataFrame, stations: DataFrame, models: dict[str, LinearModel],
                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """One report row per valid request."""
    feats = add_local_time(valid_requests(requests, stations), zone)
    return (score(feats, models)
            .select("request_id", "station_id", "ts", "temperature", "pressure",
                    "humidity", "condition", "line"))


def prediction_grid(stations: DataFrame, models: dict[str, LinearModel]) -> DataFrame:
    """Every station for every month 1-12 and hour 0-23 (288 rows per
    station), made by generators on each station row rather than a join."""
    grid = station_month_hour_grid(stations)
    return (add_condition(add_predictions(grid, models))
            .select("station_id", "month", "hour", "temperature", "pressure",
                    "humidity", "condition"))


def station_month_hour_grid(stations: DataFrame) -> DataFrame:
    """Every station with every month 1-12 and hour 0-23, made by generators
    on each station row (no join)."""
    return (stations
            .select("station_id", "latitude", "longitude", "altitude",
                    F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))


def model_drift(stations: DataFrame, fresh: dict[str, LinearModel],
                old: dict[str, LinearModel]) -> DataFrame:
    """Per measure, how far the ``fresh`` models' predictions move from the
    ``old`` ones over the station/month/hour grid."""
    grid = station_month_hour_grid(stations)
    diffs = [F.struct(F.lit(name).alias("measure"),
                      (fresh[name].predict() - old[name].predict()).alias("diff"))
             for name in sorted(set(fresh) & set(old))]
    if not diffs:
        return grid.sparkSession.createDataFrame(
            [], "measure string, n_points long, mean_diff double, mean_abs_diff double, "
                "max_abs_diff double")
    return (grid.select(F.inline(F.array(*diffs)))
            .groupBy("measure")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.avg("diff").alias("mean_diff"),
                 F.avg(F.abs("diff")).alias("mean_abs_diff"),
                 F.max(F.abs("diff")).alias("max_abs_diff")))
