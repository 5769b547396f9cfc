"""The station dimension, parsed from the space-separated station list.

A list line reads ``id code name latitude longitude altitude``, separated by
runs of spaces, optionally followed by further tokens (a region tag) that
are ignored. A station may be listed again further down with corrected
values; the line with the largest ``line_no`` is its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.parsing import decimal_or_null, finite, integer_or_null, strip

STATION_COLUMNS = ["station_id", "file_code", "name", "latitude", "longitude", "altitude"]


def parse_station_lines(station_list: DataFrame) -> DataFrame:
    """Tokenise every list line and classify it.

    Adds the parsed station columns (null when they do not parse) and
    ``kind``: 'blank', 'comment', 'malformed' or 'valid'.
    """
    stripped = strip(F.col("line"))
    tokens = F.split(F.col("stripped"), " +", -1)
    parsed = (station_list
              .select("line_no", "line", stripped.alias("stripped"))
              .select("line_no", "line", "stripped",
                      F.size(tokens).alias("n_tokens"),
                      integer_or_null(F.get(tokens, 0), "bigint").alias("station_id"),
                      F.get(tokens, 1).alias("file_code"),
                      F.get(tokens, 2).alias("name"),
                      decimal_or_null(F.get(tokens, 3)).alias("latitude"),
                      decimal_or_null(F.get(tokens, 4)).alias("longitude"),
                      integer_or_null(F.get(tokens, 5), "int").alias("altitude"))
              .withColumn("latitude", finite(F.col("latitude")))
              .withColumn("longitude", finite(F.col("longitude"))))
    valid = ((F.col("n_tokens") >= 6) & F.col("station_id").isNotNull()
             & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
             & F.col("altitude").isNotNull())
    kind = (F.when(F.col("stripped") == "", "blank")
            .when(F.col("stripped").startswith("#"), "comment")
            .when(valid, "valid")
            .otherwise("malformed"))
    return parsed.select("line_no", "line", "station_id", "file_code", "name", "latitude",
                         "longitude", "altitude", kind.alias("kind"))


def current_station_lines(station_list: DataFrame) -> DataFrame:
    """One row per station id: the valid line with the largest line_no.

    ``max_by`` is a partial aggregate, so a station listed many times is
    combined before the shuffle.
    """
    parsed = parse_station_lines(station_list).filter(F.col("kind") == "valid")
    latest = F.max_by(F.struct("line_no", *STATION_COLUMNS[1:]), F.col("line_no"))
    return (parsed.groupBy("station_id")
            .agg(latest.alias("s"))
            .select("station_id", "s.*"))


def station_scan(station_list: DataFrame) -> DataFrame:
    """The station dimension: station_id, file_code, name, latitude,
    longitude, altitude; one row per station id."""
    return current_station_lines(station_list).select(*STATION_COLUMNS)


def station_quarantine(station_list: DataFrame) -> DataFrame:
    """List lines that do not define the current version of a station.

    reason is 'blank', 'comment', 'malformed', or 'superseded' for a valid
    line whose station has a valid line further down.
    """
    parsed = parse_station_lines(station_list)
    rejected = (parsed.filter(F.col("kind") != "valid")
                .select("line_no", "line", F.col("kind").alias("reason")))
    winners = current_station_lines(station_list).select(
        "station_id", F.col("line_no").alias("current_line_no"))
    superseded = (parsed.filter(F.col("kind") == "valid")
                  .join(winners, "station_id")
                  .filter(F.col("line_no") != F.col("current_line_no"))
                  .select("line_no", "line", F.lit("superseded").alias("reason")))
    return rejected.unionByName(superseded)


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def station_relocations(station_list: DataFrame) -> DataFrame:
    """Stations listed more than once with valid lines: how many versions,
    and how far the earlier versions lie from the current one (largest
    great-circle move in km and largest altitude change in metres)."""
    valid = parse_station_lines(station_list).filter(F.col("kind") == "valid")
    current = current_station_lines(station_list).select(
        "station_id", F.col("latitude").alias("cur_lat"), F.col("longitude").alias("cur_lon"),
        F.col("altitude").alias("cur_alt"))
    move = haversine_km(F.col("latitude"), F.col("longitude"), F.col("cur_lat"),
                        F.col("cur_lon"))
    return (valid.join(current, "station_id")
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.max(move).alias("max_move_km"),
                 F.max(F.abs(F.col("altitude") - F.col("cur_alt"))).alias("max_altitude_change"))
            .filter(F.col("n_versions") >= 2))
