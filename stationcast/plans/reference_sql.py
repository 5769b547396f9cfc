"""Reference SQL (DuckDB) for the jobs that write their results: what they
write, read back, equals these queries."""

from __future__ import annotations

from stationcast.operators.reference_sql import SCORED_CTE
from stationcast.sources.reference_sql import OBS_COLUMNS, OBSERVATIONS_CTE, PATH_MONTH

PREPROCESS_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT {OBS_COLUMNS} FROM obs
"""

OBSERVATION_SINK_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT measure, station_id, CAST(month AS DOUBLE) AS month, CAST(hour AS DOUBLE) AS hour,
       latitude, longitude, CAST(altitude AS DOUBLE) AS altitude, value
FROM obs
"""

OBSERVATION_UPSERT_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT file_path, {OBS_COLUMNS} FROM obs
"""

BACKFILL_MONTHS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT {PATH_MONTH} AS yyyymm, {OBS_COLUMNS} FROM obs
WHERE {PATH_MONTH} BETWEEN '201610' AND '201612'
"""

REPORT_SINK_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT line FROM report
"""
