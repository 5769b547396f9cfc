"""Reference SQL (DuckDB) for the streaming jobs: their result once the
whole input has streamed."""

from __future__ import annotations

from stationcast.operators.reference_sql import SCORED_CTE
from stationcast.sources.reference_sql import OBS_COLUMNS, OBSERVATIONS_CTE

STREAM_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT file_path, {OBS_COLUMNS} FROM obs
"""

STREAM_WEATHER_REPORT_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT request_id, station_id, ts, condition, line FROM report
"""

STREAM_CONDITION_COUNTS_SQL = f"""WITH RECURSIVE {SCORED_CTE},
arrivals AS (SELECT DISTINCT ON (request_id) request_id, received_at FROM score_requests
             ORDER BY request_id),
w AS (
  SELECT r.station_id, r.condition, time_bucket(INTERVAL 1 HOUR, r.ts) AS window_start,
         a.received_at
  FROM report r JOIN arrivals a USING (request_id)
)
SELECT window_start, station_id, condition, count(*) AS n_requests
FROM w WHERE received_at <= window_start + INTERVAL 25 HOUR
GROUP BY 1, 2, 3
"""
