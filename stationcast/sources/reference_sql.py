"""Reference SQL (DuckDB) for the source jobs, and the shared fragments the
other reference queries build on.

Each ``*_SQL`` constant states one job's result over the input tables,
registered as views under their own names. The tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

DECIMAL_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_RE = "[+-]?[0-9]+"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def dec(x: str) -> str:
    """A finite decimal number after stripping, else NULL."""
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') AND "
            f"abs(TRY_CAST({s} AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST({s} AS DOUBLE) END)")


def integer(x: str, sql_type: str = "BIGINT") -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{INTEGER_RE}') THEN TRY_CAST({s} AS {sql_type}) END)"


# Station list lines, tokenised and classified.
STATION_LINES_CTE = f"""
sl_tok AS (
  SELECT line_no, line, {strip('line')} AS s,
         string_split_regex({strip('line')}, ' +') AS t
  FROM station_list
),
sl_parsed AS (
  SELECT line_no, line, s, len(t) AS n,
         {integer('t[1]')} AS station_id, t[2] AS file_code, t[3] AS name,
         {dec('t[4]')} AS latitude, {dec('t[5]')} AS longitude,
         {integer('t[6]', 'INTEGER')} AS altitude
  FROM sl_tok
),
sl_kind AS (
  SELECT *, CASE WHEN s = '' THEN 'blank'
                 WHEN starts_with(s, '#') THEN 'comment'
                 WHEN n >= 6 AND station_id IS NOT NULL AND latitude IS NOT NULL
                      AND longitude IS NOT NULL AND altitude IS NOT NULL THEN 'valid'
                 ELSE 'malformed' END AS kind
  FROM sl_parsed
),
sl_current AS (
  SELECT * FROM sl_kind WHERE kind = 'valid'
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line_no DESC) = 1
),
stations AS (
  SELECT station_id, file_code, name, latitude, longitude, altitude FROM sl_current
)"""

# Current lines: identical rows once, each file's latest fetch only.
CURRENT_LINES_CTE = """
dl AS (SELECT DISTINCT file_path, fetched_at, line_no, line FROM daily_lines),
latest AS (SELECT file_path, max(fetched_at) AS fetched_at FROM daily_lines GROUP BY file_path),
cur AS (SELECT dl.* FROM dl JOIN latest USING (file_path, fetched_at))"""

PATH_STATION = integer("split_part(file_path, '/', 1)")
PATH_MONTH = "substr(split_part(file_path, '/', 2), 1, 6)"

READING_FIELDS = {"temp_min": 2, "temp_max": 3, "temp_9am": 10, "humidity_9am": 11,
                  "pressure_9am": 15, "temp_3pm": 16, "humidity_3pm": 17, "pressure_3pm": 21}

READINGS_CTE = CURRENT_LINES_CTE + f""",
data AS (
  SELECT file_path, line_no, line, string_split(line, ',') AS f FROM cur
  WHERE starts_with(line, ',') AND NOT starts_with(line, ',"Date')
),
split AS (SELECT * FROM data WHERE len(f) >= 22),
readings AS (
  SELECT {PATH_STATION} AS station_id, file_path, line_no,
         CAST(try_strptime({strip('f[2]')}, '%Y-%m-%d') AS DATE) AS obs_date,
         {integer("string_split(f[2], '-')[2]", 'INTEGER')} AS month,
         {", ".join(f"{dec(f'f[{i + 1}]')} AS {name}" for name, i in READING_FIELDS.items())}
  FROM split
),
flags AS (
  SELECT *,
    (month IS NOT NULL AND month >= 1) AS month_ok,
    (month IS NOT NULL AND month >= 1 AND temp_min IS NOT NULL AND temp_max IS NOT NULL
     AND temp_9am IS NOT NULL AND temp_3pm IS NOT NULL) AS t_ok,
    (month IS NOT NULL AND month >= 1 AND pressure_9am IS NOT NULL
     AND pressure_3pm IS NOT NULL) AS p_ok,
    (month IS NOT NULL AND month >= 1 AND humidity_9am IS NOT NULL
     AND humidity_3pm IS NOT NULL) AS h_ok
  FROM readings
)"""

OBSERVATIONS_CTE = STATION_LINES_CTE + "," + READINGS_CTE + """,
unpivoted AS (
  SELECT r.file_path, r.station_id, r.obs_date, r.month, s.latitude, s.longitude, s.altitude,
         unnest([
           {'measure': 'temperature', 'hour': 3, 'value': r.temp_min, 'ok': r.t_ok},
           {'measure': 'temperature', 'hour': 12, 'value': r.temp_max, 'ok': r.t_ok},
           {'measure': 'temperature', 'hour': 9, 'value': r.temp_9am, 'ok': r.t_ok},
           {'measure': 'temperature', 'hour': 15, 'value': r.temp_3pm, 'ok': r.t_ok},
           {'measure': 'pressure', 'hour': 9, 'value': r.pressure_9am, 'ok': r.p_ok},
           {'measure': 'pressure', 'hour': 15, 'value': r.pressure_3pm, 'ok': r.p_ok},
           {'measure': 'humidity', 'hour': 9, 'value': r.humidity_9am, 'ok': r.h_ok},
           {'measure': 'humidity', 'hour': 15, 'value': r.humidity_3pm, 'ok': r.h_ok}
         ]) AS u
  FROM flags r JOIN stations s USING (station_id)
),
obs AS (
  SELECT file_path, station_id, obs_date, u.measure AS measure, month,
         CAST(u.hour AS INTEGER) AS hour, latitude, longitude, altitude, u.value AS value
  FROM unpivoted WHERE u.ok
)"""

OBS_COLUMNS = "station_id, obs_date, measure, month, hour, latitude, longitude, altitude, value"

STATION_SCAN_SQL = f"""WITH {STATION_LINES_CTE}
SELECT station_id, file_code, name, latitude, longitude, altitude FROM stations
"""

STATION_QUARANTINE_SQL = f"""WITH {STATION_LINES_CTE}
SELECT k.line_no, k.line,
       CASE WHEN k.kind = 'valid' THEN 'superseded' ELSE k.kind END AS reason
FROM sl_kind k LEFT JOIN sl_current c ON k.line_no = c.line_no
WHERE c.line_no IS NULL
"""

MANIFEST_CTE = STATION_LINES_CTE + """,
months AS (
  SELECT strftime(m, '%Y%m') AS yyyymm
  FROM generate_series(DATE '2016-08-01', DATE '2017-07-01', INTERVAL 1 MONTH) g(m)
),
manifest AS (
  SELECT s.station_id, m.yyyymm,
         'https://obs-archive.example/dwo/' || m.yyyymm || '/text/DW' || s.file_code || '.'
           || m.yyyymm || '.csv' AS url,
         CAST(s.station_id AS VARCHAR) || '/' || m.yyyymm || '-' || CAST(s.station_id AS VARCHAR)
           || '-' || s.file_code || '.csv' AS file_path
  FROM stations s, months m
)"""

SOURCE_MANIFEST_SQL = f"""WITH {MANIFEST_CTE}
SELECT station_id, yyyymm, url, file_path FROM manifest
"""

FETCH_PLAN_SQL = f"""WITH {MANIFEST_CTE},
per_file AS (
  SELECT file_path, CAST(count(*) AS INTEGER) AS attempts,
         arg_max(status, (fetched_at, fetch_id)) AS last_status,
         bool_or(status = 200) AS saved
  FROM fetch_log GROUP BY file_path
)
SELECT m.station_id, m.yyyymm, m.url, m.file_path, coalesce(p.attempts, 0) AS attempts,
       p.last_status
FROM manifest m LEFT JOIN per_file p USING (file_path)
WHERE NOT coalesce(p.saved, false)
"""

FETCH_SUMMARY_SQL = """
SELECT station_id, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 200) AS n_ok,
       count(*) FILTER (WHERE status = 404) AS n_missing,
       count(*) FILTER (WHERE status NOT IN (200, 404)) AS n_failed,
       count(DISTINCT file_path) FILTER (WHERE status = 200) AS n_files,
       min(yyyymm) FILTER (WHERE status = 200) AS first_month,
       max(yyyymm) FILTER (WHERE status = 200) AS last_month,
       max(fetched_at) AS last_fetched_at
FROM fetch_log GROUP BY station_id
"""

STALE_FILES_SQL = """
WITH f AS (
  SELECT *, make_timestamptz(
           CAST(substr(yyyymm, 1, 4) AS INTEGER) + (CASE WHEN substr(yyyymm, 5, 2) = '12' THEN 1 ELSE 0 END),
           CASE WHEN substr(yyyymm, 5, 2) = '12' THEN 1 ELSE CAST(substr(yyyymm, 5, 2) AS INTEGER) + 1 END,
           1, 0, 0, 0, 'UTC') AS month_end
  FROM fetch_log
),
per_file AS (
  SELECT file_path, max(station_id) AS station_id, max(yyyymm) AS yyyymm,
         max(month_end) AS month_end,
         max(fetched_at) FILTER (WHERE status = 200) AS last_fetched_at,
         count(*) FILTER (WHERE fetched_at >= month_end) AS attempts_after
  FROM f GROUP BY file_path
)
SELECT station_id, yyyymm, file_path, last_fetched_at, month_end, attempts_after
FROM per_file WHERE last_fetched_at < month_end
"""

RAW_SCAN_SQL = f"""
SELECT {PATH_STATION} AS station_id, {PATH_MONTH} AS yyyymm,
       file_path, fetched_at, line_no, line
FROM (SELECT DISTINCT file_path, fetched_at, line_no, line FROM daily_lines)
"""

LATEST_FETCH_LINES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT file_path, fetched_at, line_no, line FROM cur
"""

LINE_KINDS_SQL = f"""WITH {CURRENT_LINES_CTE},
k AS (
  SELECT *, starts_with(line, ',"Date') AS header,
         starts_with(line, ',') AND NOT starts_with(line, ',"Date') AS data
  FROM cur
)
SELECT file_path, {PATH_STATION} AS station_id, max(fetched_at) AS fetched_at,
       count(*) AS n_lines,
       count(*) FILTER (WHERE header) AS n_header,
       count(*) FILTER (WHERE data) AS n_data,
       count(*) FILTER (WHERE data AND len(string_split(line, ',')) < 22) AS n_short,
       count(*) FILTER (WHERE NOT data AND NOT header) AS n_other
FROM k GROUP BY file_path
"""

STATION_REVISION_DIFF_SQL = f"""
WITH dl AS (SELECT DISTINCT file_path, fetched_at, line_no, line FROM daily_lines),
fetches AS (
  SELECT file_path, fetched_at,
         row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC) AS rk,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM (SELECT DISTINCT file_path, fetched_at FROM dl)
),
days AS (
  SELECT dl.file_path, f.rk, {strip("string_split(dl.line, ',')[2]")} AS day,
         arg_max(dl.line, dl.line_no) AS line
  FROM dl JOIN fetches f USING (file_path, fetched_at)
  WHERE f.n >= 2 AND f.rk <= 2
    AND starts_with(dl.line, ',') AND NOT starts_with(dl.line, ',"Date')
  GROUP BY 1, 2, 3
),
prev AS (SELECT file_path, day, line FROM days WHERE rk = 2),
curr AS (SELECT file_path, day, line FROM days WHERE rk = 1)
SELECT coalesce(p.file_path, c.file_path) AS file_path, coalesce(p.day, c.day) AS day,
       p.line AS previous_line, c.line AS current_line
FROM prev p FULL OUTER JOIN curr c ON p.file_path = c.file_path AND p.day = c.day
WHERE p.line IS DISTINCT FROM c.line
"""

ARCHIVE_LINES_CTE = f"""
ar AS (
  SELECT file_path, line_no, line, string_split(line, ',') AS f,
         split_part(file_path, '/', 1) AS measure,
         {integer("split_part(file_path, '/', 2)")} AS station_id
  FROM obs_archive
),
ar_typed AS (
  SELECT *, {dec('f[1]')} AS month, {dec('f[2]')} AS hour, {dec('f[3]')} AS latitude,
         {dec('f[4]')} AS longitude, {dec('f[5]')} AS altitude, {dec('f[6]')} AS value
  FROM ar
),
ar_reason AS (
  SELECT *, CASE WHEN {strip('line')} = '' THEN 'empty'
                 WHEN len(f) <> 6 THEN 'fields'
                 WHEN month IS NULL OR hour IS NULL OR latitude IS NULL OR longitude IS NULL
                      OR altitude IS NULL OR value IS NULL THEN 'number' END AS reason
  FROM ar_typed
),
archive_obs AS (
  SELECT measure, station_id, month, hour, latitude, longitude, altitude, value
  FROM ar_reason WHERE reason IS NULL
)"""

OBSERVATION_SCAN_SQL = f"""WITH {ARCHIVE_LINES_CTE}
SELECT * FROM archive_obs
"""

ARCHIVE_QUARANTINE_SQL = f"""WITH {ARCHIVE_LINES_CTE}
SELECT file_path, line_no, line, reason FROM ar_reason WHERE reason IS NOT NULL
"""

ARCHIVE_PROFILE_SQL = f"""WITH {ARCHIVE_LINES_CTE}
SELECT measure, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM archive_obs GROUP BY measure
"""

FETCH_LATENCY_SQL = """
WITH f AS (
  SELECT *, make_timestamptz(
           CAST(substr(yyyymm, 1, 4) AS INTEGER) + (CASE WHEN substr(yyyymm, 5, 2) = '12' THEN 1 ELSE 0 END),
           CASE WHEN substr(yyyymm, 5, 2) = '12' THEN 1 ELSE CAST(substr(yyyymm, 5, 2) AS INTEGER) + 1 END,
           1, 0, 0, 0, 'UTC') AS month_end
  FROM fetch_log
),
firsts AS (
  SELECT file_path, min(fetched_at) FILTER (WHERE status = 200 AND fetched_at >= month_end)
           AS first_complete_at
  FROM f GROUP BY file_path
)
SELECT max(station_id) AS station_id, max(yyyymm) AS yyyymm, file_path,
       max(month_end) AS month_end, max(first_complete_at) AS first_complete_at,
       (epoch_us(max(first_complete_at)) - epoch_us(max(month_end))) / 3.6e9 AS latency_hours,
       count(*) FILTER (WHERE status <> 200 AND fetched_at >= month_end
                        AND (first_complete_at IS NULL OR fetched_at < first_complete_at))
         AS failed_before,
       count(*) FILTER (WHERE status = 200 AND fetched_at < month_end) AS partial_copies
FROM f JOIN firsts USING (file_path)
GROUP BY file_path
"""

STATION_RELOCATIONS_SQL = f"""WITH {STATION_LINES_CTE},
v AS (
  SELECT k.station_id, k.latitude, k.longitude, k.altitude,
         c.latitude AS cur_lat, c.longitude AS cur_lon, c.altitude AS cur_alt
  FROM sl_kind k JOIN sl_current c USING (station_id)
  WHERE k.kind = 'valid'
)
SELECT station_id, count(*) AS n_versions,
       max(2 * 6371.0 * asin(least(1.0, sqrt(
         pow(sin(radians(cur_lat - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(cur_lat))
           * pow(sin(radians(cur_lon - longitude) / 2), 2))))) AS max_move_km,
       max(abs(altitude - cur_alt)) AS max_altitude_change
FROM v GROUP BY station_id HAVING count(*) >= 2
"""

FETCH_RETRY_PLAN_SQL = """
WITH f AS (
  SELECT *, timezone('UTC', strptime(yyyymm || '01', '%Y%m%d') + INTERVAL 1 MONTH) AS month_end
  FROM fetch_log
),
files AS (
  SELECT file_path, max(station_id) AS station_id, max(yyyymm) AS yyyymm, max(month_end) AS month_end,
         max(fetched_at) AS last_fetched_at,
         min(fetched_at) FILTER (WHERE fetched_at >= month_end) AS first_complete_at
  FROM f WHERE status = 200 GROUP BY file_path
),
delays AS (
  SELECT station_id, epoch_us(first_complete_at) - epoch_us(month_end) AS delay
  FROM files WHERE first_complete_at IS NOT NULL
),
usual AS (SELECT station_id, quantile_disc(delay, 0.5) AS delay FROM delays GROUP BY station_id),
due AS (
  SELECT *, CASE WHEN last_fetched_at < month_end THEN 'partial'
                 WHEN first_complete_at < last_fetched_at THEN 'revised' END AS reason
  FROM files
  WHERE last_fetched_at >= (SELECT max(fetched_at) FROM fetch_log) - INTERVAL 8760 HOURS
)
SELECT d.station_id, d.yyyymm, d.file_path, d.reason, d.last_fetched_at,
       CASE d.reason WHEN 'revised' THEN d.last_fetched_at + INTERVAL 720 HOURS
            ELSE d.month_end + to_microseconds(coalesce(u.delay, (SELECT quantile_disc(delay, 0.5) FROM delays)))
       END AS next_fetch_at,
       (SELECT count(*) FROM f WHERE f.file_path = d.file_path AND f.status <> 200
          AND f.fetched_at > d.last_fetched_at) AS n_failed
FROM due d LEFT JOIN usual u USING (station_id) WHERE d.reason IS NOT NULL
"""
