"""Reference SQL (DuckDB) for the cleaning, profiling, regression and
scoring jobs. See ``stationcast.sources.reference_sql`` for the shared
fragments; each ``*_SQL`` constant states one job's result."""

from __future__ import annotations

from stationcast.sources.reference_sql import (ARCHIVE_LINES_CTE, CURRENT_LINES_CTE,
                                               OBS_COLUMNS, OBSERVATIONS_CTE, PATH_STATION,
                                               READING_FIELDS, READINGS_CTE,
                                               STATION_LINES_CTE, dec, integer)

FEATURES = ("month", "hour", "latitude", "longitude", "altitude")


def ols_cte(source: str, prefix: str) -> str:
    """CTEs fitting least squares per measure on ``source`` (columns
    measure, the five features, value); the result is ``{prefix}_coef``
    (measure, n_rows, intercept, w_month .. w_altitude). The system is
    solved on the correlation scale by Gauss-Jordan elimination in a
    recursive CTE."""
    k = len(FEATURES)
    covs = ", ".join(f"covar_samp({a}, {b}) AS c_{i}_{j}"
                     for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if j >= i)
    covy = ", ".join(f"covar_samp({a}, value) AS c_{i}_y" for i, a in enumerate(FEATURES))
    means = ", ".join(f"avg({a}) AS m_{i}" for i, a in enumerate(FEATURES))
    sds = ", ".join(f"sqrt(c_{i}_{i}) AS s_{i}" for i in range(k))

    def c(i, j):
        return f"c_{min(i, j)}_{max(i, j)}"
    rows = []
    for i in range(k):
        cells = [f"{c(i, j)} / (s_{i} * s_{j})" for j in range(k)] + [f"c_{i}_y / s_{i}"]
        rows.append("[" + ", ".join(cells) + "]")
    matrix = "[" + ", ".join(rows) + "]"
    weights = ", ".join(f"g.m[{i + 1}][{k + 1}] / a.s_{i} AS w_{f}" for i, f in enumerate(FEATURES))
    return f"""
{prefix}_mom AS (
  SELECT measure, count(*) AS n_rows, avg(value) AS m_y, {means}, {covs}, {covy}
  FROM {source} GROUP BY measure
),
{prefix}_aug AS (
  SELECT *, {matrix}::DOUBLE[][] AS m0 FROM (SELECT *, {sds} FROM {prefix}_mom)
),
{prefix}_gj(step, measure, m) AS (
  SELECT 1, measure, m0 FROM {prefix}_aug
  UNION ALL
  SELECT step + 1, measure,
         list_transform(range(1, {k + 1}), lambda i: CASE WHEN i = step
           THEN list_transform(m[step], lambda x: x / m[step][step])
           ELSE list_transform(range(1, {k + 2}),
                  lambda j: m[i][j] - m[i][step] * m[step][j] / m[step][step]) END)
  FROM {prefix}_gj WHERE step <= {k}
),
{prefix}_w AS (
  SELECT a.measure, a.n_rows, a.m_y, {", ".join(f"a.m_{i}" for i in range(k))}, {weights}
  FROM {prefix}_aug a JOIN {prefix}_gj g ON g.measure = a.measure AND g.step = {k + 1}
),
{prefix}_coef AS (
  SELECT measure, n_rows,
         m_y - ({" + ".join(f"w_{f} * m_{i}" for i, f in enumerate(FEATURES))}) AS intercept,
         {", ".join(f"w_{f}" for f in FEATURES)}
  FROM {prefix}_w
)"""


def predict(coef: str) -> str:
    """The prediction of coefficients ``coef`` on the current row."""
    return (f"({coef}.intercept + " +
            " + ".join(f"{coef}.w_{f} * {f}" for f in FEATURES) + ")")


OBS_FIT_CTE = OBSERVATIONS_CTE + "," + ols_cte("obs", "fresh")

DATA_LINE_FILTER_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT file_path, line_no, line FROM cur
WHERE starts_with(line, ',') AND NOT starts_with(line, ',"Date')
"""

SPLIT_FIELDS_SQL = f"""WITH {READINGS_CTE}
SELECT file_path, line_no, f AS fields FROM split
"""

DAILY_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT station_id, file_path, line_no, obs_date, month,
       {", ".join(READING_FIELDS)}
FROM readings
"""

COMPLETE_DAY_FILTER_SQL = f"""WITH {READINGS_CTE}
SELECT file_path, line_no, 'temperature' AS measure FROM flags WHERE t_ok
UNION ALL SELECT file_path, line_no, 'pressure' FROM flags WHERE p_ok
UNION ALL SELECT file_path, line_no, 'humidity' FROM flags WHERE h_ok
"""

ALL_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT {OBS_COLUMNS} FROM obs
"""

TEMPERATURE_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT {OBS_COLUMNS} FROM obs WHERE measure = 'temperature'
"""

PRESSURE_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT {OBS_COLUMNS} FROM obs WHERE measure = 'pressure'
"""

HUMIDITY_OBSERVATIONS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT {OBS_COLUMNS} FROM obs WHERE measure = 'humidity'
"""

STATION_ENRICH_SQL = f"""WITH {STATION_LINES_CTE}, {READINGS_CTE}
SELECT r.file_path, r.line_no, r.station_id, r.obs_date, s.name, s.latitude, s.longitude,
       s.altitude
FROM readings r JOIN stations s USING (station_id)
"""

LINE_QUARANTINE_SQL = f"""WITH {STATION_LINES_CTE}, {CURRENT_LINES_CTE},
typed AS (
  SELECT file_path, line_no, line, string_split(line, ',') AS f,
         starts_with(line, ',') AND NOT starts_with(line, ',"Date') AS data,
         {PATH_STATION} AS station_id
  FROM cur
),
parsed AS (
  SELECT t.*, s.station_id IS NOT NULL AS known,
         {integer("string_split(f[2], '-')[2]", 'INTEGER')} AS month,
         {", ".join(f"{dec(f'f[{i + 1}]')} AS {name}" for name, i in READING_FIELDS.items())}
  FROM typed t LEFT JOIN stations s USING (station_id)
)
SELECT file_path, line_no, line, reason FROM (
  SELECT *, CASE
    WHEN NOT data THEN 'not_data'
    WHEN len(f) < 22 THEN 'short'
    WHEN NOT known THEN 'unknown_station'
    WHEN month IS NULL OR month < 1 THEN 'bad_month'
    WHEN NOT ((temp_min IS NOT NULL AND temp_max IS NOT NULL AND temp_9am IS NOT NULL
               AND temp_3pm IS NOT NULL)
              OR (pressure_9am IS NOT NULL AND pressure_3pm IS NOT NULL)
              OR (humidity_9am IS NOT NULL AND humidity_3pm IS NOT NULL)) THEN 'incomplete'
  END AS reason FROM parsed
) WHERE reason IS NOT NULL
"""

OBSERVATION_PROFILE_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT measure, hour, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM obs GROUP BY measure, hour
"""

STATION_COVERAGE_SQL = f"""WITH {STATION_LINES_CTE}, {READINGS_CTE},
per AS (
  SELECT station_id, count(*) AS n_lines, count(*) FILTER (WHERE t_ok) AS nt,
         count(*) FILTER (WHERE p_ok) AS np, count(*) FILTER (WHERE h_ok) AS nh
  FROM flags GROUP BY station_id
),
grid AS (
  SELECT s.station_id, m.measure, m.per_day
  FROM stations s, (VALUES ('temperature', 4), ('pressure', 2), ('humidity', 2)) m(measure, per_day)
)
SELECT g.station_id, g.measure, coalesce(p.n_lines, 0) AS n_lines,
       coalesce(CASE g.measure WHEN 'temperature' THEN p.nt WHEN 'pressure' THEN p.np
                ELSE p.nh END, 0) AS n_complete,
       coalesce(CASE g.measure WHEN 'temperature' THEN p.nt WHEN 'pressure' THEN p.np
                ELSE p.nh END, 0) * g.per_day AS n_observations
FROM grid g LEFT JOIN per p USING (station_id)
"""

MONTHLY_MEANS_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT station_id, measure, strftime(obs_date, '%Y-%m') AS year_month, hour,
       count(*) AS n_rows, avg(value) AS mean_value
FROM obs WHERE obs_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

LABELED_FEATURES_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT measure, [CAST(month AS DOUBLE), CAST(hour AS DOUBLE), latitude, longitude,
                 CAST(altitude AS DOUBLE)] AS features, value AS label
FROM obs
"""

SCALER_FIT_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT measure, feature, avg(x) AS mean, coalesce(stddev_samp(x), 0.0) AS std
FROM (SELECT measure, unnest(['month', 'hour', 'latitude', 'longitude', 'altitude']) AS feature,
             unnest([CAST(month AS DOUBLE), CAST(hour AS DOUBLE), latitude, longitude,
                     CAST(altitude AS DOUBLE)]) AS x
      FROM obs)
GROUP BY measure, feature
"""

SCALER_TRANSFORM_SQL = f"""WITH {OBSERVATIONS_CTE},
st AS (
  SELECT measure, {", ".join(f"avg({f}) AS m_{f}, coalesce(stddev_samp({f}), 0.0) AS s_{f}"
                             for f in FEATURES)}
  FROM obs GROUP BY measure
)
SELECT o.station_id, o.obs_date, o.measure, o.hour,
       {", ".join(f"CASE WHEN st.s_{f} = 0 THEN 0.0 ELSE (o.{f} - st.m_{f}) / st.s_{f} END AS z_{f}"
                  for f in FEATURES)},
       o.value AS label
FROM obs o JOIN st USING (measure)
"""

LINEAR_FIT_SQL = f"""WITH RECURSIVE {OBS_FIT_CTE}
SELECT measure, n_rows, intercept, {", ".join(f"w_{f}" for f in FEATURES)} FROM fresh_coef
"""

FIT_QUALITY_SQL = f"""WITH RECURSIVE {OBS_FIT_CTE},
r AS (SELECT o.measure, o.value, o.value - {predict('c')} AS e
      FROM obs o JOIN fresh_coef c USING (measure))
SELECT measure, count(*) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       1 - sum(e * e) / (var_pop(value) * count(*)) AS r2
FROM r GROUP BY measure
"""

STATION_RESIDUALS_SQL = f"""WITH RECURSIVE {OBS_FIT_CTE},
r AS (SELECT o.station_id, o.measure, o.value - {predict('c')} AS e
      FROM obs o JOIN fresh_coef c USING (measure))
SELECT station_id, measure, count(*) AS n_rows, avg(e) AS mean_residual,
       sqrt(avg(e * e)) AS rmse
FROM r GROUP BY station_id, measure
"""

ARCHIVE_FIT_CTE = ARCHIVE_LINES_CTE + "," + ols_cte("archive_obs", "old")

ARCHIVE_MODELS_SQL = f"""WITH RECURSIVE {ARCHIVE_FIT_CTE}
SELECT measure, n_rows, intercept, {", ".join(f"w_{f}" for f in FEATURES)} FROM old_coef
"""

ARCHIVE_BACKTEST_SQL = f"""WITH RECURSIVE {OBSERVATIONS_CTE}, {ARCHIVE_FIT_CTE},
r AS (SELECT o.measure, {predict('c')} - o.value AS e
      FROM obs o JOIN old_coef c USING (measure))
SELECT measure, count(*) AS n_rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(e) AS bias
FROM r GROUP BY measure
"""

GRID_CTE = """
grid AS (
  SELECT s.station_id, s.latitude, s.longitude, s.altitude, m.month, h.hour
  FROM stations s, range(1, 13) m(month), range(0, 24) h(hour)
)"""

MODEL_DRIFT_SQL = f"""WITH RECURSIVE {OBS_FIT_CTE}, {ARCHIVE_FIT_CTE}, {GRID_CTE},
d AS (
  SELECT f.measure, {predict('f')} - {predict('o')} AS diff
  FROM grid, fresh_coef f JOIN old_coef o USING (measure)
)
SELECT measure, count(*) AS n_points, avg(diff) AS mean_diff, avg(abs(diff)) AS mean_abs_diff,
       max(abs(diff)) AS max_abs_diff
FROM d GROUP BY measure
"""


def condition_sql(t: str, h: str, hour: str) -> str:
    return (f"CASE WHEN {t} IS NULL OR {h} IS NULL THEN NULL "
            f"WHEN {t} <= 7 AND {h} >= 80 THEN 'Snow' "
            f"WHEN {t} > 7 AND {t} <= 11 AND {h} >= 70 THEN 'Rain' "
            f"WHEN {hour} <= 6 OR {hour} >= 18 THEN 'Rain' ELSE 'Sunny' END")


def rounded(x: str, d: int) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {d}) AS VARCHAR)"


REQUEST_ROWS_CTE = """
req AS (SELECT DISTINCT ON (request_id) request_id, station_id, ts FROM score_requests
        ORDER BY request_id),
req_class AS (
  SELECT r.*, s.name, s.latitude, s.longitude, s.altitude,
         CASE WHEN r.ts IS NULL THEN 'no_time'
              WHEN s.station_id IS NULL THEN 'unknown_station' END AS reason
  FROM req r LEFT JOIN stations s USING (station_id)
),
feat AS (
  SELECT request_id, station_id, ts, name, latitude, longitude, altitude,
         CAST(month(timezone('Australia/Sydney', ts)) AS INTEGER) AS month,
         CAST(hour(timezone('Australia/Sydney', ts)) AS INTEGER) AS hour
  FROM req_class WHERE reason IS NULL
)"""

REQUESTS_CTE = STATION_LINES_CTE + "," + REQUEST_ROWS_CTE

SCORED_CTE = f"""{OBS_FIT_CTE}, {REQUEST_ROWS_CTE},
pred AS (
  SELECT feat.*, {predict('ct')} AS temperature, {predict('cp')} AS pressure,
         {predict('ch')} AS humidity
  FROM feat,
       (SELECT * FROM fresh_coef WHERE measure = 'temperature') ct,
       (SELECT * FROM fresh_coef WHERE measure = 'pressure') cp,
       (SELECT * FROM fresh_coef WHERE measure = 'humidity') ch
),
scored AS (
  SELECT *, {condition_sql('temperature', 'humidity', 'hour')} AS condition FROM pred
),
report AS (
  SELECT *, name || '|' || CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) || '|'
            || strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%MZ') || '|' || condition || '|'
            || {rounded('temperature', 2)} || '|' || {rounded('pressure', 1)} || '|'
            || {rounded('humidity', 0)} AS line
  FROM scored
)"""

REQUEST_VALIDATION_SQL = f"""WITH {REQUESTS_CTE}
SELECT request_id, station_id, ts, reason FROM req_class WHERE reason IS NOT NULL
"""

REQUEST_FEATURES_SQL = f"""WITH {REQUESTS_CTE}
SELECT request_id, station_id, ts, month, hour, latitude, longitude, altitude FROM feat
"""

TOP_REQUESTED_STATIONS_SQL = f"""WITH {REQUESTS_CTE},
c AS (SELECT station_id, any_value(name) AS name, count(*) AS n_requests FROM feat
      GROUP BY station_id)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, station_id) AS INTEGER) AS rank,
       station_id, name, n_requests
FROM c QUALIFY rank <= 10
"""

BATCH_PREDICT_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT request_id, temperature, pressure, humidity FROM report
"""

REQUEST_TEMPERATURE_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT request_id, temperature FROM report
"""

CLASSIFY_CONDITIONS_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT request_id, hour, temperature, humidity, condition FROM report
"""

FORMAT_REPORT_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT request_id, line FROM report
"""

WEATHER_REPORT_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT request_id, station_id, ts, temperature, pressure, humidity, condition, line FROM report
"""

PREDICTION_RANGE_CHECK_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT count(*) AS n_requests, count(*) FILTER (WHERE humidity < 0) AS n_humidity_low,
       count(*) FILTER (WHERE humidity > 100) AS n_humidity_high,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       min(pressure) AS min_pressure, max(pressure) AS max_pressure
FROM report
"""

CONDITION_COUNTS_SQL = f"""WITH RECURSIVE {SCORED_CTE}
SELECT station_id, condition, count(*) AS n_requests FROM report GROUP BY 1, 2
"""

PREDICTION_GRID_SQL = f"""WITH RECURSIVE {OBS_FIT_CTE}, {GRID_CTE},
p AS (
  SELECT grid.station_id, CAST(grid.month AS INTEGER) AS month,
         CAST(grid.hour AS INTEGER) AS hour,
         {predict('ct')} AS temperature, {predict('cp')} AS pressure,
         {predict('ch')} AS humidity
  FROM grid,
       (SELECT * FROM fresh_coef WHERE measure = 'temperature') ct,
       (SELECT * FROM fresh_coef WHERE measure = 'pressure') cp,
       (SELECT * FROM fresh_coef WHERE measure = 'humidity') ch
)
SELECT station_id, month, hour, temperature, pressure, humidity,
       {condition_sql('temperature', 'humidity', 'hour')} AS condition
FROM p
"""

STATION_MONTH_ANOMALIES_SQL = f"""WITH RECURSIVE {OBS_FIT_CTE},
r AS (SELECT o.station_id, o.measure, strftime(o.obs_date, '%Y-%m') AS year_month,
             o.value - {predict('c')} AS e
      FROM obs o JOIN fresh_coef c USING (measure) WHERE o.obs_date IS NOT NULL),
m AS (SELECT station_id, measure, year_month, count(*) AS n_rows, avg(e) AS mean_residual,
             sum(e * e) AS sse
      FROM r GROUP BY 1, 2, 3),
s AS (SELECT station_id, measure, sqrt(sum(sse) / sum(n_rows)) AS station_rmse
      FROM m GROUP BY 1, 2)
SELECT station_id, measure, year_month, n_rows, mean_residual, station_rmse,
       CASE WHEN station_rmse > 0 THEN mean_residual / (station_rmse / sqrt(n_rows)) END
         AS anomaly_score
FROM m JOIN s USING (station_id, measure)
"""
