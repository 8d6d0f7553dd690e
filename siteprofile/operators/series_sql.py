"""Plain SQL statements of the series, site and audit jobs, over the tables as views.

Used by the tests, which run them in DuckDB against the same Parquet tables.
"""

# Readings whose text names a valid UTC hour, with the hour as an integer index.
_HOURS = """
hrs AS (
  SELECT w.*,
         CAST(date_diff('day', DATE '1970-01-01', CAST(try_strptime(substr(w.timestamp_utc, 1, 10), '%Y-%m-%d') AS DATE)) AS BIGINT) * 24
           + CAST(substr(w.timestamp_utc, 12, 2) AS BIGINT) AS hour
  FROM weather_hourly w
  WHERE regexp_full_match(w.timestamp_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):00(:00)?')
    AND try_strptime(substr(w.timestamp_utc, 1, 10), '%Y-%m-%d') IS NOT NULL
),
series AS (
  SELECT * FROM (
    SELECT hrs.*, row_number() OVER (PARTITION BY location_id, hour ORDER BY id) AS rn FROM hrs
  ) WHERE rn = 1
)
"""


def _text(h: str) -> str:
    return f"strftime(TIMESTAMP '1970-01-01' + to_hours(CAST({h} AS BIGINT)), '%Y-%m-%dT%H:00')"


DATA_COMPLETENESS_SQL = f"""
WITH {_HOURS},
per_hour AS (
  SELECT location_id, hour, max(CASE WHEN solar_rad_wm2 IS NOT NULL THEN 1 ELSE 0 END) AS hs,
         max(CASE WHEN wind_speed_ms IS NOT NULL THEN 1 ELSE 0 END) AS hw
  FROM hrs GROUP BY location_id, hour
)
SELECT location_id, {_text('min(hour)')} AS first_hour, {_text('max(hour)')} AS last_hour,
       count(*) AS present, max(hour) - min(hour) + 1 AS expected,
       max(hour) - min(hour) + 1 - count(*) AS missing,
       count(*) / (max(hour) - min(hour) + 1) AS completeness,
       CAST(sum(hs) AS BIGINT) AS solar_present, CAST(sum(hw) AS BIGINT) AS wind_present
FROM per_hour GROUP BY location_id
"""

HOURLY_GAPS_SQL = f"""
WITH {_HOURS},
h AS (SELECT DISTINCT location_id, hour FROM hrs),
n AS (SELECT location_id, hour, lead(hour) OVER (PARTITION BY location_id ORDER BY hour) AS nxt FROM h)
SELECT location_id, {_text('hour + 1')} AS gap_start, {_text('nxt - 1')} AS gap_end, nxt - hour - 1 AS gap_hours
FROM n WHERE nxt - hour > 1
"""

MEASURE_OUTAGES_SQL = f"""
WITH {_HOURS},
m AS (
  SELECT location_id, 'temperature_c' AS measure, hour, temperature_c AS v FROM series
  UNION ALL SELECT location_id, 'wind_speed_ms', hour, wind_speed_ms FROM series
  UNION ALL SELECT location_id, 'solar_rad_wm2', hour, solar_rad_wm2 FROM series
),
g AS (
  SELECT location_id, measure, hour,
         hour - row_number() OVER (PARTITION BY location_id, measure ORDER BY hour) AS grp
  FROM m WHERE v IS NULL
)
SELECT location_id, measure, {_text('min(hour)')} AS start_hour, {_text('max(hour)')} AS end_hour, count(*) AS hours
FROM g GROUP BY location_id, measure, grp HAVING count(*) >= 6
"""

WIND_LULLS_SQL = f"""
WITH {_HOURS},
g AS (
  SELECT location_id, hour, hour - row_number() OVER (PARTITION BY location_id ORDER BY hour) AS grp
  FROM series WHERE wind_speed_ms IS NOT NULL AND wind_speed_ms < 10
),
runs AS (SELECT location_id, min(hour) AS s, max(hour) AS e, count(*) AS hours FROM g GROUP BY location_id, grp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY hours DESC, s) AS rk,
         count(*) OVER (PARTITION BY location_id) AS n_lulls,
         sum(hours) OVER (PARTITION BY location_id) AS lull_hours
  FROM runs
)
SELECT location_id, {_text('s')} AS start_hour, {_text('e')} AS end_hour, hours, n_lulls, CAST(lull_hours AS BIGINT) AS lull_hours
FROM ranked WHERE rk = 1
"""

_WIND_PAIRS = """
pairs AS (
  SELECT b.location_id, b.hour, a.wind_speed_ms AS wind_before, b.wind_speed_ms AS wind_after
  FROM series a JOIN series b ON a.location_id = b.location_id AND a.hour = b.hour - 1
  WHERE a.wind_speed_ms IS NOT NULL AND b.wind_speed_ms IS NOT NULL
)
"""

WIND_RAMP_EVENTS_SQL = f"""
WITH {_HOURS}, {_WIND_PAIRS}
SELECT location_id, {_text('hour')} AS hour, wind_before, wind_after, wind_after - wind_before AS delta,
       CASE WHEN wind_after - wind_before > 0 THEN 'up' ELSE 'down' END AS direction
FROM pairs WHERE abs(wind_after - wind_before) >= 15
"""

PERSISTENCE_FORECAST_ERROR_SQL = f"""
WITH {_HOURS}, {_WIND_PAIRS}
SELECT location_id, count(*) AS n_pairs, avg(abs(wind_after - wind_before)) AS mae,
       sqrt(avg((wind_after - wind_before) * (wind_after - wind_before))) AS rmse,
       avg(wind_after - wind_before) AS bias
FROM pairs GROUP BY location_id
"""

INTERPOLATE_SINGLE_GAPS_SQL = f"""
WITH {_HOURS},
m AS (
  SELECT location_id, 'temperature_c' AS measure, hour, temperature_c AS v FROM series
  UNION ALL SELECT location_id, 'wind_speed_ms', hour, wind_speed_ms FROM series
  UNION ALL SELECT location_id, 'solar_rad_wm2', hour, solar_rad_wm2 FROM series
),
cand AS (
  SELECT location_id, measure, hour + 1 AS hour FROM m
  UNION SELECT location_id, measure, hour FROM m WHERE v IS NULL
)
SELECT c.location_id, {_text('c.hour')} AS hour, c.measure, (p.v + n.v) / 2 AS value, cur.hour IS NULL AS row_missing
FROM cand c
JOIN m p ON p.location_id = c.location_id AND p.measure = c.measure AND p.hour = c.hour - 1 AND p.v IS NOT NULL
JOIN m n ON n.location_id = c.location_id AND n.measure = c.measure AND n.hour = c.hour + 1 AND n.v IS NOT NULL
LEFT JOIN m cur ON cur.location_id = c.location_id AND cur.measure = c.measure AND cur.hour = c.hour
WHERE cur.hour IS NULL OR cur.v IS NULL
"""

ROLLING_24H_WIND_SQL = f"""
WITH {_HOURS}
SELECT id, location_id, {_text('hour')} AS hour,
       count(wind_speed_ms) OVER w AS n_window, avg(wind_speed_ms) OVER w AS avg_wind_24h
FROM hrs
WINDOW w AS (PARTITION BY location_id ORDER BY hour RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

TOP_WIND_HOURS_PER_SITE_SQL = """
SELECT location_id, CAST(rk AS INTEGER) AS rank, id, timestamp_utc, wind_speed_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY wind_speed_ms DESC, timestamp_utc, id) AS rk
  FROM weather_hourly WHERE wind_speed_ms IS NOT NULL
) WHERE rk <= 3
"""

DAILY_SUMMARY_SQL = """
SELECT w.location_id, any_value(l.name) AS name, substr(w.timestamp_utc, 1, 10) AS date, count(*) AS n_readings,
       min(w.temperature_c) AS min_temperature_c, max(w.temperature_c) AS max_temperature_c,
       avg(w.wind_speed_ms) AS avg_wind_ms, max(w.wind_speed_ms) AS max_wind_ms,
       sum(w.solar_rad_wm2) / 1000 AS solar_kwh_m2
FROM weather_hourly w LEFT JOIN locations l ON l.id = w.location_id
GROUP BY w.location_id, date
"""

RANGE_CHECK_READINGS_SQL = """
SELECT id, location_id, timestamp_utc, 'temperature' AS "check", temperature_c AS value FROM weather_hourly
  WHERE temperature_c < -90 OR temperature_c > 60
UNION ALL SELECT id, location_id, timestamp_utc, 'wind', wind_speed_ms FROM weather_hourly
  WHERE wind_speed_ms < 0 OR wind_speed_ms > 400
UNION ALL SELECT id, location_id, timestamp_utc, 'solar', solar_rad_wm2 FROM weather_hourly
  WHERE solar_rad_wm2 < 0 OR solar_rad_wm2 > 1400
UNION ALL SELECT id, location_id, timestamp_utc, 'timestamp', NULL FROM weather_hourly
  WHERE NOT coalesce(regexp_matches(timestamp_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])')
                     AND try_strptime(substr(timestamp_utc, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
"""

TIMESTAMP_FORMAT_AUDIT_SQL = """
WITH named AS (
  SELECT *, substr(timestamp_utc, 1, 13) AS h FROM weather_hourly
  WHERE regexp_full_match(substr(timestamp_utc, 1, 13), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}')
    AND substr(timestamp_utc, 14) IN ('', ':00', ':00:00')
)
SELECT location_id, h AS hour, count(*) AS n_rows, list_sort(list(DISTINCT timestamp_utc)) AS texts,
       count(DISTINCT (coalesce(CAST(temperature_c AS VARCHAR), 'null'), coalesce(CAST(wind_speed_ms AS VARCHAR), 'null'),
                       coalesce(CAST(solar_rad_wm2 AS VARCHAR), 'null'))) > 1 AS values_differ
FROM named GROUP BY location_id, h HAVING count(*) >= 2
"""

SITE_LIST_VALIDATE_SQL = """
SELECT seq, name, latitude, longitude,
       CASE WHEN name IS NULL THEN 'name' WHEN latitude IS NULL THEN 'latitude' ELSE 'longitude' END AS missing
FROM sites WHERE name IS NULL OR latitude IS NULL OR longitude IS NULL
"""

SITE_LOOKUP_SQL = """
SELECT s.seq, min(l.id) AS location_id
FROM sites s LEFT JOIN locations l ON l.name = s.name AND l.latitude = s.latitude AND l.longitude = s.longitude
GROUP BY s.seq
"""

NAME_VARIANTS_SQL = """
WITH c AS (
  SELECT name, lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS canonical FROM sites WHERE name IS NOT NULL
)
SELECT canonical, list_sort(list(DISTINCT name)) AS variants, count(*) AS n_listings
FROM c GROUP BY canonical HAVING count(DISTINCT name) >= 2
"""

NEAR_DUPLICATE_SITES_SQL = """
SELECT a.seq AS seq_a, b.seq AS seq_b, a.name, a.latitude AS latitude_a, a.longitude AS longitude_a,
       b.latitude AS latitude_b, b.longitude AS longitude_b
FROM sites a JOIN sites b ON a.name = b.name AND a.seq < b.seq
WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
  AND abs(a.latitude - b.latitude) <= 0.001 AND abs(a.longitude - b.longitude) <= 0.001
  AND NOT (a.latitude = b.latitude AND a.longitude = b.longitude)
"""

DUPLICATE_RESPONSE_AUDIT_SQL = """
WITH c AS (SELECT seq, count(*) AS copies FROM responses GROUP BY seq HAVING count(*) >= 2),
d AS (SELECT seq, count(*) AS n FROM (SELECT DISTINCT * FROM responses) GROUP BY seq)
SELECT c.seq, c.copies, d.n = 1 AS identical FROM c JOIN d USING (seq)
"""

_DISTINCT_RESPONSES = "(SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq)"

REFETCH_AUDIT_SQL = f"""
SELECT name, latitude, longitude, start_date, end_date, count(*) AS fetches, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE status = 200) AS ok_fetches, count(DISTINCT body) AS bodies
FROM {_DISTINCT_RESPONSES}
GROUP BY name, latitude, longitude, start_date, end_date HAVING count(*) >= 2
"""

SITE_FETCH_HISTORY_SQL = f"""
SELECT name, latitude, longitude, count(*) AS n_fetches, count(*) FILTER (WHERE status = 200) AS n_ok,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       min(start_date) FILTER (WHERE status = 200) AS first_date,
       max(end_date) FILTER (WHERE status = 200) AS last_date,
       count(DISTINCT run_id) AS n_runs
FROM {_DISTINCT_RESPONSES}
GROUP BY name, latitude, longitude
"""

SITES_PER_DAY_EXACT_SQL = """
WITH w AS (
  SELECT DISTINCT name, latitude, longitude, CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e
  FROM responses WHERE status = 200
),
d AS (SELECT name, latitude, longitude, unnest(generate_series(s, e, INTERVAL 1 DAY)) AS day FROM w)
SELECT strftime(day, '%Y-%m-%d') AS date, count(DISTINCT (name, latitude, longitude)) AS n_sites FROM d GROUP BY date
"""

SOLAR_CLEARNESS_INDEX_SQL = f"""
WITH {_HOURS},
d AS (
  SELECT location_id, hour // 24 AS day, count(solar_rad_wm2) AS n_solar_hours, sum(solar_rad_wm2) / 1000 AS solar_kwh_m2
  FROM series GROUP BY location_id, day
),
g AS (
  SELECT d.*, l.name, l.latitude, DATE '1970-01-01' + CAST(d.day AS INTEGER) AS dt,
         radians(l.latitude) AS phi,
         radians(23.45 * sin(2 * pi() * (284 + dayofyear(DATE '1970-01-01' + CAST(d.day AS INTEGER))) / 365)) AS decl,
         CAST(dayofyear(DATE '1970-01-01' + CAST(d.day AS INTEGER)) AS DOUBLE) AS n
  FROM d JOIN locations l ON l.id = d.location_id
),
h AS (
  SELECT *, acos(least(greatest(-tan(phi) * tan(decl), -1.0), 1.0)) AS ws FROM g
),
e AS (
  SELECT *, 24 / pi() * 1367.0 / 1000 * (1 + 0.033 * cos(2 * pi() * n / 365))
            * (cos(phi) * cos(decl) * sin(ws) + ws * sin(phi) * sin(decl)) AS h0
  FROM h
)
SELECT location_id, name, strftime(dt, '%Y-%m-%d') AS date, n_solar_hours, solar_kwh_m2, h0 AS extraterrestrial_kwh_m2,
       CASE WHEN n_solar_hours = 24 AND h0 > 0 THEN solar_kwh_m2 / h0 END AS clearness_index
FROM e
"""
