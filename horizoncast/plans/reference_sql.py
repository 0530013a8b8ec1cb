"""DuckDB SQL stating what several jobs return, over the landed tables as views.

The statements are written independently of the Spark code (plain CTEs,
whole-series windows) and serve as the tests' second opinion. Shared CTEs:

* ``aq_rows`` / ``w_rows``: valid payloads flattened, NaN to NULL;
* ``S``: stitched air quality (archive over live, newest fetch, highest id);
* ``W``: stitched weather (archive over forecast, then newest);
* ``G``: ``S`` on every hour of each station's span; ``WG`` the same for ``W``;
* ``J``: ``S`` full-joined with ``W`` on every hour of the joint span.
"""

from __future__ import annotations

from horizoncast import spec

_AQ_ARRAYS = {
    "aqi": "us_aqi", "pm25": "pm2_5", "pm10": "pm10", "o3": "ozone",
    "no2": "nitrogen_dioxide", "so2": "sulphur_dioxide", "co": "carbon_monoxide",
}
_W_COLS = ["temperature_2m", "relative_humidity_2m", "surface_pressure", "wind_speed_10m",
           "wind_direction_10m", "precipitation", "dew_point_2m", "boundary_layer_height", "cloud_cover"]
AQ = ", ".join(_AQ_ARRAYS)
WX = ", ".join(_W_COLS)


def _valid(arrays) -> str:
    checks = " AND ".join(f"(hourly.{a} IS NULL OR len(hourly.{a}) = len(hourly.time))" for a in arrays)
    return f"hourly IS NOT NULL AND hourly.time IS NOT NULL AND {checks}"


def _elements(pairs) -> str:
    return ", ".join(
        f"CASE WHEN isnan(hourly.{src}[i]) THEN NULL ELSE hourly.{src}[i] END AS {name}" for name, src in pairs
    )


_FLAT = f"""
aq_pos AS (
  SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i FROM aq_payloads WHERE {_valid(_AQ_ARRAYS.values())}
), aq_rows AS (
  SELECT payload_id, station_id, source, fetched_at, request_start,
         try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS observed_at, {_elements(_AQ_ARRAYS.items())}
  FROM aq_pos
), aq_obs AS (
  SELECT * FROM aq_rows WHERE observed_at IS NOT NULL
    AND NOT (source = 'live' AND observed_at > date_trunc('hour', fetched_at))
), S AS (
  SELECT station_id, observed_at, source, payload_id, {AQ} FROM aq_obs
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at
                             ORDER BY (source = 'archive') DESC, fetched_at DESC, payload_id DESC) = 1
), G AS (
  SELECT h.station_id, h.observed_at, s.observed_at IS NOT NULL AS observed, {", ".join("s." + c for c in _AQ_ARRAYS)}
  FROM (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS observed_at
        FROM (SELECT station_id, min(observed_at) lo, max(observed_at) hi FROM S GROUP BY 1)) h
  LEFT JOIN S s ON s.station_id = h.station_id AND s.observed_at = h.observed_at
)"""

_WEATHER = f"""
w_pos AS (
  SELECT *, unnest(range(1, len(hourly.time) + 1)) AS i FROM weather_payloads WHERE {_valid(_W_COLS)}
), w_rows AS (
  SELECT payload_id, station_id, source, fetched_at,
         try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS observed_at, {_elements((c, c) for c in _W_COLS)}
  FROM w_pos
), W AS (
  SELECT station_id, observed_at, source, payload_id, {WX} FROM w_rows WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at
                             ORDER BY (source = 'archive') DESC, fetched_at DESC, payload_id DESC) = 1
), WG AS (
  SELECT h.station_id, h.observed_at, {", ".join("w." + c for c in _W_COLS)}
  FROM (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS observed_at
        FROM (SELECT station_id, min(observed_at) lo, max(observed_at) hi FROM W GROUP BY 1)) h
  LEFT JOIN W w ON w.station_id = h.station_id AND w.observed_at = h.observed_at
), SW AS (
  SELECT coalesce(s.station_id, w.station_id) AS station_id, coalesce(s.observed_at, w.observed_at) AS observed_at,
         {", ".join("s." + c for c in _AQ_ARRAYS)}, {", ".join("w." + c for c in _W_COLS)}
  FROM S s FULL JOIN W w ON s.station_id = w.station_id AND s.observed_at = w.observed_at
), J AS (
  SELECT h.station_id, h.observed_at, {", ".join("x." + c for c in [*_AQ_ARRAYS, *_W_COLS])}
  FROM (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS observed_at
        FROM (SELECT station_id, min(observed_at) lo, max(observed_at) hi FROM SW GROUP BY 1)) h
  LEFT JOIN SW x ON x.station_id = h.station_id AND x.observed_at = h.observed_at
)"""

_BAND = """CASE WHEN {x} >= 0 AND {x} <= 50 THEN 'Good' WHEN {x} >= 51 AND {x} <= 100 THEN 'Moderate'
  WHEN {x} >= 101 AND {x} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {x} >= 151 AND {x} <= 200 THEN 'Unhealthy'
  WHEN {x} >= 201 AND {x} <= 300 THEN 'Very Unhealthy' WHEN {x} >= 301 THEN 'Hazardous' ELSE 'Unknown' END"""


def band(x: str) -> str:
    return _BAND.format(x=x)


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_W = "OVER (PARTITION BY station_id ORDER BY observed_at"

AQ_STITCH = _with(_FLAT) + " SELECT * FROM S"
WEATHER_STITCH = _with(_WEATHER) + " SELECT * FROM W"
HOURLY_GRID = _with(_FLAT) + " SELECT * FROM G"
AQ_WEATHER_JOIN = _with(_FLAT, _WEATHER) + " SELECT * FROM J"

AQ_PAYLOAD_FLATTEN = _with(_FLAT) + """
SELECT DISTINCT payload_id, station_id, source, fetched_at, observed_at, aqi, pm25, pm10, o3, no2, so2, co,
       (source = 'live' AND observed_at > date_trunc('hour', fetched_at)) AS is_forecast
FROM aq_rows WHERE observed_at IS NOT NULL"""

WEATHER_PAYLOAD_FLATTEN = _with(_WEATHER) + f"""
SELECT DISTINCT payload_id, station_id, source, fetched_at, observed_at,
       CAST(date_diff('hour', date_trunc('hour', fetched_at), observed_at) AS INTEGER) AS lead_hours, {WX}
FROM w_rows WHERE observed_at IS NOT NULL"""

AQ_ARCHIVE_CHUNK_UNION = _with(_FLAT) + f"""
SELECT station_id, observed_at, payload_id, {AQ} FROM aq_rows
WHERE source = 'archive' AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY request_start, fetched_at, payload_id) = 1"""

AQ_STORE_UPSERT = _with(_FLAT) + f"""
SELECT station_id, observed_at, payload_id, {AQ} FROM aq_obs
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at DESC, payload_id DESC) = 1"""

STORE_REPLICA_CHOICE = _with(_FLAT) + f""", latest AS (
  SELECT * FROM aq_obs
  QUALIFY row_number() OVER (PARTITION BY source, station_id, observed_at ORDER BY fetched_at DESC, payload_id DESC) = 1
), counts AS (
  SELECT station_id, count(*) FILTER (WHERE source = 'archive') np, count(*) FILTER (WHERE source = 'live') nm
  FROM latest GROUP BY 1
)
SELECT l.station_id, l.observed_at, CASE WHEN l.source = 'archive' THEN 'primary' ELSE 'mirror' END AS replica,
       {", ".join("l." + c for c in _AQ_ARRAYS)}
FROM latest l JOIN counts c USING (station_id)
WHERE (c.np >= c.nm AND l.source = 'archive') OR (c.np < c.nm AND l.source = 'live')"""

STORE_INCREMENTAL_SYNC = _with(_FLAT) + f""", tgt AS (
  SELECT station_id, observed_at, {AQ} FROM aq_rows WHERE source = 'archive' AND observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY request_start, fetched_at, payload_id) = 1
), src AS (SELECT station_id, observed_at, {AQ} FROM S WHERE observed_at >= TIMESTAMP '2024-12-01 00:00:00')
SELECT * FROM src
UNION ALL
SELECT t.* FROM tgt t ANTI JOIN src s ON s.station_id = t.station_id AND s.observed_at = t.observed_at"""

GAP_FILL = _with(_FLAT) + ", marks AS (SELECT G.*, " + ", ".join(
    f"""last_value({c} IGNORE NULLS) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv_{c},
  last_value(CASE WHEN {c} IS NOT NULL THEN observed_at END IGNORE NULLS) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt_{c},
  first_value({c} IGNORE NULLS) {_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nv_{c},
  first_value(CASE WHEN {c} IS NOT NULL THEN observed_at END IGNORE NULLS) {_W} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt_{c}"""
    for c in _AQ_ARRAYS
) + " FROM G), filled AS (SELECT station_id, observed_at, " + ", ".join(
    f"""CASE WHEN {c} IS NOT NULL THEN {c}
  WHEN nt_{c} IS NOT NULL AND pt_{c} IS NOT NULL AND date_diff('hour', pt_{c}, observed_at) <= 3
  THEN pv_{c} + (nv_{c} - pv_{c}) * date_diff('hour', pt_{c}, observed_at) / date_diff('hour', pt_{c}, nt_{c}) END AS {c},
  ({c} IS NULL) AS was_{c}"""
    for c in _AQ_ARRAYS
) + f""" FROM marks)
SELECT station_id, observed_at, {AQ},
  CAST({" + ".join(f"CAST(was_{c} AND {c} IS NOT NULL AS INTEGER)" for c in _AQ_ARRAYS)} AS INTEGER) AS filled_count
FROM filled"""

AQI_LAG_FEATURES = _with(_FLAT) + " SELECT station_id, observed_at, aqi, " + ", ".join(
    f"lag(aqi, {n}) {_W}) AS aqi_lag_{n}h" for n in (1, 2, 3, 6, 12, 24, 48, 72)
) + f", lag(aqi, 168) {_W}) AS aqi_lag_168h_same_hour FROM G"

AQI_CHANGE_RATES = _with(_FLAT) + " SELECT station_id, observed_at, " + ", ".join(
    f"aqi - lag(aqi, {n}) {_W}) AS aqi_change_rate_{n}h" for n in (1, 3, 24)
) + " FROM G"


def _roll(agg: str, x: str, lo: int, hi: int, m: int) -> str:
    frame = f"{_W} ROWS BETWEEN {lo} PRECEDING AND {hi}"
    return f"CASE WHEN count({x}) {frame}) >= {m} THEN {agg}({x}) {frame}) END"


AQI_ROLLING_STATS = _with(_FLAT) + ", wide AS (SELECT station_id, observed_at, aqi, " + ", ".join(
    f"{_roll(a, 'aqi', n - 1, 'CURRENT ROW', max(2, n // 2))} AS {a}_{n}"
    for n in (3, 6, 24, 72, 168) for a in ("avg", "stddev_samp", "max", "min")
) + f", aqi - {_roll('avg', 'aqi', 23, 'CURRENT ROW', 12)} AS vs FROM G) " + " UNION ALL ".join(
    f"SELECT station_id, observed_at, {n} AS window_h, avg_{n} AS mean_aqi, stddev_samp_{n} AS std_aqi, "
    f"max_{n} AS max_aqi, min_{n} AS min_aqi, vs AS vs_24h_mean FROM wide"
    for n in (3, 6, 24, 72, 168)
)

POLLUTANT_ROLLING_MEANS = _with(_FLAT) + " SELECT station_id, observed_at, " + ", ".join(
    f"{_roll('avg', p, 23, 'CURRENT ROW', 6)} AS {p}_rolling_mean_24h" for p in ("pm25", "pm10", "o3", "no2", "so2", "co")
) + " FROM G"

WEATHER_CONTEXT = _with(_WEATHER) + f""" SELECT station_id, observed_at,
  sin(radians(wind_direction_10m)) AS wind_dir_sin, cos(radians(wind_direction_10m)) AS wind_dir_cos,
  {_roll('avg', 'wind_speed_10m', 23, 'CURRENT ROW', 6)} AS wind_speed_10m_rolling_mean_24h,
  {_roll('avg', 'boundary_layer_height', 23, 'CURRENT ROW', 6)} AS boundary_layer_height_rolling_mean_24h,
  {_roll('avg', 'temperature_2m', 23, 'CURRENT ROW', 6)} AS temperature_2m_rolling_mean_24h,
  {_roll('sum', 'precipitation', 23, 'CURRENT ROW', 6)} AS precip_sum_24h,
  boundary_layer_height * wind_speed_10m AS ventilation_index
FROM WG"""

_LEAD_VARS = [c for c in _W_COLS if c != "wind_direction_10m"]

COVARIATE_LEADS = _with(_WEATHER) + ", hz AS (SELECT unnest([24, 48, 72]) AS horizon_h) SELECT WG.station_id, WG.observed_at, CAST(horizon_h AS INTEGER) AS horizon_h, " + ", ".join(
    f"fc.{v} AS fc_{v}, fc.{v} - WG.{v} AS fc_{v}_delta" for v in _LEAD_VARS
) + """, sin(radians(fc.wind_direction_10m)) AS fc_wind_dir_sin, cos(radians(fc.wind_direction_10m)) AS fc_wind_dir_cos,
  fc.boundary_layer_height * fc.wind_speed_10m AS fc_ventilation
FROM WG CROSS JOIN hz LEFT JOIN WG fc ON fc.station_id = WG.station_id
  AND fc.observed_at = WG.observed_at + horizon_h * INTERVAL 1 HOUR"""

TARGET_DAY_WINDOWS = _with(_WEATHER) + f""", r AS (
  SELECT station_id, observed_at,
    {_roll('sum', 'precipitation', 23, 'CURRENT ROW', 6)} AS p, {_roll('min', 'boundary_layer_height', 23, 'CURRENT ROW', 6)} AS b,
    {_roll('avg', 'wind_speed_10m', 23, 'CURRENT ROW', 6)} AS w, {_roll('avg', 'temperature_2m', 23, 'CURRENT ROW', 6)} AS t,
    {_roll('avg', 'relative_humidity_2m', 23, 'CURRENT ROW', 6)} AS h
  FROM WG), hz AS (SELECT unnest([24, 48, 72]) AS horizon_h)
SELECT g.station_id, g.observed_at, horizon_h, r.p AS fc_precipitation_w24_sum, r.b AS fc_boundary_layer_height_w24_min,
  r.w AS fc_wind_speed_10m_w24_mean, r.t AS fc_temperature_2m_w24_mean, r.h AS fc_relative_humidity_2m_w24_mean
FROM WG g CROSS JOIN hz LEFT JOIN r ON r.station_id = g.station_id AND r.observed_at = g.observed_at + horizon_h * INTERVAL 1 HOUR"""

def _ahead(agg: str, x: str, h: int, m: int) -> str:
    frame = f"{_W} ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING)"
    return (f"CASE WHEN lead(observed_at, {h}) {_W}) IS NOT NULL AND count({x}) {frame} >= {m} "
            f"THEN {agg}({x}) {frame} END")


LEAD_TIME_WINDOWS = _with(_WEATHER) + " " + " UNION ALL ".join(
    f"""SELECT station_id, observed_at, {h} AS horizon_h,
      {_ahead('sum', 'precipitation', h, max(6, h // 4))} AS fc_precip_total,
      {_ahead('avg', 'wind_speed_10m', h, max(6, h // 4))} AS fc_wind_mean_lead,
      {_ahead('min', 'boundary_layer_height', h, max(6, h // 4))} AS fc_blh_min_lead
    FROM WG""" for h in (24, 48, 72)
)

FORECAST_TARGETS = _with(_FLAT) + " SELECT station_id, observed_at, aqi, " + ", ".join(
    f"lead(aqi, {h}) {_W}) AS aqi_target_{h}h" for h in (24, 48, 72)
) + " FROM G"

CALENDAR_FEATURES = _with(_FLAT, _WEATHER) + """ SELECT station_id, observed_at,
  CAST(hour(observed_at) AS INTEGER) AS hour, CAST(isodow(observed_at) - 1 AS INTEGER) AS day_of_week,
  CAST(month(observed_at) AS INTEGER) AS month, CAST(dayofyear(observed_at) AS INTEGER) AS day_of_year,
  CAST(isodow(observed_at) >= 6 AS INTEGER) AS is_weekend,
  sin(2 * pi() * hour(observed_at) / 24) AS hour_sin, cos(2 * pi() * hour(observed_at) / 24) AS hour_cos,
  sin(2 * pi() * month(observed_at) / 12) AS month_sin, cos(2 * pi() * month(observed_at) / 12) AS month_cos,
  sin(2 * pi() * dayofyear(observed_at) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(observed_at) / 365.25) AS doy_cos
FROM J"""

def _lookup(x: str, table: dict) -> str:
    return "CASE " + " ".join(f"WHEN {x} = '{k}' THEN '{v}'" for k, v in table.items()) + " END"


AQI_BANDING = _with(_FLAT) + f""", b AS (SELECT station_id, observed_at, aqi, {band('aqi')} AS category FROM S)
SELECT station_id, observed_at, aqi, category, {_lookup('category', spec.BAND_COLORS)} AS color,
  {_lookup('category', spec.BAND_ADVICE)} AS advice FROM b"""

CURRENT_CONDITIONS = _with(_FLAT) + f""" SELECT s.station_id, st.station_name, s.observed_at, {", ".join("s." + c for c in _AQ_ARRAYS)},
  {band('s.aqi')} AS category
FROM S s JOIN stations st USING (station_id)
WHERE s.aqi IS NOT NULL AND s.observed_at <= TIMESTAMP '2024-12-31 23:00:00'
QUALIFY row_number() OVER (PARTITION BY s.station_id ORDER BY s.observed_at DESC) = 1"""

LAST_HOURS_WINDOW = _with(_FLAT) + f""" SELECT station_id, observed_at,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC) AS INTEGER) AS recency, {AQ}
FROM S QUALIFY recency <= 168"""

SERIES_COVERAGE = _with(_FLAT) + """ SELECT station_id, count(*) AS n_rows, min(observed_at) AS first_at, max(observed_at) AS last_at,
  date_diff('hour', min(observed_at), max(observed_at)) / 24.0 AS span_days,
  date_diff('hour', min(observed_at), max(observed_at)) + 1 AS slots,
  count(*) / (date_diff('hour', min(observed_at), max(observed_at)) + 1) AS coverage
FROM S GROUP BY 1"""

COLUMN_MISSINGNESS = _with(_FLAT) + " " + " UNION ALL ".join(
    f"SELECT station_id, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS null_count, "
    f"(count(*) - count({c})) / count(*) AS null_share FROM S GROUP BY 1" for c in _AQ_ARRAYS
)

AQI_DISTRIBUTION = _with(_FLAT) + """ SELECT station_id, count(aqi) AS n, avg(aqi) AS mean, stddev_samp(aqi) AS std, min(aqi) AS min,
  quantile_cont(aqi, 0.05) AS p05, quantile_cont(aqi, 0.25) AS p25, quantile_cont(aqi, 0.5) AS p50,
  quantile_cont(aqi, 0.75) AS p75, quantile_cont(aqi, 0.95) AS p95, max(aqi) AS max,
  CASE WHEN count(aqi) >= 3 AND stddev_samp(aqi) > 0 THEN skewness(aqi) END AS skew
FROM S WHERE aqi IS NOT NULL GROUP BY 1"""

EXCEEDANCE_SHARE = _with(_FLAT) + """ SELECT station_id, count(aqi) AS n_known, count(*) FILTER (WHERE aqi >= 151) AS n_exceed,
  CASE WHEN count(aqi) > 0 THEN (count(*) FILTER (WHERE aqi >= 151)) / count(aqi) END AS share FROM S GROUP BY 1"""

DAILY_MEAN = _with(_FLAT) + """, per_day AS (
  SELECT station_id, CAST(observed_at AS DATE) AS day, avg(aqi) AS mean_aqi, count(aqi) AS n_hours FROM S GROUP BY 1, 2
), days AS (
  SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT station_id, CAST(min(day) AS TIMESTAMP) lo, CAST(max(day) AS TIMESTAMP) hi FROM per_day GROUP BY 1)
)
SELECT d.station_id, d.day, p.mean_aqi, coalesce(p.n_hours, 0) AS n_hours
FROM days d LEFT JOIN per_day p ON p.station_id = d.station_id AND p.day = d.day"""

DAILY_TREND = DAILY_MEAN.replace("SELECT d.station_id, d.day, p.mean_aqi, coalesce(p.n_hours, 0) AS n_hours\nFROM days d",
                                 ", dm AS (SELECT d.station_id, d.day, p.mean_aqi FROM days d", 1) + """)
SELECT station_id, day, mean_aqi,
  CASE WHEN count(mean_aqi) OVER (PARTITION BY station_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) >= 10
       THEN avg(mean_aqi) OVER (PARTITION BY station_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS trend_30d
FROM dm"""

MONTHLY_CLIMATOLOGY = _with(_FLAT) + f""" SELECT station_id, CAST(month(observed_at) AS INTEGER) AS month, avg(aqi) AS mean,
  quantile_cont(aqi, 0.5) AS median, stddev_samp(aqi) AS std, max(aqi) AS max, {band('avg(aqi)')} AS category
FROM S WHERE aqi IS NOT NULL GROUP BY 1, 2"""

YEAR_MONTH_MEANS = _with(_FLAT) + """ SELECT station_id, CAST(year(observed_at) AS INTEGER) AS year, CAST(month(observed_at) AS INTEGER) AS month,
  avg(aqi) AS mean_aqi, count(aqi) AS n_hours FROM S WHERE aqi IS NOT NULL GROUP BY 1, 2, 3"""

HOURLY_PROFILE = _with(_FLAT) + """ SELECT station_id, CAST(hour(observed_at) AS INTEGER) AS hour, avg(aqi) AS mean_aqi, count(aqi) AS n_hours
FROM S WHERE aqi IS NOT NULL GROUP BY 1, 2"""

WEEKDAY_PROFILE = _with(_FLAT) + """ SELECT station_id, CAST(isodow(observed_at) - 1 AS INTEGER) AS day_of_week, avg(aqi) AS mean_aqi,
  count(aqi) AS n_hours FROM S WHERE aqi IS NOT NULL GROUP BY 1, 2"""

HOUR_MONTH_PIVOT = _with(_FLAT) + " SELECT station_id, CAST(hour(observed_at) AS INTEGER) AS hour, " + ", ".join(
    f"avg(aqi) FILTER (WHERE month(observed_at) = {m}) AS m{m:02d}" for m in range(1, 13)
) + " FROM S WHERE aqi IS NOT NULL GROUP BY 1, 2"

CYCLE_EXTREMES = _with(_FLAT) + """, k AS (SELECT * FROM S WHERE aqi IS NOT NULL),
mm AS (SELECT station_id, month(observed_at) p, avg(aqi) m FROM k GROUP BY 1, 2),
hm AS (SELECT station_id, hour(observed_at) p, avg(aqi) m FROM k GROUP BY 1, 2),
dm AS (SELECT station_id, isodow(observed_at) - 1 p, avg(aqi) m FROM k GROUP BY 1, 2)
SELECT a.station_id, a.worst_month, a.best_month, b.worst_hour, b.best_hour, b.daily_swing, c.weekly_swing FROM
 (SELECT station_id, CAST(arg_max(p, (m, -p)) AS INTEGER) worst_month, CAST(arg_min(p, (m, p)) AS INTEGER) best_month FROM mm GROUP BY 1) a
 JOIN (SELECT station_id, CAST(arg_max(p, (m, -p)) AS INTEGER) worst_hour, CAST(arg_min(p, (m, p)) AS INTEGER) best_hour,
       max(m) - min(m) daily_swing FROM hm GROUP BY 1) b USING (station_id)
 JOIN (SELECT station_id, max(m) - min(m) weekly_swing FROM dm GROUP BY 1) c USING (station_id)"""

_CORR = ["aqi", "pm25", "pm10", "o3", "no2", "so2", "co", "temperature_2m", "relative_humidity_2m",
         "surface_pressure", "wind_speed_10m", "precipitation", "boundary_layer_height", "cloud_cover"]


def _pair(a: str, b: str) -> str:
    return (f"SELECT station_id, '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n_pairs, "
            f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM J GROUP BY 1")


WEATHER_CORRELATION_MATRIX = _with(_FLAT, _WEATHER) + " " + " UNION ALL ".join(
    _pair(a, b) for i, a in enumerate(_CORR) for b in _CORR[i + 1:]
)

DRIVER_RANKING = _with(_FLAT, _WEATHER) + ", c AS (" + " UNION ALL ".join(
    f"SELECT station_id, '{v}' AS variable, CASE WHEN regr_count({v}, aqi) >= 2 AND regr_sxx({v}, aqi) > 0 AND regr_syy({v}, aqi) > 0 "
    f"THEN regr_sxy({v}, aqi) / sqrt(regr_sxx({v}, aqi) * regr_syy({v}, aqi)) END AS r FROM J GROUP BY 1" for v in _CORR[1:]
) + """) SELECT station_id, variable, r,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY r ASC NULLS LAST, variable) AS INTEGER) AS rank FROM c"""

RAIN_EFFECT = _with(_FLAT, _WEATHER) + """ SELECT station_id, count(*) FILTER (WHERE precipitation > 0.1) AS n_wet,
  avg(aqi) FILTER (WHERE precipitation > 0.1) AS wet_mean, count(*) FILTER (WHERE NOT precipitation > 0.1) AS n_dry,
  avg(aqi) FILTER (WHERE NOT precipitation > 0.1) AS dry_mean
FROM J WHERE aqi IS NOT NULL AND boundary_layer_height IS NOT NULL AND wind_speed_10m IS NOT NULL AND precipitation IS NOT NULL
GROUP BY 1"""

_LABELS = ["Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous"]

CATEGORY_SHARE = _with(_FLAT) + f""", b AS (SELECT station_id, {band('aqi')} AS category FROM S),
st AS (SELECT DISTINCT station_id FROM S), labels AS (SELECT unnest({_LABELS!r}) AS category),
c AS (SELECT station_id, category, count(*) AS hours FROM b GROUP BY 1, 2),
t AS (SELECT station_id, count(*) FILTER (WHERE category <> 'Unknown') AS total FROM b GROUP BY 1)
SELECT st.station_id, labels.category, coalesce(c.hours, 0) AS hours,
  CASE WHEN t.total > 0 THEN 100.0 * coalesce(c.hours, 0) / t.total END AS pct
FROM st CROSS JOIN labels LEFT JOIN c ON c.station_id = st.station_id AND c.category = labels.category
JOIN t ON t.station_id = st.station_id"""

CATEGORY_MIX = _with(_FLAT) + f""", b AS (SELECT station_id, CAST(month(observed_at) AS INTEGER) AS month, {band('aqi')} AS category
  FROM S WHERE aqi IS NOT NULL),
sm AS (SELECT station_id, month, count(*) AS total FROM b GROUP BY 1, 2),
labels AS (SELECT unnest({[*_LABELS, 'Unknown']!r}) AS category),
c AS (SELECT station_id, month, category, count(*) AS hours FROM b GROUP BY 1, 2, 3)
SELECT sm.station_id, sm.month, labels.category, coalesce(c.hours, 0) AS hours, 100.0 * coalesce(c.hours, 0) / sm.total AS pct
FROM sm CROSS JOIN labels LEFT JOIN c ON c.station_id = sm.station_id AND c.month = sm.month AND c.category = labels.category"""

AUTOCORRELATION = _with(_FLAT) + """, lags AS (SELECT unnest(range(1, 169)) AS lag_h),
ax AS (SELECT a.station_id, l.lag_h, a.aqi AS x, a.observed_at - l.lag_h * INTERVAL 1 HOUR AS prev_at
  FROM G a CROSS JOIN lags l WHERE a.aqi IS NOT NULL),
pairs AS (SELECT ax.station_id, ax.lag_h, ax.x, b.aqi AS y FROM ax JOIN G b ON b.station_id = ax.station_id AND b.observed_at = ax.prev_at)
SELECT station_id, CAST(lag_h AS INTEGER) AS lag_h, regr_count(y, x) AS n_pairs,
  CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
  power(CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END, 2) AS r2
FROM pairs GROUP BY 1, 2"""

RECENT_SUMMARY = _with(_FLAT) + """, ranked AS (
  SELECT station_id, aqi, row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC) AS rn FROM S
), d AS (SELECT unnest([7, 14, 30]) AS days)
SELECT station_id, CAST(days AS INTEGER) AS days, count(*) AS n_rows, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
  CASE WHEN count(aqi) > 0 THEN 100.0 * count(*) FILTER (WHERE aqi >= 151) / count(aqi) END AS pct_hazard
FROM ranked CROSS JOIN d WHERE rn <= 24 * days GROUP BY 1, 2"""

FORECAST_READINESS = _with(_FLAT, _WEATHER) + """, latest AS (SELECT station_id, max(observed_at) AS latest_at FROM S WHERE aqi IS NOT NULL GROUP BY 1),
hz AS (SELECT unnest([24, 48, 72]) AS horizon_h)
SELECT l.station_id, CAST(horizon_h AS INTEGER) AS horizon_h, l.latest_at, l.latest_at + horizon_h * INTERVAL 1 HOUR AS target_at,
  EXISTS (SELECT 1 FROM W w WHERE w.station_id = l.station_id AND w.observed_at = l.latest_at + horizon_h * INTERVAL 1 HOUR
          AND w.temperature_2m IS NOT NULL) AS ready
FROM latest l CROSS JOIN hz"""

PLAUSIBILITY_AUDIT = _with(_FLAT) + """, k AS (SELECT * FROM S WHERE aqi IS NOT NULL),
mm AS (SELECT station_id, month(observed_at) p, avg(aqi) m FROM k GROUP BY 1, 2),
months AS (SELECT station_id, CAST(arg_max(p, (m, -p)) AS INTEGER) worst_month, CAST(arg_min(p, (m, p)) AS INTEGER) best_month FROM mm GROUP BY 1),
st AS (SELECT station_id, avg(aqi) mean_aqi, stddev_samp(aqi) sd, max(aqi) mx, min(aqi) mn FROM k GROUP BY 1)
SELECT st.station_id, mean_aqi, worst_month, best_month, mean_aqi BETWEEN 80 AND 250 AS mean_ok,
  worst_month IN (11, 12, 1) AS winter_worst, worst_month NOT IN (7, 8, 9) AS monsoon_not_worst,
  mx > 300 AS has_hazard, coalesce(sd > 25, false) AS not_flat, mn >= 0 AS non_negative,
  (mean_aqi BETWEEN 80 AND 250) AND worst_month IN (11, 12, 1) AND worst_month NOT IN (7, 8, 9) AND mx > 300
    AND coalesce(sd > 25, false) AND mn >= 0 AS all_ok
FROM st JOIN months USING (station_id)"""

TARGET_AVAILABILITY = _with(_FLAT, _WEATHER) + ", hz AS (SELECT unnest([24, 48, 72]) AS horizon_h) " + """
SELECT j.station_id, CAST(horizon_h AS INTEGER) AS horizon_h, count(*) AS n_rows, count(f.aqi) AS n_targets,
  count(f.temperature_2m) AS n_forecast_weather, count(*) FILTER (WHERE f.aqi IS NOT NULL AND f.temperature_2m IS NOT NULL) AS n_both
FROM J j CROSS JOIN hz LEFT JOIN J f ON f.station_id = j.station_id AND f.observed_at = j.observed_at + horizon_h * INTERVAL 1 HOUR
GROUP BY 1, 2"""

_BASE_ROWS = """, hz AS (SELECT unnest([24, 48, 72]) AS horizon_h),
base AS (
  SELECT g.station_id, CAST(horizon_h AS INTEGER) AS horizon_h, g.observed_at, g.aqi, p.aqi AS aqi_lag_24h, f.aqi AS y
  FROM G g CROSS JOIN hz
  JOIN G p ON p.station_id = g.station_id AND p.observed_at = g.observed_at - INTERVAL 24 HOUR
  JOIN G f ON f.station_id = g.station_id AND f.observed_at = g.observed_at + horizon_h * INTERVAL 1 HOUR
  WHERE g.aqi IS NOT NULL AND p.aqi IS NOT NULL AND f.aqi IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, horizon_h ORDER BY observed_at) AS rn,
         count(*) OVER (PARTITION BY station_id, horizon_h) AS n FROM base
), split AS (
  SELECT *, CASE WHEN rn <= floor(floor(n * 0.8) * 0.9) THEN 'fit' WHEN rn <= floor(n * 0.8) THEN 'validation' ELSE 'test' END AS split
  FROM ranked WHERE n >= 200
)"""

CHRONOLOGICAL_SPLIT = _with(_FLAT) + _BASE_ROWS + " SELECT station_id, horizon_h, observed_at, split FROM split"

BASELINE_SCORECARD = _with(_FLAT) + _BASE_ROWS + """, long AS (
  SELECT station_id, horizon_h, 'persistence' AS model, y, aqi AS pred FROM split WHERE split = 'test'
  UNION ALL SELECT station_id, horizon_h, 'same_hour_yesterday', y, aqi_lag_24h FROM split WHERE split = 'test'
)
SELECT station_id, horizon_h, model, count(*) AS n, sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - pred) * (y - pred)) / (var_pop(y) * count(y)) END AS r2
FROM long GROUP BY 1, 2, 3"""

FEATURE_STANDARDIZE = _with(_FLAT, _WEATHER) + _BASE_ROWS + """, train AS (
  SELECT j.* FROM J j SEMI JOIN split s ON s.station_id = j.station_id AND s.observed_at = j.observed_at
    AND s.horizon_h = 24 AND s.split IN ('fit', 'validation')
)""" + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) = 0 THEN NULL WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM train"
    for c in ["aqi", "temperature_2m", "relative_humidity_2m", "surface_pressure", "wind_speed_10m",
              "precipitation", "boundary_layer_height", "cloud_cover"]
)

HAZARD_ALERTS = _with(_FLAT) + """, o AS (
  SELECT g.station_id, g.observed_at AS origin_at, a.aqi f24, b.aqi f48, c.aqi f72 FROM G g
  JOIN G a ON a.station_id = g.station_id AND a.observed_at = g.observed_at + INTERVAL 24 HOUR
  JOIN G b ON b.station_id = g.station_id AND b.observed_at = g.observed_at + INTERVAL 48 HOUR
  JOIN G c ON c.station_id = g.station_id AND c.observed_at = g.observed_at + INTERVAL 72 HOUR
  WHERE a.aqi IS NOT NULL AND b.aqi IS NOT NULL AND c.aqi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.station_id ORDER BY g.observed_at DESC) = 1
), l AS (
  SELECT station_id, origin_at, 24 AS h, f24 AS f FROM o UNION ALL SELECT station_id, origin_at, 48, f48 FROM o
  UNION ALL SELECT station_id, origin_at, 72, f72 FROM o
), hit AS (SELECT * FROM l WHERE f >= 151)
SELECT station_id, any_value(origin_at) AS origin_at, string_agg(h || 'h', ', ' ORDER BY h) AS breached,
  CAST(arg_max(h, (f, -h)) AS INTEGER) AS worst_h, max(f) AS worst_value,
  any_value(origin_at) + arg_max(h, (f, -h)) * INTERVAL 1 HOUR AS worst_at,
  """ + band("max(f)") + """ AS worst_category
FROM hit GROUP BY 1"""

MODEL_LEADERBOARD = """WITH r AS (SELECT DISTINCT * FROM model_runs),
o AS (SELECT *, CASE model_name WHEN 'persistence' THEN 0 WHEN 'same_hour_yesterday' THEN 1 WHEN 'ridge' THEN 2
  WHEN 'random_forest' THEN 3 WHEN 'lightgbm' THEN 4 WHEN 'xgboost' THEN 5 WHEN 'mlp' THEN 6 ELSE 7 END AS ord FROM r),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id, horizon_h ORDER BY rmse ASC NULLS LAST, ord, model_name) AS INTEGER) AS rank FROM o)
SELECT run_id, horizon_h, model_name, rank, rmse,
  coalesce(rank = min(rank) FILTER (WHERE NOT is_baseline AND rmse IS NOT NULL) OVER (PARTITION BY run_id, horizon_h), false) AS is_winner,
  coalesce(rank = min(rank) FILTER (WHERE NOT is_baseline AND rmse IS NOT NULL AND model_name <> 'mlp') OVER (PARTITION BY run_id, horizon_h), false) AS is_fallback
FROM k"""

MODEL_CATALOG_LATEST = """SELECT horizon_h, registered_version AS version, run_id, trained_at, model_name, rmse, mae, r2, feature_names, artifact_uri
FROM (SELECT DISTINCT * FROM model_runs) WHERE registered_version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY horizon_h ORDER BY registered_version DESC, trained_at DESC, run_id DESC) = 1"""

SKILL_SUMMARY = """WITH r AS (SELECT DISTINCT * FROM model_runs),
o AS (SELECT *, CASE model_name WHEN 'ridge' THEN 2 WHEN 'random_forest' THEN 3 WHEN 'lightgbm' THEN 4 WHEN 'xgboost' THEN 5
  WHEN 'mlp' THEN 6 ELSE 7 END AS ord FROM r),
win AS (SELECT * FROM o WHERE NOT is_baseline AND rmse IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, horizon_h ORDER BY rmse, ord) = 1),
base AS (SELECT run_id, horizon_h, min(rmse) AS best_baseline_rmse FROM r WHERE is_baseline GROUP BY 1, 2)
SELECT w.run_id, w.horizon_h, w.model_name AS best_model, w.rmse, w.mae, w.r2, b.best_baseline_rmse,
  CASE WHEN b.best_baseline_rmse > 0 THEN 100 * (1 - w.rmse / b.best_baseline_rmse) END AS lift_pct,
  w.r2 >= 0.60 AS horizon_ok, avg(w.r2) OVER (PARTITION BY w.run_id) AS run_mean_r2,
  min(w.r2) OVER (PARTITION BY w.run_id) AS run_weakest_r2,
  avg(w.r2) OVER (PARTITION BY w.run_id) > 0.70 AND min(w.r2) OVER (PARTITION BY w.run_id) > 0.60 AS run_ok
FROM win w LEFT JOIN base b USING (run_id, horizon_h)"""

CSV_SEED_LOAD = """WITH t AS (
  SELECT s.station_id, g.file_name, g.line_no,
    coalesce(CASE WHEN length(g.date) = 19 THEN try_strptime(g.date, '%Y-%m-%d %H:%M:%S') END,
             CASE WHEN length(g.date) = 16 THEN try_strptime(g.date, '%Y-%m-%dT%H:%M') END) AS observed_at,
""" + ",\n".join(
    f"    CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN CAST(trim({c}) AS DOUBLE) END AS {c}" for c in _AQ_ARRAYS
) + """
  FROM ground_csv g JOIN stations s ON s.station_code = g.station_code
)
SELECT station_id, observed_at, file_name, line_no, aqi, pm25, pm10, o3, no2, so2, co FROM t WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY file_name DESC, line_no DESC) = 1"""

_FEED = """
polls AS (
  SELECT f.*, st.tz_name FROM station_feed f LEFT JOIN stations st USING (station_id)
  WHERE f.status = 'ok' AND f.data IS NOT NULL
), parsed AS (
  SELECT station_id, reading_id, fetched_at,
    CASE WHEN data.time.iso IS NULL THEN fetched_at
         WHEN regexp_matches(data.time.iso, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN timezone(tz_name, CAST(data.time.iso AS TIMESTAMPTZ))
         ELSE try_strptime(data.time.iso, '%Y-%m-%dT%H:%M:%S') END AS observed_at,
    trim(data.city.name) AS station_name,
    CASE WHEN isnan(TRY_CAST(trim(data.aqi) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(data.aqi) AS DOUBLE) END AS aqi,
    """ + ", ".join(f"data.iaqi['{k}'].v AS {name}" for k, name in {'pm25': 'pm25', 'pm10': 'pm10', 'o3': 'o3', 'no2': 'no2', 'so2': 'so2', 'co': 'co', 't': 'temperature', 'h': 'humidity', 'p': 'pressure', 'w': 'wind', 'dew': 'dew_point'}.items()) + """
  FROM polls
)"""

STATION_FEED_PARSE = _with(_FEED) + """ SELECT station_id, observed_at, reading_id, fetched_at, station_name, aqi,
  pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind, dew_point
FROM parsed WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at, reading_id) = 1"""

SENSOR_CROSS_CHECK = _with(_FLAT, _FEED) + """, readings AS (
  SELECT * FROM parsed WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY fetched_at, reading_id) = 1
), marked AS (
  SELECT r.*, coalesce(lower(r.station_name) <> lower(trim(s.station_name)), false) AS is_foreign
  FROM readings r JOIN stations s USING (station_id)
), counts AS (SELECT station_id, count(*) n_readings, count(*) FILTER (is_foreign) n_foreign FROM marked GROUP BY 1),
pairs AS (
  SELECT m.station_id, m.aqi AS x, S.aqi AS y FROM marked m JOIN S ON S.station_id = m.station_id AND S.observed_at = date_trunc('hour', m.observed_at)
  WHERE NOT is_foreign AND m.aqi IS NOT NULL AND S.aqi IS NOT NULL
), compared AS (
  SELECT station_id, count(*) n_pairs, avg(x - y) bias, avg(abs(x - y)) mae,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation FROM pairs GROUP BY 1
), ages AS (
  SELECT station_id, date_diff('microsecond', max(CASE WHEN polls.data.time.iso IS NOT NULL THEN parsed.observed_at END), max(fetched_at)) / 3.6e9 AS age_h
  FROM polls JOIN parsed USING (station_id, reading_id, fetched_at) GROUP BY 1
)
SELECT station_id, coalesce(n_readings, 0) AS n_readings, coalesce(n_foreign, 0) AS n_foreign, coalesce(n_pairs, 0) AS n_pairs,
  bias, mae, correlation, age_h
FROM stations LEFT JOIN counts USING (station_id) LEFT JOIN compared USING (station_id) LEFT JOIN ages USING (station_id)"""

CITY_POINT_ERROR = _with(_FLAT) + """, k AS (
  SELECT station_id, lower(trim(city)) AS city, observed_at, aqi FROM S JOIN stations USING (station_id) WHERE aqi IS NOT NULL
), pairs AS (
  SELECT a.station_id, a.observed_at, any_value(a.aqi) AS x, avg(b.aqi) AS y, max(b.aqi) AS worst
  FROM k a JOIN k b ON a.city = b.city AND a.observed_at = b.observed_at AND a.station_id <> b.station_id GROUP BY 1, 2
)
SELECT station_id, count(x) AS n_hours, avg(x - y) AS bias, sqrt(avg((x - y) ** 2)) AS rmse,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
  100.0 * count(*) FILTER (worst >= 151 AND x < 151) / nullif(count(*) FILTER (worst >= 151), 0) AS missed_pct
FROM stations LEFT JOIN pairs USING (station_id) GROUP BY 1"""

ARCHIVE_REPAIR_PLAN = _with(_FLAT, _WEATHER) + """, hours AS (
  SELECT station_id, series, unnest(generate_series(date_trunc('hour', active_from), newest - INTERVAL 336 HOUR, INTERVAL 1 HOUR)) AS observed_at,
    active_from, active_to
  FROM stations, (SELECT max(observed_at) AS newest FROM S), (VALUES ('air_quality'), ('weather')) v(series)
), missing AS (
  SELECT station_id, series, observed_at::DATE AS day, count(*) AS n FROM hours h
  WHERE observed_at >= active_from AND (active_to IS NULL OR observed_at < active_to)
    AND NOT EXISTS (FROM S WHERE h.series = 'air_quality' AND S.station_id = h.station_id AND S.observed_at = h.observed_at)
    AND NOT EXISTS (FROM W WHERE h.series = 'weather' AND W.station_id = h.station_id AND W.observed_at = h.observed_at)
  GROUP BY 1, 2, 3
), runs AS (SELECT *, day - row_number() OVER (PARTITION BY station_id, series ORDER BY day)::INT AS run FROM missing)
SELECT station_id, series, min(day) AS request_start, max(day) AS request_end, sum(n)::BIGINT AS missing_hours
FROM runs GROUP BY station_id, series, run"""

LIVE_CONDITIONS_STREAM = _with(_FEED) + f""" SELECT station_id, observed_at, reading_id, aqi, {band('aqi')} AS category
FROM parsed WHERE observed_at IS NOT NULL AND aqi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, fetched_at DESC, reading_id DESC) = 1"""


_HEALTH = _with(_FLAT, _FEED) + """, k AS (SELECT * FROM S WHERE aqi IS NOT NULL),
mm AS (SELECT station_id, month(observed_at) p, avg(aqi) m FROM k GROUP BY 1, 2),
months AS (SELECT station_id, arg_max(p, (m, -p)) worst_month FROM mm GROUP BY 1),
st AS (SELECT station_id, avg(aqi) mean_aqi, stddev_samp(aqi) sd, max(aqi) mx, min(aqi) mn, max(observed_at) last_obs FROM k GROUP BY 1),
audit AS (SELECT st.station_id, last_obs, (mean_aqi BETWEEN 80 AND 250) AND worst_month IN (11, 12, 1)
  AND worst_month NOT IN (7, 8, 9) AND mx > 300 AND coalesce(sd > 25, false) AND mn >= 0 AS all_ok
  FROM st JOIN months USING (station_id)),
cov AS (SELECT station_id, count(*) n_rows, count(*) / (date_diff('hour', min(observed_at), max(observed_at)) + 1) AS coverage,
  (count(*) - count(aqi)) / count(*) AS aqi_null_share FROM S GROUP BY 1),
fd AS (SELECT station_id, max(observed_at) AS feed_last_at FROM parsed WHERE observed_at IS NOT NULL GROUP BY 1)
SELECT s.station_id, s.station_code, coalesce(cov.n_rows, 0) AS n_rows, cov.coverage, cov.aqi_null_share,
  audit.last_obs AS last_observed_at, audit.all_ok, fd.feed_last_at
FROM stations s LEFT JOIN cov USING (station_id) LEFT JOIN audit USING (station_id) LEFT JOIN fd USING (station_id)"""
STATION_HEALTH_REPORT = _HEALTH

AQI_HISTOGRAM = _with(_FLAT) + """, v AS (
  SELECT station_id, 'linear' AS scale, aqi AS x FROM S WHERE aqi IS NOT NULL
  UNION ALL SELECT station_id, 'log', ln(1 + aqi) FROM S WHERE aqi > -1
), r AS (SELECT station_id, scale, min(x) AS least, max(x) AS most FROM v GROUP BY 1, 2),
b AS (SELECT *, least + (most - least) * (bin - 1) / 70 AS lo,
    CASE WHEN bin = 70 THEN most ELSE least + (most - least) * bin / 70 END AS hi
  FROM (SELECT *, CAST(unnest(range(1, 71)) AS INTEGER) AS bin FROM r))
SELECT b.station_id, b.scale, b.bin, b.lo, b.hi, count(v.x) AS n
FROM b LEFT JOIN v ON v.station_id = b.station_id AND v.scale = b.scale
  AND CASE WHEN least = most THEN bin = 1 ELSE x >= b.lo AND (x < b.hi OR bin = 70) END
GROUP BY ALL"""

VENTILATION_RESPONSE = _with(_FLAT, _WEATHER) + """, c AS (
  SELECT * FROM J WHERE aqi IS NOT NULL AND boundary_layer_height IS NOT NULL AND wind_speed_10m IS NOT NULL
    AND precipitation IS NOT NULL
), r AS (
  SELECT station_id, aqi, 'ventilation' AS driver, boundary_layer_height * wind_speed_10m AS x FROM c
  UNION ALL SELECT station_id, aqi, 'blh', boundary_layer_height FROM c
), e AS (
  SELECT station_id, driver, list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
    AS edges FROM r GROUP BY 1, 2
), b AS (
  SELECT r.station_id, r.driver, r.aqi, e.edges, greatest(len(list_filter(e.edges, lambda v: v < r.x)) - 1, 0) AS bin
  FROM r JOIN e USING (station_id, driver)
)
SELECT station_id, driver, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lo,
  coalesce(edges[bin + 2], edges[bin + 1]) AS hi, mean_aqi, n
FROM (SELECT station_id, driver, bin, any_value(edges) AS edges, avg(aqi) AS mean_aqi, count(*) AS n
      FROM b GROUP BY station_id, driver, bin)"""

REFERENCE_SQL: dict[str, str] = {
    "ventilation_response": VENTILATION_RESPONSE,
    "station_health_report": STATION_HEALTH_REPORT,
    "aqi_histogram": AQI_HISTOGRAM,
    "station_feed_parse": STATION_FEED_PARSE,
    "sensor_cross_check": SENSOR_CROSS_CHECK,
    "city_point_error": CITY_POINT_ERROR,
    "archive_repair_plan": ARCHIVE_REPAIR_PLAN,
    "live_conditions_stream": LIVE_CONDITIONS_STREAM,
    "aq_payload_flatten": AQ_PAYLOAD_FLATTEN,
    "weather_payload_flatten": WEATHER_PAYLOAD_FLATTEN,
    "csv_seed_load": CSV_SEED_LOAD,
    "aq_archive_chunk_union": AQ_ARCHIVE_CHUNK_UNION,
    "aq_stitch": AQ_STITCH,
    "weather_stitch": WEATHER_STITCH,
    "aq_store_upsert": AQ_STORE_UPSERT,
    "store_replica_choice": STORE_REPLICA_CHOICE,
    "store_incremental_sync": STORE_INCREMENTAL_SYNC,
    "hourly_grid": HOURLY_GRID,
    "aq_weather_join": AQ_WEATHER_JOIN,
    "gap_fill": GAP_FILL,
    "aqi_lag_features": AQI_LAG_FEATURES,
    "aqi_rolling_stats": AQI_ROLLING_STATS,
    "aqi_change_rates": AQI_CHANGE_RATES,
    "pollutant_rolling_means": POLLUTANT_ROLLING_MEANS,
    "weather_context": WEATHER_CONTEXT,
    "covariate_leads": COVARIATE_LEADS,
    "target_day_windows": TARGET_DAY_WINDOWS,
    "lead_time_windows": LEAD_TIME_WINDOWS,
    "forecast_targets": FORECAST_TARGETS,
    "calendar_features": CALENDAR_FEATURES,
    "aqi_banding": AQI_BANDING,
    "current_conditions": CURRENT_CONDITIONS,
    "last_hours_window": LAST_HOURS_WINDOW,
    "series_coverage": SERIES_COVERAGE,
    "column_missingness": COLUMN_MISSINGNESS,
    "aqi_distribution": AQI_DISTRIBUTION,
    "exceedance_share": EXCEEDANCE_SHARE,
    "daily_mean": DAILY_MEAN,
    "daily_trend": DAILY_TREND,
    "monthly_climatology": MONTHLY_CLIMATOLOGY,
    "year_month_means": YEAR_MONTH_MEANS,
    "hourly_profile": HOURLY_PROFILE,
    "weekday_profile": WEEKDAY_PROFILE,
    "cycle_extremes": CYCLE_EXTREMES,
    "hour_month_pivot": HOUR_MONTH_PIVOT,
    "weather_correlation_matrix": WEATHER_CORRELATION_MATRIX,
    "driver_ranking": DRIVER_RANKING,
    "rain_effect": RAIN_EFFECT,
    "category_share": CATEGORY_SHARE,
    "category_mix": CATEGORY_MIX,
    "autocorrelation": AUTOCORRELATION,
    "recent_summary": RECENT_SUMMARY,
    "forecast_readiness": FORECAST_READINESS,
    "plausibility_audit": PLAUSIBILITY_AUDIT,
    "target_availability": TARGET_AVAILABILITY,
    "chronological_split": CHRONOLOGICAL_SPLIT,
    "baseline_scorecard": BASELINE_SCORECARD,
    "feature_standardize": FEATURE_STANDARDIZE,
    "hazard_alerts": HAZARD_ALERTS,
    "model_leaderboard": MODEL_LEADERBOARD,
    "model_catalog_latest": MODEL_CATALOG_LATEST,
    "skill_summary": SKILL_SUMMARY,
}
