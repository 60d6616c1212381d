"""Reference SQL (DuckDB dialect) for the readings queries, over tables registered under their names.

These statements restate each query's result declaratively, straight from the raw text columns, so
that tests can compare the Spark jobs with an independent engine. Means are unrounded quotients of exact
sums, like the jobs' DECIMAL averages: each temperature becomes the 128-bit integer of its value times
10^18, so summation order cannot change them. Compare them with a tolerance.
"""

from thermalake.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = r"[\s\p{Z}\x{0b}\x{85}\x{1c}-\x{1f}]"

# Raw readings with parsed temp, reading time, day and normalised label.
TYPED_READINGS_SQL = f"""
WITH raw AS (
  SELECT id, room_id, noted_date, temp, out_in,
         CASE WHEN temp IN ({_TOKENS}) THEN NULL ELSE temp END AS temp_text,
         CASE WHEN noted_date IN ({_TOKENS}) THEN NULL ELSE noted_date END AS date_text,
         CASE WHEN out_in IN ({_TOKENS}) THEN NULL ELSE out_in END AS label_text,
         CASE WHEN room_id IN ({_TOKENS}) THEN NULL ELSE room_id END AS room_key
  FROM iot_temp_raw
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(temp_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(temp_text AS DOUBLE) END AS temp_value,
         try_strptime(date_text, '%d-%m-%Y %H:%M') AS noted_at,
         CAST(try_strptime(date_text, '%d-%m-%Y %H:%M') AS DATE) AS day,
         lower(regexp_replace(label_text, '^{_WS}+|{_WS}+$', '', 'g')) AS label,
         CASE WHEN regexp_full_match(temp_text, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(replace(CAST(CAST(temp_text AS DECIMAL(38,18)) AS VARCHAR), '.', '') AS HUGEINT) END AS temp_units
  FROM raw
)
"""


def _ratio(num: str, den: str, digits: int) -> str:
    """num / den / 10^18 rounded half away from zero to ``digits`` places, as an integer of 10^-digits."""
    scale = f"CAST(1{'0' * (18 - digits)} AS HUGEINT)"
    return f"(sign({num}) * ((2 * abs({num}) + ({den}) * {scale}) // (2 * ({den}) * {scale})))"


def _bounds(where: str, group: str | None = None, lower: float = 0.05, upper: float = 0.95) -> str:
    """CTEs ``ranked`` and ``bounds`` (``g, n, lo, hi``): exact percentiles at 0-based position
    (n - 1) * q over the rows of ``typed`` matching ``where``, from the two neighbouring ranks, linearly
    interpolated only when the neighbours differ (so a shared value is returned exactly)."""
    g = group or "0"

    def pick(q: float, offset: int) -> str:
        rank = f"least(CAST(floor(CAST(n - 1 AS DOUBLE) * {q}) AS BIGINT) + {offset}, n)"
        return f"max(temp_value) FILTER (WHERE r = {rank})"

    def value(q: float) -> str:
        a, b = pick(q, 1), pick(q, 2)
        frac = f"any_value(CAST(n - 1 AS DOUBLE) * {q} - floor(CAST(n - 1 AS DOUBLE) * {q}))"
        return f"CASE WHEN {a} = {b} THEN {a} ELSE {a} + ({b} - {a}) * {frac} END"

    return f"""
, ranked AS (
  SELECT {g} AS g, temp_value, row_number() OVER (PARTITION BY {g} ORDER BY temp_value) AS r,
         count(*) OVER (PARTITION BY {g}) AS n
  FROM typed WHERE temp_value IS NOT NULL AND ({where})
), bounds AS (
  SELECT g, any_value(n) AS n, {value(lower)} AS lo, {value(upper)} AS hi FROM ranked GROUP BY g
)
"""


def _mean(units: str = "temp_units") -> str:
    """The mean of ``units`` as DOUBLE (null without values)."""
    return f"CASE WHEN count({units}) > 0 THEN CAST(sum({units}) AS DOUBLE) / count({units}) / 1e18 END"


def _mean_key(units: str = "temp_units") -> str:
    """An exact ordering key for the mean (twelve places)."""
    n = f"count({units})"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE {_ratio(f'sum({units})', n, 12)} END"


DAILY_MEAN_SQL = TYPED_READINGS_SQL + f"""
SELECT strftime(day, '%Y-%m-%d') AS date, {_mean()} AS temp, count(temp_value) AS readings
FROM typed WHERE day IS NOT NULL GROUP BY day
"""

DAILY_EXTREMES_SQL = TYPED_READINGS_SQL + f"""
, daily AS (
  SELECT strftime(day, '%Y-%m-%d') AS date, {_mean_key()} AS k, {_mean()} AS temp
  FROM typed WHERE day IS NOT NULL GROUP BY day
), ranked AS (
  SELECT 'hottest' AS report, row_number() OVER (ORDER BY k DESC NULLS LAST, date) AS rank, date, temp FROM daily
  UNION ALL
  SELECT 'coldest', row_number() OVER (ORDER BY k ASC NULLS LAST, date), date, temp FROM daily
)
SELECT report, CAST(rank AS INTEGER) AS rank, date, temp FROM ranked WHERE rank <= 5
"""

CLEAN_READINGS_SQL = TYPED_READINGS_SQL + _bounds("label = 'in'") + """
SELECT id, room_id, strftime(day, '%Y-%m-%d') AS noted_date, temp_value AS temp, label AS out_in
FROM typed, bounds WHERE label = 'in' AND temp_value BETWEEN lo AND hi
"""

EXACT_QUANTILES_SQL = TYPED_READINGS_SQL + _bounds("label = 'in'") + """
, one AS (SELECT 0 AS g)
SELECT coalesce(n, 0) AS n, lo AS p05, hi AS p95 FROM one LEFT JOIN bounds USING (g)
"""

PERCENTILE_TRIM_ALL_SQL = TYPED_READINGS_SQL + _bounds("true") + """
SELECT id, room_id, noted_date, temp_value AS temp, out_in
FROM typed, bounds WHERE temp_value BETWEEN lo AND hi
"""

LABEL_VARIANTS_SQL = f"""
SELECT out_in AS raw_label,
       CASE WHEN out_in IN ({_TOKENS}) THEN NULL
            ELSE lower(regexp_replace(out_in, '^{_WS}+|{_WS}+$', '', 'g')) END AS label,
       count(*) AS rows
FROM iot_temp_raw GROUP BY out_in
"""

INDOOR_READINGS_SQL = TYPED_READINGS_SQL + """
SELECT id, room_id, noted_date, temp, label AS out_in FROM typed WHERE label = 'in'
"""

STRICT_TEMP_VALUES_SQL = TYPED_READINGS_SQL + """
SELECT id, temp AS temp_text, temp_value AS temp FROM typed
"""

PARSE_NOTED_DATES_SQL = TYPED_READINGS_SQL + """
SELECT id, noted_date, noted_at, strftime(day, '%Y-%m-%d') AS day FROM typed
"""

ROOM_DAILY_MEAN_SQL = TYPED_READINGS_SQL + f"""
SELECT room_key AS room_id, strftime(day, '%Y-%m-%d') AS date, {_mean()} AS temp, count(temp_value) AS readings
FROM typed WHERE room_key IS NOT NULL AND day IS NOT NULL GROUP BY room_key, day
"""

ROOM_DAILY_EXTREMES_SQL = TYPED_READINGS_SQL + f"""
, rd AS (
  SELECT room_key AS room_id, day, {_mean_key()} AS k, {_mean()} AS temp
  FROM typed WHERE room_key IS NOT NULL AND day IS NOT NULL GROUP BY room_key, day HAVING count(temp_units) > 0
), h AS (
  SELECT room_id, day, temp, row_number() OVER (PARTITION BY room_id ORDER BY k DESC, day) AS rh,
         row_number() OVER (PARTITION BY room_id ORDER BY k ASC, day) AS rc FROM rd
)
SELECT a.room_id, strftime(a.day, '%Y-%m-%d') AS hottest_date, a.temp AS hottest_temp,
       strftime(b.day, '%Y-%m-%d') AS coldest_date, b.temp AS coldest_temp
FROM h a JOIN h b ON a.room_id = b.room_id AND a.rh = 1 AND b.rc = 1
"""

ROOM_QUANTILES_SQL = TYPED_READINGS_SQL + _bounds("label = 'in' AND room_key IS NOT NULL", "room_key") + """
SELECT g AS room_id, n, lo AS p05, hi AS p95 FROM bounds
"""

ROOM_PERCENTILE_TRIM_SQL = TYPED_READINGS_SQL + _bounds("label = 'in' AND room_key IS NOT NULL", "room_key") + """
SELECT t.id, t.room_id, strftime(t.day, '%Y-%m-%d') AS noted_date, t.temp_value AS temp, t.label AS out_in
FROM typed t JOIN bounds b ON t.room_key = b.g
WHERE t.label = 'in' AND t.temp_value BETWEEN b.lo AND b.hi
"""

HOURLY_PROFILE_SQL = TYPED_READINGS_SQL + f"""
SELECT label, CAST(hour(noted_at) AS INTEGER) AS hour, count(temp_value) AS readings, {_mean()} AS temp
FROM typed WHERE label IN ('in', 'out') AND noted_at IS NOT NULL AND temp_value IS NOT NULL
GROUP BY label, hour(noted_at)
"""

MONTHLY_SUMMARY_SQL = TYPED_READINGS_SQL + f"""
SELECT strftime(day, '%Y-%m') AS month, label, count(temp_value) AS readings, {_mean()} AS mean,
       min(temp_value) AS min, max(temp_value) AS max
FROM typed WHERE label IN ('in', 'out') AND day IS NOT NULL AND temp_value IS NOT NULL
GROUP BY strftime(day, '%Y-%m'), label
"""

INDOOR_OUTDOOR_DAILY_GAP_SQL = TYPED_READINGS_SQL + """
, d AS (
  SELECT day,
         sum(temp_units) FILTER (WHERE label = 'in') AS ui, count(temp_units) FILTER (WHERE label = 'in') AS ni,
         sum(temp_units) FILTER (WHERE label = 'out') AS uo, count(temp_units) FILTER (WHERE label = 'out') AS no
  FROM typed WHERE label IN ('in', 'out') AND day IS NOT NULL GROUP BY day
)
SELECT strftime(day, '%Y-%m-%d') AS date,
       CAST(ui AS DOUBLE) / nullif(ni, 0) / 1e18 AS indoor_mean,
       CAST(uo AS DOUBLE) / nullif(no, 0) / 1e18 AS outdoor_mean,
       (CAST(ui AS DOUBLE) / nullif(ni, 0) - CAST(uo AS DOUBLE) / nullif(no, 0)) / 1e18 AS gap
FROM d
"""

ROLLING_DAILY_MEAN_SQL = TYPED_READINGS_SQL + f"""
, d AS (SELECT DISTINCT day FROM typed WHERE day IS NOT NULL AND temp_value IS NOT NULL)
SELECT strftime(d.day, '%Y-%m-%d') AS date, count(t.temp_value) AS readings_7d, {_mean('t.temp_units')} AS temp_7d
FROM d JOIN typed t ON t.day BETWEEN d.day - INTERVAL 6 DAY AND d.day AND t.temp_value IS NOT NULL
GROUP BY d.day
"""

READINGS_QUALITY_REPORT_SQL = TYPED_READINGS_SQL + """
SELECT 'id' AS "column", count(*) AS rows, count(*) FILTER (WHERE id IS NULL OR id IN (""" + _TOKENS + """)) AS missing, 0 AS invalid FROM typed
UNION ALL SELECT 'room_id', count(*), count(*) FILTER (WHERE room_key IS NULL), 0 FROM typed
UNION ALL SELECT 'noted_date', count(*), count(*) FILTER (WHERE date_text IS NULL), count(*) FILTER (WHERE date_text IS NOT NULL AND noted_at IS NULL) FROM typed
UNION ALL SELECT 'temp', count(*), count(*) FILTER (WHERE temp_text IS NULL), count(*) FILTER (WHERE temp_text IS NOT NULL AND temp_value IS NULL) FROM typed
UNION ALL SELECT 'out_in', count(*), count(*) FILTER (WHERE label_text IS NULL), count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN ('in', 'out')) FROM typed
"""

DUPLICATE_READINGS_SQL = """
SELECT id, room_id, noted_date, temp, out_in, count(*) AS copies
FROM iot_temp_raw GROUP BY ALL HAVING count(*) > 1
"""

APPROX_DISTINCT_IDS_PER_DAY_SQL = TYPED_READINGS_SQL + """
SELECT strftime(day, '%Y-%m-%d') AS date, count(DISTINCT id) AS distinct_ids FROM typed WHERE day IS NOT NULL GROUP BY day
"""

READINGS_DAILY_RUN_SQL = TYPED_READINGS_SQL + _bounds("label = 'in'") + """
, days AS (SELECT count(DISTINCT day) AS d FROM typed WHERE day IS NOT NULL)
, clean AS (SELECT count(*) AS c FROM typed, bounds WHERE label = 'in' AND temp_value BETWEEN lo AND hi)
SELECT 'hottest_5' AS output, least(5, d) AS rows FROM days
UNION ALL SELECT 'coldest_5', least(5, d) FROM days
UNION ALL SELECT 'clean', c FROM clean
"""

STREAM_INDOOR_READINGS_SQL = TYPED_READINGS_SQL + """
SELECT id, room_id, noted_at, temp_value AS temp, label AS out_in FROM typed WHERE label = 'in'
"""

STREAM_ROOM_HOURLY_MEANS_SQL = TYPED_READINGS_SQL + f"""
SELECT room_key AS room_id, date_trunc('hour', noted_at) AS window_start, count(temp_value) AS readings, {_mean()} AS temp
FROM typed WHERE room_key IS NOT NULL AND noted_at IS NOT NULL AND temp_value IS NOT NULL
GROUP BY room_key, date_trunc('hour', noted_at)
"""

ROOM_OUTAGES_SQL = TYPED_READINGS_SQL + """
, seen AS (SELECT DISTINCT room_key AS room_id, noted_at FROM typed WHERE room_key IS NOT NULL AND noted_at IS NOT NULL)
, gaps AS (
  SELECT room_id, noted_at AS last_seen, lead(noted_at) OVER (PARTITION BY room_id ORDER BY noted_at) AS next_seen FROM seen
)
SELECT room_id, last_seen, next_seen, date_diff('minute', last_seen, next_seen) AS minutes
FROM gaps WHERE date_diff('minute', last_seen, next_seen) > 1440
"""

PERCENTILES_TO_DATE_SQL = TYPED_READINGS_SQL + """
, v AS (SELECT day, temp_value FROM typed WHERE label = 'in' AND day IS NOT NULL AND temp_value IS NOT NULL)
SELECT strftime(d.day, '%Y-%m-%d') AS date, count(*) AS n, quantile_cont(v.temp_value, 0.05) AS p05, quantile_cont(v.temp_value, 0.95) AS p95
FROM (SELECT DISTINCT day FROM v) d JOIN v ON v.day <= d.day GROUP BY d.day
"""

FILL_MISSING_TEMPS_SQL = TYPED_READINGS_SQL + """
, points AS (
  SELECT room_key, label, noted_at, avg(temp_value) AS v FROM typed
  WHERE temp_value IS NOT NULL AND room_key IS NOT NULL AND label IS NOT NULL AND noted_at IS NOT NULL GROUP BY ALL
), wanted AS (
  SELECT DISTINCT room_key, label, noted_at FROM typed
  WHERE temp_value IS NULL AND room_key IS NOT NULL AND label IS NOT NULL AND noted_at IS NOT NULL
), estimated AS (
  SELECT w.room_key, w.label, w.noted_at,
         CASE WHEN b.noted_at < a.noted_at THEN b.v + (a.v - b.v) * date_diff('second', b.noted_at, w.noted_at) / date_diff('second', b.noted_at, a.noted_at)
              ELSE coalesce(b.v, a.v) END AS v
  FROM wanted w
  ASOF LEFT JOIN points b ON w.room_key = b.room_key AND w.label = b.label AND w.noted_at >= b.noted_at
  ASOF LEFT JOIN points a ON w.room_key = a.room_key AND w.label = a.label AND w.noted_at <= a.noted_at
)
SELECT id, room_id, t.noted_at, t.label, coalesce(temp_value, v) AS temp, temp_value IS NULL AND v IS NOT NULL AS filled
FROM typed t LEFT JOIN estimated e ON temp_value IS NULL AND t.room_key = e.room_key AND t.label = e.label AND t.noted_at = e.noted_at
"""
