"""DuckDB SQL stating what the report jobs return.

Masking tests each series row against the line's ranges directly, bounds pick
sorted positions with ``row_number``, and the calendar is generated per line.
"""

from headway.plans.delay_sql import DURATIONS_CTE, ROUNDED_P50, ROUNDED_P90, SERIES_CTE, TRAILING_CTE
from headway.plans.status_sql import STATUS

OVERVIEW = STATUS + TRAILING_CTE + DURATIONS_CTE + SERIES_CTE + """,
blend AS (
    SELECT line, """ + ROUNDED_P50 + """ AS delay_p50_sec, """ + ROUNDED_P90 + """ AS delay_p90_sec,
           sum(n) AS n
    FROM recent GROUP BY line
),
overview AS (
    SELECT coalesce(b.line, d.line) AS line, b.delay_p50_sec, b.delay_p90_sec,
           coalesce(b.n, 0) AS n_observations, d.scheduled_duration_sec,
           round_even(d.scheduled_duration_sec + b.delay_p50_sec, 0) AS typical_trip_sec,
           round_even(d.scheduled_duration_sec + b.delay_p90_sec, 0) AS p90_trip_sec,
           a.availability_pct, a.normal_days, a.classifiable_days
    FROM blend b FULL JOIN durations d ON b.line = d.line
    LEFT JOIN availability a ON a.line = coalesce(b.line, d.line)
),
trend AS (
    SELECT line, service_date, """ + ROUNDED_P50 + """ AS delay_p50_sec FROM recent GROUP BY ALL
),
masked AS (
    SELECT s.line, s.route_id, s.direction_id, s.service_date,
           CASE WHEN m.line IS NULL THEN s.delay_p50_sec END AS delay_p50_sec,
           CASE WHEN m.line IS NULL THEN s.delay_p90_sec END AS delay_p90_sec,
           m.line IS NOT NULL AS masked
    FROM series s LEFT JOIN (
        SELECT * FROM clipped
        WHERE effect IN ('NO_SERVICE', 'REDUCED_SERVICE', 'MODIFIED_SERVICE', 'DETOUR', 'UNKNOWN_EFFECT')
    ) m ON m.line = s.line AND s.service_date BETWEEN m.start AND m."end"
)"""

LINE_OVERVIEW = OVERVIEW + "\nSELECT * FROM overview"

MASK_DISRUPTED_DELAYS = OVERVIEW + "\nSELECT * FROM masked"

TREND_DELTA = OVERVIEW + """,
pts AS (
    SELECT line, delay_p50_sec AS v, row_number() OVER (PARTITION BY line ORDER BY service_date) AS i,
           count(*) OVER (PARTITION BY line) AS n
    FROM trend WHERE delay_p50_sec IS NOT NULL
),
d AS (
    SELECT line, CASE WHEN max(n) >= 4 THEN avg(v) FILTER (WHERE i > n // 2) - avg(v) FILTER (WHERE i <= n // 2)
                 END AS delta
    FROM pts GROUP BY line
)
SELECT o.line, d.delta,
       CASE WHEN d.delta IS NULL THEN NULL WHEN abs(d.delta) < 6 THEN 'flat'
            WHEN d.delta > 0 THEN 'worse' ELSE 'better' END AS trend
FROM overview o LEFT JOIN d USING (line)"""

ROBUST_BOUNDS = OVERVIEW + """,
vals AS (
    SELECT line, direction_id, delay_p50_sec AS v FROM masked WHERE delay_p50_sec IS NOT NULL
    UNION ALL
    SELECT line, direction_id, delay_p90_sec FROM masked WHERE delay_p90_sec IS NOT NULL
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY line, direction_id ORDER BY v) - 1 AS i,
           count(*) OVER (PARTITION BY line, direction_id) AS n
    FROM vals
),
q AS (
    SELECT line, direction_id, max(n) AS n,
           max(v) FILTER (WHERE i = floor(0.02 * (n - 1))) AS lo,
           max(v) FILTER (WHERE i = floor(0.98 * (n - 1))) AS hi
    FROM pos GROUP BY ALL
),
b AS (
    SELECT k.line, k.direction_id,
           CASE WHEN q.n >= 5 THEN CAST(floor(q.lo - CASE WHEN q.hi = q.lo THEN 60 ELSE 0.12 * (q.hi - q.lo) END) AS DOUBLE) END AS low,
           CASE WHEN q.n >= 5 THEN CAST(ceil(q.hi + CASE WHEN q.hi = q.lo THEN 60 ELSE 0.12 * (q.hi - q.lo) END) AS DOUBLE) END AS high
    FROM (SELECT DISTINCT line, direction_id FROM masked) k LEFT JOIN q USING (line, direction_id)
)
SELECT line, direction_id, low, high,
       CASE WHEN low IS NOT NULL THEN least(low, 0.0) END AS low_zero,
       CASE WHEN high IS NOT NULL THEN greatest(high, 0.0) END AS high_zero
FROM b"""

LEADERBOARD = OVERVIEW + """
SELECT line, coalesce(availability_pct, 0.0) AS metric,
       CAST(row_number() OVER (ORDER BY coalesce(availability_pct, 0.0), line) AS INTEGER) AS rank
FROM overview"""

SERVICE_TONES = OVERVIEW + """
SELECT line,
  CASE WHEN delay_p50_sec IS NULL THEN 'neutral' WHEN delay_p50_sec <= 60 THEN 'good'
       WHEN delay_p50_sec <= 240 THEN 'warn' ELSE 'bad' END AS p50_tone,
  CASE WHEN delay_p90_sec IS NULL THEN 'neutral' WHEN delay_p90_sec <= 60 THEN 'good'
       WHEN delay_p90_sec <= 240 THEN 'warn' ELSE 'bad' END AS p90_tone,
  CASE WHEN availability_pct IS NULL THEN 'neutral' WHEN availability_pct >= 50 THEN 'good'
       WHEN availability_pct >= 20 THEN 'warn' ELSE 'bad' END AS availability_tone
FROM overview"""

STATUS_CALENDAR = OVERVIEW + """,
line_spans AS (SELECT line, min(service_date) AS f, max(service_date) AS l FROM series GROUP BY line),
grid AS (
    SELECT s.line, CAST(g.d AS DATE) AS date, CAST(g.d AS DATE) >= s.f AS in_range,
           CAST(dayofweek(CAST(g.d AS DATE)) AS INTEGER) AS weekday,
           CAST(datediff('day', s.f - CAST(dayofweek(s.f) AS INTEGER), CAST(g.d AS DATE)) // 7 AS INTEGER) AS week
    FROM line_spans s, generate_series(s.f - CAST(dayofweek(s.f) AS INTEGER), s.l, INTERVAL 1 DAY) AS g(d)
),
weeks AS (
    SELECT line, week, strftime(min(date) FILTER (WHERE in_range), '%b') AS m FROM grid GROUP BY ALL
),
labels AS (
    SELECT line, week,
           CASE WHEN m IS NOT NULL AND m IS DISTINCT FROM lag(m) OVER (PARTITION BY line ORDER BY week)
                THEN m END AS month_label
    FROM weeks
)
SELECT g.line, g.date, g.in_range, g.weekday, g.week, c.effect, l.month_label
FROM grid g
LEFT JOIN clipped c ON c.line = g.line AND g.date BETWEEN c.start AND c."end"
LEFT JOIN labels l ON l.line = g.line AND l.week = g.week"""

OVERVIEW_JSON = OVERVIEW + """
SELECT o.line, b.as_of, 30 AS window_days, 365 AS availability_window_days,
       o.delay_p50_sec, o.delay_p90_sec, o.scheduled_duration_sec, o.typical_trip_sec, o.p90_trip_sec,
       o.n_observations, o.availability_pct, o.normal_days, o.classifiable_days,
       coalesce((SELECT list({'service_date': t.service_date, 'delay_p50_sec': t.delay_p50_sec}
                             ORDER BY t.service_date)
                 FROM trend t WHERE t.line = o.line), []) AS trend
FROM overview o, bounds b"""

LINE_DETAIL_JSON = OVERVIEW + """,
dirs AS (
    SELECT line, min(route_id) AS route_id, lower(CAST(direction_id AS VARCHAR)) AS k,
           list({'service_date': service_date, 'delay_p50_sec': delay_p50_sec,
                 'delay_p90_sec': delay_p90_sec} ORDER BY service_date) AS pts
    FROM series GROUP BY line, direction_id
),
docs AS (SELECT line, min(route_id) AS route_id, map(list(k), list(pts)) AS by_direction FROM dirs GROUP BY line)
SELECT d.line, d.route_id, d.by_direction,
       coalesce((SELECT list({'start': c.start, 'end': c."end", 'days': c.days, 'effect': c.effect,
                              'reason': c.reason} ORDER BY c.start)
                 FROM clipped c WHERE c.line = d.line), []) AS status_ranges,
       replace(d.line, '/', '-') AS file_name
FROM docs d"""

# Display strings, rounded half up in integer arithmetic: trip seconds to whole minutes,
# delays (one decimal) to tenths of a minute.
TRIP_TEXT = """CASE WHEN {trip} IS NOT NULL
         THEN CAST(CAST(floor(({trip} + 30) / 60) AS BIGINT) AS VARCHAR) || ' min'
       WHEN {delay} IS NOT NULL
         THEN (CASE WHEN {delay} < 0 THEN '-' ELSE '+' END)
              || CAST((CAST(round(abs({delay}) * 10) AS BIGINT) + 30) // 60 // 10 AS VARCHAR) || '.'
              || CAST((CAST(round(abs({delay}) * 10) AS BIGINT) + 30) // 60 % 10 AS VARCHAR) || ' min'
       ELSE '—' END"""

LINE_SCORECARD = OVERVIEW + """
SELECT o.line,
       """ + TRIP_TEXT.format(trip="o.typical_trip_sec", delay="o.delay_p50_sec") + """ AS typical,
       """ + TRIP_TEXT.format(trip="o.p90_trip_sec", delay="o.delay_p90_sec") + """ AS p90,
       coalesce(printf('%.1f', o.availability_pct) || '%', '—') AS availability,
       coalesce(format('{:,}', o.n_observations), '—') AS observations,
       strftime(b.as_of, '%b %-d, %y') AS as_of
FROM overview o, bounds b"""
