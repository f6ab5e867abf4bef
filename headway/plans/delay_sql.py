"""DuckDB SQL stating what the delay and schedule jobs return, over the input tables.

Each constant is a complete query over views named after the input tables. The
tests run them in DuckDB and compare with the Spark jobs. The statements are written
independently of the Spark plans: nested-loop interval tests, window functions and
``quantile_cont`` where the jobs use explosions, sketches and blends in tenths.
"""

CALENDAR = """
calendar AS (
    SELECT CAST(strptime(CAST(service_date AS VARCHAR), '%Y%m%d') AS DATE) AS service_date,
           route_id, service_id, static_version_key
    FROM service_calendar
)"""

ROSTER = CALENDAR + """,
roster AS (
    SELECT c.service_date, t.trip_id, t.static_version_key, t.route_id, t.branch_route_id,
           t.direction_id, t.service_id, coalesce(t.branch_route_id, t.route_id) AS line
    FROM calendar c
    JOIN trips t USING (route_id, service_id, static_version_key)
    WHERE NOT (t.route_id = 'Red' AND t.branch_route_id IS NULL)
)"""

# Wall clock localised in New York; a gap time moves to the top of the hour after the
# change, a time in the repeated hour has no instant.
EPOCHS = """
clock AS (
    SELECT DISTINCT service_date, scheduled_arrival_time,
           CAST(service_date AS TIMESTAMP) + to_seconds(scheduled_arrival_time) AS w
    FROM stop_events WHERE scheduled_arrival_time IS NOT NULL
),
clock_u AS (
    SELECT *, timezone('America/New_York', w) AS u FROM clock
),
epochs AS (
    SELECT service_date, scheduled_arrival_time,
           CASE
             WHEN timezone('America/New_York', u - INTERVAL 1 HOUR) = w
               OR timezone('America/New_York', u + INTERVAL 1 HOUR) = w THEN NULL
             WHEN timezone('America/New_York', u) <> w
               THEN CAST(epoch(u) AS BIGINT) - (CAST(epoch(u) AS BIGINT) % 3600)
             ELSE CAST(epoch(u) AS BIGINT)
           END AS scheduled_epoch
    FROM clock_u
)"""

OBSERVATIONS = "WITH" + ROSTER + "," + EPOCHS + """,
obs AS (
    SELECT e.service_date, e.trip_id, coalesce(e.branch_route_id, e.route_id) AS line,
           e.route_id, e.direction_id,
           CAST(((e.scheduled_arrival_time // 3600) % 24 + 24) % 24 AS TINYINT) AS hour,
           e.stop_timestamp - p.scheduled_epoch AS delay
    FROM stop_events e
    JOIN epochs p USING (service_date, scheduled_arrival_time)
    WHERE e.stop_timestamp IS NOT NULL
      AND NOT (e.route_id = 'Red' AND e.branch_route_id IS NULL)
      AND e.direction_id IS NOT NULL
      AND p.scheduled_epoch IS NOT NULL
      AND abs(e.stop_timestamp - p.scheduled_epoch) <= 3600
      AND EXISTS (SELECT 1 FROM roster r WHERE r.service_date = e.service_date AND r.trip_id = e.trip_id)
)"""

SUMMARY = OBSERVATIONS + """,
summary AS (
    SELECT service_date, line, route_id, direction_id, hour,
           round_even(quantile_cont(delay, 0.5), 1) AS delay_p50_sec,
           round_even(quantile_cont(delay, 0.9), 1) AS delay_p90_sec,
           count(*) AS n
    FROM obs GROUP BY ALL
),
rs AS (SELECT * FROM summary WHERE line <> 'Red'),
bounds AS (SELECT min(service_date) AS first_date, max(service_date) AS as_of FROM rs)"""

HOURLY_DELAY_SUMMARY = SUMMARY + "\nSELECT * FROM summary"

SCHEDULED_ROSTER = "WITH" + ROSTER + "\nSELECT * FROM roster"

ROSTERED_OBSERVATIONS = "WITH" + ROSTER + """
SELECT service_date, trip_id, route_id, branch_route_id, direction_id, stop_sequence, stop_id,
       scheduled_arrival_time, stop_timestamp
FROM stop_events e
WHERE EXISTS (SELECT 1 FROM roster r WHERE r.service_date = e.service_date AND r.trip_id = e.trip_id)"""

COMPLETE_OBSERVATIONS = """
SELECT service_date, trip_id, route_id, branch_route_id, direction_id, stop_sequence, stop_id,
       scheduled_arrival_time, stop_timestamp
FROM stop_events WHERE stop_timestamp IS NOT NULL AND scheduled_arrival_time IS NOT NULL"""

RESOLVE_LINE = """
SELECT service_date, trip_id, route_id, branch_route_id, stop_sequence,
       coalesce(branch_route_id, route_id) AS line
FROM stop_events WHERE NOT (route_id = 'Red' AND branch_route_id IS NULL)"""

SCHEDULED_EPOCH = "WITH" + EPOCHS + "\nSELECT * FROM epochs"

ARRIVAL_DELAY = "WITH" + EPOCHS + """
SELECT e.service_date, e.trip_id, e.stop_sequence, e.stop_id,
       e.stop_timestamp - p.scheduled_epoch AS arrival_delay_sec
FROM stop_events e JOIN epochs p USING (service_date, scheduled_arrival_time)
WHERE e.stop_timestamp IS NOT NULL AND p.scheduled_epoch IS NOT NULL
  AND abs(e.stop_timestamp - p.scheduled_epoch) <= 3600"""

SCHEDULED_HOUR = """
SELECT DISTINCT scheduled_arrival_time,
       CAST(((scheduled_arrival_time // 3600) % 24 + 24) % 24 AS TINYINT) AS hour
FROM stop_events WHERE scheduled_arrival_time IS NOT NULL"""

STOP_CALLS = ROSTER + """,
calls AS (
    SELECT r.service_date, r.line, r.route_id, r.direction_id, s.trip_id, s.static_version_key,
           s.stop_sequence, s.stop_id, s.arrival_time
    FROM roster r JOIN stop_times s USING (trip_id, static_version_key)
)"""

SCHEDULED_STOP_TIMES = "WITH" + STOP_CALLS + "\nSELECT * FROM calls"

SCHEDULE_FOOTPRINT = "WITH" + STOP_CALLS + """
SELECT DISTINCT service_date, line, route_id, direction_id, stop_id FROM calls"""

SCHEDULED_TRIP_COUNTS = "WITH" + ROSTER + """
SELECT service_date, line, direction_id, count(DISTINCT trip_id) AS scheduled_trips
FROM roster GROUP BY ALL"""

WEIGHTED_BLEND = SUMMARY + """
SELECT line, sum(delay_p50_sec * n) / sum(n) AS delay_p50_sec,
       sum(delay_p90_sec * n) / sum(n) AS delay_p90_sec, sum(n) AS n
FROM rs GROUP BY line"""

# Fragments below assume the summary CTEs. Blends sum integer tenths, so half-even
# rounding sees the exact quotient.
BLEND_P50 = "sum(CAST(round(delay_p50_sec * 10) AS BIGINT) * n) / sum(n) / 10"
BLEND_P90 = "sum(CAST(round(delay_p90_sec * 10) AS BIGINT) * n) / sum(n) / 10"
ROUNDED_P50 = "round_even(sum(CAST(round(delay_p50_sec * 10) AS BIGINT) * n) / sum(n), 0) / 10"
ROUNDED_P90 = "round_even(sum(CAST(round(delay_p90_sec * 10) AS BIGINT) * n) / sum(n), 0) / 10"

TRAILING_CTE = """,
recent AS (SELECT rs.* FROM rs, bounds WHERE rs.service_date >= bounds.as_of - INTERVAL 30 DAY)"""

SERIES_CTE = """,
series AS (
    SELECT line, route_id, direction_id, service_date,
           """ + ROUNDED_P50 + """ AS delay_p50_sec,
           """ + ROUNDED_P90 + """ AS delay_p90_sec
    FROM rs, bounds WHERE rs.service_date >= bounds.as_of - INTERVAL 365 DAY
    GROUP BY line, route_id, direction_id, service_date
)"""

DURATIONS_CTE = """,
spans AS (
    SELECT r.line, r.service_date, r.trip_id, max(s.arrival_time) - min(s.arrival_time) AS span
    FROM roster r JOIN stop_times s USING (trip_id, static_version_key), bounds
    WHERE r.service_date BETWEEN bounds.as_of - INTERVAL 29 DAY AND bounds.as_of
    GROUP BY ALL
),
durations AS (
    SELECT line, max(m) AS scheduled_duration_sec
    FROM (SELECT line, service_date, quantile_cont(span, 0.5) AS m FROM spans GROUP BY ALL)
    GROUP BY line
)"""

WEIGHTED_BLEND = SUMMARY + """
SELECT line, """ + BLEND_P50 + """ AS delay_p50_sec, """ + BLEND_P90 + """ AS delay_p90_sec, sum(n) AS n
FROM rs GROUP BY line"""

TRAILING_WINDOW = SUMMARY + TRAILING_CTE + "\nSELECT * FROM recent"

DAILY_DELAY_TREND = SUMMARY + TRAILING_CTE + """
SELECT line, service_date, """ + ROUNDED_P50 + """ AS delay_p50_sec FROM recent GROUP BY ALL"""

DIRECTION_DELAY_SERIES = SUMMARY + SERIES_CTE + "\nSELECT * FROM series"

SCHEDULED_DURATION = SUMMARY + DURATIONS_CTE + "\nSELECT * FROM durations"

HOURLY_DELAY_PROFILE = SUMMARY + TRAILING_CTE + """
SELECT line, hour, """ + ROUNDED_P50 + """ AS delay_p50_sec, """ + ROUNDED_P90 + """ AS delay_p90_sec,
       sum(n) AS n
FROM recent GROUP BY ALL"""

WORST_DELAY_DAYS = SUMMARY + """,
daily AS (
    SELECT line, service_date, """ + ROUNDED_P50 + """ AS delay_p50_sec
    FROM rs, bounds WHERE rs.service_date >= bounds.as_of - INTERVAL 365 DAY GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY delay_p50_sec DESC, service_date) AS rank
    FROM daily
)
SELECT line, CAST(rank AS INTEGER) AS rank, service_date, delay_p50_sec FROM ranked WHERE rank <= 5"""
QUALITY = "WITH" + ROSTER + "," + EPOCHS + """,
keys AS (SELECT DISTINCT service_date, trip_id FROM roster),
classified AS (
    SELECT e.*,
      CASE
        WHEN e.stop_timestamp IS NULL OR e.scheduled_arrival_time IS NULL THEN 'missing_time'
        WHEN k.trip_id IS NULL THEN 'not_rostered'
        WHEN e.route_id = 'Red' AND e.branch_route_id IS NULL THEN 'unbranched_red'
        WHEN e.direction_id IS NULL THEN 'null_direction'
        WHEN p.scheduled_epoch IS NULL THEN 'no_instant'
        WHEN abs(e.stop_timestamp - p.scheduled_epoch) > 3600 THEN 'implausible_delay'
      END AS reason
    FROM stop_events e
    LEFT JOIN keys k ON k.service_date = e.service_date AND k.trip_id = e.trip_id
    LEFT JOIN epochs p ON p.service_date = e.service_date
                      AND p.scheduled_arrival_time = e.scheduled_arrival_time
)"""

STOP_EVENT_QUALITY = QUALITY + """,
distinct_rows AS (
    SELECT service_date, count(*) AS d FROM (SELECT DISTINCT * EXCLUDE (reason) FROM classified)
    GROUP BY service_date
)
SELECT c.service_date, count(*) AS rows, count(*) - any_value(d.d) AS repeated_rows,
       count(*) FILTER (WHERE reason = 'missing_time') AS missing_time,
       count(*) FILTER (WHERE reason = 'not_rostered') AS not_rostered,
       count(*) FILTER (WHERE reason = 'unbranched_red') AS unbranched_red,
       count(*) FILTER (WHERE reason = 'null_direction') AS null_direction,
       count(*) FILTER (WHERE reason = 'no_instant') AS no_instant,
       count(*) FILTER (WHERE reason = 'implausible_delay') AS implausible_delay,
       count(*) FILTER (WHERE reason IS NULL) AS accepted
FROM classified c JOIN distinct_rows d USING (service_date)
GROUP BY c.service_date"""

DELAY_BY_WEEKDAY = SUMMARY + """
SELECT line, CAST(dayofweek(service_date) AS INTEGER) AS weekday,
       """ + ROUNDED_P50 + """ AS delay_p50_sec, """ + ROUNDED_P90 + """ AS delay_p90_sec, sum(n) AS n
FROM rs, bounds WHERE rs.service_date >= bounds.as_of - INTERVAL 365 DAY
GROUP BY ALL"""
