"""DuckDB SQL stating what the service jobs return: plain joins on ranges, correlated
subqueries and row numbers where the jobs use windows, day spans and aggregated revisions."""

from headway.plans.alerts_sql import OCCURRENCES, SNAPSHOTS
from headway.plans.delay_sql import EPOCHS, STOP_CALLS, SUMMARY

OBSERVED = "WITH" + STOP_CALLS + "," + EPOCHS + """,
observed AS (
    SELECT e.service_date, coalesce(e.branch_route_id, e.route_id) AS line, e.direction_id, e.trip_id, e.stop_sequence,
           e.stop_id, e.stop_timestamp AS ts, e.scheduled_arrival_time AS planned, e.stop_timestamp - p.scheduled_epoch AS delay
    FROM stop_events e JOIN epochs p USING (service_date, scheduled_arrival_time)
    WHERE e.direction_id IS NOT NULL AND NOT (e.route_id = 'Red' AND e.branch_route_id IS NULL)
      AND abs(e.stop_timestamp - p.scheduled_epoch) <= 3600
      AND EXISTS (SELECT 1 FROM roster r WHERE r.service_date = e.service_date AND r.trip_id = e.trip_id)
)"""

CALLS = OBSERVED + """,
made AS (
    SELECT * FROM observed QUALIFY row_number() OVER (
        PARTITION BY service_date, line, direction_id, trip_id, stop_sequence, stop_id ORDER BY ts DESC, planned DESC) = 1
)"""

SLOW_SEGMENTS = CALLS + """
SELECT CAST(date_trunc('month', a.service_date) AS DATE) AS month, a.line, a.direction_id, a.stop_id AS from_stop_id,
       b.stop_id AS to_stop_id, count(*) AS n,
       quantile_cont(b.ts - a.ts, 0.5) AS run_p50_sec, quantile_cont(b.ts - a.ts, 0.9) AS run_p90_sec,
       quantile_cont(b.delay - a.delay, 0.5) AS lost_p50_sec, quantile_cont(b.delay - a.delay, 0.9) AS lost_p90_sec
FROM made a JOIN made b USING (service_date, line, direction_id, trip_id)
WHERE b.stop_sequence = a.stop_sequence + 1 GROUP BY ALL"""

ACTUAL_TRIP_TIMES = CALLS + """,
newest AS (
    SELECT * FROM calls QUALIFY static_version_key = max(static_version_key) OVER (PARTITION BY service_date, line, direction_id, trip_id)
),
ends AS (
    SELECT service_date, line, direction_id, trip_id, min(stop_sequence) AS s1, arg_min(stop_id, stop_sequence) AS stop1,
           max(stop_sequence) AS s2, arg_max(stop_id, stop_sequence) AS stop2
    FROM newest GROUP BY ALL HAVING s1 < s2
),
timed AS (
    SELECT e.service_date, e.line, e.direction_id, b.ts - a.ts AS actual, b.ts - a.ts - (b.delay - a.delay) AS scheduled
    FROM ends e
    JOIN made a ON (a.service_date, a.line, a.direction_id, a.trip_id, a.stop_sequence, a.stop_id)
                 = (e.service_date, e.line, e.direction_id, e.trip_id, e.s1, e.stop1)
    JOIN made b ON (b.service_date, b.line, b.direction_id, b.trip_id, b.stop_sequence, b.stop_id)
                 = (e.service_date, e.line, e.direction_id, e.trip_id, e.s2, e.stop2)
)
SELECT service_date, line, direction_id, count(*) AS trips, quantile_cont(actual, 0.5) AS actual_p50_sec,
       quantile_cont(actual, 0.9) AS actual_p90_sec, quantile_cont(scheduled, 0.5) AS scheduled_p50_sec
FROM timed GROUP BY ALL"""

TRAIN_SPACING_REGULARITY = OBSERVED + """,
trains AS (
    SELECT service_date, coalesce(branch_route_id, route_id) AS line, direction_id, stop_id, trip_id,
           stop_timestamp AS ts, scheduled_arrival_time AS planned
    FROM stop_events
    WHERE stop_timestamp IS NOT NULL AND direction_id IS NOT NULL AND NOT (route_id = 'Red' AND branch_route_id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY service_date, line, direction_id, stop_id, trip_id
                               ORDER BY ts DESC, planned DESC NULLS LAST) = 1
),
spaced AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY service_date, line, direction_id, stop_id ORDER BY ts, trip_id) AS observed
    FROM trains
),
usable AS (SELECT DISTINCT service_date, line, direction_id, stop_id, trip_id, ts, planned FROM observed),
timetable AS (SELECT DISTINCT service_date, line, direction_id, stop_id, arrival_time FROM calls),
both_spacings AS (
    SELECT s.*, s.planned - t.arrival_time AS scheduled
    FROM spaced s
    SEMI JOIN usable USING (service_date, line, direction_id, stop_id, trip_id, ts, planned)
    ASOF JOIN timetable t ON s.service_date = t.service_date AND s.line = t.line AND s.direction_id = t.direction_id
                         AND s.stop_id = t.stop_id AND s.planned > t.arrival_time
    WHERE s.observed IS NOT NULL
)
SELECT line, direction_id, CAST(((planned // 3600) % 24 + 24) % 24 AS TINYINT) AS hour, count(*) AS n,
       quantile_cont(observed, 0.5) AS observed_p50_sec, quantile_cont(scheduled, 0.5) AS scheduled_p50_sec,
       quantile_cont(observed - scheduled, 0.5) AS excess_p50_sec, quantile_cont(observed - scheduled, 0.9) AS excess_p90_sec
FROM both_spacings GROUP BY ALL"""

DELAY_UNDER_ALERTS = OBSERVED + "," + OCCURRENCES + """,
numbered AS (
    SELECT line, delay, row_number() OVER () AS i,
           timezone('America/New_York', to_timestamp(ts)) AS moment,
           CASE WHEN line IN ('Red-A', 'Red-B') THEN 'Red' ELSE line END AS alert_route
    FROM observed
),
covered AS (
    SELECT DISTINCT n.i, n.line, n.delay, o.effect
    FROM numbered n JOIN occ o ON o.route_id = n.alert_route AND o.start <= n.moment AND n.moment < o."end"
),
clear AS (
    SELECT line, count(*) AS n, quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.9) AS p90
    FROM numbered WHERE i NOT IN (SELECT i FROM covered) GROUP BY line
)
SELECT c.line, c.effect, count(*) AS n, quantile_cont(c.delay, 0.5) AS delay_p50_sec, quantile_cont(c.delay, 0.9) AS delay_p90_sec,
       coalesce(any_value(k.n), 0) AS clear_n, any_value(k.p50) AS clear_p50_sec, any_value(k.p90) AS clear_p90_sec
FROM covered c LEFT JOIN clear k USING (line) GROUP BY c.line, c.effect"""

STOP_CLOSURES = "WITH" + STOP_CALLS + "," + SNAPSHOTS + """,
served AS (SELECT DISTINCT service_date, line, direction_id, stop_id FROM calls),
days AS (SELECT DISTINCT service_date, line, direction_id FROM served),
gaps AS (
    SELECT *, lag(service_date) OVER (PARTITION BY line, direction_id, stop_id ORDER BY service_date) AS before FROM served
),
closed AS (
    SELECT g.line, g.direction_id, g.stop_id, min(d.service_date) AS first_date, max(d.service_date) AS last_date,
           count(*) AS service_days
    FROM gaps g JOIN days d ON d.line = g.line AND d.direction_id = g.direction_id
                           AND d.service_date > g.before AND d.service_date < g.service_date
    GROUP BY g.line, g.direction_id, g.stop_id, g.service_date
)
SELECT *, EXISTS (
    SELECT 1 FROM snap s
    WHERE s.stop_id = c.stop_id AND s.route_id = CASE WHEN c.line IN ('Red-A', 'Red-B') THEN 'Red' ELSE c.line END
      AND s.start < CAST(c.last_date AS TIMESTAMP) + INTERVAL 1 DAY AND s."end" > CAST(c.first_date AS TIMESTAMP)
) AS announced
FROM closed c"""

ALERT_END_SLIP = "WITH" + OCCURRENCES + """,
announced AS (SELECT * FROM snap WHERE "end" IS NOT NULL AND last_modified IS NOT NULL),
slips AS (
    SELECT id, route_id, direction_id, start,
           epoch(first("end" ORDER BY last_modified DESC, "end" DESC)) - epoch(first("end" ORDER BY last_modified, "end" DESC)) AS slip
    FROM announced GROUP BY ALL
)
SELECT s.route_id, o.effect, count(*) AS occurrences, count(*) FILTER (WHERE slip > 0) AS extended,
       count(*) FILTER (WHERE slip < 0) AS shortened, quantile_cont(slip, 0.5) AS slip_p50_sec, quantile_cont(slip, 0.9) AS slip_p90_sec
FROM slips s JOIN occ o ON o.id = s.id AND o.route_id = s.route_id AND o.start = s.start
                       AND o.direction_id IS NOT DISTINCT FROM s.direction_id
GROUP BY ALL"""

POOLED_DELAY_HISTORY = SUMMARY + """
SELECT w.window_days, o.line, o.direction_id, count(*) AS n,
       quantile_cont(o.delay, 0.5) AS delay_p50_sec, quantile_cont(o.delay, 0.9) AS delay_p90_sec
FROM obs o, bounds b, (VALUES (30), (365)) w(window_days)
WHERE o.line <> 'Red' AND o.service_date >= b.as_of - CAST(w.window_days AS INTEGER)
GROUP BY ALL"""
