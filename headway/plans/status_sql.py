"""DuckDB SQL stating what the daily-status jobs return.

Alert days come from a nested-loop interval test against a generated day series,
and runs from a lag-and-running-sum scan, where the jobs explode alerts into days and
use gaps-and-islands numbering.
"""

from headway.plans.alerts_sql import OCCURRENCES
from headway.plans.delay_sql import SUMMARY

PRECEDENCE = """['NO_SERVICE', 'REDUCED_SERVICE', 'SIGNIFICANT_DELAYS', 'MODIFIED_SERVICE', 'DETOUR',
               'STOP_MOVED', 'OTHER_EFFECT', 'UNKNOWN_EFFECT']"""

STATUS = SUMMARY + "," + OCCURRENCES + """,
lines AS (SELECT DISTINCT line FROM rs),
spine AS (
    SELECT l.line, CAST(g.d AS DATE) AS date
    FROM lines l, bounds b, generate_series(b.first_date, b.as_of, INTERVAL 1 DAY) AS g(d)
),
la AS (
    SELECT l.line, o.id, o.route_id, o.direction_id, o.start, o."end", o.effect, o.header, o.n_stops
    FROM lines l JOIN occ o
      ON o.route_id = CASE WHEN l.line IN ('Red-A', 'Red-B') THEN 'Red' ELSE l.line END
),
ela AS (
    SELECT l.line, o.id, o.route_id, o.direction_id, o.start, o."end", o.effect, o.header
    FROM lines l JOIN elig o
      ON o.route_id = CASE WHEN l.line IN ('Red-A', 'Red-B') THEN 'Red' ELSE l.line END
),
ad AS (
    SELECT s.line, s.date, a.id, a.route_id, a.direction_id, a.start, a."end", a.effect, a.header
    FROM spine s JOIN ela a
      ON a.line = s.line AND a.start < CAST(s.date AS TIMESTAMP) + INTERVAL 1 DAY
     AND a."end" > CAST(s.date AS TIMESTAMP)
),
ranked_days AS (
    SELECT *, row_number() OVER (
        PARTITION BY line, date
        ORDER BY coalesce(nullif(list_position(""" + PRECEDENCE + """, effect), 0), 99),
                 CASE WHEN list_position(""" + PRECEDENCE + """, effect) > 0
                      THEN epoch(start) - epoch("end") ELSE 0 END,
                 start, id, direction_id NULLS FIRST) AS rn
    FROM ad
),
daily AS (
    SELECT s.line, s.date, r.effect, r.header AS reason
    FROM spine s LEFT JOIN ranked_days r ON r.rn = 1 AND r.line = s.line AND r.date = s.date
),
breaks AS (
    SELECT *, CASE WHEN effect IS NOT DISTINCT FROM lag(effect) OVER (PARTITION BY line ORDER BY date)
                   THEN 0 ELSE 1 END AS brk
    FROM daily
),
runs AS (
    SELECT *, sum(brk) OVER (PARTITION BY line ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM breaks
),
run_reason AS (
    SELECT line, run, reason, row_number() OVER (
        PARTITION BY line, run ORDER BY length(reason) DESC NULLS LAST, date) AS rr
    FROM runs
),
ranges AS (
    SELECT r.line, min(r.date) AS start, max(r.date) AS "end", count(*) AS days,
           any_value(r.effect) AS effect, any_value(x.reason) AS reason
    FROM runs r JOIN run_reason x ON x.line = r.line AND x.run = r.run AND x.rr = 1
    WHERE r.effect IS NOT NULL
    GROUP BY r.line, r.run
),
clipped AS (
    SELECT line, greatest(start, CAST(b.as_of - INTERVAL 364 DAY AS DATE)) AS start, "end",
           datediff('day', greatest(start, CAST(b.as_of - INTERVAL 364 DAY AS DATE)), "end") + 1 AS days,
           effect, reason
    FROM ranges, bounds b WHERE "end" > CAST(b.as_of - INTERVAL 365 DAY AS DATE)
),
windowed AS (
    SELECT d.* FROM daily d, bounds b WHERE d.date > CAST(b.as_of - INTERVAL 365 DAY AS DATE)
),
availability AS (
    SELECT line, count(*) AS classifiable_days, count(*) FILTER (WHERE effect IS NULL) AS normal_days,
           count(*) FILTER (WHERE effect IS NOT NULL) AS affected_days,
           round_even(1000 * count(*) FILTER (WHERE effect IS NULL) / count(*), 0) / 10 AS availability_pct
    FROM windowed GROUP BY line
)"""

LINE_DATE_SPINE = STATUS + "\nSELECT * FROM spine"
LINE_ALERTS = STATUS + "\nSELECT * FROM la"
ALERT_DAYS = STATUS + "\nSELECT * FROM ad"
DAILY_STATUS = STATUS + "\nSELECT * FROM daily"
STATUS_RANGES = STATUS + "\nSELECT * FROM ranges"
CLIP_STATUS_RANGES = STATUS + "\nSELECT * FROM clipped"
LINE_AVAILABILITY = STATUS + "\nSELECT * FROM availability"
DISRUPTION_DAYS_BY_EFFECT = STATUS + """
SELECT line, effect, count(*) AS days FROM windowed WHERE effect IS NOT NULL GROUP BY ALL"""
EFFECT_LEGEND = STATUS + "\nSELECT DISTINCT line, effect FROM clipped"

# Status digest: each subway route with its own eligible alerts over fixed dates.
STATUS_DIGEST = "WITH" + OCCURRENCES + """,
routes AS (
    SELECT unnest(['Red', 'Orange', 'Blue', 'Green-B', 'Green-C', 'Green-D', 'Green-E', 'Mattapan']) AS route_id
),
rspine AS (
    SELECT r.route_id, CAST(g.d AS DATE) AS date
    FROM routes r, generate_series(DATE '2023-07-01', DATE '2024-06-30', INTERVAL 1 DAY) AS g(d)
),
rad AS (
    SELECT s.route_id, s.date, a.id, a.direction_id, a.start, a."end", a.effect, a.header
    FROM rspine s JOIN elig a
      ON a.route_id = s.route_id AND a.start < CAST(s.date AS TIMESTAMP) + INTERVAL 1 DAY
     AND a."end" > CAST(s.date AS TIMESTAMP)
),
rranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY route_id, date
        ORDER BY coalesce(nullif(list_position(""" + PRECEDENCE + """, effect), 0), 99),
                 CASE WHEN list_position(""" + PRECEDENCE + """, effect) > 0
                      THEN epoch(start) - epoch("end") ELSE 0 END,
                 start, id, direction_id NULLS FIRST) AS rn
    FROM rad
),
rdaily AS (
    SELECT s.route_id, s.date, r.effect, r.header AS reason
    FROM rspine s LEFT JOIN rranked r ON r.rn = 1 AND r.route_id = s.route_id AND r.date = s.date
),
rbreaks AS (
    SELECT *, CASE WHEN effect IS NOT DISTINCT FROM lag(effect) OVER (PARTITION BY route_id ORDER BY date)
                   THEN 0 ELSE 1 END AS brk
    FROM rdaily
),
rruns AS (
    SELECT *, sum(brk) OVER (PARTITION BY route_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM rbreaks
),
rreason AS (
    SELECT route_id, run, reason,
           row_number() OVER (PARTITION BY route_id, run ORDER BY length(reason) DESC NULLS LAST, date) AS rr
    FROM rruns
),
rranges AS (
    SELECT r.route_id, min(r.date) AS start, max(r.date) AS "end", count(*) AS days,
           any_value(r.effect) AS effect, any_value(x.reason) AS reason
    FROM rruns r JOIN rreason x ON x.route_id = r.route_id AND x.run = r.run AND x.rr = 1
    WHERE r.effect IS NOT NULL
    GROUP BY r.route_id, r.run
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY start) AS i FROM rranges
)
SELECT r.route_id,
       (SELECT count(*) FROM rranges x WHERE x.route_id = r.route_id) AS n_ranges,
       coalesce((SELECT list({'start': n.start, 'end': n."end", 'days': n.days, 'effect': n.effect,
                              'reason': coalesce(substring(n.reason, 1, 90), '')} ORDER BY n.start)
                 FROM numbered n WHERE n.route_id = r.route_id AND n.i <= 15), []) AS ranges
FROM routes r"""
