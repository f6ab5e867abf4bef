"""DuckDB SQL stating what the alert jobs return, over the raw ``alert_snapshots`` view.

The latest snapshot is found by ranking rows within an occurrence, where the jobs use
a mergeable ``max_by`` state.
"""

SNAPSHOTS = """
snap AS (
    SELECT id, effect, cause, header_text AS header, start_datetime AS start,
           end_datetime AS "end", route_id, CAST(direction_id AS BOOLEAN) AS direction_id,
           stop_id, last_modified_datetime AS last_modified
    FROM alert_snapshots
    WHERE route_id IN ('Red', 'Orange', 'Blue', 'Green-B', 'Green-C', 'Green-D', 'Green-E', 'Mattapan')
      AND start_datetime >= TIMESTAMP '2023-01-01 00:00:00'
)"""

OCCURRENCES = SNAPSHOTS + """,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, route_id, direction_id, start
        ORDER BY (last_modified IS NULL) DESC, last_modified DESC NULLS LAST,
                 effect DESC NULLS LAST, cause DESC NULLS LAST, header DESC NULLS LAST) AS rn
    FROM snap
),
grouped AS (
    SELECT id, route_id, direction_id, start, max("end") AS "end", count(DISTINCT stop_id) AS n_stops
    FROM snap GROUP BY ALL
),
occ AS (
    SELECT g.id, g.route_id, g.direction_id, g.start, g."end", r.effect, r.cause, r.header, g.n_stops
    FROM grouped g JOIN ranked r
      ON r.rn = 1 AND r.id = g.id AND r.route_id = g.route_id AND r.start = g.start
     AND r.direction_id IS NOT DISTINCT FROM g.direction_id
),
rules AS (
    SELECT *,
        effect IS NULL OR effect NOT IN ('ACCESSIBILITY_ISSUE', 'ADDITIONAL_SERVICE') AS effect_ok,
        coalesce("end" - start >= INTERVAL 12 HOUR, false) AS duration_ok,
        NOT (n_stops BETWEEN 1 AND 2) AS scope_ok,
        NOT coalesce(regexp_matches(header, 'parking|garage', 'i')
                     AND NOT regexp_matches(substring(header, 1, 50),
                                            'Orange Line|Red Line|Blue Line|Green Line|Mattapan', 'i'),
                     false) AS facility_ok
    FROM occ
),
elig AS (
    SELECT id, route_id, direction_id, start, "end", effect, cause, header, n_stops FROM rules
    WHERE effect_ok AND duration_ok AND scope_ok AND facility_ok
)"""

SCAN_ALERT_SNAPSHOTS = "WITH" + SNAPSHOTS + """
SELECT id, effect, cause, header, start, "end", route_id, direction_id, stop_id, last_modified FROM snap"""

ALERT_OCCURRENCES = "WITH" + OCCURRENCES + "\nSELECT * FROM occ"

ALERT_EFFECT_COUNTS = "WITH" + OCCURRENCES + """
SELECT effect, count(*) AS n FROM occ WHERE effect IS NOT NULL GROUP BY effect"""

ALERT_EFFECT_FILTER = "WITH" + OCCURRENCES + "\nSELECT id, route_id, direction_id, start, effect_ok AS passes FROM rules"
ALERT_DURATION_FILTER = "WITH" + OCCURRENCES + "\nSELECT id, route_id, direction_id, start, duration_ok AS passes FROM rules"
ALERT_SCOPE_FILTER = "WITH" + OCCURRENCES + "\nSELECT id, route_id, direction_id, start, scope_ok AS passes FROM rules"
ALERT_FACILITY_FILTER = "WITH" + OCCURRENCES + "\nSELECT id, route_id, direction_id, start, facility_ok AS passes FROM rules"

ELIGIBLE_ALERTS = "WITH" + OCCURRENCES + "\nSELECT * FROM elig"

ALERT_ELIGIBILITY_AUDIT = "WITH" + OCCURRENCES + """
SELECT id, route_id, direction_id, start, effect_ok, duration_ok, scope_ok, facility_ok,
       effect_ok AND duration_ok AND scope_ok AND facility_ok AS eligible
FROM rules"""
