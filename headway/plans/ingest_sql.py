"""DuckDB SQL stating what the refresh and scan jobs return.

The manifest after a run follows from the index, the old manifest and three counts
per stale date, so these statements state the outcome of the whole write-and-commit
sequence without running it.
"""

from headway.plans.delay_sql import CALENDAR, QUALITY, SUMMARY

STALE = """
stale AS (
    SELECT i.service_date, i.last_modified, i.file_url
    FROM partition_index i LEFT JOIN manifest m USING (service_date)
    WHERE m.last_modified IS NULL OR i.last_modified > m.last_modified
)"""

OUTCOMES = CALENDAR + "," + STALE + """,
counts AS (
    SELECT service_date, count(*) AS n_rows,
           count(*) FILTER (WHERE stop_timestamp IS NOT NULL AND scheduled_arrival_time IS NOT NULL) AS n_complete
    FROM stop_events GROUP BY service_date
),
matched AS (
    SELECT c.service_date, count(*) AS n_matched
    FROM calendar c JOIN trips t USING (route_id, service_id, static_version_key) GROUP BY c.service_date
),
outcomes AS (
    SELECT s.*, CASE WHEN coalesce(k.n_rows, 0) = 0 THEN 'empty'
                     WHEN k.n_complete > 0 AND coalesce(m.n_matched, 0) = 0 THEN 'error'
                     ELSE 'ok' END AS status
    FROM stale s LEFT JOIN counts k USING (service_date) LEFT JOIN matched m USING (service_date)
),
after AS (
    SELECT service_date, last_modified, status FROM manifest
    WHERE service_date NOT IN (SELECT service_date FROM outcomes WHERE status IN ('ok', 'empty'))
    UNION ALL
    SELECT service_date, last_modified, status FROM outcomes WHERE status IN ('ok', 'empty')
)"""

STALE_PARTITIONS = "WITH" + STALE + "\nSELECT * FROM stale"

BACKFILL_SELECTION = "WITH" + STALE + """
SELECT * FROM stale WHERE service_date >= DATE '2024-01-01' ORDER BY service_date LIMIT 20"""

MANIFEST_UPSERT = "WITH" + OUTCOMES + "\nSELECT * FROM after"
INGEST_DAILY = MANIFEST_UPSERT
INGEST_DAILY_RESUME = MANIFEST_UPSERT
BACKFILL_UNTIL_CURRENT = MANIFEST_UPSERT

INGEST_DAILY_FORCED_DATE = "WITH" + CALENDAR + """,
forced AS (SELECT * FROM partition_index WHERE service_date = DATE '2024-03-10'),
counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE stop_timestamp IS NOT NULL AND scheduled_arrival_time IS NOT NULL) AS n_complete
    FROM stop_events WHERE service_date = DATE '2024-03-10'
),
matched AS (
    SELECT count(*) AS n_matched FROM calendar c JOIN trips t USING (route_id, service_id, static_version_key)
    WHERE c.service_date = DATE '2024-03-10'
),
outcome AS (
    SELECT f.service_date, f.last_modified,
           CASE WHEN k.n_rows = 0 THEN 'empty' WHEN k.n_complete > 0 AND m.n_matched = 0 THEN 'error'
                ELSE 'ok' END AS status
    FROM forced f, counts k, matched m
)
SELECT service_date, last_modified, status FROM manifest
WHERE service_date NOT IN (SELECT service_date FROM outcome WHERE status IN ('ok', 'empty'))
UNION ALL
SELECT * FROM outcome WHERE status IN ('ok', 'empty')"""

# Dates of the index that end ok keep their summary rows; error dates have none.
FULL_REBUILD = SUMMARY + """
SELECT s.* FROM summary s WHERE s.service_date IN (SELECT service_date FROM partition_index)"""

INGEST_DAILY_FULL_REBUILD = FULL_REBUILD
SCAN_DAILY_SUMMARIES = FULL_REBUILD

WRITE_DAILY_PARTITIONS = SUMMARY + """
SELECT * FROM summary WHERE service_date <> DATE '2024-06-30'"""

SCAN_PARTITION_INDEX = "SELECT service_date, last_modified, file_url FROM partition_index"

MANIFEST_ROUNDTRIP = "SELECT service_date, last_modified, status FROM manifest"

SCAN_STOP_EVENTS = "WITH" + STALE + """
SELECT service_date, trip_id, route_id, branch_route_id, direction_id, stop_sequence, stop_id,
       scheduled_arrival_time, stop_timestamp
FROM stop_events WHERE service_date IN (SELECT service_date FROM stale)"""

SCAN_SCHEDULE_TABLES = "WITH" + CALENDAR + "\nSELECT * FROM calendar"

SCAN_STOP_TIMES = """WITH
roster_versions AS (
    SELECT DISTINCT t.static_version_key
    FROM service_calendar c JOIN trips t USING (route_id, service_id, static_version_key)
    WHERE NOT (t.route_id = 'Red' AND t.branch_route_id IS NULL)
)
SELECT trip_id, static_version_key, stop_sequence, stop_id, arrival_time, departure_time
FROM stop_times WHERE static_version_key IN (SELECT static_version_key FROM roster_versions)"""

QUARANTINE_STOP_EVENTS = QUALITY + """
SELECT service_date, trip_id, route_id, branch_route_id, direction_id, vehicle_id, stop_sequence, stop_id,
       scheduled_arrival_time, stop_timestamp, reason
FROM classified WHERE reason IS NOT NULL"""
