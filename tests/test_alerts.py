import datetime as dt

from headway import schemas
from headway.operators import alerts

T = dt.datetime


def _snapshots(spark, rows):
    """Scanned snapshots: (id, route, direction, start, end, stop, header, effect, last_modified)."""
    data = [
        (i, effect, "CAUSE", header, start, end, route, direction, stop, lm)
        for i, route, direction, start, end, stop, header, effect, lm in rows
    ]
    return spark.createDataFrame(data, schemas.ALERT_SNAPSHOTS)


def test_occurrence_keeps_greatest_end_all_stops_latest_text(spark):
    start = T(2024, 1, 1, 8)
    snaps = _snapshots(spark, [
        (1, "Red", True, start, T(2024, 1, 5), "a", "old", "DETOUR", T(2024, 1, 1, 9)),
        (1, "Red", True, start, T(2024, 1, 3), "b", "new", "NO_SERVICE", T(2024, 1, 2, 9)),
        (1, "Red", True, start, T(2024, 1, 3), "b", "new", "NO_SERVICE", T(2024, 1, 2, 9)),  # repeated
    ])
    row = alerts.alert_occurrences(snaps).first()
    assert (row.end, row.n_stops, row.header, row.effect) == (T(2024, 1, 5), 2, "new", "NO_SERVICE")


def test_recurring_id_and_null_direction_stay_apart(spark):
    snaps = _snapshots(spark, [
        (7, "Orange", None, T(2024, 2, 1, 20), T(2024, 2, 2, 2), None, "x", "DETOUR", T(2024, 2, 1)),
        (7, "Orange", None, T(2024, 2, 8, 20), T(2024, 2, 9, 2), None, "x", "DETOUR", T(2024, 2, 8)),
    ])
    rows = sorted(alerts.alert_occurrences(snaps).collect(), key=lambda r: r.start)
    assert [(r.direction_id, r.n_stops) for r in rows] == [(None, 0), (None, 0)]


def test_null_snapshot_time_counts_as_latest(spark):
    start = T(2024, 1, 1)
    snaps = _snapshots(spark, [
        (1, "Blue", False, start, T(2024, 1, 2), None, "timed", "DETOUR", T(2024, 1, 1, 5)),
        (1, "Blue", False, start, T(2024, 1, 2), None, None, None, None),
    ])
    row = alerts.alert_occurrences(snaps).first()
    assert (row.header, row.effect) == (None, None)


def _occ(spark, rows):
    """Occurrences: (id, effect, start, end, header, n_stops)."""
    data = [(i, "Red", None, s, e, eff, "C", h, n) for i, eff, s, e, h, n in rows]
    return spark.createDataFrame(data, schemas.ALERTS)


def test_eligibility_rules(spark):
    s = T(2024, 1, 1, 0)
    header_50 = "x" * 42 + "Red Line" + " parking"        # name ends at character 50
    header_51 = "x" * 43 + "Red Line" + " parking"        # name ends at character 51
    occ = _occ(spark, [
        (1, None, s, s + dt.timedelta(hours=12), None, 0),                      # null effect passes
        (2, "ACCESSIBILITY_ISSUE", s, s + dt.timedelta(hours=48), None, 0),
        (3, "DETOUR", s, s + dt.timedelta(hours=11, minutes=59, seconds=59), None, 0),
        (4, "DETOUR", s, None, None, 0),                                        # open-ended fails
        (5, "DETOUR", s, s + dt.timedelta(days=2), None, 1),
        (6, "DETOUR", s, s + dt.timedelta(days=2), None, 2),
        (7, "DETOUR", s, s + dt.timedelta(days=2), None, 3),
        (8, "DETOUR", s, s + dt.timedelta(days=2), header_50, 0),
        (9, "DETOUR", s, s + dt.timedelta(days=2), header_51, 0),
        (10, "DETOUR", s, s + dt.timedelta(days=2), "GARAGE level closed", 0),
        (11, "additional_service", s, s + dt.timedelta(days=2), "Mattapan parking", 0),
    ])
    audit = {r.id: r for r in alerts.alert_eligibility_audit(occ).collect()}
    assert [audit[i].effect_ok for i in (1, 2, 11)] == [True, False, True]
    assert [audit[i].duration_ok for i in (1, 3, 4)] == [True, False, False]
    assert [audit[i].scope_ok for i in (1, 5, 6, 7)] == [True, False, False, True]
    assert [audit[i].facility_ok for i in (8, 9, 10, 11, 1)] == [True, False, False, True, True]
    eligible = {r.id for r in alerts.eligible_alerts(occ).collect()}
    assert eligible == {1, 7, 8, 11}


def test_effect_counts_are_exact_text_and_skip_null(spark):
    s = T(2024, 1, 1)
    occ = _occ(spark, [(1, "DETOUR", s, s, None, 0), (2, "Detour", s, s, None, 0), (3, "DETOUR", s, s, None, 0),
                       (4, None, s, s, None, 0)])
    got = [(r.effect, r.n) for r in alerts.alert_effect_counts(occ).collect()]
    assert got == [("DETOUR", 2), ("Detour", 1)]


def test_state_merge_equals_state_of_union(spark):
    s = T(2024, 1, 1)
    a = _snapshots(spark, [(1, "Red", None, s, T(2024, 1, 4), "p", "a", "DETOUR", T(2024, 1, 1))])
    b = _snapshots(spark, [(1, "Red", None, s, T(2024, 1, 3), "q", "b", "NO_SERVICE", T(2024, 1, 2))])
    merged = alerts.occurrences_from_state(
        alerts.merge_states(alerts.occurrence_state(a), alerts.occurrence_state(b))
    ).collect()
    whole = alerts.alert_occurrences(a.unionByName(b)).collect()
    assert merged == whole
