"""Keyed upsert of alert snapshot batches into the stored alerts table."""

import datetime as dt
import tempfile

from headway import schemas
from headway.operators import alerts
from headway.plans.alert_store import AlertStore

T = dt.datetime


def _snapshots(spark, rows):
    """Made-up scanned snapshots: (id, route, direction, start, end, stop, header, last_modified)."""
    return spark.createDataFrame(
        [(i, "DETOUR", "C", h, s, e, r, d, stop, lm) for i, r, d, s, e, stop, h, lm in rows],
        schemas.ALERT_SNAPSHOTS,
    )


def test_upsert_merges_by_key_and_is_idempotent(spark):
    s = T(2024, 1, 1)
    first = _snapshots(spark, [
        (1, "Red", None, s, T(2024, 1, 3), "a", "old text", T(2024, 1, 1, 1)),
        (2, "Blue", True, s, T(2024, 1, 2), None, "untouched", T(2024, 1, 1, 1)),
    ])
    batch = _snapshots(spark, [
        (1, "Red", None, s, T(2024, 1, 2), "b", "new text", T(2024, 1, 2, 1)),   # shorter end ignored
        (1, "Red", False, s, T(2024, 1, 9), None, "other key", T(2024, 1, 2, 1)),  # a direction is another key
    ])
    store = AlertStore(spark, tempfile.mkdtemp(prefix="headway-alerts-"))
    store.rebuild(first)
    store.upsert(batch)
    once = sorted(store.occurrences().collect(), key=str)
    store.upsert(batch)
    twice = sorted(store.occurrences().collect(), key=str)
    assert once == twice
    expected = sorted(alerts.alert_occurrences(first.unionByName(batch)).select(alerts.OCCURRENCE_COLUMNS).collect(),
                      key=str)
    assert once == expected
    merged = {(r.id, r.direction_id): r for r in once}
    assert (merged[(1, None)].end, merged[(1, None)].n_stops, merged[(1, None)].header) == (T(2024, 1, 3), 2, "new text")
    assert merged[(2, True)].header == "untouched"


def test_rebuild_of_nothing_writes_nothing(spark):
    store = AlertStore(spark, tempfile.mkdtemp(prefix="headway-alerts-"))
    empty = spark.createDataFrame([], schemas.ALERT_SNAPSHOTS)
    try:
        store.rebuild(empty)
        raised = False
    except RuntimeError:
        raised = True
    assert raised and store.state() is None
