"""The stored alerts table: full rebuilds and keyed upserts of new snapshot batches.

The table keeps each occurrence's mergeable state (greatest end, the set of named
stops, the latest snapshot's texts and time), so a later batch can still add
distinct stops or supersede the texts. Each write commits a new version ordered by
route_id then start; readers see the newest committed version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from headway.config import DEFAULT_POLICY, Policy
from headway.operators import alerts as alert_ops
from headway.sources.store import Store, fresh_store_root
from headway.sources.tables import Tables


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


logger = logging.getLogger(__name__)


class AlertStore:
    def __init__(self, spark: SparkSession, store_root: str, policy: Policy = DEFAULT_POLICY):
        self.spark = spark
        self.store = Store(spark, store_root)
        self.policy = policy

    def state(self) -> DataFrame | None:
        return self.store.read_alerts_state()

    def occurrences(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise RuntimeError(f"no alerts table under {self.store.alerts_root}")
        return alert_ops.occurrences_from_state(state).select(alert_ops.OCCURRENCE_COLUMNS)

    def rebuild(self, snapshots: DataFrame) -> DataFrame:
        """Replace the table with the occurrences of ``snapshots``; returns effect counts.

        Fails without writing when there are no occurrences.
        """
        state = alert_ops.occurrence_state(snapshots).persist()
        try:
            if not state.take(1):
                raise RuntimeError("no alert occurrences in the snapshots; the alerts table was not written")
            self.store.write_alerts_state(state)
        finally:
            state.unpersist()
        counts = alert_ops.alert_effect_counts(self.occurrences())
        for row in counts.collect():
            logger.info("alert occurrences with effect %s: %s", *row)
        return counts

    def upsert(self, snapshots: DataFrame) -> None:
        """Merge a batch of snapshots by occurrence key (a null direction matches null).

        Occurrences the batch does not touch are carried over as they are; touched ones
        merge the stored state with the batch's. Applying a batch twice changes nothing.
        """
        batch = alert_ops.occurrence_state(snapshots).persist()
        try:
            self._merge(batch)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame) -> None:
        current = self.state()
        if current is None:
            self.store.write_alerts_state(batch)
            return
        keys = alert_ops.KEY
        touched = batch.select(*keys)
        untouched = current.join(touched, _null_safe_on(current, touched, keys), "left_anti")
        hit = current.join(touched, _null_safe_on(current, touched, keys), "left_semi")
        merged = untouched.unionByName(alert_ops.merge_states(hit, batch))
        self.store.write_alerts_state(merged)


def ingest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the alerts table from the folder's archive and read it back."""
    tables = Tables(spark, root)
    alerts = AlertStore(spark, fresh_store_root(spark, "ingest_alerts"))
    snapshots = alert_ops.scan_alert_snapshots(tables.alert_snapshots_raw(), alerts.policy)
    alerts.rebuild(snapshots)
    return alerts.occurrences()


def alerts_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store the occurrences and read them back with wall-clock start and end."""
    alerts = AlertStore(spark, fresh_store_root(spark, "alerts_roundtrip"))
    snapshots = alert_ops.scan_alert_snapshots(Tables(spark, root).alert_snapshots_raw(), alerts.policy)
    alerts.rebuild(snapshots)
    return alerts.occurrences()

