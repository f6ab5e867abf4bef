"""headway: subway reliability analytics on Spark.

From versioned schedules, observed stop arrivals and an archived alert feed, the
package computes hourly delay percentiles, typical trip times, daily disruption
status, availability, trends and rankings, refreshes them incrementally when source
days are revised, and publishes Parquet tables and JSON reports.

Layout:

* ``functions`` - column expressions (clock arithmetic, rounding, text rules, display).
* ``sources``   - typed readers for the input tables and the on-disk store.
* ``operators`` - DataFrame -> DataFrame steps, free of storage access.
* ``plans``     - end-to-end jobs that read a table folder and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the compaction and delay jobs.
"""

from headway.config import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
