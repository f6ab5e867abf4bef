"""Structured Streaming jobs: continuous alert compaction and hourly delay summaries.

Both run a stateful streaming aggregation with no watermark, because no input row
may be dropped as late: state is bounded by the number of keys (occurrences, or
date x line x direction x hour groups), and each key's state is bounded (a stop set,
or a delay histogram of at most 7,201 whole seconds). Results go to a keyed upsert
log, and progress is checkpointed so a restart resumes without re-reading rows.
"""
