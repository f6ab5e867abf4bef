"""Give tasks sorted rows together with the rows just before and after theirs."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a range on average, until there are so many ranges; then ranges grow instead, so that
#: what the driver collects doesn't. The number of ranges only sets how work is divided.
RANGE_ROWS, MOST_RANGES = 1000, 1000
#: Keys looked at for each range to find its limits.
_SAMPLES = 20


def in_order(df: DataFrame, key: str, ring: bool = False, range_rows: int = RANGE_ROWS, reach: int = 1) -> DataFrame:
    """df cut into ranges of `key`, each within one task, with columns `range` and `place`.

    Rows come sorted by range, place and key. place is 0 for a range's own rows, -1 for the
    `reach` rows before them and 1 for those after them, which are copies from the neighbouring
    ranges; with `ring`, the last row of all also comes before the first. Rows with equal keys
    stay together; rows with a null key are left out.
    """
    known = df.where(F.col(key).isNotNull())
    keys = known.select(F.col(key).alias("key"))
    total = keys.count()
    ranges = min(MOST_RANGES, max(1, total // range_rows))
    step = max(1, total // (ranges * _SAMPLES))
    sample = sorted(r["key"] for r in keys.where(F.pmod(F.xxhash64("key"), F.lit(step)) == 0).collect())
    bounds = sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)} if sample else ())

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return values.map(lambda v: bisect_right(bounds, v)).astype("int32")

    ranged = keys.withColumn("range", range_of("key"))
    ends = [ranged.withColumn("rank", F.row_number().over(Window.partitionBy("range").orderBy(order))).where(F.col("rank") <= reach) for order in (F.asc("key"), F.desc("key"))]
    limits = sorted({(r["range"], r["key"]) for r in ends[0].unionByName(ends[1]).collect()}) if ranges > 1 or ring else []
    visits: dict = {}
    for at in (k for k in range(1, len(limits)) if limits[k - 1][0] != limits[k][0]):
        for _, key_before in limits[max(0, at - reach) : at]:
            visits.setdefault(key_before, []).append((limits[at][0], -1))
        for _, key_after in limits[at : at + reach]:
            visits.setdefault(key_after, []).append((limits[at - 1][0], 1))
    if ring and limits:
        visits.setdefault(limits[-1][1], []).append((limits[0][0], -1))

    @F.pandas_udf("array<struct<range:int,place:int>>")
    def places(values: pd.Series) -> pd.Series:
        return values.map(lambda v: [{"range": r, "place": p} for r, p in [(bisect_right(bounds, v), 0), *visits.get(v, ())]])

    spread = known.withColumn("spot", F.explode(places(key))).select("*", "spot.*").drop("spot")
    return spread.repartition("range").sortWithinPartitions("range", "place", key)
