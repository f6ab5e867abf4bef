"""Plans that fit the data's size: broadcasts of proven small sides, tasks of bounded size.

Spark estimates a join's output as the product of its inputs, so a derived table
like the roster (calendar x trips) never qualifies for an automatic broadcast even
when it holds a few thousand rows. A count settles it: the side is
broadcast when it has at most ``max_rows`` rows, and otherwise left to the planner's
shuffle join (and adaptive execution's runtime choice).

The session's number of shuffle partitions is fixed, and a scan task reads a fixed number of
compressed bytes, which can be tens of millions of rows. What a task sorts or groups is therefore
dealt over a number of tasks that follows from the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One million narrow key rows is a few tens of MB as a hash relation.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# Grouping one million distinct rows takes a task about 250 MB.
ROWS_PER_TASK = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, counted where they are."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks share the rows of ``df``, about ``rows_per_task`` each; one per core at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))


def join_sides(left: DataFrame, right: DataFrame, on: Sequence[str], dealt: int = 0,
               max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with the distinct rows of ``right``: broadcast if small, otherwise
    dealt by ``on`` like ``left``.

    ``dealt`` is the number of tasks over which ``left`` is dealt by ``on`` already, if it is.
    """
    if has_at_most(right, max_rows):
        return left, F.broadcast(right.distinct())
    if dealt:
        return left, right.repartition(dealt, *on).distinct()
    tasks = max(tasks_for(left), tasks_for(right))
    return left.repartition(tasks, *on), right.repartition(tasks, *on).distinct()
