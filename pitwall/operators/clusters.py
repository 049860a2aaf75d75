"""Clustering rows by a key into partitions of bounded size.

The steps of the lap pipeline sort their whole partition several times, so the memory of a
task follows the rows of its partition.  Left to itself, Spark merges shuffled partitions by
their compressed bytes, and lap records take many times as much room once they are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitwall import RACE

# About 100 races; sorting them takes a task some hundred MB at most.
ROWS_PER_PARTITION = 100_000
# Spark deals rows into up to so many partitions straight to disk, by its default settings.
# For more, a task keeps all rows it read in memory and sorts them by partition.
MOST_DEALT_AT_ONCE = 200


def cluster(df: DataFrame, key: Sequence[str] = RACE, rows: int | None = None) -> DataFrame:
    """Hash-cluster rows by ``key``, with as many partitions as their number asks for.

    A partition gets about ``rows`` rows, :data:`ROWS_PER_PARTITION` by default.  The rows
    are counted first, which reads only the columns that select them.
    """
    partitions = max(1, -(-df.count() // (rows or ROWS_PER_PARTITION)))
    if partitions > MOST_DEALT_AT_ONCE:
        # Files may hold any number of rows, so these are first gathered in portions of bounded size.
        df = df.hint("rebalance", *key)
    return df.repartition(partitions, *key)
