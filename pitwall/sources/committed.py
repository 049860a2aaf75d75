"""Result tables that keep every finished race, whatever happens to the run.

Results are only ever appended.  A commit then lists the races that it covers in one
small file, which appears all at once.  Readers take a race's rows from the latest commit
that lists it.  So results that are half written don't count, a race can lose all its
rows, and one race is replaced without touching the others stored beside it.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Nanoseconds since 1970 by the clock of the machine that commits.
COMMIT_COLUMN = "commit"


def commit(rows: DataFrame, races: DataFrame, table: str, key: Sequence[str], partitions: Sequence[str] = ()) -> None:
    """Make ``rows`` the current rows of all ``races``, told apart by ``key``.

    Races without rows lose theirs.  ``partitions`` are the columns that the files are
    sorted into.  Later commits need a clock that hasn't gone back.
    """
    # Commits may run side by side, so each writes to folders of its own.
    folder = f"{COMMIT_COLUMN}={time.time_ns()}"
    dealt = rows.hint("rebalance", *partitions) if partitions else rows
    dealt.write.partitionBy(*partitions).parquet(f"{table}/rows/{folder}")
    races.select(*key).distinct().repartition(1).write.parquet(f"{table}/commits/{folder}")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_races(spark: SparkSession, table: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The races of a table with the number of their latest commit; none if it doesn't exist yet."""
    fields = [schema[k] for k in key] + [T.StructField(COMMIT_COLUMN, T.LongType())]
    commits = _stored(spark, f"{table}/commits", T.StructType(fields))
    return commits.groupBy(*key).agg(F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN))


def read_committed(spark: SparkSession, table: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """Current rows of a table written by :func:`commit`."""
    races = committed_races(spark, table, schema, key)
    rows = _stored(spark, f"{table}/rows", T.StructType([*schema.fields, T.StructField(COMMIT_COLUMN, T.LongType())]))
    return rows.join(races, [*key, COMMIT_COLUMN], "left_semi").select(*schema.names)
