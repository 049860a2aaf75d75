"""Partitioned result tables that reruns update in place.

A rerun replaces whole partitions (dynamic partition overwrite), which only touches
partitions that get rows.  So that a partition can also become empty, every replaced
partition holds a marker row with ``present = false``; :func:`read_table` leaves the
markers out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRESENT_COLUMN = "present"
SLOT_COLUMN = "slot"
# Slots per year and round; more of them spread many series over smaller rewrites.
SERIES_SHARES = 16


def slot() -> Column:
    """Partition of a race: its year, round and share of the series.

    Slots are bounded by the calendar, so folders don't multiply with the races.
    """
    share = F.pmod(F.xxhash64("series"), F.lit(SERIES_SHARES))
    place = F.coalesce(F.col("year"), F.lit(0)) * 1000 + F.coalesce(F.col("round"), F.lit(0))
    return (place * SERIES_SHARES + share).cast("bigint")


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Write ``df``, replacing exactly the partitions that it has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace the partitions named in ``touched`` by ``rows``, also those without rows.

    Rows are rebalanced by partition first: small partitions become one file, and
    large ones are split over several tasks.
    """
    markers = touched.select(*partitions).distinct().withColumn(PRESENT_COLUMN, F.lit(False))
    out = rows.withColumn(PRESENT_COLUMN, F.lit(True)).unionByName(markers, allowMissingColumns=True)
    overwrite_partitions(out.hint("rebalance", *partitions), path, partitions)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Current rows of a table kept by :func:`replace_partitions`; none if it doesn't exist yet."""
    try:
        stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(PRESENT_COLUMN, T.BooleanType())]))
        return stored.parquet(path).where(PRESENT_COLUMN).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
