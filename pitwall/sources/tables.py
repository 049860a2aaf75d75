"""Typed readers for the lap-timing archive.

Every table is read with an explicit schema, so a file with a drifting or
inferred type fails loudly instead of silently changing the plan.  Parquet
column pruning and predicate pushdown apply to all readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.durations import interval_ms
from pitwall.runtime import table_path

LAPS_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("session_type", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("lap_number", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("lap_time_ms", T.LongType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("pit_in_time_ms", T.LongType()),
        T.StructField("pit_out_time_ms", T.LongType()),
        T.StructField("stint", T.IntegerType()),
        T.StructField("tyre_life", T.IntegerType()),
        T.StructField("compound", T.StringType()),
        T.StructField("track_status", T.StringType()),
        T.StructField("is_accurate", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LAP_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CALENDAR_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round_number", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_format", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("circuit_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retrieved_at", T.TimestampType()),
    ]
)

SEASON_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("car_number", T.IntegerType()),
        T.StructField("driver", T.StringType()),
        T.StructField("driver_ref", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("team", T.StringType()),
    ]
)

CIRCUITS_SCHEMA = T.StructType(
    [
        T.StructField("circuit_id", T.StringType()),
        T.StructField("circuit_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("length_m", T.IntegerType()),
        T.StructField("turns", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

RESULT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "laps": LAPS_SCHEMA,
    "lap_pages": LAP_PAGES_SCHEMA,
    "calendar_events": CALENDAR_EVENTS_SCHEMA,
    "season_pages": SEASON_PAGES_SCHEMA,
    "entries": ENTRIES_SCHEMA,
    "circuits": CIRCUITS_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
}


# Column names of rich-feed lap tables that use timing-library naming, mapped to ours.
RICH_LAP_COLUMNS = {
    "Driver": "driver",
    "Team": "team",
    "LapNumber": "lap_number",
    "Position": "position",
    "Stint": "stint",
    "TyreLife": "tyre_life",
    "Compound": "compound",
    "TrackStatus": "track_status",
    "IsAccurate": "is_accurate",
}
# Interval-typed rich-feed columns, mapped to our integer-millisecond columns.
RICH_LAP_INTERVALS = {
    "LapTime": "lap_time_ms",
    "Time": "time_ms",
    "PitInTime": "pit_in_time_ms",
    "PitOutTime": "pit_out_time_ms",
}


def normalize_rich_laps(df: DataFrame) -> DataFrame:
    """Map a rich-feed lap table with interval columns onto the ``laps`` layout.

    Intervals become exact milliseconds with three decimals; a lap-time column of any other type
    is rejected, because silently treating it as missing would invalidate every
    lap.  Columns that are absent stay absent, so the checks that depend on them
    are skipped downstream (an absent column and a NULL value differ).
    """
    out = df
    for src, dst in RICH_LAP_INTERVALS.items():
        if src not in df.columns:
            continue
        if not isinstance(df.schema[src].dataType, T.DayTimeIntervalType):
            raise TypeError(f"{src} must be a day-time interval, not {df.schema[src].dataType.simpleString()}")
        out = out.withColumn(dst, interval_ms(F.col(src))).drop(src)
    for src, dst in RICH_LAP_COLUMNS.items():
        if src in out.columns:
            out = out.withColumnRenamed(src, dst)
    if "track_status" in out.columns:
        out = out.withColumn("track_status", F.col("track_status").cast("string"))
    return out


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read archive table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_laps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "laps")


def read_lap_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lap_pages")


def read_calendar_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar_events")


def read_season_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "season_pages")


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entries")


def read_result_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_files")


def read_circuits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "circuits")
