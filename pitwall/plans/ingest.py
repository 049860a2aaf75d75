"""Loading lap records into the typed lap table, and keeping its latest versions.

Both tables are written partitioned, with dynamic partition overwrite, so a
rerun over part of the archive replaces exactly the partitions it produced
and leaves all others untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import RACE
from pitwall.operators.dedupe import latest_lap_versions
from pitwall.runtime import run_dir
from pitwall.sources.stored import SLOT_COLUMN, read_table, replace_partitions, slot
from pitwall.sources.tables import LAPS_SCHEMA, read_laps

# Basic timing rules, in the order they are reported: (reason, column, row passes).
TIMING_RULES = [
    ("lap_number_below_1", "lap_number", lambda c: c.isNull() | (c >= 1)),
    ("position_below_1", "position", lambda c: c.isNull() | (c >= 1)),
    ("lap_time_not_positive", "lap_time_ms", lambda c: c.isNull() | (c > 0)),
    ("clock_negative", "time_ms", lambda c: c.isNull() | (c >= 0)),
]


def rejection_reason(laps: DataFrame) -> F.Column:
    """The first timing rule a lap record breaks, or NULL when it passes all."""
    reason = F.lit(None).cast("string")
    for name, column, passes in reversed(TIMING_RULES):
        reason = F.when(~passes(F.col(column)), F.lit(name)).otherwise(reason)
    return reason


def typed_laps(laps: DataFrame) -> DataFrame:
    """Lap records that pass the timing rules, in the typed lap-table layout."""
    ok = laps.where(rejection_reason(laps).isNull())
    return ok.select(
        *RACE,
        "session_type",
        "driver",
        "team",
        "lap_number",
        "position",
        (F.col("lap_time_ms") / 1000.0).alias("lap_time_s"),
        (F.col("time_ms") / 1000.0).alias("time_s"),
        F.col("pit_in_time_ms").isNotNull().alias("pit_in"),
        F.col("pit_out_time_ms").isNotNull().alias("pit_out"),
        "stint",
        "tyre_life",
        "compound",
        "track_status",
        "is_accurate",
        "ingested_at",
    )


def quarantined_laps(laps: DataFrame) -> DataFrame:
    """Lap records that break a timing rule, unchanged, with the reason."""
    return laps.withColumn("reason", rejection_reason(laps)).where(F.col("reason").isNotNull())


def ingest_laps(laps: DataFrame, table: str, quarantine: str) -> None:
    """Write typed lap records by series and year; rejected records go to ``quarantine``.

    Both tables replace every series and year that ``laps`` holds, so a corrected
    record leaves the quarantine and a newly rejected one leaves the lap table.
    """
    seasons = ["series", "year"]
    replace_partitions(typed_laps(laps), laps, table, seasons)
    replace_partitions(quarantined_laps(laps), laps, quarantine, seasons)


def upsert_latest_laps(spark: SparkSession, arrivals: DataFrame, table: str) -> None:
    """Merge arriving lap records into a latest-version table partitioned by slot.

    Only slots (see :func:`pitwall.sources.stored.slot`) that received records are read
    and rewritten; their number is bounded by the calendar.  Spark replaces partitions
    only after all rows are written, so they can be read by the same job.
    """
    touched = arrivals.select(slot().alias(SLOT_COLUMN)).distinct()
    slots = [row[0] for row in touched.collect()]
    schema = T.StructType([*LAPS_SCHEMA.fields, T.StructField(SLOT_COLUMN, T.LongType())])
    current = read_table(spark, table, schema).where(F.col(SLOT_COLUMN).isin(slots))
    merged = current.drop(SLOT_COLUMN).unionByName(arrivals.select(*LAPS_SCHEMA.names))
    latest = latest_lap_versions(merged).withColumn(SLOT_COLUMN, slot())
    replace_partitions(latest, touched, table, [SLOT_COLUMN])


# ---------------------------------------------------------------- jobs


def ingest_laps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archive's lap records into a new typed lap table and return it."""
    root = run_dir(spark, "ingest_laps")
    laps = read_laps(spark, tables_dir)
    ingest_laps(laps, f"{root}/laps", f"{root}/quarantine")
    return read_table(spark, f"{root}/laps", typed_laps(laps).schema)


def dedupe_laps_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the archive's lap records into a new latest-version table and return it."""
    table = f"{run_dir(spark, 'latest_laps')}/laps"
    upsert_latest_laps(spark, read_laps(spark, tables_dir), table)
    return read_table(spark, table, LAPS_SCHEMA)
