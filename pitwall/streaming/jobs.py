"""Structured Streaming jobs over arriving lap records and timing pages.

Each job reads its table as a file stream (files are picked up in arrival
order), keeps a per-race result current with :class:`KeyedRecomputeSink`, and
checkpoints its progress below the session's shared folder.  After the stream
has delivered a whole table, every result equals the batch job over that
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import RACE
from pitwall.operators.clusters import cluster
from pitwall.operators.dedupe import latest_lap_versions
from pitwall.operators.gaps import running_order
from pitwall.operators.validity import race_laps
from pitwall.plans.clean_air import FEATURE_COLUMNS, clean_air_features, cluster_by_race
from pitwall.runtime import run_dir
from pitwall.sources import pages as P
from pitwall.sources.committed import read_committed
from pitwall.sources.tables import LAP_PAGES_SCHEMA, LAPS_SCHEMA
from pitwall.streaming.race_sink import KeyedRecomputeSink

SESSION = [*RACE, "session_type"]
# A record that reaches the archive more than this long after its session's
# first record counts as late in the arrival monitor.
LATE_AFTER = "INTERVAL 24 HOURS"


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema,
    max_files: int | None = None,
    file_glob: str | None = None,
):
    """Stream the parquet files of ``table`` found in ``folder``, oldest first.

    By default these are the files named ``<table>*.parquet`` and all files in folders of
    such names, as Spark stores tables; ``file_glob`` selects others (``*.parquet`` for a
    folder holding only that table).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob or f'{table}*.parquet'}")


# ------------------------------------------------------------ computations


def lap_leaders(laps: DataFrame) -> DataFrame:
    """Per race and lap number: leading car, its position, interval to the next car, cars."""
    rows = cluster_by_race(race_laps(laps).where(F.col("lap_number").isNotNull()))
    w = Window.partitionBy(*RACE, "lap_number").orderBy(*running_order(rows))
    ranked = rows.withColumn("_rank", F.row_number().over(w)).withColumn(
        "_gap", (F.col("time_ms") - F.lag("time_ms").over(w)) / F.lit(1000.0)
    )
    first, second = F.col("_rank") == 1, F.col("_rank") == 2
    return ranked.groupBy(*RACE, "lap_number").agg(
        F.max(F.when(first, F.col("driver"))).alias("leader"),
        F.max(F.when(first, F.col("position"))).alias("leader_position"),
        F.max(F.when(second, F.col("_gap"))).alias("interval_s"),
        F.count(F.lit(1)).alias("cars_n"),
    )


def ingest_monitor(laps: DataFrame) -> DataFrame:
    """Per race session: records, drivers, last lap, first and last arrival, late records."""
    first = F.min("ingested_at").over(Window.partitionBy(*SESSION))
    rows = cluster(laps, SESSION).withColumn("_first", first)
    late = F.col("ingested_at") > F.col("_first") + F.expr(LATE_AFTER)
    return rows.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("rows_n"),
        F.count_distinct("driver").alias("drivers_n"),
        F.max("lap_number").alias("max_lap"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.count(F.when(late, 1)).alias("late_n"),
    )


LATEST_LAP_COLUMNS = [
    "series",
    "year",
    "round",
    "session_type",
    "driver",
    "lap_number",
    "lap_time_ms",
    "time_ms",
    "ingested_at",
]


def latest_laps(laps: DataFrame) -> DataFrame:
    return latest_lap_versions(laps).select(*LATEST_LAP_COLUMNS)


# ---------------------------------------------------------------- starters


def _sink(spark, root, schema, compute, extra=None) -> KeyedRecomputeSink:
    return KeyedRecomputeSink(spark, schema, compute, f"{root}/landing", f"{root}/result", extra)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def start_clean_air_stream(spark, stream, root, available_now=True) -> StreamingQuery:
    """Keep clean-air driver features of every race current as lap records arrive."""
    sink = _sink(spark, root, LAPS_SCHEMA, clean_air_features)
    return sink.start(stream, f"{root}/checkpoint", available_now)


def start_latest_laps_stream(spark, stream, root, available_now=True) -> StreamingQuery:
    """Keep a current-state lap table: the latest delivery of every lap wins."""
    sink = _sink(spark, root, LAPS_SCHEMA, latest_laps)
    return sink.start(stream, f"{root}/checkpoint", available_now)


def start_lap_leaders_stream(spark, stream, root, available_now=True) -> StreamingQuery:
    """Keep the leader and its interval of every race lap current."""
    sink = _sink(spark, root, LAPS_SCHEMA, lap_leaders)
    return sink.start(stream, f"{root}/checkpoint", available_now)


def start_ingest_monitor_stream(spark, stream, root, available_now=True) -> StreamingQuery:
    """Keep arrival statistics of every race session current."""
    sink = _sink(spark, root, LAPS_SCHEMA, ingest_monitor)
    return sink.start(stream, f"{root}/checkpoint", available_now)


def start_page_flatten_stream(spark, stream, root, available_now=True) -> StreamingQuery:
    """Flatten timing pages as they are fetched; refused and unparseable pages are quarantined.

    A race's timings are recomputed from all its landed pages, so a later fetch
    of a (race, offset) replaces the earlier page's timings.
    """

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        bad = P.page_quarantine(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            bad.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{root}/quarantine")
        )

    sink = _sink(spark, root, LAP_PAGES_SCHEMA, P.flatten_pages, quarantine)
    return sink.start(stream, f"{root}/checkpoint", available_now)


def _run(spark, tables_dir, table, schema, starter, compute, columns, name) -> DataFrame:
    root = run_dir(spark, name)
    query = starter(spark, table_stream(spark, tables_dir, table, schema), root)
    query.awaitTermination()
    like = compute(_empty(spark, schema))
    return read_committed(spark, f"{root}/result", like.schema, RACE).select(*columns)


# ---------------------------------------------------------------- jobs


def laps_stream_clean_air_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(
        spark, tables_dir, "laps", LAPS_SCHEMA, start_clean_air_stream, clean_air_features,
        FEATURE_COLUMNS, "laps_stream_clean_air",
    )


def late_lap_upsert_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(
        spark, tables_dir, "laps", LAPS_SCHEMA, start_latest_laps_stream, latest_laps,
        LATEST_LAP_COLUMNS, "late_lap_upsert_stream",
    )


def lap_leaders_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = [*RACE, "lap_number", "leader", "leader_position", "interval_s", "cars_n"]
    return _run(
        spark, tables_dir, "laps", LAPS_SCHEMA, start_lap_leaders_stream, lap_leaders, columns,
        "lap_leaders_stream",
    )


def race_ingest_monitor_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = [*SESSION, "rows_n", "drivers_n", "max_lap", "first_at", "last_at", "late_n"]
    return _run(
        spark, tables_dir, "laps", LAPS_SCHEMA, start_ingest_monitor_stream, ingest_monitor, columns,
        "race_ingest_monitor_stream",
    )


def lap_pages_stream_flatten_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["page_id", *RACE, "lap", "driver_id", "position", "position_malformed", "lap_time_s"]
    return _run(
        spark, tables_dir, "lap_pages", LAP_PAGES_SCHEMA, start_page_flatten_stream, P.flatten_pages,
        columns, "lap_pages_stream_flatten",
    )
