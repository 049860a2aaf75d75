"""Reports on how a race was run: pace against the result, and queues in traffic.

Both read the latest version of every lap, clustered by race once.  What follows works
inside one race, whose cars and laps are bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.operators.dedupe import latest_lap_versions
from pitwall.operators.validity import race_laps
from pitwall.plans.clean_air import clean_air_features
from pitwall.sources.tables import read_laps

# A car this close to the one before it, in milliseconds, runs in its dirty air.
FOLLOWING_MS = 2000


def pace_versus_result(laps: DataFrame) -> DataFrame:
    """Each driver's clean-air pace and finishing place, and the places lost between them.

    More laps rank first, then the earlier end of the last lap (unknown last).  Pace is the
    driver's median clean-air lap; drivers without one have no pace rank.  Equals share a
    rank, and the next ranks are skipped.  ``laps`` is the whole lap table.
    """
    last = F.max(F.struct("lap_number", "time_ms"))
    known = F.col("driver").isNotNull() & F.col("lap_number").isNotNull()
    finishers = latest_lap_versions(race_laps(laps)).where(known).groupBy(*RACE, "driver").agg(last.alias("last"))
    pace = (
        clean_air_features(laps)
        .groupBy(*RACE, F.col("Driver").alias("driver"))
        .agg(F.avg("clean_air_lap_time_median_s").alias("pace_s"))
    )
    # A race may lack its series, year or round.
    same = [finishers[c].eqNullSafe(pace[c]) for c in (*RACE, "driver")]
    race = Window.partitionBy(*RACE)
    finish = race.orderBy(F.desc("last.lap_number"), F.asc_nulls_last("last.time_ms"))
    first = F.first("last").over(finish)
    ranked = (
        finishers.join(pace, same, "left")
        .select(*[finishers[c] for c in finishers.columns], "pace_s")
        .withColumn("finish_rank", F.rank().over(finish))
        .withColumn("laps_behind", first["lap_number"] - F.col("last.lap_number"))
        .withColumn("behind_ms", F.col("last.time_ms") - first["time_ms"])
        .withColumn("pace_rank", F.when(F.col("pace_s").isNotNull(), F.rank().over(race.orderBy(F.asc_nulls_last("pace_s")))))
    )
    return ranked.select(
        *RACE,
        "driver",
        F.col("last.lap_number").alias("laps_n"),
        "finish_rank",
        "laps_behind",
        F.when(F.col("laps_behind") == 0, F.col("behind_ms") / 1000.0).alias("behind_s"),
        "pace_s",
        "pace_rank",
        (F.col("finish_rank") - F.col("pace_rank")).alias("places_lost"),
    )


def traffic_queues(laps: DataFrame, following_ms: int = FOLLOWING_MS) -> DataFrame:
    """Queues of cars in each other's dirty air, by the car that heads them.

    On every lap the cars are taken in running order, and a car follows the one before if
    it ends the lap at most ``following_ms`` later.  A queue is a longest run of followers
    behind a head that runs under green flag.  One row covers the successive laps on
    which a driver heads a queue.  ``laps`` is the whole lap table.
    """
    placed = [F.col(c).isNotNull() for c in ("driver", "lap_number", "position", "time_ms")]
    cars = latest_lap_versions(race_laps(laps)).where(placed[0] & placed[1] & placed[2] & placed[3])
    order = Window.partitionBy(*RACE, "lap_number").orderBy("position", "time_ms", "driver")
    follows = F.coalesce(F.col("time_ms") - F.lag("time_ms").over(order) <= following_ms, F.lit(False))
    queues = (
        cars.withColumn("place", F.row_number().over(order))
        .withColumn("starts", F.when(follows, 0).otherwise(1))
        .withColumn("queue", F.sum("starts").over(order))
        .groupBy(*RACE, "lap_number", "queue")
        .agg(F.min(F.struct("place", "driver", "track_status")).alias("head"), (F.count("*") - 1).alias("held_up"))
        .where((F.col("held_up") > 0) & (F.col("head.track_status") == "1"))
        .select(*RACE, "lap_number", F.col("head.driver").alias("head"), "held_up")
    )
    headed = Window.partitionBy(*RACE, "head").orderBy("lap_number")
    return (
        queues.withColumn("stretch", F.col("lap_number") - F.row_number().over(headed))
        .groupBy(*RACE, "head", "stretch")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.max("held_up").alias("most_held_up"),
            F.sum("held_up").alias("held_up_laps_n"),
        )
        .drop("stretch")
    )


# ---------------------------------------------------------------- jobs


def pace_versus_result_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pace_versus_result(read_laps(spark, tables_dir))


def traffic_queues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_queues(read_laps(spark, tables_dir))
