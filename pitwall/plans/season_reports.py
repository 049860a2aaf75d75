"""Reports over driver features, across races and seasons, and across the two feeds.

Groups here span races (a driver's season, a team's season, a circuit, the
whole archive).  Group sizes are bounded by races per season where exact
medians are used; groups that grow with the archive (a team over all seasons,
a season's gaps) use ``percentile_approx``, a mergeable sketch that combines
map-side, so a team holding a large share of the rows costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.functions.stats import median
from pitwall.operators.gaps import with_gap_to_ahead
from pitwall.operators.schedule import merge_schedule
from pitwall.operators.validity import race_laps, with_validity
from pitwall.plans.clean_air import clean_air_features, cluster_by_race
from pitwall.plans.text_feed import pace_features
from pitwall.sources.pages import flatten_pages
from pitwall.sources.tables import (
    read_calendar_events,
    read_circuits,
    read_entries,
    read_lap_pages,
    read_laps,
)

SEASON = ("series", "year")
# Relative rank error of the approximate quantiles (1/accuracy of n).
QUANTILE_ACCURACY = 10000


# ------------------------------------------------------- feature summaries


def season_driver_pace(features: DataFrame) -> DataFrame:
    """Per series season and driver: races, laps and the median of race medians."""
    return features.groupBy(*SEASON, "Driver").agg(
        F.count_distinct("round").alias("races_n"),
        F.sum("valid_laps_n").cast("bigint").alias("valid_laps_n"),
        F.sum("clean_air_laps_n").cast("bigint").alias("clean_air_laps_n"),
        median(F.col("lap_time_median_s")).alias("median_race_median_s"),
        median(F.col("clean_air_lap_time_median_s")).alias("median_race_clean_median_s"),
    )


def team_clean_air_share(features: DataFrame) -> DataFrame:
    """Per series season and team: surviving laps and the share run in clean air."""
    valid = F.sum("valid_laps_n").cast("bigint")
    clean = F.sum("clean_air_laps_n").cast("bigint")
    return features.groupBy(*SEASON, "Team").agg(
        F.count_distinct("Driver").alias("drivers_n"),
        valid.alias("valid_laps_n"),
        clean.alias("clean_air_laps_n"),
        (clean / valid).alias("clean_share"),
    )


def dirty_air_penalty(features: DataFrame) -> DataFrame:
    """Per series season and driver: median of (all-lap median minus clean-air median)."""
    rows = features.where(
        F.col("lap_time_median_s").isNotNull() & F.col("clean_air_lap_time_median_s").isNotNull()
    ).withColumn("_penalty", F.col("lap_time_median_s") - F.col("clean_air_lap_time_median_s"))
    return rows.groupBy(*SEASON, "Driver").agg(
        F.count(F.lit(1)).alias("races_n"), median(F.col("_penalty")).alias("median_penalty_s")
    )


def season_pace_ranking(features: DataFrame) -> DataFrame:
    """Per series season and driver: race wins on clean-air pace and the mean race rank."""
    ranked = features.where(F.col("clean_air_lap_time_median_s").isNotNull()).withColumn(
        "_rank",
        F.rank().over(Window.partitionBy(*RACE).orderBy("clean_air_lap_time_median_s")),
    )
    return ranked.groupBy(*SEASON, "Driver").agg(
        F.count(F.lit(1)).alias("races_n"),
        F.count(F.when(F.col("_rank") == 1, 1)).alias("best_n"),
        F.avg("_rank").alias("mean_rank"),
    )


def teammate_comparison(features: DataFrame) -> DataFrame:
    """Per race and team: every pair of team-mates and their clean-air median difference.

    A group is one team's entry in one race, which the entry list bounds, so its
    drivers are collected once and the pairs expanded from there.
    """
    rated = features.where(
        F.col("Team").isNotNull() & F.col("Driver").isNotNull() & F.col("clean_air_lap_time_median_s").isNotNull()
    )
    driver = F.struct("Driver", F.col("clean_air_lap_time_median_s").alias("m"))
    teams = rated.groupBy(*RACE, "Team").agg(F.collect_list(driver).alias("_drivers"))
    first = teams.select("*", F.explode("_drivers").alias("a"))
    pairs = first.select("*", F.explode(F.filter("_drivers", lambda d: d["Driver"] > F.col("a.Driver"))).alias("b"))
    diff = F.col("a.m") - F.col("b.m")
    faster = F.when(diff < 0, F.col("a.Driver")).when(diff > 0, F.col("b.Driver"))
    return pairs.select(
        *RACE,
        "Team",
        F.col("a.Driver").alias("driver_a"),
        F.col("b.Driver").alias("driver_b"),
        diff.alias("diff_s"),
        faster.alias("faster"),
    )


def driver_form_trend(features: DataFrame) -> DataFrame:
    """Per race and driver: clean-air pace relative to the field, and its mean over five races.

    The pace of a driver with several teams in a race is the mean of their medians.  The
    running mean covers this race and up to four earlier ones of the season that the
    driver has a pace for.
    """
    median_s = F.col("clean_air_lap_time_median_s")
    pace = (
        features.where(F.col("Driver").isNotNull() & median_s.isNotNull())
        .groupBy(*RACE, "Driver")
        .agg(F.avg(median_s).alias("_pace"))
    )
    field = median(F.col("_pace")).over(Window.partitionBy(*RACE))
    last_five = Window.partitionBy(*SEASON, "Driver").orderBy("round").rowsBetween(-4, 0)
    return pace.select(*RACE, "Driver", F.try_divide("_pace", field).alias("pace_ratio")).select(
        "*",
        F.avg("pace_ratio").over(last_five).alias("form_ratio"),
        F.count(F.lit(1)).over(last_five).alias("form_races_n"),
    )


def circuit_traffic_profile(features: DataFrame, schedule: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per circuit: races, surviving laps and the share of them run in clean air.

    A race is attached to the circuit of its merged-calendar round; rounds with
    no circuit or several distinct circuits are left out.
    """
    venue = (
        schedule.where(F.col("round_number").isNotNull())
        .groupBy(*SEASON, F.col("round_number").alias("round"))
        .agg(F.count_distinct("circuit_id").alias("_venues"), F.min("circuit_id").alias("circuit_id"))
        .where(F.col("_venues") == 1)
        .drop("_venues")
    )
    placed = features.join(venue, list(RACE)).join(
        circuits.select("circuit_id", "circuit_name"), "circuit_id"
    )
    valid = F.sum("valid_laps_n").cast("bigint")
    clean = F.sum("clean_air_laps_n").cast("bigint")
    return placed.groupBy("circuit_id", "circuit_name").agg(
        F.count_distinct(*RACE).alias("races_n"),
        valid.alias("valid_laps_n"),
        clean.alias("clean_air_laps_n"),
        (clean / valid).alias("clean_share"),
    )


# ------------------------------------------------------ archive quantiles


def approx_gap_quantiles(laps: DataFrame) -> DataFrame:
    """Per series season: exact count and approximate 10/50/90th percentiles of the gap."""
    gaps = with_gap_to_ahead(cluster_by_race(race_laps(laps))).where(F.col("gap_ahead_s").isNotNull())
    q = F.percentile_approx("gap_ahead_s", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = gaps.groupBy(*SEASON).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        *SEASON,
        "n",
        F.col("_q")[0].alias("p10_s"),
        F.col("_q")[1].alias("p50_s"),
        F.col("_q")[2].alias("p90_s"),
    )


def approx_team_lap_quantiles(laps: DataFrame) -> DataFrame:
    """Per team over the archive: approximate quartiles of lap time / race median lap time.

    The race median is exact (a race is bounded); the team quartiles use a
    mergeable sketch, since a team's rows grow with the archive.
    """
    valid = with_validity(cluster_by_race(race_laps(laps))).where("is_valid")
    ratio = F.col("lap_time_s") / F.median("lap_time_s").over(Window.partitionBy(*RACE))
    rows = valid.withColumn("_ratio", ratio)
    out = rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_ratio", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    return out.select(
        "team", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# --------------------------------------------------------- entry lists


def driver_career_summary(entries: DataFrame) -> DataFrame:
    """Per person reference: series, seasons and races entered, codes and team texts."""
    distinct = entries.dropDuplicates(["entry_id"])
    return distinct.groupBy("driver_ref").agg(
        F.count_distinct("series").alias("series_n"),
        F.count_distinct("series", "year").alias("seasons_n"),
        F.count_distinct("series", "year", "round").alias("races_n"),
        F.array_sort(F.collect_set("driver")).alias("codes"),
        F.array_sort(F.collect_set("team")).alias("teams"),
    )


def driver_identity_map(entries: DataFrame) -> DataFrame:
    """Each race's (driver code, person reference) pairs, flagging ambiguous mappings."""
    pairs = entries.select(*RACE, "driver", "driver_ref").distinct()
    per_ref = F.count(F.lit(1)).over(Window.partitionBy(*RACE, "driver_ref"))
    per_code = F.count(F.lit(1)).over(Window.partitionBy(*RACE, "driver"))
    out = pairs.withColumn("codes_per_ref", per_ref).withColumn("refs_per_code", per_code)
    return out.withColumn("ambiguous", (F.col("codes_per_ref") > 1) | (F.col("refs_per_code") > 1))


def ref_to_code(entries: DataFrame) -> DataFrame:
    """Per race, person references that map to exactly one driver code."""
    return (
        entries.select(*RACE, "driver_ref", "driver")
        .distinct()
        .groupBy(*RACE, "driver_ref")
        .agg(F.count(F.lit(1)).alias("_codes"), F.min("driver").alias("code"))
        .where(F.col("_codes") == 1)
        .drop("_codes")
    )


def feed_agreement(clean: DataFrame, pace: DataFrame, entries: DataFrame) -> DataFrame:
    """Per race, driver code and team: pace of the rich feed minus pace of the text feed."""
    mapping = ref_to_code(entries)
    right = (
        pace.withColumnRenamed("Driver", "driver_ref")
        .join(mapping, [*RACE, "driver_ref"])
        .select(
            *RACE,
            F.col("code").alias("Driver"),
            "driver_ref",
            F.col("valid_laps_n").alias("_r_laps"),
            F.col("lap_time_median_s").alias("_r_median"),
            F.col("best5_median_s").alias("_r_best5"),
        )
    )
    joined = clean.join(right, [*RACE, "Driver"])
    return joined.select(
        *RACE,
        "Driver",
        "Team",
        "driver_ref",
        (F.col("lap_time_median_s") - F.col("_r_median")).alias("median_diff_s"),
        (F.col("valid_laps_n") - F.col("_r_laps")).alias("laps_diff"),
        (F.col("clean_air_best5_median_s") - F.col("_r_best5")).alias("best5_diff_s"),
    )


def lap_time_feed_diff(laps: DataFrame, timings: DataFrame, entries: DataFrame) -> DataFrame:
    """Per race, driver and lap: rich-feed lap time minus text-feed lap time."""
    left = race_laps(laps).where(
        F.col("driver").isNotNull() & F.col("lap_number").isNotNull() & F.col("lap_time_ms").isNotNull()
    ).select(*RACE, "driver", F.col("lap_number").alias("lap"), (F.col("lap_time_ms") / 1000.0).alias("rich_s"))
    mapping = ref_to_code(entries).withColumnRenamed("driver_ref", "driver_id")
    right = (
        timings.where(F.col("lap_time_s").isNotNull())
        .join(mapping, [*RACE, "driver_id"])
        .select(*RACE, F.col("code").alias("driver"), "lap", F.col("lap_time_s").alias("text_s"))
    )
    pairs = left.join(right, [*RACE, "driver", "lap"])
    return pairs.select(*RACE, "driver", "lap", "rich_s", "text_s", (F.col("rich_s") - F.col("text_s")).alias("diff_s"))


# ---------------------------------------------------------------- jobs


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_air_features(read_laps(spark, tables_dir))


def season_driver_pace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_driver_pace(_features(spark, tables_dir))


def team_clean_air_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_clean_air_share(_features(spark, tables_dir))


def dirty_air_penalty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dirty_air_penalty(_features(spark, tables_dir))


def season_pace_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_pace_ranking(_features(spark, tables_dir))


def driver_form_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_form_trend(_features(spark, tables_dir))


def teammate_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teammate_comparison(_features(spark, tables_dir))


def circuit_traffic_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    schedule = merge_schedule(read_calendar_events(spark, tables_dir))
    return circuit_traffic_profile(_features(spark, tables_dir), schedule, read_circuits(spark, tables_dir))


def approx_gap_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_gap_quantiles(read_laps(spark, tables_dir))


def approx_team_lap_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_team_lap_quantiles(read_laps(spark, tables_dir))


def driver_career_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_career_summary(read_entries(spark, tables_dir))


def driver_identity_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_identity_map(read_entries(spark, tables_dir))


def feed_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pace = pace_features(flatten_pages(read_lap_pages(spark, tables_dir)))
    return feed_agreement(_features(spark, tables_dir), pace, read_entries(spark, tables_dir))


def lap_time_feed_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    timings = flatten_pages(read_lap_pages(spark, tables_dir))
    return lap_time_feed_diff(read_laps(spark, tables_dir), timings, read_entries(spark, tables_dir))
