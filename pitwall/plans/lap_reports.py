"""Lap-level views and per-driver reports of the race archive.

Every function here takes the raw ``laps`` table (all sessions) and selects the
race session itself.  All of them cluster the race rows by race once and then
use windows and aggregates keyed by a superset of the race key, so each report
costs one shuffle of the projected lap columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.functions.stats import median, quantile
from pitwall.operators.clusters import cluster
from pitwall.operators.dedupe import latest_lap_versions
from pitwall.operators.gaps import with_gap_to_ahead, with_gap_to_any_car, with_gap_to_leader
from pitwall.operators.validity import race_laps, with_validity
from pitwall.plans.clean_air import (
    DEFAULTS,
    CleanAirSettings,
    cluster_by_race,
    lap_stages,
    surviving_laps,
)
from pitwall.sources.tables import read_laps

R = list(RACE)


def _race_rows(laps: DataFrame) -> DataFrame:
    return cluster_by_race(race_laps(laps))


# ---------------------------------------------------------------- lap views


def gap_to_ahead(laps: DataFrame) -> DataFrame:
    """Every race lap record with its gap to the car one place ahead on the same lap."""
    df = with_gap_to_ahead(_race_rows(laps))
    return df.select(*R, "driver", "lap_number", "position", "time_ms", "gap_ahead_s")


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Every race lap record with its time behind the leader of the same lap number."""
    df = with_gap_to_leader(_race_rows(laps))
    return df.select(*R, "driver", "lap_number", "position", "gap_to_leader_s")


def gap_to_any_car_ahead(laps: DataFrame) -> DataFrame:
    """Every race lap record with the time since any other car last crossed the line."""
    df = with_gap_to_any_car(_race_rows(laps))
    return df.select(*R, "driver", "lap_number", "time_ms", "gap_any_s")


def filter_valid_laps(laps: DataFrame) -> DataFrame:
    """Representative race laps, with the gap measured before filtering."""
    df = with_gap_to_ahead(with_validity(_race_rows(laps)))
    return df.where("is_valid").select(
        *R, "driver", "team", "lap_number", "position", "stint", "lap_time_s", "gap_ahead_s"
    )


def stint_lap_index(laps: DataFrame) -> DataFrame:
    """Valid laps numbered within their stint, with first/last markers."""
    df = lap_stages(laps, DEFAULTS).where("is_valid")
    return df.select(
        *R,
        "driver",
        "stint",
        "lap_number",
        "lap_time_ms",
        F.col("stint_lap_idx").cast("int").alias("stint_lap_idx"),
        F.col("stint_laps_n").cast("bigint").alias("stint_laps_n"),
        (F.col("stint_lap_idx") == 1).alias("is_first"),
        (F.col("stint_lap_idx") == F.col("stint_laps_n")).alias("is_last"),
    )


def stint_outlier_flags(laps: DataFrame) -> DataFrame:
    """MAD outlier test within each stint, after dropping its first valid lap."""
    df = lap_stages(laps, DEFAULTS).where("is_trim_kept")
    return df.select(
        *R, "driver", "stint", "lap_number", "lap_time_s", "median_s", "mad_s", "non_outlier"
    )


def race_pooled_outlier_flags(laps: DataFrame) -> DataFrame:
    """MAD outlier test pooling every valid lap of the race (no stint data used)."""
    df = lap_stages(laps, CleanAirSettings(use_stint=False)).where("is_valid")
    return df.select(*R, "driver", "lap_number", "lap_time_s", "median_s", "mad_s", "non_outlier")


# Tyre columns that break running-order ties in the reports that read them.
TYRE_TIES = ("compound", "tyre_life")


def lap_survivors(
    laps: DataFrame, settings: CleanAirSettings = DEFAULTS, extra_ties: tuple[str, ...] = ()
) -> DataFrame:
    """Laps surviving validity, stint trim and outlier test; races are not rejected."""
    return surviving_laps(laps, settings, drop_rejected_races=False, extra_ties=extra_ties)


def clean_air_lap_flags(laps: DataFrame, clean_gap_s: float = 2.0) -> DataFrame:
    """Surviving laps with their clean-air flag."""
    df = lap_survivors(laps, DEFAULTS.with_gap(clean_gap_s))
    return df.select(
        *R, "driver", "team", "lap_number", "lap_time_s", "gap_ahead_s", "is_clean_air"
    )


# ------------------------------------------------------------- race reports

GAP_BANDS = [
    # band label, exclusive lower bound in ms, inclusive upper bound in ms
    ("0-1", None, 1000),
    ("1-2", 1000, 2000),
    ("2-3", 2000, 3000),
    ("3-5", 3000, 5000),
]


def gap_band(gap_ms: str = "gap_ahead_ms"):
    """Label of the gap band: none, negative, 0-1 (closed), 1-2, 2-3, 3-5, over_5."""
    g = F.col(gap_ms)
    expr = F.when(g.isNull(), "none").when(g < 0, "negative")
    for label, low, high in GAP_BANDS:
        cond = g <= high if low is None else (g > low) & (g <= high)
        expr = expr.when(cond, label)
    return expr.otherwise("over_5")


def gap_band_histogram(laps: DataFrame) -> DataFrame:
    """Per race: lap records per band of gap to the car ahead."""
    df = with_gap_to_ahead(_race_rows(laps))
    return (
        df.groupBy(*RACE, gap_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("rows_n"))
        .select(*R, "band", "rows_n")
    )


def filter_funnel(laps: DataFrame) -> DataFrame:
    """Per race: records surviving each stage of the clean-air job (no race rejection)."""
    df = lap_stages(laps, DEFAULTS)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return df.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("laps_n"),
        n(F.col("is_valid")).alias("valid_n"),
        n(F.col("is_trim_kept")).alias("trimmed_n"),
        n(F.col("is_survivor")).alias("kept_n"),
        n(F.col("is_survivor") & F.col("is_clean_air")).alias("clean_n"),
        n(F.col("gap_ahead_ms") == 2000).alias("exact_2s_gaps_n"),
    )


def race_neutralisation_summary(laps: DataFrame) -> DataFrame:
    """Per race: lap numbers run under green, yellow, safety car or virtual safety car."""
    ts = F.col("track_status")
    per_lap = (
        _race_rows(laps)
        .where(F.col("lap_number").isNotNull())
        .groupBy(*RACE, "lap_number")
        .agg(
            (F.count(ts) > 0).alias("has_status"),
            F.bool_and(ts == "1").alias("all_green"),
            F.bool_or(ts.contains("2")).alias("yellow"),
            F.bool_or(ts.contains("4")).alias("sc"),
            F.bool_or(ts.contains("6") | ts.contains("7")).alias("vsc"),
        )
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return per_lap.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("laps_n"),
        n(F.col("has_status") & F.col("all_green")).alias("green_n"),
        n(F.col("yellow")).alias("yellow_n"),
        n(F.col("sc")).alias("sc_n"),
        n(F.col("vsc")).alias("vsc_n"),
    )


def laps_quality_report(laps: DataFrame) -> DataFrame:
    """Per race session: lap records and each kind of defect the clean-air job copes with.

    Exact repeats are found by grouping on every column; both aggregates run on
    data clustered by session, so the report costs one shuffle.
    """
    session = [*RACE, "session_type"]
    rows = cluster(laps, session).groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("_copies"))

    def n_rows(cond):
        return F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).cast("bigint")

    counts = rows.groupBy(*session).agg(
        F.sum("_copies").cast("bigint").alias("rows_n"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_n"),
        n_rows(F.col("lap_time_ms").isNull()).alias("null_lap_time_n"),
        n_rows(F.col("time_ms").isNull()).alias("null_time_n"),
        n_rows(F.col("position").isNull()).alias("null_position_n"),
        n_rows(F.col("stint").isNull()).alias("null_stint_n"),
        n_rows(F.col("driver").isNull()).alias("null_driver_n"),
        n_rows(~F.coalesce(F.col("track_status") == "1", F.lit(False))).alias("not_green_n"),
        n_rows(~F.coalesce(F.col("is_accurate"), F.lit(False))).alias("inaccurate_n"),
    )
    revised = (
        rows.where(F.col("driver").isNotNull() & F.col("lap_number").isNotNull())
        .groupBy(*session, "driver", "lap_number")
        .agg(F.count_distinct("lap_time_ms").alias("_versions"))
        .groupBy(*session)
        .agg(F.count(F.when(F.col("_versions") > 1, F.lit(1))).alias("revised_keys_n"))
    )
    return counts.join(revised, session, "left").select(
        *session,
        "rows_n",
        "repeated_n",
        "null_lap_time_n",
        "null_time_n",
        "null_position_n",
        "null_stint_n",
        "null_driver_n",
        "not_green_n",
        "inaccurate_n",
        F.coalesce("revised_keys_n", F.lit(0)).cast("bigint").alias("revised_keys_n"),
    )


def pit_stop_summary(laps: DataFrame) -> DataFrame:
    """Per race and driver: laps completed, pit entries, pit exits and stints.

    Distinct counts use per-driver sets, bounded by the race distance.
    """
    lap = F.col("lap_number")

    def distinct_n(col):
        return F.size(F.collect_set(col)).cast("bigint")

    return (
        _race_rows(laps)
        .groupBy(*RACE, "driver")
        .agg(
            distinct_n(lap).alias("laps_n"),
            F.max(lap).alias("last_lap"),
            distinct_n(F.when(F.col("pit_in_time_ms").isNotNull(), lap)).alias("pit_in_n"),
            distinct_n(F.when(F.col("pit_out_time_ms").isNotNull(), lap)).alias("pit_out_n"),
            distinct_n(F.col("stint")).alias("stints_n"),
        )
    )


def positions_gained(laps: DataFrame) -> DataFrame:
    """Per race and driver: position after the first and the last completed lap."""
    rows = _race_rows(laps).where(
        F.col("driver").isNotNull() & F.col("lap_number").isNotNull() & F.col("position").isNotNull()
    )
    # The smallest position wins when repeats of the first or last lap disagree.
    agg = rows.groupBy(*RACE, "driver").agg(
        F.min(F.struct("lap_number", "position")).alias("first"),
        F.max(F.struct(F.col("lap_number"), (-F.col("position")).alias("neg_position"))).alias("last"),
    )
    return agg.select(
        *R,
        "driver",
        F.col("first.lap_number").alias("first_lap"),
        F.col("last.lap_number").alias("last_lap"),
        F.col("first.position").alias("start_pos"),
        (-F.col("last.neg_position")).alias("finish_pos"),
        (F.col("first.position") + F.col("last.neg_position")).alias("gained"),
    )


# --------------------------------------------- reports over surviving laps


def compound_pace(laps: DataFrame) -> DataFrame:
    """Per race and tyre compound: surviving and clean laps and their median pace."""
    df = lap_survivors(laps, extra_ties=TYRE_TIES)
    x = F.col("lap_time_s")
    clean = F.when(F.col("is_clean_air"), x)
    return df.groupBy(*RACE, "compound").agg(
        F.count(x).alias("laps_n"),
        F.count(clean).alias("clean_laps_n"),
        median(x).alias("median_s"),
        median(clean).alias("clean_median_s"),
    )


def stint_pace_summary(laps: DataFrame) -> DataFrame:
    """Per race, driver and stint: surviving laps, median and best pace, main compound."""
    df = lap_survivors(laps, extra_ties=TYRE_TIES)
    x = F.col("lap_time_s")
    return df.groupBy(*RACE, "driver", "stint").agg(
        F.count(x).alias("laps_n"),
        F.count(F.when(F.col("is_clean_air"), x)).alias("clean_laps_n"),
        median(x).alias("median_s"),
        F.min(x).alias("best_s"),
        F.mode("compound", deterministic=True).alias("compound"),
    )


def stint_degradation_slope(laps: DataFrame) -> DataFrame:
    """Per race, driver and stint: least-squares lap-time growth per lap of tyre age."""
    df = lap_survivors(laps, extra_ties=TYRE_TIES).where(F.col("tyre_life").isNotNull())
    y, x = F.col("lap_time_s"), F.col("tyre_life").cast("double")
    fit = df.groupBy(*RACE, "driver", "stint").agg(
        F.count(F.lit(1)).alias("laps_n"),
        (F.min(x) < F.max(x)).alias("_spread"),
        F.regr_slope(y, x).alias("slope_s_per_lap"),
        F.regr_intercept(y, x).alias("intercept_s"),
    )
    return fit.where((F.col("laps_n") >= 3) & F.col("_spread")).drop("_spread")


def driver_consistency(laps: DataFrame) -> DataFrame:
    """Per race and driver: median, median absolute deviation and IQR of surviving laps."""
    df = lap_survivors(laps)
    x = F.col("lap_time_s")
    df = df.withColumn("_median", median(x).over(Window.partitionBy(*RACE, "driver")))
    return df.groupBy(*RACE, "driver").agg(
        F.count(x).alias("laps_n"),
        median(x).alias("median_s"),
        median(F.abs(x - F.col("_median"))).alias("mad_s"),
        (quantile(x, 0.75) - quantile(x, 0.25)).alias("iqr_s"),
    )


def fastest_representative_lap(laps: DataFrame) -> DataFrame:
    """Per race and driver: fastest surviving lap and whether it was run in clean air."""
    df = lap_survivors(laps)
    w = Window.partitionBy(*RACE, "driver")
    x = F.col("lap_time_s")
    df = df.withColumn("_best", F.min(x).over(w))
    df = df.withColumn("_best_lap", F.min(F.when(x == F.col("_best"), F.col("lap_number"))).over(w))
    return df.groupBy(*RACE, "driver").agg(
        F.first("_best").alias("best_s"),
        F.first("_best_lap").alias("lap_number"),
        F.bool_or(
            F.when(F.col("lap_number").eqNullSafe(F.col("_best_lap")), F.col("is_clean_air"))
        ).alias("is_clean_air"),
    )


def clean_air_streaks(laps: DataFrame) -> DataFrame:
    """Per race and driver: longest run of consecutive clean surviving lap numbers."""
    per_lap = (
        lap_survivors(laps)
        .groupBy(*RACE, "driver", "lap_number")
        .agg(F.bool_or("is_clean_air").alias("_clean"))
        .withColumn("_in", F.col("_clean") & F.col("lap_number").isNotNull())
    )
    driver = [*RACE, "driver"]
    order = Window.partitionBy(*driver, "_in").orderBy("lap_number")
    islands = per_lap.withColumn("_island", F.col("lap_number") - F.row_number().over(order))
    island = Window.partitionBy(*driver, "_in", "_island")
    islands = islands.withColumn("_len", F.count(F.lit(1)).over(island)).withColumn(
        "_start", F.min("lap_number").over(island)
    )
    islands = islands.withColumn(
        "_longest", F.max(F.when(F.col("_in"), F.col("_len"))).over(Window.partitionBy(*driver))
    )
    return islands.groupBy(*driver).agg(
        F.coalesce(F.max("_longest"), F.lit(0)).cast("int").alias("longest_streak"),
        F.min(F.when(F.col("_in") & (F.col("_len") == F.col("_longest")), F.col("_start")))
        .cast("int")
        .alias("streak_start"),
    )


def on_track_passes(laps: DataFrame) -> DataFrame:
    """Every on-track pass between two cars, with the gap on the lap before it.

    A car passes another when it was behind on the previous lap and is ahead now, with
    neither in the pits on either lap.  Laps are taken in their latest version.  The cars of
    one race lap are collected once, and only pairs that changed places are expanded.
    """
    placed = F.col("driver").isNotNull() & F.col("lap_number").isNotNull() & F.col("position").isNotNull()
    on_track = F.col("pit_in_time_ms").isNull() & F.col("pit_out_time_ms").isNull()
    before = Window.partitionBy(*RACE, "driver").orderBy("lap_number")
    state = F.struct("lap_number", "position", "time_ms", on_track.alias("on_track"))
    cars = (
        latest_lap_versions(race_laps(laps))
        .where(placed)
        .withColumn("_was", F.lag(state).over(before))
        .where((F.col("_was.lap_number") == F.col("lap_number") - 1) & F.col("_was.on_track") & on_track)
    )
    green = F.coalesce(F.col("track_status") == "1", F.lit(False))
    car = F.struct(
        "driver", "position", F.col("_was.position").alias("was"), F.col("_was.time_ms").alias("ms"), green.alias("green")
    )
    race_lap = cars.groupBy(*RACE, "lap_number").agg(F.collect_list(car).alias("_cars"))
    passer = race_lap.select("*", F.explode("_cars").alias("a"))
    overtaken = F.filter(
        "_cars", lambda b: (F.col("a.was") > b["was"]) & (F.col("a.position") < b["position"])
    )
    return passer.select("*", F.explode(overtaken).alias("b")).select(
        *RACE,
        "lap_number",
        F.col("a.driver").alias("passer"),
        F.col("b.driver").alias("passed"),
        ((F.col("a.ms") - F.col("b.ms")) / 1000.0).alias("gap_before_s"),
        (F.col("a.green") & F.col("b.green")).alias("is_green"),
    )


# --------------------------------------------------------------- jobs


def _job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_laps(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``laps`` below ``tables_dir`` and run :func:`{fn.__name__}`."
    return job


gap_to_ahead_job = _job(gap_to_ahead)
gap_to_leader_job = _job(gap_to_leader)
gap_to_any_car_ahead_job = _job(gap_to_any_car_ahead)
filter_valid_laps_job = _job(filter_valid_laps)
stint_lap_index_job = _job(stint_lap_index)
stint_outlier_flags_job = _job(stint_outlier_flags)
race_pooled_outlier_flags_job = _job(race_pooled_outlier_flags)
clean_air_lap_flags_job = _job(clean_air_lap_flags)
gap_band_histogram_job = _job(gap_band_histogram)
filter_funnel_job = _job(filter_funnel)
race_neutralisation_summary_job = _job(race_neutralisation_summary)
laps_quality_report_job = _job(laps_quality_report)
pit_stop_summary_job = _job(pit_stop_summary)
positions_gained_job = _job(positions_gained)
compound_pace_job = _job(compound_pace)
stint_pace_summary_job = _job(stint_pace_summary)
stint_degradation_slope_job = _job(stint_degradation_slope)
driver_consistency_job = _job(driver_consistency)
fastest_representative_lap_job = _job(fastest_representative_lap)
clean_air_streaks_job = _job(clean_air_streaks)
on_track_passes_job = _job(on_track_passes)
