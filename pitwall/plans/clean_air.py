"""Clean-air pace features: the flagship job.

For every race the job measures each car's gap to the car ahead, discards
laps that are not representative (untimed, inaccurate, pit, non-green), trims
the first valid lap of every stint, removes outliers with a robust MAD test,
flags the laps run in clean air and summarises each driver's pace.

Plan shape: rows are clustered by race once, in partitions of bounded size; every
window and the final aggregate are keyed by a superset of the race key, so no further
exchange is needed.  A race is a bounded group (its cars times its laps), so the exact
medians inside it are safe at any archive size, and parallelism grows with the number
of races.  A check whose column is absent is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import RACE, RICH_FEED
from pitwall.functions.stats import DEFAULT_OUTLIER_Z, best_k_median, median, quantile
from pitwall.operators.clusters import cluster
from pitwall.operators.gaps import with_gap_to_ahead, with_gap_to_any_car
from pitwall.operators.stints import (
    stint_key,
    trim_condition,
    with_outlier_flags,
    with_stint_lap_index,
)
from pitwall.operators.validity import race_laps, with_validity
from pitwall.sources.tables import normalize_rich_laps, read_laps

DEFAULT_CLEAN_GAP_S = 2.0
SAME_LAP = "same_lap"
ANY_CAR = "any_car"


@dataclass(frozen=True)
class CleanAirSettings:
    """Parameters of the clean-air job.

    ``traffic`` chooses which gap decides clean air: ``same_lap`` compares cars
    on the same lap number (the leader is always clean); ``any_car`` counts
    every car of the race, lapped and lapping ones included.
    """

    clean_gap_s: float = DEFAULT_CLEAN_GAP_S
    drop_first_lap_in_stint: bool = True
    drop_last_lap_in_stint: bool = False
    use_stint: bool = True
    outlier_z: float = DEFAULT_OUTLIER_Z
    traffic: str = SAME_LAP

    def with_gap(self, clean_gap_s: float) -> CleanAirSettings:
        return replace(self, clean_gap_s=float(clean_gap_s))


DEFAULTS = CleanAirSettings()

FEATURE_COLUMNS = [
    "series",
    "year",
    "round",
    "dataset",
    "Driver",
    "Team",
    "valid_laps_n",
    "clean_air_laps_n",
    "lap_time_median_s",
    "clean_air_lap_time_median_s",
    "clean_air_lap_time_p25_s",
    "clean_air_best5_median_s",
    "clean_gap_s",
]


def cluster_by_race(df: DataFrame, race: Sequence[str] = RACE) -> DataFrame:
    """Hash-cluster rows by race: the only shuffle the lap pipeline needs."""
    return cluster(df, race)


def clean_air_flag(df: DataFrame, settings: CleanAirSettings) -> Column:
    """Clean air: no gap known, a gap strictly above the threshold, or leading.

    With ``any_car`` traffic the leader override does not apply.
    """
    limit = F.lit(float(settings.clean_gap_s))
    if settings.traffic == ANY_CAR:
        gap = F.col("gap_any_s")
        return gap.isNull() | (gap > limit)
    gap = F.col("gap_ahead_s")
    flag = gap.isNull() | (gap > limit)
    if "position" in df.columns:
        flag = flag | F.col("position").eqNullSafe(1)
    return flag


def lap_stages(
    laps: DataFrame,
    settings: CleanAirSettings = DEFAULTS,
    race: Sequence[str] = RACE,
    session_type: str | None = "R",
    extra_ties: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Every race row, annotated with the outcome of every stage of the job.

    Added columns: ``lap_time_s``, ``gap_ahead_ms``/``gap_ahead_s`` (and
    ``gap_any_ms``/``gap_any_s`` for ``any_car`` traffic), ``is_valid``,
    ``stint_lap_idx``/``stint_laps_n`` (valid rows of a stint), ``is_trim_kept``
    (valid and not trimmed), ``median_s``/``mad_s``/``non_outlier`` (outlier test
    of trim-kept rows), ``is_survivor``, ``is_clean_air`` and ``race_rejected``
    (a valid lap of the race has a NULL stint, driver or lap number, which makes
    stint grouping undefined; only when stints are used).

    Gaps are computed before any filter, so an invalid lap still counts as the
    car ahead.  ``extra_ties`` adds columns to the running-order tie-break (see
    :func:`pitwall.operators.gaps.running_order`).  Pass ``clustered=True`` when
    ``laps`` is already hash-clustered by race (for example the output of
    :func:`pitwall.operators.dedupe.latest_lap_versions`) to skip the shuffle.
    """
    # Without lap times no lap is valid, and without clocks no gap is known.
    df = laps.withColumns({c: F.lit(None).cast("bigint") for c in ("lap_time_ms", "time_ms") if c not in laps.columns})
    if session_type is not None and "session_type" in df.columns:
        df = race_laps(df, session_type)
    if not clustered:
        df = cluster_by_race(df, race)
    df = with_validity(df)
    df = with_gap_to_ahead(df, race, extra_ties)
    if settings.traffic == ANY_CAR:
        df = with_gap_to_any_car(df, race)

    use_stint = settings.use_stint and "stint" in df.columns
    if use_stint:
        key = stint_key(race)
        df = with_stint_lap_index(df, F.col("is_valid"), key)
        df = df.withColumn(
            "is_trim_kept",
            F.col("is_valid")
            & trim_condition(settings.drop_first_lap_in_stint, settings.drop_last_lap_in_stint),
        )
        df = with_outlier_flags(df, F.col("is_trim_kept"), key, z=settings.outlier_z)
        null_key = F.col("stint").isNull() | F.col("driver").isNull()
        if "lap_number" in df.columns:
            null_key = null_key | F.col("lap_number").isNull()
        rejected = F.bool_or(F.col("is_valid") & null_key).over(Window.partitionBy(*race))
    else:
        df = df.withColumn("stint_lap_idx", F.lit(None).cast("int")).withColumn(
            "stint_laps_n", F.lit(None).cast("bigint")
        )
        df = df.withColumn("is_trim_kept", F.col("is_valid"))
        df = with_outlier_flags(df, F.col("is_trim_kept"), list(race), z=settings.outlier_z)
        rejected = F.lit(False)

    return (
        df.withColumn("race_rejected", rejected)
        .withColumn("is_survivor", F.coalesce(F.col("is_trim_kept") & F.col("non_outlier"), F.lit(False)))
        .withColumn("is_clean_air", clean_air_flag(df, settings))
    )


def surviving_laps(
    laps: DataFrame,
    settings: CleanAirSettings = DEFAULTS,
    race: Sequence[str] = RACE,
    drop_rejected_races: bool = True,
    extra_ties: Sequence[str] = (),
    clustered: bool = False,
    session_type: str | None = "R",
) -> DataFrame:
    """Laps that pass validity, trim and the outlier test.

    By default races with undefined stint grouping are dropped as a whole, as
    the feature job does; lap-level reports keep them (NULL keys then simply
    form their own stint groups).
    """
    stages = lap_stages(
        laps, settings, race, session_type=session_type, extra_ties=extra_ties, clustered=clustered
    )
    keep = F.col("is_survivor")
    if drop_rejected_races:
        keep = keep & ~F.col("race_rejected")
    return stages.where(keep)


def driver_features(
    survivors: DataFrame,
    settings: CleanAirSettings = DEFAULTS,
    dataset: str = RICH_FEED,
    race: Sequence[str] = RACE,
) -> DataFrame:
    """One row per (race, driver, team) with a surviving lap; NULL keys form groups.

    Counts of surviving and clean laps, the median of all surviving laps, the
    median and 25th percentile of clean laps (NULL when none) and the median of
    the five fastest clean laps (NULL below five).
    """
    x = F.col("lap_time_s")
    clean = F.when(F.col("is_clean_air"), x)
    group = [*race, "driver"] + (["team"] if "team" in survivors.columns else [])
    out = survivors.groupBy(*group).agg(
        F.count(x).alias("valid_laps_n"),
        F.count(clean).alias("clean_air_laps_n"),
        median(x).alias("lap_time_median_s"),
        median(clean).alias("clean_air_lap_time_median_s"),
        quantile(clean, 0.25).alias("clean_air_lap_time_p25_s"),
        best_k_median(clean, 5).alias("clean_air_best5_median_s"),
    )
    team = [F.col("team").alias("Team")] if "team" in survivors.columns else []
    return out.select(
        *[F.col(c) for c in race],
        F.lit(dataset).alias("dataset"),
        F.col("driver").alias("Driver"),
        *team,
        "valid_laps_n",
        "clean_air_laps_n",
        "lap_time_median_s",
        "clean_air_lap_time_median_s",
        "clean_air_lap_time_p25_s",
        "clean_air_best5_median_s",
        F.lit(float(settings.clean_gap_s)).alias("clean_gap_s"),
    )


def clean_air_features(
    laps: DataFrame,
    settings: CleanAirSettings = DEFAULTS,
    dataset: str = RICH_FEED,
    clustered: bool = False,
    session_type: str | None = "R",
) -> DataFrame:
    """Clean-air driver features of every race in ``laps`` (sessions of ``session_type``)."""
    survivors = surviving_laps(laps, settings, clustered=clustered, session_type=session_type)
    return driver_features(survivors, settings, dataset)


def clean_air_features_from_durations(records: DataFrame, settings: CleanAirSettings = DEFAULTS) -> DataFrame:
    """Clean-air driver features of race session records as the rich timing source delivers them.

    ``records`` has series, year and round, and the source's own columns (``Driver``,
    ``LapTime``, ...), with durations as day-time intervals, which count to the microsecond.
    """
    return clean_air_features(normalize_rich_laps(records), settings)


def write_features(df: DataFrame, path: str) -> None:
    """Write feature rows partitioned by feed and year, replacing only those partitions."""
    (
        df.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "year")
        .parquet(path)
    )


def read_features(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read feature rows written by :func:`write_features`, in the original column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


# Thresholds, in seconds, at which the sweep recomputes the clean-air statistics.
SWEEP_GAPS_S = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0)


def gap_threshold_sweep(
    laps: DataFrame,
    gaps_s: Sequence[float] = SWEEP_GAPS_S,
    settings: CleanAirSettings = DEFAULTS,
) -> DataFrame:
    """Clean-air counts and medians per race, driver and team at several thresholds.

    The surviving laps do not depend on the threshold, so they are computed
    once; each surviving row is then paired with every threshold inside its
    partition (a fixed, small fan-out) and aggregated without another shuffle.
    """
    survivors = surviving_laps(laps, settings)
    thresholds = F.explode(F.array(*[F.lit(float(g)) for g in gaps_s])).alias("clean_gap_s")
    paired = survivors.select("*", thresholds)
    limit = F.col("clean_gap_s")
    gap = F.col("gap_ahead_s")
    clean = gap.isNull() | (gap > limit) | F.col("position").eqNullSafe(1)
    x = F.col("lap_time_s")
    return (
        paired.groupBy(*RACE, "driver", "team", "clean_gap_s")
        .agg(
            F.count(x).alias("valid_laps_n"),
            F.count(F.when(clean, x)).alias("clean_air_laps_n"),
            median(F.when(clean, x)).alias("clean_air_lap_time_median_s"),
        )
        .select(
            *RACE,
            F.col("driver").alias("Driver"),
            F.col("team").alias("Team"),
            "clean_gap_s",
            "valid_laps_n",
            "clean_air_laps_n",
            "clean_air_lap_time_median_s",
        )
    )


# ---------------------------------------------------------------- jobs


def clean_air_features_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute clean-air features for every race and write them by feed and year.

    The result is written below ``output_dir`` (a new run folder below the
    session's shared folder by default) and returned as read back from there.
    """
    from pitwall.runtime import run_dir

    features = clean_air_features(read_laps(spark, tables_dir))
    path = output_dir or run_dir(spark, "clean_air_features")
    write_features(features, path)
    return read_features(spark, path, features)


def clean_air_features_trim_both_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-air features with the first and the last valid lap of each stint trimmed."""
    settings = CleanAirSettings(drop_last_lap_in_stint=True)
    return clean_air_features(read_laps(spark, tables_dir), settings)


def clean_air_features_without_stint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-air features ignoring stints: no trim, one pooled outlier test per race."""
    return clean_air_features(read_laps(spark, tables_dir), CleanAirSettings(use_stint=False))


def clean_air_features_any_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-air features where lapped and lapping cars count as traffic."""
    return clean_air_features(read_laps(spark, tables_dir), CleanAirSettings(traffic=ANY_CAR))


def clean_air_features_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-air features over the latest delivered version of every lap record."""
    from pitwall.operators.dedupe import latest_lap_versions

    return clean_air_features(latest_lap_versions(read_laps(spark, tables_dir)), clustered=True)


SPRINT_SESSION = "S"


def sprint_clean_air_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-air features of the sprint-race sessions, under the same rules as the race."""
    return clean_air_features(read_laps(spark, tables_dir), session_type=SPRINT_SESSION)


def gap_threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-air statistics at each threshold of :data:`SWEEP_GAPS_S`."""
    return gap_threshold_sweep(read_laps(spark, tables_dir))
