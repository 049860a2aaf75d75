"""Estimates built on top of the driver features: sampled shares and a pace rating.

``sampled_clean_share_estimate`` answers a dashboard question quickly: it runs
the clean-air pipeline on a random sample of *races* (clusters of laps), so the
cost of the whole job shrinks with the sampling fraction, and reports each
team's share with a ratio-estimator confidence interval.  Races are chosen by a
hash of the race key, so the sample is repeatable and a lost executor
recomputes exactly the same rows.

``driver_pace_index`` fits race and driver effects to the race-level clean-air
medians by alternating means and reports the driver effects on one scale.
Each iteration's effects are checkpointed to the shared folder, so the lineage
stays short however many iterations the fit needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.plans.clean_air import DEFAULTS, clean_air_features, surviving_laps
from pitwall.plans.season_reports import ref_to_code
from pitwall.runtime import ensure_checkpoint_dir
from pitwall.sources.tables import read_entries, read_laps

# Resolution of the hash used to draw the race sample.
_HASH_BUCKETS = 1_000_000
# Two-sided 95 % normal quantile.
Z_95 = 1.959964


def sample_races(laps: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Lap records of a repeatable random sample of races (about ``fraction`` of them)."""
    if fraction >= 1.0:
        return laps
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in RACE]), F.lit(_HASH_BUCKETS))
    return laps.where(bucket < F.lit(int(fraction * _HASH_BUCKETS)))


def sampled_clean_share_estimate(
    laps: DataFrame, fraction: float = 0.25, seed: int = 0, z: float = Z_95
) -> DataFrame:
    """Per team: clean-air share of surviving laps estimated from sampled races.

    The estimate is the ratio of clean to surviving laps over the sampled races;
    its standard error treats races as the sampling units (a ratio estimator),
    which is honest about laps of one race not being independent.  The interval
    is NULL when the team appears in fewer than two sampled races.
    """
    survivors = surviving_laps(sample_races(laps, fraction, seed), DEFAULTS)
    per_race = survivors.groupBy(*RACE, "team").agg(
        F.count(F.lit(1)).alias("_v"), F.count(F.when(F.col("is_clean_air"), 1)).alias("_c")
    )
    # The squared residuals of c - share * v follow from sums that combine before the shuffle.
    v, c = F.col("_v").cast("double"), F.col("_c").cast("double")
    totals = per_race.groupBy("team").agg(
        F.count(F.lit(1)).alias("races_sampled"),
        F.sum("_v").alias("laps_sampled"),
        F.sum("_c").alias("clean_laps_sampled"),
        F.sum(v * v).alias("_vv"),
        F.sum(c * c).alias("_cc"),
        F.sum(v * c).alias("_vc"),
    )
    share = F.col("clean_laps_sampled") / F.col("laps_sampled")
    squares = F.col("_cc") - 2 * share * F.col("_vc") + share * share * F.col("_vv")
    out = totals.select("*", share.alias("clean_share"), F.greatest(squares, F.lit(0.0)).alias("_ss"))
    m = F.col("races_sampled")
    mean_v = F.col("laps_sampled") / m
    se = F.when(m > 1, F.sqrt(F.col("_ss") / (m * (m - 1))) / mean_v)
    return out.select(
        "team",
        "races_sampled",
        F.col("laps_sampled").cast("bigint").alias("laps_sampled"),
        F.col("clean_laps_sampled").cast("bigint").alias("clean_laps_sampled"),
        "clean_share",
        F.greatest(F.lit(0.0), F.col("clean_share") - z * se).alias("ci_low"),
        F.least(F.lit(1.0), F.col("clean_share") + z * se).alias("ci_high"),
        F.lit(float(fraction)).alias("sample_fraction"),
    )


def connected_drivers(obs: DataFrame) -> DataFrame:
    """``person, pace_group``: the smallest person that each is connected with through shared races."""
    group = obs.select("person", F.col("person").alias("pace_group")).distinct()
    while True:
        race = obs.join(group, "person").groupBy(*RACE).agg(F.min("pace_group").alias("pace_group"))
        lower = obs.join(race, list(RACE)).groupBy("person").agg(F.min("pace_group").alias("pace_group")).checkpoint()
        moved = lower.join(group.withColumnRenamed("pace_group", "old"), "person").where("pace_group <> old")
        if moved.isEmpty():
            return lower
        group = lower


def driver_pace_index(
    features: DataFrame,
    entries: DataFrame | None = None,
    max_iterations: int = 50,
    tolerance_s: float = 1e-4,
) -> DataFrame:
    """Rate drivers on one scale: clean-air median = race effect + driver effect.

    Drivers are identified by their person reference when the entry list maps
    the race's driver code to exactly one, else by series and code.  The fit
    alternates (race effect = mean of median minus driver effect; driver effect
    = mean of median minus race effect; driver effects centred to mean zero)
    until no driver effect moves by more than ``tolerance_s``; ``converged`` is
    false if ``max_iterations`` ended it before.  Negative values
    are faster than the average driver of the same ``pace_group``.  Drivers who are not
    connected through shared races are in different groups and can't be compared.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    obs = features.where(F.col("clean_air_lap_time_median_s").isNotNull() & F.col("Driver").isNotNull())
    if entries is not None:
        mapping = ref_to_code(entries).withColumnRenamed("code", "Driver")
        obs = obs.join(mapping, [*RACE, "Driver"], "left")
        person = F.coalesce(F.col("driver_ref"), F.concat_ws(":", "series", "Driver"))
    else:
        person = F.concat_ws(":", "series", "Driver")
    obs = (
        obs.select(*RACE, person.alias("person"), F.col("clean_air_lap_time_median_s").alias("y"))
        .groupBy(*RACE, "person")
        .agg(F.avg("y").alias("y"))
        .checkpoint()
    )
    groups = connected_drivers(obs)
    drivers = obs.groupBy("person").agg(F.count(F.lit(1)).alias("races_n")).join(groups, "person")
    effect = drivers.select("person", F.lit(0.0).alias("d")).checkpoint()
    iterations, converged = 0, False
    for iterations in range(1, max_iterations + 1):
        race = obs.join(effect, "person").groupBy(*RACE).agg(F.avg(F.col("y") - F.col("d")).alias("r"))
        raw = obs.join(race, list(RACE)).groupBy("person").agg(F.avg(F.col("y") - F.col("r")).alias("d_new"))
        raw = raw.join(groups, "person").checkpoint()
        centre = raw.groupBy("pace_group").agg(F.avg("d_new").alias("centre"))
        new = raw.join(centre, "pace_group").select("person", (F.col("d_new") - F.col("centre")).alias("d")).checkpoint()
        moved = new.join(effect.withColumnRenamed("d", "d_old"), "person").agg(
            F.max(F.abs(F.col("d") - F.col("d_old"))).alias("m")
        ).first()["m"]
        effect = new
        converged = moved is None or moved <= tolerance_s
        if converged:
            break
    return drivers.join(effect, "person").select(
        F.col("person").alias("driver"),
        "pace_group",
        "races_n",
        F.col("d").alias("pace_index_s"),
        F.lit(iterations).alias("iterations_n"),
        F.lit(converged).alias("converged"),
    )


# ---------------------------------------------------------------- jobs


def sampled_clean_share_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampled_clean_share_estimate(read_laps(spark, tables_dir))


def driver_pace_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = clean_air_features(read_laps(spark, tables_dir))
    return driver_pace_index(features, read_entries(spark, tables_dir))
