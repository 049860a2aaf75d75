"""Hand-computed cases for gaps, validity, stint trim, outliers and aggregates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions.durations import parse_lap_time_text
from pitwall.plans import clean_air, lap_reports
from pitwall.plans.clean_air import CleanAirSettings
from pitwall.plans.lap_reports import on_track_passes
from pitwall.plans.season_reports import driver_form_trend
from pitwall.sources.tables import LAPS_SCHEMA

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def lap(driver, lap_number, position, lap_time_ms, time_ms, **extra):
    row = dict(
        series="TST",
        year=2024,
        round=1,
        session_type="R",
        driver=driver,
        team=extra.pop("team", "Team " + (driver or "x")),
        lap_number=lap_number,
        position=position,
        lap_time_ms=lap_time_ms,
        time_ms=time_ms,
        pit_in_time_ms=None,
        pit_out_time_ms=None,
        stint=1,
        tyre_life=lap_number,
        compound="SOFT",
        track_status="1",
        is_accurate=True,
        ingested_at=T0,
    )
    row.update(extra)
    return row


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LAPS_SCHEMA) for r in rows], LAPS_SCHEMA)


# ------------------------------------------------------------------ gaps

GAP_CASE = [
    # driver, position, clock ms, expected gap s, expected clean
    ("A", 1, 4094002, None, True),
    ("B", 2, 4096002, 2.0, False),
    ("C", 3, 4098003, 2.001, True),
    ("D", 5, 4097500, -0.503, False),
    ("E", 6, None, None, True),
    ("F", 7, 4105000, None, True),
    ("G", None, 4105500, 0.5, False),
]


def gap_rows(**extra):
    return [lap(d, 10, p, 90000, t, **extra) for d, p, t, _, _ in GAP_CASE]


def test_gap_to_ahead_and_clean_flag(spark):
    laps = frame(spark, gap_rows())
    stages = clean_air.lap_stages(laps).select("driver", "gap_ahead_s", "is_clean_air").collect()
    got = {r.driver: (r.gap_ahead_s, r.is_clean_air) for r in stages}
    for d, _, _, gap, clean in GAP_CASE:
        assert got[d][0] == pytest.approx(gap) if gap is not None else got[d][0] is None
        assert got[d][1] is clean, d


def test_invalid_lap_still_counts_as_car_ahead(spark):
    rows = gap_rows()
    rows[1]["pit_in_time_ms"] = rows[1]["time_ms"]  # B is a pit lap
    flags = lap_reports.filter_valid_laps(frame(spark, rows)).collect()
    by = {r.driver: r.gap_ahead_s for r in flags}
    assert "B" not in by
    assert by["C"] == pytest.approx(2.001)


def test_second_race_does_not_change_first(spark):
    one = frame(spark, gap_rows())
    two = frame(spark, gap_rows() + [dict(r, round=2) for r in gap_rows()])
    a = lap_reports.gap_to_ahead(one).where("round = 1").collect()
    b = lap_reports.gap_to_ahead(two).where("round = 1").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_any_car_gap_counts_lapped_cars(spark):
    # X leads on lap 5; Y is a lap down on lap 4 and crosses 0.8 s before X.
    rows = [
        lap("X", 5, 1, 90000, 450000),
        lap("Y", 4, 2, 95000, 449200),
        lap("Z", 5, 2, 90000, 453000),
        lap("W", 5, 3, 90000, 453000),
    ]
    got = {r.driver: r.gap_any_s for r in lap_reports.gap_to_any_car_ahead(frame(spark, rows)).collect()}
    assert got["Y"] is None
    assert got["X"] == pytest.approx(0.8)
    assert got["Z"] == 0.0 and got["W"] == 0.0


# ------------------------------------------------------- trim and outliers

STINT_TIMES = [95.0, 91.0, 90.0, 90.2, 99.0, 90.4, 90.6, 90.8, 110.0]


def stint_rows():
    rows, clock = [], 3600000
    for i, t in enumerate(STINT_TIMES, start=1):
        clock += int(round(t * 1000))
        extra = {}
        if i == 1:
            extra["pit_out_time_ms"] = clock - 90000
        if i == len(STINT_TIMES):
            extra["pit_in_time_ms"] = clock
        rows.append(lap("P", i, 1, int(round(t * 1000)), clock, **extra))
    return rows


@pytest.mark.parametrize(
    "settings, n, med, p25, best5",
    [
        (CleanAirSettings(), 5, 90.4, 90.2, 90.4),
        (CleanAirSettings(drop_last_lap_in_stint=True), 4, 90.3, 90.15, None),
    ],
)
def test_trim_and_outliers(spark, settings, n, med, p25, best5):
    row = clean_air.clean_air_features(frame(spark, stint_rows()), settings).collect()[0]
    assert row.valid_laps_n == n
    assert row.clean_air_laps_n == n
    assert row.lap_time_median_s == pytest.approx(med)
    assert row.clean_air_lap_time_p25_s == pytest.approx(p25)
    if best5 is None:
        assert row.clean_air_best5_median_s is None
    else:
        assert row.clean_air_best5_median_s == pytest.approx(best5)


def test_zero_mad_keeps_everything(spark):
    rows, clock = [], 0
    for i, t in enumerate([80.0, 90.0, 90.0, 90.0, 120.0], start=1):
        clock += int(t * 1000)
        rows.append(lap("Q", i, 1, int(t * 1000), clock))
    flags = lap_reports.stint_outlier_flags(frame(spark, rows)).collect()
    assert len(flags) == 4
    assert all(r.non_outlier for r in flags)
    assert {r.mad_s for r in flags} == {0.0}


# ------------------------------------------------------------ aggregates


@pytest.mark.parametrize(
    "clean_times, n, med, p25, best5",
    [
        ([90.0], 1, 90.0, 90.0, None),
        ([90.0, 91.0, 92.0, 94.0], 4, 91.5, 90.75, None),
        ([90.0, 90.0, 91.0, 92.0, 94.0, 99.0], 6, 91.5, 90.25, 91.0),
    ],
)
def test_clean_aggregates(spark, clean_times, n, med, p25, best5):
    # Leader on every lap, so every lap is clean; a first lap is added for the trim.
    rows, clock = [lap("L", 1, 1, 100000, 100000)], 100000
    for i, t in enumerate(clean_times, start=2):
        clock += int(t * 1000)
        rows.append(lap("L", i, 1, int(t * 1000), clock))
    settings = CleanAirSettings(outlier_z=1e9)
    row = clean_air.clean_air_features(frame(spark, rows), settings).collect()[0]
    assert row.clean_air_laps_n == n
    assert row.clean_air_lap_time_median_s == pytest.approx(med)
    assert row.clean_air_lap_time_p25_s == pytest.approx(p25)
    assert (row.clean_air_best5_median_s is None) if best5 is None else (
        row.clean_air_best5_median_s == pytest.approx(best5)
    )


def test_driver_without_clean_laps(spark):
    # M is always 0.5 s behind L on the same lap: never in clean air.
    rows, clock = [], 0
    for i in range(1, 6):
        clock += 90000
        rows.append(lap("L", i, 1, 90000, clock))
        rows.append(lap("M", i, 2, 90000, clock + 500))
    out = {r.Driver: r for r in clean_air.clean_air_features(frame(spark, rows)).collect()}
    assert out["M"].valid_laps_n == 4
    assert out["M"].clean_air_laps_n == 0
    assert out["M"].clean_air_lap_time_median_s is None
    assert out["M"].clean_air_lap_time_p25_s is None


def test_null_stint_rejects_only_its_race(spark):
    good = stint_rows()
    bad = [dict(r, round=2) for r in stint_rows()]
    bad[3]["stint"] = None
    out = clean_air.clean_air_features(frame(spark, good + bad)).collect()
    assert {r["round"] for r in out} == {1}
    funnel = {r["round"]: r for r in lap_reports.filter_funnel(frame(spark, good + bad)).collect()}
    assert set(funnel) == {1, 2}


def test_track_status_must_be_exactly_green(spark):
    rows = [lap("S", i, 1, 90000, 90000 * i, track_status=s) for i, s in
            enumerate(["1", " 1", "1.0", "12", "", None, "1 "], start=1)]
    valid = lap_reports.filter_valid_laps(frame(spark, rows)).collect()
    assert [r.lap_number for r in valid] == [1]


def test_shuffled_input_changes_nothing(spark):
    rows = stint_rows() + gap_rows()
    a = clean_air.clean_air_features(frame(spark, rows)).collect()
    b = clean_air.clean_air_features(frame(spark, list(reversed(rows))).repartition(3)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_raising_threshold_never_adds_clean_laps(spark, sf001):
    from pitwall.sources.tables import read_laps

    sweep = clean_air.gap_threshold_sweep(read_laps(spark, sf001)).toPandas()
    for _, g in sweep.groupby(["series", "year", "round", "Driver", "Team"], dropna=False):
        g = g.sort_values("clean_gap_s")
        assert g["valid_laps_n"].nunique() == 1
        assert g["clean_air_laps_n"].is_monotonic_decreasing


# ------------------------------------------------------------ lap-time text

TEXT_CASES = [
    ("1:27.345", 87.345),
    ("1:02:03.500", 3723.5),
    ("1:75.0", 135.0),
    ("999999999999999999:00", 60 * 999999999999999999.0),
    ("999999999999999999:00:01", 3600 * 999999999999999999.0),
    ("-1:30", -30.0),
    ("59.123", None),
    ("1:2:3:4", None),
    ("1.5:30", None),
    ("a:b", None),
    ("1:", None),
    ("", None),
    ("n/a", None),
    (None, None),
]


def test_parse_lap_time_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXT_CASES], "t string")
    got = [r.s for r in df.select(parse_lap_time_text(F.col("t")).alias("s")).collect()]
    for (text, want), value in zip(TEXT_CASES, got):
        assert (value is None) if want is None else value == pytest.approx(want), text


# ------------------------------------------------- interval-typed rich laps


def test_interval_laps_normalise_and_match_millisecond_laps(spark):
    from pitwall.sources.tables import normalize_rich_laps

    ms_rows = stint_rows()
    rows = [
        (r["driver"], r["team"], r["lap_number"], r["position"], dt.timedelta(milliseconds=r["lap_time_ms"]),
         dt.timedelta(milliseconds=r["time_ms"]),
         None if r["pit_in_time_ms"] is None else dt.timedelta(milliseconds=r["pit_in_time_ms"]),
         None if r["pit_out_time_ms"] is None else dt.timedelta(milliseconds=r["pit_out_time_ms"]),
         r["stint"], "1", True)
        for r in ms_rows
    ]
    schema = ("Driver string, Team string, LapNumber int, Position int, LapTime interval day to second, "
              "Time interval day to second, PitInTime interval day to second, "
              "PitOutTime interval day to second, Stint int, TrackStatus string, IsAccurate boolean")
    rich = spark.createDataFrame(rows, schema).selectExpr("'TST' AS series", "2024 AS year", "1 AS round", "*")
    got = clean_air.clean_air_features(normalize_rich_laps(rich)).collect()
    want = clean_air.clean_air_features(frame(spark, ms_rows)).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_numeric_lap_time_is_rejected(spark):
    from pitwall.sources.tables import normalize_rich_laps

    df = spark.createDataFrame([("A", 90.0)], "Driver string, LapTime double")
    with pytest.raises(TypeError):
        normalize_rich_laps(df)


def test_absent_columns_skip_their_checks(spark):
    # Without pit, status and accuracy columns only the lap time decides validity.
    rows = frame(spark, stint_rows()).drop("pit_in_time_ms", "pit_out_time_ms", "track_status", "is_accurate")
    valid = lap_reports.filter_valid_laps(rows.withColumn("pit_in_time_ms", F.lit(None).cast("bigint"))
                                          .withColumn("pit_out_time_ms", F.lit(None).cast("bigint")))
    assert valid.count() == len(STINT_TIMES)


@pytest.mark.parametrize(
    ("absent", "laps_n", "clean_n"),
    [
        ((), 6, 6),
        (("team",), 6, 6),
        (("is_accurate", "track_status", "pit_in_time_ms", "pit_out_time_ms"), 6, 6),
        (("stint",), 7, 7),  # nothing is trimmed
        (("time_ms",), 6, 6),  # no gap is known
        (("position",), 6, 6),
    ],
)
def test_features_without_optional_columns(spark, absent, laps_n, clean_n):
    rows = [lap("S", n, 1, 90000 + n, 90000 * n) for n in range(1, 8)]
    found = clean_air.clean_air_features(frame(spark, rows).drop(*absent))
    assert ("Team" in found.columns) == ("team" not in absent)
    assert [(r.valid_laps_n, r.clean_air_laps_n) for r in found.collect()] == [(laps_n, clean_n)]


def test_features_without_lap_times_are_empty(spark):
    rows = [lap("S", n, 1, 90000, 90000 * n) for n in range(1, 8)]
    assert clean_air.clean_air_features(frame(spark, rows).drop("lap_time_ms")).count() == 0


# ------------------------------------------------------------- estimates


def test_full_sample_equals_exact_team_share(spark, sf001):
    from pitwall.plans.estimates import sampled_clean_share_estimate
    from pitwall.sources.tables import read_laps

    laps = read_laps(spark, sf001)
    est = {r.team: r for r in sampled_clean_share_estimate(laps, fraction=1.0).collect()}
    feats = clean_air.clean_air_features(laps).groupBy("Team").agg(
        F.sum("valid_laps_n").alias("v"), F.sum("clean_air_laps_n").alias("c")
    ).collect()
    for row in feats:
        assert est[row.Team].clean_share == pytest.approx(row.c / row.v)
        assert est[row.Team].laps_sampled == row.v


def test_race_sample_is_repeatable_and_partial(spark, sf01):
    from pitwall.plans.estimates import sample_races
    from pitwall.sources.tables import read_laps

    laps = read_laps(spark, sf01)
    a = sorted(tuple(r) for r in sample_races(laps, 0.5, seed=7).select("series", "year", "round").distinct().collect())
    b = sorted(tuple(r) for r in sample_races(laps, 0.5, seed=7).select("series", "year", "round").distinct().collect())
    total = laps.select("series", "year", "round").distinct().count()
    assert a == b and 0 < len(a) < total


def test_pace_index_recovers_planted_effects(spark):
    from pitwall.plans.estimates import driver_pace_index

    # Made-up race medians: race base time plus a fixed offset per driver.
    races = {1: 90.0, 2: 75.0, 3: 101.0, 4: 82.0}
    offsets = {"AAA": -0.6, "BBB": 0.0, "CCC": 0.2, "DDD": 0.4}
    rows = [("S", 2024, r, d, base + off) for r, base in races.items() for d, off in offsets.items()
            if not (r == 4 and d == "DDD")]
    feats = spark.createDataFrame(rows, "series string, year int, round int, Driver string, "
                                        "clean_air_lap_time_median_s double")
    got = {r.driver: r.pace_index_s for r in driver_pace_index(feats).collect()}
    mean = sum(offsets.values()) / len(offsets)
    for d, off in offsets.items():
        assert got[f"S:{d}"] == pytest.approx(off - mean, abs=1e-3)


def test_one_race_alone_equals_its_rows_in_the_full_run(spark, sf01):
    from pitwall.sources.tables import read_laps

    laps = read_laps(spark, sf01)
    full = clean_air.clean_air_features(laps)
    race = full.select("series", "year", "round").orderBy("series", "year", "round").first()
    only = laps.where((F.col("series") == race.series) & (F.col("year") == race.year) & (F.col("round") == race["round"]))
    alone = clean_air.clean_air_features(only).collect()
    within = full.where(
        (F.col("series") == race.series) & (F.col("year") == race.year) & (F.col("round") == race["round"])
    ).collect()
    assert alone and sorted(map(tuple, alone), key=str) == sorted(map(tuple, within), key=str)


def test_exact_repeat_counts_but_is_not_clean(spark):
    # Made-up race: M runs 3 s behind the leader; M's lap 5 is delivered twice.
    rows, clock = [], 0
    for i in range(1, 8):
        clock += 90000
        rows.append(lap("L", i, 1, 90000, clock))
        rows.append(lap("M", i, 2, 90000 + i, clock + 3000))
    rows.append(dict(rows[9]))
    out = {r.Driver: r for r in clean_air.clean_air_features(frame(spark, rows)).collect()}
    assert out["M"].valid_laps_n == 7
    assert out["M"].clean_air_laps_n == 6
    assert out["L"].clean_air_laps_n == 6


def test_on_track_passes(spark):
    # cat gains two places on lap 2; ann and bob swap on lap 3, when bob comes out of the pits.
    rows = [
        lap("ann", 1, 1, 90000, 100000), lap("bob", 1, 2, 90000, 101000), lap("cat", 1, 3, 90000, 101500),
        lap("cat", 2, 1, 90000, 190000), lap("ann", 2, 2, 90000, 191000),
        lap("bob", 2, 3, 90000, 192000, track_status="4"),
        lap("cat", 3, 1, 90000, 280000), lap("bob", 3, 2, 90000, 281000, pit_out_time_ms=270000),
        lap("ann", 3, 3, 90000, 282000),
    ]
    got = on_track_passes(frame(spark, rows + rows[:2])).collect()
    assert sorted((r.lap_number, r.passer, r.passed, r.gap_before_s, r.is_green) for r in got) == [
        (2, "cat", "ann", 1.5, True), (2, "cat", "bob", 0.5, False),
    ]


def test_driver_form_covers_five_races_of_one_season(spark):
    # ann is 10 % slower than the field's median in round 1 only; round 3 has no row for ann.
    rows = [("S", 2024, n, d, m) for n in (1, 2, 4, 5, 6, 7) for d, m in (("ann", 110.0 if n == 1 else 100.0), ("bob", 100.0), ("cat", 90.0))]
    df = spark.createDataFrame(rows + [("S", 2025, 1, "ann", 80.0)], "series string, year int, round int, Driver string, clean_air_lap_time_median_s double")
    got = {(r.year, r["round"]): (round(r.form_ratio, 6), r.form_races_n) for r in driver_form_trend(df).where("Driver = 'ann'").collect()}
    assert got == {(2024, 1): (1.1, 1), (2024, 2): (1.05, 2), (2024, 4): (1.033333, 3), (2024, 5): (1.025, 4), (2024, 6): (1.02, 5), (2024, 7): (1.0, 5), (2025, 1): (1.0, 1)}
