"""Round trips of the writers: partial reruns, empty results and stored CSV files."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.plans import ingest, season
from pitwall.sources import committed
from pitwall.sources.stored import read_table
from pitwall.sources.tables import LAPS_SCHEMA, RESULT_FILES_SCHEMA, read_laps
from tests.compare import assert_same_rows


def _rows(spark, data):
    return season.conform(spark.createDataFrame(data))


def test_store_upsert_replaces_only_recomputed_races(spark, scratch):
    store = os.path.join(scratch, "store")
    first = [
        dict(series="S", year=2024, round=1, dataset="fastf1", Driver="AAA", valid_laps_n=10),
        dict(series="S", year=2024, round=2, dataset="fastf1", Driver="AAA", valid_laps_n=20),
        dict(series="S", year=2024, round=2, dataset="ergast", Driver="ann", valid_laps_n=25),
        dict(series="T", year=2024, round=2, dataset="fastf1", Driver="BBB", valid_laps_n=30),
    ]
    season.upsert_race_rows(_rows(spark, first), _rows(spark, first), store)

    def stored():
        rows = season.read_store(spark, store).collect()
        return {(r.series, r["round"], r.dataset, r.Driver): r.valid_laps_n for r in rows}

    rerun = _rows(spark, [dict(series="S", year=2024, round=2, dataset="fastf1", Driver="CCC", valid_laps_n=21)])
    season.upsert_race_rows(rerun, rerun, store)
    kept = {("S", 2, "ergast", "ann"): 25, ("T", 2, "fastf1", "BBB"): 30}
    assert stored() == {("S", 1, "fastf1", "AAA"): 10, ("S", 2, "fastf1", "CCC"): 21, **kept}
    # Both races of S are recomputed and no longer yield rows.
    both = _rows(spark, first[:2])
    season.upsert_race_rows(both.limit(0), both, store)
    assert stored() == kept


def test_races_saved_before_a_crash_are_readable(spark, sf001, scratch, monkeypatch):
    due = season.selected_results(spark, sf001)
    rounds = [r[:2] for r in due.select("year", "round").distinct().orderBy("year", "round").collect()]
    compute = season.result_rows

    def fail_after_first_step(due, *rest):
        if (due.agg(F.min("year")).first()[0], due.agg(F.min("round")).first()[0]) != rounds[0]:
            raise RuntimeError("lost cluster")
        return compute(due, *rest)

    monkeypatch.setattr(season, "result_rows", fail_after_first_step)
    with pytest.raises(RuntimeError, match="lost cluster"):
        season.season_features(spark, sf001, output_dir=scratch)
    stored = season.read_store(spark, os.path.join(scratch, "store")).select("year", "round").distinct().collect()
    saved = sorted(map(tuple, stored))
    assert saved and saved == [tuple(r) for r in rounds[: len(saved)]] and len(saved) < len(rounds)


def test_a_commit_counts_only_when_it_is_listed(spark, scratch):
    schema = T.StructType().add("race", "integer").add("value", "integer")
    table, rows = os.path.join(scratch, "table"), lambda *data: spark.createDataFrame(data, schema)
    assert committed.read_committed(spark, table, schema, ["race"]).count() == 0
    committed.commit(rows((1, 10), (1, 10), (2, 20)), rows((1, 0), (2, 0), (3, 0)), table, ["race"])
    # What a broken-off commit leaves behind: rows of a number that no list has.
    rows((1, 99)).write.parquet(f"{table}/rows/commit={1 << 62}")
    read = lambda: sorted(map(tuple, committed.read_committed(spark, table, schema, ["race"]).collect()))
    assert read() == [(1, 10), (1, 10), (2, 20)]
    committed.commit(rows((3, 30)), rows((1, 0), (3, 0)), table, ["race"])
    assert read() == [(2, 20), (3, 30)]


def test_refresh_computes_only_what_stored_results_lack(spark, sf01, scratch, monkeypatch):
    """Made-up result files for races of the archive, one for each state."""
    key = ["series", "year", "round"]
    fresh = season.season_features(spark, sf01).toPandas()
    rich = fresh[(fresh.dataset == "fastf1") & fresh.error.isna()]
    current, failed, outdated, missing = [tuple(r) for r in rich[key].drop_duplicates().head(4).itertuples(index=False)]
    late, early = datetime(2090, 1, 1), datetime(2000, 1, 1)
    other = ("elsewhere", 1999, 1)
    files = [(current, late, "", ""), (failed, late, "", "timed out"), (outdated, early, "", ""), (other, early, "", ""), (other, early, "", "")]
    made = [
        (i, race[0], "fastf1", race[1], at, f"event,round,Driver,valid_laps_n,error\nStored GP,{race[2]},ZZZ,7.0,{error}\n")
        for i, (race, at, _, error) in enumerate(files)
    ]
    made.append((9, current[0], "fastf1", current[1], late, "round,Driver\n1,AAA,too many\n"))
    monkeypatch.setattr(season, "read_result_files", lambda *_: spark.createDataFrame(made, RESULT_FILES_SCHEMA))
    computed = []
    monkeypatch.setattr(season, "commit_results", lambda s, d, due, *rest, run=season.commit_results: (computed.append({tuple(r) for r in due.select(*key, "dataset").collect()}), run(s, d, due, *rest)))

    store = os.path.join(scratch, "store")
    got = season.refresh_season_results(spark, sf01, store).toPandas()
    assert (*current, "fastf1") not in computed[0]
    assert {(*race, "fastf1") for race in (failed, outdated, missing)} <= computed[0]
    stored = got[~got.recomputed]
    assert sorted(map(tuple, stored[[*key, "event", "Driver", "valid_laps_n"]].values.tolist())) == sorted(
        [(*race, "Stored GP", "ZZZ", 7) for race in (current, other, other)]
    )
    of_current = (fresh[key].apply(tuple, axis=1) == current) & (fresh.dataset == "fastf1")
    assert_same_rows(got[got.recomputed].drop(columns="recomputed"), fresh[~of_current])
    # A second run with the same store finds everything done.
    again = season.refresh_season_results(spark, sf01, store).toPandas()
    assert computed[1] == set()
    assert_same_rows(again, got)


def test_unknown_columns_of_stored_files_are_kept(spark):
    files = spark.createDataFrame([("S", "fastf1", 2020, "round,Driver,tyres\n1,AAA,soft\n2,BBB\n")], "series string, dataset string, year int, body string")
    rows = season.stored_result_rows(files, others="others").collect()
    assert {r.Driver: r.others for r in rows} == {"AAA": {"tyres": "soft"}, "BBB": {"tyres": None}}


def test_season_run_writes_yearly_and_combined_files(spark, sf001, scratch):
    out = season.season_features(spark, sf001, output_dir=scratch)
    rows = out.collect()
    assert rows, "the smallest archive has races"
    years = sorted(glob.glob(os.path.join(scratch, "yearly", "dataset=*", "year=*")))
    assert years
    combined = spark.read.option("header", True).csv(os.path.join(scratch, "combined", "*"))
    assert combined.count() == len(rows)
    assert combined.columns == season.COMBINED_COLUMNS
    feeds = [r.dataset for r in rows]
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r.dataset)
    for feeds in by_year.values():
        first_text = feeds.index("ergast") if "ergast" in feeds else len(feeds)
        assert all(f == "fastf1" for f in feeds[:first_text])
    errors = [r for r in rows if r.error is not None]
    assert all(r.Driver is None and r.valid_laps_n is None for r in errors)


def test_rerun_into_same_folder_keeps_earlier_combined_result(spark, sf001, scratch):
    season.season_features(spark, sf001, output_dir=scratch, first_year=2020, last_year=2020)
    season.season_features(spark, sf001, output_dir=scratch, first_year=2020, last_year=2020)
    assert len(glob.glob(os.path.join(scratch, "combined", "*"))) == 2


def test_combined_file_written_when_empty(spark, sf001, scratch):
    out = season.season_features(spark, sf001, output_dir=scratch, first_year=1990, last_year=1991)
    assert out.count() == 0
    files = glob.glob(os.path.join(scratch, "combined", "*", "*.csv"))
    assert files
    with open(files[0], encoding="utf-8") as handle:
        assert handle.readline().strip().split(",") == season.COMBINED_COLUMNS


def test_rebuild_skips_empty_files_and_aligns_headers(spark, scratch):
    root = os.path.join(scratch, "results")
    os.makedirs(os.path.join(root, "fastf1"))
    os.makedirs(os.path.join(root, "ergast"))

    def put(rel, text):
        with open(os.path.join(root, rel), "w", encoding="utf-8", newline="") as handle:
            handle.write(text)

    put("fastf1/2020.csv", "year,event,round,dataset,Driver,valid_laps_n\r\n2020,GP,1,fastf1,AAA,30.0\r\n")
    put("fastf1/2021.csv", "")
    put("ergast/2020.csv", "\r\n")
    put("ergast/2021.csv", "year,event,round,Driver,valid_laps_n\r\n")
    put("ergast/2022.csv", "Driver,round,event,year,valid_laps_n,lap_time_p25_s\r\nbob,3,GP3,2022,12,80.5\r\n")
    out = season.rebuild_comparison(spark, root)
    got = sorted(out.select("dataset", "year", "round", "Driver", "valid_laps_n", "lap_time_p25_s").collect())
    assert [tuple(r) for r in got] == [("ergast", 2022, 3, "bob", 12, 80.5), ("fastf1", 2020, 1, "AAA", 30, None)]


def test_ingest_rerun_replaces_only_its_seasons(spark, scratch):
    table, quarantine = os.path.join(scratch, "laps"), os.path.join(scratch, "quarantine")

    def laps(*rows):
        data = [dict(series="S", year=year, round=1, driver=driver, lap_number=number) for year, driver, number in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in LAPS_SCHEMA.names) for r in data], LAPS_SCHEMA)

    def stored():
        good = read_table(spark, table, ingest.typed_laps(laps()).schema).collect()
        bad = read_table(spark, quarantine, ingest.quarantined_laps(laps()).schema).collect()
        return sorted((r.year, r.driver) for r in good), sorted((r.year, r.driver) for r in bad)

    ingest.ingest_laps(laps((2023, "AAA", 1), (2023, "BBB", 0), (2024, "AAA", 1), (2024, "BBB", 0)), table, quarantine)
    assert stored() == ([(2023, "AAA"), (2024, "AAA")], [(2023, "BBB"), (2024, "BBB")])
    ingest.ingest_laps(laps((2024, "BBB", 1)), table, quarantine)
    assert stored() == ([(2023, "AAA"), (2024, "BBB")], [(2023, "BBB")])
    ingest.ingest_laps(laps((2024, "BBB", 0)), table, quarantine)
    assert stored() == ([(2023, "AAA")], [(2023, "BBB"), (2024, "BBB")])


def test_unreadable_table_is_not_taken_for_a_new_one(spark, scratch):
    with open(os.path.join(scratch, "part.parquet"), "w") as broken:  # deliberately corrupted
        broken.write("not parquet")
    rows = spark.createDataFrame([tuple(None for _ in LAPS_SCHEMA)], LAPS_SCHEMA)
    with pytest.raises(Exception, match="part.parquet"):
        ingest.upsert_latest_laps(spark, rows, scratch)
    assert os.path.exists(os.path.join(scratch, "part.parquet"))


def test_quarantine_reasons(spark):
    # Made-up records, each breaking one timing rule.
    base = dict(series="S", year=2024, round=1, session_type="R", driver="AAA", team="T", lap_number=3,
                position=2, lap_time_ms=90000, time_ms=1000, pit_in_time_ms=None, pit_out_time_ms=None,
                stint=1, tyre_life=3, compound="SOFT", track_status="1", is_accurate=True, ingested_at=None)
    bad = [dict(base, lap_number=0), dict(base, position=0), dict(base, lap_time_ms=0), dict(base, time_ms=-1)]
    df = spark.createDataFrame([tuple(r[f.name] for f in LAPS_SCHEMA) for r in bad + [base]], LAPS_SCHEMA)
    reasons = sorted(r.reason for r in ingest.quarantined_laps(df).collect())
    assert reasons == ["clock_negative", "lap_number_below_1", "lap_time_not_positive", "position_below_1"]
    assert ingest.typed_laps(df).count() == 1


def test_latest_lap_upsert_replaces_races_with_late_rows(spark, sf001, scratch):
    from pitwall.operators.dedupe import latest_lap_versions

    laps = read_laps(spark, sf001)
    cut = laps.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    early, late = laps.where(F.col("ingested_at") <= cut), laps.where(F.col("ingested_at") > cut)
    table = os.path.join(scratch, "latest")
    ingest.upsert_latest_laps(spark, early, table)
    ingest.upsert_latest_laps(spark, late, table)
    got = read_table(spark, table, LAPS_SCHEMA).toPandas()
    want = latest_lap_versions(laps).toPandas()
    assert_same_rows(got, want)


def test_rebuild_skips_an_undecodable_file(spark, scratch):
    folder = os.path.join(scratch, "fastf1")
    os.makedirs(folder)
    with open(os.path.join(folder, "2020.csv"), "w") as good:
        good.write("year,round,Driver,valid_laps_n\n2020,1,AAA,30.0\n")
    with open(os.path.join(folder, "2021.csv"), "wb") as bad:  # deliberately corrupted
        bad.write(b"year,round\n\xff\xfe\x80,1\n")
    rows = season.rebuild_comparison(spark, scratch).collect()
    assert [(r.year, r.Driver, r.valid_laps_n, r.dataset) for r in rows] == [(2020, "AAA", 30, "fastf1")]


def test_stored_result_files_are_read_by_their_own_headers(spark):
    # Made-up files; some are deliberately broken.
    bodies = [
        'round,Driver,Team,valid_laps_n\r\n1,AAA,"Fox, ""The"" Team",30.0\r\n\r\n2,BBB\r\n',
        "dataset,year,error,round\nergast,2019,timed out,3\n",
        "round,Driver\n1,CCC\n2,DDD3,EEE\n",
        'round,Driver\n1,"FFF\n',
        "round,Driver\n", "\r\n", "", None,
    ]
    schema = "series string, dataset string, year int, body string"
    files = spark.createDataFrame([("S", "fastf1", 2020, b) for b in bodies], schema)
    out = season.stored_result_rows(files)
    assert out.columns == season.COMBINED_COLUMNS
    got = out.select("dataset", "year", "round", "Driver", "Team", "valid_laps_n", "error").collect()
    assert sorted(map(tuple, got), key=lambda r: r[2]) == [
        ("fastf1", 2020, 1, "AAA", 'Fox, "The" Team', 30, None),
        ("fastf1", 2020, 2, "BBB", None, None, None),
        ("ergast", 2019, 3, None, None, None, "timed out"),
    ]
