"""Page verdicts and flattening on hand-made pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pitwall.sources import pages as P
from pitwall.sources.tables import LAP_PAGES_SCHEMA, read_lap_pages

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def page(page_id, body, offset=0, status=200, minutes=0, series="S", rnd=1):
    return (page_id, series, 2024, rnd, offset, 100, status, T0 + dt.timedelta(minutes=minutes), body)


def body(laps, total="3"):
    return json.dumps({"MRData": {"total": total, "RaceTable": {"Races": [{"Laps": laps}]}}})


# Made-up pages covering every verdict and the awkward timing fields.
GOOD = body([
    {"number": "1", "Timings": [
        {"driverId": "ann", "position": "1", "time": "1:30.500"},
        {"driverId": "bob", "position": "", "time": "n/a"},
        {"driverId": "cat", "time": "1:02:03.5"},
    ]},
    {"number": "2"},
])
PAGES = [
    page(1, GOOD),
    page(2, '{"error": "Too Many Requests"}', status=429),
    page(3, GOOD[:40]),
    page(4, "{'MRData': {}}"),
    page(5, json.dumps({"MRData": {"total": "0", "RaceTable": {"Races": []}}}), offset=100),
    page(6, body([{"number": "3", "Timings": [{"driverId": "dan", "position": "x", "time": "1:31"}]}]), offset=200),
    page(7, body([{"number": "3", "Timings": [{"driverId": "dan", "position": "4", "time": "1:31"}]}]), offset=200,
         minutes=5),
]


def test_verdicts(spark):
    df = spark.createDataFrame(PAGES, LAP_PAGES_SCHEMA)
    got = {r.page_id: (r.verdict, r.timings_n, r.declared_total) for r in P.validate_lap_pages(df).collect()}
    assert got == {
        1: ("ok", 3, 3),
        2: ("refused", None, None),
        3: ("unparseable", None, None),
        4: ("unparseable", None, None),
        5: ("no_race", 0, 0),
        6: ("superseded", 1, 3),
        7: ("ok", 1, 3),
    }


def test_flatten(spark):
    df = spark.createDataFrame(PAGES, LAP_PAGES_SCHEMA)
    rows = sorted(P.flatten_pages(df).collect(), key=lambda r: (r.page_id, r.driver_id))
    got = [(r.page_id, r.lap, r.driver_id, r.position, r.position_malformed, r.lap_time_s) for r in rows]
    assert got == [
        (1, 1, "ann", 1, False, 90.5),
        (1, 1, "bob", None, False, None),
        (1, 1, "cat", None, False, 3723.5),
        (7, 3, "dan", 4, False, 91.0),
    ]
    reasons = {r.page_id: r.reason for r in P.page_quarantine(df).collect()}
    assert reasons == {2: "refused", 3: "unparseable", 4: "unparseable"}


@pytest.mark.parametrize("text, verdict", [
    ("[]", "no_race"), ("null", "no_race"), ("5", "no_race"), ('{"MRData": "x"}', "no_race"),
    (GOOD + " garbage", "unparseable"), ("", "unparseable"), (None, "unparseable"), ("1, 2", "unparseable"),
])
def test_validity_is_judged_apart_from_shape(spark, text, verdict):
    # The odd body is the later fetch: if valid, it replaces the good page.
    df = spark.createDataFrame([page(1, GOOD), page(2, text, minutes=5)], LAP_PAGES_SCHEMA)
    got = {r.page_id: r.verdict for r in P.validate_lap_pages(df).collect()}
    assert got == {1: "superseded" if verdict == "no_race" else "ok", 2: verdict}
    assert P.flatten_pages(df).count() == (0 if verdict == "no_race" else 3)


def test_bodies_are_scanned_and_parsed_once(spark, sf001):
    plan = P.flatten_pages(read_lap_pages(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("from_json") == 1 and plan.count("Exchange") == 1


def test_bodies_of_more_than_one_value_are_unparseable(spark):
    # Made-up bodies that only look like JSON once they stand inside an object.
    bodies = ['{"MRData": {}}, "x": 1', '{}, "complete": true', '{}, "page": {}', "{}} {", "", "{} {}"]
    pages = spark.createDataFrame([page(i, b, offset=i) for i, b in enumerate(["{}", *bodies])], LAP_PAGES_SCHEMA)
    assert {r.page_id for r in P.parsed_pages(pages).where("parseable").collect()} == {0}


@pytest.mark.parametrize("races", [4, 12])
def test_partitions_follow_the_pages(spark, monkeypatch, races):
    monkeypatch.setattr(P, "PAGES_PER_PARTITION", 4)
    pages = spark.createDataFrame([page(2 * r + o, GOOD, offset=o, rnd=r) for r in range(races) for o in (0, 1)], LAP_PAGES_SCHEMA)
    plan = P.flatten_pages(pages)._jdf.queryExecution().executedPlan().toString()
    assert f", {races // 2}), REPARTITION_BY_NUM" in plan
