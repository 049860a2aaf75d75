"""Hand-computed cases of merged calendars, race selection and calendar comparison."""

from __future__ import annotations

import pytest

from pitwall.operators import schedule as S
from pitwall.sources.tables import CALENDAR_EVENTS_SCHEMA

EVENTS = [
    # event id, series, year, round, name, format, date, source
    (1, "S", 2024, 1, "North", "Conventional", "2024-03-01", "live"),
    (1, "S", 2024, 1, "North", "Conventional", "2024-03-01", "live"),
    (2, "S", 2024, 2, " South", "sprint_qualifying", "2024-03-09", "live"),
    (3, "S", 2024, None, "Testing", "testing", None, "live"),
    (4, "S", 2024, 1, "North", "Conventional", "2024-03-01", "cache"),
    (5, "S", 2024, 2, "South", "sprint_qualifying", "2024-03-09", "cache"),
    (6, "S", 2024, 3, "West", None, None, "cache"),
    (7, "S", 2019, 1, "Old", "conventional", None, "cache"),
    (8, "T", 2020, 1, "East", "conventional", None, "cache"),
    (9, "T", 2020, 1, "East II", "conventional", None, "cache"),
    (10, "T", 2020, 2, "Show", None, None, "cache"),
    (11, "T", 2020, None, "No round", "conventional", None, "cache"),
]


@pytest.fixture(scope="module")
def events(spark):
    names = ("event_id", "series", "year", "round_number", "event_name", "event_format", "event_date", "source")
    rows = [dict(zip(names, e)) for e in EVENTS]
    return spark.createDataFrame([tuple(r.get(f.name) for f in CALENDAR_EVENTS_SCHEMA) for r in rows], CALENDAR_EVENTS_SCHEMA)


def test_a_live_calendar_replaces_the_stored_one(events):
    # A season's live copy counts alone, although the stored one has a round more.
    assert sorted(r.event_id for r in S.merge_schedule(events).collect()) == [1, 2, 3, 7, 8, 9, 10, 11]


def test_raced_events_are_selected(events):
    merged = S.merge_schedule(events)
    got = {tuple(r) for r in S.select_races(merged).collect()}
    east = {("T", 2020, 1, "East"), ("T", 2020, 1, "East II")}
    assert got == {("S", 2024, 1, "North"), ("S", 2024, 2, " South")} | east
    assert {tuple(r) for r in S.select_races(merged, 2019, 2020, rounds=[1]).collect()} == {("S", 2019, 1, "Old")} | east


def test_copies_of_a_calendar_are_compared(events):
    got = {r.round_number: tuple(r)[3:] for r in S.schedule_copy_diff(events).collect()}
    # The names of round 2 differ by a space, and round 3 is in the stored copy alone.
    assert got == {
        2: (" South", "South", "2024-03-09", "2024-03-09", "sprint_qualifying", "sprint_qualifying"),
        3: (None, "West", None, None, None, None),
    }


def test_calendar_against_race_list(spark, events):
    listed = [("S", 2024, 1, "North"), ("S", 2024, 2, "South"), ("T", 2020, 1, "East"), ("T", 2020, 7, "Extra")]
    race_list = spark.createDataFrame(listed, "series string, year int, round int, race_name string")
    got = S.calendar_reconciliation(S.select_races(S.merge_schedule(events), 2019), race_list).collect()
    assert {tuple(r) for r in got} == {
        ("S", 2024, 1, "North", "North", "match"), ("S", 2024, 2, " South", "South", "name_differs"),
        ("S", 2019, 1, "Old", None, "calendar_only"), ("T", 2020, 1, "East", "East", "match"),
        ("T", 2020, 1, "East II", "East", "name_differs"), ("T", 2020, 7, None, "Extra", "race_list_only"),
    }
