"""Streaming jobs fed in several micro-batches, with a restart from the checkpoint."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.plans.clean_air import FEATURE_COLUMNS, clean_air_features
from pitwall.sources.committed import read_committed
from pitwall.sources.tables import LAPS_SCHEMA
from pitwall.streaming import jobs
from pitwall.streaming.race_sink import KeyedRecomputeSink
from tests.compare import assert_same_rows


def _write_arrivals(table, folder, start, chunks):
    """Write rows ordered by arrival time as numbered files, one per chunk."""
    ordered = table.sort_by("ingested_at")
    n = ordered.num_rows
    bounds = [round(i * n / chunks) for i in range(chunks + 1)]
    for i in range(chunks):
        part = ordered.slice(bounds[i], bounds[i + 1] - bounds[i])
        pq.write_table(part, os.path.join(folder, f"laps-{start + i:04d}.parquet"))


@pytest.fixture()
def arrivals(sf001, scratch):
    table = pq.read_table(os.path.join(sf001, "laps.parquet"))
    folder = os.path.join(scratch, "arrivals")
    os.makedirs(folder)
    return table, folder


def _run_stream(spark, folder, root):
    stream = jobs.table_stream(spark, folder, "laps", LAPS_SCHEMA, max_files=1)
    query = jobs.start_clean_air_stream(spark, stream, root)
    query.awaitTermination()
    return query


def test_stream_in_batches_with_restart_equals_batch(spark, arrivals, scratch):
    table, folder = arrivals
    half = table.num_rows // 2
    first, second = table.slice(0, half), table.slice(half)
    root = os.path.join(scratch, "stream")
    _write_arrivals(first, folder, 0, 3)
    query = _run_stream(spark, folder, root)
    assert query.lastProgress is not None
    # Restart from the same checkpoint after more files have arrived.
    _write_arrivals(second, folder, 3, 3)
    _run_stream(spark, folder, root)

    like = clean_air_features(spark.createDataFrame([], LAPS_SCHEMA))
    got = read_committed(spark, f"{root}/result", like.schema, RACE).select(*FEATURE_COLUMNS).toPandas()
    everything = spark.read.schema(LAPS_SCHEMA).parquet(folder)
    want = clean_air_features(everything).toPandas()
    assert_same_rows(got, want)
    landed = spark.read.parquet(f"{root}/landing").count()
    assert landed == table.num_rows


@pytest.mark.parametrize("folder", [False, True])
def test_tables_stored_as_files_and_as_folders(spark, sf001, scratch, folder):
    tables = sf001
    if folder:
        tables = os.path.join(scratch, "tables")
        for name in ("laps", "lap_pages"):
            spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    leaders = jobs.lap_leaders_stream_job(spark, tables).toPandas()
    assert_same_rows(leaders, jobs.lap_leaders(spark.read.schema(LAPS_SCHEMA).parquet(f"{sf001}/laps.parquet")).toPandas()[leaders.columns])
    assert jobs.lap_pages_stream_flatten_job(spark, tables).count() > 0


def test_late_lap_recomputes_its_race_only(spark, arrivals, scratch):
    table, folder = arrivals
    root, seen = os.path.join(scratch, "stream"), []

    def leaders(laps):
        seen.append(laps.select(*RACE).distinct().count())
        return jobs.lap_leaders(laps)

    def run():
        sink = KeyedRecomputeSink(spark, LAPS_SCHEMA, leaders, f"{root}/landing", f"{root}/result")
        sink.start(jobs.table_stream(spark, folder, "laps", LAPS_SCHEMA), f"{root}/checkpoint").awaitTermination()

    pq.write_table(table, os.path.join(folder, "laps-1.parquet"))
    run()
    pq.write_table(table.slice(0, 1), os.path.join(folder, "laps-2.parquet"))
    run()
    assert seen[0] > 1 and seen[1] == 1


def test_late_record_can_remove_a_race(spark, arrivals, scratch):
    table, folder = arrivals
    root = os.path.join(scratch, "stream")
    _write_arrivals(table, folder, 0, 2)
    _run_stream(spark, folder, root)
    like = clean_air_features(spark.createDataFrame([], LAPS_SCHEMA))
    before = read_committed(spark, f"{root}/result", like.schema, RACE).select(*FEATURE_COLUMNS).toPandas()
    race = before.iloc[0][["series", "year", "round"]].tolist()

    # A made-up late delivery: a valid lap of that race whose stint is missing.
    rows = table.to_pandas()
    valid = rows[
        (rows.series == race[0]) & (rows.year == int(race[1])) & (rows["round"] == int(race[2]))
        & (rows.session_type == "R") & rows.lap_time_ms.notna() & rows.is_accurate.fillna(False).astype(bool)
        & rows.pit_in_time_ms.isna() & rows.pit_out_time_ms.isna() & (rows.track_status == "1")
    ].head(1)
    late = pa.Table.from_pandas(valid, schema=table.schema, preserve_index=False)
    late = late.set_column(late.schema.get_field_index("stint"), "stint", pa.nulls(1, pa.int32()))
    pq.write_table(late, os.path.join(folder, "laps-9999.parquet"))
    _run_stream(spark, folder, root)

    after = read_committed(spark, f"{root}/result", like.schema, RACE).select(*FEATURE_COLUMNS).toPandas()
    key = list(zip(after["series"], after["year"], after["round"]))
    assert (race[0], int(race[1]), int(race[2])) not in key
    assert len(after) < len(before)


def test_page_stream_later_fetch_replaces_earlier(spark, scratch):
    from pitwall.sources import pages as P
    from pitwall.sources.tables import LAP_PAGES_SCHEMA
    from tests.test_pages import PAGES

    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    # Page 7 re-fetches the offset of page 6 and arrives in a later batch.
    for i, chunk in enumerate([PAGES[:6], PAGES[6:]]):
        table = pa.Table.from_pandas(spark.createDataFrame(chunk, LAP_PAGES_SCHEMA).toPandas(), preserve_index=False)
        at = table.schema.get_field_index("fetched_at")
        table = table.set_column(at, "fetched_at", table.column(at).cast(pa.timestamp("us", tz="UTC")))
        pq.write_table(table, os.path.join(folder, f"lap_pages-{i}.parquet"))
    root = os.path.join(scratch, "stream")
    stream = jobs.table_stream(spark, folder, "lap_pages", LAP_PAGES_SCHEMA, max_files=1)
    jobs.start_page_flatten_stream(spark, stream, root).awaitTermination()

    like = P.flatten_pages(spark.createDataFrame([], LAP_PAGES_SCHEMA))
    got = read_committed(spark, f"{root}/result", like.schema, RACE).select(*like.columns).toPandas()
    want = P.flatten_pages(spark.createDataFrame(PAGES, LAP_PAGES_SCHEMA)).toPandas()
    assert_same_rows(got, want)
    assert 6 not in set(got.page_id)
    quarantined = {r.page_id for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert quarantined == {2, 3, 4}


def test_one_batch_may_touch_thousands_of_races(spark, scratch):
    races = spark.range(3000).selectExpr("concat('S-', id % 60) AS series", "int(2020 + id div 60 % 5) AS year", "int(1 + id div 300) AS round")
    laps = races.selectExpr("*", "explode(sequence(1, 4)) AS lap_number")
    values = {"session_type": "'R'", "driver": "'AAA'", "position": "1", "lap_time_ms": "90000 + lap_number", "time_ms": "90000 * lap_number",
              "stint": "1", "track_status": "'1'", "is_accurate": "true", "ingested_at": "timestamp'2024-01-01'"}
    rows = laps.select(*[
        f.name if f.name in laps.columns else F.expr(values.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in LAPS_SCHEMA
    ])
    folder, root = os.path.join(scratch, "laps"), os.path.join(scratch, "stream")
    rows.coalesce(1).write.parquet(folder)
    stream = jobs.table_stream(spark, folder, "laps", LAPS_SCHEMA, file_glob="*.parquet")
    jobs.start_clean_air_stream(spark, stream, root).awaitTermination()
    like = clean_air_features(spark.createDataFrame([], LAPS_SCHEMA))
    got = read_committed(spark, f"{root}/result", like.schema, RACE).select(*FEATURE_COLUMNS)
    assert got.count() == 3000
    assert got.exceptAll(clean_air_features(rows).select(*FEATURE_COLUMNS)).count() == 0


def test_a_batch_is_gathered_by_slot_before_it_lands(spark, scratch):
    empty = dict.fromkeys(LAPS_SCHEMA.names)
    rows = [
        tuple((empty | {"series": "a", "year": 2001, "round": r, "session_type": "R", "driver": "X", "lap_number": n}).values())
        for r in (1, 2)
        for n in range(40)
    ]
    sink = KeyedRecomputeSink(spark, LAPS_SCHEMA, jobs.latest_laps, f"{scratch}/landing", f"{scratch}/result")
    sink(spark.createDataFrame(rows, LAPS_SCHEMA).repartition(8), 0)
    files = [os.path.dirname(f) for f in spark.read.parquet(f"{scratch}/landing").inputFiles()]
    # Every task that holds rows of a slot writes a file to it.
    assert len(files) == len(set(files)) == 2
    assert spark.read.parquet(f"{scratch}/landing").count() == len(rows)


def test_records_are_not_sorted_to_find_their_races(spark, scratch):
    plans = []

    def latest(laps):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            laps.explain()
        plans.append(plan.getvalue())
        return jobs.latest_laps(laps)

    empty = dict.fromkeys(LAPS_SCHEMA.names)
    row = empty | {"series": "a", "year": 2001, "round": 1, "session_type": "R", "driver": "X", "lap_number": 1}
    sink = KeyedRecomputeSink(spark, LAPS_SCHEMA, latest, f"{scratch}/landing", f"{scratch}/result")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sink(spark.createDataFrame([tuple(row.values())], LAPS_SCHEMA), 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "ShuffledHashJoin" in plans[0] and "Sort " not in plans[0]
