"""The season run: choose races, compute both feeds, report failing races, write results.

A race that cannot be computed is detected as data (no input, undefined stint
grouping, malformed positions) and reported as an error row, so one bad race never
fails the run.  :func:`refresh_season_results` computes only what stored results lack.

Sinks:

* a store partitioned by feed, year and round, in which a run replaces exactly
  the races that it recomputes.  Races are committed a few rounds at a time, in order of
  the calendar, so finished ones survive a crash;
* one CSV per feed and year (with header), exported from the store and
  replaced on rerun;
* one combined CSV across feeds and years, ordered by year, feed (rich feed
  first), round and driver, written even when it has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import RACE, RICH_FEED, TEXT_FEED
from pitwall.operators import schedule as S
from pitwall.operators.validity import race_laps, valid_lap
from pitwall.plans.clean_air import DEFAULTS, clean_air_features
from pitwall.plans.text_feed import pace_features
from pitwall.runtime import ensure_checkpoint_dir, run_dir, run_id
from pitwall.sources import committed
from pitwall.sources.pages import flatten_pages
from pitwall.sources.tables import read_calendar_events, read_lap_pages, read_laps, read_result_files

NO_INPUT = "no_input"
NULL_STINT_KEY = "null_stint_key"
MALFORMED_INPUT = "malformed_input"

STORE_PARTITIONS = ["dataset", "year", "round"]
RESULT_KEY = [*RACE, "dataset"]
# A run saves its races in so many steps, of which a few are computed side by side, so that
# the last tasks of one don't leave the cluster idle.
COMMITS, COMMITS_AT_ONCE = 8, 4

COMBINED_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("Driver", T.StringType()),
        T.StructField("Team", T.StringType()),
        T.StructField("valid_laps_n", T.LongType()),
        T.StructField("clean_air_laps_n", T.LongType()),
        T.StructField("lap_time_median_s", T.DoubleType()),
        T.StructField("clean_air_lap_time_median_s", T.DoubleType()),
        T.StructField("clean_air_lap_time_p25_s", T.DoubleType()),
        T.StructField("clean_air_best5_median_s", T.DoubleType()),
        T.StructField("clean_gap_s", T.DoubleType()),
        T.StructField("lap_time_p25_s", T.DoubleType()),
        T.StructField("best5_median_s", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)
COMBINED_COLUMNS = [f.name for f in COMBINED_SCHEMA.fields]


def project_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns that ``df`` has, in list order (absent ones stay absent)."""
    return df.select(*[c for c in columns if c in df.columns])


def conform(df: DataFrame) -> DataFrame:
    """Project onto the combined columns; columns a feed does not have become NULL."""
    cols = []
    for field in COMBINED_SCHEMA.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _error_rows(races: DataFrame, status: DataFrame, feed: str, error: str) -> DataFrame:
    """``status`` has one row per race with input: whether it is ``bad``."""
    found = F.when(F.col("bad").isNull(), NO_INPUT).when(F.col("bad"), error)
    rows = races.join(status, list(RACE), "left").withColumn("error", found).where("error IS NOT NULL")
    return rows.select("series", "year", F.col("race_name").alias("event"), "round", F.lit(feed).alias("dataset"), "error")


def rich_error_rows(races: DataFrame, laps: DataFrame) -> DataFrame:
    """``no_input`` without race laps, else ``null_stint_key`` when a valid lap has a NULL stint, driver or number."""
    rl = race_laps(laps)
    null_key = F.col("stint").isNull() | F.col("driver").isNull() | F.col("lap_number").isNull()
    status = rl.groupBy(*RACE).agg(F.bool_or(valid_lap(rl) & null_key).alias("bad"))
    return _error_rows(races, status, RICH_FEED, NULL_STINT_KEY)


def text_error_rows(races: DataFrame, timings: DataFrame) -> DataFrame:
    """``no_input`` without timings, else ``malformed_input`` when a position is malformed."""
    status = timings.groupBy(*RACE).agg(F.bool_or("position_malformed").alias("bad"))
    return _error_rows(races, status, TEXT_FEED, MALFORMED_INPUT)


def race_error_rows(races: DataFrame, laps: DataFrame, timings: DataFrame) -> DataFrame:
    """One error row per selected race and feed that cannot be computed.

    Each feed is reduced to one status row per race before it meets the race list.
    """
    return rich_error_rows(races, laps).unionByName(text_error_rows(races, timings))


def result_rows(due: DataFrame, laps: DataFrame, timings: DataFrame, clean_gap_s: float = DEFAULTS.clean_gap_s) -> DataFrame:
    """Feature and error rows of the races and feeds in ``due``, in the combined layout.

    ``due`` holds rows of :func:`pitwall.operators.schedule.select_races`, each with a
    ``dataset``.  ``laps`` and ``timings`` (see :func:`pitwall.sources.pages.flatten_pages`)
    are those of the races due in that feed.
    """
    rich, text = (due.where(F.col("dataset") == feed).drop("dataset") for feed in (RICH_FEED, TEXT_FEED))
    features = clean_air_features(laps, DEFAULTS.with_gap(clean_gap_s), RICH_FEED)
    parts = [
        features.join(rich, list(RACE)).withColumnRenamed("race_name", "event"),
        rich_error_rows(rich, laps),
        pace_features(timings, TEXT_FEED).join(text, list(RACE)).withColumnRenamed("race_name", "event"),
        text_error_rows(text, timings),
    ]
    return reduce(DataFrame.unionByName, [conform(p) for p in parts])


def upsert_race_rows(rows: DataFrame, done: DataFrame, store: str) -> None:
    """Make ``rows`` the only stored ones of the races and feeds in ``done``; all others stay."""
    committed.commit(rows, done, store, RESULT_KEY, STORE_PARTITIONS)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return committed.read_committed(spark, store, COMBINED_SCHEMA, RESULT_KEY)


def commit_results(spark: SparkSession, tables_dir: str, due: DataFrame, store: str, clean_gap_s: float) -> None:
    """Compute the races and feeds in ``due`` and save them in ``store``, a few rounds at a time.

    Their laps and timings are sorted by commit first, so each commit reads its own input
    only.  A commit that fails doesn't undo the others.
    """
    ensure_checkpoint_dir(spark)
    # Rounds are bounded by the calendar, however many series run.
    rounds = due.groupBy("year", "round").count().orderBy("year", "round").collect()
    total, before, numbers = sum(r[2] for r in rounds), 0, []
    for year, round_, n in rounds:
        numbers.append((year, round_, before * COMMITS // total))
        before += n
    if not numbers:
        return
    numbered = spark.createDataFrame(numbers, "year int, round int, step int")
    due = due.join(F.broadcast(numbered), ["year", "round"]).checkpoint()
    work, in_years = run_dir(spark, "season_input"), F.col("year").between(numbers[0][0], numbers[-1][0])

    def sort_in(rows: DataFrame, feed: str, name: str) -> DataFrame:
        races = due.where(F.col("dataset") == feed).select(*RACE, "step").distinct()
        rows.join(races, list(RACE)).hint("rebalance", "step").write.partitionBy("step").parquet(f"{work}/{name}")
        schema = T.StructType([*rows.schema.fields, T.StructField("step", T.IntegerType())])
        return spark.read.schema(schema).parquet(f"{work}/{name}")

    laps = sort_in(race_laps(read_laps(spark, tables_dir)).where(in_years), RICH_FEED, "laps")
    texts = due.where(F.col("dataset") == TEXT_FEED).select(*RACE).distinct()
    pages = read_lap_pages(spark, tables_dir).where(in_years).join(texts, list(RACE), "left_semi")
    timings = sort_in(flatten_pages(pages), TEXT_FEED, "timings")

    def save(step: int) -> None:
        own = [table.where(F.col("step") == step).drop("step") for table in (due, laps, timings)]
        upsert_race_rows(result_rows(*own, clean_gap_s), own[0], store)

    with ThreadPoolExecutor(COMMITS_AT_ONCE) as pool:
        list(pool.map(save, sorted({n[2] for n in numbers})))


def ordered(df: DataFrame) -> DataFrame:
    """Combined order: year, feed (rich feed first), round, driver."""
    feed_rank = F.when(F.col("dataset") == RICH_FEED, 0).when(F.col("dataset") == TEXT_FEED, 1).otherwise(2)
    return df.orderBy(
        "year",
        feed_rank,
        "round",
        F.asc_nulls_last("Driver"),
        "dataset",
        "series",
        F.asc_nulls_last("Team"),
        F.asc_nulls_last("event"),
    )


def write_yearly_csv(rows: DataFrame, folder: str) -> None:
    """One CSV result per feed and year (``dataset=<feed>/year=<year>/``), replaced on rerun."""
    (
        rows.hint("rebalance", "dataset", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "year")
        .option("header", True)
        .csv(folder)
    )


def write_combined_csv(rows: DataFrame, folder: str) -> str:
    """Write the combined result, in combined order, with a header even when empty.

    Each run writes a new folder below ``folder`` (named by run, so the newest
    sorts last) and returns its path; earlier results are never removed.
    """
    path = f"{folder.rstrip('/')}/{run_id()}"
    ordered(rows).write.option("header", True).csv(path)
    return path


def selected_results(
    spark: SparkSession,
    tables_dir: str,
    first_year: int = S.DEFAULT_FIRST_YEAR,
    last_year: int = S.DEFAULT_LAST_YEAR,
    rounds: Sequence[int] | None = None,
    skip_text_feed: bool = False,
) -> DataFrame:
    """The selected races, once for every feed that is to be computed (``dataset``)."""
    races = S.select_races(S.merge_schedule(read_calendar_events(spark, tables_dir)), first_year, last_year, rounds)
    feeds = [RICH_FEED] if skip_text_feed else [RICH_FEED, TEXT_FEED]
    return races.select("*", F.explode(F.array(*map(F.lit, feeds))).alias("dataset"))


def update_store(
    spark: SparkSession, tables_dir: str, root: str, clean_gap_s: float = DEFAULTS.clean_gap_s, **selection
) -> DataFrame:
    """Compute the selected races into ``<root>/store``; returns all its rows.

    ``selection`` are the options of :func:`selected_results`.
    """
    commit_results(spark, tables_dir, selected_results(spark, tables_dir, **selection), f"{root}/store", clean_gap_s)
    return read_store(spark, f"{root}/store")


def season_features(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    first_year: int = S.DEFAULT_FIRST_YEAR,
    last_year: int = S.DEFAULT_LAST_YEAR,
    rounds: Sequence[int] | None = None,
    clean_gap_s: float = DEFAULTS.clean_gap_s,
    skip_text_feed: bool = False,
) -> DataFrame:
    """Full season run; returns the combined result in combined order.

    Results go below ``output_dir`` (a new run folder by default): ``store`` (see
    :func:`update_store`), ``yearly`` (CSV per feed and year) and ``combined/<run>`` (CSV).
    Rerunning into the same folder replaces the races, feeds and years it recomputes and
    adds a new combined result next to the earlier ones.
    """
    root = output_dir or run_dir(spark, "season_features")
    selection = {"first_year": first_year, "last_year": last_year, "rounds": rounds, "skip_text_feed": skip_text_feed}
    stored = update_store(spark, tables_dir, root, clean_gap_s, **selection)
    write_yearly_csv(stored, f"{root}/yearly")
    write_combined_csv(stored, f"{root}/combined")
    return ordered(stored)


# ------------------------------------------------------ rebuild from files


def _feed_from_path(path: F.Column) -> F.Column:
    """Feed of a result file: a ``dataset=<feed>`` folder, else the file's parent folder."""
    partition = F.regexp_extract(path, r"/dataset=([^/]+)/", 1)
    parent = F.regexp_extract(path, r"/([^/=]+)/[^/]+$", 1)
    return F.when(partition != "", partition).when(parent != "", parent)


def _year_from_path(path: F.Column) -> F.Column:
    """Year of a result file: a ``year=<year>`` folder, else a ``<year>.csv`` file name."""
    partition = F.regexp_extract(path, r"/year=([0-9]+)/", 1)
    stem = F.regexp_extract(path, r"/([0-9]{4})\.csv$", 1)
    return F.when(partition != "", partition).when(stem != "", stem)


def result_files_below(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below a folder as ``body``, with the feed and year that their paths name.

    Files that aren't valid UTF-8 are left out.  One result file holds a season, so its text fits a row.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(folder)
    body, path = F.col("content").cast("string"), F.col("path")
    year = _year_from_path(path).cast("int").alias("year")
    known = [F.lit(None).cast("string").alias("series"), _feed_from_path(path).alias("dataset"), year]
    return files.where(F.is_valid_utf8(body)).select(*known, body.alias("body"))


def rebuild_comparison(spark: SparkSession, results_dir: str) -> DataFrame:
    """Stack the result CSVs below a folder into the combined table without recomputing."""
    return stored_result_rows(result_files_below(spark, results_dir))


# A line of comma-separated text, whose quoted fields may hold line breaks, and a field after its comma.
CSV_LINE = r'(?:[^"\r\n]++|"[^"]*+")++'
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def _csv_fields(line: F.Column) -> F.Column:
    """Fields of a line of comma-separated text, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    bare = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda x: F.when(x.startswith('"') & x.endswith('"') & (F.length(x) > 1), bare(x)).otherwise(x))


def stored_result_rows(files: DataFrame, carried: Sequence[str] = (), others: str | None = None) -> DataFrame:
    """Rows of stored result files, each read by its own header, in the combined layout.

    ``files`` has a file's text in ``body``, and its ``series``, ``dataset`` and ``year``,
    which stand in for columns that its header lacks.  Files without rows are skipped.  So
    are unreadable ones: those with an open quote, or with a line of more fields than the
    header, whose values can't be told apart.  Missing last fields are NULL.  ``carried``
    names columns of ``files`` to keep.  ``others`` names a map column to add, which holds the
    values of columns that the combined layout doesn't know, by header name.
    """
    lines = F.filter(F.regexp_extract_all("body", F.lit(CSV_LINE), F.lit(0)), lambda x: F.trim(x) != "")
    whole = files.where(F.regexp_count("body", F.lit('"')) % 2 == 0)
    parsed = whole.select("series", "dataset", "year", *carried, F.transform(lines, _csv_fields).alias("lines"))
    parsed = parsed.withColumn("header", F.transform(F.get("lines", F.lit(0)), F.trim))
    readable = parsed.where(~F.exists("lines", lambda x: F.size(x) > F.size("header")))
    rows = readable.select("*", F.explode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("fields"))

    def column(field: T.StructField) -> F.Column:
        at = F.array_position("header", field.name)
        value = F.nullif(F.get("fields", (at - 1).cast("int")), F.lit(""))
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            value = value.try_cast("double")  # counts may be stored as 30.0
        value = value.try_cast(field.dataType)
        if field.name in files.columns:
            value = F.when(at > 0, value).otherwise(F.col(field.name))
        return value.alias(field.name)

    added = list(carried)
    if others:
        named = F.arrays_zip(F.array_distinct("header").alias("name"), F.col("fields").alias("value"))
        unknown = F.filter(named, lambda x: x["name"].isNotNull() & ~x["name"].isin(COMBINED_COLUMNS))
        distinct = F.size(F.array_distinct("header")) == F.size("header")
        added.append(F.when(distinct, F.map_from_entries(unknown)).alias(others))
    return rows.select(*[column(f) for f in COMBINED_SCHEMA.fields], *added)


# ---------------------------------------------------------------- refresh


def refresh_season_results(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stored results with the missing, failed and outdated races computed anew.

    A race's stored rows of a feed are current if there are any, none is an error, and no
    timing data is newer than the newest file that holds them.  All others of the selected
    races are computed and saved in ``store`` a few rounds at a time; a run given the
    store of one that broke off computes only what that lacks.  ``recomputed`` tells new
    rows from stored ones, which stay as they are.
    """
    store = store or f"{run_dir(spark, 'refresh_season_results')}/store"
    ensure_checkpoint_dir(spark)
    stored = stored_result_rows(read_result_files(spark, tables_dir), ["written_at"])
    states = stored.groupBy(*RESULT_KEY).agg(F.bool_or(F.col("error").isNotNull()).alias("failed"), F.max("written_at").alias("written_at"))
    laps, pages = race_laps(read_laps(spark, tables_dir)), read_lap_pages(spark, tables_dir)
    newest = [
        table.groupBy(*RACE).agg(F.max(arrived).alias("newest")).withColumn("dataset", F.lit(feed))
        for table, arrived, feed in ((laps, "ingested_at", RICH_FEED), (pages, "fetched_at", TEXT_FEED))
    ]
    selected = selected_results(spark, tables_dir).join(newest[0].unionByName(newest[1]), RESULT_KEY, "left")
    outdated = F.col("written_at").isNull() | F.col("failed") | F.coalesce(F.col("newest") > F.col("written_at"), F.lit(False))
    due = selected.join(states, RESULT_KEY, "left").where(outdated).drop("failed", "written_at").checkpoint()
    saved = committed.committed_races(spark, store, COMBINED_SCHEMA, RESULT_KEY)
    saved_at = F.timestamp_micros(F.expr(f"{committed.COMMIT_COLUMN} div 1000"))
    left = due.join(saved, RESULT_KEY, "left").where(saved_at.isNull() | (F.col("newest") > saved_at))
    commit_results(spark, tables_dir, left.drop("newest", committed.COMMIT_COLUMN), store, DEFAULTS.clean_gap_s)
    kept = stored.drop("written_at").join(due, RESULT_KEY, "left_anti").withColumn("recomputed", F.lit(False))
    new = read_store(spark, store).join(due, RESULT_KEY, "left_semi").withColumn("recomputed", F.lit(True))
    columns = [*COMBINED_COLUMNS, "recomputed"]
    return kept.select(columns).unionByName(new.select(columns))


# ---------------------------------------------------------------- jobs


def race_error_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    races = S.select_races(S.merge_schedule(read_calendar_events(spark, tables_dir)))
    timings = flatten_pages(read_lap_pages(spark, tables_dir))
    return race_error_rows(races, read_laps(spark, tables_dir), timings)


def season_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_features(spark, tables_dir)


def feature_store_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every selected race's rows into a new store and return its contents."""
    return update_store(spark, tables_dir, run_dir(spark, "feature_store"))


def rebuild_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined table from the archive's stored result files, without recomputing."""
    return ordered(stored_result_rows(read_result_files(spark, tables_dir)))


def refresh_season_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_season_results(spark, tables_dir)
