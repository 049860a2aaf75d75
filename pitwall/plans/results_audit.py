"""Comparing stored results with fresh ones before they are replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import RACE
from pitwall.plans.season import COMBINED_COLUMNS, COMBINED_SCHEMA, season_features, stored_result_rows
from pitwall.sources.tables import read_result_files

AUDIT_KEY = [*RACE, "dataset", "Driver", "Team"]
COMPARED = COMBINED_COLUMNS[COMBINED_COLUMNS.index("valid_laps_n") :]
# Stored seconds may be rounded to milliseconds.
SECONDS_APART = 0.0006


def compare_results(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per result key of either table, with what became of it.

    Both tables have the combined result columns.  ``status`` is ``ambiguous`` if a table
    has several different rows for the key, else ``only_stored``, ``only_fresh``, ``same``
    or ``differs``, and ``changed_columns`` names the columns that differ.  NULL equals
    only NULL.  Of errors only their presence is compared, and event names aren't.
    """

    def side(rows: DataFrame, is_fresh: bool) -> DataFrame:
        values = F.struct(*[F.col(c).isNotNull().alias(c) if c == "error" else F.col(c) for c in COMPARED])
        return rows.select(*AUDIT_KEY, F.lit(is_fresh).alias("is_fresh"), values.alias("row"))

    # Only the least and greatest row of a key are kept, so repeats cost nothing.
    rows = side(stored, False).unionByName(side(fresh, True))
    ends = [
        end(F.when(F.col("is_fresh") == is_fresh, F.col("row"))).alias(name)
        for is_fresh, least, most in ((False, "old", "old_most"), (True, "new", "new_most"))
        for end, name in ((F.min, least), (F.max, most))
    ]
    both = rows.groupBy(*AUDIT_KEY).agg(*ends)

    def changed(column: str):
        old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
        same = old.eqNullSafe(new)
        if isinstance(COMBINED_SCHEMA[column].dataType, T.DoubleType):
            same = same | F.coalesce(F.round(F.abs(old - new), 9) <= SECONDS_APART, F.lit(False))
        return F.when(~same, column)

    several = ~F.col("old").eqNullSafe(F.col("old_most")) | ~F.col("new").eqNullSafe(F.col("new_most"))
    differing = F.array_compact(F.array(*[changed(c) for c in COMPARED]))
    status = (
        F.when(several, "ambiguous")
        .when(F.col("new").isNull(), "only_stored")
        .when(F.col("old").isNull(), "only_fresh")
        .when(F.size("differing") == 0, "same")
        .otherwise("differs")
    )
    nothing = F.array().cast("array<string>")
    judged = both.withColumn("differing", differing).withColumn("status", status)
    return judged.select(*AUDIT_KEY, "status", F.when(F.col("status") == "differs", F.col("differing")).otherwise(nothing).alias("changed_columns"))


def stored_results_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the archive's stored result files with a full season run."""
    return compare_results(stored_result_rows(read_result_files(spark, tables_dir)), season_features(spark, tables_dir))
