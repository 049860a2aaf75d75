"""Latest version of every lap record.

The archive receives exact repeats and late corrections of a lap.  A lap's
natural key is (series, year, round, session_type, driver, lap_number); per key
the delivery with the greatest ``ingested_at`` wins.  Rows with a NULL driver
or lap number cannot be matched to a key and are kept once per distinct row.

It is one window over data clustered by race: keyed rows are grouped by their
natural key, unkeyed rows by their whole content (so exact repeats collapse),
and the newest row of each group is kept.  The result stays clustered by race,
so the clean-air stages can run on it without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import RACE
from pitwall.operators.clusters import cluster

SESSION = (*RACE, "session_type")
NATURAL_KEY = (*SESSION, "driver", "lap_number")


def latest_lap_versions(laps: DataFrame) -> DataFrame:
    """One row per natural lap key (latest delivery); other rows de-duplicated.

    The result is hash-clustered by race (series, year, round).
    """
    keyed = F.col("driver").isNotNull() & F.col("lap_number").isNotNull()
    rest = [c for c in laps.columns if c not in NATURAL_KEY]
    content = F.when(~keyed, F.struct(*[F.col(c) for c in rest]))
    group = Window.partitionBy(*NATURAL_KEY, content).orderBy(F.col("ingested_at").desc_nulls_last())
    return (
        cluster(laps)
        .withColumn("_version", F.row_number().over(group))
        .where(F.col("_version") == 1)
        .drop("_version")
    )
