"""Connected components of a link table, by alternating star contractions.

Every step is a join and an aggregate over the links, so neither links nor
components pass through the driver.  Each round is written to the session's
shared folder, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.runtime import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: ``node, root`` (the smallest node it reaches).

    ``links`` has two columns of one orderable type; loops, repeats and either
    direction are fine.  Links with a null end join nothing.  Nodes without a
    link to another node are not listed.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    seen, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current
        seen, turn = state, turn + 1
        # Larger neighbours of every node are linked to its smallest neighbour.
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        # A node and its smaller neighbours are linked to the smallest of them.
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(lowest, "node").where(F.col("root") != F.col("low")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        current = moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct()
