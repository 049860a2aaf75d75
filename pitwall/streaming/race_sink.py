"""A micro-batch sink that keeps a per-race result table current.

Several results of the lap pipeline cannot be updated incrementally from the
previous result alone: one new or corrected lap changes its stint's median,
its race's rejection, the gaps of the cars behind it.  They can, however, be
recomputed race by race, and a race is a bounded amount of data.  So each
micro-batch:

1. appends the arriving records to a *landing* table partitioned by slot and by
   micro-batch id (rewriting a batch's own partitions, so a batch replayed after
   a failure or restart lands exactly once).  A slot holds the races of one year,
   round and share of the series, so folders don't multiply with the races;
2. recomputes the results of the races that received records, from all their landed
   records (partition pruning reads only their slots);
3. commits them to the result table, where they replace those of the same races.  A
   race whose results became empty loses its rows.

Progress is tracked by Structured Streaming's checkpoint, so a restart neither
loses nor double-counts records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall import RACE
from pitwall.sources.committed import commit
from pitwall.sources.stored import SLOT_COLUMN, overwrite_partitions, slot

BATCH_COLUMN = "batch_id"


class KeyedRecomputeSink:
    """``foreachBatch`` handler: land records, recompute touched races, commit their results.

    ``compute`` maps landed records (the input schema) to result rows that
    contain the race's ``series``, ``year`` and ``round``.  ``extra`` is called with each batch and its id
    for side outputs such as quarantine tables; it must be idempotent per id.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_schema: T.StructType,
        compute: Callable[[DataFrame], DataFrame],
        landing_dir: str,
        output_dir: str,
        extra: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        self.spark = spark
        self.input_schema = input_schema
        self.compute = compute
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.extra = extra

    def landed(self) -> DataFrame:
        fields = [T.StructField(name, T.LongType()) for name in (SLOT_COLUMN, BATCH_COLUMN)]
        return self.spark.read.schema(T.StructType(self.input_schema.fields + fields)).parquet(self.landing_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it for the duration of the batch
        # (a lost copy is simply re-read from the source).
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            if self.extra is not None:
                self.extra(batch, batch_id)
            slotted = batch.withColumn(SLOT_COLUMN, slot())
            # Gathered by slot, so that a task neither sorts a whole share of the batch nor
            # writes a file to every slot.
            overwrite_partitions(
                slotted.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).hint("rebalance", SLOT_COLUMN),
                self.landing_dir,
                [SLOT_COLUMN, BATCH_COLUMN],
            )
            touched = [r[0] for r in slotted.select(SLOT_COLUMN).distinct().collect()]
            # Races are few and can be hashed; a merge join would sort all records.
            races = batch.select(*RACE).distinct()
            records = self.landed().where(F.col(SLOT_COLUMN).isin(touched)).drop(SLOT_COLUMN, BATCH_COLUMN)
            commit(self.compute(records.join(races.hint("shuffle_hash"), list(RACE), "left_semi")), races, self.output_dir, RACE)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()
