"""Sharding a corpus into key ranges of nearly equal bytes by histogram sort.

Boundaries between shards are found before any row moves.  Every round counts,
across all partitions, the exact bytes below a set of candidate boundaries and
keeps for each wanted boundary the two candidates around it; the next round's
candidates lie between them.  Only these counts reach the driver.  Once every
boundary is within tolerance, the rows are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOLERANCE = 0.001
# Low bits of a key that tell the members of a group apart.
MEMBER_BITS = 24
KEY_END = 1 << 62
# Candidate boundaries of one round, over all shards.
PROBES = 1 << 14
# Bytes that one task numbers, and how far they may be off as a share of that.
BLOCK_BYTES, BLOCK_TOLERANCE = 64 << 20, 0.25


def grouped_key(group: Column, member: Column) -> Column:
    """A 62-bit sort key that puts equal ``group`` values next to each other."""
    high = F.shiftrightunsigned(F.xxhash64(group), 64 - 62 + MEMBER_BITS)
    return F.shiftleft(high, MEMBER_BITS).bitwiseOR(F.xxhash64(member).bitwiseAND(F.lit((1 << MEMBER_BITS) - 1)))


def bytes_below(rows: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact sum of ``_size`` over keys below each probe, and over all keys."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(total, at, batch.column(1).to_numpy())
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "bytes"])

    sums = rows.select("_key", "_size").mapInArrow(summed, "at bigint, bytes bigint").groupBy("at").agg(F.sum("bytes"))
    total = np.zeros(len(probes) + 1, np.int64)
    for at, n in sums.collect():
        total[at] = n
    return np.cumsum(total)


def find_boundaries(rows: DataFrame, parts: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """``parts - 1`` keys that cut the rows into parts of nearly equal bytes.

    A boundary falls between two groups of equal high key bits whenever that
    meets the tolerance (a share of a part's bytes), else inside a group.
    """
    if parts == 1:
        return np.empty(0, np.int64)
    total = int(bytes_below(rows, np.empty(0, np.int64))[-1])
    wanted = np.array([total * i // parts for i in range(1, parts)], np.int64)
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), KEY_END)
    below_low, below_high = np.zeros(len(wanted), np.int64), np.full(len(wanted), total)

    def error() -> np.ndarray:
        return np.minimum(wanted - below_low, below_high - wanted)

    while (open_ := np.flatnonzero((error() > tolerance * total / parts) & (high - low > 1))).size:
        each = max(2, PROBES // len(open_))
        width = high[open_] - low[open_]
        probes = low[open_, None] + (width[:, None] / (each + 1) * np.arange(1, each + 1)).astype(np.int64)
        # Between groups as long as several lie between the two candidates.
        group = 1 << MEMBER_BITS
        edges = -(-probes // group) * group
        probes = np.where(edges < high[open_, None], edges, probes)
        probes = np.unique(probes[(probes > low[open_, None]) & (probes < high[open_, None])])
        probes = np.unique(np.concatenate([probes, (low[open_] + high[open_]) // 2]))
        below = bytes_below(rows, probes)[:-1]
        # The last probe with no more bytes below it than wanted, and the one after it.
        over = np.searchsorted(below, wanted[open_], "right")
        for probe, bound, below_bound, closer in ((over - 1, low, below_low, np.greater), (over, high, below_high, np.less)):
            exists = (probe >= 0) & (probe < len(probes))
            at, probe = open_[exists], probe[exists]
            better = closer(probes[probe], bound[at])
            bound[at[better]], below_bound[at[better]] = probes[probe[better]], below[probe[better]]
    return np.maximum.accumulate(np.where(wanted - below_low <= below_high - wanted, low, high))


def shard_by_bytes(rows: DataFrame, shards: int, size: Column, key: Column, tolerance: float = TOLERANCE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``shard int`` (from 0) and ``slot bigint``, each shard's rows numbered from 0.

    ``size`` gives a row's bytes and ``key`` its place in the order (see
    :func:`grouped_key`).  Shards are key ranges whose bytes differ by the
    tolerance and at most one row; slots follow the key.  All columns are kept, so
    none may be called like the two new ones.  ``rows`` is read once a round, so
    pass a stored table.  An empty table gives an empty result.  A task numbers about
    ``block_bytes`` of rows, which doesn't change their shard or slot.
    """
    keyed = rows.withColumns({"_size": size.cast("bigint"), "_key": key})
    total = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    cuts = find_boundaries(keyed, shards, tolerance)
    # Shards are cut further into blocks, so that a task's rows don't grow with the corpus.
    blocks = np.union1d(cuts, find_boundaries(keyed, -(-max(total, 1) // block_bytes), BLOCK_TOLERANCE))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            places = [pa.array(np.searchsorted(cuts, keys, "right").astype(np.int32)), pa.array(np.searchsorted(blocks, keys, "right"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *places], [*batch.schema.names, "shard", "_block"])

    added = [T.StructField("shard", T.IntegerType()), T.StructField("_block", T.LongType())]
    placed = keyed.mapInArrow(dealt, T.StructType([*keyed.schema, *added]))
    counts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    others = [c for c in rows.columns if rows.schema[c].dataType.simpleString() in ("bigint", "int", "string")]
    within = Window.partitionBy("_block").orderBy("_key", *others)
    ranked = placed.withColumn("_rank", F.row_number().over(within) - 1)
    return ranked.join(first, "_block").select(*rows.columns, "shard", (F.col("_first") + F.col("_rank")).alias("slot"))
