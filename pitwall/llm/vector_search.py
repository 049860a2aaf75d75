"""Exact top-k search by inner product over norm-bucketed vectors.

Candidates are sorted by length and cut into buckets.  Against a query's current
k-th best score, a bucket's longest vector gives a local cosine threshold.  Above 1
the bucket is skipped.  A high threshold prunes by coordinates: a candidate that
close in direction must lie near the query in its largest coordinates.  A low one
prunes by length: only candidates long enough for the score remain.  What is left
is verified by exact integer products.

Queries and candidates meet in blocks, each pair of blocks in a task of its own,
and a pair passes on at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.runtime import run_dir

BUCKET_ROWS = 2048
QUERY_ROWS = 1024
FOCUS = 3
# Local cosine threshold from which coordinates prune more than lengths do.
COORDINATE_COSINE = 0.6
EXACT = 2.0**53


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Pack ``id, vector`` rows, sorted within partitions, into one row per block."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.Table) -> pa.RecordBatch:
            vectors = rows.column("vector").combine_chunks()
            ids, widths = rows.column("id").to_numpy(), vectors.value_lengths().to_numpy()
            matrix = np.zeros((len(ids), max(1, int(widths.max()))), np.int64)
            matrix[np.arange(matrix.shape[1]) < widths[:, None]] = vectors.flatten().to_numpy()
            longest = float(np.sqrt((matrix.astype(float) ** 2).sum(axis=1)).max())
            key = int(ids.min())
            return pa.RecordBatch.from_pylist([{name: key, "longest": longest, "ids": ids.astype(np.int64).tobytes(), "vectors": matrix.tobytes()}])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while len(held) >= size:
                yield block(held.slice(0, size))
                held = held.slice(size)
        if held is not None and len(held):
            yield block(held)

    return rows.select("id", "vector").mapInArrow(packed, f"{name} bigint, longest double, ids binary, vectors binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, floor: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``query, id, score`` of each query's k best in a bucket that reach its floor."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    wide = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width >= EXACT
    if not wide:  # whole numbers below 2^53 are exact as doubles, whose products are much faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    query_lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    slack = 1e-9
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(query_lengths * lengths[0] > 0, floor / (query_lengths * lengths[0]), np.where(floor > 0, 2.0, -1.0))
    directions = vectors / np.maximum(lengths, 1e-300)[:, None]
    found: list[tuple[int, int, int]] = []

    def verify(q: int, at: np.ndarray, scores: np.ndarray) -> None:
        own = (ids[at] != query_ids[q]) & (scores >= floor[q])
        at, scores = at[own], scores[own]
        found.extend((int(query_ids[q]), int(ids[at[i]]), int(scores[i])) for i in _best(scores, ids[at], k))

    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(by_length):
        products = queries[by_length] @ vectors.T
        for q, scores in zip(by_length, products):
            needed = floor[q] / query_lengths[q] * (1 - slack) if query_lengths[q] > 0 else 0
            reach = int(np.searchsorted(-lengths, -needed, "right")) if needed > 0 else len(ids)
            verify(q, np.arange(reach), scores[:reach])
    for q in np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1 + slack)):
        direction, near = queries[q] / query_lengths[q], min(cosine[q] - slack, 1.0)
        at = np.arange(len(ids))
        for f in np.argsort(-np.abs(direction))[:FOCUS]:
            # Unit vectors within the angle differ from the query's coordinate by this much.
            width_ = np.sqrt(max(0.0, 1 - near**2)) * np.sqrt(max(0.0, 1 - direction[f] ** 2)) + slack
            values = directions[at, f]
            # Beyond the cone's own axis any value up to 1 is possible.
            low = direction[f] * near - width_ if -direction[f] < near else -1.0
            high = direction[f] * near + width_ if direction[f] < near else 1.0
            at = at[(values >= low) & (values <= high)]
        verify(q, at, vectors[at] @ queries[q])
    return found


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank int, id, score bigint``: each query's k highest inner products.

    Both tables have ``id bigint, vector array<bigint>``.  A query doesn't find the
    candidate of its own id; ties go to the smaller id; with fewer candidates all are
    returned.  Rows with a null vector take no part, missing components count as 0.
    Scores are whole numbers of 64 bits.
    """
    spark, folder = candidates.sparkSession, run_dir(candidates.sparkSession, "vector_search")
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_length = candidates.where("vector is not null").withColumn("length", length)
    by_length = by_length.repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    _blocks(by_length, BUCKET_ROWS, "bucket").write.parquet(f"{folder}/buckets")
    asked = queries.where("vector is not null").repartitionByRange(parts, "id").sortWithinPartitions("id")
    _blocks(asked, QUERY_ROWS, "block").write.parquet(f"{folder}/queries")
    buckets, asked = spark.read.parquet(f"{folder}/buckets"), spark.read.parquet(f"{folder}/queries").drop("longest")

    def searched(rows: DataFrame, with_floor: bool) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                    own = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                    floor = np.frombuffer(row["floor"], np.float64) if with_floor else np.full(len(query_ids), -np.inf)
                    found = search_block(query_ids, own, ids, vectors, floor, k)
                    columns = zip(*found) if found else ([], [], [])
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

        return rows.mapInArrow(search, "query_id bigint, id bigint, score bigint")

    blocks = asked.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    # The bucket with the longest vectors gives every query its first k-th best score.
    first = buckets.agg(F.max_by("bucket", F.struct("longest", "bucket"))).first()[0]
    if first is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    pairs = blocks.withColumn("bucket", F.lit(first)).join(buckets, "bucket")
    searched(pairs, False).groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).write.parquet(f"{folder}/floors")
    floors = spark.read.parquet(f"{folder}/floors").where(F.col("n") == k)

    def add_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["query_ids"], np.int64)
                known = {x["query_id"]: float(x["score"]) for x in row["known"] or []}
                floor = np.array([known.get(int(i), -np.inf) for i in ids])
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "query_ids": row["query_ids"], "queries": row["queries"], "floor": floor.tobytes()}])

    # A block's floors are as many as its queries.
    owner = blocks.select("block", "query_ids").mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), b)), pa.array(ids)], ["block", "query_id"])
            for batch in batches
            for b, ids in zip(batch.column(0).to_pylist(), (np.frombuffer(x, np.int64) for x in batch.column(1).to_pylist()))
        ),
        "block bigint, query_id bigint",
    )
    known = owner.join(floors, "query_id").groupBy("block").agg(F.collect_list(F.struct("query_id", "score")).alias("known"))
    ready = blocks.join(known, "block", "left").mapInArrow(add_floor, "block bigint, query_ids binary, queries binary, floor binary")
    # Every query block goes to every bucket: the stated queries against all rows.
    n = buckets.count()
    dealt = buckets.withColumn("group", F.pmod(F.xxhash64("bucket"), F.lit(n)))
    pairs = ready.withColumn("group", F.explode(F.expr(f"sequence(0L, {n - 1}L)"))).join(dealt, "group")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return searched(pairs, True).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
