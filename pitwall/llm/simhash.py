"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_distance`` bits.  To find all such pairs without comparing everything,
the bits are dealt into parts, correlated bits together, and part ``i`` gets a
threshold ``t_i`` with ``sum(t_i + 1) = max_distance + 1``: a linked pair then
differs in at most ``t_i`` bits of some part.  Dynamic programming picks the
thresholds with the fewest estimated candidates, from the correlation of the
bits over all fingerprints.  Fingerprints that agree on a part but for ``t_i``
masked bits meet in a bucket and are verified there.

Equal fingerprints are joined beforehand.  A bucket emits one link per member,
never all pairs, and a large one is compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb, lgamma, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.runtime import run_dir

BITS = 64
SEED = 42
# Members of a bucket that one task compares with each other at a time.
BLOCK = 4096
# Comparisons that cost as much as sending one more key through the shuffle.
KEY_COST = 200


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text, as an unsigned number.

    Words are runs of anything but ASCII white space, A-Z lower-cased; the
    shingles are hashed with XXH64 and counted as often as they occur.  A bit is
    set if it is set in over half of the hashes.  A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[shingle_words - 1 :]) if len(words) >= shingle_words else [(0, len(joined))]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, fingerprint bigint`` (the 64 bits as a signed number) of every row."""
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_column)


def bit_products(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and the mean product of every two bits, taken as -1 and 1."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8)
            signs = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32) * 2 - 1
            # The means of single bits go on the diagonal, whose products are all 1.
            products = signs.T @ signs
            np.fill_diagonal(products, signs.sum(axis=0))
            total, n = total + products, n + len(signs)
        at = pa.array(np.arange(BITS * BITS + 1))
        yield pa.RecordBatch.from_arrays([at, pa.array(np.append(total.ravel(), n))], ["at", "total"])

    sums = distinct.select("fingerprint").mapInArrow(summed, "at bigint, total double").groupBy("at").agg(F.sum("total"))
    values = np.zeros(BITS * BITS + 1)
    for at, total in sums.collect():
        values[at] = total
    n = int(values[-1])
    return n, values[:-1].reshape(BITS, BITS) / max(n, 1)


def correlated_parts(products: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, strongly correlated ones together."""
    mean = np.diag(products)
    spread = np.sqrt(np.maximum(1 - mean**2, 1e-9))
    strength = np.abs((products - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    free, out = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        chosen = [max(free, key=lambda b: (strength[b, list(free)].sum(), -b))]
        while len(chosen) < size:
            rest = free - set(chosen)
            chosen.append(max(rest, key=lambda b: (strength[b, chosen].sum(), -b)))
        free -= set(chosen)
        out.append(sorted(chosen))
    return out


def bucket_pairs(products: np.ndarray, part: list[int], threshold: int, n: int) -> float:
    """Estimated comparisons in the buckets of a part, from its bits' correlation.

    The distance of two fingerprints on a part is taken as binomial over as many
    independent bits as have the same variance.
    """
    own = products[np.ix_(part, part)]
    mean = np.diag(own)
    differ = float(np.clip((1 - mean**2).mean() / 2, 1e-6, 0.5))
    same = own**2 - np.outer(mean**2, mean**2)
    np.fill_diagonal(same, 1 - mean**4)
    width = len(part)
    free = width * np.trace(same) / max(same.sum(), np.trace(same), 1e-9)
    total = 0.0
    for k in range(min(threshold, int(free)) + 1):
        ways = lgamma(free + 1) - lgamma(k + 1) - lgamma(free - k + 1)
        total += exp(ways + k * log(differ) + (free - k) * log(1 - differ)) * comb(width - k, threshold - k)
    return total * n * n / 2


def pigeonhole_masks(products: np.ndarray, n: int, max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` agree under one of them."""
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(2, max_distance + 2):
        # plans[s]: cheapest thresholds so far with sum(t + 1) = s
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in correlated_parts(products, count):
            longer = dict(plans)
            for spent, (cost, chosen) in plans.items():
                for t in range(min(3, max_distance + 1 - spent)):
                    more = cost + KEY_COST * n * comb(len(part), t) + bucket_pairs(products, part, t, n)
                    if more < longer.get(spent + t + 1, (float("inf"),))[0]:
                        longer[spent + t + 1] = (more, [*chosen, (part, t)])
            plans = longer
        best = min(best, plans.get(max_distance + 1, best), key=lambda x: x[0])
    if not best[1]:
        best = (0.0, [([bit for bit in range(BITS)], 0)]) if max_distance == 0 else best
    return [sum(1 << b for b in part if b not in left) for part, t in best[1] for left in combinations(part, t)]


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links inside buckets: each linked member with the first member it reaches."""

    def within(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = np.append(True, (bucket[1:] != bucket[:-1]).any(axis=1))
        ends = np.append(np.flatnonzero(first)[1:], len(first))
        end = ends[np.cumsum(first) - 1]
        root = np.arange(len(prints))
        at, step = root, 1
        while len(at := at[at + step < end[at]]):
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
            near = near[root[near] != root[near + step]]
            while len(near):
                a, b = root[near], root[near + step]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                near = near[root[near] != root[near + step]]
            step += 1
        linked = np.flatnonzero(root != np.arange(len(root)))
        ends = (prints[linked].view(np.int64), prints[root[linked]].view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    held_bucket, held = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]
        bucket = np.concatenate([held_bucket, np.stack(columns[:4], axis=1)])
        prints = np.concatenate([held, columns[4].view(np.uint64)])
        if not len(prints):
            continue
        # The last bucket may go on in the next batch.
        last = int(np.flatnonzero((bucket != bucket[-1]).any(axis=1))[-1:].sum() + 1) if (bucket != bucket[-1]).any() else 0
        held_bucket, held = bucket[last:], prints[last:]
        if last:
            yield within(bucket[:last], prints[:last])
    if len(held):
        yield within(held_bucket, held)


def near_links(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``distinct`` is a stored table of distinct fingerprints.  Their number is at
    most one less than the fingerprints of a bucket, however many pairs there are.
    """
    n, products = bit_products(distinct)
    masks = pigeonhole_masks(products, n, max_distance)
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    value = F.col("fingerprint")
    keys = distinct.select(F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in signed])).alias("part", "key"), value)
    large = keys.groupBy("part", "key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    # Each member of a large bucket meets the members of every block of it.
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1))
    own, other = F.pmod(F.xxhash64("fingerprint"), "blocks"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = (
        keys.join(large, ["part", "key"], "left")
        .withColumn("blocks", blocks)
        .select("part", "key", "fingerprint", own.alias("own"), other.alias("other"))
        .select("part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    bucket = ["part", "key", "low", "high"]
    sorted_rows = dealt.repartition(*bucket).sortWithinPartitions(*bucket, "fingerprint")
    return sorted_rows.mapInArrow(lambda rows: _links(rows, max_distance), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Near-duplicate group of every row: ``<id>, fingerprint bigint, component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits, the row's own included.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Repeated rows give
    one row each; other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words, id_column, text_column).withColumnRenamed(id_column, "id").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("fingerprint").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = linked.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id") -> DataFrame:
    """Documents with one kept per near-duplicate group: that with the smallest id.

    All columns are kept.  Rows that repeat an id are one document and stay or go
    together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_column)
    copies = groups.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return docs.join(copies, id_column, "left_anti").select(docs.columns)
