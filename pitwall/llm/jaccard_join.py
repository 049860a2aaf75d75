"""Groups of texts whose word shingles overlap, by an exact partition join.

Two sets linked by their Jaccard similarity differ in a bounded number of shingles, which
grows with their sizes.  So sets are joined within bands of similar size.  In a band, every
shingle is hashed to one of several segments: more than linked sets can differ in, so they
agree somewhere.  With half as many, larger segments, they differ in at most one shingle
somewhere; there, a segment's subset is indexed together with all subsets that lack one
shingle.  This costs more keys and leaves fewer chance meetings, so each band takes what is
cheaper for the number of its sets.  A few segments to spare let each set leave out its
smallest subsets, where unrelated sets would meet.

Sets that meet under a key are gathered around the smallest id among them and compared in
full there.  A set already reached by a link isn't compared again, and large gatherings
are compared in blocks by many tasks.  Equal sets are joined beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import sliced
from pitwall.llm.components import connected_components
from pitwall.runtime import run_dir

SEED = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED = 1_000_000
# Costs in the time that one key takes through the shuffle: handling a shingle of a set
# that is looked at in full, and comparing one with another set.
SHINGLE_COST, COMPARE_COST = 0.4, 0.001
# Share of a text's shingles that is taken to occur in many texts.
COMMON = 0.1
# Shingles that one task compares with each other at a time.
BLOCK_SHINGLES = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles:
    """Distinct shingles of texts as sorted 64-bit hashes; one instance per task."""

    def __init__(self, words: int) -> None:
        self.words, self.known = words, {}
        self.factors = mixed(np.arange(1, words + 1, dtype=np.uint64) * SEED) | np.uint64(1)

    def of(self, text: str | None) -> np.ndarray:
        """Words are runs of anything but ASCII white space, A-Z lower-cased.

        A text with fewer words than a shingle is one shingle, one without words has none.
        """
        import xxhash

        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for w in words:
            if w not in known:
                known[w] = xxhash.xxh64_intdigest(w)
        codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        if len(codes) < self.words:
            return mixed((codes * self.factors[: len(codes)]).sum(keepdims=True) + np.uint64(len(codes))) if words else codes
        last = len(codes) - self.words + 1
        return np.unique(mixed(sum(codes[k : k + last] * f for k, f in enumerate(self.factors))))


def size_bands(largest: int) -> list[int]:
    """First set size of each band, and the end of the last one."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2))
    return starts


def most_differences(size_sum: int, percent: int) -> int:
    """Shingles in which two linked sets may differ, given the sum of their sizes."""
    return (100 - percent) * size_sum // (100 + percent)


def allocate(low: int, high: int, sets: int, percent: int) -> tuple[int, int, int] | None:
    """How sets of ``low`` to ``high - 1`` shingles meet: (segments, weight, spare).

    Linked sets are equal in some segment at weight 1, and differ in at most one shingle
    there at weight 2, even if each leaves out its ``spare`` smallest subsets.  None if
    linked sets of such sizes are equal.  Unrelated sets meet where a segment holds common
    shingles only.  Shingles fall evenly, so the share of such segments follows from the
    mean number per segment.
    """
    differences = most_differences(2 * (high - 1), percent)
    if not differences:
        return None

    def share(mean: float, sizes: range, of_size) -> float:
        return exp(-mean) * sum(mean**k / factorial(k) * of_size(k) for k in sizes)

    size, best = (low + high - 1) / 2, (float("inf"), 1, 1, 0)
    for weight in (1, 2):
        used = differences // weight + 1
        for left_out in range(4 * weight):
            # Enough to spare for the subsets of fewer than ``left_out`` shingles.
            spare = ceil(1.2 * used * share(size / used, range(left_out), lambda k: 1))
            count = used + weight * spare
            mean = size / count
            meets = share(mean, range(left_out, 60), lambda k: COMMON**k + (weight - 1) * k * COMMON ** max(k - 1, 0) * (1 - COMMON))
            met, keys = sets * meets, (count - spare) * (1 if weight == 1 else 1 + mean)
            cost = sets * keys + count * met * (1 - exp(-met)) * size * (SHINGLE_COST + COMPARE_COST * met / 2)
            best = min(best, (cost, count, weight, spare))
    return best[1:]


def segment_keys(shingles: np.ndarray, band: int, count: int, weight: int, spare: int) -> np.ndarray:
    """Keys of a set in a band, given the plan of :func:`allocate`.

    At weight 1, two sets agree on more segments than are spare, and both keep the largest
    subset they agree on.  At weight 2, they nearly agree on more than twice as many, so some
    such segment is kept by both.
    """
    seed = np.arange(band + 1, band + 2, dtype=np.uint64) * SEED
    segment = (mixed(shingles ^ seed) % np.uint64(count)).astype(np.int64)
    # A segment's subset is known by the sum of its hashes, so one less is a subtraction.
    sums = mixed(np.arange(count, dtype=np.uint64) + seed)
    np.add.at(sums, segment, shingles)
    kept = np.lexsort((sums, np.bincount(segment, minlength=count)))[spare:]
    if weight == 1:
        return sums[kept]
    near = np.isin(segment, kept)
    return np.concatenate([sums[kept], sums[segment[near]] - shingles[near]])


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets within the similarity, at most one less than sets."""
    sizes = np.array([len(s) for s in sets])
    distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(place, np.cumsum(sizes)[:-1])
    # Sets not reached yet, with their shingles one after the other.
    rest, links, held = np.arange(len(sets)), [], np.zeros(len(distinct), bool)
    while len(rest):
        reached = [int(rest[0])]
        place, rest = place[sizes[rest[0]] :], rest[1:]
        while reached and len(rest):
            a = reached.pop()
            held[own[a]] = True
            common = np.add.reduceat(held[place].astype(np.int32), np.cumsum(sizes[rest]) - sizes[rest])
            held[own[a]] = False
            near = 100 * common >= percent * (sizes[rest] + sizes[a] - common)
            if near.any():
                found = rest[near].tolist()
                links += [(a, b) for b in found]
                reached += found
                place, rest = place[np.repeat(~near, sizes[rest])], rest[~near]
    return links


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, band, digest`` of every row; no digest for an empty set."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, starts = Shingles(words), np.array(size_bands(1 << 40))
        for batch in sliced(batches, 1):
            found = [shingles.of(t.as_py()) for t in batch.column(1)]
            sizes = np.array([len(s) for s in found], np.int64)
            digest = pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in found], pa.binary())
            band = pa.array((np.searchsorted(starts, sizes, "right") - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), band, digest], ["id", "n_shingles", "band", "digest"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(digests, f"id {kind}, n_shingles bigint, band int, digest binary")


def _keys(docs: DataFrame, words: int, percent: int, plans: dict[int, tuple[int, int, int]]) -> DataFrame:
    """``id, band, key``: where every set meets others; of equal sets in a partition one does."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, starts, seen = Shingles(words), size_bands(1 << 40), set()
        for batch in sliced(batches, 1):
            rows, bands, keys = [], [], []
            for row, text in enumerate(batch.column(1)):
                own = shingles.of(text.as_py())
                digest = blake2b(own.tobytes(), digest_size=16).digest()
                if not len(own) or digest in seen:
                    continue
                seen.add(digest)
                band = int(np.searchsorted(starts, len(own), "right")) - 1
                # The larger set of a pair may lie one band higher.
                for b in range(band, band + 1 + (len(own) * 100 // percent >= starts[band + 1])):
                    if b in plans:
                        keys.append(segment_keys(own, b, *plans[b]).view(np.int64))
                        rows.append(row)
                        bands.append(b)
            if keys:
                each = [len(k) for k in keys]
                columns = [batch.column(0).take(pa.array(np.repeat(rows, each))), pa.array(np.repeat(bands, each).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(keys))], ["id", "band", "key"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(keyed, f"id {kind}, band int, key bigint")


def _links(docs: DataFrame, met: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the sets gathered around a hub: ``met`` has ``band, hub, id``."""
    starts = size_bands(1 << 40)
    largest: Column = F.element_at(F.lit(starts).cast("array<bigint>"), F.col("band") + 2)
    around = met.unionByName(met.select("band", "hub", F.col("hub").alias("id")).distinct())
    blocks = F.ceil(F.count("*") * largest / BLOCK_SHINGLES).alias("blocks")
    large = met.groupBy("band", "hub").agg(blocks).where("blocks > 1")
    count = F.coalesce("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("id"), count).alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("other")
    dealt = around.join(large, ["band", "hub"], "left").select("band", "hub", "id", own, other)
    block = ["band", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    texts = dealt.select(*block, "id").join(docs, "id")
    kind = docs.schema["id"].dataType.simpleString()

    def compared(group: pa.Table) -> pa.Table:
        shingles = Shingles(words)
        sets = [shingles.of(t.as_py()) for t in group.column("text")]
        links = linked(sets, percent)
        ids = group.column("id")
        return pa.table([ids.take(pa.array([x[k] for x in links], pa.int64())) for k in (0, 1)], names=["a", "b"])

    return texts.groupBy("band", "hub", "low", "high").applyInArrow(compared, f"a {kind}, b {kind}")


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group of every row by links of similarity: ``<id>, n_shingles bigint, component_id``.

    Two texts are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id reachable,
    the row's own included.  Null texts and those without words have no shingles and are
    linked with nothing.  Repeated rows give a row each.  Ids should be unique: a row
    whose id also belongs to another text shares the links of both.  Rows without an id
    are compared with nothing but equal sets.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "jaccard_join")
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    _sets(rows, shingle_words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sets.where("digest IS NOT NULL").groupBy("digest", "band").agg(F.min("id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    # A band spans half its smallest size, so there are a few dozen at most.
    counts = {r[0]: r[1] for r in distinct.groupBy("band").count().collect()}
    starts = size_bands(1 << 40)
    plans = {b: allocate(starts[b], starts[b + 1], counts[b] + counts.get(b - 1, 0), percent) for b in counts}
    keys = _keys(rows.where("id IS NOT NULL"), shingle_words, percent, {b: p for b, p in plans.items() if p})
    hub = F.first("id").over(Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    keys.withColumn("hub", hub).where("hub <> id").select("band", "hub", "id").distinct().write.parquet(f"{folder}/met")
    links = _links(rows, spark.read.parquet(f"{folder}/met"), shingle_words, percent)
    links.write.parquet(f"{folder}/links")
    # Links are between any of equal sets; the first of them stands for all.
    links, firsts = spark.read.parquet(f"{folder}/links"), sets.join(distinct.select("digest", "first"), "digest")
    for end in ("a", "b"):
        links = links.join(firsts.select(F.col("id").alias(end), F.col("first").alias(f"first_{end}")), end)
    roots = connected_components(links.select("first_a", "first_b")).withColumnRenamed("node", "first")
    grouped = sets.join(distinct.select("digest", "first"), "digest", "left").join(roots, "first", "left")
    return grouped.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("root", "first", "id").alias("component_id"))
