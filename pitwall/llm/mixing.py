"""Mixing overlapping sources towards target sizes.

Documents are first summed by membership pattern, the set of sources they belong
to.  A min-cost flow sends the patterns' tokens to the sources' targets, where
every further repetition of a pattern costs more than the one before, so
documents repeat only where a source can't be filled otherwise.  Within a pattern
the documents that get the last copy are drawn by a seeded hash.

The driver holds one row per membership pattern, and the few documents that fill what
is left open when a selection meets one that doesn't fit.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of the seeded draw that are summed to find where a selection ends.
DRAWS, DRAW_BUCKETS = 1 << 62, 1 << 16
# Documents per pattern that are looked at together to fill what the selection leaves open.
FILLING_ROWS = 10_000


def weighted_targets(sizes: dict[Hashable, int], weights: dict[Hashable, float], share: float, most: float) -> dict[Hashable, float]:
    """Split ``share`` times all sizes by weight, none above ``most`` times its own size.

    What a capped source can't take is split among the others by weight, until
    none is above its cap.
    """
    targets: dict[Hashable, float] = {}
    left = share * sum(sizes.values())
    while free := [s for s in sizes if s not in targets]:
        unit = max(left, 0) / sum(weights[s] for s in free)
        capped = [s for s in free if unit * weights[s] > most * sizes[s]]
        for s in capped or free:
            targets[s] = float(most * sizes[s]) if capped else unit * weights[s]
        left -= sum(targets[s] for s in capped)
    return targets


def route(patterns: Sequence[tuple[Sequence[Hashable], int]], targets: dict[Hashable, float], copies: int) -> list[int]:
    """Tokens to take from each (sources, size) pattern so that targets are met.

    Min-cost flow by shortest augmenting paths: copy ``k`` of a pattern costs
    ``2k + 1`` a token.
    """
    names = {s: len(patterns) + 2 + i for i, s in enumerate(targets)}
    heads: list[list[int]] = [[] for _ in range(len(patterns) + len(targets) + 2)]
    arcs: list[list[int]] = []  # to, room, cost; the reverse arc is the next or previous one

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            heads[x].append(len(arcs))
            arcs.append([y, r, c])

    for i, (members, size) in enumerate(patterns):
        for k in range(copies):
            arc(0, i + 2, size, 2 * k + 1)
        for s in members:
            arc(i + 2, names[s], copies * size, 0)
    for s, node in names.items():
        arc(node, 1, round(targets[s]), 0)
    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            node = queue.popleft()
            for k in heads[node]:
                to, room, price = arcs[k]
                if room and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, k
                    queue.append(to)
        if 1 not in cost:
            break
        path, node = [], 1
        while node:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        moved = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= moved
            arcs[k ^ 1][1] += moved
    taken = [0] * len(patterns)
    for node in range(2, len(patterns) + 2):
        taken[node - 2] = sum(arcs[k][1] for k in heads[node] if arcs[k][0] == 0)
    return taken


def source_sizes(sized: DataFrame, sources: str = "sources", size: str = "size") -> dict[Hashable, int]:
    """Total size of every source; a document counts for each source that holds it."""
    each = sized.select(F.explode(F.array_distinct(sources)).alias("source"), size)
    return {r[0]: r[1] for r in each.groupBy("source").agg(F.sum(size)).collect()}


@dataclass(frozen=True)
class Mix:
    """What a mix takes: per pattern the whole copies and the last draw that gets one more.

    ``added`` has the pattern and draw of later documents that get one more as well.
    """

    shares: list[tuple[str, int, int]]
    added: list[tuple[str, int]]
    seed: int


def _keyed(docs: DataFrame, seed: int, id_column: str, sources: Column) -> DataFrame:
    pattern = F.to_json(F.array_sort(F.array_distinct(sources)))
    return docs.withColumns({"_pattern": pattern, "_draw": F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(DRAWS))})


def plan_mix(sized: DataFrame, targets: dict[Hashable, float], copies: int = 2, seed: int = 0) -> Mix:
    """Decide how often a mix takes each document, at most ``copies`` times.

    ``sized`` is a stored table ``id, size bigint, sources array<string>``; a null
    source is a source like any other.  Whole documents are taken, until none of those
    left in a pattern fits into what is open of its share.
    """
    spark = sized.sparkSession
    keyed = _keyed(sized, seed, "id", F.col("sources"))
    found = keyed.groupBy("_pattern").agg(F.first(F.array_distinct("sources")).alias("sources"), F.sum("size").alias("size")).orderBy("_pattern").collect()
    taken = route([(r.sources, r.size) for r in found], targets, copies)
    # Every document of a pattern gets the whole copies; the rest is drawn.
    plan = [(r["_pattern"], *(divmod(n, r.size) if r.size else (1, 0))) for r, n in zip(found, taken)]
    rests = F.broadcast(spark.createDataFrame([(p, rest) for p, _, rest in plan], "_pattern string, rest bigint"))
    held = keyed.join(rests, "_pattern").where("rest > 0").withColumn("bucket", F.expr(f"_draw div {DRAWS // DRAW_BUCKETS}"))
    # The selection ends in the first bucket of draws that doesn't fit as a whole ...
    sums = held.groupBy("_pattern", "bucket", "rest").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("_pattern").orderBy("bucket")
    last = sums.withColumn("total", F.sum("words").over(upto)).where(F.col("total") > F.col("rest"))
    last = last.groupBy("_pattern").agg(F.min_by(F.struct("bucket", (F.col("total") - F.col("words")).alias("before")), "bucket").alias("last"))
    # ... at the last of its documents that does.
    inside = held.join(F.broadcast(last), "_pattern").where(F.col("bucket") == F.col("last.bucket"))
    running = F.col("last.before") + F.sum("size").over(Window.partitionBy("_pattern").orderBy("_draw"))
    ends = inside.withColumn("running", running).groupBy("_pattern").agg(
        F.max(F.when(F.col("running") <= F.col("rest"), F.col("_draw"))).alias("edge"),
        (F.first("last.bucket") * (DRAWS // DRAW_BUCKETS) - 1).alias("before"),
    )
    edges = {r[0]: r[1] for r in ends.select("_pattern", F.coalesce("edge", "before")).collect()}
    shares = [(p, whole, edges.get(p, -1)) for p, whole, _ in plan]

    # Documents that don't fit are skipped, and the selection goes on with those after them.
    after = F.broadcast(spark.createDataFrame([(p, e) for p, _, e in shares], "_pattern string, edge bigint"))
    drawn = F.when(F.col("_draw") <= F.col("edge"), F.col("size"))
    sums = held.join(after, "_pattern").groupBy("_pattern").agg(F.first("rest") - F.coalesce(F.sum(drawn), F.lit(0)))
    gaps = {r[0]: r[1] for r in sums.collect()}
    return Mix(shares, _fill(held, gaps, {p: e for p, _, e in shares}), seed)


def _fill(held: DataFrame, gaps: dict[str, int], edges: dict[str, int]) -> list[tuple[str, int]]:
    """Pattern and draw of the documents after the edges that still fit, taken in order of their draws.

    A skipped document never fits later, since gaps only shrink.  So each step goes on
    where the one before ended, over a range of draws that holds about ``FILLING_ROWS``
    documents small enough for the gap, until no such document is left.
    """
    gaps, edges, added = dict(gaps), dict(edges), []
    while wide := [(p, g, edges[p]) for p, g in gaps.items() if g > 0]:
        table = held.sparkSession.createDataFrame(wide, "_pattern string, gap bigint, after bigint")
        left = held.join(F.broadcast(table), "_pattern").where(F.col("_draw") > F.col("after"))
        small = left.where((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
        counts = {r[0]: r[1] for r in small.groupBy("_pattern").count().collect()}
        gaps = {p: g for p, g, _ in wide if p in counts}
        if not gaps:
            break
        ends = {p: edges[p] + -(-(DRAWS - edges[p]) * FILLING_ROWS // max(FILLING_ROWS, counts[p])) for p in gaps}
        upto = F.broadcast(held.sparkSession.createDataFrame(list(ends.items()), "_pattern string, upto bigint"))
        # Rows that repeat an id share its draw, so they fit together or not at all.
        near = left.join(upto, "_pattern").where(F.col("_draw") <= F.col("upto")).groupBy("_pattern", "_draw", "gap").agg(F.sum("size").alias("size"))
        for r in sorted(near.where((F.col("size") > 0) & (F.col("size") <= F.col("gap"))).collect(), key=lambda r: r["_draw"]):
            if r["size"] <= gaps[r["_pattern"]]:
                gaps[r["_pattern"]] -= r["size"]
                added.append((r["_pattern"], r["_draw"]))
        edges |= ends
    return added


def with_copies(docs: DataFrame, mix: Mix, id_column: str = "doc_id", sources: Column | None = None) -> DataFrame:
    """Add ``_copies int``, how often the mix takes each row; no row moves for it.

    The draw depends only on the seed and the id, so reruns agree and rows that repeat
    an id are taken alike.  An empty table gives an empty result.
    """
    shares = docs.sparkSession.createDataFrame(mix.shares, "_pattern string, _whole int, _edge bigint")
    keyed = _keyed(docs, mix.seed, id_column, F.col("sources") if sources is None else sources)
    added = docs.sparkSession.createDataFrame(mix.added, "_pattern string, _draw bigint").withColumn("_added", F.lit(True))
    once_more = (F.col("_draw") <= F.col("_edge")) | F.col("_added").isNotNull()
    taken = keyed.join(F.broadcast(shares), "_pattern").join(F.broadcast(added), ["_pattern", "_draw"], "left").withColumn("_copies", F.col("_whole") + once_more.cast("int"))
    return taken.select(*docs.columns, "_copies")


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
