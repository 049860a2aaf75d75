"""Block and allow rules for web addresses, matched by a sort-merge range join.

A rule (host, path) covers its host, all subdomains and every path that starts
with its own.  Hosts are written in reverse, most general label first, so a rule
becomes a prefix and a prefix becomes an interval of the sorted keys.  An address
has one key per parent domain.  Rules and keys are dealt into key ranges, sorted
together and swept once, with a stack of the rules whose interval is still open;
nothing but that stack is held in memory, and neither side is broadcast.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Follows every character that a key can hold.
LAST = "\U0010ffff"
SAMPLE_KEYS = 20_000
# Keeps a rule without a path from fitting longer labels; no host holds it.
HOST_END = "/"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range, key, rules first: the innermost open rule of every key."""
    part, open_rules = None, []
    for batch in batches:
        hosts, paths, rules = [], [], []
        for row in batch.to_pylist():
            if row["part"] != part:
                part, open_rules = row["part"], []
            while open_rules and not row["key"].startswith(open_rules[-1]["key"]):
                open_rules.pop()
            if row["rule"] is not None:
                open_rules.append(row)
            elif open_rules:
                hosts.append(row["host"])
                paths.append(row["path"])
                rules.append({"length": len(open_rules[-1]["rule"]), "rule": open_rules[-1]["rule"], "verdict": open_rules[-1]["verdict"]})
        kind = pa.struct([("length", pa.int32()), ("rule", pa.string()), ("verdict", pa.string())])
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(rules, kind)], ["host", "path", "best"])


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    ``rules`` has the string columns ``host, path, verdict``.  Of several rules that
    fit, the longest wins (by characters of host and path; then the greater text).
    A null address, or one without ``://``, has an empty host and path, fits no rule
    and gets the default, as does any address without a rule.  Rules that are null or
    have no host fit nothing; repeated rows are judged alike.  Columns of the input
    that are called like a new one are replaced.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    judged = urls.withColumns({"host": host_of(F.col(url_column)), "path": path_of(F.col(url_column))}).select(*kept, "host", "path")
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, -n, n)), "."))
    addresses = judged.where("host != ''").select("host", "path").distinct()
    keys = addresses.select("host", "path", F.explode(parents).alias("key")).withColumn("key", F.concat_ws(HOST_END, "key", "path"))
    known = rules.where("host != '' and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    known = known.select(F.concat_ws(HOST_END, _reversed_host(F.lower("host")), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")

    # Range bounds only balance the tasks; a sample of a fixed size is enough.
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = [r[0] for r in keys.orderBy(F.xxhash64("key"), "key").select("key").limit(SAMPLE_KEYS).collect()]
    sample.sort()
    bounds = sorted({sample[len(sample) * i // parts] for i in range(1, parts)}) if sample else []

    part_of = F.udf(lambda key: bisect_right(bounds, key), "int")

    sides = [
        # A rule goes to every range that its interval reaches.
        known.select(F.explode(F.sequence(part_of("key"), part_of(F.concat("key", F.lit(LAST))))).alias("part"), "key", "rule", "verdict"),
        keys.select(part_of("key").alias("part"), "key", "host", "path"),
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    ordered = both.repartition("part").sortWithinPartitions("part", "key", F.desc_nulls_last("rule"))
    best = ordered.mapInArrow(_swept, "host string, path string, best struct<length:int,rule:string,verdict:string>")
    best = best.groupBy("host", "path").agg(F.max("best").alias("_best"))
    verdict = F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    return judged.join(best, ["host", "path"], "left").select(*kept, "host", "path", F.col("_best.rule").alias("rule"), verdict)
