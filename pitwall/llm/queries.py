"""The corpus operators applied to the stored tables of an archive folder.

Every function takes (spark, tables_dir) and returns its whole table's result.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    jaccard_join,
    mixing,
    packing,
    periodic_runs,
    quality,
    secrets,
    sharding,
    simhash,
    token_alignment,
    token_counts,
    vector_search,
)
from pitwall.runtime import run_dir, table_path

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096
SHARDS = 24
RESULTS_PER_QUERY = 5
LEAST_QUALITY = 0.3
MIX_SHARE, MIX_MOST = 1.5, 2
MIX_WEIGHTS = (5, 2, 1)


def vocabulary(name: str) -> bytes:
    """Content of a vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back."""
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents' tokens lie in sequences of at most 2048, with checksums for the ids."""
    tokenizer = vocabulary("word_bpe_49k.json").decode()
    return packing.pack_documents(documents(spark, tables_dir), tokenizer, SEQUENCE_TOKENS, with_ids=False)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector with all others."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = table.select(F.col("vec_id").alias("id"), vector_search.quantised(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(vectors.where("id % 50 = 0"), vectors, RESULTS_PER_QUERY)
    return found.withColumnRenamed("id", "vec_id")


def mix_weights(sizes: dict[str | None, int]) -> dict[str | None, int]:
    """Weights of the sources in code point order, the null source last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return {s: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, s in enumerate(order)}


def source_words(docs: DataFrame) -> DataFrame:
    """Stored table of each document's words and sources."""
    words = mixing.word_count(F.col("text")).alias("size")
    return stored(docs.select(F.col("doc_id").alias("id"), words, F.array("source").alias("sources")), "source_words")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    sized = source_words(documents(spark, tables_dir))
    sizes = mixing.source_sizes(sized)
    targets = mixing.weighted_targets(sizes, mix_weights(sizes), MIX_SHARE, MIX_MOST)
    plan = mixing.plan_mix(sized, targets, MIX_MOST)
    mixed = mixing.with_copies(sized, plan, "id").withColumn("source", F.get("sources", F.lit(0)))
    # One row per source, as many as the mix has targets.
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "of string, source_size bigint, target double")
    taken = (F.col("size") * F.col("_copies")).alias("taken")
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts next to each other."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.grouped_key(text, F.col("doc_id")).alias("place"),
    )
    sharded = sharding.shard_by_bytes(stored(rows, "byte_shards"), SHARDS, F.col("size"), F.col("place"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096."""
    counts = token_counts.count_tokens(documents(spark, tables_dir), vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def held_out(doc_id: F.Column) -> F.Column:
    """Every fifth document, by checksum of its id, is kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_classifier(docs: DataFrame, labels: DataFrame) -> quality.Classifier:
    """Learn from documents labelled good and from unlabelled ones.

    The share of good documents is estimated from the labels outside the held-out
    part; documents labelled bad are not used otherwise.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    unlabelled = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    return quality.learn(docs, known.where("quality = 1").select("doc_id"), unlabelled, 0.5 if prior is None else prior)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = documents(spark, tables_dir)
    model = quality_classifier(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scores = quality.with_score(docs, model)
    predicted = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential-like strings of all documents, each judged a secret or a false positive."""
    docs = documents(spark, tables_dir)
    return secrets.scan(docs, secret_detector(docs), path_column="source")


def secret_detector(docs: DataFrame) -> secrets.Detector:
    """Learn from made-up findings between the corpus' own words."""
    return secrets.learn(secrets.made_up_findings(docs, path_column="source"), secrets.word_statistics(docs))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and checksums."""
    found = periodic_runs.collapse_runs(docs)
    zero = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    # Runs come by start and period, so the first of equals stays.
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", zero, lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are."""
    files = vocabulary("byte_bpe_50k.json").decode(), vocabulary("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(documents(spark, tables_dir), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = aligned.select(*[c for c in aligned.columns if c != "groups"], digest)
    return token_alignment.with_link_counts(stored(rows, "aligned_vocabularies"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85% common 4-word shingles."""
    return jaccard_join.similar_groups(documents(spark, tables_dir), shingle_words=4, percent=85)
