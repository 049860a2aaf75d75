"""From raw documents to packed training sequences, in five stages.

Every stage takes all that the one before kept.  Its result is written as Parquet to
the session's shared folder and read back, so a lost executor costs one stage's tasks
and never the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import mixing, packing, quality, queries, secrets, simhash
from pitwall.runtime import run_dir, table_path

# Words repeated on top of the corpus, as a share of it; no source more than doubles.
REPEATED_SHARE = 0.5


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_classifier(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.keep_good(docs, model, queries.LEAST_QUALITY)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; the documents that hold them stay."""
    return secrets.masked(docs, queries.secret_detector(docs), path_column="source")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of favoured sources; every document stays at least once."""
    sized = queries.source_words(docs)
    sizes = mixing.source_sizes(sized)
    extra = mixing.weighted_targets(sizes, queries.mix_weights(sizes), REPEATED_SHARE, 1)
    plan = mixing.plan_mix(sized, {s: n + extra[s] for s, n in sizes.items()}, copies=2)
    taken = mixing.with_copies(docs, plan, sources=F.array("source"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("_copies", F.lit(1))))).select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json").decode(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", simhash_near_dedup),
    ("secret scans", secret_scans),
    ("mixing sources to target weights", source_mixing),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces with their token ids."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
