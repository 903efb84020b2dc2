"""From raw documents to training shards, one stage at a time.

Each stage takes (spark, docs, folder) and returns the documents that the next one works on, with the
same columns; the last adds the shard. `run` applies them to `<folder>/documents.parquet` and writes every
result to the shared checkpoint folder, so a lost executor costs part of one stage at most.
Documents without an id are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.decontamination import find_leaks
from loanlens.llm.jaccard_join import jaccard_join
from loanlens.llm.quality_rules import good_texts
from loanlens.llm.sharding import assign_shards
from loanlens.llm.source_mix import mix_sources, sized_documents, weighted_sources
from loanlens.llm.storage import stored
from loanlens.session import read_table

SHARD_BYTES = 64 << 20


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a `_key` that is never null: the id, or after all ids a hash of the text where it is missing."""
    key = F.col("doc_id")
    if not docs.where("doc_id is null").isEmpty():
        key = F.struct(F.isnull("doc_id").alias("missing"), F.coalesce("doc_id", F.xxhash64("text")).alias("id"))
    return docs.withColumn("_key", key)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that the quality rules reject."""
    return good_texts(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates."""
    keyed = _keyed(docs)
    first = jaccard_join(keyed, "_key").where("_key = class_id").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that hold an item of `<folder>/benchmark.parquet`, edited copies included."""
    keyed = _keyed(docs)
    leaks = find_leaks(keyed, read_table(spark, folder, "benchmark"), "_key").select("_key").distinct()
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out whole documents so that the sources reach their target weights.

    A document appears once for every time that the mix begins it.
    """
    keyed = _keyed(docs)
    sized = stored(sized_documents(keyed.withColumn("doc_id", F.col("_key"))), "sizes")
    pieces = mix_sources(sized, stored(weighted_sources(sized), "sources"))
    times = pieces.where("first_word = 0").groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").alias("times"))
    return (keyed.join(times, "_key").withColumn("copy", F.explode(F.expr("sequence(1L, times)")))
            .select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's shard, none larger than SHARD_BYTES of text."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Sharded training documents from `<folder>/documents.parquet`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
