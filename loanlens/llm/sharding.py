"""Shards of bounded size by extendible hashing.

A directory of hash prefixes says where a row belongs. All rows start in one bucket; a bucket
that holds more bytes than the limit is split on the next bit of the hash, and only such buckets are.
The sizes of all prefixes come from one histogram, so the rows are read once to build the
directory and once to be assigned, however deep it is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.session import read_table

BITS = 62
SPARE_BITS = 2


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """(parent, leaf, bits, shard_bytes): for each prefix of `depth` bits the shortest prefix of it
    that fits the limit; both are null where even the whole prefix doesn't."""
    leaves = rows.groupBy("parent", "leaf").agg(F.sum("bytes").alias("bytes"))
    spread = leaves.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "prefix", F.expr(f"shiftright(leaf, {depth} - bits)"))
    fits = spread.groupBy("parent", "bits", "prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    best = spread.join(fits, ["parent", "bits", "prefix"]).groupBy("parent", "leaf").agg(
        F.min(F.struct("bits", "total")).alias("best"))
    return leaves.select("parent", "leaf").join(best, ["parent", "leaf"], "left").select(
        "parent", "leaf", F.col("best.bits").alias("bits"), F.col("best.total").alias("shard_bytes"))


def assign_shards(docs: DataFrame, limit_bytes: int, id_col: str = "doc_id", size: Column | None = None) -> DataFrame:
    """`docs` with `shard` (the hash bits of its bucket, as text) and `shard_bytes`.

    No shard holds more than `limit_bytes` of `size` (by default the UTF-8 bytes of `text`) unless a single
    row does; such a row has a shard of its own. Rows are placed by the hash of `id_col`, so the
    result doesn't depend on their order. Where rows of equal ids alone exceed the limit,
    their position in `docs`, which should then be a stored table, tells them apart. An empty
    table has no shards; columns named `shard` or `shard_bytes` are replaced.
    """
    size = text_bytes(F.col("text")) if size is None else size
    columns = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    hashes = [F.xxhash64(F.col(id_col)), F.xxhash64(F.monotonically_increasing_id(), F.lit(1))]
    out = docs.select(*columns, size.alias("_bytes"), *[
        F.shiftrightunsigned(h, 64 - BITS).alias(f"_hash{k}") for k, h in enumerate(hashes)],
        F.lit("").alias("shard"), F.lit(None).cast("long").alias("shard_bytes"))
    total = out.agg(F.coalesce(F.sum("_bytes"), F.lit(0))).first()[0]
    used, k = 0, 0
    while True:
        depth = min(BITS - used, max(0, math.ceil(math.log2(max(total, 1) / limit_bytes))) + SPARE_BITS)
        leaf = F.expr(f"shiftright(_hash{k}, {BITS - used - depth}) & {(1 << depth) - 1}L")
        is_open = F.col("shard_bytes").isNull()
        book = stored(_directory(out.where(is_open).select(
            F.col("shard").alias("parent"), leaf.alias("leaf"), F.col("_bytes").alias("bytes")), depth, limit_bytes), "directory")
        bits = F.coalesce("bits", F.lit(depth))
        path = F.when(bits == 0, "").otherwise(F.expr(f"right(lpad(bin(leaf), {depth}, '0'), {depth})").substr(F.lit(1), bits))
        out = (out.withColumn("_leaf", F.when(is_open, leaf))
               .join(book.select("leaf", "parent", path.alias("more"), F.col("shard_bytes").alias("fits")),
                     (F.col("shard") == F.col("parent")) & (F.col("_leaf") == F.col("leaf")), "left")
               .withColumn("shard", F.concat("shard", F.coalesce("more", F.lit(""))))
               .withColumn("shard_bytes", F.coalesce("shard_bytes", "fits"))
               .drop("_leaf", "leaf", "parent", "more", "fits"))
        if book.where("shard_bytes is null").isEmpty():
            break
        used += depth
        if used == BITS:
            used, k = 0, k + 1
            if k == len(hashes):  # single rows above the limit
                break
        total = max(total >> depth, limit_bytes) << 4
    return out.withColumn("shard_bytes", F.coalesce("shard_bytes", "_bytes")).select(*columns, "shard", "shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard of an `assign_shards` result to its own folder under the new folder `path`."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str, limit_bytes: int = 64 << 20) -> DataFrame:
    """Per document: its bytes, its shard and the shard's bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", text_bytes(F.col("text")).alias("n_bytes"))
    return assign_shards(docs, limit_bytes, size=F.col("n_bytes"))
