"""Near-duplicate texts by a Jaccard similarity join over word shingles.

The join follows chosen paths: in each run every set walks down a tree by the shingle that is
smallest under the node's hash function, so similar sets tend to choose the same path. A bucket that is
still crowded after one step is split by a second one. The sets that share a bucket are compared
exactly. One run can part a similar pair, so there are as many runs as the target recall needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.storage import stored
from loanlens.llm.words import mix, shingles, words
from loanlens.session import read_table

STEPS = 2


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability `recall`, even if every
    one of its buckets had to be split."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** STEPS)))


def _sketches(size: int, runs: int):
    """(id, text) to (id, set_id, n_shingles, steps): the set's digest and its chosen paths."""
    rng = np.random.default_rng(20)
    seeds = rng.integers(0, 1 << 63, (runs * STEPS, 2), np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                n = len(w.rows) - 1
                tokens, rows = shingles(w.hashes, w.rows, size)
                filled = np.flatnonzero(np.diff(rows))
                digest, count = np.zeros(n, np.uint64), np.zeros(n, np.int64)
                for i in filled:
                    own = np.unique(tokens[rows[i]:rows[i + 1]])
                    digest[i], count[i] = mix(own).sum(dtype=np.uint64), len(own)
                steps = np.zeros((n, len(seeds)), np.uint64)
                if len(filled):
                    for k, (a, b) in enumerate(seeds):
                        steps[filled, k] = np.minimum.reduceat((tokens ^ a) * b, rows[filled])
                flat = pa.array(steps.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(w.first, n),
                    pa.array(mix(digest).view(np.int64), mask=count == 0), pa.array(count),
                    pa.ListArray.from_arrays(np.arange(0, flat.__len__() + 1, len(seeds), np.int32), flat),
                ], ["id", "set_id", "n_shingles", "steps"])

    return run


def _token_sets(size: int):
    """(id, text) to (id, set_id, tokens): the sorted distinct shingles as packed 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                tokens, rows = shingles(w.hashes, w.rows, size)
                filled = np.flatnonzero(np.diff(rows))
                digest, packed = np.zeros(len(filled), np.uint64), []
                for k, i in enumerate(filled):
                    own = np.unique(tokens[rows[i]:rows[i + 1]])
                    digest[k] = mix(own).sum(dtype=np.uint64)
                    packed.append((own >> np.uint64(32)).astype(np.uint32).tobytes())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(w.first + filled)),
                    pa.array(mix(digest).view(np.int64)), pa.array(packed, pa.binary()),
                ], ["id", "set_id", "tokens"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first `keys` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], 1)
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        if held and (values[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = values[-1]
    if held:
        yield pa.Table.from_batches(held)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of small 0/1 matrices."""
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    out, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [a, a + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - a)), np.float32)
        part[row[lo:hi], column[lo:hi] - a] = 1
        out += part @ part.T
    return out


def _compare(threshold: float):
    """Sorted cells of a bucket to (node, links, root): links counted once over all runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, ...]] = []

        def flush():
            node, links, root = (np.concatenate(x) for x in zip(*out))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(root)],
                                              ["node", "links", "root"])

        for g in _groups(batches, 4):
            n = g.num_rows
            if n < 2:
                continue
            g = g.combine_chunks()
            run_no, i, j = (g.column(k)[0].as_py() for k in (0, 2, 3))
            node, copies, block = (g.column(k).to_numpy() for k in (4, 5, 6))
            paths = g.column(7).combine_chunks().flatten().to_numpy().reshape(n, -1)
            sets = [np.frombuffer(t, np.uint32) for t in g.column(8).to_pylist()]
            size = np.array([len(s) for s in sets], np.float32)
            both = overlaps(sets)
            linked = both >= (threshold - 1e-6) * (size[:, None] + size - both)
            np.fill_diagonal(linked, False)
            if i != j:
                linked &= block[:, None] != block
            if not linked.any():
                continue
            new = linked.copy()
            for k in range(run_no):
                new &= paths[:, k][:, None] != paths[:, k]
            label = np.arange(n)
            while True:
                low = np.minimum(label, np.where(linked, label, n).min(1))
                low = low[low]
                if (low == label).all():
                    break
                label = low
            hit = linked.any(1)
            out.append((node[hit], (new @ copies)[hit].astype(np.int64), node[label][hit]))
            if len(out) >= 2000:
                yield flush()
        if out:
            yield flush()

    return run


def jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                 threshold: float = 0.8, recall: float = 0.9999, crowded: int = 64,
                 block: int = 256) -> DataFrame:
    """(id, class_id, n_links) for every row of `docs`.

    Two texts are linked if their sets of `size`-word shingles have a Jaccard similarity of at
    least `threshold`. n_links counts a row's links to other rows; class_id is the smallest id
    among the rows that chains of links connect. A text of fewer words is one shingle; a null text or
    one without words has no links and is its own class. Rows with equal sets, repeated rows
    included, are linked and stand as one node in the join, so large groups of copies cost no
    more than one text. The ids need not be unique; other columns of `docs` are ignored.

    Buckets of more than `block` sets are compared in pairs of blocks, each in a task of its own.
    """
    spark = docs.sparkSession
    runs = runs_needed(threshold, recall)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    keys = stored(source.mapInArrow(_sketches(size, runs),
                                    f"id {id_type}, set_id bigint, n_shingles bigint, steps array<bigint>"), "sketches")
    nodes = (keys.where("set_id is not null").groupBy(F.col("set_id").alias("node"))
             .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.max("steps").alias("steps")))
    nodes = stored(nodes, "sets")

    walks = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "steps").select(
        "node", "run", F.expr(f"steps[{STEPS} * run]").alias("first"),
        F.xxhash64(F.expr(f"steps[{STEPS} * run]"), F.expr(f"steps[{STEPS} * run + 1]")).alias("second"))
    full = walks.groupBy("run", "first").count().where(F.col("count") > crowded)
    walks = stored(walks.join(full, ["run", "first"], "left").select(
        "node", "run", F.when(F.col("count").isNull(), F.col("first")).otherwise(F.col("second")).alias("bucket")), "walks")
    # A bucket with the same members as one of an earlier run has nothing new to compare.
    buckets = (walks.groupBy("run", "bucket")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                    F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("n > 1")
               .groupBy("n", "x", "y").agg(F.min(F.struct("run", "bucket")).alias("b"))
               .select("n", "b.run", "b.bucket"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    members = walks.join(buckets, ["run", "bucket"]).withColumn(
        "block", F.pmod(F.xxhash64("node", "bucket"), blocks).cast("int")).withColumn("blocks", blocks)
    members = stored(members, "members")
    paths = (walks.join(members.select("node").distinct(), "node", "left_semi").groupBy("node")
             .agg(F.sort_array(F.collect_list(F.struct("run", "bucket"))).alias("w"))
             .select("node", F.expr("transform(w, x -> x.bucket)").alias("paths")))
    wanted = paths.join(nodes.select("node", "first_id", "copies"), "node")
    tokens = source.mapInArrow(_token_sets(size), f"id {id_type}, set_id bigint, tokens binary")
    sets = (wanted.join(tokens, (F.col("node") == F.col("set_id")) & F.col("first_id").eqNullSafe(F.col("id")))
            .select("node", "copies", "paths", "tokens").dropDuplicates(["node"]))
    cells = members.join(sets, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "run", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "node", "copies", "block", "paths", "tokens")
    found = stored(cells.repartition("run", "bucket", "i", "j").sortWithinPartitions("run", "bucket", "i", "j")
                   .mapInArrow(_compare(threshold), "node bigint, links bigint, root bigint"), "links")

    roots = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    graph = (nodes.select("node", "first_id", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    classes = graph.groupBy("root").agg(F.min("first_id").alias("class_id"))
    graph = graph.join(classes, "root").select(
        F.col("node").alias("set_id"), "class_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return keys.select("id", "set_id").join(graph, "set_id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return jaccard_join(read_table(spark, folder, "documents"))
