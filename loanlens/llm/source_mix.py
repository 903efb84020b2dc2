"""Mixing text sources to target weights along a low-discrepancy schedule.

Each source's texts are shuffled and laid end to end on a line of words, which repeats for as long
as the target asks. The line is cut into blocks of equally many words. The points of the golden-ratio
sequence, mapped through the cumulative shares of the sources, say which source fills each slot of the
mix; the k-th slot of a source takes its k-th block. Every stretch of the mix therefore has nearly
the target weights. Running sums and ranks are taken in two levels, first over cells of rows and then
inside a cell, so a source that holds most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.session import read_table

GOLDEN = 0.6180339887498949
CELL_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Number of words of a text; 0 for a null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each whole text."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def capped_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds `target`: the total of `source_size` shared by `weight`, none above `most` times its size.

    What a capped source leaves is shared again among the others by weight. With the sources
    in order of cap per weight, those below the common level are the capped ones, and the
    level is the largest one that any number of capped sources gives.
    """
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    return (sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("left", F.sum(F.col("source_size")).over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .drop("cap", "left", "open", "level"))


def weighted_sources(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_no, source_size, weight, target): sources in code point order, null last,
    take the weights in turn."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return capped_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", F.element_at(turn, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))), most)


def _schedule(shares: DataFrame, slots: int, bins: int) -> DataFrame:
    """(slot, source_no, block): the source of every slot, and the slot's rank within it."""
    so_far = Window.orderBy("source_no")
    shares = shares.where("blocks > 0").withColumn("high", F.sum("blocks").over(so_far) / F.lit(float(slots)))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(so_far), F.lit(0.0)))
    reach = shares.withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("low") * bins), F.least(F.floor(F.col("high") * bins), F.lit(bins - 1)))))
    points = shares.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.expr(f"(id * {GOLDEN}D) - floor(id * {GOLDEN}D)").alias("x"))
    points = points.withColumn("bin", F.floor(F.col("x") * bins)).join(
        reach.select("bin", "low", "high", "source_no"), "bin").where("x >= low and x < high")
    points = points.select("slot", "source_no", F.expr(f"slot div {CELL_ROWS}").alias("cell"))
    first = points.groupBy("source_no", "cell").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("source_no").orderBy("cell")) - F.col("count"))
    rank = F.row_number().over(Window.partitionBy("source_no", "cell").orderBy("slot"))
    return points.join(first, ["source_no", "cell"]).select(
        "slot", "source_no", (F.col("before") + rank - 1).alias("block"))


def mix_sources(sized: DataFrame, sources: DataFrame, block_words: int = 8192) -> DataFrame:
    """(slot, source_no, doc_id, epoch, first_word, n_words): the pieces of texts that fill the mix.

    `sized` holds (doc_id, source, size), `sources` the result of `weighted_sources`. Reading the
    pieces by slot gives the mix. A source's pieces add up to its target, rounded to a whole word; the
    last block of a source is shorter, and blocks that the schedule has no slot for follow at the end. A text
    appears again, with a higher `epoch`, only after all others of its source. Texts without
    words have no pieces. Rows that are equal in all three columns each count.
    """
    count = sized.where("size > 0").groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / CELL_ROWS).alias("cells"))
    places = sources.join(count, F.col("source").eqNullSafe(F.col("of"))).select(
        "source_no", "of", "source_size", F.round("target").cast("long").alias("words"), "cells")
    rows = (sized.where("size > 0").join(places, F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
            .withColumn("h", F.expr("shiftrightunsigned(xxhash64(doc_id, 7), 11)"))
            .withColumn("cell", F.floor(F.col("h") / F.lit(float(1 << 53)) * F.col("cells"))))
    start = rows.groupBy("source_no", "cell").agg(F.sum("size").alias("s")).select(
        "source_no", "cell", (F.sum("s").over(Window.partitionBy("source_no").orderBy("cell")) - F.col("s")).alias("base"))
    inside = Window.partitionBy("source_no", "cell").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("to", F.sum("size").over(inside)).join(start, ["source_no", "cell"])
            .withColumn("at", F.col("base") + F.col("to") - F.col("size")))
    # Once for every time that the source's line runs through, cut off where its target ends.
    rows = (rows.where("at < words")
            .withColumn("epoch", F.explode(F.expr("sequence(0L, (words - at - 1) div source_size)")))
            .withColumn("from", F.expr("epoch * source_size + at"))
            .withColumn("until", F.expr("least(from + size, words)"))
            .withColumn("block", F.explode(F.expr(f"sequence(from div {block_words}, (until - 1) div {block_words})")))
            .select("source_no", "block", "doc_id", "epoch",
                    F.expr(f"greatest(from, block * {block_words}) - from").alias("first_word"),
                    F.expr(f"least(until, (block + 1) * {block_words}) - greatest(from, block * {block_words})").alias("n_words")))
    shares = places.select("source_no", F.ceil(F.col("words") / block_words).alias("blocks"))
    total = shares.agg(F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")).first()
    slots = _schedule(shares, total[0], max(64, total[1]))
    return rows.join(slots, ["source_no", "block"], "left").select(
        F.coalesce("slot", F.lit(total[0]) + F.col("source_no")).alias("slot"),
        "source_no", "doc_id", "epoch", "first_word", "n_words")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    sized = stored(sized_documents(read_table(spark, folder, "documents")), "sizes")
    sources = stored(weighted_sources(sized), "sources")
    taken = mix_sources(sized, sources).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    sources = sources.withColumnRenamed("source", "of")
    return (sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
