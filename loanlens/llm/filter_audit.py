"""What each text filter removes, in every order in which the filters could run.

A filter that looks useful alone may remove only what others remove anyway. The texts are counted once per
set of filters that they fail. A walk through all sets of active filters in Gray-code order then switches one
filter at a time: a cell of texts knows how many active filters it fails, and leaves or rejoins the survivors
when that number leaves or reaches zero. The numbers of survivors of all sets answer every order, as a filter
removes what survives those before it but not it too.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.session import read_table

# What a text fails by, over `text` (never null), `words` and `distinct_words` (numbers of words).
FILTERS: Mapping[str, str] = {
    "A": "words < 100",
    "B": "100 * distinct_words < 80 * words",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
REPEATED = "E"
COUNTS = ("texts", "good", "toxic")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                   filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """(id, part, digest, failed): bit k of `failed` is set if the text fails the k-th filter."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("all_words", F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"))
    texts = texts.withColumns({"words": F.size("all_words"), "distinct_words": F.size(F.array_distinct("all_words"))})
    bits = [f"if({rule}, {1 << k}, 0)" for k, rule in enumerate(filters.values())]
    return texts.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.expr(" + ".join(bits)).alias("failed"))


def failure_cells(failed: DataFrame, labels: DataFrame, repeated: int) -> DataFrame:
    """(part, failed, texts, good, toxic), with bit `repeated` set for all but the first of equal texts.

    Equal texts fail the same filters, so all are counted as repeated first; then the first one of each text
    moves to the cell without that bit. No group of copies ever meets in one place.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed.join(known, "id", "left").select(
        "digest", F.struct(F.isnull("id").alias("missing"), "id").alias("place"), "part", "failed",
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    one = F.lit(1).cast("long")
    per_text = rows.groupBy("digest", "part", "failed").agg(
        F.sum(one).alias("texts"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct("place", "good", "toxic")).alias("first"))
    repeats = per_text.groupBy("part", (F.col("failed") + repeated).alias("failed")).agg(*[F.sum(c).alias(c) for c in COUNTS])
    first = per_text.groupBy("digest", "failed").agg(F.min(F.struct("first", "part")).alias("f")).select(
        F.col("f.part").alias("part"), "failed", one.alias("texts"), "f.first.good", "f.first.toxic")
    moved = first.select("part", F.explode(F.array(
        F.struct("failed", "texts", "good", "toxic"),
        F.struct((F.col("failed") + repeated).alias("failed"), *[(-F.col(c)).alias(c) for c in COUNTS]))).alias("m")).select("part", "m.*")
    return repeats.unionByName(moved).groupBy("part", "failed").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def survivors(cells: np.ndarray) -> np.ndarray:
    """Per set of active filters, the sum of the cells that fail none of them; cells are numbered by what they fail."""
    n = len(cells)
    number, active = np.arange(n), 0
    failing, left = np.zeros(n, np.int64), cells.sum(0)
    out = np.zeros_like(cells)
    out[0] = left
    for step in range(1, n):
        switched = step & -step
        active ^= switched
        touched = (number & switched) > 0
        if active & switched:
            left = left - cells[touched & (failing == 0)].sum(0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            left = left + cells[touched & (failing == 0)].sum(0)
        out[active] = left
    return out


def _orders(names: str):
    """(part, cells) to one row per order of the filters and step."""
    everything, orders = (1 << len(names)) - 1, list(itertools.permutations(range(len(names))))
    before = np.array([[sum(1 << f for f in order[:k]) for k in range(len(names))] for order in orders]).ravel()
    filter_no = np.array(orders).ravel()
    bit = 1 << filter_no
    labels = pa.array(["".join(names[f] for f in order) for order in orders for _ in order])
    step = pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column(0), batch.column(1).to_pylist()):
                cells = np.zeros((everything + 1, len(COUNTS)), np.int64)
                for row in rows:
                    cells[row["failed"]] = [row[c] for c in COUNTS]
                left = survivors(cells)
                kept = left[before | bit]
                removed = left[before] - kept
                total = np.bincount(filter_no, removed[:, 0], len(names)).astype(np.int64)
                values = {
                    "kept": kept[:, 0], "removed": removed[:, 0],
                    "redundant": (left[0] - left[bit])[:, 0] - removed[:, 0],
                    "unique_fails": (left[everything ^ bit] - left[everything])[:, 0],
                    "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": total[filter_no]}
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, len(step)), labels, step, *map(pa.array, values.values())],
                    ["part", "filter_order", "step", *values])

    return run


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang", filters: Mapping[str, str] = FILTERS) -> DataFrame:
    """One row per part of `docs`, order of the filters and step in it, with what that step's filter does.

    `filters` maps one-letter names to conditions that a text fails by. One more, named E, fails texts that equal an
    earlier one anywhere in `docs`: in the order of ids, null ids last; of rows with equal id and text all but one.
    kept: texts left after the step; removed: texts it removes; redundant: texts that fail its filter but went before;
    unique_fails: texts that fail this filter alone; good_lost and toxic_lost: those removed that `labels` (doc_id,
    quality, toxic) call good or toxic; shapley: what the filter removes, summed over all orders.

    A null text is an empty one, a null part the part ''. An empty table has no parts. Other columns are ignored.
    Of repeated labels, any 1 counts.
    """
    names = "".join(filters) + REPEATED
    failed = stored(failed_filters(docs, id_col, text_col, part_col, filters), "failed-filters")
    cells = failure_cells(failed, labels, 1 << len(filters))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return parts.mapInArrow(_orders(names), f"part string, filter_order string, step int, {counts}")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the five filters over all documents, per language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
