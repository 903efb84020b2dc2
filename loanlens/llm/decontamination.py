"""Benchmark decontamination: test items found in training texts, edited copies included.

A copy is judged by aligning it with the item by Smith-Waterman over words, which allows for changed, added and
missing words. A score that counts as a leak needs some number of matching words, so only so many of an item's words
can be missing. Its seeds are that many of its words and HITS more, those that the corpus holds least often: every
leak has at least HITS of them, however the edits fall, while few other texts do. Only around them is a text aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.llm.words import words
from loanlens.session import read_table

LEAST_ITEM = 3
HITS = 3
MATCH, MISMATCH, GAP = 2, 1, 1
FILTER_BITS = 22


class Seeds:
    """Numbers for words: `find` gives the places of known ones in an array of hashes."""

    def __init__(self, hashes: np.ndarray):
        self.known = np.unique(hashes)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.known >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        if not len(at):
            return at, at
        number = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[number] == hashes[at]
        return at[same], number[same]


def least_scores(length: np.ndarray, share: float, least_words: int) -> np.ndarray:
    """The alignment scores from which on copies of items of these lengths are leaks."""
    return MATCH * np.maximum(np.ceil(share * length), np.minimum(length, least_words)).astype(np.int64)


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of many pairs of word sequences at once."""
    n, height, width = len(items), max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((n, height), np.uint64), np.ones((n, width), np.uint64)
    for k, (x, y) in enumerate(zip(items, passages)):
        a[k, :len(x)], b[k, :len(y)] = x, y
    slope = GAP * np.arange(width, dtype=np.int32)
    row, best = np.zeros((n, width), np.int32), np.zeros(n, np.int32)
    for i in range(height):
        diagonal = np.zeros_like(row)
        diagonal[:, 1:] = row[:, :-1]
        row = np.maximum(diagonal + np.where(a[:, i, None] == b, MATCH, -MISMATCH), row - GAP)
        # A gap along the row: the best cell to the left, less the distance to it.
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + slope, 1) - slope, 0)
        best = np.maximum(best, row.max(1))
    return best


def _frequencies(seeds):
    """Texts to (seed, texts): in how many texts of the partition each word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = seeds.value
        total = np.zeros(len(own.known), np.int64)
        for batch in batches:
            for w in words(batch.column(0)):
                at, number = own.find(w.hashes)
                text = np.searchsorted(w.rows, at, "right")
                total += np.bincount(np.unique(text * len(total) + number) % len(total), minlength=len(total))
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["seed", "texts"])

    return run


def _matches(shared, share: float, least_words: int, id_type):
    """(id, text) to (id, item_id, score, first_word, last_word)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, of_seed, item_at, items, ids = shared.value
        first = np.searchsorted(of_seed, np.arange(len(seeds.known)))
        number_of = np.searchsorted(of_seed, np.arange(len(seeds.known)), "right") - first
        length = np.array([len(x) for x in items])
        need = least_scores(length, share, least_words)
        hits = np.minimum(HITS, need // MATCH)
        reach = MATCH * length - need  # all words that a leak can add or leave out
        for batch in batches:
            for w in words(batch.column(1)):
                at, number = seeds.find(w.hashes)
                # Each place of a seed once for every item that has it.
                times = number_of[number]
                entry = np.repeat(first[number], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                at = np.repeat(at, times)
                text = np.searchsorted(w.rows, at, "right") - 1
                item, offset = item_at[entry].T
                start = at - w.rows[text] - offset
                order = np.lexsort((start, item, text))
                text, item, start = text[order], item[order], start[order]
                # Keep seeds with enough others of the same item near them.
                one = np.arange(len(text))
                last = one + hits[item] - 1
                one, last = one[last < len(text)], last[last < len(text)]
                near = (text[last] == text[one]) & (item[last] == item[one]) & (start[last] - start[one] <= reach[item[one]])
                edge = np.bincount(one[near], minlength=len(text) + 1) - np.bincount(last[near] + 1, minlength=len(text) + 1)
                kept = np.cumsum(edge)[:-1] > 0
                text, item, start = text[kept], item[kept], start[kept]
                cut = np.r_[True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > reach[item[1:]])][:len(text)]
                begin = np.flatnonzero(cut)
                end = np.r_[begin[1:], len(text)][:len(begin)] - 1
                text, item = text[begin], item[begin]
                slack = reach[item]
                low = np.maximum(start[begin] - slack, 0) + w.rows[text]
                high = np.minimum(start[end] + length[item] + slack + w.rows[text], w.rows[text + 1])
                found = []
                # Passages of like size together, as many as keep the matrices small.
                order = np.lexsort((high - low, length[item]))
                k = 0
                while k < len(order):
                    step = order[k:k + 256]
                    cells = int((high - low)[step].max()) * len(step)
                    step = step[:max(1, len(step) * (1 << 20) // max(cells, 1 << 20))]
                    k += len(step)
                    a = [items[item[x]] for x in step]
                    b = [w.hashes[low[x]:high[x]] for x in step]
                    score = alignment_scores(a, b)
                    good = score >= need[item[step]]
                    found += [(text[x], item[x], s, low[x] - w.rows[text[x]], high[x] - w.rows[text[x]] - 1)
                              for x, s in zip(step[good], score[good])]
                if found:
                    t, i, s, lo, hi = map(np.array, zip(*found))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(w.first + t)), pa.array([ids[x] for x in i], id_type),
                        pa.array(s / (MATCH * length[i])), pa.array(lo), pa.array(hi),
                    ], ["id", "item_id", "score", "first_word", "last_word"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               share: float = 0.6, least_words: int = 8, block_words: int = 2_000_000) -> DataFrame:
    """(id, item_id, score, first_word, last_word) for every text that holds a test item.

    `items` has (item_id, text). The score is the alignment's share of a verbatim copy's; a leak has at
    least `share` of it and at least `least_words` matching words (all of a shorter item). The words
    `first_word` to `last_word` of the text enclose the best passage. Null texts, and items of under
    three words, match nothing; repeated texts and items each have their own rows.

    The items are held in memory by every task, `block_words` words at a time: a larger set is searched in
    several passes over the texts, each with its own block of items.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"id {source.schema['id'].dataType.simpleString()}, item_id {kind}, score double, first_word bigint, last_word bigint"
    items = items.select("item_id", "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // (4 * block_words) + 1
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        texts, rows = [], []
        for w in words(part.column("text").combine_chunks()) if part.num_rows else ():
            for i in range(len(w.rows) - 1):
                own = w.hashes[w.rows[i]:w.rows[i + 1]]
                if len(own) >= LEAST_ITEM:
                    texts.append(own)
                    rows.append(w.first + i)
        if not texts:
            continue
        length, all_words = np.array([len(x) for x in texts]), np.concatenate(texts)
        known = Seeds(all_words)
        counts = (source.select("text").mapInArrow(_frequencies(spark.sparkContext.broadcast(known)), "seed bigint, texts bigint")
                  .groupBy("seed").agg(F.sum("texts").alias("texts")).toArrow())
        often = np.zeros(len(known.known), np.int64)
        often[counts.column("seed").to_numpy()] = counts.column("texts").to_numpy()
        often = often[np.searchsorted(known.known, all_words)]
        # By item, its rarest words first: as many as a leak can lack, and those that it then must have.
        item = np.repeat(np.arange(len(texts)), length)
        order, begin = np.lexsort((often, item)), np.repeat(np.cumsum(length) - length, length)
        matches = least_scores(length, share, least_words) // MATCH
        keep = order[np.arange(len(order)) - begin < (length - matches + np.minimum(HITS, matches))[item]]
        seeds = Seeds(all_words[keep])
        of_seed = np.searchsorted(seeds.known, all_words[keep])
        order = np.argsort(of_seed, kind="stable")
        at = np.stack([item[keep], keep - begin[keep]], 1)[order]
        ids = part.column("item_id").to_pylist()
        shared = spark.sparkContext.broadcast((seeds, of_seed[order], at, texts, [ids[i] for i in rows]))
        found = source.mapInArrow(_matches(shared, share, least_words, part.schema.field("item_id").type), schema)
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = spark.createDataFrame([], schema)
    best = out.groupBy("id", "item_id").agg(F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("b"))
    return best.select(F.col("id").alias(id_col), "item_id", "b.score", (-F.col("b.col2")).alias("first_word"), "b.last_word")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the score and the passage."""
    return stored(find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")), "leaks")
