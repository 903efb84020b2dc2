"""Scores texts by the difference of two language models' losses.

A target model is counted on texts of the wanted kind, a background model on the whole corpus; both
share one vocabulary. The mean difference of their losses per word says how much more a text
resembles the target than the corpus at large. A text's own words count in neither model when it is scored, so
texts of the target and others are judged alike.

Every word and every word pair is part of the models, so they grow with the corpus and no process holds
them whole. Texts are gathered in blocks. A block sends each of its distinct words and pairs once, as packed
arrays split by ranges of their hashes; one task per range adds up the counts of all blocks and answers each
block with the totals, by which the block's texts are scored. Frequent words weigh no more than rare
ones, and the number of ranges grows with the corpus, so that one range always fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.llm.words import mix, words
from loanlens.session import read_table

BLOCK_WORDS = 4_000_000
# Weights of the word pair, the single word and the even spread over the vocabulary.
PAIR, SINGLE, EVEN = 0.6, 0.39, 0.01
# Hashes keep 56 bits, which pack closer; the start of a text counts as a word with a hash of its own.
HASH_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
START = np.uint64(0x5851F42D4C957F00)
REQUESTS = "block bigint, part int, keys binary, wanted binary, everywhere binary"


def pack(values: np.ndarray) -> bytes:
    """Numbers of 64 bits, compressed with their first bytes together, then their second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64), dtype=np.uint64)


def _blocks(block_words: int):
    """(id, text, scored, wanted) to blocks of texts: their distinct words, and each text as numbers of these."""

    def block(held: list[tuple]) -> pa.RecordBatch:
        ids, scored, wanted, sizes, hashes = zip(*held)
        known, number = np.unique(np.concatenate(hashes) & HASH_BITS, return_inverse=True)
        ids, sizes, scored, wanted = pa.concat_arrays(ids), *map(np.concatenate, (sizes, scored, wanted))
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([int(sizes @ x)], pa.int64()) for x in (scored, wanted)),
            *(pa.array([x], pa.binary()) for x in (pack(scored + 2 * wanted), pack(sizes), pack_sorted(known), pack(number))),
        ], ["ids", "n_scored", "n_wanted", "flags", "sizes", "known", "numbers"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for w in words(batch.column(1)):
                rows = batch.slice(w.first, len(w.rows) - 1)
                flags = (rows.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (2, 3))
                held.append((rows.column(0), *flags, np.diff(w.rows), w.hashes))
                size += len(w.hashes) + len(rows)
                if size >= block_words:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    return run


class Block:
    """A block's texts as numbers of its distinct words; the last number stands for the start of a text."""

    def __init__(self, flags: bytes, sizes: bytes, known: bytes, numbers: bytes):
        flags, self.sizes = unpack(flags), unpack(sizes)
        self.scored, self.wanted = flags & 1 > 0, flags & 2 > 0
        self.hashes, self.number = np.r_[unpack_sorted(known), START], unpack(numbers)
        self.first = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]

    def find_pairs(self) -> None:
        """Sets each word's predecessor and pair, and the order of all words and pairs by their hashes."""
        self.before = np.r_[-1, self.number[:-1]][:len(self.number)]
        self.before[self.first] = len(self.hashes) - 1
        pairs = mix(mix(self.hashes)[self.before] + self.hashes[self.number]) & HASH_BITS
        pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.keys = np.r_[self.hashes, pairs]
        self.order = np.argsort(self.keys, kind="stable")

    def own(self, values: np.ndarray) -> np.ndarray:
        """For each word, how often its value stands in its own text."""
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        _, at, n = np.unique(text * (values.max(initial=0) + 1) + values, return_inverse=True, return_counts=True)
        return n[at]

    def counts(self, texts: np.ndarray, pairs: bool) -> np.ndarray:
        """How often each word, and each pair, stands in the chosen texts."""
        chosen = np.repeat(texts, self.sizes)
        single = np.bincount(self.number[chosen], minlength=len(self.hashes))
        if not pairs:
            return single
        single[-1] = (texts & (self.sizes > 0)).sum()
        return np.r_[single, np.bincount(self.pair[chosen], minlength=len(self.keys) - len(single))]


def _requests(parts: int, pairs: bool):
    """Blocks to their words, and with `pairs` also their pairs: a row for each range of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                block = Block(*packed)
                if pairs:
                    block.find_pairs()
                    keys, order = block.keys, block.order
                else:
                    keys, order = block.hashes, np.arange(len(block.hashes) - 1)
                keys = keys[order]
                wanted, everywhere = (block.counts(t, pairs)[order] for t in (block.wanted, block.scored))
                part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                cut = np.flatnonzero(np.diff(part, prepend=-1))
                spans = [slice(a, b) for a, b in zip(cut, np.r_[cut[1:], len(keys)].astype(int))]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(cut), pa.int64()), pa.array(part[cut]), pa.array([pack_sorted(keys[s]) for s in spans], pa.binary()),
                    *(pa.array([pack(n[s]) for s in spans], pa.binary()) for n in (wanted, everywhere)),
                ], ["block", "part", "keys", "wanted", "everywhere"])

    return run


def _totals(table: pa.Table) -> tuple[list[int], np.ndarray, list[np.ndarray]]:
    """Of one range: how many keys each row has, where each key is among the distinct ones, and their two totals."""
    keys = [unpack_sorted(k) for k in table.column("keys").to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(at, np.concatenate([unpack(n) for n in table.column(c).to_pylist()]), len(distinct)).astype(np.int64)
              for c in ("wanted", "everywhere")]
    return [len(k) for k in keys], at, totals


def _vocabulary(least: float):
    """One range of words to the number of known words, and how often others stand in either kind of text."""

    def run(table: pa.Table) -> pa.Table:
        _, _, (wanted, everywhere) = _totals(table)
        known = everywhere >= max(least, 1)
        return pa.table({"known": [int(known.sum())], "wanted": [int(wanted[~known].sum())], "everywhere": [int(everywhere[~known].sum())]})

    return run


def _answers(table: pa.Table) -> pa.Table:
    """One range's requests to the totals of the same words and pairs, in the same order."""
    sizes, at, totals = _totals(table)
    ends = np.cumsum(sizes)
    wanted, everywhere = ([pack(n[at[b - size:b]]) for size, b in zip(sizes, ends)] for n in totals)
    return pa.table({"block": table.column("block"), "part": table.column("part"),
                     "wanted": pa.array(wanted, pa.binary()), "everywhere": pa.array(everywhere, pa.binary())})


def _score(share: float, known_words: int, totals: tuple[int, int], unknown: tuple[int, int]):
    """A block and its answers to (id, n_words, target_loss, background_loss): mean losses per word."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(*(blocks.column(c)[0].as_py() for c in ("flags", "sizes", "known", "numbers")))
        block.find_pairs()
        answers = answers.sort_by("part")
        counts = []
        for column in ("wanted", "everywhere"):
            n = np.zeros(len(block.keys), np.int64)
            n[block.order] = np.concatenate([unpack(x) for x in answers.column(column).to_pylist()])
            counts.append(n)
        n_single = len(block.hashes)
        known = counts[1][:n_single] >= max(share * totals[1], 1)
        known[-1] = True
        both = known[block.before] & known[block.number]
        # A text is judged by what the others have: its own words and pairs are taken off the models that hold it.
        own_pair, own_single = block.own(block.pair), block.own(np.where(known[block.number], block.number, n_single))
        own_before = np.r_[1, own_single[:-1]][:len(own_single)]
        own_before[block.first] = 1
        means = []
        for n, total, other, holds in zip(counts, totals, unknown, (block.wanted, block.scored)):
            single, pair, held = np.where(known, n[:n_single], other), n[n_single:], np.repeat(holds, block.sizes)
            pair = np.maximum(np.where(pair >= share * total, pair, 0)[block.pair] - held * own_pair, 0) * both
            others = np.maximum(total - held * np.repeat(block.sizes, block.sizes), 1)
            loss = -np.log(PAIR * pair / np.maximum(single[block.before] - held * own_before, 1)
                           + SINGLE * (single[block.number] - held * own_single) / others + EVEN / (known_words + 1))
            ends = np.cumsum(block.sizes)
            sums = np.r_[0, np.cumsum(loss)]
            means.append((sums[ends] - sums[ends - block.sizes]) / np.maximum(block.sizes, 1))
        ids = blocks.column("ids").combine_chunks().flatten()
        out = pa.table([ids, pa.array(block.sizes), *(pa.array(m, mask=block.sizes == 0) for m in means)],
                       ["id", "n_words", "target_loss", "background_loss"])
        return out.filter(pa.array(block.scored))

    return run


def _differences(texts: DataFrame, share: float = 0.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Scores the `scored` rows of (id, text, scored, wanted), which are the background; the `wanted` ones are the target."""
    kind = texts.schema["id"].dataType.simpleString()
    blocks = stored(texts.mapInArrow(
        _blocks(block_words),
        f"ids array<{kind}>, n_scored bigint, n_wanted bigint, flags binary, sizes binary, known binary, numbers binary",
    ).withColumn("block", F.monotonically_increasing_id()), "blocks")
    packed = blocks.select("block", "flags", "sizes", "known", "numbers")
    none = F.lit(0)
    wanted, everywhere = blocks.agg(*(F.coalesce(F.sum(c), none) for c in ("n_wanted", "n_scored"))).first()
    parts = (wanted + everywhere) // block_words + 1
    known, *unknown = (packed.mapInArrow(_requests(parts, False), REQUESTS).groupBy("part")
                       .applyInArrow(_vocabulary(share * everywhere), "known bigint, wanted bigint, everywhere bigint")
                       .agg(*(F.coalesce(F.sum(c), none) for c in ("known", "wanted", "everywhere"))).first())
    answers = (packed.mapInArrow(_requests(parts, True), REQUESTS).groupBy("part")
               .applyInArrow(_answers, "block bigint, part int, wanted binary, everywhere binary"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_score(share, known, (wanted, everywhere), tuple(unknown)),
                          f"id {kind}, n_words bigint, target_loss double, background_loss double")
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))


def loss_differences(docs: DataFrame, target: DataFrame | str, id_col: str = "doc_id", text_col: str = "text",
                     share: float = 0.0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(id, n_words, target_loss, background_loss, score) for every row of `docs`.

    `target` holds wanted texts in its column `text_col`, or is a condition that says which of `docs` are wanted; all
    of `docs` is the background. The score is the
    background's loss less the target's, in nats per word: the higher, the closer to the target. Every word of
    the background and every pair counts, unless a `share` is given: then words that make up less of
    the background are one unknown word, and a pair below that share in a model falls back to its single
    words. Null texts and texts without words have null losses and a null score. Repeated rows count each time.

    A task works on about `block_words` words at a time.
    """
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("scored"), F.lit(False).alias("wanted"))
    if isinstance(target, str):
        chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("scored"),
                             F.coalesce(F.expr(target), F.lit(False)).alias("wanted"))
        return _differences(chosen, share, block_words).withColumnRenamed("id", id_col)
    wanted = target.select(F.lit(None).cast(scored.schema["id"].dataType).alias("id"), F.col(text_col).alias("text"),
                           F.lit(False).alias("scored"), F.lit(True).alias("wanted"))
    return _differences(scored.unionByName(wanted), share, block_words).withColumnRenamed("id", id_col)


def target_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document by its likeness to those labelled good and not toxic.

    The labels grow with the documents, so the two are joined by sorting, whatever their size.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("good")).distinct()
    texts = docs.join(good.hint("merge"), "doc_id", "left").select(
        F.col("doc_id").alias("id"), "text", F.lit(True).alias("scored"), F.coalesce("good", F.lit(False)).alias("wanted"))
    return _differences(texts).withColumnRenamed("id", "doc_id")
