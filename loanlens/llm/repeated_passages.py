"""Removes passages that already stand earlier in the corpus, found by a distributed merge sort.

Every string of LENGTH bytes has an anchor: its CORE bytes with the smallest hash. Equal strings have equal
anchors at the same distance, so it is enough to sort the suffixes that begin at anchors, about one in forty, and
carry along the few bytes before them. Tasks sort the suffixes of some texts and send them on as front-coded
runs: each entry holds only what differs from the one before. The runs of one range meet in one task, where a
loser tree merges them. It remembers how long a prefix each waiting entry shares with the last winner, so it
never compares a known prefix again, and the shared prefixes show which strings are equal.

A core that stands in very many places would fill one task. The strings around such cores are sorted one by
one instead, and spread over the ranges by their whole length.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.llm.words import mix, prefix_hashes, range_hashes, utf8
from loanlens.session import read_table

LENGTH = 100
CORE = 24
BEFORE = LENGTH - CORE
RANGE_BYTES = 8_000_000
SLICE_BYTES = 1 << 20
RUN_SLICES = 4
SAMPLE = 50_000
COMMON = 200_000
RUN_COLUMNS = ["part", "shared", "strings", "docs", "at", "near", "far"]
RUNS = "part int, shared binary, strings binary, docs binary, at binary, near binary, far binary"


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """(run, index, prefix shared with the entry before) in sorted order.

    A run holds for each entry the length of the prefix shared with its predecessor, and the whole string.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    end = -1  # stands for a run that is used up
    shared = [runs[r][0][0] if r < len(runs) and runs[r][0] else end for r in range(size)]
    head = [runs[r][1][0] if shared[r] != end else b"" for r in range(size)]
    at = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix is then the one with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] == end or head[a] == head[b]:
            shared[b] = end if shared[a] == end else LENGTH
            return a, b
        x, y, k = head[a], head[b], shared[a]
        while x[k] == y[k]:
            k += 1
        win, lose = (a, b) if x[k] < y[k] else (b, a)
        shared[lose] = k
        return win, lose

    losers, row = [0] * size, list(range(size))
    level = size
    while level > 1:
        level //= 2
        pairs = [play(row[2 * i], row[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [lose for _, lose in pairs]
        row = [win for win, _ in pairs]
    best = row[0]
    while shared[best] != end:
        yield best, at[best], shared[best]
        at[best] += 1
        prefix, strings = runs[best]
        if at[best] < len(prefix):
            shared[best], head[best] = prefix[at[best]], strings[at[best]]
        else:
            shared[best] = end
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


class Suffixes:
    """Suffixes that begin at anchors, each with the strings it stands for.

    `right` holds LENGTH bytes from the anchor on, `left` the bytes before it, nearest first. The strings
    begin `near` to `far` bytes before the anchor; bytes outside them are 0. `at` is the anchor's place in its text.
    """

    def __init__(self, right, left, docs, at, near, far):
        self.right, self.left, self.docs, self.at, self.near, self.far = right, left, docs, at, near, far

    def __len__(self) -> int:
        return len(self.at)

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(*(c[rows] for c in (self.right, self.left, self.docs, self.at, self.near, self.far)))

    @staticmethod
    def joined(some: Iterable[Suffixes]) -> Suffixes:
        return Suffixes(*map(np.concatenate, zip(*((s.right, s.left, s.docs, s.at, s.near, s.far) for s in some))))

    def sorted(self) -> Suffixes:
        return self.take(np.argsort(_strings(self.right), kind="stable"))


def _strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _shared(rows: np.ndarray) -> np.ndarray:
    """How many bytes each of the sorted rows shares with the one before."""
    differs = rows[1:] != rows[:-1]
    return np.r_[0, np.where(differs.any(1), differs.argmax(1), rows.shape[1])][:len(rows)].astype(np.uint8)


def _suffixes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> Iterator[Suffixes]:
    """The anchored suffixes of all rows, for SLICE_BYTES of string starts at a time."""
    for begin in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, SLICE_BYTES):
        text = data[begin:min(begin + SLICE_BYTES + LENGTH - 1, int(offsets[-1]))]
        places = np.arange(len(text) - CORE + 1, dtype=np.int32)
        hashes = range_hashes(prefix_hashes(text), places, places + CORE)
        best, width = places, 1
        while width <= BEFORE:  # the leftmost smallest hash of `width` places, doubled up to BEFORE + 1
            step = min(width, BEFORE + 1 - width)
            a, b = best[:-step], best[step:]
            best, width = np.where(hashes[a] <= hashes[b], a, b), width + step
        ends = np.clip(offsets - begin, 0, len(best))
        rows = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(ends))
        starts = np.flatnonzero(np.arange(begin + LENGTH, begin + LENGTH + len(best)) <= offsets[rows + 1])
        if not len(starts):
            continue
        anchors, rows = best[starts], rows[starts]
        first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])
        last = np.r_[first[1:], len(starts)] - 1
        at, rows = anchors[first].astype(np.int64), rows[first]
        near, far = at - starts[last], at - starts[first]
        padded = np.r_[np.zeros(BEFORE, np.uint8), text, np.zeros(LENGTH, np.uint8)]
        right = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[at + BEFORE]
        left = np.lib.stride_tricks.sliding_window_view(padded, BEFORE)[at][:, ::-1]
        yield Suffixes(np.where(np.arange(LENGTH) < LENGTH - near[:, None], right, 0).astype(np.uint8),
                       np.where(np.arange(BEFORE) < far[:, None], left, 0).astype(np.uint8),
                       ids[rows], begin + at - offsets[rows], near.astype(np.uint8), far.astype(np.uint8))


def _repeats(found: Suffixes, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix, distance) of each string that stands earlier among these sorted suffixes."""
    near_equal = shared >= CORE
    rows = np.flatnonzero(near_equal | np.r_[near_equal[1:], False])
    if not len(rows):
        return rows, rows
    some, shared = found.take(rows), shared[rows].astype(np.int16)
    by_left = np.argsort(_strings(some.left), kind="stable")
    shared_left, left_rank = _shared(some.left[by_left]), np.empty(len(rows), np.int64)
    left_rank[by_left] = np.arange(len(rows))
    order = np.lexsort((some.at, some.docs))
    near, far = some.near[order], some.far[order]
    which, distance = [], []
    for d in range(BEFORE + 1):
        valid = order[(near <= d) & (d <= far)]
        right_class, left_class = np.cumsum(shared < LENGTH - d), np.cumsum(shared_left < d)
        _, first = np.unique(right_class[valid] * (len(rows) + 1) + left_class[left_rank[valid]], return_index=True)
        again = np.delete(valid, first)
        which.append(rows[again])
        distance.append(np.full(len(again), d))
    return np.concatenate(which), np.concatenate(distance)


def _stretches(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, first, last) of the unbroken stretches of string starts."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    new = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)][:len(docs)]
    return docs[new], starts[new], starts[np.r_[new[1:], True][:len(docs)]]


def _split(rows: np.ndarray, parts: np.ndarray, split: int) -> np.ndarray:
    """Each part as `split` ones, by a hash of the rows' bytes; equal rows stay together."""
    if split == 1:
        return parts
    hashes = np.zeros(len(rows), np.uint64)
    for column in np.ascontiguousarray(rows[:, :rows.shape[1] // 8 * 8]).view(np.uint64).T:
        hashes = mix(hashes + column)
    return parts * split + (hashes % np.uint64(split)).astype(np.int64)


def _run(found: Suffixes, parts: np.ndarray) -> Iterator[tuple]:
    """One front-coded row for each part of the sorted suffixes."""
    order = np.argsort(parts, kind="stable")
    found, parts = found.take(order), parts[order]
    cuts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(parts) else []
    for x, y in zip(cuts, np.r_[cuts[1:], len(parts)].astype(int)):
        some = found.take(slice(x, y))
        shared = _shared(some.right)
        tails = some.right[np.arange(LENGTH) >= shared[:, None]]
        pack = lambda *columns: zstandard.compress(b"".join(c.tobytes() for c in columns), 6)
        yield (int(parts[x]), shared.tobytes(), pack(tails, some.left[:, ::-1]), pack(some.docs), pack(some.at), some.near.tobytes(), some.far.tobytes())


def _sorted_runs(plan):
    """(id, text) to front-coded runs, and to the stretches repeated inside a run (without strings)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders, common, split = plan.value
        whole, cores = np.array(borders, f"S{LENGTH}"), np.unique(np.array([b[:CORE] for b in borders], f"S{CORE}"))
        common = np.array(common, f"S{CORE}")
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for some in batched(_suffixes(data, offsets, batch.column(0).to_numpy()), RUN_SLICES):
                found = Suffixes.joined(some).sorted()
                which, distance = _repeats(found, _shared(found.right))
                docs, first, last = _stretches(found.docs[which], found.at[which] - distance)
                known = np.bincount(which, minlength=len(found)) > found.far.astype(int) - found.near
                found = found.take(~known)
                core = _strings(found.right[:, :CORE])
                often = np.isin(core, common)
                rest = found.take(~often)
                out = list(_run(rest, _split(rest.right[:, :CORE], np.searchsorted(cores, core[~often], "right"), split)))
                out += _run(*_one_by_one(found.take(often), whole, split))
                if len(docs):
                    out.append((int(docs[0] % ((len(cores) + 1) * split)), None, None, docs.tobytes(), first.tobytes(), last.tobytes(), None))
                if out:
                    kinds = (pa.int32(), *[pa.binary()] * 6)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], RUN_COLUMNS)

    return run


def _one_by_one(found: Suffixes, borders: np.ndarray, split: int) -> tuple[Suffixes, np.ndarray]:
    """Every string as a suffix of its own, each text of it once, with its part (below 0)."""
    sizes = found.far.astype(np.int64) - found.near + 1
    rows = np.repeat(np.arange(len(found)), sizes)
    back = found.far[rows] - (np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    text = np.concatenate([found.left[:, ::-1], found.right], axis=1)
    right = text[rows[:, None], (BEFORE - back)[:, None] + np.arange(LENGTH)]
    none = np.zeros(len(rows), np.uint8)
    order = np.lexsort((found.at[rows] - back, found.docs[rows]))
    alone = Suffixes(right, np.zeros((len(rows), BEFORE), np.uint8), found.docs[rows], found.at[rows] - back, none, none).take(order).sorted()
    alone = alone.take(_shared(alone.right) < LENGTH)
    return alone, -1 - _split(alone.right, np.searchsorted(borders, _strings(alone.right), "right"), split)


def _merge(table: pa.Table) -> pa.Table:
    """All runs of one range to the stretches of string starts that stand earlier in the corpus."""
    runs, columns, done = [], [], []
    for shared, strings, docs, at, near, far in zip(*(table.column(c).to_pylist() for c in RUN_COLUMNS[1:])):
        if strings is None:
            done.append([np.frombuffer(c, np.int64) for c in (docs, at, near)])
            continue
        strings, x, last, right = zstandard.decompress(strings), 0, b"", []
        for k in shared:
            last = last[:k] + strings[x:x + LENGTH - k]
            x += LENGTH - k
            right.append(last)
        runs.append((list(shared), right))
        columns.append((np.frombuffer(b"".join(right), np.uint8).reshape(-1, LENGTH), np.frombuffer(strings, np.uint8, offset=x).reshape(-1, BEFORE)[:, ::-1],
                        np.frombuffer(zstandard.decompress(docs), np.int64), np.frombuffer(zstandard.decompress(at), np.int64),
                        np.frombuffer(near, np.uint8), np.frombuffer(far, np.uint8)))
    if runs:
        begins = np.cumsum([0] + [len(r[0]) for r in runs]).tolist()
        merged = np.fromiter((x for run, index, shared in merge_runs(runs) for x in (begins[run] + index, shared)), np.int64).reshape(-1, 2)
        found = Suffixes(*(np.concatenate(c) for c in zip(*columns))).take(merged[:, 0])
        which, distance = _repeats(found, merged[:, 1])
        done.append(_stretches(found.docs[which], found.at[which] - distance))
    return pa.table(dict(zip(("doc", "first", "last"), (pa.array(np.concatenate(c), pa.int64()) for c in zip(*done)))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, stretches) to the sizes and the text that is left."""
    for batch in batches:
        out = []
        for text, stretches in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = np.frombuffer((text or "").encode(), np.uint8)
            edge = np.zeros(len(text) + 1, np.int64)
            for s in stretches or ():
                edge[s["first"]] += 1
                edge[s["last"] + LENGTH] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            left = text[~gone].tobytes()
            out.append((len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum()), hashlib.sha256(left).hexdigest(), left))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 5, kinds))],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _plan(source: DataFrame, range_bytes: int, common: int) -> tuple[list[bytes], list[bytes], int]:
    """Borders of the ranges and the cores that stand in over `common` places, from about SAMPLE strings.

    The last number says in how many parts each range is split once more, by a hash of the cores: the sample is
    bounded, but the ranges must go on growing in number, not in size. The sample only spreads the work; which strings repeat doesn't depend on it.
    """
    total = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    step = max(1009, total // SAMPLE)
    places = (source.withColumn("place", F.expr(f"pmod(xxhash64(id), {step})")).where("place < octet_length(text)")
              .select(F.expr(f"transform(sequence(place, greatest(place, octet_length(text) - 1), {step}), i -> substring(encode(text, 'utf-8'), int(i) + 1, {LENGTH}))").alias("s")))
    strings = sorted(bytes(r.s) for r in places.select(F.explode("s").alias("s")).where(f"octet_length(s) = {LENGTH}").toLocalIterator())
    parts = total // range_bytes + 1
    borders = sorted({strings[k * len(strings) // parts] for k in range(1, parts)}) if strings else []
    counts = Counter(s[:CORE] for s in strings)
    return borders, [c for c, n in counts.items() if n > 1 and n * step > common], max(1, parts // (len(borders) + 1))


def _keyed(source: DataFrame) -> DataFrame:
    """(id, text, key): distinct numbers in the order of the texts, which are the ids if these are filled and distinct."""
    if source.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return source.withColumn("key", F.col("id"))
    return stored(source.orderBy(F.asc_nulls_last("id"), "text").withColumn("key", F.monotonically_increasing_id()), "keyed-texts")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   range_bytes: int = RANGE_BYTES, common: int = COMMON) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of `docs`.

    A byte goes if a string of LENGTH bytes around it also starts earlier: in a text with a smaller id, or before it
    in the same text. All strings are judged on the whole input. `kept` is what is left as bytes, as a cut may
    fall inside a character. Ids are whole numbers; a null text is empty, and shorter texts stay whole. Rows with the same
    id follow each other in the order of their texts, those without an id come last, and of equal rows one is the first.

    One task merges the suffixes of about `range_bytes` of text. Strings around a core that stands in more than
    `common` places are sorted one by one.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    source = _keyed(source)
    texts = source.select(F.col("key").alias("id"), "text")
    plan = spark.sparkContext.broadcast(_plan(texts, range_bytes, common))
    merged = texts.mapInArrow(_sorted_runs(plan), RUNS).groupBy("part").applyInArrow(_merge, "doc bigint, first bigint, last bigint")
    marks = merged.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
    return (source.join(marks, F.col("key") == F.col("doc"), "left").select("id", "text", "stretches")
            .mapInArrow(_cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier text, in how many runs, and the digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
