"""Hard negatives for contrastive training, by exact inner-product search in cover trees.

A hard negative is a row of another label that scores almost as high with the anchor as one of the anchor's
positives does. Candidates are read in runs of some thousand vectors, and each run becomes a cover tree: a node
is a ball around one of its vectors, and its children cover it with balls of at most half its radius. Every
vector gets one more component that brings all of them to the same length; distances between such
vectors and an anchor then tell their inner products, so a ball's radius bounds the scores of all that lies in
it. A search opens the most promising ball first, passes over balls outside its window of scores and
ends when no ball left can beat what it has. Only scores of single vectors are ever returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

LEAF = 32  # vectors up to which a ball isn't split
LARGEST = 1 << 62


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of equal width; shorter ones end in zeros."""
    values, size = column.flatten().to_numpy(zero_copy_only=False).astype(float), column.value_lengths().to_numpy()
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of `a` and those of `b`."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For every point, the place of a chosen point within `radius` of it; chosen ones lie further apart."""
    chosen, owner, step = np.zeros(0, np.int64), np.full(len(points), -1), 512
    for a in range(0, len(points), step):
        block = np.arange(a, min(a + step, len(points)))
        if len(chosen):
            far = _squares(points[block], points[chosen])
            near = far.argmin(1)
            inside = far[np.arange(len(block)), near] <= radius * radius
            owner[block[inside]] = chosen[near[inside]]
            block = block[~inside]
        close, new = _squares(points[block], points[block]) <= radius * radius, []
        for i, at in enumerate(block):
            if owner[at] < 0:
                reached = block[close[i] & (owner[block] < 0)]
                owner[reached] = owner[at] = at
                new.append(at)
        chosen = np.r_[chosen, np.array(new, np.int64)]
    return owner


class CoverTree:
    """Nodes in one row each, the children of a node together; a node without a ball is a single vector."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        norms = (vectors * vectors).sum(1)
        self.square = norms.max(initial=0)
        points = np.c_[vectors, np.sqrt(self.square - norms)]
        at, radius, self.begin, self.end = [0], [0.0], [0], [0]
        open_balls = [(0, np.arange(len(points)))]
        for node, members in open_balls:
            self.begin[node] = len(at)
            reach = np.sqrt(_squares(points[members], points[at[node]][None])).max(initial=0)
            if len(members) <= LEAF or not reach:
                groups = [members[i:i + 1] for i in range(len(members))]
            else:
                owner = cover(points[members], reach / 2)
                order = np.argsort(owner, kind="stable")
                groups = np.split(members[order], np.flatnonzero(np.diff(owner[order])) + 1)
                centres = members[np.unique(owner)]
            for i, group in enumerate(groups):
                centre = group[0] if len(group) == 1 else centres[i]
                if len(group) > 1:
                    open_balls.append((len(at), group))
                at.append(centre)
                # The slack covers rounding in the squared distances.
                radius.append(np.sqrt(_squares(points[group], points[centre][None]).max() + 1e-9 * self.square)
                              if len(group) > 1 else 0.0)
                self.begin.append(0)
                self.end.append(0)
            self.end[node] = len(at)
        self.vectors, self.ids, self.labels, self.radius = vectors[at], ids[at], labels[at], np.array(radius)

    def bounds(self, score: np.ndarray, ball: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner products in balls whose centres have `score` with a vector of length² `square`."""
        both = square + self.square
        away = np.sqrt(np.maximum(both - 2 * score, 0))
        slack = 1 + 1e-9 * both
        high = np.minimum(score + np.sqrt(square) * ball, (both - np.maximum(away - ball, 0) ** 2) / 2)
        low = np.maximum(score - np.sqrt(square) * ball, (both - (away + ball) ** 2) / 2)
        return low - slack, high + slack


@dataclass
class Search:
    """The best `count` (-score, id) among vectors with or without a label and scores in a window."""

    label: int
    same: bool
    count: int
    low: float = -np.inf
    high: float = np.inf
    best: list[tuple[int, int]] = field(default_factory=list)

    def least(self) -> float:
        return max(self.low, -self.best[-1][0]) if len(self.best) == self.count else self.low

    def take(self, score: np.ndarray, ids: np.ndarray) -> None:
        if len(score) > self.count:
            top = score >= np.partition(score, -self.count)[-self.count]
            score, ids = score[top], ids[top]
        found = zip((-np.clip(score, -LARGEST, LARGEST)).astype(np.int64).tolist(), ids.tolist())
        self.best = sorted([*self.best, *found])[:self.count]


def descend(tree: CoverTree, vector: np.ndarray, own: int, searches: list[Search], first: np.ndarray) -> None:
    """Brings the searches of one anchor up to date with a tree; `first` has its scores with the root's children."""
    square, scores = float(vector @ vector), {0: first}
    for s in searches:
        balls = [(-np.inf, 0)]
        while balls:
            bound, node = heapq.heappop(balls)
            if -bound < s.least():
                break
            children = slice(tree.begin[node], tree.end[node])
            if node not in scores:
                scores[node] = tree.vectors[children] @ vector
            score, ball = scores[node], tree.radius[children]
            hit = (score >= s.least()) & (score <= s.high) & (ball == 0)
            hit = np.flatnonzero(hit)
            ids, labels = tree.ids[children][hit], tree.labels[children][hit]
            wanted = ((labels == s.label) == s.same) & (ids != own)
            if wanted.any():
                s.take(score[hit][wanted], ids[wanted])
            inner = np.flatnonzero(ball)
            if len(inner):
                low, high = tree.bounds(score[inner], ball[inner], square)
                for i in np.flatnonzero((high >= s.least()) & (low <= s.high)):
                    heapq.heappush(balls, (-min(high[i], s.high), tree.begin[node] + int(inner[i])))


def _search(shared, tree_rows: int):
    """(id, label, vector) to (search, score, id): the best of a task's rows for every shared search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors, wanted, owner = shared.value
        searches = [Search(*w) for w in wanted]
        begin = np.searchsorted(owner, np.arange(len(own) + 1))
        held: list[pa.RecordBatch] = []

        def search_held() -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            points = matrix(rows.column("vector").combine_chunks())
            width = max(points.shape[1], vectors.shape[1])
            tree = CoverTree(widened(points, width), rows.column("id").to_numpy(), rows.column("label").to_numpy())
            top = tree.vectors[tree.begin[0]:tree.end[0]].T
            for a in range(0, len(own), 256):
                anchors = widened(vectors[a:a + 256], width)
                for i, first in enumerate(anchors @ top):
                    descend(tree, anchors[i], own[a + i], searches[begin[a + i]:begin[a + i + 1]], first)

        for batch in batches:
            for a in range(0, batch.num_rows, tree_rows):
                part = batch.slice(a, tree_rows)
                if held and sum(b.num_rows for b in held) + part.num_rows > tree_rows:
                    search_held()
                held.append(part)
        if held:
            search_held()
        found = [(k, -score, at) for k, s in enumerate(searches) for score, at in s.best]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["search", "score", "id"])

    return run


def _best(points: DataFrame, own: np.ndarray, vectors: np.ndarray, wanted: list[tuple], owner: np.ndarray,
          count: int, tree_rows: int) -> DataFrame:
    """(search, score, id, rank) over all points."""
    shared = points.sparkSession.sparkContext.broadcast((own, vectors, wanted, owner))
    found = points.mapInArrow(_search(shared, tree_rows), "search bigint, score bigint, id bigint")
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, count)
    return found.groupBy("search").agg(ranked.alias("b")).select("search", F.posexplode("b").alias("rank", "b")).select(
        "search", (-F.col("b.s")).alias("score"), "b.id", (F.col("rank") + 1).alias("rank"))


def mine_hard_negatives(rows: DataFrame, anchors: Column | str, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256, anchor_block: int = 32768,
                        tree_rows: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where `anchors` is true.

    Components are rounded down to 1/`scale`, so scores are whole numbers, exact below 2^53, and reruns agree. An
    anchor's positives are its `positives` best other rows of its label. Each gets the `negatives` best rows
    of other labels whose score is within `window`, in per cent of the positive's; a positive without any has no
    row. Ties go to the smaller id. Ids and labels are whole numbers.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. Of rows that
    share an id the one with the smallest label and vector counts. Shorter vectors count as ending in zeros.
    Other columns are ignored.

    Every anchor is compared with all rows, `anchor_block` anchors at a time: this bounds what the tasks hold in
    memory and what Spark's driver passes to them. Of equal vectors with one label only the smallest ids can be
    among the best, so large groups of copies are cut to those first.
    """
    floats = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("v"), F.expr(anchors).alias("anchor")
                         if isinstance(anchors, str) else anchors.alias("anchor"))
    sound = "id is not null and label is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    whole = floats.where(sound).withColumn("v", F.transform("v", lambda x: F.floor(x * scale)))
    one = whole.groupBy("id").agg(F.min(F.struct("label", F.col("v").alias("vector"), "anchor")).alias("r"))
    one = stored(one.select("id", "r.label", "r.vector", F.col("r.anchor").alias("anchor")), "vectors")
    place = F.row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    points = stored(one.select("id", "label", "vector", place.alias("place"))
                    .where(F.col("place") <= max(positives + 1, negatives)).drop("place"), "candidates")

    chosen = one.where("anchor")
    blocks, out = chosen.count() // anchor_block + 1, None
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        own, labels = part.column("id").to_numpy(), part.column("label").to_pylist()
        vectors = matrix(part.column("vector").combine_chunks())
        near = _best(points, own, vectors, [(x, True, positives) for x in labels], np.arange(len(own)),
                     positives, tree_rows).toArrow()
        order = np.argsort(near.column("search").to_numpy(), kind="stable")
        owner, score, positive = (near.column(c).to_numpy()[order] for c in ("search", "score", "id"))
        # Whole numbers from low to high per cent of the positive's score.
        limits = [(-(-window[0] * s // 100), window[1] * s // 100) for s in score.tolist()]
        wanted = [(labels[a], False, negatives, lo, hi) for a, (lo, hi) in zip(owner, limits)]
        pairs = points.sparkSession.createDataFrame(pa.table({
            "search": np.arange(len(owner)), "anchor_id": own[owner], "positive_id": positive, "positive_score": score}))
        found = stored(_best(points, own, vectors, wanted, owner, negatives, tree_rows).join(pairs, "search").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives")
        out = found if out is None else out.unionByName(found)
    return points.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    ) if out is None else out
