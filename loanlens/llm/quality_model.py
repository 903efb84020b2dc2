"""A quality classifier that learns from heuristics instead of labelled texts.

Several simple heuristics vote good, bad or nothing on every text. Expectation-maximisation over
the counts of vote patterns finds how far each heuristic can be trusted and how likely each
pattern is to mean a good text. A linear scorer over hashed character sequences then learns these
probabilities, so it also judges texts on which the heuristics are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.llm.words import Words, words
from loanlens.session import read_table

HASH_BITS = 14
GOOD, BAD, SILENT = 0, 1, 2

# Each heuristic: a measure from `measures`, the value up to which it votes good, and from which bad.
HEURISTICS = (
    ("symbols", 0.02, 0.1),
    ("exclamations", 0.02, 0.2),
    ("capitals", 0.1, 0.3),
    ("stutter", 0.02, 0.2),
    ("repetition", 0.5, 0.75),
    ("word_bytes", 8.0, 16.0),
    ("marks", 0.08, 0.12),
)


def _counts(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return (total[edges[1:]] - total[edges[:-1]]).astype(float)


def measures(w: Words, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Shares that the heuristics look at, one value per text; `offsets` are its bytes' limits."""
    n = np.maximum(np.diff(w.rows), 1).astype(float)
    byte = np.zeros(256, np.int64)
    for bit, chars in enumerate((b"#*$%&|<>", b"!", bytes(range(65, 91)), bytes(range(97, 123)),
                                  bytes(range(33, 65)) + bytes(range(91, 97)) + bytes(range(123, 127)))):
        byte[list(chars)] |= 1 << bit
    kind = byte[w.text]
    capitals = _counts(kind & 4 > 0, offsets)
    same = np.r_[False, w.hashes[1:] == w.hashes[:-1]]
    same[w.rows[:-1][w.rows[:-1] < len(same)]] = False
    text = np.repeat(np.arange(len(n)), np.diff(w.rows))
    order = np.lexsort((w.hashes, text))
    again = np.r_[False, (w.hashes[order][1:] == w.hashes[order][:-1]) & (text[1:] == text[:-1])]
    size = np.maximum(np.diff(offsets), 1)
    return {
        "symbols": _counts(kind & 1 > 0, offsets) / n,
        "exclamations": _counts(kind & 2 > 0, offsets) / n,
        "capitals": capitals / np.maximum(capitals + _counts(kind & 8 > 0, offsets), 1),
        "stutter": _counts(same, w.rows) / n,
        "repetition": _counts(again, w.rows) / n,
        "word_bytes": _counts(np.ones(len(w.text), bool), offsets) / n - 1,
        "marks": _counts(kind & 16 > 0, offsets) / size,
    }


def _offsets(w: Words, lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths[w.first:w.first + len(w.rows) - 1])]


def _lengths(column: pa.Array) -> np.ndarray:
    return pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, text, pattern): the votes as digits of base 3; null without words."""
    for batch in batches:
        lengths = _lengths(batch.column(1))
        for w in words(batch.column(1)):
            m = measures(w, _offsets(w, lengths))
            code = np.zeros(len(w.rows) - 1, np.int64)
            for name, good, bad in HEURISTICS:
                code = code * 3 + np.where(m[name] <= good, GOOD, np.where(m[name] >= bad, BAD, SILENT))
            rows = batch.slice(w.first, len(code))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(code, mask=np.diff(w.rows) == 0)], ["id", "text", "pattern"])


def pattern_votes(patterns: np.ndarray, voters: int) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(voters - 1, -1, -1) % 3


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns and their numbers of texts.

    Returns P(vote | class) as an array (class, voter, vote), class 0 being good, and each pattern's
    probability of being good. It starts from the belief that one bad vote outweighs the good ones.
    """
    good = np.where((votes == BAD).any(1), 0.1, 0.9)
    given = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        for c, weight in enumerate((good * counts, (1 - good) * counts)):
            for v in range(3):
                given[c, :, v] = (weight @ (votes == v) + 0.1) / (weight.sum() + 0.3)
        prior = np.clip(good @ counts / max(counts.sum(), 1), 1e-3, 1 - 1e-3)
        log = np.log([prior, 1 - prior])[:, None] + np.log(given[:, np.arange(votes.shape[1]), votes]).sum(2)
        last, good = good, 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(good - last).max(initial=0) < 1e-9:
            break
    return given, good


def hashed_places(text: np.ndarray) -> np.ndarray:
    """A hash bucket for every three consecutive bytes."""
    a = text.astype(np.uint32)
    if len(a) < 3:
        return np.zeros(0, np.uint32)
    gram = a[:-2] | a[1:-1] << np.uint32(8) | a[2:] << np.uint32(16)
    return (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


def measured_features(m: dict[str, np.ndarray]) -> np.ndarray:
    """The heuristics' measures as further features, cut off well past their bad end."""
    return np.stack([np.minimum(m[name], 2 * bad) for name, _, bad in HEURISTICS], 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, good) to (places, values, good): hashed sequences by their share, then the measures."""
    own = np.arange(len(HEURISTICS), dtype=np.int32) + (1 << HASH_BITS)
    for batch in batches:
        lengths = _lengths(batch.column(0))
        for w in words(batch.column(0)):
            edges = _offsets(w, lengths)
            extra, places, values = measured_features(measures(w, edges)), [], []
            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                place, n = np.unique(hashed_places(w.text[a:b]), return_counts=True)
                places.append(np.r_[place.astype(np.int32), own])
                values.append(np.r_[n / max(n.sum(), 1), extra[k]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64())),
                 batch.column(1).slice(w.first, len(places))], ["places", "values", "good"])


def _score(model):
    """(id, text) to (id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in batches:
            lengths = _lengths(batch.column(1))
            for w in words(batch.column(1)):
                edges = _offsets(w, lengths)
                total = np.zeros(len(w.text) + 3)
                if len(w.text) > 2:
                    np.cumsum(weights[hashed_places(w.text)], out=total[1:len(w.text) - 1])
                last = np.maximum(edges[1:] - 2, edges[:-1])
                raw = measured_features(measures(w, edges)) @ weights[1 << HASH_BITS:] + bias
                raw += (total[last] - total[edges[:-1]]) / np.maximum(last - edges[:-1], 1)
                score = np.where(np.diff(w.rows) > 0, 1 / (1 + np.exp(-np.clip(raw, -500, 500))), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.first, len(score)), pa.array(score)], ["id", "score"])

    return run


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = 8000) -> DataFrame:
    """(id, score, good) for every row: the probability of good quality, and whether it is 0.5 or more.

    Votes are counted over all texts. The scorer is fitted on a random sample of about `fit_rows`
    texts with the probabilities that their votes imply. Null texts and texts without words score 0. If
    all votes agree on one class there is nothing to learn, and each text has its class. Equal
    texts have equal scores; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    patterns = (source.mapInArrow(_vote, f"id {id_type}, text string, pattern bigint").where("pattern is not null")
                .groupBy("pattern").count().toPandas())
    votes = pattern_votes(patterns["pattern"].to_numpy(np.int64), len(HEURISTICS))
    _, good = estimate_accuracies(votes, patterns["count"].to_numpy(float))
    count = int(patterns["count"].sum())
    chance = F.create_map(*[F.lit(x) for pair in zip(patterns["pattern"].tolist(), good.tolist()) for x in pair]) if count else F.lit(None)
    if count and (good > 0.5).any() and (good < 0.5).any():
        sample = source.sample(min(1.0, fit_rows / count), seed=11)
        labelled = sample.mapInArrow(_vote, f"id {id_type}, text string, pattern bigint").where("pattern is not null")
        rows = labelled.select("text", chance[F.col("pattern")].alias("good")).mapInArrow(
            _features, "places array<int>, values array<double>, good double")
        vector = F.udf(lambda p, v: Vectors.sparse((1 << HASH_BITS) + len(HEURISTICS), p, v), VectorUDT())
        rows = stored(rows.select(vector("places", "values").alias("features"), "good"), "features")
        both = rows.select("features", F.lit(1.0).alias("label"), F.col("good").alias("weight")).unionByName(
            rows.select("features", F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))).where("weight > 0.001")
        fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(both)
        model = fitted.coefficients.toArray(), fitted.intercept
    else:
        model = np.zeros((1 << HASH_BITS) + len(HEURISTICS)), 30.0 if count and good[0] > 0.5 else -30.0
    return (source.mapInArrow(_score(spark.sparkContext.broadcast(model)), f"id {id_type}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).alias("good")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, and whether it counts as good."""
    return score_quality(read_table(spark, folder, "documents"))
