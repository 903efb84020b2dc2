import numpy as np
from pyspark.sql import functions as F

from loanlens.llm.quality_model import BAD, GOOD, estimate_accuracies, score_quality
from loanlens.session import read_table


def test_accuracies_are_recovered():
    rng = np.random.default_rng(3)
    truth, right = rng.random(40_000) < 0.7, np.array([0.95, 0.9, 0.8, 0.7])
    votes = np.where((rng.random((len(truth), 4)) < right) == truth[:, None], GOOD, BAD)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    given, good = estimate_accuracies(patterns, counts)
    assert np.abs(given[0, :, GOOD] - right).max() < 0.03 and np.abs(given[1, :, BAD] - right).max() < 0.03
    assert good[(patterns == GOOD).all(1)] > 0.95 and good[(patterns == BAD).all(1)] < 0.05


def test_agrees_with_labels_it_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    out = score_quality(read_table(spark, folder, "documents")).join(labels, "doc_id")
    rows = out.groupBy("quality").agg(F.avg(F.col("good").cast("int")).alias("good")).collect()
    share = {r.quality: r.good for r in rows}
    assert share[1] > 0.985 and share[0] < 0.1


def test_odd_rows(spark):
    assert score_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "a", 1.0), (3, "a", 1.0), (4, "plain words here", 1.0)],
                                 "doc_id long, text string, score double")
    out = sorted(map(tuple, score_quality(docs).select("doc_id", "good").collect()))
    assert out == [(1, False), (2, False), (3, True), (3, True), (4, True)]
