"""Token counts of the documents in flat token files.

Such a file is nothing but token ids of a fixed width, with one id marking the end of each document; it has
no index and may be of any size. Files are read in blocks by byte range. Each block is searched for the
end marks on its own, and a running count of the marks before it numbers its documents, which joins the
parts of a document that lies across blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path that a URI names; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _segments(end_id: int, width: int):
    """(file, block, start, size) to (file, block, segment, tokens, ended): the parts between end marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = open_store(file)
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(size, start), f"<u{width}")
                ends = np.flatnonzero(ids == end_id)
                tokens = np.diff(np.r_[-1, ends, len(ids)]) - 1
                ended = np.arange(len(tokens)) < len(ends)
                if not tokens[-1]:
                    tokens, ended = tokens[:-1], ended[:-1]
                n = len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file] * n, pa.string()), pa.array(np.full(n, block)), pa.array(np.arange(n)), pa.array(tokens), pa.array(ended)],
                    ["file", "block", "segment", "tokens", "ended"])

    return run


def token_counts(spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = 16 << 20) -> DataFrame:
    """(file, document, n_tokens) for the token files in the folder `path`.

    Documents are numbered from 0 in each file; the end marks are not counted. Two marks in a row
    enclose an empty document, and tokens after a file's last mark are a document too. `width` is
    the bytes of an id, least significant first; an empty file has no documents. Where a file was cut inside an id, the
    bytes of that id are left out.
    """
    block_bytes -= block_bytes % width
    files = spark.read.format("binaryFile").load(path).select("path", F.expr(f"length - length % {width}").alias("length")).where("length > 0")
    blocks = files.withColumn("block", F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})"))).select(
        F.col("path").alias("file"), "block", (F.col("block") * block_bytes).alias("start"),
        F.expr(f"least({block_bytes}, length - block * {block_bytes})").alias("size"))
    found = blocks.repartition("file", "block").mapInArrow(
        _segments(end_id, width), "file string, block bigint, segment bigint, tokens bigint, ended boolean")
    marks = found.groupBy("file", "block").agg(F.count_if("ended").alias("marks"))
    before = F.sum("marks").over(Window.partitionBy("file").orderBy("block")) - F.col("marks")
    return (found.join(marks.select("file", "block", before.alias("before")), ["file", "block"])
            .groupBy("file", (F.col("before") + F.col("segment")).alias("document"))
            .agg(F.sum("tokens").alias("n_tokens")))
