"""CSV records and their fields by one rule for quotes, however large a file is.

A double quote opens or closes quoted text wherever it stands, so one number tells how to read any piece of
a file: how many quotes stand before it. Files are read as lines by many tasks. Every block of a file counts
its lines with an odd number of quotes, a running total over the blocks gives each block the number before it,
and each block then goes on counting by itself. Lines outside quoted text are records; the few that quoted text joins
are put together by the number of the quote that opened it, across borders of blocks too.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Stands for a comma between fields while a record is split; the same character in the data is marked.
_MARK = "\u001f"
_SPLIT, _KEPT = _MARK + "0", _MARK + "1"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def quotes_closed(record: Column | str) -> Column:
    """True if quoted text ends before the record does."""
    r = F.col(record) if isinstance(record, str) else record
    return (F.length(r) - F.length(_replace(r, '"', ""))) % 2 == 0


def split_fields(record: Column | str) -> Column:
    """The fields between the commas outside quoted text.

    Quotes are removed; two quotes in a row inside quoted text are one quote of the value. Pieces between quotes
    lie outside and inside quoted text in turn, so an empty piece outside is such a doubled quote.
    """
    r = F.col(record) if isinstance(record, str) else record
    pieces = F.split(_replace(r, _MARK, _KEPT), '"')

    def value(piece: Column, i: Column) -> Column:
        doubled = (piece == "") & (i > 0) & (i < F.size(pieces) - 1)
        return F.when(i % 2 == 1, piece).when(doubled, '"').otherwise(_replace(piece, ",", _SPLIT))

    fields = F.split(F.array_join(F.transform(pieces, value), ""), _SPLIT)
    restored = F.when(F.contains(r, F.lit(_MARK)), F.transform(fields, lambda f: _replace(f, _KEPT, _MARK))).otherwise(fields)
    return F.when(F.contains(r, F.lit('"')), restored).otherwise(F.split(r, ","))


def file_path() -> Column:
    """The path of the file that a row was read from, as the store lists it, with blanks and other characters unescaped."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def literal_path(path: str) -> str:
    """A path whose name may hold characters that would otherwise be read as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_records(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(path, line_number, record) of CSV files; quoted text may span lines, and large files are read in parallel.

    `line_number` is that of the record's first line, from 1. Lines end in a line feed, or a carriage return and one;
    line breaks inside quoted text are kept. Empty lines outside quoted text aren't records. If a file ends in quoted text
    that nothing closes, the lines from its quote on are taken as records of their own, so one stray quote costs one
    record and not the rest of the file.
    """
    line = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        file_path().alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), line.alias("line"), (~quotes_closed(line)).cast("long").alias("odd"))

    blocks = lines.groupBy("path", "block").agg(F.count("*").alias("lines"), F.sum("odd").alias("odds"))
    file = Window.partitionBy("path")
    before = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
                           F.coalesce(F.sum("odds").over(before), F.lit(0)).alias("odds_before"),
                           F.sum("odds").over(file).alias("odds_of_file"))

    in_block = Window.partitionBy("path", "block").orderBy("at")
    numbered = lines.join(blocks, ["path", "block"]).select(
        "path", "line", "odd", "odds_of_file", (F.col("lines_before") + F.row_number().over(in_block)).alias("line_number"),
        (F.col("odds_before") + F.sum("odd").over(in_block) - F.col("odd")).alias("opened"))
    never_closed = (F.col("odds_of_file") % 2 == 1) & (F.col("opened") + F.col("odd") == F.col("odds_of_file"))
    alone = never_closed & ((F.col("odd") == 1) | (F.col("opened") % 2 == 1)) | ((F.col("opened") % 2 == 0) & (F.col("odd") == 0))
    numbered = numbered.withColumn("alone", alone)

    single = numbered.where("alone").select("path", "line_number", F.col("line").alias("record"))
    joined = (numbered.where("not alone").groupBy("path", F.floor(F.col("opened") / 2).alias("quote"))
              .agg(F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("parts"))
              .select("path", F.col("parts")[0]["line_number"].alias("line_number"), F.array_join("parts.line", "\n").alias("record")))
    records = single.unionByName(joined).withColumn("record", F.regexp_replace("record", "\r$", ""))
    return records.where("record <> ''")
