"""A bitmap index over rows with few distinct attribute values, and searches of many filters in it.

Rows are numbered, and each value of an attribute has one bit per row. A filter asks for some values of
some attributes: the bitmaps of an attribute's values are united, those of different attributes intersected. So a
filter reads the bitmaps of its own values, and rows come up only where they match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BITMAP = 32768


def numbered(rows: DataFrame, path: str, near: str) -> DataFrame:
    """`rows` with a number from 1 as `cell`, written to `path` so that the numbers stay as they are.

    Within a task, rows with close values of the column `near` get close numbers, so each of its values fills few bitmaps.
    """
    rows.sortWithinPartitions(near).withColumn("cell", F.monotonically_increasing_id() + 1).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def value_bitmaps(cells: DataFrame, date_col: str, attributes: tuple[str, ...]) -> DataFrame:
    """(attribute, value, day, bucket, bits): per value and run of 32,768 cells, which of them have the value.

    Days are found by their month, which is their `value`. Nulls have no bitmap, as no filter asks for them.
    """
    day = F.col(date_col).cast("date")
    values = [F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"), F.lit(None).cast("date").alias("day"))
              for a in attributes]
    dated = F.struct(F.lit(date_col).alias("attribute"), F.trunc(day, "month").cast("string").alias("value"), day.alias("day"))
    return (cells.select("cell", F.inline(F.array(dated, *values))).where("value is not null")
            .groupBy("attribute", "value", "day", F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))


def matching_cells(filters: DataFrame, index: DataFrame, date_col: str, attributes: Mapping[str, str]) -> DataFrame:
    """(request_id, cell) for every filter and cell that it selects.

    `filters` has request_id, date_from, date_to and a list of wanted values per key of `attributes`, which names the
    list's attribute. An empty list asks for nothing; a null list or date matches no cell.
    """
    months = F.expr("if(date_from <= date_to, sequence(trunc(date_from, 'month'), date_to, interval 1 month), array())")
    wanted = [F.struct(F.lit(date_col).alias("attribute"), F.transform(months, lambda m: m.cast("string")).alias("values"))]
    wanted += [F.struct(F.lit(a).alias("attribute"), F.col(c).cast("array<string>").alias("values")) for c, a in attributes.items()]
    asked = F.lit(1) + sum(F.when(F.size(c) == 0, 0).otherwise(1) for c in attributes)
    asks = (filters.select("request_id", "date_from", "date_to", asked.alias("asked"), F.inline(F.array(*wanted)))
            .select("request_id", "date_from", "date_to", "asked", "attribute", F.explode("values").alias("value")))
    found = (asks.join(index, ["attribute", "value"]).where("day is null or day between date_from and date_to")
             .groupBy("request_id", "asked", "bucket", "attribute").agg(F.bitmap_or_agg("bits").alias("bits"))
             .groupBy("request_id", "asked", "bucket").agg(F.bitmap_and_agg("bits").alias("bits"), F.count("*").alias("met"))
             .where("met = asked"))
    # The set bits, byte by byte; bytes without any are passed over.
    filled = found.select("request_id", "bucket", F.expr(
        "filter(transform(sequence(0, length(bits) - 1), i -> struct(i, conv(hex(substring(bits, i + 1, 1)), 16, 10) as byte)), "
        "b -> b.byte <> '0')").alias("bytes")).select("request_id", "bucket", F.inline("bytes"))
    bit = F.explode(F.expr("filter(sequence(0, 7), b -> getbit(cast(byte as int), b) = 1)"))
    return filled.select("request_id", "bucket", "i", bit.alias("bit")).select(
        "request_id", F.expr(f"(bucket - 1) * {ROWS_PER_BITMAP} + 8 * i + bit + 1").alias("cell"))
