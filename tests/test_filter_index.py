import datetime as dt
import random

from pyspark.sql import functions as F

from loanlens.operators import filter_index
from loanlens.operators.audit import out_of_order_loads

D = dt.date


def test_equals_a_comparison_of_every_row_with_every_filter(spark, workdir):
    rng = random.Random(5)
    grades, years = ["A", "B", "C", None], [2015, 2016, None]
    rows = [(k, D(2015, rng.randint(1, 12), rng.choice([1, 1, 15])), rng.choice(grades), rng.choice(years)) for k in range(500)]
    rows.append((500, None, "A", 2015))
    filters = [(k, D(2015, rng.randint(1, 12), rng.randint(1, 28)), D(2015, rng.randint(1, 12), rng.randint(1, 28)),
                rng.sample(["A", "B", "none", None], rng.randint(0, 3)), rng.sample([2015, 2016], rng.randint(0, 2))) for k in range(60)]
    filters += [(60, D(1, 1, 1), D(9999, 12, 31), ["A", "A"], []), (61, None, D(2016, 1, 1), [], []),
                (62, D(2015, 1, 1), D(2016, 1, 1), None, []), (63, D(2015, 6, 15), D(2015, 6, 15), [], [])]
    cells = filter_index.numbered(spark.createDataFrame(rows, "row long, day date, grade string, year int"), f"{workdir}/cells", "day")
    index = filter_index.value_bitmaps(cells, "day", ("grade", "year"))
    requests = spark.createDataFrame(filters, "request_id long, date_from date, date_to date, grades array<string>, years array<int>")
    found = filter_index.matching_cells(requests, index, "day", {"grades": "grade", "years": "year"})
    got = sorted(map(tuple, found.join(cells, "cell").select("request_id", "row").collect()))
    asks = lambda wanted, value: wanted is not None and (not wanted or (value is not None and value in wanted))
    assert got == sorted((f, k) for f, a, b, g, y in filters for k, day, grade, year in rows
                         if a and b and day and a <= day <= b and asks(g, grade) and asks(y, year))


def test_rows_of_several_bitmaps(spark, workdir):
    rows = spark.range(100_000).select(F.lit(D(2016, 1, 1)).alias("day"), (F.col("id") % 1000).cast("string").alias("grade"))
    cells = filter_index.numbered(rows, f"{workdir}/cells", "day")
    requests = spark.createDataFrame([(1, D(2016, 1, 1), D(2016, 1, 1), ["7", "8"])],
                                     "request_id long, date_from date, date_to date, grades array<string>")
    found = filter_index.matching_cells(requests, filter_index.value_bitmaps(cells, "day", ("grade",)), "day", {"grades": "grade"})
    assert {tuple(r) for r in found.join(cells, "cell").groupBy("grade").count().collect()} == {("7", 100), ("8", 100)}


def test_out_of_order_loads_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    for n in (0, 1, 2, 37):
        times = {f"f{k:03d}.csv": dt.datetime(2020, 1, rng.randint(1, 9)) for k in range(n)}
        rows = [(f, t + dt.timedelta(days=d)) for f, t in times.items() for d in (0, 3)] + [(None, dt.datetime(2030, 1, 1)), ("a", None)]
        got = out_of_order_loads(spark.createDataFrame(rows, "_source_file string, _loaded_at timestamp_ntz")).collect()
        later = {f: sum(g < f and u > t for g, u in times.items()) for f, t in times.items()}
        assert {r.source_file: (r.loaded_at, r.later_files) for r in got} == {f: (times[f], k) for f, k in later.items() if k}
