"""Records and fields of CSV files equal those of a reader that goes through the text character by character."""

import os
import random

import pytest
from pyspark.sql import functions as F

from loanlens.sources import landing
from loanlens.sources.csv_records import quotes_closed, read_records, split_fields
from loanlens.sources.schemas import LANDING_FIELDS


def scan(text):
    """(records with the number of their first line, whether quoted text is open at the end), by one pass."""
    records, record, inside, line, first = [], "", False, 1, 1
    for c in text:
        inside ^= c == '"'
        line += c == "\n"
        if c == "\n" and not inside:
            records.append((first, record))
            record, first = "", line
        else:
            record += c
    return [(n, r.removesuffix("\r")) for n, r in [*records, (first, record)] if r.removesuffix("\r")], inside


def fields(record):
    out, value, inside, i = [], "", False, 0
    while i < len(record):
        if record[i] == '"' and inside and record[i + 1:i + 2] == '"':
            value, i = value + '"', i + 1
        elif record[i] == '"':
            inside = not inside
        elif record[i] == "," and not inside:
            out, value = [*out, value], ""
        else:
            value += record[i]
        i += 1
    return [*out, value]


def made_up_file(rng, n):
    """Invented records with commas, quotes and line breaks in quoted fields, and quotes in the middle of fields."""
    cells = ["", "a", '""', '"b,c"', '"say ""no"", x"', '"two\nlines"', '"\r\n\n"', 'in"ner, quo"te', "é", "\x1f", '"\x1f1,\x1f0"', '""""', '","', "long text " * 9]
    return "".join(",".join(rng.choices(cells, k=rng.randint(1, 5))) + rng.choice(["\n", "\n", "\r\n", "\n\n"]) for _ in range(n))


def test_fields_of_any_record(spark):
    rng = random.Random(1)
    records = [r for _, r in scan(made_up_file(rng, 500))[0]] + ["", ",", '"', 'a,"b', '"a"""', "x"]
    df = spark.createDataFrame(list(enumerate(records)), "n int, record string")
    got = df.select("n", split_fields("record").alias("f"), quotes_closed("record").alias("closed")).collect()
    assert {r.n: r.closed for r in got} == {n: r.count('"') % 2 == 0 for n, r in enumerate(records)}
    assert {r.n: r.f for r in got if r.closed} == {n: fields(r) for n, r in enumerate(records) if r.count('"') % 2 == 0}


@pytest.fixture()
def small_blocks(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_files_in_many_blocks_read_like_one_text(spark, workdir, small_blocks):
    texts = {f"{workdir}/{name}": made_up_file(random.Random(name), n) for name, n in
             {"a b+c%.csv": 120, "one.csv": 1, "x[1].csv": 60}.items()}
    texts[f"{workdir}/no line end.csv"] = 'a\n"b\n\nc",d'
    for path, text in texts.items():
        with open(path, "w", newline="") as f:
            f.write(text)
    rows = read_records(spark, workdir)
    assert spark.read.option("lineSep", "\n").text(workdir).rdd.getNumPartitions() > 50
    want = {("file:" + path, n, record) for path, text in texts.items() for n, record in scan(text)[0]}
    assert {(r.path.replace("file://", "file:"), r.line_number, r.record) for r in rows.collect()} == want


def test_a_stray_quote_costs_one_record(spark, workdir, small_blocks):
    good = [f'{i},"x\ny"' for i in range(20)] + [str(i) for i in range(20, 60)]
    with open(f"{workdir}/f.csv", "w") as f:
        f.write("\n".join(good[:30] + ['30" pipe'] + good[30:]))
    assert sorted(r.record for r in read_records(spark, workdir).collect()) == sorted([*good, '30" pipe'])


def test_no_value_moves_to_another_column(spark, workdir):
    # Made-up records: quotes and commas inside fields, and one quote that nothing closes in the last field.
    os.mkdir(f"{workdir}/landing")
    rest = [""] * (len(LANDING_FIELDS) - 3)
    lines = [",".join(LANDING_FIELDS), ",".join(["1", 'ab"c,d"e', "500", *rest]), ",".join(["2", "m", *rest, 'open"'])]
    with open(f"{workdir}/landing/a b.csv", "w") as f:
        f.write("\n".join(lines))
    rows = landing.read_landing_csv(spark, f"{workdir}/landing", landing_root=workdir).orderBy("id").collect()
    assert [(r.id, r.member_id, r.loan_amnt, r._corrupt_record) for r in rows] == [
        ("1", "abc,de", "500", None), ("2", "m", None, lines[2])]
    listed = landing.landing_inventory(spark, workdir)
    assert {r._source_file for r in rows} == {r.path for r in listed.collect()} == {"landing/a b.csv"}
    assert listed.where(F.col("path").isin([r._source_file for r in rows])).count() == 1
