import random

import corpus_pipeline


def test_stages_take_effect(spark, workdir):
    # Invented words: clean texts, one copy, one near copy, one spoilt text and one with a test item.
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    item = text(30)
    texts = [text(150) for _ in range(40)]
    near = texts[1].split()
    near[75] = "changed"
    texts += [texts[0], " ".join(near), texts[2].replace(" ", " | "), f"{text(80)} {item} {text(80)}", "", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, workdir)
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(40))
    assert left == [clean | {40, 41, 43}, clean | {43}, clean]
    out = corpus_pipeline.run(spark, workdir)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "shard_bytes"]
    assert {r.doc_id for r in out.collect()} <= clean and out.count() > 30


def test_stages_on_odd_rows(spark, workdir):
    # Made-up rows: empty fields, a repeated row and a column named like one that the sharding adds.
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    words = " ".join(f"word{i}" for i in range(80))
    rows = [(1, words, None, None, None), (1, words, None, None, None), (2, None, None, None, None), (3, "", "en", "", 0)]
    spark.createDataFrame([(None, None), (1, "")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), workdir).count() == 0, name
        out = stage(spark, docs.selectExpr("*", "1 as shard"), workdir)
        assert out.columns[:5] == docs.columns and 1 in {r.doc_id for r in out.collect()}, name
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs, workdir).count() == 3


def test_documents_without_an_id_stay(spark, workdir):
    # Invented words: clean texts without an id, a near copy of one, a copy of a text with an id, and a test item.
    rng = random.Random(10)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    item, clean = text(30), [text(150) for _ in range(6)]
    near = clean[0].split()
    near[75] = "changed"
    rows = [(7, clean[5]), *((None, t) for t in [*clean, " ".join(near), f"{text(80)} {item} {text(80)}"])]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    one = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, workdir)
    left = {(r.doc_id, r.text) for r in one.collect()}
    assert len(left) == 7 and {(7, clean[5]), *((None, t) for t in clean[1:5]), rows[-1]} < left
    kept = corpus_pipeline.drop_benchmark_leaks(spark, one, workdir)
    assert {(r.doc_id, r.text) for r in kept.collect()} == left - {rows[-1]}
    mixed = corpus_pipeline.mix_to_weights(spark, kept, workdir)
    assert mixed.columns == docs.columns and {(r.doc_id, r.text) for r in mixed.collect()} == left - {rows[-1]}
