import itertools
import random
import re

from loanlens.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, failed string, good int"


def brute_force(docs, labels):
    """Applies every order of the filters to the texts, one text after the other."""
    first, fails = {}, []
    for i, text, lang, *_ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {f for f, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first.setdefault(text, i) < i}.items() if bad}
        fails.append((lang or "", failed, *labels.get(i, (0, 0))))
    orders, out, shapley = ["".join(o) for o in itertools.permutations("ABCDE")], {}, {}
    for part in {f[0] for f in fails}:
        for order in orders:
            left = [f for f in fails if f[0] == part]
            everything = left
            for k, name in enumerate(order):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = [f for f in everything if name in f[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, order, k + 1] = (len(left), len(gone), len(failing) - len(gone), sum(f[1] == {name} for f in failing),
                                           sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def invented_texts(rng):
    """Made-up texts that fail filters in all combinations, copies across languages included."""
    texts = []
    for _ in range(160):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([3, 99, 100, 101, 150]))]
        words = words if rng.random() < 0.6 else [rng.choice(words[:3] + words[-60:]) for _ in words]
        text = " ".join(words) if rng.random() < 0.6 else "\t\n".join(words).upper()
        texts.append(text + rng.choice(["", "", "", " #", "|", " é😀", " x"]))
    return texts + [None, "", " ", " \r\x0b\x0c"] + rng.choices(texts, k=60)


def test_equals_running_every_order(spark):
    rng = random.Random(11)
    texts = invented_texts(rng)
    rng.shuffle(texts)
    docs = [(i * 3 - 50, t, rng.choice(["en", "de", "", None]), "clash", 1) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in docs if rng.random() < 0.7}
    df = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(spark.createDataFrame(docs, SCHEMA).repartition(5), df)
    want = brute_force(docs, labels)
    assert len(want) == 3 * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == want


def test_repeated_rows_and_missing_ids(spark):
    docs = [(1, "a", "x", "", 0), (1, "a", "x", "", 0), (None, "a", "x", "", 0), (None, "b", "x", "", 0)]
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = audit_filters(spark.createDataFrame(docs, SCHEMA), labels).where("filter_order = 'EABCD' and step < 3").orderBy("step").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(2, 2, 1), (0, 2, 1)]


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
