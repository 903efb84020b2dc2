import hashlib
import random

from loanlens.llm.repeated_passages import LENGTH, remove_repeats


def plain(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            s = data[i:i + LENGTH]
            if s in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(s)
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(left).hexdigest())
    return out


def test_equals_brute_force(spark):
    # Invented text: copies, shared passages, repeats inside a text, zero bytes and wide characters.
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("ab é\0\n😀") for _ in range(n))
    passage, texts = text(150), [None, "", "a" * 99, "a" * 100, "a" * 3000, "\0" * 250]
    for _ in range(40):
        own = text(rng.randint(0, 400))
        texts += [own, own[:200] + rng.choice(["", passage, passage[20:120]]) + text(50) + passage[:rng.randint(0, 150)]]
        texts.append(own[:60] + "a" * rng.randint(40, 95) + own[:rng.randint(0, 60)])  # around one common core
    rows = [(i * 7 % 1009 - 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, doc string").repartition(6)
    # One range, many, more than there are sampled strings, and common cores.
    for limits in {}, {"range_bytes": 2000}, {"range_bytes": 40}, {"range_bytes": 2000, "common": 1}, {"range_bytes": 40, "common": 1}:
        got = remove_repeats(docs, **limits).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == plain(rows), limits
    assert remove_repeats(docs.where("false")).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    # Invented text: equal rows, one id with two texts, and rows without an id.
    rng = random.Random(13)
    a, b, c = ("".join(rng.choice("abcd ") for _ in range(300)) for _ in range(3))
    rows = [(5, a), (5, a), (3, b), (3, b[:150] + c), (None, c), (None, c), (None, None), (9, None), (4, a[100:] + b[:120])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = [(order[k][0], *v) for k, v in plain(list(enumerate(t for _, t in order))).items()]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
