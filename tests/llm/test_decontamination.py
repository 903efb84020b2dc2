import random

import numpy as np

from loanlens.llm.decontamination import GAP, MATCH, MISMATCH, alignment_scores, find_leaks


def plain_score(a, b):
    best, last = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, last[j] + (MATCH if x == y else -MISMATCH), last[j + 1] - GAP, row[j] - GAP))
        best, last = max(best, *row), row
    return best


def test_alignment_equals_plain_smith_waterman():
    rng = np.random.default_rng(1)
    a = [rng.integers(5, 12, rng.integers(1, 30)).astype(np.uint64) for _ in range(60)]
    b = [rng.integers(5, 12, rng.integers(1, 50)).astype(np.uint64) for _ in range(60)]
    assert alignment_scores(a, b).tolist() == [plain_score(x, y) for x, y in zip(a, b)]


def test_finds_copies_and_edited_copies_only(spark):
    # Invented words; every fifth text holds an item, changed in up to a fifth of its words.
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(rng.choice([30, 3000]))}" for _ in range(n)]
    items = [text(rng.randint(12, 40)) for _ in range(30)]
    rows, want = [(-1, None), (-2, ""), (-3, "w1")], set()
    for d in range(300):
        words = text(rng.randint(0, 400))
        if d % 5 == 0:
            i = rng.randrange(len(items))
            passage = list(items[i])
            for k in range(0, len(passage), rng.choice([6, 9, 99])):
                passage[k:k + 1] = rng.choice([["new"], [], ["two", "more"]])
            at = rng.randint(0, len(words))
            words[at:at] = passage
            want.add((d, i))
        rows.append((d, " ".join(words)))
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, item_id int")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "a b")], "item_id long, text string")
    got = find_leaks(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(0.6 <= r.score <= 1 and 0 <= r.first_word <= r.last_word for r in got)
    blocks = find_leaks(docs, table, block_words=200).collect()
    assert sorted(map(tuple, blocks)) == sorted(map(tuple, got))


def test_finds_copies_with_every_fourth_or_fifth_word_changed(spark):
    # Invented words, most of them common in the other texts; the changed ones stand nowhere else.
    rng = random.Random(9)
    text = lambda n: [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(n)]
    items = [text(rng.randint(15, 59)) for _ in range(40)]
    edited = {}
    for i, item in enumerate(items):
        for step in (4, 5):
            edited[i, step] = [f"new{i}-{k}" if k % step == step - 1 else w for k, w in enumerate(item)]
        edited[i, 2] = [x for k, w in enumerate(item) for x in ([w, f"more{k}"] if k % 2 else [w])]
        edited[i, 0] = [f"other{k}" if k in rng.sample(range(len(item)), len(item) // 4) else w for k, w in enumerate(item)]
    passages = [text(60) + x + text(60) for x in edited.values()] + [text(200) for _ in range(100)]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(passages)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    number = {w: k + 2 for k, w in enumerate({w for t in items + passages for w in t})}
    coded = lambda t: np.array([number[w] for w in t], np.uint64)
    want = set()
    for i, item in enumerate(items):
        scores = alignment_scores([coded(item)] * len(passages), [coded(t) for t in passages])
        want |= {(d, i) for d in np.flatnonzero(scores >= 2 * np.ceil(0.6 * len(item))).tolist()}
    assert len(want) >= 3 * len(items)
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, table).collect()} == want


def test_finds_a_copy_with_other_text_in_its_middle(spark):
    item = [f"w{k}" for k in range(40)]
    rows = [(n, " ".join(["before"] * 50 + item[:20] + [f"other{k}" for k in range(n)] + item[20:] + ["after"] * 50)) for n in (25, 32, 33)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {25: 55 / 80, 32: 48 / 80}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).count() == 0
    assert find_leaks(docs.where("false"), none.unionByName(docs.toDF("item_id", "text"))).count() == 0
    assert find_leaks(docs, docs.toDF("item_id", "text")).count() == 1
