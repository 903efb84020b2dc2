import random

from loanlens.llm.jaccard_join import jaccard_join


def brute_force(rows, size=5, threshold=0.8):
    def shingle_set(text):
        w = (text or "").split()
        return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()

    sets = [shingle_set(t) for _, t in rows]
    links = [[j for j in range(len(rows)) if j != i and sets[i] and sets[j]
              and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in range(len(rows))]
    out = {}
    for i, (doc, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        out[doc] = (min(rows[j][0] for j in seen), len(links[i]))
    return out


def test_equals_brute_force(spark):
    # Invented words: copies, edited copies, a crowded group and a shared passage.
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = [None, "", " \t\n", "one", "one", "one two three", "one two  three\n", "é ü", "é ü"]
    common = text(40)
    for _ in range(30):
        base = text(rng.randint(30, 150))
        rows += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(3):
            edited = list(base)
            for _ in range(rng.randint(1, 3)):
                edited[rng.randrange(len(edited))] = "new"
            rows.append(" ".join(edited))
        rows.append(" ".join(common + text(60)))
    base = text(120)
    for _ in range(90):
        edited = list(base)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        rows.append(" ".join(edited))
    rows.append(" ".join(text(30_000)))
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, node int, run int")
    got = {r.doc_id: (r.class_id, r.n_links) for r in
           jaccard_join(docs.repartition(4), crowded=8, block=16).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    assert jaccard_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join(docs).collect())) == [(1, 1, 1), (1, 1, 1), (2, 2, 0)]
