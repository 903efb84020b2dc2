import random

from loanlens.llm.components import connected_components


def test_chains_stars_and_random_links(spark):
    rng = random.Random(7)
    star = [(1000, 1001 + k) for k in range(700)] + [(5000, 1001 + k) for k in range(700)]
    edges = star + [(k, k + 1) for k in range(100, 200)] + [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)] + [(7, 7)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        before = dict(root)
        for u, v in edges:
            if u != v:
                root[u] = root[v] = min(root[u], root[v])
        if root == before:
            break
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert len(got) == len(root) and dict(map(tuple, got)) == root
