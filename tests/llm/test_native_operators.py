import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanlens.llm import quality_rules, sharding, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = list(zip(words, words[1:], words[2:]))
    seen = Counter(grams)
    covered = {k for i, g in enumerate(grams) if seen[g] > 1 for k in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\r\n\x0b\x0c", "a", "a b", "a b c", "a a a a", "x y z é😀 #*|",
             "a b c a b c d", "l\nl\n\n \n\nl \nl", "a b c d " * 3000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "#", "\n"]) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.quality_verdicts(df.withColumn("n_words", F.lit("clash"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_verdict_does_not_depend_on_the_order(spark):
    # Invented words, some texts spoilt in one way each.
    rng = random.Random(2)
    clean = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(20)]
    bad = [clean[0].upper(), clean[1].replace(" ", "!! "), clean[2].replace(" ", " | "),
           " ".join(w + " " + w for w in clean[3].split()), "\n".join(clean[4:6] + ["a"] * 9)]
    df = spark.createDataFrame(list(enumerate(clean + bad)), "doc_id long, text string")
    measured = quality_rules.text_measures(df)
    names = list(quality_rules.RULES)
    for order in (names, names[::-1]):
        rejected = {r.doc_id for r in measured.where(quality_rules.cascade(order)).select("doc_id").collect()}
        assert rejected == set(range(20, 25))
    assert sorted(quality_rules.cascade_order(df)) == sorted(names)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality_rules.quality_verdicts(empty).count() == 0
    assert sharding.assign_shards(empty, 100).count() == 0
    sized = source_mix.sized_documents(empty)
    assert source_mix.mix_sources(sized, source_mix.weighted_sources(sized)).count() == 0


def targets(sizes):
    """Shares by weight; whoever is above three times its size stops there, until nobody is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in rest))
        above = [s for s in rest if weight[s] * level > 3 * sizes[s]]
        if not above:
            return fixed | {s: weight[s] * level for s in rest}
        fixed |= {s: 3 * sizes[s] for s in above}


@pytest.mark.parametrize("block", [7, 500])
def test_mix_reaches_its_targets(spark, block):
    rng = random.Random(4)
    rows = [(i, rng.choice(["b", "a", None, "Z", "é"]) if i % 3 else "big", rng.choice([0, 1, 5, 40, 900])) for i in range(900)]
    rows += [(1000, "tiny", 1), (1001, "none", 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sources = source_mix.weighted_sources(sized)
    size = defaultdict(int)
    for _, s, n in rows:
        size[s] += n
    want = targets(size)
    assert {r.source: pytest.approx(r.target) for r in sources.collect()} == want
    pieces = source_mix.mix_sources(sized, sources, block).collect()
    own = {d: (s, n) for d, s, n in rows}
    taken, by_source = Counter(), Counter()
    for p in pieces:
        assert 0 < p.n_words <= min(block, own[p.doc_id][1]) and 0 <= p.first_word
        taken[p.doc_id] += p.n_words
        by_source[own[p.doc_id][0]] += p.n_words
    assert all(by_source[s] == round(t) for s, t in want.items())
    assert all(n <= 3 * own[d][1] for d, n in taken.items())
    # Any half of the schedule has the same weights as the whole.
    half = max(p.slot for p in pieces) // 2
    early = Counter()
    for p in pieces:
        early[own[p.doc_id][0]] += p.n_words * (p.slot < half)
    assert all(abs(early[s] - t / 2) < 8 * block for s, t in want.items())


def test_shards_fit(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randrange(100), "old") for i in range(3000)]
    rows += [(7, "y" * 50, "old")] * 1500 + [(9000, "z" * 5000, "old"), (9001, None, "old"), (9002, "", "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = sharding.assign_shards(df, 4000).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((a, b) for a, b, _ in rows)
    held = defaultdict(int)
    for r in out:
        held[r.shard] += len(r.text or "")
    assert all(held[r.shard] == r.shard_bytes for r in out)
    large = [s for s, n in held.items() if n > 4000]
    assert [r.doc_id for r in out if r.shard in large and r.text] == [9000]
    shards = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))
    # Only buckets that were too large were split: siblings together exceed the limit.
    sums = Counter()
    for s, n in held.items():
        for k in range(len(s)):
            sums[s[:k]] += n
    assert all(n > 4000 for n in sums.values())
    assert {r.shard for r in sharding.assign_shards(df, 1 << 30).collect()} == {""}
