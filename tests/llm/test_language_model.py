import math
import random
from collections import Counter

import pytest

from loanlens.llm import language_model as lm


def plain_losses(texts, corpus, known, held=lambda i: False):
    """The mean loss of each text, with plain dictionaries; the model leaves out the texts that it holds."""
    as_known = lambda t: [w if w in known else None for w in (t or "").split()]
    single, pair, context = Counter(), Counter(), Counter()

    def add(t, change):
        seq = as_known(t)
        change(single, seq)
        change(context, ["<s>"] * bool(seq) + seq)
        change(pair, [(a, b) for a, b in zip(["<s>", *seq], seq) if a is not None and b is not None])

    for t in corpus:
        add(t, Counter.update)
    size, out = len(known) + 1, []
    for i, t in enumerate(texts):
        if i and held(i - 1):
            add(texts[i - 1], Counter.update)
        if held(i):
            add(t, Counter.subtract)
        total, seq = max(single.total(), 1), as_known(t)
        losses = [-math.log(lm.PAIR * pair[a, b] / max(context[a], 1) + lm.SINGLE * single[b] / total + lm.EVEN / size)
                  for a, b in zip(["<s>", *seq], seq)]
        out.append(sum(losses) / len(losses) if losses else None)
    return out


def test_losses_equal_plain_python(spark):
    # Invented words; the target prefers some of them.
    rng = random.Random(7)
    text = lambda top: " ".join(f"w{rng.randrange(top)}" for _ in range(rng.randint(0, 60)))
    target, rest = [text(12) for _ in range(60)], [text(90) for _ in range(200)]
    texts = [None, "", "w1", *target, *rest]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(5)
    share = 1e-9
    out = {r.doc_id: r for r in lm.loss_differences(docs, docs.where("doc_id between 3 and 62"), share=share).collect()}
    known = {w for t in texts for w in (t or "").split()}
    for column, corpus, held in (("target_loss", target, lambda i: False), ("background_loss", texts, lambda i: True)):
        for i, want in enumerate(plain_losses(texts, corpus, known, held)):
            assert out[i][column] == (None if want is None else pytest.approx(want))
    mean = lambda ids: sum(out[i].score or 0 for i in ids) / len(ids)
    assert mean(range(3, 63)) > 0.5 + mean(range(63, 263))
    assert all(r.n_words == len((texts[i] or "").split()) for i, r in out.items())


def test_rare_words_and_pairs_count_in_a_large_corpus(spark):
    # Invented words, most of them rare among more than 200,000.
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 90_000}" for _ in range(700)) for _ in range(320)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    known = {w for t in texts for w in t.split()}
    want = list(zip(plain_losses(texts, texts[:90], known, lambda i: i < 90), plain_losses(texts, texts, known, lambda i: True)))
    for block_words in (lm.BLOCK_WORDS, 20_000):
        out = lm.loss_differences(docs, "doc_id < 90", block_words=block_words).collect()
        assert len(out) == len(texts)
        assert all((r.target_loss, r.background_loss) == pytest.approx(want[r.doc_id]) for r in out)


def test_texts_outside_the_target_score_like_those_in_it(spark):
    # Invented texts of two kinds; half of the good ones are the target.
    rng = random.Random(9)
    text = lambda kind: " ".join(f"{kind}{int(rng.paretovariate(0.7)) % 3000}" for _ in range(80))
    docs = spark.createDataFrame([(i, text("g" if i < 400 else "b")) for i in range(1200)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.loss_differences(docs, "doc_id < 200").collect()}
    inside, held_out, bad = (sum(score[i] for i in ids) / len(ids) for ids in (range(200), range(200, 400), range(400, 1200)))
    assert abs(inside - held_out) < 0.1 < 1 < held_out - bad


def test_rare_words_are_one_unknown_word(spark):
    docs = spark.createDataFrame([(1, "a a a a b"), (2, "a a a a c"), (2, "a a a a c")], "doc_id long, text string")
    scores = {r.background_loss for r in lm.loss_differences(docs, docs, share=0.2).collect()}
    assert len(scores) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.loss_differences(none, none).count() == 0
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.loss_differences(docs, none).first().score is not None
