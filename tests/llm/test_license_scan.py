import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.license_scan import PHRASES, find_licenses
from loanlens.llm.license_signatures import signatures

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, licenses string, n_words string"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def places(words):
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_search_word_by_word(spark):
    rng = random.Random(4)
    parts = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "é", "ÀB", "İ", "7", "x"]
    texts = [None, "", " ", "...", "cc by", "CC-BY cc\x00by", "ccby", "mit license" * 2, "K", "\x7f\x80by"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "-", ".\n", ", ", " ", ""]) for _ in range(60)) for _ in range(200)]
    rows = find_licenses(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = WORD.findall(lowered(texts[r.doc_id]))
        assert r.n_words == len(words)
        assert sorted((p.first_word, p.label) for p in r.phrases) == places(words)


def labels(spark, *texts):
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[d.label for d in r.licenses] for r in sorted(rows)]


def test_detections(spark):
    assert labels(
        spark, "x. Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        "See https://creativecommons.org/licenses/by-sa/4.0/ and the BSD 3-Clause License", "GNU Lesser General Public License v2.1",
        "permits limited mitigation", "a license") == [
        ["apache-2.0"], ["gpl-3.0"], ["cc-by-nc-4.0"], ["mit"], ["gpl-2.0-or-later"], ["cc-by-sa-4.0", "bsd-3-clause"], ["lgpl-2.1"], [], []]


def test_contained_detections_are_left_out(spark):
    rules = [("long", "b", "a b c"), ("short", "b", "b"), ("other", "c", "c d"), ("first", "e", "e"), ("whole", "e", "e f")]
    df = spark.createDataFrame([(1, "a b c d b e f")], "doc_id long, text string")
    found = find_licenses(df, rules=rules, phrases={}).first().licenses
    # "c d" only overlaps "a b c"; "e f" says more than "e".
    assert [(d.label, d.first_word, d.last_word) for d in found] == [("long", 0, 2), ("other", 2, 3), ("short", 4, 4), ("whole", 5, 6)]


def test_labels_are_distinct_per_pattern():
    rules = signatures()
    assert len(rules) > 250 and len({pattern for _, _, pattern in rules}) == len(rules)


@settings(max_examples=1500, deadline=None)
@given(st.sampled_from(signatures()).flatmap(lambda rule: st.tuples(st.just(rule), st.from_regex(rule[2], fullmatch=True))))
def test_no_rule_matches_without_its_keyword(example):
    (_, keyword, _), text = example
    assert keyword in text
