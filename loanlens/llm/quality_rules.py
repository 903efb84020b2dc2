"""Quality rules for texts, run as a short-circuit cascade.

A text is kept if no rule rejects it, so the rules may run in any order and a text needs no further
rule once one has rejected it. Each rule is first run on a sample, which shows its cost and
the share that it rejects; the cascade then asks the rules with the most rejections per second first.
The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.session import read_table

_BLANKS = " \t\n\x0b\x0c\r"


def _without(text: str, characters: str) -> str:
    quoted = characters.replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r").replace(
        "\x0b", "\\u000B").replace("\x0c", "\\u000C")
    return f"translate({text}, '{quoted}', '')"


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the base rule and the cascade read, all over the whole text.

    n_words; word_chars (characters in words); n_symbols (characters of #*$%&|<>); n_dup_lines
    (lines with a word that equal an earlier line); n_repeat_words (words in three-word
    sequences that occur twice or more). A null text counts as empty. The columns `_text` and `_words`
    hold the text without nulls and its words for further rules, `_lines` its lines with a word; drop them
    when done.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("_text", text).withColumn(
        "_words", F.expr(r"array_remove(split(_text, '[\\x20\\x09-\\x0D]+'), '')"))
    df = df.withColumn("_lines", F.expr(f"filter(split(_text, '\\n'), x -> length({_without('x', _BLANKS)}) > 0)"))
    # Three-word sequences by hash; only texts in which one repeats need their places.
    df = df.withColumn("_grams", F.expr(
        "case when size(_words) > 3 then transform(sequence(0, size(_words) - 3), "
        "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) else array() end"))
    df = df.withColumn("_sorted", F.expr(
        "case when size(array_distinct(_grams)) < size(_grams) "
        "then sort_array(transform(_grams, (g, i) -> struct(g, i))) else array() end"))
    df = df.withColumn("_places", F.expr(
        "array_sort(transform(filter(_sorted, (s, k) -> (k > 0 and _sorted[greatest(k - 1, 0)].g = s.g) or "
        "(k < size(_sorted) - 1 and _sorted[least(k + 1, size(_sorted) - 1)].g = s.g)), s -> s.i))"))
    df = df.withColumn("_covered", F.expr(
        "aggregate(_places, struct(0 as n, 0 as free), "
        "(a, i) -> struct(a.n + i + 3 - greatest(i, a.free) as n, i + 3 as free), a -> a.n)"))
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.expr(f"cast(length({_without('_text', _BLANKS)}) as bigint)"),
        "n_symbols": F.expr(f"cast(length(_text) - length({_without('_text', '#*$%&|<>')}) as bigint)"),
        "n_dup_lines": F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)"),
        "n_repeat_words": F.col("_covered").cast("long"),
    }).drop("_grams", "_sorted", "_places", "_covered")


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated three-word sequences."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


# Each rule is a condition that rejects a text; all are false for an empty one.
RULES: Mapping[str, str] = {
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > size(_lines)",
    "exclamations": f"5 * (length(_text) - length({_without('_text', '!')})) > n_words",
    "stutter": "5 * size(filter(_words, (w, i) -> i > 0 and w = _words[greatest(i - 1, 0)])) > n_words",
    "capitals": r"10 * length(regexp_replace(_text, '[^\\p{Lu}]+', '')) > 3 * length(_text)",
    "word_length": "word_chars > 20 * n_words or (n_words > 0 and word_chars < 2 * n_words)",
}


def cascade_order(docs: DataFrame, text_col: str = "text", rules: Mapping[str, str] = RULES,
                  sample_rows: int = 2000, repeats: int = 5) -> list[str]:
    """The rules' names by rejections per second on a random sample of about `sample_rows` rows.

    Each rule is tried `repeats` times on every row. Starting a job and reading the rows take longer than a cheap
    rule does, so the time of an empty rule over the same columns is taken off. The shorter of two runs counts:
    the first one also compiles the rule.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(text_measures(docs.select(text_col).sample(share, seed=5), text_col), "sample")
    tried = sample.withColumn("_try", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    read = F.max(F.struct(*[F.size(c) if c in ("_words", "_lines") else F.length("_text") if c == "_text" else F.col(c)
                            for c in sample.columns if c != text_col]))

    def run(rule: str) -> tuple[int, float]:
        began = time.perf_counter()
        return tried.agg(F.count_if(F.expr(rule)), read).first()[0], time.perf_counter() - began

    def best_run(rule: str) -> tuple[int, float]:
        return min(run(rule), run(rule))

    overhead = best_run("n_words < 0")[1]
    worth = {}
    for name, rule in rules.items():
        rejected, seconds = best_run(rule)
        worth[name] = rejected / max(seconds - overhead, 0.001)
    return sorted(rules, key=worth.get, reverse=True)


def cascade(order: list[str], rules: Mapping[str, str] = RULES) -> Column:
    """True if a rule rejects the text; later rules are not evaluated once one has."""
    verdict = F.when(F.expr(rules[order[0]]), True)
    for name in order[1:]:
        verdict = verdict.when(F.expr(rules[name]), True)
    return verdict.otherwise(False)


def quality_verdicts(docs: DataFrame, text_col: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """`docs` with the measures of `text_measures`, `base_failed` and `kept`.

    Columns of these names in `docs` are replaced. Null, empty and very short texts fail the base
    rule; rows are judged one by one, so repeated rows get equal verdicts.
    """
    order = cascade_order(docs, text_col, rules)
    return (text_measures(docs, text_col).withColumn("base_failed", base_failed())
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~cascade(order, rules)))
            .drop("_text", "_words", "_lines"))


def good_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of `docs` that the rules keep.

    The verdicts are written before they are used as a filter: Spark would otherwise copy the whole chain of
    expressions into the filter, once for each place that uses a measure.
    """
    verdicts = quality_verdicts(docs.select("*", F.lit(True).alias("_kept")), text_col).withColumn("_kept", F.col("kept"))
    return stored(verdicts.select(*docs.columns, "_kept"), "verdicts").where("_kept").drop("_kept")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, whether the base rule fails it and whether it is kept."""
    return quality_verdicts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
