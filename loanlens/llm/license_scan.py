"""Finds licenses that texts name, quote or link to.

Hundreds of ordered patterns are too many to try on every text, so each has a keyword, and only texts that hold it
are searched. Where detections overlap, one that lies within another of higher priority says nothing new and is
left out: "apache license version 2 0" isn't also a mention of version 2 of something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.license_signatures import signatures
from loanlens.session import read_table

# Phrases whose every place is reported, whatever else is found there.
PHRASES: Mapping[str, str] = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# ASCII letters in lower case; other ASCII characters but digits become spaces. Bytes of other characters stay.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BLANKS = re.compile(rb"  +")


def plain_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, each between two single spaces."""
    return _BLANKS.sub(b" ", b" " + text.translate(_PLAIN) + b" ")


def word_numbers(text: bytes, offsets: list[int]) -> dict[int, int]:
    """For the offsets of spaces in a text of `plain_words`, how many words stand before each."""
    out, at, words = {}, 0, 0
    for offset in sorted(set(offsets)):
        words += text.count(b" ", at, offset)
        out[offset], at = words, offset
    return out


class Scanner:
    """Rules grouped by keyword."""

    def __init__(self, rules: list[tuple[str, str, str]], phrases: Mapping[str, str]):
        self.phrases = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]
        self.by_keyword: dict[bytes, list[tuple[int, str, re.Pattern]]] = {}
        for priority, (label, keyword, pattern) in enumerate(rules):
            rule = priority, label, re.compile(rb" (?:" + pattern.encode() + rb")(?= )")
            self.by_keyword.setdefault(keyword.encode(), []).append(rule)

    def places(self, text: bytes) -> list[tuple[int, str]]:
        """(offset, label) of every phrase, overlapping ones included."""
        out = []
        for phrase, label in self.phrases:
            at = text.find(phrase)
            while at >= 0:
                out.append((at, label))
                at = text.find(phrase, at + 1)
        return sorted(out)

    def detections(self, text: bytes) -> list[tuple[int, int, int, str]]:
        """(priority, start, end, label) of the detections that no other one contains."""
        found = [(priority, m.start(), m.end(), label) for keyword, rules in self.by_keyword.items() if keyword in text
                 for priority, label, pattern in rules for m in pattern.finditer(text)]
        # By start, then the longest first, then priority: one that ends no later than an earlier one lies within it.
        kept: list[tuple[int, int, int, str]] = []
        for d in sorted(found, key=lambda d: (d[1], -d[2], d[0])):
            if not kept or d[2] > kept[-1][2]:
                kept.append(d)
        return kept


_FOUND = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("priority", pa.int32())])
_PLACES = pa.struct([("label", pa.string()), ("first_word", pa.int64())])


def _scan(rules: list[tuple[str, str, str]], phrases: Mapping[str, str]):
    """(id, text) to (id, n_words, phrases, licenses)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules, phrases)
        for batch in batches:
            n_words, places, licenses = [], [], []
            for value in batch.column(1):
                text = plain_words(value.as_buffer().to_pybytes() if value.is_valid else b"")
                named, found = scanner.places(text), scanner.detections(text)
                number = word_numbers(text, [at for at, _ in named] + [at for _, a, b, _ in found for at in (a, b)])
                n_words.append(text.count(b" ") - 1)
                places.append([{"label": label, "first_word": number[at]} for at, label in named])
                licenses.append([{"label": label, "first_word": number[a], "last_word": number[b] - 1, "priority": p}
                                 for p, a, b, label in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(places, pa.list_(_PLACES)), pa.array(licenses, pa.list_(_FOUND))],
                ["id", "n_words", "phrases", "licenses"])

    return run


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[tuple[str, str, str]] | None = None, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """(id, n_words, phrases, licenses) for every row of `docs`.

    A word is a longest run of ASCII letters, digits and characters beyond ASCII; letters A-Z count as lower case.
    `phrases` lists every place of the given phrases with the number of its first word, from 0; `licenses` the
    detections of the ordered (label, keyword, pattern) `rules`, by default those of `license_signatures`, with their
    first and last word and the number of the rule: the lower, the more telling. A null text is an empty one, without
    words. Rows are scanned one by one, so repeated rows get equal results; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, n_words bigint, phrases array<struct<label: string, first_word: bigint>>, "
              "licenses array<struct<label: string, first_word: bigint, last_word: bigint, priority: int>>")
    return source.mapInArrow(_scan(signatures() if rules is None else rules, phrases), schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its phrases and labels; the score is 0 without any and nears 1 for the most telling rules."""
    found = find_licenses(read_table(spark, folder, "documents"))
    joined = "array_join(array_sort(array_distinct({})), ',')"
    return found.selectExpr(
        "doc_id", "n_words", "cast(size(phrases) as bigint) as n_base",
        "array_min(phrases.first_word) as first_word", "array_max(phrases.first_word) as last_word",
        joined.format("phrases.label") + " as base_labels",
        joined.format("concat(phrases.label, licenses.label)") + " as labels",
        f"case when size(licenses) > 0 then 1 - array_min(licenses.priority) / {2 * len(signatures())}D "
        "when size(phrases) > 0 then 0.5D else 0D end as score", "licenses")
