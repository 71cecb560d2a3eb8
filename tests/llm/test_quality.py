"""Quality measures against plain counting, and rules on documents that the test makes up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tripcast.llm import quality

TEXTS = [
    None,
    "",
    " \n ",
    "one",
    "a b c a b c",
    "a a a a a",
    "x y\nx y\n\n\n z\x0b# $5 <b>",
    "ß é\r\nß é\r\nß é\r\n",
    "p q r s t p q r u p q r s " * 3,
    "word " * 3000,
]


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choice("ab \n#") for _ in range(draw.randrange(200))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r["doc_id"]: tuple(r[n] for n in names) for r in quality.measures(docs).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def document(draw: random.Random, poor: bool) -> str:
    """Poor documents are long words between symbols; good ones may hold a symbol or long words, not both."""
    kind = draw.random() < 0.1
    letters = 9 if poor or kind else 4
    words = ["".join(draw.choice("abcdefghij") for _ in range(letters)) for _ in range(draw.randrange(60, 90))]
    return " | ".join(words) if poor or (not kind and draw.random() < 0.2) else " ".join(words)


def test_rules_separate_unseen_documents(spark):
    draw = random.Random(2)
    rows = [(i, document(draw, i % 4 == 0), i % 4 == 0) for i in range(1200)]
    rows += [(-1, "too short", True), (-2, "again and again " * 40, False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, poor boolean")
    measured = quality.measures(table)
    rules = quality.learn(measured, table.where("doc_id % 3 > 0").select("doc_id", "poor"))
    assert any(len(rule) == 2 for rule in rules)
    judged = {r["doc_id"]: r for r in quality.judge(measured, rules).collect()}
    assert not judged[-1]["kept"] and judged[-2]["base_failed"] and not judged[-2]["kept"]
    unseen = [(poor, judged[i]["kept"]) for i, _, poor in rows if i >= 0 and i % 3 == 0]
    assert sum(poor != kept for poor, kept in unseen) >= 0.98 * len(unseen)


def test_no_rules_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(i, "plain words " * 3 + " ".join(map(str, range(i, i + 60)))) for i in range(40)], "doc_id long, text string")
    measured = quality.measures(docs)
    for labels in (docs.limit(0), docs):
        labels = labels.select("doc_id", F.lit(True).alias("poor"))
        rules = quality.learn(measured, labels)
        assert rules == [] and quality.judge(measured, rules).where("kept").count() == 40
