"""Fill-in-the-middle examples against plain string slicing. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest

from tripcast.llm import fill_middle

TEXTS = [None, "", " ", "word", "two words", " lead and trail \n", "a <P> mark", "ends <", "S> starts", "ß é 漢字 🙂 \x0b x", " no space", "w " * 5000]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    low, high = sorted(h[i] % (n + 1) for i in range(2))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, n)))
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece", [10_000, 2])
def test_examples_and_their_restoration(spark, monkeypatch, piece):
    monkeypatch.setattr(fill_middle, "PIECE", piece)
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS * 12)] + [(None, t, "x", "y") for t in TEXTS] + [(4, "two words", "x", "y")] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n string").repartition(3)
    examples = fill_middle.fill_in_middle(docs)
    want = [expected(doc_id, text) for doc_id, text, *_ in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    got = [tuple(r) for r in examples.collect()]
    assert sorted(got, key=repr) == sorted([(*w, hashlib.sha256(w[-1].encode()).hexdigest()) for w in want], key=repr)
    restored = fill_middle.restore(examples).select("doc_id", "text", "sha256").collect()
    assert sorted(map(repr, map(tuple, restored))) == sorted(repr((d, t or "", hashlib.sha256((t or "").encode()).hexdigest())) for d, t, *_ in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.restore(fill_middle.fill_in_middle(docs)).count() == 0
