"""The log parser against a plain-Python reading of the same text.

The log below is made up for the test and carries the irregularities of real
training logs: hand-written fold markers in two spellings, two runs appended
in one file, a run cut short, extra metrics, fields run together in scientific
notation and a stray back-quote after a number.
"""

from __future__ import annotations

import re

import pytest

from tripcast.operators import training_logs as tl

RULE = "#" * 51


def _block(e, total, loss, acc, extra=""):
    return f"{RULE}\nEpoch {e}/{total} - \nLoss: {loss} - \n{extra}val_weighted_sum_sparse_top_k_categorical_accuracy: {acc}\n{RULE}\n"


def _fold(accs, total=3, marker=""):
    return marker + "".join(_block(i + 1, total, 10 - i, a) for i, a in enumerate(accs))


LOG = (
    _fold([0.40, 0.45, 0.44], marker="--FOLD 0--\n")
    + _fold([0.41, 0.41, 0.43], marker="--FOLD1--\n")
    + _block(1, 3, 9.5, "0.50`")
    + _block(2, 3, 8.5, 0.52, extra="weighted_sum_loss: 3.1\nval_loss: 7.25e+00\n")
    + _block(3, 3, 7.5, 0.52)
    + _fold([0.3, 0.31, 0.32])
    + _fold([0.33, 0.34, 0.35])
    + "Final accuracy (Top-4): 0.5Final NDCG: 2.5e-06" + RULE + "\n"
    + _fold([0.2, 0.25, 0.26])
    + _block(1, 3, 5.0, 0.6)
    + "Elapsed: 1 h 2 min\n"
)


def brute_force(path, text):
    number = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
    heads = [m.start() for m in re.finditer(r"Epoch\s+\d+\s*/\s*\d+", text)]
    rows, j = [], -1
    for i, start in enumerate(heads):
        block = text[start : heads[i + 1] if i + 1 < len(heads) else len(text)]
        e, total = map(int, re.match(r"Epoch\s+(\d+)\s*/\s*(\d+)", block).groups())
        j += e == 1

        def field(label):
            m = re.search(label + r"\s*(" + number + ")", block)
            return float(m.group(1)) if m else None

        rows.append(
            (path, j // 5, j % 5, e, total, field(r"(?<![A-Za-z_])Loss:"),
             field("val_weighted_sum_sparse_top_k_categorical_accuracy:"), field(r"(?<![A-Za-z_])val_loss:"))
        )
    return rows


@pytest.fixture(scope="module")
def metrics(spark):
    logs = spark.createDataFrame([("a.txt", LOG)], "path string, content string")
    return tl.parse_run_logs(logs)


def test_parser_matches_plain_reading(metrics):
    got = sorted(tuple(r) for r in metrics.collect())
    assert got == sorted(brute_force("a.txt", LOG))


def test_second_run_and_short_fold(metrics):
    runs = {(r["run"], r["fold"]) for r in metrics.collect()}
    assert (1, 0) in runs and (1, 1) in runs and (1, 2) not in runs
    assert metrics.filter("run = 0 AND fold = 2 AND epoch = 2").first()["val_loss"] == pytest.approx(7.25)


def test_best_epoch_and_summary(metrics):
    best = {(r["run"], r["fold"]): (r["best_epoch"], r["improvements"]) for r in tl.best_epoch(metrics).collect()}
    assert best[(0, 0)] == (2, 2)
    assert best[(0, 1)] == (3, 2)
    assert best[(0, 2)] == (2, 2)
    summary = {r["run"]: r for r in tl.summarize_runs(metrics).collect()}
    assert summary[0]["folds"] == 5 and summary[0]["complete"]
    assert summary[1]["folds"] == 2 and not summary[1]["complete"]
