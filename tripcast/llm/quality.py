"""Quality rules for documents: fixed limits, then a decision list learnt from labelled documents.

``measures`` counts, per text, what quality depends on. A document fails the
base limits if it has under ``LEAST_WORDS`` words or repeats over half of them.
What passes is judged by a decision list: rules in order, each a conjunction of
thresholds such as ``symbols_per_word > 0.3 AND word_length > 6``. The first
rule that holds rejects the document; if none does, the document stays.

``learn`` finds the rules by sequential covering. A rule grows by the threshold
that best separates poor from good documents (FOIL's gain), measured on two
thirds of the labelled documents, and loses its last thresholds again where the
other third is rejected as precisely without them. Documents that a rule covers
take no part in finding the next one. A rule that rejects more than
``1 - PRECISION`` good documents among those it covers ends the list, so
unlabelled kinds of documents stay. Each step is one aggregate over the labelled
measures; only its counts, one per feature and threshold, reach the driver.

Null and empty texts have no words and so fail the base limits. Without
labelled documents, or with labels of one kind only, there are no rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import SPACES, bind, split_words, store, whole_text

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Labelled documents that rules are learnt from, at most about that many.
SAMPLE = 200_000
# Quantiles of each feature between which thresholds are tried.
THRESHOLDS = 32
PRECISION = 0.9
MOST_RULES = 10
MOST_CONDITIONS = 3
# Rows that a rule must cover, in the part that grows rules.
LEAST_COVERED = 5

# Ratios that rules are made of, each of two counts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "different_words": ("n_different_words", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    """``feature > limit``, or ``feature <= limit`` if not ``above``."""

    feature: str
    above: bool
    limit: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(and_, [condition.holds() for condition in rule], F.lit(True))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which occurs twice or more.

    Windows are compared by 64-bit hashes within one text: two different ones
    of a million are taken for equal with a probability below one in ten million.
    """

    def in_repeated(windows: Column) -> Column:
        places = F.transform(windows, lambda window, place: F.struct(window.alias("hash"), place.alias("place")))

        def repeated(ordered: Column) -> Column:
            def seen(entry: Column, at: Column) -> Column:
                before, after = F.get(ordered, at - 1)["hash"], F.get(ordered, at + 1)["hash"]
                return F.coalesce(entry["hash"] == before, F.lit(False)) | F.coalesce(entry["hash"] == after, F.lit(False))

            return F.array_sort(F.transform(F.filter(ordered, seen), lambda entry: entry["place"]))

        def covered(starts: Column) -> Column:
            # A window adds the words up to the next one's start, three at most.
            steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda start, after: F.least(F.lit(3), after - start))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + F.coalesce(step, F.lit(3)))

        return bind(bind(F.array_sort(places), repeated), covered)

    def from_words(given: Column) -> Column:
        hashes = F.transform(given, lambda word, at: F.xxhash64(word, F.get(given, at + 1), F.get(given, at + 2)))
        windows = F.slice(hashes, 1, F.greatest(F.size(given) - 2, F.lit(0)))
        return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(in_repeated(w)))

    return bind(words, from_words)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every text.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the lines
    with a word that equal an earlier one, ``n_repeat_words`` the words in
    three-word windows that occur more than once, ``n_lines`` lines with a word.
    """
    text = whole_text(docs["text"])
    white = " \t\n\x0b\x0c\r"

    def without(letters: str) -> Column:
        return F.char_length(F.translate(text, letters, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(white)) != "")
    counts = bind(
        split_words(text, f"[{SPACES}]+"),
        lambda words: F.struct(
            F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"), F.size(F.array_distinct(words)).alias("n_different_words")
        ),
    )
    line_counts = bind(lines, lambda given: F.struct(F.size(given).alias("n_lines"), (F.size(given) - F.size(F.array_distinct(given))).alias("n_dup_lines")))
    rows = docs.select(
        docs["doc_id"],
        counts.alias("of_words"),
        line_counts.alias("of_lines"),
        without(white).alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).alias("n_symbols"),
    )
    names = ("of_words.n_words", "word_chars", "n_symbols", "of_lines.n_dup_lines", "of_words.n_repeat_words", "of_words.n_different_words", "of_lines.n_lines")
    return rows.select("doc_id", *[F.col(name).cast("long").alias(name.split(".")[-1]) for name in names])


def base_failed() -> Column:
    """Whether a row of ``measures`` breaks a fixed limit."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def with_features(measured: DataFrame) -> DataFrame:
    """``measured`` with the ratios of ``FEATURES``; 0 where there is nothing to divide by."""
    return measured.withColumns(
        {name: F.when(F.col(of) > 0, F.col(count) / F.col(of)).otherwise(0.0) for name, (count, of) in FEATURES.items()}
    )


def per_label() -> tuple[Column, Column]:
    return F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")


def counts_by_threshold(rows: DataFrame, limits: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """For every possible condition, the poor and the good rows for which it holds."""

    def limits_below(name: str) -> Column:
        return F.size(F.filter(F.lit(limits[name]), lambda limit: F.col(name) > limit))

    below = [F.struct(F.lit(name).alias("feature"), limits_below(name).alias("step")) for name in limits if limits[name]]
    if not below:
        return {}
    steps = rows.select("poor", F.explode(F.array(*below)).alias("s")).groupBy("s.feature", "s.step")
    found = {(r["feature"], r["step"]): (r["poor"], r["good"]) for r in steps.agg(*per_label()).collect()}
    totals = {}
    for name, values in limits.items():
        counts = [found.get((name, step), (0, 0)) for step in range(len(values) + 1)]
        for step, limit in enumerate(values, 1):
            for above, part in ((False, counts[:step]), (True, counts[step:])):
                totals[Condition(name, above, limit)] = (sum(p for p, _ in part), sum(g for _, g in part))
    return totals


def grow(rows: DataFrame, limits: dict[str, list[float]]) -> Rule:
    """Add the condition of greatest gain until only poor rows are covered or none gains anything."""
    rule: Rule = ()
    poor, good = rows.agg(*per_label()).first()
    while poor and good and len(rule) < MOST_CONDITIONS:
        before = math.log2(poor / (poor + good))

        def gain(counts: tuple[int, int]) -> float:
            return counts[0] * (math.log2(counts[0] / sum(counts)) - before) if counts[0] >= LEAST_COVERED else 0.0

        found = counts_by_threshold(rows.where(covers(rule)), limits)
        best = max(found, key=lambda condition: (gain(found[condition]), str(condition)), default=None)
        if best is None or gain(found[best]) <= 0:
            break
        rule += (best,)
        poor, good = found[best]
    return rule


def prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The start of ``rule`` that is most precise on ``rows``, the shortest on ties, with the poor and good rows it covers."""
    starts = [rule[: length + 1] for length in range(len(rule))]
    held = [F.struct(F.count_if(F.col("poor") & covers(s)), F.count_if(~F.col("poor") & covers(s))) for s in starts]
    counts = [tuple(row) for row in rows.agg(*held).first()]
    best = max(range(len(starts)), key=lambda i: ((counts[i][0] + 1) / (sum(counts[i]) + 2), -i))
    return starts[best], *counts[best]


def midpoints(values: Iterable[float]) -> list[float]:
    """Limits half-way between neighbouring values, so that a rule keeps its distance from both sides."""
    ordered = sorted(set(values))
    return [(a + b) / 2 for a, b in zip(ordered, ordered[1:])]


def learn(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that reject poor documents, from ``measured`` and ``labels(doc_id, poor)``."""
    share = min(1.0, SAMPLE / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(3_000_000))
    chosen = labels.where(draw < share * 3_000_000).where("poor is not null").select("doc_id", "poor")
    known = with_features(measured.where(~base_failed())).join(F.broadcast(chosen), "doc_id")
    known = store(known.select("poor", (draw % 3 == 0).alias("pruning"), *FEATURES), "quality")
    spread = [step / (THRESHOLDS + 1) for step in range(1, THRESHOLDS + 1)]
    values = known.agg(*[F.percentile_approx(name, spread, 10_000).alias(name) for name in FEATURES]).first()
    limits = {name: midpoints(values[name] or ()) for name in FEATURES}
    growing, pruning = known.where("not pruning"), known.where("pruning")
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = reduce(and_, [~covers(rule) for rule in rules], F.lit(True))
        rule = grow(growing.where(left), limits)
        if not rule:
            break
        rule, poor, good = prune(rule, pruning.where(left))
        if poor == 0 or poor < PRECISION * (poor + good):
            break
        rules.append(rule)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds for a row with features, null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(covers(rule), " AND ".join(map(str, rule))).otherwise(verdict)
    return verdict


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """``measured`` with ``base_failed``, the ``rule`` that rejects a document (null if none does) and ``kept``."""
    judged = with_features(measured).withColumns({"base_failed": base_failed(), "rule": first_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*FEATURES)
