"""Toxic spans and document scores by a linear-chain conditional random field.

The tags are toxic and clean, the features a word and its beginnings, which
also catch inflected forms. Labels exist for documents only, so training goes
in three steps: count over labelled documents which features are tied to toxic
ones; label a word as toxic when it has such a feature and its document is
toxic; fit the field's weights to those tokens. Forward-backward marginals then
say how likely each word is toxic, and a logistic curve over a document's
marginals turns them into its score.

Words without a known feature are alike for the field, so a stretch of them is
one power of a two-by-two matrix: a text costs one look-up per word and a few
steps for the words that matter.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import split_words, store, whole_text

# Letters only; a word's features are its beginnings of these lengths and the whole word, closed by a sign.
WORD = re.compile(r"[^\W\d_]+")
BETWEEN = r"[^\p{L}]+"
BEGINNINGS = (3, 4, 5, 6)
CLOSED = "$"
# Training reads about this many labelled documents of each class, chosen by a hash of the id.
SAMPLE = 15_000
# A feature is kept when that many toxic documents have it, at least ``LIFT`` times the share of
# clean ones, and at most ``FEATURES`` by their evidence.
LEAST_DOCUMENTS = 5
LIFT = 4.0
FEATURES = 20_000
# Words on either side of a known one that the field is fitted on.
AROUND = 2
# Known words kept in memory by a task before it starts afresh.
REMEMBERED = 500_000


@dataclass
class Model:
    """Weights of the field and of the logistic curve over its marginals."""

    weights: dict[str, float]
    bias: float = -4.0
    moves: tuple[float, float, float] = (0.0, 0.0, 0.0)
    curve: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)
    seen: dict[str, float | None] = field(default_factory=dict, repr=False, compare=False)

    def weight(self, word: str) -> float | None:
        """Summed weight of a word's known features, null if it has none."""
        if word not in self.seen:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            known = [self.weights[f] for f in features(word) if f in self.weights]
            self.seen[word] = sum(known) if known else None
        return self.seen[word]


def features(word: str) -> list[str]:
    word = word.lower()
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + CLOSED]


def stretch(model: Model) -> tuple[np.ndarray, np.ndarray, float]:
    """Parts ``one, rest, ratio`` whose sum ``one + ratio ** g * rest`` is the field's step over g plain words.

    The step is scaled so that its larger eigenvalue is 1.
    """
    step = np.exp([[0.0, model.moves[0] + model.bias], [model.moves[1], model.moves[2] + model.bias]])
    values, vectors = np.linalg.eig(step)
    order = np.argsort(-values.real)
    values, vectors = values.real[order], vectors.real[:, order]
    inverse = np.linalg.inv(vectors)
    return np.outer(vectors[:, 0], inverse[0]), np.outer(vectors[:, 1], inverse[1]), float(values[1] / values[0])


def marginals(model: Model, places: list[int], weights: list[float], parts: tuple) -> list[float]:
    """Probability of the toxic tag at each known word, by the forward-backward algorithm."""
    (one, rest, ratio), enter = parts, [math.exp(m) for m in model.moves]
    one, rest = one.tolist(), rest.tolist()
    forward, steps, before, last = [], [], (1.0, 0.0), -1
    for place, weight in zip(places, weights):
        power = ratio ** (place - last - 1)
        gap = [[one[i][j] + power * rest[i][j] for j in (0, 1)] for i in (0, 1)]
        toxic = math.exp(min(50.0, model.bias + weight))
        step = [[g[0] + g[1] * enter[1], (g[0] * enter[0] + g[1] * enter[2]) * toxic] for g in gap]
        clean, bad = (before[0] * step[0][k] + before[1] * step[1][k] for k in (0, 1))
        before, last = (clean / (clean + bad), bad / (clean + bad)), place
        forward.append(before)
        steps.append(step)
    found, after = [], (1.0, 1.0)
    for place in range(len(places) - 1, -1, -1):
        clean, bad = forward[place][0] * after[0], forward[place][1] * after[1]
        found.append(bad / (clean + bad))
        step = steps[place]
        after = tuple(step[k][0] * after[0] + step[k][1] * after[1] for k in (0, 1))
        after = (after[0] / (after[0] + after[1]), after[1] / (after[0] + after[1]))
    return found[::-1]


def evidence(chances: list[float], words: int) -> tuple[float, float, float]:
    """What the curve sees of a document: joint evidence, its strongest word, and its length."""
    joint = sum(-math.log1p(-min(c, 0.999)) for c in chances)
    return math.log1p(joint), max(chances, default=0.0), math.log1p(words)


def read_text(model: Model, text: str, parts: tuple) -> tuple[list[int], list[float], int]:
    """Places and marginals of the known words, and the number of words."""
    words, weight = WORD.findall(text), model.weight
    known = [(i, w) for i, w in enumerate(map(weight, words)) if w is not None]
    places = [i for i, _ in known]
    return places, marginals(model, places, [w for _, w in known], parts), len(words)


def toxic_spans(text: str, places: list[int], chances: list[float]) -> list[dict]:
    """Character offsets of the words that are more likely toxic than not."""
    wanted = {p for p, c in zip(places, chances) if c >= 0.5}
    if not wanted:
        return []
    return [{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(text)) if i in wanted]


def toxicity(text: Column, model: Model) -> Column:
    """``(score, spans)``: how likely a text is toxic, and where; null and empty texts have no spans."""
    kind = "struct<score:double,spans:array<struct<start:int,end:int>>>"
    places_kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(kind)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = stretch(model)
        for batch in batches:
            rows = []
            for value in batch:
                whole = value.as_py() or ""
                places, chances, words = read_text(model, whole, parts)
                level = model.curve[0] + sum(a * b for a, b in zip(model.curve[1:], evidence(chances, words)))
                rows.append({"score": 1 / (1 + math.exp(-max(-500.0, level))), "spans": toxic_spans(whole, places, chances)})
            yield pa.array(rows, places_kind)

    return score(text)


def telling_features(labelled: DataFrame) -> dict[str, float]:
    """Features tied to toxic documents, with the logarithm of how much more often those have them."""
    words = F.array_distinct(split_words(F.lower("text"), BETWEEN))
    parts = F.flatten(
        F.transform(
            words,
            lambda w: F.concat(
                F.array(F.concat(w, F.lit(CLOSED))),
                F.transform(
                    F.filter(F.array(*map(F.lit, BEGINNINGS)), lambda n: n <= F.char_length(w)), lambda n: F.substring(w, 1, n)
                ),
            ),
        )
    )
    toxic, clean = labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    counts = (
        labelled.select("toxic", F.explode(F.array_distinct(parts)).alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
        .where(F.col("bad") >= LEAST_DOCUMENTS)
    )
    lift = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    chosen = counts.withColumn("lift", lift).where(F.col("lift") >= math.log(LIFT)).orderBy(F.desc(F.col("bad") * F.col("lift")), "feature")
    return {r["feature"]: r["lift"] for r in chosen.limit(FEATURES).collect()}


def fit_field(lifts: dict[str, float], windows: np.ndarray, labels: np.ndarray, owners: np.ndarray, ids: np.ndarray) -> Model:
    """Fit the field by gradient ascent on the likelihood of labelled windows of words.

    ``windows`` is (windows, words) with an index into the list of distinct
    words, whose features are the pairs ``owners``-``ids``; 0 is a plain word.
    """
    names = list(lifts)
    weights = np.array([lifts[n] for n in names])
    state = np.concatenate([[-4.0, 0.0, 0.0, 0.0], weights])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    count, length = windows.shape
    distinct = int(owners.max(initial=0)) + 1
    for turn in range(1, 201):
        bias, moves = state[0], np.array([[0.0, state[1]], [state[2], state[3]]])
        word = np.bincount(owners, state[4 + ids], minlength=max(distinct, int(windows.max(initial=0)) + 1))
        toxic = bias + word[windows]
        forward = np.zeros((length, count, 2))
        backward = np.zeros((length, count, 2))
        forward[0, :, 1] = toxic[:, 0] + moves[0, 1]
        for t in range(1, length):
            forward[t] = np.logaddexp(forward[t - 1, :, :1] + moves[0], forward[t - 1, :, 1:] + moves[1])
            forward[t, :, 1] += toxic[:, t]
        for t in range(length - 2, -1, -1):
            ahead = backward[t + 1] + np.stack([np.zeros(count), toxic[:, t + 1]], axis=1)
            backward[t] = np.logaddexp(ahead[:, :1] + moves[:, 0], ahead[:, 1:] + moves[:, 1])
        norm = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - norm).T
        error = labels - chance
        slope = np.zeros_like(state)
        slope[0] = error.sum()
        slope[1] = (labels[:, 0] - chance[:, 0]).sum()
        for t in range(1, length):
            ahead = backward[t] + np.stack([np.zeros(count), toxic[:, t]], axis=1)
            for place, (a, b) in enumerate(((0, 1), (1, 0), (1, 1)), 1):
                expected = np.exp(forward[t - 1, :, a] + moves[a, b] + ahead[:, b] - norm)
                slope[place] += ((labels[:, t - 1] == a) & (labels[:, t] == b)).sum() - expected.sum()
        per_word = np.bincount(windows.ravel(), error.ravel(), minlength=len(word))
        slope[4:] = np.bincount(ids, per_word[owners], minlength=len(names))
        slope = slope / count - 1e-4 * state
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Model(dict(zip(names, state[4:].tolist())), float(state[0]), tuple(state[1:4].tolist()))


def fit_curve(seen: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(seen)), seen])
    state = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ state, -30, 30)))
        slope = x.T @ (toxic - chance) - 1e-2 * state
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(len(state))
        state = state + np.linalg.solve(bend, slope)
    return tuple(state.tolist())


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, ``toxic`` being true or false.

    The sample is drawn from the labels, so that only a bounded list of ids
    travels to the texts and no text is shuffled. The driver receives the chosen
    features, the windows around known words and three numbers a document, all
    bounded by the sample. Without toxic documents every score is low.
    """
    labels = labels.where("toxic is not null and doc_id is not null")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = {toxic: min(1.0, SAMPLE / max(1, sizes.get(toxic, 0))) for toxic in (True, False)}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labels.where(part < F.when(F.col("toxic"), drawn[True]).otherwise(drawn[False])).select("doc_id", "toxic")
    known_docs = docs.select("doc_id", whole_text(docs["text"]).alias("text"))
    sample = store(known_docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity")
    lifts = telling_features(sample)
    plain = Model(dict.fromkeys(lifts, 0.0))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, bad = [], []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = WORD.findall(text.as_py())
                known = [plain.weight(w) is not None for w in words]
                # One window a document for each distinct known word bounds what a long text adds.
                for place in {w: i for i, w in enumerate(words) if known[i]}.values():
                    span = range(place - AROUND, place + AROUND + 1)
                    rows.append([words[i].lower() if 0 <= i < len(words) and known[i] else "" for i in span])
                    bad.append(toxic)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string())), pa.array(bad, pa.bool_())], ["words", "toxic"])

    found = sample.mapInArrow(around, "words array<string>, toxic boolean").toPandas() if lifts else None
    if found is None or found.empty:
        return Model({}, curve=(-3.0, 0.0, 0.0, 0.0))
    table: dict[str, int] = {"": 0}
    windows = np.array([[table.setdefault(w, len(table)) for w in row] for row in found["words"]])
    index = {name: i for i, name in enumerate(lifts)}
    pairs = [(n, index[f]) for word, n in table.items() if n for f in features(word) if f in index]
    owners, ids = (np.array(side) for side in zip(*pairs))
    model = fit_field(lifts, windows, (windows > 0) & found["toxic"].to_numpy(bool)[:, None], owners, ids)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = stretch(model)
        for batch in batches:
            rows = [evidence(*read_text(model, text.as_py(), parts)[1:]) for text in batch.column(0)]
            columns = [pa.array([r[i] for r in rows], pa.float64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["joint", "most", "length", "toxic"])

    seen = sample.mapInArrow(weigh, "joint double, most double, length double, toxic boolean").toPandas()
    # The sample holds more toxic documents than the corpus; the constant is set back to the corpus' shares.
    curve = fit_curve(seen[["joint", "most", "length"]].to_numpy(), seen["toxic"].to_numpy(float))
    model.curve = (curve[0] - math.log(drawn[True] / drawn[False]), *curve[1:])
    model.seen.clear()
    return model
