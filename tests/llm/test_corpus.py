"""Corpus operators against plain calculations on small tables with odd rows.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripcast.llm import credentials, exact, licences, mixture, repeated_lines, shards, simhash, tokens, toxicity, vectors
from tripcast.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, row string, key int, digest int"
WORDS = "oak elm ash fir yew bay fig box gum may tea nut rye pea hop cob sod bog fen dale".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long = sentence(1, 400)
    rows = [(i, sentence(i, 60)) for i in range(10, 40)]
    rows += [(40 + i, long.replace("oak", "elm", i)) for i in range(3)] + [(50, long.upper()), (51, long)]
    rows += [(60, None), (61, ""), (62, " \n\t"), (63, "ÄÖ é"), (64, "one"), (65, "One"), (66, "a " * 70_000)]
    return [*rows, (None, "lost"), (None, None), (64, "one"), (64, "other")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents whose further columns are named like those the operators add."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 4}" if i != 20 else None, "r", 1, 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    counts = Counter(b for r in runs for h in [xxhash.xxh64_intdigest(r, 42)] for b in range(64) if h >> b & 1)
    return sum(1 << b for b, n in counts.items() if 2 * n > len(runs))


def slow_groups(count: int, linked) -> list[int]:
    group = list(range(count))
    for i in range(count):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(300, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 if i < 100 else 100 for i in [*range(1, 21), *range(101, 160)]}


def test_vantage_tree_loses_no_pair():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**63, 3000).astype(np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 1500)).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:1500] ^ flips[0] ^ flips[1]]))
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 2
    tree = simhash.grow(points, 60_000, 2)
    index, shard = simhash.shards_of(points, tree, 2)
    homes = defaultdict(set)
    for i, s in zip(index, shard):
        homes[i].add(s)
    assert len(tree) > 3 and all(homes[i] & homes[j] for i, j in zip(*np.nonzero(near)))
    left, right = simhash.near_links(points, 2)
    assert near[left, right].sum() > 0
    expected = simhash.smallest_reachable(len(points), *np.nonzero(near))
    assert np.array_equal(simhash.smallest_reachable(len(points), left, right), expected)


def test_near_groups(docs, texts, none):
    prints = [slow_fingerprint(t) for _, t in texts]
    group = slow_groups(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    smallest = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    expected = Counter((i, f"{p:016x}", smallest[g]) for (i, _), p, g in zip(texts, prints, group))
    found = simhash.near_groups(docs).select("doc_id", "fingerprint", "component_id")
    assert Counter(map(tuple, found.collect())) == expected
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_groups(none).count() == simhash.drop_near_copies(none).count() == 0


def test_exact_copies(docs, texts, none):
    groups = defaultdict(list)
    for i, t in texts:
        groups[lower(t)].append(i)
    rows = exact.copy_groups(docs).collect()
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(rows) == len(texts) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        ids = by_digest[r.text_sha256]
        last = max((i for i in ids if i is not None), default=None)
        assert (r.group_size, r.keep_id) == (len(ids), last) and (not r.kept or r.doc_id == last)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(lower(r.text) for r in kept.collect()) == Counter(groups.keys())
    assert exact.copy_groups(none).count() == exact.drop_copies(none).count() == 0


def test_tokens_round_trip_and_equal_whole_encoding(spark, docs, texts, none):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tokens.encoding(ranks)
    mixed = "It's 12 o'clock,  née x \n\n" * 12_000
    for text in ("", "  a", mixed, "x" + " " * 20_000 + "y", "x" + "\n" * 20_000 + "y", " " * 20_000):
        assert tokens.encode_text(coder, text) == coder.encode_ordinary(text)
    huge = "a" + " " * 1_000_000 + "b"
    assert coder.decode(tokens.encode_text(coder, huge)) == huge
    rows = tokens.encode_and_decode(docs, ranks).collect()
    assert Counter(bytes(r.decoded) for r in rows) == Counter((t or "").encode() for _, t in texts)
    assert tokens.encode_and_decode(none, ranks).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 64))
    near = base[:60] / np.linalg.norm(base[:60], axis=1, keepdims=True)
    side = rng.normal(size=near.shape)
    side -= (side * near).sum(axis=1, keepdims=True) * near
    cosine = rng.uniform(0.85, 1.0, (60, 1))
    near = cosine * near + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    crowd = base[149] + 0.02 * rng.normal(size=(80, 64))
    sound = np.concatenate([base, near, crowd, base[:5], base[:1]]).astype(np.float32).astype(float)
    odd = [None, [], [0.0] * 64, [math.nan] * 64, [math.inf] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*sound.tolist(), *odd])], "vec_id bigint, embedding array<float>")
    rows = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    units = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    links = linked.sum(axis=1) - 1
    found = np.array([rows[i].n_links for i in range(len(sound))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(sound), len(rows)))
    assert len({rows[i].component_id for i in range(210, 290)}) == 1 and rows[290].component_id == 0
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_licences(spark, none):
    rows = [
        (1, "Under the MIT License, or the mit-license; GNU General Public License."),
        (2, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        (3, "permission is hereby refused, free of charge, to any person obtaining a copy of this software"),
        (4, "license mit apache public license general"),
        (5, None),
        (6, ""),
        (7, "plain words " * 5000 + "apache license"),
    ]
    found = {r.doc_id: r for r in licences.licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (3, 2, 9, "gpl,mit")
    assert (found[2].n_base, found[2].labels, found[2].first_word) == (0, "mit", None)
    assert [found[i].labels for i in (3, 4, 5, 6)] == [""] * 4 and found[5].n_words == 0
    assert (found[7].first_word, found[7].score) == (10_000, 1.0)
    assert licences.licences(none).count() == 0


def test_licences_by_any_of_their_passages(spark):
    rows = [
        ("zlib", "The origin of this software must not be misrepresented; you must not claim that you wrote the original software."),
        ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
        ("epl", "made available under the terms of the Eclipse Public License v2.0"),
        ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
        ("mit", "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"),
        ("", "the authors of this software were free to copy the original"),
    ]
    found = licences.licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: (r.labels, r.n_base) for r in found} == {label: (label, 0) for label, _ in rows}
    passages = spark.createDataFrame([(f"{i} {label}", text) for i, (label, text, _) in enumerate(licences.PASSAGES)], "doc_id string, text string")
    assert all(r.labels == r.doc_id.split()[1] for r in licences.licences(passages).collect())


def test_secrets(spark, none):
    # Made-up credentials.
    key, digits = "".join(np.random.default_rng(2).choice(list(credentials.BASE64), 40)) + "7", "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    rows = [
        (1, f"é password = 'hunter22' then Token:abc and AKIA{'A1B2C3D4' * 2} {digits}"),
        (2, f"see {key} in zzzzzzzzzzzzzzzzzzzzzzzz1"),
        (3, "password: token: abcdefgh"),
        (4, None),
        (5, "secret=abcdef " * 2000),
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in credentials.secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    text = rows[0][1]
    known = [s for s in found[1] if s[0] != "random"]
    assert known == [("assign", 2, text.index("' then")), ("access", text.index("AKIA"), text.index("AKIA") + 20), ("hex", text.index(digits), len(text))]
    assert found[2] == [("random", 4, 4 + len(key))]
    assert found[3] == found[4] == []
    assert found[5] == [("assign", 14 * i, 14 * i + 13) for i in range(2000)]
    assert credentials.secrets(none).count() == 0


def random_spans(spark, texts: list[str]) -> list[list[str]]:
    """What is reported as random in each text, among many names that are not."""
    names = [f"{a}_{b}_{c}_name_of_a_setting_2" for a in WORDS for b in WORDS for c in ("first", "second")]
    table = spark.createDataFrame(list(enumerate([*texts, *names])), "doc_id int, text string")
    found = {r.doc_id: [s for s in r.found if s.kind == "random"] for r in credentials.secrets(table).collect()}
    return [[t[s.start : s.end] for s in found[i]] for i, t in enumerate(texts)]


def test_keys_behind_names_and_paths(spark):
    # Made-up keys.
    rng = np.random.default_rng(4)
    keys = ["".join(rng.choice(list(credentials.BASE64[:62]), 24)) for _ in range(100)]
    for before, after in (("aws_secret_access_key_name=", ""), ("/services/hooks/incoming/", ""), ("/services/hooks/incoming/", "/send/all/messages/now")):
        found = random_spans(spark, [before + k + after for k in keys])
        assert sum(any(k in f for f in fs) for k, fs in zip(keys, found)) >= 85


def test_keys_with_separators_in_the_middle_of_long_paths(spark):
    # Made-up keys.
    rng = np.random.default_rng(8)
    keys = ["".join(rng.choice(list(credentials.BASE64[:62]), 40)) for _ in range(100)]
    keys = [f"{k[:14]}-{k[15:27]}_{k[28:]}" for k in keys]
    after = "/users/by/name/and/city/of/last/stay/with/all/bookings/of/this/year/and/month"
    found = random_spans(spark, [f"/services/hooks/{k}{after}" for k in keys])
    assert sum(any(k in f for f in fs) for k, fs in zip(keys, found)) >= 85


def test_known_forms_are_not_reported_again(spark):
    # A made-up key.
    assert random_spans(spark, ["see 7f1e2d9c4b5a69708796a5b4c3d2e1f0 here"]) == [[]]


def test_keys_without_digits(spark):
    # Made-up keys.
    rng = np.random.default_rng(6)
    letters = credentials.BASE64[:52]
    for alphabet in (letters, letters[:26], letters[26:]):
        keys = ["".join(rng.choice(list(alphabet), 24)) for _ in range(100)]
        found = random_spans(spark, [f"see {k} here" for k in keys])
        assert sum(k in f for k, f in zip(keys, found)) >= 80
    assert random_spans(spark, ["the internationalization_of_user_interfaces or getElementsByClassNameAndLabel"]) == [[]]


def slow_line_removal(rows: list[tuple[int, str]]) -> dict[int, list[int]]:
    seen, gone = set(), {i: set() for i, _ in rows}
    for i, text in sorted(rows):
        lines = text.split("\n")
        for at in range(len(lines)):
            for n in (1, 2, 3):
                part = tuple(lines[at : at + n])
                if len(part) == n and sum(len(x.split()) for x in part) >= (3 if n == 3 else 5):
                    gone[i] |= set(range(at, at + n)) if part in seen else set()
                    seen.add(part)
    return {i: sorted(g) for i, g in gone.items()}


def test_repeated_lines(spark, none):
    rng = np.random.default_rng(7)
    stock = [sentence(s, 1 + s % 6) for s in range(12)] + [sentence(99, 55)]
    rows = [(i, "\n".join(rng.choice(stock, rng.integers(1, 12)))) for i in range(60)] + [(90, ""), (91, "same\n" * 300)]
    table = spark.createDataFrame([*rows, (95, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(table).select("row.*", "removed").collect()}
    expected = slow_line_removal(rows)
    assert {i: r.removed for i, r in found.items()} == expected | {95: []}
    for i, text in rows:
        assert found[i].text == "\n".join(x for n, x in enumerate(text.split("\n")) if n not in set(expected[i]))
    assert repeated_lines.drop_repeated_lines(none).count() == 0


def test_single_repeated_lines_go_and_trivial_ones_stay(spark):
    rows = [(i, f"{sentence(i, 9)}\nAll rights are reserved here.\n{sentence(100 + i, 9)}\n\n{sentence(200 + i, 9)}\nThe end") for i in range(4)]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.removed for r in found.select("row.doc_id", "removed").collect()} == {0: [], 1: [1], 2: [1], 3: [1]}


def test_braces_and_blank_lines_stay(spark):
    code = "        }\n    }\n}\n\n\n\n"
    rows = [(i, f"{sentence(i, 9)}\n{code}{sentence(50 + i, 9)}\n{code}") for i in range(3)]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.text for r in found.select("row.*").collect()} == dict(rows)


def test_toxicity_learns_words_from_document_labels(spark, none):
    rng = np.random.default_rng(11)
    bad = ["grumblix", "grumblor", "snorfed"]  # made-up insults
    rows = []
    for i in range(600):
        words, toxic = rng.choice(WORDS, 40).tolist(), i % 4 == 0
        if toxic:
            words[int(rng.integers(40))] = str(rng.choice(bad))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic boolean")
    model = toxicity.train(table.where("doc_id < 400"), table.where("doc_id < 400"))
    asked = [(i, t) for i, t, _ in rows[400:]] + [(900, None), (901, ""), (902, "oak grumblish elm"), (903, "oak " * 50_000)]
    scored = spark.createDataFrame(asked, "doc_id int, text string").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t"))
    found = {r.doc_id: r.t for r in scored.collect()}
    right = sum((found[i].score >= 0.5) == toxic for i, _, toxic in rows[400:])
    assert right >= 190
    assert found[900].score < 0.5 and found[901].score < 0.5 and found[903].score < 0.5
    assert [(s.start, s.end) for s in found[902].spans] == [(4, 13)]
    blank = toxicity.train(none, spark.createDataFrame([], "doc_id bigint, toxic boolean"))
    assert none.select(toxicity.toxicity(F.col("text"), blank)).count() == 0


def test_marginals_match_all_taggings():
    model = toxicity.Model({"bad$": 3.0, "odd$": 1.0}, -2.0, (-0.5, 0.3, 0.8))
    words = "x bad x x odd bad".split()
    state = np.array([model.weight(w) or 0.0 for w in words])
    total, marked = 0.0, np.zeros(len(words))
    for tags in np.ndindex(*(2,) * len(words)):
        moves = {(0, 0): 0.0, (0, 1): -0.5, (1, 0): 0.3, (1, 1): 0.8}
        value = math.exp(sum(moves[p] for p in zip((0, *tags), tags)) + sum(t * (model.bias + s) for t, s in zip(tags, state)))
        total, marked = total + value, marked + value * np.array(tags)
    places, chances, count = toxicity.read_text(model, " ".join(words), toxicity.stretch(model))
    assert (places, count) == ([1, 4, 5], 6) and np.allclose(chances, (marked / total)[places])


def test_shards(docs, texts, none):
    written, _ = shards.write_shards(docs, 5)
    rows = shards.shard_slots(written).select("*", "record.*").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(texts)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((r.text or "").encode()) + 16 and r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 5
    assert len({(r.doc_id, r.shard) for r in rows if r.doc_id}) == len({r.doc_id for r in rows if r.doc_id})
    assert shards.write_shards(none, 5)[0].count() == 0


def test_shards_keep_their_order_in_any_partitions(spark, monkeypatch):
    # Small buckets, several to a task; some rows differ in source only.
    monkeypatch.setattr(shards, "BUCKET_BYTES", 400)
    monkeypatch.setattr(shards, "MOST_TASKS", 6)
    rows = [(i // 2, sentence(i // 2, 8), str(i % 2)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id int, text string, source string")
    orders = []
    for parts in (1, 3, 8):
        slots = shards.shard_slots(shards.write_shards(table.repartition(parts, F.rand(parts)), 3)[0])
        orders.append([(r.doc_id, r.source) for r in slots.orderBy("shard", "slot").select("record.*").collect()])
    assert orders[0] == orders[1] == orders[2] != sorted(orders[0])
    assert sorted(orders[0]) == [(i, s) for i, _, s in rows]


def test_mixture(spark, docs, texts, none):
    many = spark.createDataFrame([(i, sentence(i, 5 + i % 50), "abc"[i % 3] if i % 7 else None) for i in range(900)], "doc_id int, text string, source string")
    rows = mixture.mix_plan(many).collect()
    taken, size = Counter(), Counter()
    for r in rows:
        taken[r.target] += r.taken
        size[r.target] += r.size
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
    assert all(abs(taken[t] - t) <= 55 for t in taken)
    assert math.isclose(sum(taken), 1.5 * sum(size.values()))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.mix_plan(many.repartition(7)).collect()))
    copies = Counter(r.doc_id for r in mixture.mix(many).collect())
    assert copies == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixture.mix_plan(docs).count() == len(texts) and mixture.mix(docs).columns == docs.columns
    assert mixture.mix_plan(none).count() == mixture.mix(none).count() == 0


def test_mixture_of_rows_that_differ_in_source_only(spark):
    rows = [(1, "one two three", "a"), (1, "one two three", "b"), (1, "one two three", None), (2, "four", "a")]
    table = spark.createDataFrame(rows, "doc_id int, text string, source string")
    plan = mixture.mix_plan(table).collect()
    assert sorted((r.doc_id, r.size) for r in plan) == [(1, 3), (1, 3), (1, 3), (2, 1)]
    # Sources by code point, null last, weigh 5, 2 and 1, and share 150 % of the 10 words; none exceeds twice its size.
    assert sorted({(r.source_size, round(r.target, 6)) for r in plan}) == [(3, 2.333333), (3, 4.666667), (4, 8.0)]
    assert mixture.mix(table).count() == sum(r.copies for r in plan)
