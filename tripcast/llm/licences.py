"""Licence scan by a positional index of rare words.

Licence passages are indexed by their rarest words, rare meaning found in few
documents of the corpus at hand. A file's words are looked up in that index;
each hit fixes where its passage would start, and the passage's other rare
words must stand at their own places from there. Last, the passage's key phrase
must stand word by word. Short phrases that name a licence are passages whose
key phrase is the whole. The look-up takes time in proportion to the file, and
nothing is shuffled but word counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import ascii_lower, split_words

# Between words stand ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a licence.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
# Further names of licences.
NAMES = (
    ("apache", "apache org licenses"),
    ("artistic", "artistic license"),
    ("boost", "boost software license"),
    ("bsd", "bsd license"),
    ("cc", "licensed under cc by"),
    ("cc", "creativecommons org licenses"),
    ("cddl", "common development and distribution license"),
    ("epl", "eclipse public license"),
    ("isc", "isc license"),
    ("mpl", "mozilla public license"),
    ("ofl", "sil open font license"),
    ("zlib", "zlib license"),
)
# Passages of licence texts: label, passage, and the phrase in it that must stand in full.
# The phrase tells licences apart that share much of their wording.
PASSAGES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "this permission notice shall be included in all copies"),
    ("mit", "in no event shall the authors or copyright holders be liable for any claim damages or other liability", "authors or copyright holders be liable"),
    ("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", "software distributed under the license is distributed on an as is basis"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", "each contributor hereby grants to you a perpetual worldwide"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd", "the implied warranties of merchantability and fitness for a particular purpose are disclaimed", "fitness for a particular purpose are disclaimed"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu", "redistribute it and or modify it"),
    ("gpl", "distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability", "in the hope that it will be useful but without any warranty"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed", "distribute verbatim copies of this license document"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at", "copy of the mpl was not distributed with this file"),
    ("mpl", "covered software is provided under this license on an as is basis without warranty of any kind", "covered software is provided under this license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "copy modify and or distribute this software"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software", "author disclaims all warranties with regard to this software"),
    ("cc", "this work is licensed under a creative commons attribution", "creative commons attribution"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain", "dedicated the work to the public domain"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable for any damages arising from the use of this software"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software", "origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "altered source versions must be plainly marked as such"),
    ("boost", "any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "any person or organization obtaining a copy of the software"),
    ("boost", "in no event shall the copyright holders or anyone distributing the software be liable for any damages or other liability", "copyright holders or anyone distributing the software be liable"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("epl", "any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement", "distribution of the program constitutes recipient s acceptance of this agreement"),
    *((label, name, name) for label, name in NAMES),
)
# Rare words looked up per passage, and the share of their weight that must be in place.
RARE_WORDS = 5
LEAST_WEIGHT = 0.8


def document_frequencies(words: DataFrame) -> tuple[int, dict[str, int]]:
    """Number of documents, and of those that hold each word of the licence passages.

    The result is as large as the passages' vocabulary, whatever the corpus.
    """
    vocabulary = sorted({w for _, text, *_ in (*PHRASES, *PASSAGES) for w in text.split()})
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = words.select(F.explode_outer(F.array_intersect("words", known)).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return words.count(), {w: counts.get(w, 0) for w in vocabulary}


def passage_index(total: int, holding: dict[str, int]) -> list[dict]:
    """Every passage with its rare words by falling weight (inverse document frequency)."""
    entries = []
    for label, text, *key in (*PHRASES, *PASSAGES):
        words, phrase = text.split(), (key[0] if key else text).split()
        weights = [math.log((1 + total) / (1 + holding[w])) + 1e-3 for w in words]
        rare = sorted(range(len(words)), key=lambda i: (-weights[i], i))[: len(phrase) if not key else RARE_WORDS]
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        weight = sum(weights[i] for i in rare)
        entries.append(
            {
                "label": label,
                "base": not key,
                "anchor": words[rare[0]],
                "offset": rare[0],
                "rare": [(i, words[i], weights[i] / weight) for i in rare],
                "phrase": phrase,
                "phrase_at": at,
            }
        )
    return entries


def found_passages(words: Column, place: Column, entry: dict) -> Column:
    """The match of one passage whose rarest word stands at ``place``: start, label, weight; null if it isn't there."""
    start = place - entry["offset"]
    weight = sum(F.when(F.get(words, start + i) == word, share).otherwise(0.0) for i, word, share in entry["rare"])
    in_full = F.lit(True)
    for i, word in enumerate(entry["phrase"], entry["phrase_at"]):
        in_full = in_full & F.coalesce(F.get(words, start + i) == word, F.lit(False))
    match = F.struct(
        start.cast("long").alias("start"),
        F.lit(entry["label"]).alias("label"),
        F.lit(entry["base"]).alias("base"),
        F.least(F.lit(1.0), weight).alias("weight"),
    )
    return F.when(in_full & (weight >= LEAST_WEIGHT), match)


def licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, matches`` and what follows from them.

    ``matches`` lists every place where a licence phrase or passage stands, by
    start (in words from 0). ``n_base, first_word, last_word, base_labels``
    describe the phrases alone, ``labels`` all matches; ``score`` is the largest
    weight in place, 0 without a match. Null and empty texts have no words.
    """
    words = docs.select("doc_id", split_words(ascii_lower(docs["text"]), BETWEEN).alias("words"))
    index = passage_index(*document_frequencies(words))
    by_word: dict[str, list[dict]] = {}
    for entry in index:
        by_word.setdefault(entry["anchor"], []).append(entry)
    hits = F.filter(
        F.transform("words", lambda word, i: F.when(word.isin(*by_word), i)), lambda place: place.isNotNull()
    )
    placed = words.withColumn("hits", hits)

    def at(place: Column) -> Column:
        word = F.get("words", place)
        none = F.array().cast("array<struct<start:bigint,label:string,base:boolean,weight:double>>")
        chosen = none
        for anchor, entries in by_word.items():
            tried = F.array(*[found_passages(F.col("words"), place, entry) for entry in entries])
            chosen = F.when(word == anchor, tried).otherwise(chosen)
        return chosen

    matches = F.array_sort(F.filter(F.flatten(F.transform("hits", at)), lambda m: m.isNotNull()))
    found = placed.select("doc_id", F.size("words").cast("long").alias("n_words"), matches.alias("matches"))
    base = F.filter("matches", lambda m: m["base"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(of["label"])), ",")

    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"),
        F.array_max(F.col("base")["start"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["weight"]), F.lit(0.0)).alias("score"),
        "matches",
    )
