"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix, with the middle moved to the end.

A model trained on such texts learns to fill gaps. A text is cut between units
(a word with the white space before it; white space at the end is a unit too)
at two places drawn from a hash of ``doc_id``, so reruns agree. The parts are
marked and put in one of two orders:

====  ========================================
psm   ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm   ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
====  ========================================

Other texts stay as they are (form ``plain``): those the hash leaves out, empty
ones, and ones that hold a mark already. So marks in a rearranged text are
always those put there, and the original can be rebuilt from it.

Both directions emit pieces of at most ``PIECE`` units, keyed by document and
place. One shuffle sorts them within partitions, where they stream into the
text and its digest. Plain texts take no part in that shuffle.

A null text counts as empty, a null ``doc_id`` as an empty id. Repeated rows
give repeated results. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import SPACES, document_key, whole_text, word_count

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PIECE = 10_000


def hashed_number(doc_id: Column, seed: int, place: int) -> Column:
    """One of the 32-bit numbers in the SHA-256 of seed and id; ``place`` counts from 0."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def unit_count(text: Column) -> Column:
    """Units of a text: its words, and white space at its end."""
    return word_count(text) + F.when(F.substring(text, -1, 1).rlike(f"[{SPACES}]"), 1).otherwise(0)


def plans(docs: DataFrame, seed: int, rate: int, suffix_first: int) -> DataFrame:
    """``(doc_id, text, n, form, low, high)``: how to rearrange each text, and the units after which to cut it."""
    text, draw = whole_text(docs["text"]), [hashed_number(docs["doc_id"], seed, place) for place in range(4)]
    plain = (text == "") | (draw[2] % 100 >= rate)
    for mark in MARKS.values():
        plain |= text.contains(mark)
    rows = docs.select(
        docs["doc_id"],
        text.alias("text"),
        unit_count(text).alias("n"),
        F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        draw[0].alias("a"),
        draw[1].alias("b"),
    )
    cuts = [F.col(c) % (F.col("n") + 1) for c in "ab"]
    return rows.select("doc_id", "text", "n", "form", F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))


def in_pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of ``PIECE`` units."""
    start = 0
    for count, unit in enumerate(UNIT.finditer(text), 1):
        if count % PIECE == 0:
            yield text[start : unit.end()]
            start = unit.end()
    yield text[start:]


def rearranged(text: str, form: str, low: int, high: int) -> Iterator[str]:
    """The pieces of the output, in order: ``text`` cut after ``low`` and ``high`` units."""
    ends = {low: 0, high: 0} if low == 0 else {}
    if high:
        for count, unit in enumerate(UNIT.finditer(text), 1):
            if count in (low, high):
                ends[count] = unit.end()
                if count == high:
                    break
    parts = {"prefix": text[: ends[low]], "middle": text[ends[low] : ends[high]], "suffix": text[ends[high] :]}
    return (piece for part in ORDERS[form] for piece in (MARKS[part], *in_pieces(parts[part])))


def original(text: str, form: str) -> Iterator[str]:
    """The pieces of the text that was rearranged to ``text``, found by its marks."""
    order = ORDERS[form]
    starts = [text.index(MARKS[part]) for part in order]
    parts = {part: text[start + len(MARKS[part]) : end] for part, start, end in zip(order, starts, [*starts[1:], None])}
    return (piece for part in ("prefix", "middle", "suffix") for piece in in_pieces(parts[part]))


def assemble(rows: DataFrame, cut: Callable[..., Iterator[str]], *arguments: str) -> DataFrame:
    """``rows`` with the text and digest that their pieces give; ``cut(text, *arguments)`` returns a row's pieces in order."""
    about = [c for c in rows.columns if c != "text"]
    rows = rows.select(
        document_key(F.struct(*about), F.col("text")).alias("key"), "text", F.struct(*arguments).alias("arguments"), F.struct(*about).alias("about")
    )
    about_type = rows.schema["about"].dataType.simpleString()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                pieces = list(cut(batch["text"][index].as_py(), *batch["arguments"][index].as_py().values()))
                places = pa.array(range(len(pieces)), pa.int64())
                same = batch.select(["key", "about"]).take(pa.array([index] * len(pieces)))
                yield pa.RecordBatch.from_arrays([*same.columns, places, pa.array(pieces, pa.string())], ["key", "about", "place", "piece"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Repeated rows have the same pieces at the same places: the first of each is read, the copies are counted.
        key, about, copies, place, pieces, digest = None, None, 0, -1, [], None

        def finished() -> pa.RecordBatch:
            values = [about] * copies, ["".join(pieces)] * copies, [digest.hexdigest()] * copies
            return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, kinds)], ["about", "text", "sha256"])

        for batch in batches:
            kinds = batch.schema.field("about").type, pa.string(), pa.string()
            for row in batch.to_pylist():
                if row["key"] != key:
                    if copies:
                        yield finished()
                    key, about, copies, place, pieces, digest = row["key"], row["about"], 0, -1, [], hashlib.sha256()
                copies += row["place"] == 0
                if row["place"] > place:
                    place = row["place"]
                    pieces.append(row["piece"])
                    digest.update(row["piece"].encode())
        if copies:
            yield finished()

    pieces = rows.mapInArrow(emit, f"key struct<a: bigint, b: bigint>, about {about_type}, place long, piece string")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "place")
    return pieces.mapInArrow(join, f"about {about_type}, text string, sha256 string").select("about.*", "text", "sha256")


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of those with the suffix first.

    Returns ``doc_id``, units ``n``, ``form``, the lengths of prefix and middle
    (null if plain), the new ``text`` and its SHA-256.
    """
    rows = plans(docs, seed, rate, suffix_first)
    moved = assemble(rows.where("form <> 'plain'"), rearranged, "form", "low", "high")
    start = {part: F.instr("text", mark) for part, mark in MARKS.items()}
    after_prefix = F.when(F.col("form") == "psm", start["suffix"]).otherwise(start["middle"])
    return (
        rows.where("form = 'plain'")
        .withColumn("sha256", F.sha2("text", 256))
        .unionByName(moved)
        .select(
            "doc_id",
            "n",
            "form",
            F.when(F.col("form") != "plain", after_prefix - start["prefix"] - 3).cast("long").alias("prefix_chars"),
            F.when(F.col("form") != "plain", F.char_length("text") - start["middle"] - 2).cast("long").alias("middle_chars"),
            "text",
            "sha256",
        )
    )


def restore(examples: DataFrame) -> DataFrame:
    """``examples`` with the texts that ``fill_in_middle`` was given, rebuilt from ``text`` and ``form`` alone.

    ``sha256`` is the digest of the rebuilt text, ``example_sha256`` that of the example.
    """
    rows = examples.withColumnRenamed("sha256", "example_sha256")
    plain = rows.where("form = 'plain'").withColumn("sha256", F.sha2("text", 256))
    return plain.unionByName(assemble(rows.where("form <> 'plain'"), original, "form"))
