"""Removal of runs of lines that an earlier document already has.

A run counts when it has at least ``WORDS`` words, be it a single line, or
``LINES`` lines with a word each on average. Only what holds a letter or digit
is a word. That spares trivial lines, such as blank ones and closing braces.
Every window of that size marks the line whose hash is smallest (winnowing), so
equal windows mark equal lines wherever they stand, and few lines are marked at
all. Only windows around marks that occur twice go on. Those windows are
matched whole, on either side of the mark, which extends a match as far as the
texts agree. All but the first occurrence are removed; overlapping windows make
up the longer runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import SPACES, bind, document_key, store, whole_row, whole_text

LINES = 3
WORDS = 5
# From a word's first letter or digit to its end.
WORD = rf"[\p{{L}}\p{{N}}][^{SPACES}]*"


def windows(lines: Column) -> Column:
    """``(start, length, hash, mark, at)`` of all windows that count, of ``lines`` with ``hash``, ``other`` and ``words``.

    Two hashes of every line make 128 bits for a window, so different ones don't meet by chance in any corpus.
    """

    def window(line: int, length: int) -> Column:
        part = F.slice(lines, line + 1, F.lit(length))
        mark = F.array_min(part["hash"])
        whole = F.size(part) == length
        least = WORDS if length < LINES else LINES
        whole = whole & (F.aggregate(part["words"], F.lit(0), lambda a, x: a + x) >= least)
        found = F.struct(
            line.alias("start"),
            F.lit(length).alias("length"),
            F.struct(F.xxhash64(part["hash"]).alias("a"), F.xxhash64(part["other"]).alias("b")).alias("hash"),
            mark.alias("mark"),
            (line + F.array_position(part["hash"], mark).cast("int") - 1).alias("at"),
        )
        return F.when(whole, found)

    each = F.transform(lines, lambda _, i: F.array(*[window(i, n) for n in range(1, LINES + 1)]))
    return F.filter(F.flatten(each), lambda w: w.isNotNull())


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(key, removed)``: for each document that repeats earlier lines, their numbers from 0.

    Earlier means a smaller ``doc_id`` (null last), then an earlier line.
    """
    line = F.transform(
        F.split(whole_text(docs["text"]), "\n"),
        lambda x: F.struct(F.xxhash64(x).alias("hash"), F.xxhash64(F.lit(1), x).alias("other"), F.regexp_count(x, F.lit(WORD)).alias("words")),
    )
    read = docs.select("doc_id", document_key(docs["doc_id"], docs["text"]).alias("key"), line.alias("lines"))
    found = store(read.select("doc_id", "key", windows(F.col("lines")).alias("windows")), "lines")
    marks = found.select(F.explode(F.array_distinct(F.transform("windows", lambda w: F.struct(w["mark"], w["at"])))).alias("m"))
    twice = store(marks.groupBy("m.mark").count().where("count > 1").select("mark"), "lines")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "w.start")
    near = store(
        found.select("doc_id", "key", F.explode("windows").alias("w"))
        .select("key", place.alias("place"), "w.start", "w.length", "w.hash", "w.mark")
        .join(twice, "mark", "left_semi"),
        "lines",
    )
    first = store(near.groupBy("hash", "length").agg(F.min("place").alias("first")), "lines")
    later = near.join(first, ["hash", "length"]).where(F.col("place") > F.col("first"))
    removed = later.select("key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("line"))
    return removed.groupBy("key").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated runs, in a struct ``row``, with ``n_lines`` and the removed lines' numbers.

    A document may lose all its lines; its text is then empty. Null texts stay
    null. Rows equal in id and text are one document and come out alike.
    """
    removed = store(repeated_runs(docs), "lines")
    rows = docs.select(document_key(docs["doc_id"], docs["text"]).alias("key"), whole_row(docs).alias("row"))
    gone = F.col("removed")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    text = bind(F.split(F.col("row.text"), "\n"), kept)
    # The lists grow with the corpus: both sides are shuffled at any size, and a hot key can be split.
    return rows.join(removed.hint("merge"), "key", "left").select(
        F.when(gone.isNull(), F.col("row")).otherwise(F.col("row").withField("text", text)).alias("row"),
        F.size(F.split(whole_text(F.col("row.text")), "\n")).alias("n_lines"),
        F.coalesce(gone, F.array().cast("array<int>")).alias("removed"),
    )
