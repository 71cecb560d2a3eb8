"""Column expressions and small helpers shared by the corpus operators.

A document table has at least ``doc_id`` and ``text``; further columns are
carried along untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.sources.workspace import new_output_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are what stands between these white-space characters.
SPACES = r"\x20\x09-\x0D"


def whole_text(text: Column) -> Column:
    """The text, an empty one where it is null."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; null counts as empty.

    ``lower`` does the same and much faster where every character is ASCII.
    """
    text = whole_text(text)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def split_words(text: Column, between: str) -> Column:
    """The words of ``text``, what matches ``between`` standing between them."""
    return F.filter(F.split(text, between), lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words between white space; null and empty texts have none."""
    return F.size(split_words(whole_text(text), f"[{SPACES}]+")).cast("long")


def document_key(doc_id: Column, text: Column) -> Column:
    """128 bits that name a document by id and text.

    Joins a document to what was found out about it. Rows that repeat both id
    and text share the key, and so whatever is decided on it; it doesn't depend
    on how the rows are partitioned, so a recomputed task agrees with the first.
    """
    return F.struct(
        F.xxhash64(doc_id, text).alias("a"),
        F.xxhash64(F.lit(1), text, doc_id).alias("b"),
    )


def whole_row(table: DataFrame) -> Column:
    """All columns of ``table`` in one struct, so that added columns can't clash with them."""
    return F.struct(*[table[f"`{c}`"] for c in table.columns])


def row_mark(table: DataFrame) -> Column:
    """A hash of all columns, which orders the rows alike however the table is partitioned; equal rows tie."""
    others = [table[f"`{c}`"] for c in table.columns if c not in ("doc_id", "text")]
    return F.xxhash64(table["doc_id"], table["text"], F.to_json(F.struct(*others)) if others else F.lit(""))


def store(table: DataFrame, job: str) -> DataFrame:
    """Write ``table`` to a new folder under the shared root and continue from the files."""
    path = new_output_dir(table.sparkSession, job)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
