"""Pretrained word vectors and frozen embedding tables built from them.

The vector file arrives as ``(line_no, line)`` rows.  Parsing is per row with
built-in string and array functions; the later line of a repeated token wins
through a ``max_by`` aggregate.  The three alignment rules tie a vector to a
category code by name, by the code's digits or by file position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.columns import strip_space, zeros
from tripcast.functions.sizing import dense_index


def split_vector_lines(lines: DataFrame, d: int = 25) -> DataFrame:
    """Every line with its fields and whether it is a valid ``token v1 .. vd`` line.

    Fields are separated by runs of white space; leading and trailing white
    space is ignored.  A valid line has exactly ``d + 1`` fields whose last
    ``d`` parse as numbers.
    """
    parts = lines.select("line_no", F.split(strip_space("line"), r"\s+").alias("_f"))
    parts = parts.withColumn("_nums", F.transform(F.slice("_f", 2, d), lambda x: x.try_cast("double")))
    valid = (
        (F.size("_f") == d + 1)
        & (F.element_at("_f", 1) != "")
        & F.forall("_nums", lambda v: v.isNotNull())
    )
    return parts.withColumn("valid", F.coalesce(valid, F.lit(False)))


def read_word_vectors(lines: DataFrame, d: int = 25) -> DataFrame:
    """One row per token: the vector of its valid line with the greatest ``line_no``."""
    parsed = split_vector_lines(lines, d).filter("valid")
    rows = parsed.select(
        F.element_at("_f", 1).alias("token"),
        "line_no",
        F.transform("_nums", lambda v: v.cast("float")).alias("vector"),
    )
    latest = rows.groupBy("token").agg(F.max_by(F.struct("line_no", "vector"), "line_no").alias("_v"))
    return latest.select("token", F.col("_v.line_no").alias("line_no"), F.col("_v.vector").alias("vector"))


def dropped_lines(lines: DataFrame, d: int = 25) -> DataFrame:
    """How many lines were dropped as invalid."""
    return split_vector_lines(lines, d).agg(F.count_if(~F.col("valid")).cast("long").alias("dropped_lines"))


def vectors_by_name(dictionary: DataFrame, vectors: DataFrame, column: str, d: int = 25) -> DataFrame:
    """Row ``code + 1`` of ``column``'s dictionary gets the vector whose lower-cased token equals the value.

    Several matching tokens: the greatest ``line_no`` wins.  Row 0 (padding)
    and unmatched values get zeros.
    """
    by_lower = vectors.groupBy(F.lower("token").alias("_key")).agg(
        F.max_by("vector", "line_no").alias("_vec")
    )
    entries = dictionary.filter(F.col("column_name") == column).select(
        (F.col("code") + 1).cast("int").alias("row"), F.col("value").alias("country")
    )
    padding = dictionary.sparkSession.range(1).select(
        F.lit(0).cast("int").alias("row"), F.lit(None).cast("string").alias("country")
    )
    rows = entries.unionByName(padding)
    joined = rows.join(by_lower, rows["country"] == by_lower["_key"], "left")
    return joined.select(
        "row",
        "country",
        F.col("_vec").isNotNull().alias("matched"),
        F.coalesce(F.col("_vec"), zeros(d)).alias("vector"),
    )


def code_range(dictionary: DataFrame, column: str = "city_id") -> DataFrame:
    """Codes ``0 .. count`` of a column: 0 for padding and ``code + 1`` per dictionary entry."""
    entries = dictionary.filter(F.col("column_name") == column).select((F.col("code") + 1).cast("long").alias("code"))
    return entries.unionByName(dictionary.sparkSession.range(1).select(F.col("id").alias("code")))


def vectors_by_id_token(codes: DataFrame, vectors: DataFrame, d: int = 25) -> DataFrame:
    """Code ``i`` gets the vector of the token spelling ``i`` in decimal; zeros otherwise."""
    keyed = codes.select(F.col("code").cast("int").alias("code"), F.col("code").cast("string").alias("_tok"))
    joined = keyed.join(vectors.select(F.col("token").alias("_tok"), F.col("vector").alias("_vec")), "_tok", "left")
    return joined.select(
        "code", F.col("_vec").isNotNull().alias("matched"), F.coalesce(F.col("_vec"), zeros(d)).alias("vector")
    )


def vectors_by_position(codes: DataFrame, vectors: DataFrame, d: int = 25) -> DataFrame:
    """Code ``i`` gets the ``i``-th vector in ``line_no`` order; codes past the end get zeros."""
    positioned = dense_index(vectors.select("token", "line_no", "vector"), ["line_no"], "code")
    joined = codes.select(F.col("code").cast("long").alias("code")).join(positioned, "code", "left")
    return joined.select(
        F.col("code").cast("int").alias("code"), "token", F.coalesce(F.col("vector"), zeros(d)).alias("vector")
    )
