"""Column expressions used across the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so the
work stays inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A decimal number, optionally signed, with an optional exponent.
NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def normalize_label(c: str | Column) -> Column:
    """Trim, lower-case and turn the empty string into null."""
    return F.nullif(F.lower(strip_space(c)), F.lit(""))


def weekday(c: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col_of(c))


def signed_log(c: str | Column) -> Column:
    """sign(x) * ln(1 + |x|) as a double."""
    x = col_of(c).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def sigmoid(x: float) -> float:
    import math

    return 1.0 / (1.0 + math.exp(-x))


def null_safe_key(*cols: str) -> Column:
    """A struct usable as a grouping key where null is a value of its own."""
    return F.struct(*[F.col(c) for c in cols])


def array_dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays of equal length, in double."""
    return F.aggregate(
        F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def zeros(d: int) -> Column:
    """An array of ``d`` float zeros."""
    return F.array_repeat(F.lit(0.0).cast("float"), d)
