"""Which rows a fold model trains on and which it is scored on.

Filters are plain predicates, so when the directed stay table is read from a
table partitioned by ``fold`` the fold test prunes partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.operators.stays import N_FOLDS

POLICIES = ("strict", "test_by_fold", "all_test")
EVAL_KINDS = ("valid", "oof", "holdout_0", "holdout_1")


def _c(name: str) -> Column:
    return F.col(name)


def train_condition(fold: int, policy: str) -> Column:
    strict = (_c("fold") != fold) & (_c("dcount") > 0) & (_c("istest") == 0)
    if policy == "strict":
        return strict
    if policy == "test_by_fold":
        visible_test = (_c("istest") == 1) & (_c("icount") > 0) & (_c("reverse") == 0)
        return (_c("fold") != fold) & (_c("dcount") > 0) & ((_c("istest") == 0) | visible_test)
    if policy == "all_test":
        return strict | ((_c("istest") == 1) & (_c("icount") > 0))
    raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")


def eval_condition(fold: int, kind: str, min_len: int = 4) -> Column:
    if kind == "valid":
        return (
            (_c("fold") == fold)
            & (_c("istest") == 0)
            & (_c("icount") == 0)
            & (_c("reverse") == 0)
            & (_c("n") >= min_len)
        )
    if kind == "oof":
        return (
            (_c("fold") == fold)
            & (_c("reverse") == 0)
            & (_c("n") >= 4)
            & (
                ((_c("istest") == 0) & (_c("icount") <= 1))
                | ((_c("istest") == 1) & (_c("icount") == 1))
            )
        )
    if kind in ("holdout_0", "holdout_1"):
        pos = int(kind[-1])
        return (_c("istest") == 1) & (_c("icount") == pos) & (_c("reverse") == 0)
    raise ValueError(f"unknown kind {kind!r}; expected one of {EVAL_KINDS}")


def training_rows(trips: DataFrame, fold: int, policy: str = "strict") -> DataFrame:
    return trips.filter(train_condition(fold, policy))


def evaluation_rows(trips: DataFrame, fold: int, kind: str = "valid", min_len: int = 4) -> DataFrame:
    return trips.filter(eval_condition(fold, kind, min_len))


def split_sizes(trips: DataFrame, n_folds: int = N_FOLDS, min_len: int = 4) -> DataFrame:
    """Training and validation row counts for every held-out fold and policy.

    Rows are first reduced to counts per fold and row type (a handful of rows),
    and only those counts are crossed with the folds and policies.
    """
    strict_row = (_c("dcount") > 0) & (_c("istest") == 0)
    visible_test = (_c("dcount") > 0) & (_c("istest") == 1) & (_c("icount") > 0) & (_c("reverse") == 0)
    any_visible_test = (_c("istest") == 1) & (_c("icount") > 0)
    valid_row = (_c("istest") == 0) & (_c("icount") == 0) & (_c("reverse") == 0) & (_c("n") >= min_len)
    kinds = trips.groupBy(
        "fold",
        strict_row.alias("a"),
        visible_test.alias("b"),
        any_visible_test.alias("c"),
        valid_row.alias("v"),
    ).agg(F.count(F.lit(1)).alias("cnt"))
    held = kinds.withColumn("f", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    other = _c("fold") != _c("f")
    policy_rows = F.explode(
        F.array(
            F.struct(F.lit("strict").alias("policy"), (other & _c("a")).alias("t")),
            F.struct(F.lit("test_by_fold").alias("policy"), (other & (_c("a") | _c("b"))).alias("t")),
            F.struct(F.lit("all_test").alias("policy"), ((other & _c("a")) | _c("c")).alias("t")),
        )
    )
    exploded = held.select("f", "cnt", "fold", "v", policy_rows.alias("p"))
    return (
        exploded.groupBy(F.col("f").cast("int").alias("fold"), F.col("p.policy").alias("policy"))
        .agg(
            F.sum(F.when(_c("p.t"), _c("cnt")).otherwise(0)).cast("long").alias("train_rows"),
            F.sum(F.when((_c("fold") == _c("f")) & _c("v"), _c("cnt")).otherwise(0))
            .cast("long")
            .alias("valid_rows"),
        )
    )
