"""Candidate lists written by ranking models: reshaping, averaging, blending, auditing.

A list is one row ``(utrip_id, family, run, fold, split, city_ids, scores)``.
Operators work on the array form where they can (softmax, exclusion,
first-occurrence) - those need no shuffle at all.  Steps that combine lists of
one trip (averaging, blending, ranking) cluster on ``utrip_id``: the lists are
hash-partitioned on ``utrip_id`` once, when exact repeats are removed, and every
later grouping or window whose key contains ``utrip_id`` reuses that layout.
City keys are never used alone as a shuffle key, since one city appears in most
lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.sizing import broadcast_if_small
from tripcast.sources.tables import LIST_KEY

FAMILIES = ("recurrent", "mlp", "transformer")
FOLD_LISTS = {"transformer": 5, "recurrent": 1, "mlp": 1}
BLEND_WEIGHTS = {"recurrent": 0.32, "transformer": 0.34, "mlp": 0.34}
LIST_COLUMNS = [*LIST_KEY, "city_ids", "scores"]
# Lists whose listed cities one task holds.
TASK_LISTS = 4_000


def distinct_lists(lists: DataFrame) -> DataFrame:
    """Drop exact repeat rows.

    The de-duplication is an aggregate on every column, combined map-side
    before its exchange, so a list repeated a very large number of times never
    gathers in one task; per-trip steps cluster on ``utrip_id`` afterwards.
    """
    return lists.select(*LIST_COLUMNS).dropDuplicates(LIST_COLUMNS)


def tasks_for(lists: DataFrame) -> int:
    """Into how many tasks the work on ``lists`` is cut: as many as there are cores, and more for more lists."""
    return max(lists.sparkSession.sparkContext.defaultParallelism, -(-lists.count() // TASK_LISTS))


def _pairs():
    n = F.least(F.size("city_ids"), F.size("scores"))
    return F.arrays_zip(
        F.slice("city_ids", 1, n).alias("city_id"), F.slice("scores", 1, n).alias("score")
    )


def to_long(lists: DataFrame, first_only: bool = False, carry: list[str] | None = None) -> DataFrame:
    """One row per listed position (up to the shorter array): ``rank``, ``city_id``, ``score``.

    With ``first_only`` a city listed twice keeps only its first position.
    ``carry`` names extra list columns to keep on every row.
    """
    carry = carry or []
    pairs = _pairs()
    if first_only:
        pairs = F.filter(
            F.transform(pairs, lambda p, i: F.struct(p["city_id"].alias("city_id"), p["score"].alias("score"), (i + 1).alias("pos"))),
            lambda p: F.array_position(F.col("city_ids"), p["city_id"]) == p["pos"],
        )
        exploded = lists.select(*LIST_KEY, *carry, F.explode(pairs).alias("p"))
        return exploded.select(
            *LIST_KEY,
            *carry,
            F.col("p.pos").cast("int").alias("rank"),
            F.col("p.city_id").alias("city_id"),
            F.col("p.score").alias("score"),
        )
    exploded = lists.select(*LIST_KEY, *carry, F.posexplode(pairs).alias("pos", "p"))
    return exploded.select(
        *LIST_KEY,
        *carry,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.city_id").alias("city_id"),
        F.col("p.score").alias("score"),
    )


def exclude_cities(lists: DataFrame, cities: list[int]) -> DataFrame:
    """Drop the given cities from every list and renumber ranks in the old order (no shuffle)."""
    banned = F.array(*[F.lit(int(c)).cast("long") for c in cities]) if cities else F.array().cast("array<bigint>")
    kept = F.filter(_pairs(), lambda p: ~F.array_contains(banned, p["city_id"]))
    exploded = lists.select(*LIST_KEY, F.posexplode(kept).alias("pos", "p"))
    return exploded.select(
        *LIST_KEY,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("p.city_id").alias("city_id"),
        F.col("p.score").alias("score"),
    )


def restrict_to(lists: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep listed cities found in ``vocabulary`` (a ``city_id`` table); renumber ranks per list.

    Lists that share a key but differ in content are told apart by a hash of
    their content.  They are partitioned by it while still one row per list, so
    renumbering shuffles no exploded rows.  The vocabulary grows with the
    cities, not the lists, and is broadcast after a count, so a city that many
    lists name is no hot key.
    """
    long = to_long(with_list_uid(lists).repartition("list_uid"), carry=["list_uid"])
    kept = long.join(broadcast_if_small(vocabulary.select("city_id").distinct()), "city_id", "left_semi")
    w = Window.partitionBy(*LIST_KEY, "list_uid").orderBy("rank")
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).drop("list_uid")


def with_list_uid(lists: DataFrame) -> DataFrame:
    return lists.withColumn("list_uid", F.xxhash64(*LIST_COLUMNS))


def softmax_lists(lists: DataFrame, scale: float = 1.0) -> DataFrame:
    """Per list, ``exp(s (x - max)) / sum`` over its positions.

    Computed on the list's arrays with higher-order functions, then exploded:
    each list is normalised inside the row that holds it, so there is no
    window and no exchange.  The list maximum is paired with every position
    through ``array_repeat`` rather than read inside the lambda, and the sum
    is taken below the explode, so each is computed once per list.  Null
    scores stay null and count as zero in the sum; a list whose scores are all
    null gets null probabilities rather than a division by zero.
    """
    pairs = _pairs()
    top = F.array_max(F.slice("scores", 1, F.size(pairs)))
    shifted = F.arrays_zip(pairs.alias("pair"), F.array_repeat(top, F.size(pairs)).alias("top"))
    expd = F.transform(
        shifted,
        lambda z: F.struct(
            z["pair"]["city_id"].alias("city_id"),
            F.exp((z["pair"]["score"] - z["top"]) * F.lit(float(scale))).alias("e"),
        ),
    )
    staged = lists.select(*LIST_KEY, expd.alias("_exp"))
    staged = staged.withColumn(
        "_total", F.aggregate("_exp", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["e"], F.lit(0.0)))
    )
    # The outer explode keeps the optimiser from copying the array expressions
    # into an inferred non-empty filter; empty lists are dropped right after.
    exploded = staged.select(*LIST_KEY, "_total", F.posexplode_outer("_exp").alias("pos", "q"))
    return exploded.filter(F.col("pos").isNotNull()).select(
        *LIST_KEY,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("q.city_id").alias("city_id"),
        F.try_divide(F.col("q.e"), F.col("_total")).alias("p"),
    )


def average_fold_lists(lists: DataFrame, n_lists: dict[str, int] = FOLD_LISTS, tasks: int | None = None) -> DataFrame:
    """Per ``(family, split, utrip_id, city_id)``: sum of list scores over ``n_lists[family]``.

    An absent city counts as zero, so the divisor is the number of lists the
    family should have, not the number present.  A city listed twice in one list
    counts at its first position.

    The lists are hash-partitioned on ``utrip_id`` while still one row per
    list, before they are exploded: the averaging, the per-trip blend and the
    per-trip ranking that follow all key on ``utrip_id`` plus other columns, so
    this one exchange serves them all.  A trip holds a bounded number of lists
    (families x folds), so the key is never hot.  The number of ``tasks`` grows
    with the lists (they are counted where it isn't given), since exploded rows
    take far more memory than the lists that are exchanged.
    """
    long = to_long(lists.repartition(tasks or tasks_for(lists), "utrip_id"), first_only=True)
    divisor = F.coalesce(
        *[F.when(F.col("family") == fam, F.lit(float(n))) for fam, n in n_lists.items()], F.lit(1.0)
    )
    return long.groupBy("family", "split", "utrip_id", "city_id").agg(
        (F.sum("score") / divisor).alias("score")
    )


def family_scores(averaged: DataFrame) -> DataFrame:
    """One row per ``(split, utrip_id, city_id)`` with each family's averaged score (0 if absent)."""
    return averaged.groupBy("split", "utrip_id", "city_id").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("family") == fam, F.col("score"))), F.lit(0.0)).alias(fam)
            for fam in FAMILIES
        ]
    )


def blended_scores(averaged: DataFrame, weights: dict[str, float] = BLEND_WEIGHTS) -> DataFrame:
    """Weighted sum of the families' averaged scores, ranked per trip and split."""
    per_city = family_scores(averaged)
    blended = sum((F.col(f) * F.lit(w) for f, w in weights.items()), F.lit(0.0))
    w = Window.partitionBy("split", "utrip_id").orderBy(F.desc(F.round("blended", 12)), F.asc("city_id"))
    return per_city.withColumn("blended", blended).withColumn("rank", F.row_number().over(w).cast("int")).select(
        "split", "utrip_id", "city_id", "blended", "rank"
    )


def mix_stages(averaged: DataFrame, a: float = 0.0, b: float = 0.0) -> DataFrame:
    """``(p0 + s(a) p1 + s(b) p2) / (1 + s(a) + s(b))`` of recurrent, transformer and mlp scores."""
    from tripcast.functions.columns import sigmoid

    sa, sb = sigmoid(a), sigmoid(b)
    per_city = family_scores(averaged)
    mixed = (F.col("recurrent") + F.lit(sa) * F.col("transformer") + F.lit(sb) * F.col("mlp")) / F.lit(1.0 + sa + sb)
    return per_city.select("split", "utrip_id", "city_id", mixed.alias("mixed"))


def top_k_rows(ranked: DataFrame, score: str, k: int, partition: list[str]) -> DataFrame:
    """The best ``k`` rows per partition by ``(score desc, city_id asc)`` with a 1-based rank."""
    w = Window.partitionBy(*partition).orderBy(F.desc(F.round(score, 12)), F.asc("city_id"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def audit_lists(lists: DataFrame, full_length: int = 50) -> DataFrame:
    """Every list with a defect: repeats, versions, repeated cities, rising scores, short or mismatched."""
    # Repeats of a row collapse map-side first; the flags depend only on the
    # row's content, so they are computed once per distinct row.
    distinct_rows = lists.groupBy(*LIST_KEY, "city_ids", "scores").agg(F.count(F.lit(1)).alias("_copies"))
    per_row = distinct_rows.select(
        *LIST_KEY,
        "_copies",
        F.size("city_ids").alias("_size"),
        (F.size(F.array_distinct("city_ids")) < F.size("city_ids")).alias("_rep"),
        F.exists(
            F.sequence(F.lit(2), F.greatest(F.size("scores"), F.lit(2))),
            lambda i: F.coalesce(F.try_element_at("scores", i) > F.try_element_at("scores", i - 1), F.lit(False)),
        ).alias("_asc"),
        (F.size("city_ids") != F.size("scores")).alias("_mis"),
    )
    grouped = per_row.groupBy(*LIST_KEY).agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_size").alias("_len"),
        F.bool_or("_rep").alias("repeated_city"),
        F.bool_or("_asc").alias("ascending_scores"),
        F.bool_or("_mis").alias("mismatch"),
    )
    length = F.when(F.col("versions") == 1, F.col("_len")).cast("int")
    out = grouped.withColumn("length", length).withColumn("short", F.col("length") < full_length)
    defect = (
        (F.col("copies") > 1)
        | F.col("repeated_city")
        | F.col("ascending_scores")
        | F.coalesce(F.col("short"), F.lit(False))
        | F.col("mismatch")
    )
    return out.filter(defect).select(
        *LIST_KEY, "copies", "versions", "length", "repeated_city", "ascending_scores", "short", "mismatch"
    )


def missing_family_lists(test_trips: DataFrame, lists: DataFrame, families=FAMILIES) -> DataFrame:
    """``(utrip_id, family)`` pairs of test trips with no 'test' list from that family."""
    wanted = test_trips.select("utrip_id").distinct().select(
        "utrip_id", F.explode(F.array(*[F.lit(f) for f in families])).alias("family")
    )
    present = lists.filter(F.col("split") == "test").select("utrip_id", "family").distinct()
    return wanted.join(present, ["utrip_id", "family"], "left_anti")
