"""Mixing sources to target weights by pivotal rounding of copy counts.

Every document of a source has the same expected number of copies, in general
a fraction. Pivotal rounding turns the fractions into whole copies at random:
two documents meet, words move from one's share to the other's until one share
is whole, and the other goes on to the next meeting. What moves is counted in
words, so the source keeps its total exactly until the very last document.
Meetings happen in groups of about ``FAN_IN`` documents, whose last open shares
meet on the next level: a reduction tree over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions.sizing import broadcast_if_small, dense_index
from tripcast.llm.documents import document_key, store, whole_row, word_count

# Weights of the sources in their order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# The mix's size as a share of all sources, and the most a source is repeated.
TOTAL = 1.5
MOST = 2.0
# Bits of the hash that one level of the tree takes: groups of about 64.
FAN_BITS = 6
# Shares this close to a whole number count as whole.
CLOSE = 1e-9
SEED = 10


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)``: words each source gives to the mix.

    Sources weigh ``WEIGHTS`` in their code point order, null last. They share
    ``TOTAL`` of all words by weight, but none gives over ``MOST`` times its
    own; what it can't give is shared among the others, until none is above.
    Only sums over the sources reach the driver.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_index(sums.withColumn("last", F.col("source").isNull()), ["last", "source"], "place")
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    sources = store(
        ranked.select("source", "source_size", F.get(weights, (F.col("place") % len(WEIGHTS)).cast("int")).alias("weight")),
        "mixture",
    )
    most = MOST * F.col("source_size")
    level, full = 0.0, -1
    while True:
        above = most <= level * F.col("weight")
        total, given, weight, count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(above, most).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))),
            F.count_if(above),
        ).first()
        if count == full or not weight:
            break
        level, full = (TOTAL * total - given) / weight, count
    return sources.select("source", "source_size", F.least(most, level * F.col("weight")).alias("target"))


def meet(state: Column, item: Column) -> Column:
    """One meeting: moves words between the open share and ``item`` until one of them is whole."""
    held = state["open"]
    gain = F.least((1 - held["share"]) * held["size"], item["share"] * item["size"])
    loss = F.least(held["share"] * held["size"], (1 - item["share"]) * item["size"])
    # Each outcome's probability makes the expected change zero.
    rises = item["luck"] * (gain + loss) < loss
    held_ends = F.when(rises, gain == (1 - held["share"]) * held["size"]).otherwise(loss == held["share"] * held["size"])
    moved = F.when(rises, gain).otherwise(-loss)

    def share(of: Column, value: Column) -> Column:
        bounded = F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))
        return F.struct(of["key"].alias("key"), of["size"].alias("size"), bounded.alias("share"), of["luck"].alias("luck"))

    def settled(of: Column, extra: Column) -> Column:
        return F.struct(of["key"].alias("key"), extra.cast("int").alias("extra"))

    going_on = F.when(held_ends, share(item, item["share"] - moved / item["size"])).otherwise(
        share(held, held["share"] + moved / held["size"])
    )
    ended = F.when(held_ends, settled(held, rises)).otherwise(settled(item, ~rises))
    return F.when(held.isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(
        F.struct(going_on.alias("open"), F.concat(state["done"], F.array(ended)).alias("done"))
    )


def round_shares(shares: DataFrame) -> DataFrame:
    """``(key, extra)``: 0 or 1 for every row of ``shares(source, key, size, share)``, share between 0 and 1.

    Per source the words of the rows that get 1 sum to the expected number, but
    for the last row. The same rows give the same result in any partitioning.
    """

    def luck(key: str, level: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(SEED), F.lit(level), key), F.lit(1 << 53)) / F.lit(float(1 << 53))

    item = "struct<key:struct<a:bigint,b:bigint>,size:double,share:double,luck:double>"
    first = F.struct("key", "size", "share", luck("key", 0).alias("luck")).cast(item)
    shares = store(shares.select("source", first.alias("item")), "mixture")
    largest = shares.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    bits = -(-max(largest.bit_length() - FAN_BITS, 0) // FAN_BITS) * FAN_BITS
    start = F.struct(
        F.lit(None).cast(item).alias("open"),
        F.array().cast("array<struct<key:struct<a:bigint,b:bigint>,extra:int>>").alias("done"),
    )
    settled = None
    while bits >= 0:
        group = F.shiftrightunsigned(F.xxhash64("item.key"), 64 - bits) if bits else F.lit(0)
        met = (
            shares.groupBy("source", group.alias("group"))
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("source", F.aggregate("items", start, meet).alias("state"))
        )
        met = store(met.select("source", "state.open", "state.done"), "mixture")
        done = met.select(F.explode("done").alias("d")).select("d.*")
        settled = done if settled is None else settled.union(done)
        renewed = F.col("open").withField("luck", luck("open.key", bits + 1))
        shares = met.where("open is not null").select("source", renewed.alias("item"))
        bits -= FAN_BITS
    last = shares.select("item.key", (F.col("item.luck") < F.col("item.share")).cast("int").alias("extra"))
    return settled.union(last)


def copy_counts(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copies by document key, and the sources' targets, for ``sizes(key, source, size)``.

    Rows with the same key share one decision and count as one item of their joint size.
    """
    targets = store(source_targets(sizes), "mixture")
    items = sizes.groupBy("key", "source").agg(F.sum("size").cast("double").alias("size"))
    known = broadcast_if_small(targets.withColumnRenamed("source", "of"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(F.col("rate") + CLOSE)
    items = store(
        items.join(known, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .select("key", "source", "size", whole.cast("int").alias("whole"), F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("share")),
        "mixture",
    )
    open_shares = items.where((F.col("share") > CLOSE) & (F.col("size") > 0))
    extra = store(round_shares(open_shares.select("source", "key", "size", "share")), "mixture")
    copies = items.join(extra, "key", "left").select("key", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))
    return store(copies, "mixture"), targets


def mix_plan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted. Documents without words add nothing to any total and get the whole
    part of their source's rate. A null source is a source of its own.
    """
    key = document_key(F.struct(docs["doc_id"], docs["source"]), docs["text"])
    rows = store(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"), key.alias("key")), "mixture")
    copies, targets = copy_counts(rows)
    known = broadcast_if_small(targets.withColumnRenamed("source", "of"))
    return (
        rows.join(copies, "key")
        .join(known, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each document as many times as it has copies, none for some."""
    key = document_key(F.struct(docs["doc_id"], docs["source"]), docs["text"])
    copies, _ = copy_counts(store(docs.select("source", word_count(docs["text"]).alias("size"), key.alias("key")), "mixture"))
    rows = docs.select(key.alias("key"), whole_row(docs).alias("row")).join(copies.where("copies > 0"), "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
