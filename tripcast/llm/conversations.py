"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, the assistant last. ``repair`` finds, for every
conversation, the cheapest edits that make it sound:

=========  ====  ===========================================================
Edit       Cost  Meaning
=========  ====  ===========================================================
K keep     0     the turn stays
R rerole   1     the turn stays under the role that is due, user or assistant
D delete   2     the turn goes; blank and repeated turns must go
I insert   5     an empty turn of the role that is due
=========  ====  ===========================================================

A truncated turn that stays costs 5 more. Of equally cheap repairs the one
whose edit letters come first in ASCII order wins.

The search is Knuth's generalisation of Dijkstra's algorithm. An item says that
the turns from one place on, met in one state of the grammar, can be made sound;
its weight is (cost, edits). Each edit deduces an item from the one after it and
never makes it lighter, so the first time an item leaves the agenda its weight
is final. In a given state each letter leads to one item only, so letters break
ties without comparing whole strings.

Long conversations are cut into blocks of ``BLOCK`` turns. The lightest way
through a block is found for each pair of grammar states at its ends, in
whatever task holds the block; joining the blocks of a conversation then only
chooses among those ways. Texts are shuffled once, to write the repaired turns.

Turns are ordered by ``turn`` (null first), then by role and by a digest of the
text. A null role or text counts as empty. Rows with a null ``conv_id`` are one
conversation. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.documents import store, whole_text

BLOCK = 4096
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The role that is due in each state, and the state after it.
DUE = ("user", "user", "assistant", "user")
AFTER_DUE = (USER, USER, ASSISTANT, USER)
# Edits that end a conversation soundly from each state.
CLOSING = ("", "II", "I", "")
ORDER = ("conv_id", "turn", "role", "digest")


def lightest_ways(initials: str, faults: str, last: int) -> dict[int, tuple[int, str]]:
    """For each state before these turns from which ``last`` can be reached after them: least cost and its edits.

    ``faults`` has one letter per turn: b(lank), d(uplicate), t(runcated) or ``-``.
    Insertions after the last turn are left to whatever follows.
    """
    turns = len(initials)
    final: dict[tuple[int, int], tuple[int, str, tuple | None]] = {}
    # Weights compare by cost, then by turns covered, then by edit letter.
    agenda: list[tuple] = [(0, 0, "", (turns, last), None)]
    missing = 4
    while agenda and missing:
        cost, covered, letter, item, rest = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, letter, rest)
        place, state = item
        missing -= place == 0
        if place < turns:
            for before in range(4):
                if AFTER_DUE[before] == state:
                    heapq.heappush(agenda, (cost + INSERT, covered, "I", (place, before), item))
        if place:
            initial, fault = initials[place - 1], faults[place - 1]
            heapq.heappush(agenda, (cost + DELETE, covered + 1, "D", (place - 1, state), item))
            if fault not in "bd":
                stays = cost + (TRUNCATED if fault == "t" else 0)
                for before in range(4):
                    if AFTER[before].get(initial) == state:
                        heapq.heappush(agenda, (stays, covered + 1, "K", (place - 1, before), item))
                    if AFTER_DUE[before] == state:
                        heapq.heappush(agenda, (stays + REROLE, covered + 1, "R", (place - 1, before), item))
    ways = {}
    for state in range(4):
        if (0, state) in final:
            letters, item = [], (0, state)
            while item is not None:
                _, letter, rest = final[item]
                letters.append(letter)
                item = rest
            ways[state] = (final[0, state][0], "".join(letters))
    return ways


@lru_cache(maxsize=10_000)
def block_ways(initials: str, faults: str) -> list[dict]:
    """The lightest way through a block for every pair of states at its ends."""
    return [
        {"first": first, "last": last, "cost": cost, "edits": edits}
        for last in range(4)
        for first, (cost, edits) in lightest_ways(initials, faults, last).items()
    ]


def join_blocks(blocks: list[list[dict]]) -> tuple[int, list[str]]:
    """Cost and edits, block by block, of the lightest way through all blocks of a conversation."""
    rest = {state: INSERT * len(edits) for state, edits in enumerate(CLOSING)}
    choices = []
    for ways in reversed(blocks):
        best: dict[int, tuple[int, str, int]] = {}
        for way in ways:
            if way["last"] in rest:
                weight = (way["cost"] + rest[way["last"]], way["edits"], way["last"])
                best[way["first"]] = min(best.get(way["first"], weight), weight)
        choices.append(best)
        rest = {state: weight[0] for state, weight in best.items()}
    state, edits = START, []
    for best in reversed(choices):
        _, letters, state = best[state]
        edits.append(letters)
    edits[-1] += CLOSING[state]
    return rest[START], edits


WAYS = "array<struct<first: int, last: int, cost: long, edits: string>>"


def ways_through(initials: pa.Array, faults: pa.Array) -> pa.Array:
    ways = [block_ways(*turns) for turns in zip(initials.to_pylist(), faults.to_pylist())]
    way = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    return pa.array(ways, pa.list_(way))


def joined(blocks: pa.Array) -> pa.Array:
    repairs = [dict(zip(("cost", "edits"), join_blocks(ways))) for ways in blocks.to_pylist()]
    return pa.array(repairs, pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.string()))]))


def turns_of(table: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, digest, text)``: the columns that order turns, and their texts."""
    text = whole_text(table["text"])
    return table.select("conv_id", "turn", whole_text(table["role"]).alias("role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


def ordered_marks(table: DataFrame) -> DataFrame:
    """Every turn without its text: its place ``at`` in the order of all turns, role initial and first fault.

    The order is a range partitioning, so even one conversation spreads over tasks.
    """
    end = F.substring(F.rtrim(F.col("text"), F.lit(SPACE_CHARACTERS)), -1, 1)
    marks = turns_of(table).select(*ORDER, end.alias("end"), F.monotonically_increasing_id().alias("row"))
    marks = store(marks, "conversations")
    marks = store(marks.orderBy(*ORDER, "row").select(*ORDER, "end", F.monotonically_increasing_id().alias("at")), "conversations")
    first = marks.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    )
    initial = F.substring("role", 1, 1)
    return marks.join(first, "at", "left").select(
        *ORDER, "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault")
    )


def count_of(letters: Column | str, letter: str) -> Column:
    letters = F.col(letters) if isinstance(letters, str) else letters
    return F.length(letters) - F.length(F.translate(letters, letter, ""))


def illegal_pairs(initials: Column) -> Column:
    """Neighbours in a string of role initials that no sound conversation has: all but su, ua and au."""
    # A legal pair is marked before its second letter, which then still begins the next pair.
    marked = F.regexp_replace(initials, "(?<=[sa])(?=u)|(?<=u)(?=a)", "|")
    return F.greatest(F.length(initials) - 1, F.lit(0)) - count_of(marked, "|")


def plan_repairs(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per conversation its faults, cost and edits; and per block its edits with the key of its first turn.

    The first table has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits``:
    ``gaps`` counts turn numbers missing between the smallest and the largest,
    ``illegal`` the neighbouring roles that don't follow each other, the next
    three the turns by their first fault.
    """
    marks = store(ordered_marks(table), "conversations")
    turn = F.struct("at", "initial", "fault", "turn", "role", "digest")
    blocks = marks.groupBy("conv_id", F.shiftright("at", BLOCK.bit_length() - 1).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    blocks = blocks.select(
        "conv_id",
        "block",
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.fault", "").alias("faults"),
        F.col("turns")[0].alias("start"),
    )
    blocks = store(blocks.withColumn("ways", F.arrow_udf(ways_through, WAYS)("initials", "faults")), "conversations")
    numbers = marks.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    whole = blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "initials", "start"))).alias("blocks"),
        F.transform(F.array_sort(F.collect_list(F.struct("block", "ways"))), lambda b: b["ways"]).alias("ways"),
        *[
            F.sum(count_of("faults", letter)).cast("long").alias(name)
            for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))
        ],
    )
    whole = store(whole.withColumn("repair", F.arrow_udf(joined, "cost long, edits array<string>")("ways")).drop("ways"), "conversations")
    found = whole.join(numbers.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        illegal_pairs(F.array_join("blocks.initials", "")).cast("long").alias("illegal"),
        "repair.cost",
        F.array_join("repair.edits", "").alias("edits"),
    )
    starts = whole.select("conv_id", F.explode(F.arrays_zip(F.col("blocks.start").alias("start"), F.col("repair.edits").alias("edits"))).alias("b"))
    return found, starts.select("conv_id", "b.start.turn", "b.start.role", "b.start.digest", "b.start.at", "b.edits")


def edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns that follow in order; the edits of a block come before its first turn."""
    conversation, state, place, edits = object(), START, 0, deque()
    for batch in batches:
        ids, places, roles, texts = [], [], [], []

        def put(role: str, text: str) -> None:
            nonlocal state, place
            ids.append(conversation)
            places.append(place)
            roles.append(role)
            texts.append(text)
            place += 1
            state = AFTER[state][role[0]]

        def insert() -> None:
            while edits and edits[0] == "I":
                edits.popleft()
                put(DUE[state], "")

        for conv_id, role, text, more in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "edits"))):
            if conv_id != conversation:
                conversation, state, place, edits = conv_id, START, 0, deque()
            if more is not None:
                edits.extend(more)
                continue
            insert()
            edit = edits.popleft()
            if edit != "D":
                put(role if edit == "K" else DUE[state], text)
            insert()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field("conv_id").type), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
            ["conv_id", "place", "role", "text"],
        )


def repair(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and edits of every conversation, and the turns of the repaired ones.

    The second table has ``conv_id, place, role, text``. The turns of a
    conversation follow each other in one partition, so a reader can stream them.
    """
    found, starts = plan_repairs(table)
    rows = turns_of(table).unionByName(starts, allowMissingColumns=True)
    # Edits have a place and turns have none: edits sort first, in their order.
    rows = rows.repartition("conv_id").sortWithinPartitions(*ORDER, F.asc_nulls_last("at"))
    kind = table.schema["conv_id"].dataType.simpleString()
    turns = rows.select("conv_id", "role", "text", "edits").mapInArrow(edit_turns, f"conv_id {kind}, place long, role string, text string")
    return found, turns


def digest_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of every conversation that ``repair`` returns turns of."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if place == 0 else chr(10)}{role}:{text}".encode())
            yield lines(done, batch.schema.field("conv_id").type)
            last = batch.schema.field("conv_id").type
        if digest:
            yield lines([(conversation, digest.hexdigest())], last)

    def lines(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], id_type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"]
        )

    return turns.mapInArrow(digests, f"conv_id {kind}, sha256 string")
