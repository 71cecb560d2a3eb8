"""Secret scan: known forms by pattern, unknown ones by tests of randomness.

A long run of letters and digits may be a key or just a long word. Its encoding
is inferred (hexadecimal, base 32, base 64 or letters only) and its characters,
as positions in that alphabet, go through three tests that a random key passes:
chi-squared for an even use of the alphabet, the number of runs above and below
the middle, and the correlation of neighbours. Fisher's method joins the three
into one p-value. Over the whole corpus, runs of similar length form a family,
as long runs betray a pattern far more easily than short ones, and runs without
a digit, mostly words, are families of their own; within each family the
Benjamini-Hochberg procedure says which runs are not random, at a bounded share
of keys wrongly cleared. The others are reported.

A key often hangs on a name or path, as in ``/services/KEY``. So a run's tails
after its separators are tested too, those of each stretch between slashes, and
each long part between any separators. The longest tail that passes is
reported, then that of each stretch, then the parts that pass outside of these.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.documents import bind, store, whole_text

# Known forms: kind, pattern, capturing group, and the least length of that group.
# A run of one kind of character is matched whole, so its pattern can ask for the length itself.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
# Runs whose randomness is tested, the stretches between their slashes, and the parts between all their separators.
LEAST = 20
CANDIDATE = f"[A-Za-z0-9+/_-]{{{LEAST},}}={{0,6}}"
STRETCH = f"[A-Za-z0-9+_-]{{{LEAST},}}={{0,6}}"
PART = f"[A-Za-z0-9+]{{{LEAST},}}={{0,6}}"
# Where a tail can start, and how many are tried: a key itself holds few separators.
AFTER_SEPARATOR = "(?<=[/_-])(?=[^/_-])"
TAILS = 8
# Alphabets in the order of their values.
HEX = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
LETTERS = BASE64[:52]
# Letters of one case: vowels, rare consonants, frequent ones. Words use these groups unevenly and in turn.
ONE_CASE = "eaioujqxzkvwynrtslhdcmfgpb"
# Equal parts of an alphabet, in which chi-squared counts characters.
PARTS = 8
# Share of random runs among the cleared ones, and steps per unit of -ln p that are told apart.
FALSE_DISCOVERY = 0.05
STEPS = 20
# Matches whose positions are summed at a time.
CHUNK = 512


def running_sums(values: Column) -> Column:
    """The sum of all values before each one, in chunks so that time stays near linear."""

    def sums(of: Column, start: Column) -> Column:
        return F.aggregate(of, F.array(start), lambda so_far, x: F.concat(so_far, F.array(F.element_at(so_far, -1) + x)))

    def chunk(place: Column) -> Column:
        return F.slice(values, place * CHUNK + 1, F.lit(CHUNK))

    def total(of: Column) -> Column:
        return F.aggregate(of, F.lit(0), lambda so_far, x: so_far + x)

    places = F.sequence(F.lit(0), F.floor(F.size(values) / CHUNK).cast("int"))
    starts = sums(F.transform(places, lambda p: total(chunk(p))), F.lit(0))
    parts = F.transform(places, lambda p: F.slice(sums(chunk(p), F.get(starts, p)), F.lit(1), F.size(chunk(p))))
    return F.flatten(parts)


def spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """``(start, place, end, kind, value)`` of the matches whose group is long enough, in characters, end exclusive."""
    order = [k for k, *_ in FORMS].index(kind) if kind != "random" else len(FORMS)
    rule = F.lit(pattern)
    found = F.regexp_extract_all(text, rule, F.lit(0))

    def place(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), F.char_length)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, m: gap + F.char_length(m))
        ends = F.transform(F.arrays_zip(running_sums(steps).alias("before"), steps.alias("step")), lambda x: x["before"] + x["step"])
        value = F.regexp_extract_all(text, rule, F.lit(group)) if group else matches
        whole = F.arrays_zip(ends.alias("end"), matches.alias("match"), value.alias("value"))
        long_enough = F.filter(whole, lambda x: F.char_length(x["value"]) >= least)
        return F.transform(
            long_enough,
            lambda x: F.struct(
                (x["end"] - F.char_length(x["match"])).alias("start"),
                F.lit(order).alias("place"),
                x["end"].alias("end"),
                F.lit(kind).alias("kind"),
                x["value"].alias("value"),
            ),
        )

    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,value:string>>")
    return bind(found, lambda matches: F.when(F.size(matches) > 0, place(matches)).otherwise(none))


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation, error below 0.0002)."""
    return bind(F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z)), lambda x: 1 / (1 + F.exp(1.5976 * x + 0.07056 * x * x * x)))


def alphabet_use(values: Column, count: Column, size: Column) -> Column:
    """Chi-squared test that all parts of the alphabet are used alike (Wilson-Hilferty approximation)."""

    def seen(part: int) -> Column:
        return F.size(F.filter(values, lambda v: F.floor(v * PARTS / size) == part))

    expected = count / PARTS
    squares = sum((s - expected) * (s - expected) for s in map(seen, range(PARTS))) / expected
    free = PARTS - 1
    return upper_tail((F.pow(squares / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)


def neighbours(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    rest = F.size(values) - 1
    return F.zip_with(F.slice(values, F.lit(1), rest), F.slice(values, F.lit(2), rest), use)


def run_count(values: Column, count: Column, size: Column) -> Column:
    """Test that runs above and below the alphabet's middle are as many as chance makes them."""
    high = F.size(F.filter(values, lambda v: v >= size / 2))
    runs = 1 + total(neighbours(values, lambda a, b: ((a >= size / 2) != (b >= size / 2)).cast("double")))

    def tested(mean: Column) -> Column:
        variance = F.greatest((mean - 1) * (mean - 2) / (count - 1), F.lit(1e-6))
        return 2 * upper_tail(F.abs(runs - mean) / F.sqrt(variance))

    return F.when((high == 0) | (high == count), 1e-12).otherwise(bind(2 * high * (count - high) / count + 1, tested))


def serial_correlation(values: Column, count: Column) -> Column:
    """Test that neighbouring characters are unrelated."""

    def tested(mean: Column) -> Column:
        spread = total(F.transform(values, lambda v: (v - mean) * (v - mean)))
        joint = total(neighbours(values, lambda a, b: (a - mean) * (b - mean)))
        return F.when(spread == 0, 1e-12).otherwise(
            bind(spread, lambda s: 2 * upper_tail(F.abs(joint / F.greatest(s, F.lit(1e-9))) * F.sqrt(count)))
        )

    return bind(total(values) / count, tested)


def randomness(run: Column) -> Column:
    """-ln of the joint p-value of the three tests in steps of ``1 / STEPS``; low for random keys."""
    plain = F.rtrim(F.translate(run, "-_", "+/"), F.lit("="))

    one_case = plain.rlike("^([a-z]*|[A-Z]*)$")

    def tested(text: Column) -> Column:
        alphabet = (
            F.when(text.rlike("^[0-9a-f]*$"), HEX)
            .when(one_case, ONE_CASE)
            .when(text.rlike("^[A-Za-z]*$"), LETTERS)
            .when(text.rlike("^[A-Z2-7]*$"), BASE32)
            .otherwise(BASE64)
        )

        def joint(values: Column, size: Column) -> Column:
            count = F.size(values)
            tests = [alphabet_use(values, count, size), run_count(values, count, size), serial_correlation(values, count)]
            surprise = -sum(F.log(F.greatest(F.lit(1e-15), F.least(F.lit(1.0), p))) for p in tests)
            return bind(surprise, lambda x: F.floor(STEPS * (x - F.log(1 + x + x * x / 2))).cast("int"))

        values = F.transform(F.split(text, ""), lambda c: (F.instr(alphabet, c) - 1).cast("double"))
        return bind(values, lambda v: joint(v, F.char_length(alphabet)))

    return F.when(F.char_length(plain) < PARTS, 1000 * STEPS).otherwise(bind(F.when(one_case, F.lower(plain)).otherwise(plain), tested))


def tails(run: Column) -> Column:
    """The run and its last tails after a separator, longest first, as far as they are long enough."""

    def last(pieces: Column) -> Column:
        count = F.size(pieces)
        starts = F.sequence(F.greatest(F.lit(1), count - TAILS + 1), count)
        return F.transform(starts, lambda i: F.array_join(F.slice(pieces, i, count), ""))

    each = F.array_distinct(F.concat(F.array(run), bind(F.split(run, AFTER_SEPARATOR), last)))
    return F.filter(each, lambda t: F.char_length(t) >= LEAST)


def tested(value: Column, start: Column) -> Column:
    """``(start, end, family, surprise)`` of a piece of text that begins at ``start``."""
    size = F.char_length(value)
    return F.struct(
        start.alias("start"),
        (start + size).alias("end"),
        (F.floor(F.log2(size.cast("double"))).cast("int") * F.when(value.rlike("[0-9]"), 1).otherwise(-1)).alias("family"),
        randomness(value).alias("surprise"),
    )


def tested_run(run: Column) -> Column:
    """``tails`` of a run, those of the ``stretches`` between its slashes, and its ``parts``, each tested."""
    parts = spans(run["value"], PART, 0, LEAST, "random")
    # The last stretch has its tails in common with the run.
    stretches = F.filter(spans(run["value"], STRETCH, 0, LEAST, "random"), lambda s: s["end"] < F.char_length(run["value"]))

    def tested_tails(value: Column, end: Column) -> Column:
        return F.transform(tails(value), lambda t: tested(t, end - F.char_length(t)))

    return F.struct(
        tested_tails(run["value"], run["end"]).alias("tails"),
        F.transform(stretches, lambda s: tested_tails(s["value"], run["start"] + s["end"])).alias("stretches"),
        F.transform(parts, lambda p: tested(p["value"], run["start"] + p["start"])).alias("parts"),
    )


def cleared_from(runs: DataFrame) -> dict[int, int]:
    """For each family of ``runs(family, surprise)``, the surprise from which a run counts as not random.

    Counts per step replace the sorted p-values, so the procedure covers all
    runs without sorting them; one row per family reaches the driver.
    """
    counts = runs.groupBy("family", "surprise").agg(F.count(F.lit(1)).alias("n"))
    family = Window.partitionBy("family")
    falling = family.orderBy(F.desc("surprise"))
    allowed = FALSE_DISCOVERY * F.sum("n").over(falling) / F.sum("n").over(family)
    passed = counts.withColumn("allowed", allowed).where(F.exp(-F.col("surprise") / STEPS) <= F.col("allowed"))
    return {r["family"]: r["least"] for r in passed.groupBy("family").agg(F.min("surprise").alias("least")).collect()}


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``found``, an array of ``(start, place, end, kind)``.

    Spans are in characters, end exclusive, ordered by start and then by kind:
    ``assign`` (a credential assigned to a telling name), ``access`` (an access
    key id), ``hex`` (a long hexadecimal run), ``random`` (a run that passes for
    random and isn't one of the others). Null and empty texts hold none.
    """
    text = docs.select("doc_id", whole_text(docs["text"]).alias("text"))
    known = F.concat(*[spans(F.col("text"), pattern, group, least, kind) for kind, pattern, group, least in FORMS])
    runs = spans(F.col("text"), CANDIDATE, 0, LEAST, "random")
    scanned = store(
        text.select(
            "doc_id",
            F.transform(known, lambda s: s.dropFields("value")).alias("known"),
            F.transform(runs, tested_run).alias("runs"),
        ),
        "secrets",
    )
    tried = F.array_distinct(F.concat("r.tails", F.flatten("r.stretches"), "r.parts"))
    pieces = scanned.select(F.explode("runs").alias("r")).select(F.explode(tried).alias("p"))
    limits = cleared_from(pieces.select("p.family", "p.surprise"))

    def passes(piece: Column) -> Column:
        cleared = F.lit(False)
        for family, least in limits.items():
            cleared = cleared | ((piece["family"] == family) & (piece["surprise"] >= least))
        return ~cleared

    def longest(tested_tails: Column) -> Column:
        return F.slice(F.filter(tested_tails, passes), F.lit(1), F.lit(1))

    def apart(pieces: Column, taken: Column) -> Column:
        return F.filter(pieces, lambda p: ~F.exists(taken, lambda t: (p["end"] > t["start"]) & (p["start"] < t["end"])))

    def reported(run: Column) -> Column:
        within = bind(longest(run["tails"]), lambda tail: F.concat(apart(F.flatten(F.transform(run["stretches"], longest)), tail), tail))
        return bind(within, lambda taken: F.concat(apart(F.filter(run["parts"], passes), taken), taken))

    def places(found: Column) -> Column:
        return F.transform(found, lambda s: F.shiftleft(s["start"].cast("long"), 32) + s["end"])

    # As single numbers, spans are told apart by hashing, however many a text holds.
    unnamed = F.array_except(places(F.flatten(F.transform("runs", reported))), places(F.col("known")))
    random = F.transform(
        unnamed,
        lambda p: F.struct(
            F.shiftright(p, 32).cast("int").alias("start"),
            F.lit(len(FORMS)).alias("place"),
            p.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("end"),
            F.lit("random").alias("kind"),
        ),
    )
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("found"))
