"""Secrets in texts, by known formats and by tests of randomness.

Besides assignments, access keys and long hexadecimal runs, any long run of
letters and digits may be a secret if it doesn't look written. Three tests
compare it with writing: chi-squared evenness over the alphabet of its encoding,
the number of runs of one character class, and the serial correlation of vowels.
Their joint p-value must pass a Benjamini-Hochberg limit on false discoveries
that is set separately for each class of length, as short runs are both more
frequent and harder to tell. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read_texts, stored

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_CHARACTERS = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEXADECIMAL = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Share of false discoveries to accept among the random runs of one class of length.
FALSE_DISCOVERIES = 0.001
#: What writing looks like: chance that two letters are equal and that three are, that the character class
#: changes between neighbours, and the correlation of "is a vowel" between neighbours.
SAME_TWO, SAME_THREE, CLASS_CHANGE, VOWEL_CORRELATION = 0.066, 0.0061, 0.08, -0.35
#: p-values are kept in steps of a tenth of a power of ten, down to 1e-30.
STEPS, LOWEST_STEP = 10, 300
SPANS = "array<struct<start:int,end:int,match:string,value:string>>"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of a non-empty array, the numbers up to it combined, such as their sum; 0 must change nothing.

    Appending copies an array, so a single pass over n numbers would take n²
    steps. Parts of √n numbers are gone through one by one and then laid end to end.
    """

    def scan(part: Column) -> Column:
        def add(before: Column, number: Column) -> Column:
            last = combine(before["last"], number)
            return F.struct(last.alias("last"), F.concat(before["all"], F.array(last)).alias("all"))

        empty = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, empty, add, lambda end: end["all"])

    def join(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), scan(F.transform(parts, lambda part: F.element_at(part, -1))))
        moved = F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda part, start: F.transform(part, lambda n: combine(start, n)))
        return F.flatten(moved)

    def cut(whole: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(whole))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(whole), size), lambda at: scan(F.slice(whole, at, size)))

    return with_value(with_value(numbers, cut), join)


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right as (start, end, match, value), in characters, the end exclusive.

    The text between the matches and the matches themselves, laid end to end,
    give the positions. `value` is the given group of the match.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(whole.alias("match"), value.alias("value"), F.split(text, pattern, -1).alias("gap"))

    def place(found: Column) -> Column:
        ends = running(F.transform(found, lambda part: F.length(part["gap"]) + F.length(part["match"])), lambda a, b: a + b)
        return F.zip_with(
            found,
            ends,
            lambda part, end: F.struct((end - F.length(part["match"])).alias("start"), end.alias("end"), part["match"], part["value"]),
        )

    # After the last match comes one more gap.
    placed = with_value(F.slice(parts, 1, F.size(whole)), place)
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPANS))


def runs(text: Column, classes: str) -> Column:
    """Number of runs when every match of `classes` is one run."""
    return F.length(F.regexp_replace(text, classes, "."))


def randomness(token: Column) -> Column:
    """How little a token looks written: the tests' joint z-score, about 0 for writing."""
    n = F.length(token).cast("double")
    alphabet = (
        F.when(token.rlike("^[0-9]+$"), 10.0)
        .when(token.rlike("^[0-9a-f]+$|^[0-9A-F]+$"), 16.0)
        .when(token.rlike("^[A-Z2-7]+$"), 32.0)
        .otherwise(64.0)
    )
    squares = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda total, letter: total + F.pow(F.length(token) - F.length(F.replace(token, letter, F.lit(""))), F.lit(2.0)),
    )
    chi_squared = alphabet / n * squares - n
    pairs = n * (n - 1)
    written = alphabet / n * (n + pairs * SAME_TWO) - n
    spread = alphabet / n * F.sqrt(2 * pairs * SAME_TWO * (1 - SAME_TWO) + 4 * pairs * (n - 2) * (SAME_THREE - SAME_TWO**2))
    # Punctuation and a capital before small letters occur in names, so they don't end a run.
    plain = F.regexp_replace(token, "[+/_-]", "")
    changes = runs(plain, "[A-Z]?[a-z]+|[A-Z]+|[0-9]+") - 1
    change_z = (changes - (n - 1) * CLASS_CHANGE) / F.sqrt((n - 1) * CLASS_CHANGE * (1 - CLASS_CHANGE))
    vowels = F.length(F.regexp_replace(token, "[^aeiouAEIOU]", "")) / n
    turns = (runs(token, "[aeiouAEIOU]+|[^aeiouAEIOU]+") - 1) / (n - 1)
    correlation = 1 - turns / F.greatest(2 * vowels * (1 - vowels), F.lit(0.05))
    serial_z = (correlation - VOWEL_CORRELATION) * F.sqrt(n - 1)
    limited = [F.greatest(F.lit(-6.0), F.least(F.lit(12.0), z)) for z in ((written - chi_squared) / spread, change_z, serial_z)]
    return (limited[0] + limited[1] + limited[2]) / F.sqrt(F.lit(3.0))


def p_value_step(z: Column) -> Column:
    """Minus the logarithm of the normal upper tail in steps; a larger step is a smaller p-value."""
    tail = F.when(z > 3, F.exp(-z * z / 2) / (z * 2.5066)).otherwise(1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)))
    return F.least(F.lit(LOWEST_STEP), F.floor(-STEPS * F.log10(F.greatest(tail, F.lit(1e-40))))).cast("int")


def length_class(span: Column) -> Column:
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def discovery_limits(candidates: DataFrame) -> dict[int, int]:
    """For each length class, the step from which p-values pass the limit on false discoveries.

    `candidates` has one row (length_class, step) per candidate. Only the counts
    by step matter, at most LOWEST_STEP for each of a few length classes.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in candidates.groupBy("length_class", "step").count().collect():
        counts.setdefault(row["length_class"], {})[row["step"]] = row["count"]
    limits = {}
    for size, steps in counts.items():
        total, passed = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            passed += steps[step]
            if 10 ** (-step / STEPS) <= FALSE_DISCOVERIES * passed / total:
                limits[size] = step
    return limits


def places(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def clear_of(spans: Column, known: Column) -> Column:
    """The spans, none overlapping another, that overlap no known one.

    In order of the known starts and the spans' ends, a span is clear if no
    known one so far reaches beyond its start.
    """
    no_span = F.when(F.lit(False), F.get(spans, F.lit(0)))
    starts = F.transform(
        known,
        lambda k: F.struct(k["start"].alias("at"), F.lit(1).alias("known"), k["end"].alias("reach"), no_span.alias("span")),
    )
    ends = F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("known"), F.lit(0).alias("reach"), s.alias("span")))

    def judge(places: Column) -> Column:
        reach = running(F.transform(places, lambda p: p["reach"]), F.greatest)
        told = F.zip_with(places, reach, lambda p, furthest: F.struct(p["span"].alias("span"), ((p["known"] == 0) & (furthest <= p["span"]["start"])).alias("clear")))
        return F.transform(F.filter(told, lambda t: t["clear"]), lambda t: t["span"])

    both = (F.size(spans) > 0) & (F.size(known) > 0)
    return F.when(both, with_value(F.array_sort(F.concat(starts, ends)), judge)).otherwise(spans)


def of_kind(kind: str, spans: Column) -> Column:
    order, name = F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order, s["end"].alias("end"), name))


def written_out(*found: tuple[str, Column]) -> Column:
    """kind:start:end of all spans, by start and then in the order of the kinds, joined by commas."""
    spans = F.array_sort(F.concat(*(of_kind(kind, spans) for kind, spans in found)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, assign, access, hex, random) with the spans of each kind for every row.

    Random runs that overlap a known format aren't repeated. A null text is an
    empty one; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGNMENT, 1), lambda s: F.length(s["value"]) >= ASSIGNED_CHARACTERS)
    scored = F.transform(
        find_spans(text, CANDIDATE),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), length_class(s).alias("length_class"), p_value_step(randomness(s["match"])).alias("step")),
    )
    found = stored(
        documents.select(
            "doc_id",
            places(assigned).alias("assign"),
            places(find_spans(text, ACCESS_KEY)).alias("access"),
            places(find_spans(text, HEXADECIMAL)).alias("hex"),
            scored.alias("candidates"),
        ),
        "secret-spans",
    )
    known = F.concat("assign", "access", "hex")
    found = found.withColumn("candidates", clear_of(F.col("candidates"), known))
    limits = discovery_limits(found.select(F.inline("candidates")).select("length_class", "step"))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)).cast("map<int,int>")
    passed = F.filter("candidates", lambda s: F.coalesce(s["step"] >= limit[s["length_class"]], F.lit(False)))
    return found.select("doc_id", "assign", "access", "hex", places(passed).alias("random"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    found = find_secrets(read_texts(spark, folder))
    base = [(kind, F.col(kind)) for kind in KINDS[:3]]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written_out(*base), 256).alias("base_sha256"),
        written_out(*base, ("random", F.col("random"))).alias("spans"),
    )
