"""Repair of chat conversations: the cheapest edits that leave well-formed turns.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Its grammar is in Chomsky normal form: symbol
(p, q) derives every span of turns that leads from state p to state q, either by
one edited turn or as (p, r) followed by (r, q). Each cell of the parse holds the
least (cost, audit) for each symbol over a span, inserted turns included. Cells of
neighbouring spans are combined bottom-up, the span length doubling each time.
Every way to cut a span derives the same strings, so one cut is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where a turn with this initial leads: 0 at the start, 1 after the system turn, 2 after a user's, 3 after an assistant's.
LEADS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: States in which a conversation may end.
COMPLETE = (0, 3)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
ALTERNATING = ("su", "ua", "au")
#: White space that doesn't make a text, and the marks that may end one.
BLANKS, ENDINGS = " \t\n\x0b\f\r", (".", "!", "?")
#: Conversations of up to so many turns whose parse is kept, as most look alike, and how many are kept.
SHORT, KEPT = 40, 50_000

Cell = dict[tuple[int, int], tuple[int, str]]


def least(options: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    return least(
        ((p, q), (cost + more, audit + rest))
        for (p, r), (cost, audit) in left.items()
        for (again, q), (more, rest) in right.items()
        if r == again
    )


#: What can be derived from no turn at all: nothing, or inserted turns.
_STEP = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for (p, role), q in LEADS.items() if role in ROLES}
INSERTED = combine(_STEP, _STEP)


@lru_cache(None)
def turn_cell(kind: str) -> Cell:
    """One turn, edited, with any turns inserted around it.

    `kind` is the role's initial, in upper case if the text is truncated, or "-" for a turn that must go.
    """
    options = [((p, p), (DELETE, "D")) for p in range(4)]
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        options += [((p, q), (extra, "K")) for (p, role), q in LEADS.items() if role == kind.lower()]
        options += [((p, q), (REROLE + extra, "R")) for (p, role), q in LEADS.items() if role in ROLES]
    return reduce(combine, [INSERTED, least(options), INSERTED])


def parse(kinds: str) -> tuple[int, str]:
    """Least cost of a repair and its audit: initials of Keep, Rerole, Delete and Insert in order, the first in ASCII among equals."""
    cells = [turn_cell(kind) for kind in kinds] or [INSERTED]
    while len(cells) > 1:
        odd = cells[len(cells) & ~1 :]
        cells = [combine(left, right) for left, right in zip(cells[::2], cells[1::2], strict=False)] + odd
    return min(cells[0][0, end] for end in COMPLETE if (0, end) in cells[0])


_parse_short = lru_cache(KEPT)(parse)

FINDINGS = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
FINDINGS_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _findings(turns: list[tuple]) -> tuple:
    """Findings of one conversation from its rows (turn, initial, fault, copies) in order."""
    numbers = {turn for turn, *_ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    kinds, initials = [], []
    for _, initial, fault, copies in turns:
        first = "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        kinds.append(first + "-" * (copies - 1))
        initials.append(initial * copies)
        if fault:
            faults[fault] += copies if first == "-" else 1
        if first != "-":
            faults["duplicate"] += copies - 1
    kinds, initials = "".join(kinds), "".join(initials)
    illegal = sum(a + b not in ALTERNATING for a, b in zip(initials, initials[1:], strict=False))
    return gaps, *faults.values(), illegal, *(_parse_short if len(kinds) <= SHORT else parse)(kinds)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Findings of sorted turns; only one conversation's rows (a few bytes a turn, as in its audit) are held at a time."""
    key, turns, done = None, [], []
    for batch in batches:
        for own, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if own != key and turns:
                done.append((key, *_findings(turns)))
                turns = []
            key = own
            turns.append(turn)
        yield _batch(done)
        done = []
    if turns:
        yield _batch([(key, *_findings(turns))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * (1 + len(FINDINGS))
    kinds = {"conv_id": pa.int64()} | FINDINGS
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], [*kinds])


def _initial(role: str) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("x")


def _in_order(turns: DataFrame, *columns: str) -> DataFrame:
    """Each conversation in one partition, sorted as a stream: by turn, NULL first, and for equal turns by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *columns, "turn", "role", "digest")


def assess_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation in `turns` (conv_id, turn, role, text) and the cheapest repair.

    The first fault of a turn counts: blank (no character but white space),
    duplicate (role and text seen earlier in the conversation) or truncated (no
    mark ends the text). illegal counts neighbouring roles that don't alternate,
    gaps the missing turn numbers. Blank and duplicate turns are deleted; an
    undeleted truncated turn costs extra. NULL and empty texts are blank; unknown
    roles have to change; rows with a NULL conv_id form one conversation. An empty
    table gives an empty result.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(F.coalesce(text, F.lit("")) == "", "blank").when(~F.right(text, F.lit(1)).isin(*ENDINGS), "truncated")
    keys = ["conv_id", "role", "digest"]
    # Equal turns are counted, not moved, and texts are told apart by their digest.
    distinct = (
        turns.select("conv_id", "turn", "role", F.md5("text").alias("digest"), fault.alias("fault"))
        .groupBy("conv_id", "turn", "role", "digest", "fault")
        .agg(F.count("*").alias("copies"))
    )
    first = distinct.groupBy(*keys).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("seen")).alias("first")
    same = [F.col(f"turns.{key}").eqNullSafe(F.col(f"first.{key}")) for key in keys]
    marked = distinct.alias("turns").join(first, [*same, F.col("turns.turn").eqNullSafe(F.col("first.seen.turn"))], "left")
    repeats = F.when(F.col("seen").isNull() & ~F.col("fault").eqNullSafe(F.lit("blank")), "duplicate").otherwise(F.col("fault"))
    ordered = _in_order(marked.select("turns.*", repeats.alias("found")))
    return ordered.select("conv_id", "turn", _initial("role"), "found", "copies").mapInArrow(
        _by_conversation, f"conv_id long, {FINDINGS_SCHEMA}"
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, place, roles = "", 0, 0, iter(())
    for batch in batches:
        rows = []
        for key, edits, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if edits is not None:
                # the row that stands before a conversation's turns and brings its audit
                audit, at, place = edits, 0, 0
                left = len(audit) - audit.count("D")
                roles = cycle(("user", "assistant"))
                if left % 2:
                    roles = _after_system(roles)
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    expected = next(roles)
                    rows.append((key, place, role if edit == "K" else expected, text))
                    place += 1
            while audit[at : at + 1] == "I":
                rows.append((key, place, next(roles), ""))
                at, place = at + 1, place + 1
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["conv_id", "place", "role", "text"]
        )


def _after_system(roles: Iterator[str]) -> Iterator[str]:
    yield "system"
    yield from roles


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, place, role, text), for `audits` (conv_id, audit) of the same `turns`.

    Rows come in order, with all of a conversation in one partition. They pass as a stream, so a
    conversation of any length needs no more memory than its audit.
    """
    audit_rows = audits.select("conv_id", "audit")
    rows = turns.select("conv_id", "turn", "role", "text", F.md5("text").alias("digest"))
    ordered = _in_order(rows.unionByName(audit_rows, allowMissingColumns=True).withColumn("later", F.col("audit").isNull()), "later")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    for batch in batches:
        for own, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place == 0:
                if digest:
                    yield done()
                key, digest = own, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if digest:
        yield done()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines `role:text`, for the rows of `repaired_turns` as they come."""
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
