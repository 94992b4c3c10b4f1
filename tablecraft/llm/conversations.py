"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by turns of user and
assistant in alternation, starting with the user and ending with the assistant.  Turns
that are blank or repeat an earlier one must go; others may be kept, given another role,
or deleted, and empty turns may be inserted.

Finding the cheapest edits is a shortest path over four states (what the last turn was).
Turns act on it by role and fault only, so equal neighbours are collapsed into runs, and
a run of n turns is one product of cached powers of two of its min-plus matrix.  From the
values at the borders of the runs, the edits are then chosen turn by turn.

The choice needs no texts: a narrow table of roles, faults and text hashes decides it, and
the texts meet the edits in one sorted pass that holds one batch of turns at a time, so the
length of a conversation is not bounded by memory for its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of giving a turn another role, deleting it, inserting one, and leaving a cut-off one in place.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

# states: nothing yet, after the system turn, after a user turn, after an assistant turn
_STATES = range(4)
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_COMPLETE = (0, 3)
_FAR = float("inf")

Matrix = tuple[tuple[float, ...], ...]
Values = tuple[float, ...]


def _product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in _STATES) for j in _STATES) for i in _STATES)


def _apply(a: Matrix, values: Values) -> Values:
    return tuple(min(a[i][k] + values[k] for k in _STATES) for i in _STATES)


def _insertions() -> Matrix:
    """The cost from state to state by inserted turns alone."""
    once = [[0 if i == j else _FAR for j in _STATES] for i in _STATES]
    for i in _STATES:
        for role in ROLES:
            if role in _NEXT[i]:
                once[i][_NEXT[i][role]] = INSERT
    step = tuple(map(tuple, once))
    return _product(_product(step, step), step)


_INSERTED = _insertions()
_FINAL = _apply(_INSERTED, tuple(0 if i in _COMPLETE else _FAR for i in _STATES))


def _edits(symbol: str, state: int) -> Iterator[tuple[str, float, int]]:
    """What can be done with a turn in ``state``, as (letter, cost, next state).

    A symbol is the first letter of the role and the fault: ``b``lank, ``d``uplicate, ``t``runcated or ``-``.  The
    letters are D and K for deleted and kept turns, U and A for turns given the role of the user or the assistant.
    """
    role, fault = symbol
    yield "D", DELETE, state
    if fault in "bd":
        return
    kept = TRUNCATED if fault == "t" else 0
    if role in _NEXT[state]:
        yield "K", kept, _NEXT[state][role]
    for new in ROLES:
        if new in _NEXT[state]:
            yield new.upper(), kept + REROLE, _NEXT[state][new]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> Matrix:
    """The matrix of 2**exponent turns of ``symbol``, with insertions before each."""
    if exponent:
        return _product(_power(symbol, exponent - 1), _power(symbol, exponent - 1))
    turn = [[_FAR] * 4 for _ in _STATES]
    for i in _STATES:
        for _, cost, after in _edits(symbol, i):
            turn[i][after] = min(turn[i][after], cost)
    return _product(_INSERTED, tuple(map(tuple, turn)))


def _before_run(symbol: str, length: int, after: Values) -> Values:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = _apply(_power(symbol, exponent), after)
    return after


def _choose(symbol: str, state: int, here: Values, after: Values) -> tuple[str, int]:
    """The next edit on a cheapest way, as (letter, next state): a deletion if possible, else an insertion, else the rest.

    ``here`` and ``after`` are the costs from each state to the end, before and after the turn.
    """
    (deleted, *others) = _edits(symbol, state)
    if deleted[1] + after[state] == here[state]:
        return "D", state
    for role in ROLES:
        if role in _NEXT[state] and INSERT + here[_NEXT[state][role]] == here[state]:
            return role, _NEXT[state][role]
    return next((letter, then) for letter, cost, then in others if cost + after[then] == here[state])


def plan_edits(runs: list[tuple[str, int]]) -> tuple[int, list[str]]:
    """The least cost of repairing a conversation, and the edits of each run of ``(symbol, length)``.

    Edits are letters as in ``_edits``, with ``u`` and ``a`` for inserted turns; those after the last turn stand in the
    last run.  Of equally cheap repairs, the one is taken whose letters come first, with insertions as I and new roles as R.
    """
    borders = [_FINAL]
    for symbol, length in reversed(runs):
        borders.append(_before_run(symbol, length, borders[-1]))
    cost, state, out = borders[-1][0], 0, []
    for symbol, length in runs:
        borders.pop()
        values = [borders[-1]]  # from the end of this run back to its start; other runs keep their borders alone
        for _ in range(length):
            values.append(_apply(_power(symbol, 0), values[-1]))
        letters = []
        while len(values) > 1:
            letter, state = _choose(symbol, state, values[-1], values[-2])
            letters.append(letter)
            if letter.isupper():
                values.pop()
        out.append("".join(letters))
    while _FINAL[state]:
        role = next(role for role in ROLES if role in _NEXT[state])
        out[-1] += role
        state = _NEXT[state][role]
    return int(cost), out


#: How edits are written in an audit.
_AUDIT = str.maketrans({"u": "I", "a": "I", "U": "R", "A": "R"})
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _stream(batches: Iterable[pa.RecordBatch], kinds: list) -> Iterator[tuple]:
    """The rows of ``batches``; the type of the first column is put into ``kinds``."""
    for batch in batches:
        kinds[:] = [batch.schema.types[0]]
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], kinds: list) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, of about 4 MB of text each; ``kinds`` is complete once the first row is there."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, str))
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names)


def _count(rows: Iterable[tuple]) -> tuple[list[tuple], list[tuple[str, int]], int]:
    """The runs of a conversation's turns: each run's first turn, the runs, and the turn numbers missing."""
    places, runs, distinct, first, last = [], [], 0, None, None
    for symbol, run in groupby(rows, key=lambda row: row[-1]):
        length = 0
        for _, turn, role, key, _ in run:
            if not length:
                places.append((turn, role, key))
            length += 1
            if turn is not None and turn != last:
                first = turn if first is None else first
                distinct, last = distinct + 1, turn
        runs.append((symbol, length))
    return places, runs, last - first + 1 - distinct if distinct else 0


def _scripts(turns: DataFrame) -> DataFrame:
    """The edits of each run of turns, placed before its first turn, and the counts of each conversation, placed last."""
    blank = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.substring("role", 1, 1)
    seen = Window.partitionBy("conv_id", "role", "key").orderBy("turn")
    fault = F.when(F.col("blank"), "b").when(F.row_number().over(seen) > 1, "d").when(F.col("cut_off"), "t").otherwise("-")
    narrow = turns.select("conv_id", "turn", "role", "key", blank.alias("blank"), cut_off.alias("cut_off")).select(
        "conv_id", "turn", "role", "key",
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), fault).alias("symbol"))

    def script(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list = []

        def rows() -> Iterator[tuple]:
            for conversation, found in groupby(_stream(batches, conversation_kind), key=lambda row: row[0]):
                kinds[:] = [*conversation_kind, pa.bool_(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.list_(pa.int64())]
                places, runs, gaps = _count(found)
                cost, edits = plan_edits(runs)
                faults = [sum(n for symbol, n in runs if symbol[1] == fault) for fault in "bdt"]
                illegal = sum(n - 1 for _, n in runs) + sum(
                    a[0] + b[0] not in ("su", "ua", "au") for (a, _), (b, _) in zip(runs, runs[1:]))
                for place, letters in zip(places, edits):
                    yield conversation, False, *place, letters, None
                yield conversation, True, None, None, None, None, [gaps, *faults, illegal, cost]

        conversation_kind: list = []
        yield from _batches(rows(), ["conv_id", "last", "turn", "role", "key", "edits", "counts"], kinds)

    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key")
    return ordered.mapInArrow(script, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, last boolean, "
                                      "turn bigint, role string, key binary, edits string, counts array<bigint>")


def _turns_with_scripts(turns: DataFrame) -> DataFrame:
    """Turns and edits of each conversation, in order within one partition; edits stand before the turns they are for."""
    key = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").withColumn("key", key)
    texts = turns.withColumns({"last": F.lit(False), "text": F.coalesce("text", F.lit(""))})
    both = _scripts(turns).unionByName(texts, allowMissingColumns=True)
    return both.select("conv_id", "last", "turn", "role", "key", "text", "edits", "counts").repartition(
        "conv_id").sortWithinPartitions("conv_id", "last", "turn", "role", "key", F.col("text").asc_nulls_first())


def _apply_edits(rows: Iterable[tuple]) -> Iterator[tuple[str, str | None, str | None, list[int] | None]]:
    """The edits of one conversation with the role and text of each turn that stays (None for others); its counts last."""
    waiting: list[str] = []  # edits to come, next one last

    def inserted() -> Iterator[tuple]:
        while waiting and waiting[-1].islower():
            letter = waiting.pop()
            yield letter, ROLES[letter], "", None

    for _, last, _, role, _, text, edits, counts in rows:
        if edits is not None:
            waiting[:0] = reversed(edits)
        elif last:
            yield from inserted()
            yield "", None, None, counts
        else:
            yield from inserted()
            letter = waiting.pop()
            yield letter, None if letter == "D" else ROLES.get(letter.lower(), role), None if letter == "D" else text, None


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` (from 1), ``role``, ``text`` and ``edit``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are taken by ``turn``,
    null first, and then by role and text hash, so repeated rows and numbers are handled alike in every run.  ``edit`` is
    K, R or I for kept, re-assigned and inserted turns.  A null text is blank, and a null role is neither the user's nor
    the assistant's.  Conversations without a turn left have no rows, nor has an empty table.  A null ``conv_id`` is a
    conversation of its own.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list = []

        def rows() -> Iterator[tuple]:
            for conversation, found in groupby(_stream(batches, first), key=lambda row: row[0]):
                kinds[:] = [*first, pa.int64(), pa.string(), pa.string(), pa.string()]
                position = 0
                for letter, role, text, _ in _apply_edits(found):
                    if role is not None:
                        position += 1
                        yield conversation, position, role, text, letter.translate(_AUDIT)

        first: list = []
        yield from _batches(rows(), ["conv_id", "position", "role", "text", "edit"], kinds)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _turns_with_scripts(turns).mapInArrow(
        repair, f"conv_id {kind}, position bigint, role string, text string, edit string")


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What each conversation suffers from and how it is repaired, without its texts.

    Takes the same turns as ``repair_conversations`` and gives a row for each conversation: turn numbers missing
    (``gaps``), turns that are ``blank``, ``duplicate`` or ``truncated`` (each turn counts for its first fault), neighbours
    whose roles cannot follow each other (``illegal``), the ``cost`` of the repair, its edits in order (``audit``: D, I, K
    and R) and the SHA-256 of the repaired turns, written as ``role:text`` in lines (``repaired_sha256``).
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list = []

        def rows() -> Iterator[tuple]:
            for conversation, found in groupby(_stream(batches, first), key=lambda row: row[0]):
                kinds[:] = [*first, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
                letters, digest, between, totals = [], hashlib.sha256(), b"", ()
                for letter, role, text, counts in _apply_edits(found):
                    letters.append(letter)
                    totals = counts or totals
                    if role is not None:
                        digest.update(between + f"{role}:{text}".encode())
                        between = b"\n"
                yield conversation, *totals, "".join(letters).translate(_AUDIT), digest.hexdigest()

        first: list = []
        yield from _batches(rows(), ["conv_id", *COUNTS, "audit", "repaired_sha256"], kinds)

    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = "".join(f", {name} bigint" for name in COUNTS)
    return _turns_with_scripts(turns).mapInArrow(audit, f"conv_id {kind}{columns}, audit string, repaired_sha256 string")
