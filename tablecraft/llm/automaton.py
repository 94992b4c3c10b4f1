"""Many regular expressions compiled into one deterministic automaton over bytes.

Each rule becomes a position automaton; subset construction over all of them
together, followed by minimisation, gives one transition array.  A text is then
read once, whatever the number of rules, and every rule's leftmost, longest and
non-overlapping matches come out of that pass.

The syntax is the usual one for literals, ``[...]``, groups, ``|``, ``? * +`` and
``{m,n}``, without look-around and back references.  A rule is refused if it can
match the empty text or a single byte, reach over a line end, or only be decided by
bytes after the match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_ESCAPES = {"n": 10, "r": 13, "t": 9}
#: Parts of a text that are read side by side, and the number below which they are read one by one.
LANES, FEW_LANES = 2048, 12


@dataclass(frozen=True)
class Rule:
    """A named pattern; matches whose ``group`` is shorter than ``least`` bytes are dropped after matching."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False


class _Parser:
    """Recursive descent over a pattern, giving nested ``(kind, ...)`` tuples."""

    def __init__(self, rule: Rule):
        self.text, self.at, self.ignore_case = rule.pattern, 0, rule.ignore_case

    def parse(self):
        tree = self.choice()
        if self.at != len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} in {self.text!r}")
        return tree

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self, wanted: str) -> bool:
        found = self.text.startswith(wanted, self.at)
        self.at += len(wanted) * found
        return found

    def choice(self):
        options = [self.sequence()]
        while self.take("|"):
            options.append(self.sequence())
        return ("any", options)

    def sequence(self):
        parts = []
        while self.peek() and self.peek() not in "|)":
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("repeat", part, *self.bounds())
            parts.append(part)
        return ("all", parts)

    def bounds(self) -> tuple[int, int | None]:
        for sign, low, high in (("?", 0, 1), ("*", 0, None), ("+", 1, None)):
            if self.take(sign):
                return low, high
        found = re.compile(r"\{(\d+)(,?)(\d*)\}").match(self.text, self.at)
        if not found:
            raise ValueError(f"bad repetition in {self.text!r}")
        self.at = found.end()
        low = int(found[1])
        return low, int(found[3]) if found[3] else None if found[2] else low

    def atom(self):
        if self.take("("):
            self.take("?:")
            inner = self.choice()
            if not self.take(")"):
                raise ValueError(f"missing ) in {self.text!r}")
            return inner
        return ("byte", self.folded(self.byte_class() if self.take("[") else {self.byte()}))

    def byte(self) -> int:
        sign = self.text[self.at]
        self.at += 1
        if sign != "\\":
            if ord(sign) > 127 or sign in ".^$":
                raise ValueError(f"{sign!r} is not supported in {self.text!r}")
            return ord(sign)
        sign = self.text[self.at]
        self.at += 1
        if sign == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        if sign.isalnum() and sign not in _ESCAPES:
            raise ValueError(f"\\{sign} is not supported in {self.text!r}")
        return _ESCAPES.get(sign, ord(sign))

    def byte_class(self) -> set[int]:
        negated, members = self.take("^"), set()
        while not self.take("]"):
            low = high = ord(self.text[self.at]) if self.peek() in tuple(".^$") else None
            if low is None:
                low = high = self.byte()
            else:
                self.at += 1
            if self.peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.at += 1
                high = self.byte()
            members.update(range(low, high + 1))
        return set(range(256)) - members if negated else members

    def folded(self, members: set[int]) -> frozenset[int]:
        if self.ignore_case:
            members = members | {b ^ 32 for b in members if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(members)


class _Positions:
    """The position automaton of one rule: the bytes each position reads and the positions that may follow it."""

    def __init__(self, rule: Rule):
        self.reads: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        empty, first, last = self._add(_Parser(rule).parse())
        if empty:
            raise ValueError(f"{rule.pattern!r} matches the empty text")
        self.first, self.last = frozenset(first), frozenset(last)
        self.before = [frozenset(p for p, after in enumerate(self.follow) if q in after) for q in range(len(self.reads))]

    def _add(self, tree) -> tuple[bool, set[int], set[int]]:
        """Add a part; returns whether it can be empty, and its first and last positions."""
        if tree[0] == "byte":
            self.reads.append(tree[1])
            self.follow.append(set())
            return False, {len(self.reads) - 1}, {len(self.reads) - 1}
        if tree[0] == "any":
            options = [self._add(option) for option in tree[1]]
            return any(o[0] for o in options), set().union(*(o[1] for o in options)), set().union(*(o[2] for o in options))
        if tree[0] == "all":
            return self._chain([self._add(part) for part in tree[1]])
        _, part, low, high = tree
        copies = [self._add(part) for _ in range(max(low, 1) if high is None else high)]
        if high is None:
            self._link(copies[-1][2], copies[-1][1])
        optional = [(c[0] or k >= low, c[1], c[2]) for k, c in enumerate(copies)]
        return self._chain(optional)

    def _link(self, ends: set[int], starts: set[int]) -> None:
        for p in ends:
            self.follow[p] |= starts

    def _chain(self, parts) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        for part_empty, part_first, part_last in parts:
            self._link(last, part_first)
            first |= part_first if empty else set()
            last = part_last | (last if part_empty else set())
            empty = empty and part_empty
        return empty, first, last

    def step(self, state: tuple, byte: int) -> tuple:
        """The search state after ``byte``.

        A state is (found, threads): whether a match has been found that may still grow, and the live
        positions, one set for each start, earliest start first.
        """
        found, threads = state
        moved = [frozenset(q for p in thread for q in self.follow[p] if byte in self.reads[q]) for thread in threads]
        if found and any(moved):
            if not any(thread & self.last for thread in moved):
                raise ValueError("a match can only be decided by later bytes")
            return True, tuple(thread for thread in moved if thread)
        opened = frozenset(q for q in self.first if byte in self.reads[q])
        if opened & self.last:
            raise ValueError("a match of one byte")
        threads, seen = [], frozenset()
        for thread in ([] if found else moved) + [opened]:
            if thread - seen:
                threads.append(thread - seen)
                seen |= thread
        for k, thread in enumerate(threads):
            if thread & self.last:
                if k:
                    raise ValueError("a later start is decided before an earlier one")
                return True, (thread,)
        return False, tuple(threads)


class Automaton:
    """One deterministic automaton for several rules.

    ``table[state, classes[byte]]`` is the next state, and bit k of ``found[state]`` tells that a match of
    rule k ends here or later.  ``resets`` marks the byte classes after which the state is known.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = tuple(rules)
        self._positions = [_Positions(rule) for rule in self.rules]
        self._checks = [re.compile(r.pattern.encode(), re.IGNORECASE if r.ignore_case else 0) for r in self.rules]
        self._compile()
        if not self.resets[self.classes[10]]:
            raise ValueError("a rule reaches over a line end")
        self._backward: list[dict] = [{} for _ in self.rules]

    def _compile(self) -> None:
        reads = [r for positions in self._positions for r in positions.reads]
        kinds: dict[tuple, int] = {}
        self.classes = np.array([kinds.setdefault(tuple(b in r for r in reads), len(kinds)) for b in range(256)], np.uint8)
        samples = [int(np.flatnonzero(self.classes == c)[0]) for c in range(len(kinds))]
        start = tuple((False, ()) for _ in self.rules)
        numbers, order, rows, steps = {start: 0}, [start], [], [{} for _ in self.rules]
        for state in order:  # grows while new states are found
            row = []
            for sample in samples:
                after = []
                for positions, part, known in zip(self._positions, state, steps):
                    if (part, sample) not in known:
                        known[part, sample] = positions.step(part, sample)
                    after.append(known[part, sample])
                after = tuple(after)
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            rows.append(row)
        found = np.array([sum(part[0] << k for k, part in enumerate(state)) for state in order])
        self._minimise(np.array(rows), found)

    def _minimise(self, table: np.ndarray, found: np.ndarray) -> None:
        """Merge states that no continuation tells apart, by refining classes until none splits."""
        groups = np.unique(found, return_inverse=True)[1].ravel()
        while True:
            keys = np.column_stack([groups, groups[table]])
            _, firsts, finer = np.unique(keys, axis=0, return_index=True, return_inverse=True)
            if len(firsts) == groups.max() + 1:
                break
            groups = finer.ravel()
        finer = finer.ravel()
        self.start = int(finer[0])
        self.table = finer[table[firsts]].astype(np.int32)
        self.found = found[firsts].astype(np.min_scalar_type(found.max()))
        self.resets = (self.table == self.table[0]).all(axis=0)

    def states(self, codes: np.ndarray) -> np.ndarray:
        """The state after each byte of ``codes``, which starts a line.

        The bytes are cut at places where the state is known, and the parts are read side by side.
        """
        kinds, width = self.classes[codes], self.table.shape[1]
        table, out = self.table.ravel(), np.empty(len(codes), np.min_scalar_type(len(self.table)))
        cuts = np.flatnonzero(self.resets[kinds]) + 1
        wanted = np.linspace(0, len(codes), LANES, endpoint=False).astype(np.int64)[1:]
        picked = cuts[np.minimum(np.searchsorted(cuts, wanted), len(cuts) - 1)] if len(cuts) else cuts
        starts = np.unique(np.r_[0, picked[picked < len(codes)]])
        lengths = np.diff(np.r_[starts, len(codes)])
        longest = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[longest], lengths[longest]
        now = np.empty(len(starts), np.int32)
        now[:] = np.where(starts == 0, self.start, self.table[0, kinds[starts - 1]])
        alive, done = len(starts), 0
        while True:
            while alive and lengths[alive - 1] <= done:
                alive -= 1
            if alive <= FEW_LANES:
                break
            at = starts[:alive] + done
            now = table[now[:alive] * width + kinds[at]]
            out[at] = now
            done += 1
        rows = self.table.tolist() if alive else []
        for k in range(alive):
            state, low, high = int(now[k]), int(starts[k]) + done, int(starts[k] + lengths[k])
            for at in range(low, high, 1 << 20):
                part = []
                for kind in kinds[at : min(at + (1 << 20), high)].tobytes():
                    state = rows[state][kind]
                    part.append(state)
                out[at : at + len(part)] = part
        return out

    def matches(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of all matches in ``data``, lines that all end with a line feed; sorted."""
        codes = np.frombuffer(data, np.uint8)
        states = self.states(codes)
        found = self.found[states]
        hits = np.flatnonzero(found)
        last = (found[hits] & ~found[np.minimum(hits + 1, len(found) - 1)]).astype(np.int64)
        out = []
        for k, rule in enumerate(self.rules):
            floor = 0
            for end in (hits[(last >> k) & 1 == 1] + 1).tolist():
                start = self._start(k, data, floor, end)
                floor = end
                if rule.least:
                    length = end - start
                    if rule.group:
                        length = len(self._checks[k].fullmatch(data, start, end)[rule.group])
                    if length < rule.least:
                        continue
                out.append((start, k, end))
        return sorted(out)

    def _start(self, k: int, data: bytes, floor: int, end: int) -> int:
        """The earliest start, from ``floor`` on, of a match of rule ``k`` that ends at ``end``: the rule read backwards."""
        positions, known = self._positions[k], self._backward[k]
        state, best = None, end
        for at in range(end - 1, floor - 1, -1):
            byte = data[at]
            if (state, byte) not in known:
                near = positions.last if state is None else frozenset().union(*(positions.before[q] for q in state))
                known[state, byte] = frozenset(p for p in near if byte in positions.reads[p])
            state = known[state, byte]
            if not state:
                break
            if state & positions.first:
                best = at
        return best
