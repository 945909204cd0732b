"""One deterministic automaton over bytes that finds the values of many rules in a single pass.

A rule is a regular expression for what introduces a value and a class of bytes that the value
consists of. The position automata of all rules are combined by subset construction and minimised
into transition arrays. Every state knows which rules have a value open, so scanning a text is one
array lookup per byte, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

BYTES = 256
# Bytes whose states are listed at a time.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Finds ``before`` followed by a value: the longest run of bytes of the class ``value``.

    ``before`` may use literals, ``\\xHH``, classes, groups, ``|``, ``?``, ``*`` and ``+``. A match
    counts if the value has ``least`` bytes or more; one that fails still uses up its text. While a
    value is open, the same rule starts no other match.
    """

    kind: str
    before: str
    value: str
    least: int
    any_case: bool = False


class Positions:
    """The position automaton of a regular expression: a state for every class of bytes in it."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.classes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        self.any_case = any_case
        self.rest = pattern
        self.empty, self.first, self.last = self._choice()
        if self.rest:
            raise ValueError(f"cannot read {self.rest!r} in {pattern!r}")

    def _choice(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = self._sequence()
        while self.rest.startswith("|"):
            self.rest = self.rest[1:]
            other = self._sequence()
            empty, first, last = empty or other[0], first | other[1], last | other[2]
        return empty, first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        while self.rest and self.rest[0] not in "|)":
            may_lack, starts, ends = self._repeated()
            for position in last:
                self.follow[position] |= starts
            first = first | starts if empty else first
            last = last | ends if may_lack else ends
            empty = empty and may_lack
        return empty, first, last

    def _repeated(self) -> tuple[bool, set[int], set[int]]:
        if self.rest.startswith("("):
            self.rest = self.rest[1:]
            empty, first, last = self._choice()
            if not self.rest.startswith(")"):
                raise ValueError("a group is not closed")
            self.rest = self.rest[1:]
        else:
            self.classes.append(self._class())
            self.follow.append(set())
            empty, first, last = False, {len(self.classes) - 1}, {len(self.classes) - 1}
        if self.rest[:1] in ("?", "*", "+"):
            sign, self.rest = self.rest[0], self.rest[1:]
            empty = empty or sign != "+"
            if sign != "?":
                for position in last:
                    self.follow[position] |= first
        return empty, first, last

    def _byte(self) -> int:
        if self.rest.startswith(r"\x"):
            code, self.rest = int(self.rest[2:4], 16), self.rest[4:]
        else:
            self.rest = self.rest.removeprefix("\\")
            code, self.rest = ord(self.rest[0]), self.rest[1:]
        return code

    def _class(self) -> frozenset[int]:
        found: set[int] = set()
        if self.rest.startswith("["):
            self.rest = self.rest[1:]
            while not self.rest.startswith("]"):
                low = high = self._byte()
                if self.rest.startswith("-") and not self.rest.startswith("-]"):
                    self.rest = self.rest[1:]
                    high = self._byte()
                found.update(range(low, high + 1))
            self.rest = self.rest[1:]
        else:
            found.add(self._byte())
        if self.any_case:
            found |= {ord(chr(b).swapcase()) for b in found if chr(b).isascii()}
        return frozenset(found)


def minimised(table: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the states that no further input can tell apart; state 0 stays the start.

    ``table`` has a row per state and a column per class of bytes.
    """
    block = np.unique(marks, return_inverse=True)[1]
    while True:
        seen = np.column_stack([block, block[table]])
        _, first, new = np.unique(seen, axis=0, return_index=True, return_inverse=True)
        new = new.ravel()
        if len(first) == block.max() + 1:
            break
        block = new
    order = np.argsort(first)  # the start state has the smallest index of all
    name = np.argsort(order)
    kept = first[order]
    return name[new][table[kept]], marks[kept]


class ValueScanner:
    """The combined automaton of ``rules``. ``table`` and ``marks`` are plain arrays."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        self.before = [Positions(r.before, r.any_case) for r in self.rules]
        whole = [Positions(f"({r.before}){r.value}+", r.any_case) for r in self.rules]
        classes = [c for p in whole for c in p.classes]
        inside = np.array([[b in c for c in classes] for b in range(BYTES)])
        # Bytes that every class treats alike share a column.
        _, sample, column = np.unique(inside, axis=0, return_index=True, return_inverse=True)
        self.columns = bytes(column.ravel().tolist())
        states = [tuple(frozenset() for _ in whole)]
        names = {states[0]: 0}
        rows: list[list[int]] = []
        for state in states:  # grows while it is read
            rows.append([])
            for byte in sample.tolist():
                after = tuple(
                    self._step(p, live, byte) for p, live in zip(whole, state, strict=True)
                )
                if after not in names:
                    names[after] = len(states)
                    states.append(after)
                rows[-1].append(names[after])
        marks = np.array(
            [
                sum(1 << i for i, live in enumerate(state) if live & whole[i].last)
                for state in states
            ]
        )
        self.table, self.marks = minimised(np.array(rows), marks)

    @staticmethod
    def _step(pattern: Positions, live: frozenset[int], byte: int) -> frozenset[int]:
        """The positions of one rule after ``byte``; an open value shuts out later beginnings."""
        value = live & pattern.last
        if value and byte in pattern.classes[next(iter(value))]:
            return frozenset(value)
        reached = set(pattern.first)
        for position in () if value else live:
            reached |= pattern.follow[position]
        after = frozenset(p for p in reached if byte in pattern.classes[p])
        return after & pattern.last or after

    def start(self) -> list:
        """The start state as nested lists: ``state[column]`` is the next one, the last item its mark."""
        states = [[] for _ in self.marks]
        for state, row, mark in zip(states, self.table, self.marks, strict=True):
            state.extend(map(states.__getitem__, row.tolist()))
            state.append(int(mark))
        return states[0]

    def scan(self, data: bytes, start: list) -> list[tuple[int, int, int]]:
        """``(begin, end, rule number)`` of all matches that count, by begin and rule.

        ``start`` comes from ``start()``.
        """
        columns = data.translate(self.columns)
        marks = np.zeros(len(data) + 2, np.int64)  # nothing is open before and after the text
        state, mark = start, len(start) - 1
        for at in range(0, len(data), BLOCK):
            block = [(state := state[column])[mark] for column in columns[at : at + BLOCK]]
            marks[at + 1 : at + 1 + len(block)] = block
        changes = np.flatnonzero(marks[1:] != marks[:-1])
        before, after = marks[changes], marks[changes + 1]
        found = []
        for number, rule in enumerate(self.rules):
            bit = 1 << number
            begins, ends = changes[after & ~before & bit > 0], changes[before & ~after & bit > 0]
            used = np.append(0, ends)
            for k in np.flatnonzero(ends - begins >= rule.least):
                begin = self._introduced(data, int(used[k]), int(begins[k]), self.before[number])
                found.append((begin, int(ends[k]), number))
        return sorted(found, key=itemgetter(0, 2))

    @staticmethod
    def _introduced(data: bytes, earliest: int, value: int, before: Positions) -> int:
        """Where the match begins whose value starts at ``value``: ``before`` read backwards."""
        begin, live, at = value, before.last, value - 1
        while live and at >= earliest:
            live = {p for p in live if data[at] in before.classes[p]}
            if live & before.first:
                begin = at
            live = {q for q, after in enumerate(before.follow) if after & live}
            at -= 1
        return begin
