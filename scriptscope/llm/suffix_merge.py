"""Sorted runs of byte strings: front coding, and merging that never compares known prefixes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

Coded = tuple[bytes, bytes, bytes]


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """The length of the common prefix of ``a`` and ``b``, of which ``start`` bytes are known."""
    end = min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    step = 8
    while a[start : start + step] == b[start : start + step]:
        start += step
        step *= 2
    high = min(end, start + step)
    while start < high:
        middle = (start + high) // 2
        if a[start : middle + 1] == b[start : middle + 1]:
            start = middle + 1
        else:
            high = middle
    return start


def front_code(strings: Sequence[bytes]) -> Coded:
    """Store each string as the bytes it does not share with the one before."""
    shared, tails, before = [], [], b""
    for s in strings:
        n = common_prefix(before, s)
        shared.append(n)
        tails.append(s[n:])
        before = s
    sizes = np.array([len(t) for t in tails], "<u2")
    return np.array(shared, "<u2").tobytes(), sizes.tobytes(), b"".join(tails)


def front_decode(coded: Coded) -> Iterator[tuple[int, bytes]]:
    """Each string with the length of the prefix it shares with the one before."""
    shared, sizes, data = coded
    at, before = 0, b""
    pairs = zip(np.frombuffer(shared, "<u2").tolist(), np.frombuffer(sizes, "<u2").tolist(), strict=True)
    for n, size in pairs:
        before = before[:n] + data[at : at + size]
        at += size
        yield n, before


def merge_runs(runs: Sequence[Coded]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: ``(run, shared)`` per string in order.

    ``shared`` is the length of the prefix shared with the string before it in the merged order.
    The runs meet in a loser tree. Every waiting string knows how much it shares with the last
    one given out. Of two strings, the one that shares more comes first, with no comparison; only
    equal values need one, and it starts behind the known prefix.
    """
    streams = [front_decode(run) for run in runs]
    count = len(streams)
    heads: list[bytes | None] = [None] * count
    known = [0] * count

    def advance(k: int) -> None:
        known[k], heads[k] = next(streams[k], (0, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and loser; the loser's known prefix becomes the one shared with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        n = common_prefix(x, y, known[a])
        first, last = (a, b) if x[n : n + 1] <= y[n : n + 1] else (b, a)
        known[last] = n
        return first, last

    for k in range(count):
        advance(k)
    # Leaf k sits below node (count + k) // 2; losers wait in nodes 1 to count - 1.
    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if count > 1 else 0
    while count and heads[top] is not None:
        yield top, known[top]
        advance(top)
        node = (count + top) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2
