"""Edit distance by Myers' bit-parallel method on Python's long integers."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def _positions(pattern: Sequence[Hashable]) -> dict[Hashable, int]:
    found: dict[Hashable, int] = {}
    for i, c in enumerate(pattern):
        found[c] = found.get(c, 0) | 1 << i
    return found


def distance(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Insertions, deletions and substitutions that turn ``a`` into ``b``, two strings
    or two lists of words."""
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    end = 0
    while end < shorter - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    return _run(a, b, anywhere=False)[0] if a else len(b)


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the place in ``text`` that is closest to the non-empty
    ``pattern``: the smallest distance, then the first end."""
    return _run(pattern, text, anywhere=True)


def _run(pattern: Sequence[Hashable], text: Sequence[Hashable], anywhere: bool) -> tuple[int, int]:
    equal, last = _positions(pattern), 1 << len(pattern) - 1
    full = 2 * last - 1
    up, down, score = full, 0, len(pattern)
    best = (score, 0)
    for at, c in enumerate(text, 1):
        eq = equal.get(c, 0)
        diagonal = ((eq & up) + up ^ up) | eq | down
        right, left = down | full & ~(diagonal | up), up & diagonal
        score += bool(right & last) - bool(left & last)
        right = right << 1 | (not anywhere)
        left <<= 1
        up = full & (left | ~(eq | down | right))
        down = right & (eq | down) & full
        if anywhere and score < best[0]:
            best = (score, at)
    return best if anywhere else (score, len(text))
