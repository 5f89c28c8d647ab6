"""Cutting-stock patterns by column generation: how to fill sequences with pieces of given sizes.

A pattern says how many pieces of each size share one sequence.  The linear program picks how often
to use each pattern; its dual prices say what a piece of each size is worth, and a knapsack over the
sequence's length finds patterns worth more than they cost, until none would gain much.
"""

from __future__ import annotations

import numpy as np

GAP = 0.001
COLUMNS_A_ROUND = 64
PIVOTS_A_REFRESH = 256
LEAST_FILL = 0.995


def knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The most valuable filling of each capacity up to ``capacity``, and the piece it adds last (-1: none)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    order = np.argsort(sizes, kind="stable")
    ascending, worth = sizes[order], prices[order]
    fitting = np.searchsorted(ascending, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            found = value[room - ascending[:n]] + worth[:n]
            best = found.argmax()
            if found[best] > value[room]:
                value[room], last[room] = found[best], order[best]
    return value, last


def _pattern(first: int, sizes: np.ndarray, value: np.ndarray, last: np.ndarray, capacity: int) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    pattern[first] = 1
    room = capacity - sizes[first]
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination.

    Products and inverses here avoid BLAS, whose threads can hang in a process that has started a JVM.
    """
    n = len(matrix)
    rows = np.hstack((matrix.astype(float), np.eye(n)))
    for i in range(n):
        pivot = i + np.abs(rows[i:, i]).argmax()
        rows[[i, pivot]] = rows[[pivot, i]]
        rows[i] /= rows[i, i]
        others = np.flatnonzero(rows[:, i])
        others = others[others != i]
        rows[others] -= rows[others, i, None] * rows[i]
    return rows[:, n:]


def _largest_first(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first solution: fill greedily, repeat until a size is used up, and go on without that size."""
    left, patterns, times = demand.astype(float), np.zeros((len(sizes),) * 2, np.int64), np.zeros(len(sizes))
    waiting = list(np.argsort(-sizes, kind="stable"))
    for nth in range(len(sizes)):
        room = capacity
        for i in waiting:
            patterns[i, nth] = room // sizes[i]
            room -= patterns[i, nth] * sizes[i]
        held = np.flatnonzero(patterns[:, nth])
        ended = held[(left[held] / patterns[held, nth]).argmin()]
        times[nth] = left[ended] / patterns[ended, nth]
        left = np.maximum(left - times[nth] * patterns[:, nth], 0)
        waiting.remove(ended)
    return patterns, times


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, within ``GAP`` of the fewest sequences possible."""
    patterns, times = _largest_first(sizes, demand, capacity)
    inverse = _inverse(patterns)
    pivots = 0
    fewest = (demand * sizes).sum() / capacity
    while True:
        prices = inverse.sum(axis=0)
        value, last = knapsack(sizes, prices, capacity)
        # No solution uses fewer sequences than full ones, or than this one divided by the best pattern's worth.
        if times.sum() * (1 - GAP) <= max(fewest, times.sum() / value[capacity]):
            return patterns, times
        worth = prices + value[capacity - sizes]
        for first in np.argsort(-worth, kind="stable")[:COLUMNS_A_ROUND]:
            column = _pattern(first, sizes, value, last, capacity)
            if (inverse.sum(axis=0) * column).sum() <= 1 + GAP / 2:
                continue
            change = (inverse * column).sum(axis=1)
            steps = np.divide(times, change, out=np.full(len(times), np.inf), where=change > 1e-9)
            leaving = steps.argmin()
            times = np.maximum(times - steps[leaving] * change, 0)
            times[leaving] = steps[leaving]
            patterns[:, leaving] = column
            row = inverse[leaving] / change[leaving]
            inverse -= np.outer(change, row)
            inverse[leaving] = row
            pivots += 1
            if pivots % PIVOTS_A_REFRESH == 0:
                inverse = _inverse(patterns)
                times = np.maximum((inverse * demand).sum(axis=1), 0)


def whole_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole numbers of uses that never ask for more pieces than ``demand``.

    Only patterns that are at least ``LEAST_FILL`` full count.  The fractions that rounding leaves over
    are filled largest piece first; what still fills no sequence well is for the caller to cut.
    """
    if not len(sizes):
        return []
    left = demand.copy()
    found = []
    patterns, times = fractional_patterns(sizes, demand, capacity)
    for pattern, uses in zip(patterns.T, np.floor(times + 1e-6).astype(np.int64)):
        uses = min(int(uses), int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if uses > 0 and (pattern * sizes).sum() >= LEAST_FILL * capacity:
            found.append((pattern.copy(), uses))
            left -= pattern * uses
    largest_first = np.argsort(-sizes, kind="stable")
    while True:
        pattern, room = np.zeros_like(left), capacity
        for i in largest_first[left[largest_first] > 0]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        if capacity - room < LEAST_FILL * capacity:
            return found
        uses = int((left[pattern > 0] // pattern[pattern > 0]).min())
        found.append((pattern, uses))
        left -= pattern * uses
