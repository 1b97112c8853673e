"""Enhanced suffix arrays: suffix order, common-prefix lengths and maximal repeats.

Suffixes are ordered by prefix doubling. Each step re-sorts only those suffixes
that still tie, so sequences without long repeats are done after few steps.
"""

from __future__ import annotations

from array import array

import numpy as np

from tradewise.llm.texts import Rolling


def suffix_order(keys: np.ndarray, width: int = 1, room: np.ndarray | None = None) -> np.ndarray:
    """Order the suffixes of a sequence.

    ``keys[i]`` stands for the ``width`` symbols from i on. With ``room``, the
    symbols from i to the end of its text, keys have zeros after that end. It
    equals nothing and comes before every symbol, so that suffixes with a common
    prefix stay together.
    """
    n = len(keys)
    if room is None:
        order = np.argsort(keys, kind="stable")
    else:
        ending = np.flatnonzero(room < width)
        order = np.concatenate([ending[np.argsort(room[ending])], np.flatnonzero(room >= width)])
        order = order[np.argsort(keys[order], kind="stable")]
    ranked = keys[order]
    new = np.ones(n, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if room is not None:
        alone = room[order] < width
        new[1:] |= alone[1:] | alone[:-1]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    step = width
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        first, second = rank[at], rank[np.minimum(at + step, n)]
        by = np.argsort(first * (n + 1) + second)  # suffixes that tie here are ordered by a later step
        order[slots], first, second = at[by], first[by], second[by]
        fresh = np.ones(len(slots), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        new[slots] = fresh
        rank[order[slots]] = np.maximum.accumulate(np.where(fresh, slots, 0))
        step *= 2


def common_prefixes(order: np.ndarray, rolling: Rolling, least: int) -> np.ndarray:
    """Symbols that each suffix shares with the one before it in order; 0 if under ``least``."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    if n < 2:
        return shared
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(np.maximum(a, b) + least <= n)
    near = near[rolling.span(a[near], a[near] + least) == rolling.span(b[near], b[near] + least)]
    a, b, length = a[near], b[near], np.full(len(near), least)
    high = np.maximum(a, b)
    for k in range(int(n).bit_length(), -1, -1):
        longer = length + (1 << k)
        fits = np.flatnonzero(high + longer <= n)
        same = rolling.span(a[fits], a[fits] + longer[fits]) == rolling.span(b[fits], b[fits] + longer[fits])
        length[fits[same]] = longer[fits[same]]
    shared[near + 1] = length
    return shared


def maximal_repeats(order: np.ndarray, shared: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Rows (length, first slot, slot after the last): strings that repeat and can't be extended.

    A scan with a stack walks the tree of common-prefix intervals. An interval
    whose occurrences all have one symbol to their left is part of a longer
    repeat and is left out. ``left`` has the symbol before each position.
    """
    before = left[order]
    turns = np.zeros(len(order), np.int64)
    np.cumsum(before[1:] != before[:-1], out=turns[1:])
    joined = shared > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    starts, ends = edges[::2] - 1, edges[1::2]
    various = turns[ends - 1] > turns[starts]
    found = array("q")  # up to one repeat for each symbol
    for start, end in zip(starts[various].tolist(), ends[various].tolist()):
        stack: list[tuple[int, int]] = []
        for slot, length in enumerate([*shared[start + 1:end].tolist(), 0], start + 1):
            low = slot - 1
            while stack and stack[-1][0] > length:
                depth, low = stack.pop()
                if turns[slot - 1] > turns[low]:
                    found.extend((depth, low, slot))
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, low))
    return np.array(found, np.int64).reshape(-1, 3)


def occurrences(repeats: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every occurrence of the given repeats."""
    counts = repeats[:, 2] - repeats[:, 1]
    slots = np.repeat(repeats[:, 1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return order[slots], np.repeat(repeats[:, 0], counts)


def longest_repeats(repeats: np.ndarray, n: int) -> np.ndarray:
    """Length of the longest given repeat that starts at each slot, without listing nested occurrences.

    Repeats lie inside each other or apart, so one pass from left to right sees the innermost change.
    """
    slots, lengths = array("q", [0]), array("q", [0])
    around: list[tuple[int, int]] = []

    def close(until: int) -> None:
        while around and around[-1][0] <= until:
            slots.append(around.pop()[0])
            lengths.append(around[-1][1] if around else 0)

    order = np.lexsort((repeats[:, 0], -repeats[:, 2], repeats[:, 1]))
    for part in range(0, len(order), 1 << 16):
        for length, low, high in repeats[order[part:part + (1 << 16)]].tolist():
            close(low)
            around.append((high, length))
            slots.append(low)
            lengths.append(length)
    close(n)
    starts = np.array(slots)
    return np.repeat(np.array(lengths), np.diff(np.append(starts, n)))


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n positions lie in at least one span."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0
