"""Simple-8b: whole numbers packed into 64-bit words, as many to a word as its widest one allows.

The top four bits of a word select how many numbers it holds and how wide they are.  A number of
more than 60 bits is escaped: its word holds a place in a list of whole numbers that follows the
words.  Words of one selector are packed and unpacked together.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word by selector; selector 0 marks an escaped number.
COUNTS = np.array([1, 240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
#: Bits of each of them; 240 numbers of no bits are all zero.
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0
SHORT = np.array([i.bit_length() for i in range(1 << 16)], np.uint8)
PAYLOAD = np.uint64(2**60 - 1)


def bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits that each number needs (one more at times for numbers of over 53 bits)."""
    if len(values) and values.max() < len(SHORT):
        return SHORT[values]
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _choices(values: np.ndarray) -> np.ndarray:
    """For each place, the selector of the fullest word that could start there."""
    n = len(values)
    # widest[k][i] is the most bits that any of the 2**k numbers from place i on needs.
    widest = [np.concatenate((bit_lengths(values), np.zeros(COUNTS.max() + 1, np.uint8)))]
    while 2 ** len(widest) <= COUNTS.max():
        last, step = widest[-1], 2 ** (len(widest) - 1)
        widest.append(np.maximum(last, np.concatenate((last[step:], np.zeros(step, np.uint8)))))
    chosen = np.full(n, ESCAPE, np.uint8)
    for selector in range(len(COUNTS) - 1, ESCAPE, -1):
        count, width = int(COUNTS[selector]), WIDTHS[selector]
        k = count.bit_length() - 1
        rest = count - 2**k
        fits = np.maximum(widest[k][:n], widest[k][rest : rest + n]) <= width
        np.putmask(chosen, fits, selector)
    return chosen


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escaped numbers for ``values`` (unsigned 64-bit)."""
    values = values.astype(np.uint64)
    chosen = _choices(values)
    steps = COUNTS.astype(np.uint8)[chosen].tobytes()
    starts, at = [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    place = np.array(starts, np.int64)
    selectors = chosen[place]
    words = selectors.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate((values, np.zeros(240, np.uint64)))
    for selector in np.unique(selectors):
        mine = selectors == selector
        if selector == ESCAPE:
            words[mine] |= np.arange(mine.sum(), dtype=np.uint64)
        elif WIDTHS[selector]:
            first = place[mine]
            held = padded[first]
            for i in range(1, int(COUNTS[selector])):
                held |= padded[first + i] << np.uint64(i * int(WIDTHS[selector]))
            words[mine] |= held
    return words, values[place[selectors == ESCAPE]]


def unpack(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` turned into ``words`` and ``escaped``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    place = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine = selectors == selector
        held = words[mine] & PAYLOAD
        if selector == ESCAPE:
            values[place[mine]] = escaped[held.astype(np.int64)]
        elif width := int(WIDTHS[selector]):
            shifts = np.arange(COUNTS[selector], dtype=np.uint64) * np.uint64(width)
            values[place[mine][:, None] + np.arange(COUNTS[selector])] = held[:, None] >> shifts & np.uint64(2**width - 1)
    return values[:n]
