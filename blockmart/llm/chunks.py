"""Token ids of many texts through a table of the strings already encoded."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

MOST_KEPT = 1_000_000
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class _Numbers(dict):
    """Numbers strings in the order they are first asked for."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


class ChunkTable:
    """Encodes lists of text chunks, each different chunk once.

    ``encode`` gets the new chunks and returns their ids, one after the other, and each one's number
    of ids.  The table starts afresh before it would outgrow ``most`` chunks, so memory is bounded.
    """

    def __init__(self, encode: Encoder, most: int = MOST_KEPT):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.flat = np.empty(1 << 16, np.int32)
        self.used = 0
        self.starts = self.lengths = np.empty(0, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        ids, lengths = self.encode(chunks)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate((self.flat, np.empty_like(self.flat)))
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate((self.starts, self.used + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.used += len(ids)

    def _learn_since(self, known: int) -> None:
        if fresh := len(self.numbers) - known:
            self._learn([*islice(reversed(self.numbers), fresh)][::-1])

    def _gathered(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[codes]
        upto = np.concatenate(([0], np.cumsum(lengths)))[ends]
        return gathered(self.flat, self.starts[codes], lengths), np.diff(upto)

    def ids(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's number of ids."""
        if len(self.numbers) > self.most:
            self._clear()
        known = len(self.numbers)
        number = self.numbers.__getitem__
        asked: list[int] = []
        ends = [0]
        for chunks in texts:
            asked.extend(map(number, chunks))
            ends.append(len(asked))
        self._learn_since(known)
        codes = np.array(asked, np.int64)
        return self._gathered(codes, np.array(ends))

    def ids_of_lists(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ids``, for texts in one Arrow array: each different chunk is looked up once."""
        if len(self.numbers) > self.most:
            self._clear()
        known = len(self.numbers)
        chunks = texts.flatten().dictionary_encode()
        numbers = np.array([*map(self.numbers.__getitem__, chunks.dictionary.to_numpy(zero_copy_only=False))], np.int64)
        self._learn_since(known)
        return self._gathered(numbers[chunks.indices.to_numpy()], np.concatenate(([0], np.cumsum(texts.value_lengths().to_numpy()))))
