"""Byte-pair encoding and decoding with batched numpy merge rounds.

The symbols of many different words lie in one flat array.  Each round looks up every neighbouring
pair by binary search over the sorted pair keys, finds each word's lowest-ranked pair, and merges it
wherever it occurs in that word; words without a known pair leave the array.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.llm.chunks import ChunkTable

ROWS_AT_ONCE = 256
#: Python counts these as white space, tokenizer patterns do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACES = regex.compile(r"[^\S\x1c-\x1f]+")


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = iter(range(256, 512))
    return [chr(b) if b in set(plain) else chr(next(others)) for b in range(256)]


class WordBpe:
    """Word-level BPE as described by a tokenizer file.

    Understands what such files hold: NFC, white-space and lower-case normalisers, one splitting
    pattern whose matches are the words, byte-level letters and an end-of-word suffix.
    """

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        kinds = [s["type"] for s in steps]
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if set(kinds) - {"NFC", "Replace", "Lowercase"} or len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError("this tokenizer file describes steps that word-level BPE does not know")
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        self.words = regex.compile(splits[0]["pattern"]["Regex"].replace(r"[^\s", r"[^\t-\r\x20\x85\p{Z}")).findall
        self.special = special
        longest_first = sorted(map(regex.escape, special), key=len, reverse=True)
        self.around_special = regex.compile(f"({'|'.join(longest_first)})").split if special else None

        letters = byte_letters()
        self.inside = np.array([vocabulary[x] for x in letters])
        self.last = np.array([vocabulary[x + suffix] for x in letters])
        self.size = 1 + max(*vocabulary.values(), *special.values(), 0)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in special.items()}
        self.names = [names.get(i, "") for i in range(self.size)]
        self.tokens = pa.array(self.names, pa.string())
        self.table = ChunkTable(self._encode_chunks)

    def merge_rounds(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` (none empty), one after the other, and each word's number of ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inside[flat], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[flat[ends]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.merged)
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], none), none)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = lowest == none
            done.append((word[ended], symbols[ended]))
            chosen = (rank == lowest) & ~ended
            # Of overlapping equal pairs (a a a), every second one merges, from the left.
            place = np.arange(len(chosen))
            run = place - np.maximum.accumulate(np.where(chosen, -1, place))
            chosen &= run % 2 == 1
            symbols[chosen] = self.merged[rank[chosen]]
            stays = ~ended
            stays[1:] &= ~chosen[:-1]
            symbols, word = symbols[stays], word[stays]
        word, symbols = (np.concatenate([d[i] for d in done]) if done else np.empty(0, np.int64) for i in (0, 1))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [[] if c in self.special else self.words(c) for c in chunks]
        ids, lengths = self.merge_rounds([w.encode() for p in pieces for w in p])
        upto = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, pieces)])]
        found, counts = ids, np.diff(upto)
        if self.special:
            own = [i for i, c in enumerate(chunks) if c in self.special]
            found = np.insert(ids, upto[own], [self.special[chunks[i]] for i in own]) if own else ids
            counts[own] = 1
        return found, counts

    def _chunks(self, text: str) -> list[str]:
        """White-space separated chunks of the normalised text; special tokens are chunks of their own."""
        if self.around_special and any(s in text for s in self.special):
            parts = self.around_special(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._plain(p))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            if self.compose:
                text = unicodedata.normalize("NFC", text)
            text = text.replace("Σ", "σ")  # letter by letter: no final form at the end of a word
        text = text.lower() if self.lower else text
        return SPACES.split(text) if any(c in text for c in SEPARATORS) else text.split()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and each text's number of ids."""
        return self.table.ids(map(self._chunks, texts))

    def decode(self, ids: list[int]) -> str:
        """The tokens separated by single spaces, as files without a decoder step have it."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def loaded(description: str) -> WordBpe:
    """One tokenizer for each file and Python worker."""
    return WordBpe(description)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``text_col``, and any column ``ids_col``, replaced by the array ``ids_col`` of token ids.

    Null texts count as empty and have no ids.  The tokenizer file is read once, where this is called.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(description.value)
        for batch in _slices(batches):
            ids, lengths = bpe.encode([t or "" for t in batch.column(len(kept)).to_pylist()])
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], arrays], [*kept, ids_col])

    given = docs.select(*kept, text_col)
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(ids_col)).schema
    return given.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the string ``text_col`` that ``ids_col`` decodes to; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        description = encoded.sparkSession.sparkContext.broadcast(f.read())
    encoded = encoded.drop(text_col)
    names = [*encoded.columns, text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(description.value)
        for batch in _slices(batches):
            ids = batch.column(ids_col)
            lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), bpe.tokens.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(tokens, " ")], names)

    return encoded.mapInArrow(decode, encoded.withColumn(text_col, F.lit("")).schema)
