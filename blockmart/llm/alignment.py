"""Aligning the tokens that two tokenizers make of the same texts.

Both token streams cover the same bytes.  Tokens that overlap, directly or through others, form a
group; where tokens of both streams end together, a group ends and its last two tokens are linked.
Every token points to the token that reaches farthest right of those it overlaps.  Replacing each
pointer by its target's pointer doubles its reach, so after few rounds all tokens of a group point to
the group's last token, which labels the group.

An aligned text is one array of integers: an id of the first tokenizer stands as it is, an id ``b`` of
the second as ``-1 - b``, group after group, the first tokenizer's ids before the second's.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blockmart.llm.batches import small_batches
from blockmart.llm.bpe import byte_letters
from blockmart.llm.chunks import ChunkTable
from blockmart.llm.shared_files import located
from blockmart.llm.stored import stored, with_chunk
from blockmart.sources.workspace import run_folder

ROWS_AT_ONCE = 256
#: Encodings take far more memory than their ids, so new chunks are aligned a few at a time.
CHUNKS_AT_ONCE = 4096
MOST_KEPT = 500_000
UNFAITHFUL = -(2**31)
B_IDS = 1 << 31
REPORT_DDL = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
#: Neither tokenizer has a token that goes on from another character into a space or across a line break.
BREAKS = re.compile(r"(?<=\S)(?=[ \n])")
WIDE_SPACE = re.compile(r"\s\s")


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both streams, as the place of its last token of the second stream.

    The arguments are the ascending byte positions at which the tokens end; both reach the same end.
    """
    n = len(ends_a)
    # Of the tokens that overlap a token, the one over its last byte reaches farthest right.
    points_a = n + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    own = n + np.arange(len(ends_b))
    points = np.concatenate((points_a, np.where(ends_a[over_b] > ends_b, over_b, own) if n else own))
    while True:
        farther = points[points]
        if np.array_equal(farther, points):
            return points[:n] - n, points[n:] - n
        points = farther


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum())), lengths


class Aligner:
    """Aligns a byte-level tokenizer (a ``tokenizers`` file) with a ``sentencepiece`` model."""

    def __init__(self, description: str, model: bytes):
        self.a = Tokenizer.from_str(description)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        byte_of = {letter: i for i, letter in enumerate(byte_letters())}
        names = {i: t for t, i in json.loads(description)["model"]["vocab"].items()}
        self.bytes_a = [bytes(byte_of[x] for x in names.get(i, "")) for i in range(1 + max(names))]
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.bytes_a, self.bytes_b))
        if any(re.search(r"[^ ] |\n.|.\n", p.decode()) for i, p in enumerate(self.bytes_b) if not self.b.is_byte(i)):
            raise ValueError("this model has pieces that cross words or lines")
        self.table = ChunkTable(self._align_all, MOST_KEPT)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _align_all(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._align(chunks[i : i + CHUNKS_AT_ONCE]) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([n for _, n in parts])

    def _align(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found_a = [e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)]
        # The model puts a space before a text: it becomes a piece of its own before a line break.
        found_b = [ids[2:] for ids in self.b.encode(["\n" + c for c in chunks], num_threads=1)]
        of_a, of_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        faithful = np.array([b"".join(map(of_a, a)) == b"".join(map(of_b, b)) == c.encode() for a, b, c in zip(found_a, found_b, chunks)], bool)
        ids_a, n_a = _flat([a if f else [] for a, f in zip(found_a, faithful)])
        ids_b, n_b = _flat([b if f else [] for b, f in zip(found_b, faithful)])
        groups_a, groups_b = group_ends(np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]))
        wrong = np.flatnonzero(~faithful)
        ids = np.concatenate((ids_a, -1 - ids_b, np.full(len(wrong), UNFAITHFUL)))
        numbers = np.arange(len(chunks))
        chunk = np.concatenate((np.repeat(numbers, n_a), np.repeat(numbers, n_b), wrong))
        order = np.lexsort((np.concatenate((groups_a, groups_b, wrong)), chunk))
        return ids[order].astype(np.int32), np.bincount(chunk, minlength=len(chunks))

    @staticmethod
    def _chunks(text: str | None) -> list[str]:
        if not text:
            return []
        text = " " + text
        if "\0" in text or WIDE_SPACE.search(text):
            return BREAKS.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The aligned ids of all ``texts``, one after the other, and each text's number of ids."""
        flat, lengths = self.table.ids(map(self._chunks, texts))
        if (bad := flat == UNFAITHFUL).any():
            text = np.repeat(np.arange(len(lengths)), lengths)
            dropped = np.isin(np.arange(len(lengths)), text[bad])
            flat, lengths = flat[~dropped[text]], np.where(dropped, 0, lengths)
        return flat, lengths


@lru_cache(maxsize=1)
def _loaded(description: str, model: bytes) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    return Aligner(description, model)


def aligned(docs: DataFrame, tokenizer_file: str, model_file: str, text_col: str = "text", out_col: str = "aligned") -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``out_col``, the text's aligned ids (see the module's text).

    A text is read with one space before it, and special tokens' names in it are plain text.  Null and
    empty texts have no ids, nor have those that a tokenizer can't give back byte by byte.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as m:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), m.read()))
    kept = [c for c in docs.columns if c not in (text_col, out_col)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*files.value)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                flat, lengths = aligner.align(part.column(len(kept)).to_pylist())
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], lists], [*kept, out_col])

    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(out_col)).schema
    return docs.select(*kept, text_col).mapInArrow(align, schema)


def _links(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids and offsets of a column of aligned texts, and the place of each group's last id."""
    offsets = lists.offsets.to_numpy()
    flat = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    ends = np.append(flat[1:] >= 0, True) & (flat < 0)
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return flat, offsets, np.flatnonzero(ends)


def _linked_pairs(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number per link: the last id of each tokenizer in each group."""
    last_a = np.flatnonzero((flat >= 0) & np.append(flat[1:] < 0, False))
    return flat[last_a].astype(np.int64) * B_IDS + (-1 - flat[ends].astype(np.int64))


def _tallies(texts: DataFrame) -> DataFrame:
    """``chunk, pair, n``: the links of each chunk of stored rows, counted before they leave their task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _loaded.cache_clear()  # the worker may still hold the chunks that it has aligned
        for batch in batches:
            chunks = batch.column(0).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(chunks, prepend=-1)).tolist()
            for first, end in zip(starts, [*starts[1:], len(chunks)]):
                for i in range(first, end, ROWS_AT_ONCE):
                    flat, _, ends = _links(batch.column(1).slice(i, min(ROWS_AT_ONCE, end - i)))
                    pairs, n = np.unique(_linked_pairs(flat, ends), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunks[i], np.int32)), pa.array(pairs), pa.array(n)], ["chunk", "pair", "n"])

    found = texts.select("chunk", "aligned").mapInArrow(counted, "chunk int, pair long, n long")
    return found.groupBy("chunk", "pair").agg(F.sum("n").alias("n"))


def link_counts(tallies: DataFrame) -> DataFrame:
    """``pair, links, best``: how many links hold a pair of ids, and whether its second id has no more frequent one."""
    totals = tallies.groupBy("pair").agg(F.sum("n").alias("links"))
    most = F.max("links").over(Window.partitionBy(F.col("pair") % B_IDS))
    return totals.withColumn("best", F.col("links") == most)


def _group_texts(flat: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    second = flat < 0
    after = np.append(False, second[:-1])
    # ',' within one tokenizer's ids, '|' from the first's to the second's, ';' back to the first's.
    mark = np.select([second & after, second, after], [1, 2, 3], 1)
    mark[offsets[:-1][np.diff(offsets) > 0]] = 0
    marks = pa.array(["", ",", "|", ";"]).take(pa.array(mark))
    ids = pc.cast(pa.array(np.where(second, -1 - flat, flat)), pa.string())
    tokens = pc.binary_join_element_wise(marks, ids, "")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens), "")


def alignment_report(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``aligned`` texts: ``id_col`` and how its tokens align, alone and against the whole table.

    ``n_a, n_b, n_groups, n_links`` count ids, groups and links; ``n_best`` links hold a pair of ids that
    is the most frequent one of its second id, ties included; ``count_sum`` adds up how frequent the
    linked pairs are; ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2,b3``, or ''.

    Each chunk of stored rows gets the counts of its own pairs as files, which the tasks read chunk by
    chunk: no task holds the counts of the whole table, and no text is shuffled.
    """
    spark = texts.sparkSession
    with small_batches(spark):
        texts = stored(with_chunk(texts.select(F.col(id_col).alias("id"), "aligned")), "aligned")
        tallies = stored(_tallies(texts), "link-tallies")
    folder = run_folder(spark, "llm-link-counts")
    answers = tallies.select("chunk", "pair").join(stored(link_counts(tallies), "link-counts"), "pair")
    answers.repartition("chunk").write.partitionBy("chunk").parquet(folder)

    def known(chunk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        system, place = located(f"{folder}/chunk={chunk}")
        table = dataset.dataset(place, format="parquet", filesystem=system).to_table(["pair", "links", "best"])
        pairs, links, best = (table.column(c).to_numpy() for c in ("pair", "links", "best"))
        order = np.argsort(pairs)
        return pairs[order], links[order], best[order]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, None
        for batch in batches:
            chunks = batch.column(2).to_numpy(zero_copy_only=False)
            breaks = np.flatnonzero(np.diff(chunks, prepend=-1)).tolist()
            for first, end in zip(breaks, [*breaks[1:], len(chunks)]):
                for i in range(first, end, ROWS_AT_ONCE):
                    part = batch.slice(i, min(ROWS_AT_ONCE, end - i))
                    flat, offsets, ends = _links(part.column(1))
                    if len(ends) and at != chunks[i]:
                        at, counts = chunks[i], known(chunks[i])
                    links = best = np.empty(0, np.int64)
                    if len(ends):
                        place = np.searchsorted(counts[0], _linked_pairs(flat, ends))
                        links, best = counts[1][place], counts[2][place].astype(np.int64)

                    def per_text(where: np.ndarray, values: np.ndarray) -> np.ndarray:
                        upto = np.concatenate(([0], np.cumsum(values)))
                        return np.diff(upto[np.searchsorted(where, offsets)])

                    n_b = np.diff(np.concatenate(([0], np.cumsum(flat < 0)))[offsets])
                    n_groups = np.diff(np.searchsorted(ends, offsets))
                    digests = [hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(_group_texts(flat, offsets), n_groups)]
                    found = (np.diff(offsets) - n_b, n_b, n_groups, n_groups, per_text(ends, best), per_text(ends, links))
                    arrays = [part.column(0), *(pa.array(x.astype(np.int64)) for x in found), pa.array(digests, pa.string())]
                    yield pa.RecordBatch.from_arrays(arrays, names)

    schema = texts.select(F.col("id").alias(id_col), *(F.lit(None).cast(t).alias(n) for n, t in (c.split() for c in REPORT_DDL.split(", ")))).schema
    names = schema.names
    with small_batches(spark):
        return stored(texts.select("id", "aligned", "chunk").mapInArrow(report, schema), "alignment-report")
