"""Token ids in binary files that training jobs can read block by block.

A file holds the ids of its documents, in order, as blocks of Simple-8b words.  Ids are first
replaced by their frequency rank in the file's first block, so common ids take few bits.  After the
blocks come, as NumPy arrays in one archive: each block's place (``offsets``) and number of escaped ids
(``escapes``), the id of each rank (``ranked``), the documents (``doc_ids``) and how many ids each has
(``lengths``).  The last 16 bytes hold the archive's length and the mark ``S8TOKENS``.  Any block decodes
alone, and the file is written front to back with one block in memory.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockmart.llm import simple8b
from blockmart.llm.chunks import ChunkTable
from blockmart.llm.shared_files import attempt_file, located
from blockmart.llm.stored import stored
from blockmart.sources.workspace import run_folder

MARK = b"S8TOKENS"
BLOCK_IDS = 1 << 16
ROWS_AT_ONCE = 512
WORDS_AT_ONCE = 64
NO_ID = -(2**63)


def _mapped(numbers: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[number]``, or the number itself where the table ends before it."""
    if not len(numbers) or numbers.max() < len(table):
        return table[numbers]
    return np.where(numbers < len(table), table[np.minimum(numbers, len(table) - 1)], numbers)


class TokenFileWriter:
    """Writes one token file to the open stream ``out``."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self.out, self.block_ids = out, block_ids
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.written = self.total = 0
        self.offsets: list[int] = []
        self.escapes: list[int] = []
        self.doc_ids: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.ranked = self.ranks = np.empty(0, np.int64)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents: ``ids`` holds all their ids, one document after the other."""
        self.doc_ids.append(doc_ids)
        self.lengths.append(lengths)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.total += len(ids)
        if self.n_waiting >= self.block_ids:
            self._blocks(self.n_waiting - self.n_waiting % self.block_ids)

    def _rank(self, ids: np.ndarray) -> np.ndarray:
        if not self.offsets:
            counts = np.bincount(ids)
            self.ranked = np.argsort(-counts, kind="stable")
            self.ranks = np.argsort(self.ranked)
        return _mapped(ids, self.ranks)

    def _blocks(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for i in range(0, n, self.block_ids):
            words, escaped = simple8b.pack(self._rank(ids[i : min(n, i + self.block_ids)]))
            self.offsets.append(self.written)
            self.escapes.append(len(escaped))
            self.written += self.out.write(np.concatenate((words, escaped)).astype("<u8").tobytes())
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.n_waiting:
            self._blocks(self.n_waiting)
        index = io.BytesIO()
        joined = {k: np.concatenate([np.empty(0, np.int64), *getattr(self, k)]) for k in ("doc_ids", "lengths")}
        np.savez_compressed(index, offsets=np.array([*self.offsets, self.written]), escapes=np.array(self.escapes, np.int64), ranked=self.ranked, **joined)
        self.out.write(index.getvalue() + len(index.getvalue()).to_bytes(8, "little") + MARK)
        self.out.close()


class TokenFile:
    """Reads a token file from the open, seekable ``source``."""

    def __init__(self, source, block_ids: int = BLOCK_IDS):
        self.source, self.block_ids = source, block_ids
        size = source.seek(0, 2)
        source.seek(size - 16)
        tail = source.read(16)
        if tail[8:] != MARK:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:8], "little")
        source.seek(size - 16 - length)
        index = np.load(io.BytesIO(source.read(length)))
        self.offsets, self.escapes, self.ranked, self.doc_ids, self.lengths = (index[k] for k in ("offsets", "escapes", "ranked", "doc_ids", "lengths"))
        self.total = int(self.lengths.sum())

    def block(self, i: int) -> np.ndarray:
        """The ids of block ``i``."""
        self.source.seek(int(self.offsets[i]))
        words = np.frombuffer(self.source.read(int(self.offsets[i + 1] - self.offsets[i])), "<u8")
        n_words = len(words) - self.escapes[i]
        n = min(self.block_ids, self.total - i * self.block_ids)
        codes = simple8b.unpack(words[:n_words], words[n_words:], n).astype(np.int64)
        return _mapped(codes, self.ranked)

    def documents(self) -> Iterator[np.ndarray]:
        """Each document's ids, reading one block at a time."""
        held, block = np.empty(0, np.int64), 0
        for length in self.lengths.tolist():
            parts, missing = [held[:length]], length - len(held)
            held = held[length:]
            while missing > 0:
                here = self.block(block)
                block += 1
                parts.append(here[:missing])
                held = here[missing:]
                missing -= len(here)
            yield np.concatenate(parts)


class _Library:
    """Ids as the tokenizers library gives them, for byte-level files that split at white space."""

    #: The byte-level splitting pattern always breaks before a run of other characters with at most one space.
    CHUNK = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
    #: Two white-space characters, or the mark that is put between chunks.
    UNUSUAL = r"[\p{Z}\s\x0B\x1C-\x1F\x{85}]{2}|\x00"

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = ChunkTable(self._encode)
        vocabulary = self.tokenizer.get_vocab()
        # The vocabulary writes every byte as one character.
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]

    def _one_by_one(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words after a space are encoded many to a text, which breaks before each space, and told apart by their bytes."""
        joins = np.array([c[:1] == " " and not c[1:2].isspace() and not c[-1].isspace() for c in chunks], bool)
        words = [*compress(chunks, joins)]
        texts = ["".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        if any(s in text for text in texts for s in self.special):
            return self._one_by_one(chunks)
        ids, _ = self._one_by_one(texts)
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy(), dtype=np.int64)
        lengths = np.zeros(len(chunks), np.int64)
        lengths[joins] = np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, "right"), prepend=0)
        others, lengths[~joins] = self._one_by_one([*compress(chunks, ~joins)])
        found = np.empty(len(ids) + len(others), np.int32)
        of_words = np.repeat(joins, lengths)
        found[of_words], found[~of_words] = ids, others
        return found, lengths

    def _chunks(self, text: str) -> list[str]:
        return [text] if any(s in text for s in self.special) else self.CHUNK.findall(text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and each text's number of ids."""
        unusual = pc.match_substring_regex(texts, self.UNUSUAL)
        for s in self.special:
            unusual = pc.or_(unusual, pc.match_substring(texts, s))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n\0")
        chunks = pc.split_pattern(marked, "\0")
        if pc.any(unusual).as_py():
            own = pa.array([self._chunks(t) for t in texts.filter(unusual).to_pylist()], chunks.type)
            order = np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable")
            chunks = pa.concat_arrays([chunks.filter(pc.invert(unusual)), own]).take(pa.array(np.argsort(order)))
        return self.table.ids_of_lists(chunks)


@lru_cache(maxsize=2)
def _loaded(description: str) -> _Library:
    return _Library(description)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise ``docs`` into files below ``folder``, ascending by id; returns ``part, path, n_docs, n_ids``.

    Every document ends with ``end_id``; a null text has only that.  Documents without an id come first.
    The returned table names the files that count: what lost or repeated tasks left is not in it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        description = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, task = _loaded(description.value), TaskContext.get()
        path = attempt_file(folder, task.partitionId(), task.taskAttemptId(), ".s8b")
        writer, n_docs = None, 0
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                ids, lengths = library.encode(part.column("text").fill_null(""))
                ids = np.insert(ids.astype(np.int64), np.cumsum(lengths), end_id)
                if writer is None:
                    system, place = located(path)
                    system.create_dir(located(folder)[1], recursive=True)
                    writer = TokenFileWriter(system.open_output_stream(place))
                writer.add(part.column("id").to_numpy(zero_copy_only=False), ids, lengths + 1)
                n_docs += part.num_rows
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [path], "n_docs": [n_docs], "n_ids": [writer.total]})

    given = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = given.repartitionByRange(files, "id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files that ``write_token_files`` returned.

    ``start`` is the number of ids in all documents before it, ``ids_crc32`` the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, place = located(row["path"])
                with system.open_input_file(place) as source:
                    file = TokenFile(source)
                    sums = [zlib.crc32(ids.astype("<u4")) for ids in file.documents()]
                starts = row["before"] + np.cumsum(file.lengths) - file.lengths
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (file.doc_ids, starts, file.lengths, sums)], ["id", "start", "n_tokens", "ids_crc32"])

    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    placed = files.select("part", "path", before.alias("before")).repartition(files.count() or 1, "part")
    found = placed.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
    return found.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "start", "n_tokens", "ids_crc32")


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files below the shared checkpoint folder and read them back."""
    folder = run_folder(docs.sparkSession, "llm-tokens")
    return read_token_files(write_token_files(docs, tokenizer_file, end_id, folder))
