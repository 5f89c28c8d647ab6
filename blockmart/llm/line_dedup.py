"""Line de-duplication by an exact set-similarity join.

A line is the set of its words, rarest first.  Lines that are similar enough share a word among the
first few, so only lines that do are compared, and of those only pairs whose lengths, places of that
word and word parities still allow the similarity.  The pairs left are verified on all their words.  A
line goes if an earlier one is similar or equal.  One such line is enough: each line is verified with the
likeliest earlier ones first, and only lines unlike these are compared with all others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.llm.stored import look_up, stored, with_chunk
from blockmart.operators.sizing import broadcast_if_small

#: Word frequencies are counted in so many hashed places, a bound on what the tasks are sent.
PLACES = 1 << 22
#: Sets of ids, lines or words are sent to the tasks as so many bits.
MARKS = 1 << 27
#: Tables of at most so many lines are sent to all tasks instead of shuffling the others.
MOST_BROADCAST_LINES = 1_000_000
#: Of more lines than this that share a word, each first meets only the earliest of those with a like parity.
MANY = 1000
ROWS_AT_ONCE = 128
PAIRS_AT_ONCE = 1 << 21
#: One shuffled group holds the words of about so many lines.
LINES_A_GROUP = 20_000
LEAST_GROUPS = 256

SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
CODES = np.where(SPACES, 0, np.random.default_rng(42).integers(0, 2**64, 256, np.uint64)).astype(np.uint64)
BASE = 0x9E3779B97F4A7C13
#: A word's hash has so many bits; those above hold how frequent it is.
HASH_BITS = np.uint64(54)
HASH = np.uint64((1 << 54) - 1)
#: Longer words are hashed on their own: powers repeat too regularly over long distances.
LONG_WORD = 64


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mixed_bits(hashes: np.ndarray) -> np.ndarray:
    """Hashes mixed once more; their sum over different words stands for the set."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, the line that holds it, and where the lines begin in the joined texts.

    A word is a polynomial of its bytes, summed for all words at once.
    """
    joined = b"\n" + b"\n".join(texts) + b"\n"
    raw = np.frombuffer(joined, np.uint8)
    space = SPACES[raw]
    start, end = np.flatnonzero(space[:-1] > space[1:]) + 1, np.flatnonzero(space[:-1] < space[1:]) + 1
    breaks = np.flatnonzero(raw == 10)[:-1]
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), breaks
    room = 1 << len(raw).bit_length()
    hashes = np.add.reduceat(CODES[raw] * _powers(BASE, room)[: len(raw)], start) * _powers(pow(BASE, -1, 2**64), room)[start]
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(joined[start[i] : end[i]], 42)
    return mixed_bits(hashes) & HASH, np.searchsorted(breaks, start) - 1, breaks


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(i, ROWS_AT_ONCE)
            yield part, [t or b"" for t in part.column("text").to_pylist()]


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """How often the words of each hashed place occur in all of ``texts``, whose column ``text`` is binary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(PLACES, np.int64)
        for _, part in _parts(batches):
            np.add.at(seen, (word_hashes(part)[0] & np.uint64(PLACES - 1)).view(np.int64), 1)
        places = np.flatnonzero(seen)
        for i in range(0, len(places), 100_000):
            some = places[i : i + 100_000]
            yield pa.RecordBatch.from_pydict({"place": pa.array(some, pa.int32()), "n": pa.array(seen[some])})

    counted = texts.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(PLACES, np.uint32)
    frequencies[counted["place"].to_numpy()] = np.minimum(counted["n"].to_numpy(), 2**32 - 1)
    return frequencies


def frequency_ranks(frequencies: np.ndarray) -> np.ndarray:
    """Frequencies on a scale of 1024 steps; only words that occur at most once have rank 0."""
    return np.ceil(np.log2(np.maximum(frequencies, 1)) * 31.9).astype(np.uint64)


def line_sets(texts: list[bytes], ranks: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """The different words of each line, rarest first by ``ranks``, and what stands for the set.

    ``even`` and ``odd`` have 64 bits each, flipped by the words that hash to them: sets differ in at
    least as many words as their parities in bits.
    """
    words, line, breaks = word_hashes(texts)
    if ranks is not None:
        words |= ranks[words & np.uint64(PLACES - 1)] << HASH_BITS
    order = np.argsort(words)
    order = order[np.argsort(line[order].astype(np.min_scalar_type(len(breaks))), kind="stable")]
    words, line = words[order], line[order]
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    words, line = words[fresh], line[fresh]
    size = np.bincount(line, minlength=len(breaks))
    start = np.cumsum(size) - size
    filled = np.flatnonzero(size)
    found = {"words": words, "of": line, "size": size, "start": start}
    mixed = mixed_bits(words & HASH)
    bit, odd = np.uint64(1) << (mixed >> np.uint64(58)), (mixed >> np.uint64(57)) & np.uint64(1)
    for name, add, values in (("line_set", np.add, mixed), ("even", np.bitwise_xor, bit * (odd ^ np.uint64(1))), ("odd", np.bitwise_xor, bit * odd)):
        found[name] = np.zeros(len(breaks), np.uint64)
        if len(filled):
            found[name][filled] = add.reduceat(values, start[filled])
        found[name] = found[name].view(np.int64)
    # Each text begins a line, and so does each line break in it.
    text_start = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    found["text"] = np.searchsorted(text_start, breaks, side="right") - 1
    found["line"] = np.arange(len(breaks)) - np.searchsorted(breaks, text_start)[found["text"]]
    return found


LINE = {"id": pa.int64(), "line": pa.int32(), "line_set": pa.int64(), "even": pa.int64(), "odd": pa.int64(), "size": pa.int32()}
LINE_COLUMNS = pa.schema([*LINE.items(), ("alone", pa.int32()), ("words", pa.list_(pa.int32()))])


def line_prefixes(texts: list[bytes], ranks: np.ndarray, similarity: float, least_words: int) -> dict[str, np.ndarray | pa.Array]:
    """A row for each line of ``texts`` with enough words: its place, its set of words and the prefix of that set.

    ``words`` lacks the ``alone`` first words of the prefix, which occur once in all texts and so cannot
    be shared.
    """
    found = line_sets(texts, ranks)
    words, of, size = found["words"], found["of"], found["size"]
    # Two sets this similar share a word within these first places of both.
    reach = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
    long_enough = size >= max(1, least_words)
    in_prefix = (np.arange(len(words)) - found["start"][of] < reach[of]) & long_enough[of]
    shared = words > HASH
    chosen = np.flatnonzero(long_enough)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(of[in_prefix & shared], minlength=len(size))[chosen])))
    short = ((words[in_prefix & shared] & HASH) >> np.uint64(22)).astype(np.uint32).view(np.int32)
    return {name: found[name][chosen] for name in ("text", "line", "line_set", "even", "odd", "size")} | {
        "alone": np.bincount(of[in_prefix & ~shared], minlength=len(size))[chosen],
        "words": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(short)),
    }


def _lines(texts: DataFrame, similarity: float, least_words: int) -> DataFrame:
    ranks = texts.sparkSession.sparkContext.broadcast(frequency_ranks(word_frequencies(texts)).astype(np.uint16))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, some in _parts(batches):
            found = line_prefixes(some, ranks.value, similarity, least_words)
            found["id"] = part.column("id").to_numpy(zero_copy_only=False)[found.pop("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in LINE_COLUMNS], schema=LINE_COLUMNS)

    return texts.mapInArrow(read, "id long, line int, line_set long, even long, odd long, size int, alone int, words array<int>")


def marks(rows: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of ``column`` in ``rows``, by its remainder; other values may share it."""
    found = rows.select(F.pmod(column, F.lit(MARKS)).cast("int").alias("place")).distinct().toArrow()
    bits = np.zeros(MARKS // 8, np.uint8)
    places = found["place"].to_numpy()
    np.bitwise_or.at(bits, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    return bits


def marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` have their bit set."""
    places = values.astype(np.int64) & (MARKS - 1)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


ENTRY = {"word": pa.int32(), **LINE, "rest": pa.int32(), "asked": pa.bool_()}
ENTRIES = "group int, word array<int>, id array<long>, line array<int>, line_set array<long>, even array<long>, odd array<long>, size array<int>, rest array<int>, asked array<boolean>"


def _by_word(lines: DataFrame, groups: int, wanted: np.ndarray | None) -> DataFrame:
    """The prefix words of ``lines``, those of a group in one row a batch; with ``wanted`` only marked words."""
    bits = lines.sparkSession.sparkContext.broadcast(wanted)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in (*LINE, "alone", "asked")}
            # Of equal lines in the batch the first is enough.
            order = np.lexsort((columns["line"], columns["id"], columns["line_set"]))
            first = order[np.concatenate(([True], np.diff(columns["line_set"][order]) != 0))[: len(order)]]
            lists = batch.column("words").take(pa.array(first))
            n, word = pc.list_value_length(lists).to_numpy(), lists.flatten().to_numpy()
            of = np.repeat(first, n)
            entry = {c: columns[c][of] for c in (*LINE, "asked")}
            at = np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)
            entry |= {"word": word, "rest": entry["size"] - columns["alone"][of] - at}
            group = word.view(np.uint32) % np.uint32(groups)
            kept = np.arange(len(word)) if bits.value is None else np.flatnonzero(marked(bits.value, word))
            kept = kept[np.argsort(group[kept], kind="stable")]
            numbers, starts = np.unique(group[kept], return_index=True)
            offsets = pa.array(np.append(starts, len(kept)), pa.int32())
            arrays = [pa.ListArray.from_arrays(offsets, pa.array(entry[c][kept], t)) for c, t in ENTRY.items()]
            if len(numbers):
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *arrays], ["group", *ENTRY])

    return lines.mapInArrow(deal, ENTRIES)


def _spans(first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``i, j``: each i with the ``count[i]`` numbers from ``first[i]``, some pairs at a time."""
    i = np.flatnonzero(count > 0)
    total = np.cumsum(count[i])
    for some in np.split(i, np.flatnonzero(np.diff(total // PAIRS_AT_ONCE)) + 1):
        n = count[some]
        yield np.repeat(some, n), np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())


def candidates(entries: dict[str, np.ndarray], similarity: float, every: bool) -> dict[str, np.ndarray]:
    """Lines that share a prefix word with an earlier one to which they may be similar.

    Gives the likeliest earlier line for each word, and if there may be ``more``; with ``every`` all
    earlier lines of those ``asked`` for.
    """
    e = entries
    order = np.lexsort((e["line"], e["id"]))
    place = np.zeros(len(order), np.int64)
    place[order[1:]] = np.cumsum((np.diff(e["id"][order]) != 0) | (np.diff(e["line"][order]) != 0))
    order = np.lexsort((place, e["line_set"], e["word"]))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(e["word"][order]) != 0) | (np.diff(e["line_set"][order]) != 0)
    word, size = e["word"].view(np.uint32).astype(np.uint64) << np.uint64(32), e["size"].astype(np.int64)
    order = order[fresh]
    order = order[np.argsort((word | size.astype(np.uint64))[order], kind="stable")]
    e = {c: v[order] for c, v in e.items()}
    place, word, size, rest = place[order], word[order], size[order], e["rest"]
    even, odd = e["even"].view(np.uint64), e["odd"].view(np.uint64)
    share = similarity / (1 + similarity)

    def possible(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        needed = share * (size[i] + size[j]) - 1e-6
        near = np.flatnonzero((np.minimum(rest[i], rest[j]) >= needed) & (place[i] != place[j]))
        i, j, needed = i[near], j[near], needed[near]
        different = np.bitwise_count(even[i] ^ even[j]).astype(np.int64) + np.bitwise_count(odd[i] ^ odd[j])
        near = different <= size[i] + size[j] - 2 * needed
        i, j = i[near], j[near]
        return np.where(place[i] > place[j], i, j), np.where(place[i] > place[j], j, i), different[near]

    key, here = word | size.astype(np.uint64), np.arange(len(word))
    longest = np.minimum(size / similarity + 1e-6, 2**32 - 1).astype(np.uint64)
    after = np.searchsorted(key, word | longest, side="right")
    found, many = [], np.zeros(len(word), bool)
    if every:
        before = np.searchsorted(key, word | np.ceil(size * similarity - 1e-6).astype(np.uint64))
        for i, j in _spans(before, np.where(e["asked"], after - before, 0)):
            earlier = place[j] < place[i]
            found.append(possible(i[earlier], j[earlier]))
    else:
        starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))[: len(word)])
        members = np.diff(np.append(starts, len(word)))
        many = np.repeat(members > MANY, members)
        # The shorter line of a pair shares a word even earlier.
        found += [possible(i, j) for i, j in _spans(here + 1, np.where(many | (rest < 2 * share * size - 1e-6), 0, after - here - 1))]
        crowd = np.flatnonzero(many)
        for bits in (even, odd) if len(crowd) else ():
            for shift in range(0, 64, 16):
                piece = (bits[crowd] >> np.uint64(shift)) & np.uint64(0xFFFF)
                order = np.lexsort((place[crowd], piece, word[crowd]))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(piece[order]) != 0) | (np.diff(word[crowd][order]) != 0)
                found.append(possible(crowd[order], crowd[order][np.flatnonzero(new)[np.cumsum(new) - 1]]))
    later, earlier, different = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
    more = np.zeros(len(later), bool)
    if not every:
        order = np.lexsort((place[earlier], different, later))
        best = np.flatnonzero(np.concatenate(([True], np.diff(later[order]) != 0))[: len(order)])
        more = np.diff(np.append(best, len(order))) > 1
        later, earlier = later[order[best]], earlier[order[best]]
        more |= many[later]
    unmet = np.setdiff1d(np.flatnonzero(many), later)
    pairs = {"line_set": e["line_set"][later], "id": e["id"][later], "other": e["line_set"][earlier], "other_id": e["id"][earlier], "other_line": e["line"][earlier], "more": more}
    return pairs | {"unmet": e["line_set"][unmet]}


PAIR_COLUMNS = pa.schema([("line_set", pa.int64()), ("id", pa.int64()), ("other", pa.int64()), ("other_id", pa.int64()), ("other_line", pa.int32()), ("more", pa.bool_())])


def candidate_pairs(lines: DataFrame, similarity: float, groups: int, asked: DataFrame | None = None) -> DataFrame:
    """``line_set, id, other, other_id, other_line, more``: lines and earlier ones to which they may be similar.

    Without ``asked`` each line comes with the likeliest, and ``more`` says that there may be others;
    lines of which only that is known have no ``other``.  The lines in ``asked`` come with all.
    """
    wanted, every = None, asked is not None
    if every:
        asked = broadcast_if_small(asked.withColumn("asked", F.lit(True)), MOST_BROADCAST_LINES)
        wanted = marks(lines.join(asked, "line_set").select(F.explode("words").alias("word")), "word")
        lines = lines.join(asked, "line_set", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
    else:
        lines = lines.withColumn("asked", F.lit(True))

    def meet(group: pa.Table) -> pa.Table:
        entries = {c: pc.list_flatten(group[c]).to_numpy() for c in ENTRY}
        found = candidates(entries, similarity, every)
        unmet = found.pop("unmet")
        pairs = pa.table([pa.array(found[f.name], f.type) for f in PAIR_COLUMNS], schema=PAIR_COLUMNS)
        alone = {"line_set": pa.array(unmet), "more": pa.array(np.ones(len(unmet), bool))}
        rest = [alone.get(f.name, pa.nulls(len(unmet), f.type)) for f in PAIR_COLUMNS]
        return pa.concat_tables([pairs, pa.table(rest, schema=PAIR_COLUMNS)])

    columns = "line_set long, id long, other long, other_id long, other_line int, more boolean"
    return _by_word(lines.select(*LINE, "alone", "words", "asked"), groups, wanted).groupBy("group").applyInArrow(meet, columns).distinct()


def _line_words(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``line_set, words`` of all lines in ``pairs``, read from the texts that hold them."""
    both = F.array(F.struct("line_set", "id"), F.struct(F.col("other").alias("line_set"), F.col("other_id").alias("id")))
    asked = pairs.select(F.explode(both).alias("line")).select("line.*")
    bits = texts.sparkSession.sparkContext.broadcast((marks(asked, "id"), marks(asked, "line_set")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets = bits.value
        for batch in batches:
            holding = batch.filter(pa.array(marked(ids, batch.column("id").to_numpy())))
            for _, some in _parts([holding]):
                found = line_sets(some)
                chosen = (found["size"] > 0) & marked(sets, found["line_set"])
                offsets = np.concatenate(([0], np.cumsum(found["size"][chosen])))
                words = pa.array(found["words"][chosen[found["of"]]].view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words)
                yield pa.RecordBatch.from_arrays([pa.array(found["line_set"][chosen]), lists], ["line_set", "words"])

    words = texts.mapInArrow(read, "line_set long, words array<long>")
    return stored(words.dropDuplicates(["line_set"]), "line-words")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``line_set, first``: the lines of ``pairs`` whose words are similar to the earlier line's, with that line's place."""
    words = _line_words(pairs, texts)
    first = F.struct(F.col("other_id").alias("id"), F.col("other_line").alias("line")).alias("first")
    both = pairs.select("line_set", "other", first).distinct().join(words.withColumnRenamed("words", "a"), "line_set")
    both = both.join(words.select(F.col("line_set").alias("other"), F.col("words").alias("b")), "other")
    common = F.size(F.array_intersect("a", "b"))
    alike = both.where(common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9)
    return stored(alike.groupBy("line_set").agg(F.min("first").alias("first")), "alike-lines")


def earlier_lines(lines: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``line_set, first``: the sets that are similar to one first seen earlier, and the place of such a one."""
    groups = max(LEAST_GROUPS, lines.count() // LINES_A_GROUP)
    likeliest = stored(candidate_pairs(lines, similarity, groups), "likeliest-pairs")
    alike = _alike(likeliest.where("other is not null"), texts, similarity)
    left = stored(likeliest.where("more").select("line_set").distinct().join(alike, "line_set", "left_anti"), "open-lines")
    if left.isEmpty():
        return alike
    others = stored(candidate_pairs(lines, similarity, groups, left), "other-pairs")
    return alike.union(_alike(others, texts, similarity))


def repeated_lines(
    docs: DataFrame, similarity: float = 0.8, least_words: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, line``: the lines, counted from 0, that resemble an earlier one.

    Earlier means a smaller id, or the same id and a smaller line number.  Lines are alike when the
    Jaccard similarity of their sets of words is ``similarity`` or more.  Lines of fewer than
    ``least_words`` different words never count, nor do blank lines, null texts and rows without an id.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    texts = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    lines = stored(with_chunk(_lines(texts, similarity, least_words)), "lines")
    again = lines.groupBy("line_set").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = earlier_lines(lines, texts, similarity).union(again).groupBy("line_set").agg(F.min("first").alias("first"))
    places = lines.select("chunk", "line_set", F.struct("id", "line").alias("at"))
    found = look_up(places, first, ["line_set"]).where("first < at")
    return found.select(F.col("at.id").alias(id_col), F.col("at.line").alias("line"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines of ``repeated_lines``; their numbers are in the array ``removed_lines``."""
    found = repeated_lines(docs, similarity, least_words, id_col, text_col).select(F.col(id_col).alias("id"), "line")
    removed = found.distinct().groupBy("id").agg(F.sort_array(F.collect_list("line")).alias("gone"))
    # Too much to send to all tasks once there are many documents; hashing these spares a sort of the texts.
    removed = stored(removed, "removed-lines").hint("shuffle_hash")
    wrapped = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id")).join(removed, "id", "left")
    text = F.col("doc").getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    cleaned = F.when(F.col("gone").isNull(), text).otherwise(kept).alias(text_col)
    others = [cleaned if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "removed_lines"]
    return wrapped.select(*others, F.col("gone").alias("removed_lines"))
