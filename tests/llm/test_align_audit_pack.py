"""Tokenizer alignment, filter audits and sequence packing against brute force, on made-up texts."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockmart.llm import alignment, filter_audit, packing, patterns
from blockmart.llm.bpe import byte_letters

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_alignment(texts, files):
    """Groups and links from running byte positions, one token at a time."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = {x: i for i, x in enumerate(byte_letters())}
    groups = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[x] for x in first.id_to_token(i)) for i in a]
        pieces = [(i, second.id_to_piece(i)) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + (text or "")).encode():
            groups.append([])
            continue
        upto_a = {end: k for k, end in enumerate(np.cumsum([len(x) for x in bytes_a]).tolist(), 1)}
        upto_b = {end: k for k, end in enumerate(np.cumsum([len(x) for x in bytes_b]).tolist(), 1)}
        cuts = [(0, 0)] + [(k, upto_b[end]) for end, k in upto_a.items() if end in upto_b]
        groups.append([(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])])
    return groups


def test_alignment_equals_brute_force(spark, frame, odd_rows, files):
    extra = [
        (20, "two  spaces\n\n and\t tabs \r\n; ", "a"), (21, "<|endoftext|> is text, <s> too", "a"), (22, "▁ can't come back", "a"),
        (23, " leading\nlines\n", "a"), (24, "nul \0 byte", "a"), (25, "don't isn't ÅÅÅ 12345 ;;;\r", "a"), (26, "\x1c odd \x1f\n x", "a"),
    ]
    rows = odd_rows + extra
    docs = frame(rows)
    found = alignment.alignment_report(alignment.aligned(docs, *files)).collect()
    groups = brute_alignment([text for _, text, _ in rows], files)
    pairs = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = defaultdict(int)
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)

    def report(g):
        joined = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        links = [(a[-1], b[-1]) for a, b in g]
        best = sum(pairs[x] == most[x[1]] for x in links)
        sizes = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g))
        return (*sizes, best, sum(pairs[x] for x in links), sha256(joined.encode()).hexdigest() if g else "")

    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(((r[0], *report(g)) for r, g in zip(rows, groups)), key=key)
    assert alignment.alignment_report(alignment.aligned(docs.limit(0), *files)).count() == 0


def test_alignment_keeps_other_columns(frame, files):
    kept = alignment.aligned(frame([(1, "a b", "s")]), *files)
    assert [c for c in kept.columns if c != "aligned"] == ["doc_id", "source", "key", "id", "line", "target", "ids"]


def test_filter_audit_equals_running_every_order(spark, frame, odd_rows):
    rich = " ".join(f"word{i}" for i in range(150))
    made = [(30, rich, "a"), (31, rich, "b"), (32, rich + " $", "a"), (33, "SHOUT " * 150, "a"), (34, "x " * 120, None), (35, "$ A", "b")]
    rows = odd_rows + made
    labels = spark.createDataFrame([(30, 1, 0), (31, 1, 1), (31, None, 0), (35, 0, 1), (None, 1, 1), (99, 1, 1)], LABELS)
    failures = filter_audit.text_failures(frame(rows), part_col="source")
    found = filter_audit.audit_filters(filter_audit.with_labels(failures, labels)).collect()

    good, toxic, texts = {30, 31}, {31, 35}, []
    ids_of = defaultdict(list)
    for i, text, _ in rows:
        ids_of[text or ""].append(i)
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and any(o is not None and o < i for o in ids_of[text]),
        }
        texts.append((part or "", i in good, i in toxic, {f for f, failed in fails.items() if failed}))
    want = {}
    for part in {t[0] for t in texts}:
        shapley = Counter()
        for order in permutations("ABCDE"):
            left, gone = [t for t in texts if t[0] == part], []
            for step, f in enumerate(order, 1):
                removed = [t for t in left if f in t[3]]
                redundant = sum(f in t[3] for t in gone)
                left, gone = [t for t in left if f not in t[3]], gone + removed
                alone = sum(t[3] == {f} for t in left + gone)
                shapley[f] += len(removed)
                lost = sum(t[1] for t in removed), sum(t[2] for t in removed)
                want[part, "".join(order), step] = (len(left), len(removed), redundant, alone, *lost)
        for key in [k for k in want if k[0] == part]:
            want[key] += (shapley[key[1][key[2] - 1]],)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want
    assert len(found) == len(want) == 600 * len({t[0] for t in texts})
    assert filter_audit.audit_filters(filter_audit.with_labels(failures.limit(0), labels)).count() == 0


def test_step_counters_hold_counts_beyond_32_bits():
    counters = filter_audit.StepCounters("AB")
    huge = 2**60
    found = counters.audit([0, huge, huge, huge], [0] * 4, [0] * 4)
    assert found["removed"].tolist() == [[2 * huge, huge], [2 * huge, huge]]
    assert found["redundant"].tolist() == [[0, huge], [0, huge]]


def packed_rows(spark, lengths, capacity):
    rows = [(i, None if n is None else [i * 10_000 + k for k in range(n)], "x", "y") for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, tokens array<int>, row string, n string").repartition(5)
    return packing.packed(docs, capacity, "tokens").select("doc.doc_id", "start", "length", "sequence_id", "offset", "doc_tokens", "ids").collect()


@pytest.mark.parametrize("capacity", [64, 600])
def test_packing_places_every_id_once(spark, capacity):
    random = np.random.default_rng(3)
    lengths = [None, 0, 1, capacity, capacity, 5 * capacity, 9 * capacity + 7, *[capacity // 2 + 1] * 30]
    lengths += random.integers(1, 2 * capacity, 400).tolist()
    found = packed_rows(spark, lengths, capacity)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == r.length > 0 and r.doc_tokens == lengths[r.doc_id]
        documents[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, n in enumerate(lengths):
        pieces = sorted(documents[i])
        assert [x for _, ids in pieces for x in ids] == [i * 10_000 + k for k in range(n or 0)]
        assert [s for s, _ in pieces] == np.cumsum([0, *(len(ids) for _, ids in pieces)]).tolist()[: len(pieces)]
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces])
        assert ends[-1] <= capacity and [o for o, _ in pieces] == [0, *ends[:-1].tolist()]
    assert len(sequences) <= sum(n or 0 for n in lengths) / capacity * 1.01 + 1
    assert packed_rows(spark, [None], capacity) == []


def test_patterns_never_ask_for_more_than_there_is():
    random = np.random.default_rng(5)
    for top in (100, 40, 9):
        sizes, demand = np.unique(random.integers(top // 4, top, 500), return_counts=True)
        chosen = patterns.whole_patterns(sizes, demand, 100)
        used = sum((p * n for p, n in chosen), np.zeros_like(demand))
        assert (used <= demand).all() and all(99.5 <= p @ sizes <= 100 for p, _ in chosen)


def test_knapsack_equals_trying_everything():
    sizes, prices = np.array([5, 3, 4]), np.array([7.0, 4.0, 5.5])
    value, _ = patterns.knapsack(sizes, prices, 17)
    tried = {(a, b, c) for a in range(4) for b in range(6) for c in range(5)}
    assert value[17] == max(7 * a + 4 * b + 5.5 * c for a, b, c in tried if 5 * a + 3 * b + 4 * c <= 17)
