"""Round trips of token files and archives, and checks against the tokenizers library."""

import base64
import hashlib
import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from blockmart.llm import bpe, order_minhash, queries, simple8b, token_files, tool_calls, warc
from blockmart.sources.workspace import run_folder
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

ODD_TEXTS = ["", " ", "a<|endoftext|>b  <|endoftext|>  c", "Σίσυφος  ΟΔΟΣ\n\n\n ΣΣ", "it's WE'LL", "  aaaaaaa   aaa ", "x\x1cy\x85z　w​v", "a\t\tb\r\nd", "\x00\x01"]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000) | st.just(0), max_size=700))
@settings(max_examples=60, deadline=None)
def test_simple8b_round_trip(values):
    numbers = np.array(values, np.uint64)
    assert (simple8b.unpack(*simple8b.pack(numbers), len(values)) == numbers).all()


def test_token_file_round_trip_over_several_blocks():
    class Kept(io.BytesIO):
        def close(self):
            pass

    out, rng = Kept(), np.random.default_rng(3)
    texts = [rng.zipf(1.3, n) % 60_000 for n in (0, 5, 3000, 1, 0, 900)]
    writer = token_files.TokenFileWriter(out, block_ids=512)
    for i, ids in enumerate(texts):
        writer.add(np.array([i]), ids, np.array([len(ids)]))
    writer.close()
    read = token_files.TokenFile(out, block_ids=512)
    assert read.doc_ids.tolist() == list(range(6))
    assert [x.tolist() for x in read.documents()] == [x.tolist() for x in texts]


@given(st.text(max_size=80))
@settings(max_examples=150, deadline=None)
def test_bpe_equals_the_library(text):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        own = bpe.loaded(f.read())
    library = Tokenizer.from_file(path)
    if not text.isascii():
        text = text.encode("latin-1", "ignore").decode("latin-1")  # newer letters differ between Unicode versions
    ids, _ = own.encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids.tolist()) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_token_files_of_a_table(frame, odd_rows, tokenizers_dir):
    rows = odd_rows[:-2] + [(100 + i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.tokenised(frame(rows), path, 2).collect()) == expected
    assert token_files.tokenised(frame([]), path, 2).count() == 0


def test_new_words_go_to_the_library_many_at_once(tokenizers_dir):
    with open(f"{tokenizers_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        library = token_files._Library(f.read())
    tokenizer, given = library.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    library.tokenizer = Counted()
    texts = [" ".join(f"wörd{n * i}'s," for i in range(100)) for n in range(1, 40)] + ODD_TEXTS
    ids, lengths = library.encode(pa.array(texts))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [*map(len, expected)] and ids.tolist() == sum(expected, [])
    assert len(given) < 100


def test_encoding_and_decoding_a_table(frame, odd_rows, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(frame(odd_rows), path)
    assert "text" not in encoded.columns
    got = sorted((str(r.doc_id), r.ids, r.text) for r in bpe.decode_ids(encoded, path).collect())
    ids = [(str(i), library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in odd_rows]
    assert got == sorted((i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids)


def test_archives_round_trip_in_small_chunks(spark):
    long = "<p>é</p>" * 700
    rows = [(5, "http://a/b c", long), (2, None, long), (3, "x", None), (4, "y", ""), (9, "z", "short"), (11, "q", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(pages, run_folder(spark, "archives-test")), chunk_bytes=1000)
    found = {int(r.record_id): tuple(r)[1:] for r in warc.payloads(chunks).collect()}
    refers = {5: "2", 11: "2", 4: "3"}
    for page_id, _, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[page_id] == (len(data), digest, "revisit" if page_id in refers else "response", refers.get(page_id))
    parts = chunks.where("record_id = '2'").orderBy("chunk").collect()
    assert len(parts) == 7 and b"".join(p.data for p in parts).decode() == long
    assert parts[2].digest_so_far == warc.base32_sha1(hashlib.sha1(long.encode()[:3000]).digest())


def test_fingerprints_follow_order_and_edits(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {
        "same": " ".join(words),
        "edited": " ".join(words[:300] + [f"v{i}" for i in range(100)]),
        "turned": " ".join(words[200:] + words[:200]),
        "other": " ".join(f"u{i}" for i in range(400)),
        "short": "w1",
        "none": None,
        "repeated": " ".join(["w1"] * 500),
    }
    df = spark.createDataFrame([(" ".join(words), n, t) for n, t in texts.items()], "base string, name string, text string")
    signed = order_minhash.signature(order_minhash.signature(df, "base", "a"), "text", "b")
    like = {r.name: r.like for r in signed.select("name", order_minhash.likeness("a", "b").alias("like")).collect()}
    assert like["same"] == 1 and 0.35 < like["edited"] < 0.85 and like["edited"] > like["other"]
    assert like["turned"] < 1 and like["other"] < 0.2 and like["short"] < 0.2 and like["none"] < 0.2 and like["repeated"] < 0.2


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Calls, results and schemas are made up for the test.
    schemas = spark.createDataFrame([("s", "q", "string", True), ("s", "n", "number", False)], "name string, parameter string, type string, required boolean")
    calls = spark.createDataFrame(
        [
            (1, "a", 1, "s", '{"q":"x", "n":1.50}', []),
            (1, "b", 0, "s", '{"n":"3"}', ["a"]),
            (1, "c", 3, "s", "[1]", ["d"]),
            (1, "d", 4, "z", "{}", ["c"]),
            (1, "f", 6, "s", '{"q":null}', ["b", "a", "gone"]),
            (1, None, 7, "s", "{}", None),
        ],
        "conv_id long, call_id string, turn long, name string, arguments string, uses array<string>",
    )
    results = spark.createDataFrame([(1, "a", 2, "ok"), (1, "b", 0, "?"), (1, "q", 9, "!")], "conv_id long, call_id string, turn long, content string")
    found = [(r.call_id, r.level, r.status, r.problems) for r in tool_calls.link_tool_calls(calls, results, schemas).collect()]
    assert found == [
        ("a", 0, "linked", []),
        ("b", 1, "early", ["missing: q", "not number: n"]),
        ("f", 2, "unanswered", ["not string: q"]),
        ("q", None, "unasked", None),
        ("c", None, "circular", ["arguments are not a JSON object"]),
        ("d", None, "circular", ["unknown tool"]),
    ]
    message = tool_calls.link_tool_calls(calls, results, schemas).first().message
    assert message == '{"arguments":{"n":1.5,"q":"x"},"id":"a","name":"s","result":"ok"}'


def test_odd_tool_calls(spark):
    # Calls and results are made up for the test: a very long argument, repeated rows, further columns, and nothing at all.
    schemas = spark.createDataFrame([("s", "q", "string", True)], "name string, parameter string, type string, required boolean")
    long = "x" * 2_000_000
    call = "conv_id long, call_id string, turn long, name string, arguments string, uses array<string>, level int, status string, r int"
    result = "conv_id long, call_id string, turn long, content string, level int, c int"
    calls = spark.createDataFrame([(1, "a", 1, "s", f'{{"q":"{long}"}}', None, 9, "?", 0)] * 3, call)
    results = spark.createDataFrame([(1, "a", 2, None, 9, 0)] * 2, result)
    linked = tool_calls.link_tool_calls(calls, results, schemas)
    [found] = linked.collect()
    assert (found.level, found.status, found.problems) == (0, "linked", []) and long in found.message
    assert "ShuffledHashJoin" in linked._jdf.queryExecution().executedPlan().toString()
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_levels_of_long_chains_branches_and_circles(spark):
    rng = np.random.default_rng(2)
    uses = {n: [n - 1] for n in range(1, 70)} | {0: []}  # made-up calls: a chain, branches on it, a circle with a tail
    uses |= {n: sorted({int(u) for u in rng.integers(0, n, rng.integers(0, 4))}) for n in range(70, 130)}
    uses |= {200: [202], 201: [200], 202: [201], 203: [202], 204: [203, 5]}
    level = {}
    for n in range(130):
        level[n] = 1 + max((level[u] for u in uses[n]), default=-1)
    calls = spark.createDataFrame([(1, str(n), [str(u) for u in used]) for n, used in uses.items()], "conv_id long, call_id string, uses array<string>")
    assert {int(r.call_id): r.level for r in tool_calls.ordered_levels(calls).collect()} == level
    assert tool_calls.ordered_levels(calls.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_archives_of_empty_and_null_tables(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert warc.payloads(warc.read_archives(warc.write_archives(pages, run_folder(spark, "archives-test")))).count() == len(rows)


def test_a_page_without_an_id_keeps_its_payload_to_itself(spark, tmp_path):
    pages = [(None, "u", "same"), (1, "u", "same"), (2, "u", "same"), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.page_archives(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 0, "response", None), (0, 4, "response", None), (1, 4, "response", None), (2, 4, "revisit", 1),
    ]
