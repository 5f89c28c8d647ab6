"""Exact and near duplicates, repeated lines, mixing and quality against brute force and on odd rows."""

import hashlib
import re
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from blockmart.llm import components, exact_dedup, line_dedup, mixing, quality, simhash
from blockmart.llm.stored import stored
from pyspark.sql import functions as F


def documents(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet")


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates_match_a_dictionary(frame, odd_rows):
    found = exact_dedup.exact_duplicates(frame(odd_rows)).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in odd_rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = sorted(
        (str(doc_id), str(min(g)[3]), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for *_, doc_id in g
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(frame(odd_rows))
    assert kept.columns == frame(odd_rows).columns
    assert sorted(bare(r.text) for r in kept.collect()) == sorted(groups)


def test_merging_many_runs(spark):
    rows = spark.range(4000).selectExpr("id % 7 as id", "id as row", "1 as n_chars", "cast(string(id % 5) as binary) as digest", "id % 5 as check", "int(id % 300) as chunk")
    merged = exact_dedup.merge_runs(rows, bits=2).collect()
    assert sorted((r.group_size, r.best.id) for r in merged) == [(800, 0)] * 5


def test_hamming_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 5, 60, dtype=np.uint64)) for c in centres]))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2

    def roots(pairs):
        label = np.arange(len(values))
        while True:
            low = label.copy()
            np.minimum.at(low, pairs[:, 0], label[pairs[:, 1]])
            np.minimum.at(low, pairs[:, 1], label[pairs[:, 0]])
            if (low == label).all():
                return label
            label = low

    links = simhash.near_links(values, 2)
    pairs = np.stack([np.searchsorted(values, np.concatenate([p[i] for p in links])) for i in (0, 1)], axis=1)
    assert (roots(pairs) == roots(np.argwhere(near))).all()
    tree, leaves = simhash.upper_tree(values, 2, 100)
    met = np.zeros_like(near)
    for _, here in simhash.shards_of(tree, values, 2):
        at = np.searchsorted(values, here)
        met[np.ix_(at, at)] = True
    assert leaves > 5 and met[near].all()


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("(id * 37) % 201 as a", "((id + 1) * 37) % 201 as b")
    found = components.components(links).collect()
    assert len(found) == 201 and {r.root for r in found} == {0}
    assert components.components(links.limit(0)).count() == 0


def test_near_duplicates_on_odd_rows(frame, odd_rows):
    found = simhash.near_duplicates(frame(odd_rows)).collect()
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id}
    assert len(found) == len(odd_rows)
    assert groups[4] == groups[5] == groups[6] == ("0" * 16, 4)
    assert groups[7] == (groups[8][0], 7) and groups[3] == (groups[1][0], 1) and groups[2][1] == 2
    assert simhash.drop_near_duplicates(frame(odd_rows)).count() == len(odd_rows) - 4


def test_near_duplicates_under_repeated_ids_are_judged_by_their_own_text(frame):
    one, other = "the cat sat on the mat today", "a wholly different line about boats and rivers"
    rows = [(1, one, "a"), (5, one, "a"), (5, other, "b"), (9, other, "b"), (9, one, "b"), (None, one, "b")]
    kept = simhash.drop_near_duplicates(frame(rows))
    assert kept.columns == frame(rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, one), (1, one), (5, other)]


@pytest.mark.parametrize("least_words", [1, 5])
def test_repeated_lines_match_all_pairs(spark, small_root, least_words):
    docs = documents(spark, small_root).where("doc_id < 60")
    lines = sorted(
        ((r.doc_id, i), frozenset(x.encode().split())) for r in docs.collect() for i, x in enumerate((r.text or "").split("\n"))
    )
    lines = [(at, words) for at, words in lines if len(words) >= least_words]
    expected = [
        at for n, (at, words) in enumerate(lines) if any(len(words & other) >= 0.8 * len(words | other) for _, other in lines[:n])
    ]
    assert sorted(tuple(r) for r in line_dedup.repeated_lines(docs, least_words=least_words).collect()) == expected
    cleaned = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, least_words=least_words).collect()}
    for r in docs.collect():
        gone = {line for doc_id, line in expected if doc_id == r.doc_id}
        assert cleaned[r.doc_id].text == "\n".join(x for i, x in enumerate(r.text.split("\n")) if i not in gone)


def test_repeated_lines_near_the_threshold_under_repeated_ids(frame):
    rng = np.random.default_rng(11)
    centres = [[f"w{n}" for n in rng.choice(60, size, replace=False)] for size in (1, 2, 3, 4, 5, 6, 9, 10, 20, 30)]
    rows = []
    for n in range(120):  # made-up lines: each a centre with up to a fifth of its words replaced, shuffled
        text = []
        for _ in range(1 + n % 3):
            words = list(centres[rng.integers(len(centres))])
            for i in rng.integers(0, len(words), rng.integers(0, len(words) // 5 + 2)):
                words[i] = f"w{rng.integers(60)}"
            text.append(" ".join(rng.permutation(words)))
        rows.append((n - n % 5 // 4, "\n".join(text), "web"))  # every fifth row repeats the id before it
    lines = [((doc_id, i), frozenset(x.split())) for doc_id, text, _ in rows for i, x in enumerate(text.split("\n"))]
    expected = {at for at, words in lines if any(o < at and 10 * len(words & other) >= 8 * len(words | other) for o, other in lines)}
    assert 20 < len(expected) < len(lines) - 20
    assert {tuple(r) for r in line_dedup.repeated_lines(frame(rows)).collect()} == expected


def test_repeated_short_lines_go(frame):
    rows = [(1, "Read more\n\nno no no no no no", "a"), (2, "Read more\n\nRead less", "a"), (3, "no no no no no no\none two three four", "b"), (4, "one two three four five", "b")]
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(rows)).collect()}
    assert cleaned == {1: rows[0][1], 2: "\nRead less", 3: "one two three four", 4: ""}


def test_lines_unlike_their_likeliest_earlier_line_meet_the_others(frame):
    # 64 bits of parity stand for the words, so the line that seems nearest need not be the one that is similar.
    words = [f"w{n}" for n in range(400)]
    rng = np.random.default_rng(5)
    rows = [(n, " ".join(rng.permutation(words)[: 300 + n]), "made up") for n in range(30)]
    rows += [(30 + n, " ".join([*rows[n][1].split()[:-20], *(f"x{n}-{i}" for i in range(20))]), "made up") for n in range(30)]
    sets = [frozenset(text.split()) for _, text, _ in rows]
    expected = {(n, 0) for n, s in enumerate(sets) if any(10 * len(s & o) >= 8 * len(s | o) for o in sets[:n])}
    assert {tuple(r) for r in line_dedup.repeated_lines(frame(rows)).collect()} == expected and len(expected) >= 30


def test_near_copies_meet_the_first_of_them_not_each_other(frame, monkeypatch):
    words, counts = [f"w{n}" for n in range(40)], defaultdict(int)

    def counted(df, purpose):
        rows = stored(df, purpose)
        counts[purpose] += rows.count()
        return rows

    monkeypatch.setattr(line_dedup, "stored", counted)
    rows = [(n, " ".join(f"x{n}" if i == n % 40 else w for i, w in enumerate(words)), "made up") for n in range(300)]
    assert {tuple(r) for r in line_dedup.repeated_lines(frame(rows)).collect()} == {(n, 0) for n in range(1, 300)}
    assert sum(n for purpose, n in counts.items() if purpose.endswith("-pairs")) < 10 * len(rows)


def test_lines_that_share_frequent_words_match_all_pairs(frame):
    # Every word is in more than a thousand lines, so no line meets all others at first.
    rng = np.random.default_rng(3)
    words = np.array([f"w{n}" for n in range(14)])
    texts = [" ".join(rng.permutation(words)[: 6 + n % 4]) for n in range(2600)]
    found = {r.doc_id for r in line_dedup.repeated_lines(frame([(n, t, "made up") for n, t in enumerate(texts)])).collect()}
    sets = [frozenset(t.split()) for t in texts]
    first = {}
    for n, s in enumerate(sets):
        first.setdefault(s, n)
    expected = {n for n, s in enumerate(sets) if any(o < n and 10 * len(s & other) >= 8 * len(s | other) for other, o in first.items())}
    assert found == expected and len(set(sets)) > 2 * line_dedup.MANY


def test_what_is_stored_of_the_lines_is_small_beside_the_texts(frame, monkeypatch):
    written = []

    def kept(df, purpose):
        rows = stored(df, purpose)
        written.extend(Path(f.removeprefix("file://")).stat().st_size for f in rows.inputFiles())
        return rows

    monkeypatch.setattr(line_dedup, "stored", kept)
    rng = np.random.default_rng(7)
    texts = ["\n".join(" ".join(f"word{n}" for n in rng.integers(0, 200_000, 50)) for _ in range(10)) for _ in range(1000)]
    assert line_dedup.repeated_lines(frame([(n, t, "made up") for n, t in enumerate(texts)])).count() == 0
    assert 0 < sum(written) < 0.2 * sum(map(len, texts)), sum(written) / sum(map(len, texts))


def test_hashes_tell_words_apart():
    words = [b"ab", b"ba", b"a", b"aa", "é".encode(), b"x" * 64, b"x" * 65, b"x" * 3000, *(str(n).encode() for n in range(50_000))]
    one, _, _ = line_dedup.word_hashes([b" ".join(words)])
    other, line, _ = line_dedup.word_hashes([b"", b"\t".join(words[:100]) + b"\r\n \n", b"\x0b".join(words[100:])])
    assert len(np.unique(one)) == len(words) and (one == other).all()
    assert (line == np.repeat([1, 4], [100, len(words) - 100])).all()


def test_stored_rows_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffles():
        return {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = shuffles()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count(), "test")
    until = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before and rows.count() == 100


def test_repeated_lines_on_odd_rows(frame, odd_rows):
    found = {tuple(r) for r in line_dedup.repeated_lines(frame(odd_rows)).collect()}
    assert found == {(3, 0), (8, 0)}
    assert line_dedup.drop_repeated_lines(frame(odd_rows)).count() == len(odd_rows)


def test_mix_meets_its_targets(spark, root):
    plan = mixing.mixing_plan(documents(spark, root)).toPandas()
    assert (plan.taken <= 3 * plan["size"]).all()
    by_source = plan.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert (abs(by_source.taken - by_source.target) <= by_source.largest / 2 + 1).all()
    assert by_source.target.sum() == pytest.approx(plan["size"].sum())


def test_target_stops_at_three_epochs_and_the_rest_is_shared(frame):
    rows = [(i, "one two", "a") for i in range(10)] + [(100 + i, "one two", "b") for i in range(200)]
    plan = mixing.mixing_plan(frame(rows), weights=(5, 1)).toPandas()
    assert set(zip(plan.source_size, plan.target, strict=True)) == {(20, 60.0), (400, 360.0)}
    assert plan[plan.source_size == 20].taken.eq(6).all()
    assert mixing.mix(frame(rows), weights=(5, 1)).count() == plan.taken.sum() / 2


def test_no_row_comes_more_often_than_allowed(frame):
    # A source of one word, taken in full, beside many empty texts.
    rows = [(i, "", "a") for i in range(40)] + [(100, "word", "a")] + [(200 + i, "many words here", "b") for i in range(20)]
    copies = mixing.mix(frame(rows), weights=(5, 2), most_epochs=3).groupBy("doc_id").count().collect()
    assert max(r["count"] for r in copies) == 3


def test_mixing_odd_rows(frame, odd_rows):
    plan = mixing.mixing_plan(frame(odd_rows)).toPandas()
    assert len(plan) == len(odd_rows) and plan["size"].sum() == plan.target.groupby(plan.source_size).first().sum()
    mixed = mixing.mix(frame(odd_rows))
    assert mixed.columns == frame(odd_rows).columns and {(r.key, r.id, r.target) for r in mixed.collect()} == {("k", "i", 2)}
    assert mixing.mixing_plan(frame([])).count() == 0


def test_quality_agrees_with_labels_it_has_not_seen(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    judged = quality.scored(documents(spark, root)).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.98
    assert judged[judged.quality == 1].kept.mean() > 0.995


def test_quality_is_learnt_from_texts_among_many_nulls(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = documents(spark, root).select("doc_id", "text")
    nulls = spark.range(10**6, 10**6 + 20_000).selectExpr("id as doc_id", "cast(null as string) as text")
    model = quality.fit_quality(nulls.union(docs), most_examples=1000)
    judged = docs.select("doc_id", model.judge(docs.text)["score"].alias("score")).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    assert ((judged.score >= 0.5) == (judged.quality == 1)).mean() > 0.95


def test_copies_are_sampled_like_other_rows(frame):
    rows = [(i, "the same text in every row", "a") for i in range(2000)]
    assert 120 < quality.sampled(frame(rows), 0.1, "doc_id", "text").count() < 280


@pytest.mark.parametrize(
    "sentence",  # made up for the test
    [
        "Вчера вечером мы долго гуляли по старому городу и разговаривали о новых книгах",
        "Χθες το βράδυ περπατήσαμε στην παλιά πόλη και μιλήσαμε για καινούργια βιβλία",
        "昨日の夜は古い町を長い間歩きながら、 新しい本について友達と話しました。 とても楽しい時間でした。",
    ],
)
def test_no_heuristic_calls_clean_text_in_other_scripts_poor(sentence):
    assert min(quality.votes(" ".join([sentence] * 8).encode())) >= 0


def test_quality_of_odd_rows(frame, odd_rows):
    judged = {r.doc_id: r.score for r in quality.scored(frame(odd_rows)).collect() if r.doc_id}
    assert judged[4] == judged[5] == judged[6] == 0
    assert quality.keep_good(frame(odd_rows)).columns == frame(odd_rows).columns


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, simhash.near_duplicates, line_dedup.repeated_lines, quality.scored, mixing.mix])
def test_empty_tables(frame, operator):
    assert operator(frame([])).count() == 0
