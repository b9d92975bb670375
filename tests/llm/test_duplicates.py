import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import unrepeated_text
from indicata.llm import jaccard
from indicata.llm.components import connected_components
from indicata.llm.jaccard import similar_documents
from indicata.llm.repeats import _find_runs, repeated_spans, without_repeats
from indicata.llm.suffixes import repeated_windows, suffix_array
from tests.llm.texts import COLUMNS, documents


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(spark, words, percent):
    df, rows = documents(spark)
    sets = {r[0]: shingles(r[1], words) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = similar_documents(df, words, percent).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_rows_without_id_do_not_link_documents(spark):
    texts = ["one text of seven words is here", "another one shares nothing with that"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, text) for text in texts]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] is None, r["component_id"]) for r in got) == [(False, 0), (False, 1), (True, 0), (True, 1)]


def test_holders_of_a_common_shingle_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(90):
        # Near copies of one text, of which every third is further away.
        text = list(base)
        for at in rng.choice(100, 1 + 3 * (i % 3 == 0), replace=False):
            text[at] = f"x{i}"
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in similar_documents(df).collect()}
    most, in_blocks = [], jaccard._in_blocks

    def counted(*args):
        units = in_blocks(*args)
        most.append(units.groupBy("unit").count().agg({"count": "max"}).first()[0])
        return units

    monkeypatch.setattr(jaccard, "BLOCK", 8)
    monkeypatch.setattr(jaccard, "_in_blocks", counted)
    assert {tuple(r) for r in similar_documents(df).collect()} == whole
    assert len(most) == 1 and 8 < most[0] <= 16


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(10, 60)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}, 5: 5}


def test_suffixes_are_in_order():
    data = np.frombuffer(b"abracadabra" * 30 + b"abrac" + bytes(range(200)), np.uint8)
    text = data.tobytes()
    found = [text[i : i + 64] for i in suffix_array(data, 64)]
    assert found == sorted(text[i : i + 64] for i in range(len(text)))


def test_repeated_windows_match_counting():
    rng = np.random.default_rng(0)
    base = rng.integers(97, 100, 300).astype(np.uint8).tobytes()
    strings = [base, base[:150] + b"x" + base[150:], b"aaaa" * 30, base[40:90], b"short"]
    windows = [s[i : i + 20] for s in strings for i in range(len(s) - 19)]
    owner, start, repeated = repeated_windows(strings, 20)
    assert len(owner) == len(windows)
    for o, s, r in zip(owner, start, repeated, strict=True):
        assert r == (windows.count(strings[o][s : s + 20]) > 1)


@pytest.mark.parametrize("shard_bytes", [3_000, 1_300_000])
def test_repeated_spans_match_counting(spark, shard_bytes):
    df, rows = documents(spark, n=30)
    length, texts = 100, [(r[0], (r[1] or "").encode()) for r in rows]
    counts = {}
    for _, t in texts:
        for p in range(len(t) - length + 1):
            counts[t[p : p + length]] = counts.get(t[p : p + length], 0) + 1
    expected = {}
    for i, t in texts:
        covered = np.zeros(len(t) + 1, int)
        for p in range(len(t) - length + 1):
            if counts[t[p : p + length]] > 1:
                covered[p] += 1
                covered[p + length] -= 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered)[:-1] > 0, [0]]).astype(int)))
        if len(edges):
            expected[i] = [tuple(map(int, e)) for e in edges.reshape(-1, 2)]
    got = repeated_spans(df, length, shard_bytes).collect()
    assert {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in got} == expected


@pytest.mark.parametrize("sizes", [[6_000_000], [3_000] * 2_000])
def test_runs_of_windows_are_found_in_bounded_memory(sizes):
    letters = np.random.default_rng(1).integers(97, 123, sum(sizes)).astype(np.uint8).tobytes()
    texts = [letters[end - size : end] for size, end in zip(sizes, np.cumsum(sizes), strict=True)]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts, pa.binary())], names=["doc_id", "print", "text"])
    tracemalloc.start()
    try:
        windows = sum(sum(found.column(3).to_pylist()) for found in _find_runs(100)([batch]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert windows == sum(size - 99 for size in sizes)
    assert most < 150_000_000


def test_corpus_stages_get_texts_in_small_batches(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(size)
    texts = spark.range(3_000, numPartitions=1).selectExpr("repeat('x', 10000) AS text")
    largest = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long")
    try:
        unrepeated_text(spark, spark.createDataFrame([], COLUMNS), "")
        assert largest.agg({"bytes": "max"}).first()[0] < 8_000_000
    finally:
        spark.conf.set(size, before)


def test_copies_of_one_row_lose_their_text(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(150))
    df = spark.createDataFrame([(1, text, "", "", 0, "old", "old")] * 2 + [(2, None, "", "", 0, "", "")], COLUMNS)
    got = without_repeats(df, 60).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), len(r["spans"])) for r in got) == [(1, b"", 1), (1, b"", 1), (2, b"", 0)]


@pytest.mark.parametrize("letters", [2, 5])
def test_corpus_loses_shared_passages_of_51_words(spark, letters):
    # Made-up passages: one just over 50 words, one of 30 short words that may stay.
    rng = np.random.default_rng(letters)
    words = lambda n, size: " ".join("".join(map(chr, rng.integers(97, 123, size))) for _ in range(n))
    passage, phrase = words(51, letters), words(30, 3)
    own = [[words(40, 6) for _ in range(3)] for _ in range(2)]
    rows = [(i, f"{a} {passage} {b} {phrase} {c}", "en", "s", 1, None, None) for i, (a, b, c) in enumerate(own)]
    got = {r["doc_id"]: r["text"] for r in unrepeated_text(spark, spark.createDataFrame(rows, COLUMNS), "").collect()}
    assert got == {i: f"{a}{b} {phrase} {c}" for i, (a, b, c) in enumerate(own)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert similar_documents(empty).count() == 0 and without_repeats(empty).count() == 0
