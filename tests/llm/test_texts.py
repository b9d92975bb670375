import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from indicata.llm import language, licenses, mixing, notices, packing, rule_ledger, url_rules
from tests.llm.texts import COLUMNS, documents


def test_packing_is_an_exact_round_trip(spark):
    df, rows = documents(spark)
    extra = [(910, "three   blanks \n\n and <|endoftext|> at the end  ", "en", "s1", 0, None, None), (910, "same id", "en", "s1", 0, None, None)]
    pieces = packing.pack_documents(df.union(spark.createDataFrame(extra, COLUMNS)), window=256, min_piece=32, block_bytes=50_000).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = Counter(tuple([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows + extra)
    got = Counter()
    for _, own in pieces[pieces.doc_id != 910].sort_values("start").groupby("doc_id", dropna=False):
        got[tuple(np.frombuffer(b"".join(own.token_ids), "<u4"))] += 1
    for n, own in pieces[pieces.doc_id == 910].sort_values("start").groupby("doc_tokens"):
        got[tuple(np.frombuffer(b"".join(own.token_ids), "<u4"))] += 1
    assert got == wanted
    windows = pieces.sort_values("offset").groupby("sequence_id")
    for _, own in windows:
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]]
        assert own.length.sum() <= 256 and own.length.sum().bit_count() == 1


def test_windows_keep_the_given_shares(spark):
    sizes = {"a": 600, "b": 300, "c": 100}
    rows = [(i, "word " * 100, "en", s, 0, None, None) for s, n in sizes.items() for i in range(n)]
    targets = spark.createDataFrame([(s, n / 1000) for s, n in sizes.items()], "source string, share double")
    pieces = packing.pack_documents(spark.createDataFrame([(100_000 * ord(r[3]) + r[0], *r[1:]) for r in rows], COLUMNS), targets=targets, min_piece=32).toPandas()
    pieces["source"] = (pieces.doc_id // 100_000).map(chr)
    windows = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = windows[windows.sum(axis=1) == 2048]
    assert len(full) > 30
    for s, n in sizes.items():
        assert (abs(full[s] / 2048 - n / 1000) < 0.1).mean() > 0.9


def test_packing_takes_bounded_memory():
    tokenizer = packing.WordTokenizer(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    tracemalloc.start()
    try:
        for i in range(200):
            tokenizer.packed_ids(f"long {i}" + "a1-" * 10_000)
        many = tokenizer.packed_ids(" ".join(map(str, range(300_000))))
        kept = tracemalloc.get_traced_memory()[0] - len(many)
    finally:
        tracemalloc.stop()
    assert kept < 30_000_000
    rows = [("a", i, bytes(400_000)) for i in range(30)]
    parts = list(packing._pack_block(3, rows, {"a": 1.0}, {"a": 0.0}, 2048, 256))
    assert sum(sum(part.column("length").to_pylist()) for part in parts) == 30 * 100_000
    assert max(part.nbytes for part in parts) < 4_000_000


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    alphabets = {"aa": "abcdefg ", "bb": "defghij ", "cc": "hijklmn ", "dd": "aeioubc "}
    rows = [(i, "".join(rng.choice(list(a), 80)), lang, "", 0, "", "") for lang, a in alphabets.items() for i in range(60)]
    train, held = [r for r in rows if r[0] >= 20], [r for r in rows if r[0] < 20]
    model = language.learn_languages(spark.createDataFrame([*train, (1, None, "aa", "", 0, "", ""), (2, "abc", None, "", 0, "", "")], COLUMNS))
    odd = [(1000, None, "", "", 0, "", ""), (1001, "12 + 3!", "", "", 0, "", ""), (1002, "", "", "", 0, "", "")]
    got = language.predict_languages(spark.createDataFrame(held + odd, COLUMNS), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got if r["doc_id"] < 1000]) > 0.95
    assert all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in got if r["doc_id"] >= 1000)
    nothing = language.learn_languages(spark.createDataFrame([], COLUMNS))
    assert language.predict_languages(spark.createDataFrame(held, COLUMNS), nothing).first()["lang_pred"] == "und"


@pytest.mark.parametrize("n", [1, 2, 4, 7, 12, 40])
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len(codes) == n and len({tuple(c) for c in codes}) == n


def test_mixing_reads_every_document_within_the_limit(spark):
    rows = [(i, "one two three four", "en", "big" if i < 900 else None if i < 950 else "small", 0, None, None) for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, COLUMNS), max_repeats=3.0).toPandas()
    per = mixed.groupby("source", dropna=False).doc_id.agg(["size", "nunique"])
    assert per["nunique"].sum() == 1000 and per.loc["big", "size"] == 900
    assert abs(per.loc["small", "size"] / 50 - 3) < 0.05 and mixed.doc_id.value_counts().max() <= 3
    # As much text with and without blanks between the words weighs the same.
    texts = [(i, "ab cd ef g" if i % 2 else "语语语a", "zh", f"s{i % 2}", 0, None, None) for i in range(400)]
    per = mixing.mix_sources(spark.createDataFrame(texts, COLUMNS), max_repeats=3.0).groupBy("source").count().collect()
    assert [r["count"] for r in per] == [200, 200]
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    exponent = mixing.bisect_exponent(shares, mixing.entropy_at_most(1.0))
    p = np.array([0.7, 0.2, 0.1]) ** exponent
    assert -(p / p.sum() * np.log(p / p.sum())).sum() == pytest.approx(1.0, abs=1e-6)
    assert mixing.mix_sources(spark.createDataFrame([], COLUMNS)).count() == 0


def test_site_rules(spark):
    rules = (url_rules.site_rule("net/", "block"), url_rules.site_rule("a.net/en/", "allow"), *url_rules.FORM_PAGES)
    urls = ["https://A.net/en/x", "http://b.a.net/en", "x://ba.net/en/", "https://net?q", "https://a.org/Login", None, "", "no scheme", "https://a.org/\nlogins"]
    got = url_rules.judge_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string"), rules)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got.orderBy("page_id").collect()] == [
        ("a.net", "/en/x", "a.net/en/", "allow"), ("b.a.net", "/en", "net/", "block"), ("ba.net", "/en/", "net/", "block"), ("net", "", None, "allow"),
        ("a.org", "/Login", "*/login", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/\nlogins", None, "allow"),
    ]


def test_quality_ledger(spark):
    eight = "a b c d e f g h"
    rows = [(1, f"{eight} {eight} i", "", "", 0, "", ""), (2, None, "", "", 0, "", ""), (3, "x\nx\n\n y\nx # é", "", "", 0, "", ""), (4, " ".join(f"word{i}" for i in range(40)), "", "", 0, "", "")]
    ledger = rule_ledger.rule_ledger(spark.createDataFrame(rows, COLUMNS))
    got = {r["doc_id"]: r for r in ledger.withColumn("kept", rule_ledger.passes("v1")).collect()}
    assert (got[1]["n_words"], got[1]["n_repeat_words"], got[2]["n_words"]) == (17, 16, 0)
    assert (got[3]["n_dup_lines"], got[3]["n_symbols"], got[3]["word_chars"]) == (1, 1, 6)
    assert [got[i]["kept"] for i in (1, 2, 3, 4)] == [False, False, False, True]
    effect = {r["rule"]: (r["rejected"], r["rejected_alone"]) for r in rule_ledger.ablation(ledger, "base").collect()}
    assert effect == {"few_words": (3, 2), "repeated_text": (1, 0)}


def test_license_places(spark):
    text = "CC-BY and cc by; All rights  reserved. GNU General Public License. " + "Permission is hereby granted, free of charge, to any person obtaining one copy"
    got = licenses.scan_licenses(spark.createDataFrame([(1, text, "", "", 0, "", ""), (2, None, "", "", 0, "", ""), (3, "by cc rights", "", "", 0, "", "")], COLUMNS)).orderBy("doc_id").collect()
    assert [(f["label"], f["start"]) for f in got[0]["found"]] == [("cc-by", 0), ("cc-by", 3), ("reserved", 5), ("gpl", 9), ("mit", 12)]
    assert got[0]["found"][4]["score"] == pytest.approx(12 / 13) and [len(r["found"]) for r in got[1:]] == [0, 0]


def test_license_phrases_equal_a_plain_search(spark):
    """Made-up texts full of the phrases' words, so that most of them stand in the wrong places."""
    rng = random.Random(5)
    pool = ["CC", "by", "general", "public", "license", "all", "rights", "reserved", "ähnlich", "the"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(pool, k=n)) for n in [0, 1, 2, 3, 40, 40, 200, 200, 60_000]] + [None, " \n", "CCby"]
    docs = spark.createDataFrame([(n, t, "clash", "clash") for n, t in enumerate(texts)], "doc_id long, text string, found string, n_words string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    for n, text in enumerate(texts):
        words = notices.words_of(text or "")
        phrases = {w.label: w.key.split() for w in notices.BASE}
        wanted = sorted((i, label) for label, key in phrases.items() for i in range(len(words)) if words[i : i + len(key)] == key)
        assert got[n]["n_words"] == len(words)
        assert [(f["start"], f["label"]) for f in got[n]["found"] if f["base"]] == wanted
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_changed_license_notices(spark):
    """Made-up variants of public notices: a word lost, added or changed, or the text cut short."""
    whole = {w.label: w.text for w in notices.NOTICES}
    isc, bsd = whole["isc"], whole["bsd"]
    texts = [isc, isc.replace("copy, modify, and/or", "copy, change or"), "x " + bsd.replace("with or without modification", "with or without any modification"), isc[60:150], "for any purpose with or without fee"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [{f["label"] for f in r["found"]} for r in rows] == [{"isc"}, {"isc"}, {"bsd"}, set(), set()]
    assert rows[0]["found"][0]["score"] == 1 and 0.8 <= rows[1]["found"][0]["score"] < 1
    # The added word moves the start of the whole notice, which is counted back from its key phrase.
    assert [f["start"] for f in rows[2]["found"]] == [1, 2]
