"""Operators that rewrite whole texts, against plain versions of what they promise."""

import hashlib
import re
from collections import defaultdict

from indicata.llm.line_runs import LineRuns, hashed_lines, without_repeated_lines
from indicata.llm.piece_table import fill_in_middle, restore_texts
from tests.llm.texts import COLUMNS, odd_rows

LINES = ["A line that many documents share", "  a LINE that many documents SHARE\t", "Ünïcode line of enough length", "short", "", "another line of enough length", "Ein Satz mit Ä und genug Länge"]


def line_documents():
    """Made-up documents for the test: shared lines in several spellings, and odd rows."""
    rows = [(i, "\n".join([LINES[i % 7], f"own line of document number {i}", LINES[i % 3], LINES[(i * i) % 7]]), "en", "s", 1, "x", "y") for i in range(40)]
    rows += [rows[3], rows[3], (None, LINES[0], "en", "s", 1, None, None), *odd_rows()[1:]]
    return [*rows, (950, "\n".join(f"line number {i % 5000} of a long text" for i in range(20_000)), "en", "s", 1, None, None)]


def plain_cut(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for k in {key(line) for line in (text or "").split("\n")}:
                held[k].append(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        goes = lambda k: doc_id is not None and len(k) >= 20 and len(held[k]) >= 3 and max(held[k]) != doc_id
        left = [line for line in lines if not goes(key(line))]
        yield doc_id, "\n".join(left), len(lines), len(lines) - len(left)


def test_common_lines_stay_only_in_their_last_document(spark):
    rows = line_documents()
    docs = spark.createDataFrame(rows, COLUMNS)
    for batches in (1, 5):
        got = without_repeated_lines(docs, batches=batches)
        assert set(docs.columns) < set(got.columns)
        assert sorted(map(str, got.select("doc_id", "kept", "n_lines", "n_dropped").collect())) == sorted(
            f"Row(doc_id={d}, kept={k!r}, n_lines={n}, n_dropped={x})" for d, k, n, x in plain_cut(rows)
        )
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_runs_count_every_batch_however_they_are_merged(spark):
    lines = hashed_lines(spark.createDataFrame(line_documents(), COLUMNS))
    runs = LineRuns(fanout=2)
    for batch in range(5):
        own = lines.where(f"pmod(doc_id, 5) = {batch}")
        unseen = runs.unseen(own)
        if runs.levels:
            known = runs.keys()
            assert unseen.join(known, ["h1", "h2"], "left_semi").isEmpty()
            assert unseen.count() + own.join(known, ["h1", "h2"], "left_semi").count() == own.count()
        runs.add(own)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    whole = lines.where("first").groupBy("h1", "h2").count()
    assert whole.exceptAll(runs.keys().select("h1", "h2", "docs")).isEmpty()


def test_middles_are_cut_between_units_and_texts_come_back(spark):
    texts = ["Plain words, and 12 numbers.", "é", "<", "a<S", "<P> is a sentinel", "ÄÖ mixed Ünits <b>x</b>\n\n", "word " * 30_000]
    rows = [(i, texts[i % 7] + "é" * (i // 7), "en", "s", 1, None, None) for i in range(120)] + odd_rows() + odd_rows()[:1]
    docs = spark.createDataFrame(rows, COLUMNS).withColumnRenamed("kept", "output")
    made = fill_in_middle(docs)
    assert made.columns[: len(COLUMNS.split(",")) - 1] == [c for c in docs.columns if c != "output"]
    forms = set()
    for r in restore_texts(made).collect():
        text = r["text"] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n = len(units)
        h = hashlib.sha256(f"1:{r['doc_id']}".encode()).hexdigest()
        a, b, c, d = (int(h[k : k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((a % (n + 1), b % (n + 1)))
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, low), (low, high), (high, n)))
        plain = not text or re.search("<[PSM]>", text) or c % 100 >= 90 or r["doc_id"] is None
        form = "plain" if plain else "spm" if d % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r["n"], r["form"], r["output"], r["restored"]) == (n, form, output, text)
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if plain else (len(prefix), len(middle)))
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
