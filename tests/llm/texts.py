"""Made-up texts for the tests: random words, near copies, shared passages and odd rows."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, kept string"


def odd_rows():
    return [(None, "no id but a text of its own here", "en", None, 1, "x", "y"), (900, None, None, "s1", 0, None, None), (901, "", "en", "s1", 0, None, None), (902, " \t\n", None, None, 3, None, None), (903, "Word", "en", "s2", 4, None, None)]


def documents(spark, n=60, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijkéß", k=rng.randint(1, 9))) for _ in range(800)]
    passage = " ".join(rng.choices(words, k=120))
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(60, 260))
        if i % 6 == 1:
            text = rows[i - 1][1].split(" ")
            text[rng.randrange(len(text))] = "CHANGED"
        text = " ".join(text) + (f" {passage}" if i % 9 == 2 else "")
        rows.append((i, text, rng.choice(["en", "de"]), f"s{i % 3}", len(text), None, None))
    rows += [(700 + k, rows[0][1], "en", "s0", 1, None, None) for k in range(8)]
    long_text = " ".join(rng.choices(words, k=30_000))
    rows += [(800, long_text, "en", "s0", len(long_text), None, None), *odd_rows()]
    return spark.createDataFrame(rows, COLUMNS), rows
