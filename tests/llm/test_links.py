import numpy as np

from indicata.llm import tool_calls
from indicata.llm.hamming import nearest_neighbours
from indicata.llm.storage import stored
from indicata.llm.tool_calls import call_levels, link_tool_calls


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 32))
    vectors = [(i, [float(x) for x in centres[i % 20] + 0.3 * rng.normal(size=32)]) for i in range(2000)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0]), (None, [1.0] * 32), (5004, [None] * 32), (5005, vectors[0][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where("vec_id % 100 = 0"), k=10).toPandas()
    table, ids = np.array([v for _, v in vectors] + [vectors[0][1]]), np.array([i for i, _ in vectors] + [5005])
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = (table * table[ids == query][0]).sum(axis=1)
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:10]]
        hits += len(set(best) & set(own.vec_id))
        assert list(own.sort_values("rank")["rank"]) == list(range(1, 11))
    assert got.query_id.nunique() == 20 and hits >= 0.9 * 200
    assert nearest_neighbours(df.where("false"), df, k=3).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls for the test.
    calls = [
        ("c", 0, "a", "add", '{"y": 2, "x": 1.5}', []),
        ("c", 1, "b", "add", '{"x": "one"}', ["a", "gone"]),
        ("c", 2, "d", "add", "{broken", ["b"]),
        ("c", 3, "e", "none", "{}", ["f"]),
        ("c", 4, "f", "add", None, ["e"]),
        ("c", 5, None, "add", '{"x": 1, "y": 2, "z": 3}', None),
    ]
    calls += [("other", 6, "a", "add", '{"x": 1, "y": 2}', ["b"])]
    results = [("c", "a", "3.5"), ("c", "a", "4"), ("c", "b", None), ("c", "orphan", "x"), ("c", None, "y"), ("other", "a", "own"), (None, "a", "no")]
    schemas = [("add", "x", "number", True), ("add", "y", "integer", True)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id string, call_id string, content string"),
        spark.createDataFrame(schemas, "tool string, name string, type string, required boolean"),
    ).orderBy("turn").collect()
    assert [r["level"] for r in got] == [0, 1, 2, None, None, None, 0]
    assert got[0]["json"] == '{"arguments":{"x":1.5,"y":2},"id":"a","result":"3.5","tool":"add"}'
    assert [r["problems"] for r in got] == [
        [],
        ["missing: y", "wrong type: x"],
        ["no result", "unreadable arguments"],
        ["circular needs", "no result", "unknown tool"],
        ["circular needs", "no result", "unreadable arguments"],
        ["no id", "no result", "unknown: z"],
        [],
    ]
    assert '"result":"own"' in got[6]["json"]


CALLS = "conv_id long, call_id string, needs array<string>"


def plain_levels(needs):
    """Levels of one conversation's calls, found by going over all of them until nothing changes."""
    levels = {}
    while ready := {c for c in needs if c not in levels and all(o in levels for o in needs[c])}:
        levels |= {c: 1 + max((levels[o] for o in needs[c]), default=-1) for c in ready}
    return levels


def test_levels_of_random_calls_with_circles(spark):
    rng = np.random.default_rng(8)
    rows, expected = [], {}
    for conv in range(30):
        # Made-up needs: mostly on earlier calls, in some conversations on any.
        n = int(rng.integers(1, 25))
        needs = {f"k{i}": {f"k{rng.integers(0, n if conv % 5 == 0 else max(i, 1))}" for _ in range(rng.integers(0, 4))} if i else set() for i in range(n)}
        rows += [(conv, c, [*own, "gone", None]) for c, own in needs.items()]
        expected |= {(conv, c): level for c, level in plain_levels(needs).items()}
    got = call_levels(spark.createDataFrame(rows + rows[:5], CALLS))
    assert {(r["conv_id"], r["call_id"]): r["level"] for r in got.collect()} == expected


def test_a_long_chain_of_calls_takes_few_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, label: passes.append(label) or stored(df, label))
    rows = [(1, f"k{i}", [f"k{i + 1}"]) for i in range(1000)]
    got = call_levels(spark.createDataFrame([*rows, (1, "k1000", None)], CALLS))
    assert {r["call_id"]: r["level"] for r in got.collect()} == {f"k{i}": 1000 - i for i in range(1001)}
    assert passes.count("waits") <= 12
