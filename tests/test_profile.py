import math
import random

import numpy as np
import pytest

from indicata.operators.profile import approx_quartiles, box_stats, density, describe, histogram
from indicata.operators.quantiles import exact_order_statistics


def values_df(spark, values, group=None):
    rows = [(group[i] if group else 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "g int, x double")


def test_histogram_edges(spark):
    df = values_df(spark, [0.0, 10.0, 40.0, 40.0, None, float("nan")])
    rows = histogram(df, "x", 40).collect()
    assert len(rows) == 40 and rows[-1]["contagem"] == 2 and rows[0]["contagem"] == 1 and rows[10]["contagem"] == 1
    assert sum(r["contagem"] for r in rows) == 4
    const = histogram(values_df(spark, [5.0, 5.0, 5.0]), "x", 40).collect()
    assert [(r["bin"], r["contagem"]) for r in const] == [(1, 3)]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    vals = [rng.gauss(70, 15) for _ in range(3000)] + [55.5] * 1500 + [float("nan"), None]
    groups = [rng.choice([2, 5]) for _ in vals]
    df = values_df(spark, vals, groups).repartition(6)
    got = exact_order_statistics(df, "x", [0.25, 0.5, 0.75], by=["g"], buckets=16)
    for g in (2, 5):
        xs = np.array([v for v, k in zip(vals, groups) if k == g and v is not None and not math.isnan(v)])
        for q in (0.25, 0.5, 0.75):
            assert math.isclose(got[(g,)][q], float(np.quantile(xs, q)), rel_tol=0, abs_tol=1e-9)
        assert got[(g,)]["n"] == len(xs)


def test_describe_and_box_stats(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    d = describe(values_df(spark, vals), ["x"]).first()
    assert (d["count"], d["min"], d["p25"], d["p50"], d["p75"], d["max"]) == (5, 1.0, 2.0, 3.0, 4.0, 100.0)
    b = box_stats(values_df(spark, vals), "g", "x").first()
    assert (b["q1"], b["q3"], b["iqr"], b["bigode_inf"], b["bigode_sup"], b["outliers"]) == (2.0, 4.0, 2.0, 1.0, 4.0, 1)


def test_density_matches_brute_force(spark):
    rng = random.Random(2)
    xs = [rng.uniform(30, 100) for _ in range(500)]
    got = density(values_df(spark, xs), "x", 200).collect()
    arr = np.array(xs)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    grid = np.linspace(arr.min(), arr.max(), 200)
    want = np.exp(-(((grid[:, None] - arr[None, :]) / h) ** 2) / 2).sum(axis=1) / (len(arr) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["densidade"] for r in got], want, rtol=1e-9)
    assert np.allclose([r["ponto"] for r in got], grid)


def test_approx_quartiles_within_rank_error(spark):
    rng = random.Random(4)
    vals = [round(rng.uniform(0, 100), 2) for _ in range(5000)]
    row = approx_quartiles(values_df(spark, vals), ["g"], "x").first()
    n = len(vals)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        ans = row[name]
        assert ans in vals
        assert sum(v < ans for v in vals) <= (q + 0.01) * n and sum(v > ans for v in vals) <= (1 - q + 0.01) * n


@pytest.mark.parametrize("by", [[], ["g"]])
def test_quartiles_with_infinite_and_very_different_values(spark, by):
    values = [float(i) for i in range(3000)] + [math.inf, -math.inf, 1e300, -1e-300, 1e-300, float("nan"), None]
    df = spark.createDataFrame([("a", v) for v in values], "g string, x double")
    got = exact_order_statistics(df, "x", [0.0, 0.25, 0.5, 1.0], by=by, buckets=16)[("a",) if by else ()]
    finite = sorted(v for v in values if v is not None and v == v)
    at = lambda q: finite[int(q * (len(finite) - 1))] + (q * (len(finite) - 1) % 1) * (finite[min(int(q * (len(finite) - 1)) + 1, len(finite) - 1)] - finite[int(q * (len(finite) - 1))])
    assert got["n"] == len(finite) and got[0.0] == -math.inf and got[1.0] == math.inf
    assert got[0.25] == pytest.approx(at(0.25)) and got[0.5] == pytest.approx(at(0.5))
