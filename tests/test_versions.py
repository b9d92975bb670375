import random
import re
from collections import Counter

import pytest

from indicata.operators.versions import differing_leaves, open_leaves, row_differences, store_version

SCHEMA = "ano int, codigo string, taxa double"


def rows_of(rows):
    return Counter(tuple(map(str, r)) for r in rows)


def compare(spark, folder, old, new):
    for name, rows in (("old", old), ("new", new)):
        store_version(spark.createDataFrame(rows, SCHEMA), f"{folder}/{name}", leaves=512, folders=8)
    got = Counter()
    for r in row_differences(spark, f"{folder}/old", f"{folder}/new").collect():
        got[tuple(map(str, r[:-1]))] = r["copias"]
    wanted = rows_of(new)
    wanted.subtract(rows_of(old))
    assert got == Counter({k: n for k, n in wanted.items() if n})


def test_changed_rows_are_named_and_few_others_read(spark, tmp_path):
    rng = random.Random(2)
    odd = [(None, None, None), (2024, "", float("nan")), (2024, None, 1.5)]
    old = [(2020 + i % 5, f"{i % 700:07}", float(rng.randrange(100))) for i in range(3000)] + odd + [(2024, "copy", 1.0)] * 900
    new = [*old[5:], old[10], (2024, "", None), (2021, "0000009", 101.0)]
    new.remove((2024, None, 1.5))
    rng.shuffle(new)
    compare(spark, str(tmp_path), old, new)
    leaves = differing_leaves(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert 0 < len(leaves) <= 9
    opened = open_leaves(spark, f"{tmp_path}/new", leaves)
    assert opened.where("codigo != 'copy'").count() < 150
    plan = opened._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_folder#\d+ (IN|INSET|=)", plan) and re.search(r"PushedFilters: \[[^\]]*_leaf", plan)


def test_empty_and_equal_versions(spark, tmp_path):
    rows = [(2024, "a", 1.0), (2024, "a", 1.0)]
    compare(spark, f"{tmp_path}/1", [], rows)
    compare(spark, f"{tmp_path}/2", rows, [])
    compare(spark, f"{tmp_path}/3", rows, rows[::-1])
    compare(spark, f"{tmp_path}/4", [], [])


def test_versions_of_another_shape_are_refused(spark, tmp_path):
    df = spark.createDataFrame([(2024, "a", 1.0)], SCHEMA)
    store_version(df, f"{tmp_path}/old", leaves=64)
    store_version(df, f"{tmp_path}/more_leaves", leaves=128)
    store_version(df, f"{tmp_path}/fewer_folders", leaves=64, folders=8)
    for other in ("more_leaves", "fewer_folders"):
        with pytest.raises(ValueError, match="numbers of leaves"):
            row_differences(spark, f"{tmp_path}/old", f"{tmp_path}/{other}")
