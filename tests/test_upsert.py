import os

from indicata.plans.deliveries import load_csv_folder
from indicata.plans.upsert import KEYS, TABLE_SCHEMA, apply_deliveries
from indicata.sources.delimited import unpack_files
from indicata.sources.lake import Lake, read_folder
from tests.test_delimited import HEADER, SWAPPED


def archive(spark, files):
    """Made-up deliveries for the test: lines per file name, the last one without a newline."""
    rows = [(i * 1000 + n, name, n, line) for i, (name, text) in enumerate(files.items()) for n, line in enumerate(text, start=1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def stored(spark, path):
    rows = read_folder(spark, path, TABLE_SCHEMA).collect()
    assert len({tuple(r[k] for k in KEYS) for r in rows}) == len(rows)
    return {(r["ano"], r["id_municipio"], r["rede"]): (r["taxa_alfabetizacao"], r["file_name"], r["line_no"], r["entregas"]) for r in rows}


def data_files(path, year):
    folder = f"{path}/ano={year}"
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


FIRST = "a/indicador_municipio.csv"
SECOND = "b/indicador_municipio.csv"


def test_deliveries_replace_their_keys_and_keep_all_others(spark, tmp_path):
    path = str(tmp_path / "table")
    first = archive(spark, {
        FIRST: [HEADER, "2023,1100015,2,3,50.005,700", "2024,1100015,2,3,60,700", "2024,1100015,2,3,61,700", "2024,1100023,2,,70,", "2024,110,2,3,70,700", "2024,1100031,2,3,NaN,700"],
        "a/meta_uf.csv": ["ano,sigla_uf", "2024,SP"],
    })
    apply_deliveries(spark, first, path)
    assert stored(spark, path) == {
        (2023, "1100015", "3"): (50.01, FIRST, 2, 1),
        (2024, "1100015", "3"): (61.0, FIRST, 4, 1),
        (2024, "1100023", None): (70.0, FIRST, 5, 1),
    }
    before = data_files(path, 2023)
    second = archive(spark, {SECOND: [HEADER, "2024,1100015,2,3,65,700", "2024,1100023,2,,71,", "2025,1100015,2,3,80,700", "2025,1100015,2,3,101,700"]})
    apply_deliveries(spark, second, path)
    expected = {
        (2023, "1100015", "3"): (50.01, FIRST, 2, 1),
        (2024, "1100015", "3"): (65.0, SECOND, 2, 2),
        (2024, "1100023", None): (71.0, SECOND, 3, 2),
        (2025, "1100015", "3"): (80.0, SECOND, 4, 1),
    }
    assert stored(spark, path) == expected
    assert data_files(path, 2023) == before  # a year that was not delivered is not rewritten
    for again in (second, first, first.union(second)):
        apply_deliveries(spark, again, path)
        assert stored(spark, path) == expected
    at_once = str(tmp_path / "at-once")
    apply_deliveries(spark, first.union(second), at_once)
    assert stored(spark, at_once) == expected


def test_a_folder_of_files_is_loaded_by_path_with_a_report_per_file(spark, tmp_path):
    files = {
        "x 1/indicador_municipio.csv": ["﻿" + HEADER + "\r", "2024,0012345,2,3,81.5,700.1\r", '2024.0,1234567,99999999999,3,"81,5",n/d\r', "+2024,1234567,2", "2024,1,2,3,1e1,NaN", ""],
        "x 1/meta_brasil.csv": ["ano,rede"],
        "y+z/indicador_municipio.csv": [SWAPPED, "2023,1234567,2,3,50,700"],
        "notas.csv": ["a", "b", "", "c"],
    }
    folder = str(tmp_path / "files")
    unpack_files(archive(spark, files), folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", encoding="utf-8", newline="") as f:
            assert f.read() == "".join(line + "\n" for line in text)
    lake = Lake(str(tmp_path / "lake"))
    report = {r[0]: tuple(r)[1:] for r in load_csv_folder(spark, folder, lake).collect()}
    assert report == {
        "x 1/indicador_municipio.csv": ("indicador_municipio", 4, 4, True),
        "x 1/meta_brasil.csv": ("meta_brasil", 0, 0, False),
        "y+z/indicador_municipio.csv": ("indicador_municipio", 1, 0, False),
        "notas.csv": (None, 2, None, None),
    }
    rows = spark.read.parquet(lake.bronze("indicador_municipio")).select("source_file", "ano", "id_municipio", "serie", "taxa_alfabetizacao")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("x 1/indicador_municipio.csv", 2024, "0012345", 2, 81.5),
        ("x 1/indicador_municipio.csv", None, "1234567", None, None),
        ("x 1/indicador_municipio.csv", 2024, "1234567", 2, None),
        ("x 1/indicador_municipio.csv", 2024, "1", 2, 10.0),
        ("y+z/indicador_municipio.csv", 2023, "1234567", 2, 50.0),
    ], key=str)
