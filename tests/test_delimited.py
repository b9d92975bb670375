import pytest

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.quality import GateFailed
from indicata.plans.deliveries import csv_bronze_ingest, typed_entity
from indicata.sources.delimited import HeaderMismatch, csv_typed_scan, read_csv_files
from indicata.sources.lake import Lake

HEADER = ",".join(L.MUNICIPAL_RESULTS.fieldNames())
SWAPPED = HEADER.replace("taxa_alfabetizacao,media_portugues", "media_portugues,taxa_alfabetizacao")


def lines(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_typed_scan_edge_cases(spark):
    # Made-up delivery for the test, with deliberately broken cells and line endings.
    files = {
        "e1/indicador_municipio.csv": [
            "﻿" + HEADER + "\r",
            "2024,0012345,2,3,81.5,700.1\r",
            '2024.0,1234567,x,3,"81,5",n/d',
            "2024,1234567,2",
            "dois mil,1234567,2,03,-,",
            "",
        ]
    }
    got = {r["line_no"]: r for r in csv_typed_scan(lines(spark, files), L.MUNICIPAL_RESULTS).collect()}
    assert set(got) == {2, 3, 4, 5}
    assert (got[2]["ano"], got[2]["id_municipio"], got[2]["taxa_alfabetizacao"], got[2]["media_portugues"]) == (2024, "0012345", 81.5, 700.1)
    assert (got[3]["ano"], got[3]["serie"], got[3]["taxa_alfabetizacao"], got[3]["media_portugues"]) == (None, None, None, None)
    assert (got[4]["serie"], got[4]["rede"], got[4]["taxa_alfabetizacao"]) == (2, None, None)
    assert (got[5]["ano"], got[5]["rede"], got[5]["taxa_alfabetizacao"]) == (None, "03", None)


def test_columns_bind_by_position_and_strict_mode_rejects(spark):
    files = {"e2/indicador_municipio.csv": [SWAPPED, "2024,1234567,2,3,81.5,700.1"]}
    row = csv_typed_scan(lines(spark, files), L.MUNICIPAL_RESULTS).first()
    assert (row["taxa_alfabetizacao"], row["media_portugues"]) == (81.5, 700.1)
    with pytest.raises(HeaderMismatch):
        csv_typed_scan(lines(spark, files), L.MUNICIPAL_RESULTS, strict=True)
    ok = {"e3/indicador_municipio.csv": ["﻿" + HEADER + "\r", "2024,1234567,2,3,81.5,700.1"]}
    assert csv_typed_scan(lines(spark, ok), L.MUNICIPAL_RESULTS, strict=True).count() == 1


def test_csv_bronze_writes_passing_files_and_reports_failures(spark, tmp_path):
    files = {
        "a/indicador_municipio.csv": [HEADER, "2024,1234567,2,3,81.5,700.1"],
        "b/indicador_municipio.csv": [HEADER, "2024,,2,3,81.5,700.1"],
    }
    lake = Lake(str(tmp_path / "lake"))
    with pytest.raises(GateFailed) as err:
        csv_bronze_ingest(spark, lines(spark, files), lake, RunContext("t"))
    report = {r["file_name"]: (r["rows_read"], r["written"]) for r in err.value.report.collect()}
    assert report == {"a/indicador_municipio.csv": (1, True), "b/indicador_municipio.csv": (1, False)}
    stored = spark.read.parquet(lake.bronze("indicador_municipio")).collect()
    assert [r["_source_file"] for r in stored] == ["a/indicador_municipio.csv"]
    assert typed_entity(lines(spark, files), L.INDICADOR_UF).count() == 0


def test_every_delivered_file_is_reported(spark, tmp_path):
    lines = [("d/indicador_municipio.csv", 1, "ano,id_municipio"), ("d/indicador_municipio.csv", 2, "2024,1234567,2,3,50.0"), ("e/indicador_municipio.csv", 1, "ano,id_municipio"), ("d/outro.csv", 1, "a"), ("d/outro.csv", 2, "1")]
    lake = Lake(str(tmp_path / "lake"))
    report = csv_bronze_ingest(spark, spark.createDataFrame(lines, "file_name string, line_no int, line string"), lake, RunContext("t"), fail_on_error=False)
    got = {r["file_name"]: (r["entidade"], r["rows_read"], r["written"]) for r in report.collect()}
    assert got["d/indicador_municipio.csv"] == ("indicador_municipio", 1, True)
    assert got["e/indicador_municipio.csv"][:2] == ("indicador_municipio", 0)
    assert got["d/outro.csv"] == ("outro", 1, False)
    assert spark.read.parquet(lake.bronze("indicador_municipio")).count() == 1


def test_folder_of_csv_files(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text("ano,id_municipio\n2024,0123456\ndois mil,\n2023\n")
    (tmp_path / "y.csv").write_text("ano,id_municipio\n")
    rows = read_csv_files(spark, str(tmp_path), spark.createDataFrame([], "ano int, id_municipio string").schema).collect()
    assert sorted((r["ano"] or 0, r["id_municipio"]) for r in rows if r["id_municipio"]) == [(2024, "0123456")]
    assert len(rows) == 3 and all(r["source_file"].endswith("a/x.csv") for r in rows)
