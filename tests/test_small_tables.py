"""Jobs over tiny hand-built data folders, for rules the regular tables may not exercise."""

import pytest

from indicata import literacy as L
from indicata.plans import reports
from indicata.plans.silver import quarantine_reason_counts, routing_summary

LEVELS_NULL = (None,) * 9
TARGETS_NULL = (None,) * 7


def ddl(schema):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def write(spark, root, tables):
    schemas = {spec.table: spec.schema for spec in L.ENTITIES}
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl(schema)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "data"


def state(ano, uf, rede, rate, serie=2):
    return (ano, uf, serie, rede, rate, 750.0) + LEVELS_NULL


def state_target(ano, uf, meta_2025, meta_2030=80.0):
    return (ano, uf, "Pública", 60.0, 55.0, meta_2025, 66.0, 68.0, 70.0, 75.0, meta_2030, 90.0)


def muni(ano, code, rede, rate, serie=2):
    return (ano, code, serie, rede, rate, 750.0) + LEVELS_NULL


def muni_target(ano, code, meta_2025):
    return (ano, code, "Pública", 60.0, 55.0, meta_2025, 66.0, 68.0, 70.0, 75.0, 80.0, "3 - Médio", 90.0)


def test_unknown_prefix_ranks_in_the_null_state_group(spark, folder):
    d = write(spark, folder, {"municipal_results": [muni(2024, "9912345", "3", 60.0), muni(2024, "0012345", "3", 70.0), muni(2024, "3550308", "3", 50.0)]})
    got = {r["id_municipio"]: (r["sigla_uf"], r["ranking_uf"]) for r in reports.unit_ranking_view(spark, d).collect()}
    assert got == {"9912345": (None, 2), "0012345": (None, 1), "3550308": ("SP", 1)}
    orphans = [r["sigla_uf"] for r in reports.audit_ranking_orphans(spark, d).collect()]
    assert sorted(orphans, key=str) == sorted([None, "SP"], key=str)


def test_quarantine_reason_counts_add_up_to_routing(spark, sf001):
    counts = {}
    for r in quarantine_reason_counts(spark, sf001).collect():
        counts[r["entidade"]] = counts.get(r["entidade"], 0) + r["linhas"]
        assert r["motivos"] != "" or r["entidade"] == "meta_brasil"
    routed = {r["entidade"]: r["quarantined"] for r in routing_summary(spark, sf001).collect()}
    assert {k: v for k, v in routed.items() if v} == counts
