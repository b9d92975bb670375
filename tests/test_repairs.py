"""Reprocessing of the quarantine and refreshing of gold, on small made-up layers."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.context import RunContext
from indicata.plans.gold import build_views, silver_from_lake
from indicata.plans.refresh import gold_years, refresh_gold
from indicata.plans.reprocess import reprocess_quarantine
from indicata.plans.silver import refine_entity
from indicata.sources.lake import Lake, read_folder

MUNICIPAL = L.INDICADOR_MUNICIPIO


def table(spark, spec, rows):
    """Rows given by their first columns; the others are NULL."""
    width = len(spec.columns)
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], spec.schema)


def day(n):
    return RunContext("test", datetime(2026, 1, n, tzinfo=timezone.utc))


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_rescued_rows_move_from_quarantine_to_the_pass_table_once(spark, tmp_path):
    lake = Lake(str(tmp_path))
    good = [(2024, "1100015", 2, "3", 50.0), (2024, "1100023", 2, "3", 51.0), (2024, "1100031", 2, "3", 52.0), (2024, "1100034", 2, "3", 53.0)]
    bad = [
        (2023, "110001", 2, "3", 60.0),
        (2023, "110001", 2, "3", 60.0),
        (2024, " 1100015 ", 2, "3", 61.0),
        (2024, " 110002", 2, "3", 62.0),  # seven characters, so it passes as it is
        (2024, "110003", 2, "3", 63.0),  # two codes begin with it
        (2024, "110009", 2, "3", 64.0),
        (2024, "110001", 2, "3", 120.0),
        (2024, None, 2, "3", 65.0),
    ]
    refine_entity(table(spark, MUNICIPAL, good + bad[:4]), MUNICIPAL, lake, day(1))
    refine_entity(table(spark, MUNICIPAL, good + bad[3:]), MUNICIPAL, lake, day(2))
    columns = ["ano", "id_municipio", "taxa_alfabetizacao"]
    passed = read_folder(spark, lake.silver_pass("indicador_municipio"))
    before, waiting = rows_of(passed, *columns), rows_of(read_folder(spark, lake.quarantine("indicador_municipio")), *columns)
    rescued = reprocess_quarantine(spark, lake)
    got = rows_of(rescued, "id_original", *columns)
    assert got == [(" 1100015 ", 2024, "1100015", 61.0), ("110001", 2023, "1100015", 60.0), ("110001", 2023, "1100015", 60.0)]
    after = rows_of(read_folder(spark, lake.silver_pass("indicador_municipio")), *columns)
    assert after == sorted(before + [r[1:] for r in got], key=str)
    kept = rows_of(read_folder(spark, lake.quarantine("indicador_municipio")), *columns)
    assert sorted(kept + [(r[1], r[0], r[3]) for r in got], key=str) == waiting
    reasons = read_folder(spark, lake.quarantine("indicador_municipio"))
    assert reasons.where("_quarentena_motivo IS NULL OR _dq_passou").count() == 0
    assert reprocess_quarantine(spark, lake).count() == 0


def test_nothing_to_reprocess(spark, tmp_path):
    assert reprocess_quarantine(spark, Lake(str(tmp_path))).count() == 0


def load(spark, lake, run, results, years=None):
    targets = [(2023, "1100015", "x", 50.0, 51.0, 55.0), (2024, "1100015", "x", 50.0, 51.0, 56.0)]
    states = [(y, "RO", 2, r, 50.0 + y % 10) for y in (2023, 2024) for r in ("0", "3")]
    sources = {
        "indicador_municipio": results,
        "indicador_uf": states,
        "meta_brasil": [(2024, "x", 50.0, 60.0, 61.0)],
        "meta_uf": [(2024, "RO", "x", 50.0, 60.0, 62.0)],
        "meta_municipio": targets,
    }
    for spec in L.ENTITIES:
        if years is None or spec is MUNICIPAL:
            refine_entity(table(spark, spec, sources[spec.name]), spec, lake, run, years)


def test_refresh_recomputes_only_the_years_that_changed(spark, tmp_path):
    lake = Lake(str(tmp_path))
    first = [(y, "1100015", 2, "3", float(y % 100)) for y in (2022, 2023, 2024)]
    load(spark, lake, day(1), first)
    assert refresh_gold(spark, lake, day(1)).count() > 0
    full = {v: rows_of(df, *df.columns) for v, df in build_views(silver_from_lake(spark, lake)).items()}
    names = {v: df.columns for v, df in build_views(silver_from_lake(spark, lake)).items()}
    stored = lambda: {v: rows_of(read_folder(spark, lake.gold(v)), *names[v]) for v in L.GOLD_VIEWS}
    assert stored() == full
    # The same rows written again have other files but need no work.
    load(spark, lake, day(2), first[::-1])
    assert refresh_gold(spark, lake, day(2)).count() == 0
    load(spark, lake, day(3), [(2023, "1100015", 2, "3", 99.0)], years=[2023])
    done = refresh_gold(spark, lake, day(3))
    assert rows_of(done, "visao", "ano") == [(L.VIEW_UNIT_ATTAINMENT, 2023), (L.VIEW_UNIT_RANKING, 2023)]
    assert stored() == {v: rows_of(df, *df.columns) for v, df in build_views(silver_from_lake(spark, lake)).items()}
    stamps = read_folder(spark, lake.gold(L.VIEW_UNIT_RANKING)).select("ano", "_gold_processed_at")
    assert rows_of(stamps, "ano", "_gold_processed_at") == [(2022, day(1).stamp), (2023, day(3).stamp), (2024, day(1).stamp)]
    # A year whose rows are gone leaves the views as well.
    empty = table(spark, MUNICIPAL, []).select(*[c for c in read_folder(spark, lake.silver_pass(MUNICIPAL.name)).columns if c in MUNICIPAL.columns and c != "ano"])
    empty.write.mode("overwrite").parquet(f"{lake.silver_pass(MUNICIPAL.name)}/ano=2022")
    assert refresh_gold(spark, lake, day(4)).where("ano != 2022").count() == 0
    assert gold_years(spark, lake).where(F.col("visao").isin(L.VIEW_UNIT_ATTAINMENT, L.VIEW_UNIT_RANKING) & (F.col("ano") == 2022)).count() == 0
    assert refresh_gold(spark, lake, day(5)).count() == 0
