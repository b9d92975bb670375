"""Bringing the stored gold views up to date after silver changed in some years.

Beside the views lies a small ledger: per silver table and year the names of its data files
and a fingerprint of its rows, as each view last saw them. A refresh compares file names first.
Only years with other files are read and fingerprinted, and only years whose rows differ are
recomputed, in the views that use the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from indicata import literacy as L
from indicata.context import RunContext
from indicata.operators.snapshot import partition_fingerprint
from indicata.plans.concurrency import each
from indicata.plans.gold import build_views, pass_schema, silver_from_lake, stamped_view
from indicata.sources.lake import Lake, overwrite_partition, partitioned_scan, read_folder

# The silver tables that each view reads.
VIEW_SOURCES = {
    L.VIEW_UNIT_ATTAINMENT: ("indicador_municipio", "meta_municipio"),
    L.VIEW_STATE_TREND: ("indicador_uf",),
    L.VIEW_UNIT_RANKING: ("indicador_municipio",),
    L.VIEW_TARGET_COMPARISON: ("indicador_uf", "meta_brasil", "meta_uf"),
}
LEDGER_SCHEMA = "entidade string, ano int, arquivos string, conteudo string"
State = dict[tuple[str, int], tuple[str, str]]


def ledger_path(lake: Lake, view: str) -> str:
    return f"{lake.root}/gold_ledger/{view}"


def seen_state(spark: SparkSession, lake: Lake, view: str) -> State:
    """What the view was last computed from: (table, year) to files and fingerprint."""
    ledger = read_folder(spark, ledger_path(lake, view))
    return {} if ledger is None else {(r["entidade"], r["ano"]): (r["arquivos"], r["conteudo"]) for r in ledger.collect()}


def current_files(spark: SparkSession, lake: Lake, entity: str) -> dict[int, str]:
    """Per year of a pass table a digest of its file names. File names are unique to the write
    that made them, and no column is read."""
    stored = partitioned_scan(spark, lake.silver_pass(entity), pass_schema(L.ENTITY_BY_NAME[entity]))
    files = stored.select("ano", F.col("_metadata.file_name").alias("f")).distinct()
    digest = F.concat_ws(":", F.count("f"), F.sum(F.xxhash64("f").cast("decimal(38,0)")))
    return {r["ano"]: r["d"] for r in files.groupBy("ano").agg(digest.alias("d")).collect()}


def current_state(spark: SparkSession, lake: Lake, entity: str, known: Mapping[int, tuple[str, str]]) -> dict[int, tuple[str, str]]:
    """Files and fingerprint per year of a pass table; only years whose files are not the
    ``known`` ones are read."""
    files = current_files(spark, lake, entity)
    state = {year: known[year] for year, digest in files.items() if known.get(year, ("",))[0] == digest}
    years = [year for year in files if year not in state]
    if years:
        rows = partitioned_scan(spark, lake.silver_pass(entity), pass_schema(L.ENTITY_BY_NAME[entity]), periods=years)
        for r in partition_fingerprint(rows, ["ano"], L.VOLATILE_COLUMNS).collect():
            year = int(r["particao"].split("=")[1])
            state[year] = (files[year], r["hash_negocio"])
    return state


def _replace_years(view: DataFrame, path: str, years: list[int]) -> None:
    """Replace exactly the partitions ``years``; one that has no rows any more becomes empty."""
    obs = Observation("years")
    counts = [F.count_if(F.col("ano") == y).alias(f"y{y}") for y in years]
    rows = view.where(F.col("ano").isin(years)).hint("rebalance", "ano").observe(obs, *counts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano").parquet(path)
    for year in years:
        if not obs.get.get(f"y{year}"):
            overwrite_partition(view.drop("ano").limit(0), path, "ano", str(year))


def refresh_gold(spark: SparkSession, lake: Lake, run: RunContext) -> DataFrame:
    """Recompute the years of each stored view whose silver rows changed since it was last
    refreshed; returns one row per recomputed view and year (``visao, ano``).

    Views equal a full publication on the present silver layer, apart from run stamps. A view
    without a ledger is computed in full. The ledger is written after its view, so a run that
    dies in between is simply repeated.
    """
    seen = {view: seen_state(spark, lake, view) for view in L.GOLD_VIEWS}

    def state_of(entity: str) -> dict[int, tuple[str, str]]:
        known = next((seen[v] for v in L.GOLD_VIEWS if entity in VIEW_SOURCES[v] and seen[v]), {})
        return current_state(spark, lake, entity, {year: s for (e, year), s in known.items() if e == entity})

    now = dict(zip(L.ENTITY_BY_NAME, each(state_of, L.ENTITY_BY_NAME), strict=True))
    views = build_views(silver_from_lake(spark, lake))

    def refresh(view: str) -> list[tuple[str, int]]:
        state = {(e, year): s for e in VIEW_SOURCES[view] for year, s in now[e].items()}
        contents = lambda own, key: own.get(key, ("", ""))[1]
        years = sorted({key[1] for key in state.keys() | seen[view].keys() if contents(state, key) != contents(seen[view], key)})
        if years:
            _replace_years(stamped_view(views[view], run), lake.gold(view), years)
        if state != seen[view]:
            rows = [(e, year, *s) for (e, year), s in state.items()]
            spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(ledger_path(lake, view))
        return [(view, year) for year in years]

    done = [row for rows in each(refresh, L.GOLD_VIEWS) for row in rows]
    return spark.createDataFrame(done, "visao string, ano int")


def gold_years(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per view and year of the stored gold layer (``visao, ano, linhas``)."""
    counts = spark.createDataFrame([], "visao string, ano int, linhas bigint")
    for view in L.GOLD_VIEWS:
        stored = read_folder(spark, lake.gold(view))
        if stored is not None:
            counts = counts.union(stored.groupBy("ano").agg(F.count(F.lit(1)).alias("n")).select(F.lit(view), F.col("ano").cast("int"), "n"))
    return counts
