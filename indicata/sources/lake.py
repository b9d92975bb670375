"""The partitioned Parquet lake: layout, writers, readers and catalog registration.

Layout under a lake root::

    bronze/<entity>/ano=<year>/
    silver/pass/<entity>/ano=<year>/
    silver/quarantine/<entity>/anomesdia=<YYYYmmdd>/
    gold/<view>/ano=<year>/
    stream/<table>/year=/month=/day=/hour=/

Writers replace only the partitions present in the batch (dynamic overwrite) and
return the number of rows written, counted by an ``Observation`` during the write so
no second pass over the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.session import fresh_dir


@dataclass(frozen=True)
class Lake:
    """Folder names of one lake."""

    root: str

    def bronze(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def silver_pass(self, entity: str) -> str:
        return f"{self.root}/silver/pass/{entity}"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/silver/quarantine/{entity}"

    def gold(self, view: str) -> str:
        return f"{self.root}/gold/{view}"

    def stream(self, table: str) -> str:
        return f"{self.root}/stream/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def partition_overwrite(df: DataFrame, path: str, by: Sequence[str] = ("ano",), rebalance: bool = True) -> int:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it contains.

    ``rebalance`` asks adaptive execution for evenly sized output files per partition:
    partitions hashed by ``by`` and hot ones split, instead of every task writing a small
    file into every partition. Returns the number of rows written.
    """
    out, obs = _observed(df.hint("rebalance", *by) if rebalance else df, "partition_overwrite")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    return int(obs.get.get("rows", 0))


def overwrite_partition(df: DataFrame, path: str, column: str, value: str, rebalance: bool = True) -> int:
    """Replace the single directory ``<path>/<column>=<value>``, even with zero rows;
    other directories under ``path`` are kept. ``rebalance`` lets adaptive execution
    merge the many small task outputs of a sparse set (such as rejected rows) into a few
    well-sized files. Returns the number of rows written."""
    out, obs = _observed(df.hint("rebalance") if rebalance else df, "overwrite_partition")
    out.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return int(obs.get.get("rows", 0))


def partitioned_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    period: str = "ano",
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Read a partitioned table. The partition column comes back from the directory
    names; ``periods`` keeps only those partitions, pruned before any file is opened."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.option("basePath", path).parquet(path)
    if periods is not None:
        df = df.where(F.col(period).isin(list(periods)))
    return df


def read_folder(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored table's folder with partition discovery, or None when the folder holds
    no data files yet (never written, or written from an empty batch)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared location and return it read from there:
    later steps neither recompute it nor depend on files they are about to replace."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def catalog_register(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Expose a partitioned Parquet folder as an external SQL table and discover its
    partitions. Safe to repeat: an existing table over the same folder is kept, one
    over another folder is re-pointed, and every call re-lists the partitions so ones
    written since the last call become visible. Dropping the table keeps the files.
    With ``schema`` (and its ``partition_by`` columns) the table is declared rather
    than inferred, so a folder that holds no data yet registers as an empty table."""
    qualified = f"{database}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(qualified) and _location(spark, qualified) != _normalise(path):
        spark.sql(f"DROP TABLE `{database}`.`{name}`")
    if not spark.catalog.tableExists(qualified):
        if schema is None:
            spark.catalog.createTable(qualified, path=path, source="parquet")
        else:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
            spark.sql(f"CREATE TABLE `{database}`.`{name}` ({cols}) USING parquet{parts} LOCATION '{path}'")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
        spark.catalog.recoverPartitions(qualified)
    spark.catalog.refreshTable(qualified)
    return qualified


def _normalise(path: str) -> str:
    p = path.rstrip("/")
    return p if "://" in p or p.startswith("file:") else f"file:{p}"


def _location(spark: SparkSession, qualified: str) -> str | None:
    db, name = qualified.split(".", 1)
    row = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").where("col_name = 'Location'").first()
    return row["data_type"].rstrip("/") if row else None


def partition_count(spark: SparkSession, qualified: str) -> int:
    """Partitions the catalog lists for a table (0 for an unpartitioned table)."""
    db, name = qualified.split(".", 1)
    if not any(c.isPartition for c in spark.catalog.listColumns(f"{db}.{name}")):
        return 0
    return spark.sql(f"SHOW PARTITIONS `{db}`.`{name}`").count()
