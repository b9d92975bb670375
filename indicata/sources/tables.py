"""Readers for the raw tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from indicata.literacy import EntitySpec


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``.

    With a schema the footer is not inferred and the columns come back in the declared
    order; Catalyst still prunes columns and pushes filters into the scan.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, table))


def read_entity(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    """The raw rows of one entity, typed by its fixed schema."""
    return read_table(spark, data_dir, spec.table, spec.schema)
