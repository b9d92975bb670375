"""Intermediate tables of long jobs, kept where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from indicata.session import fresh_dir

# What `stored` wrote in the open `working_tables` blocks, innermost last: tables and their folders.
_written: list[list[tuple[DataFrame, str]]] = []


def stored(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read from there. With columns ``by``,
    each of their values has its own files.

    Later stages start from the written files, so a lost executor costs only the tasks it
    was running. The files are compressed, unlike those of ``DataFrame.checkpoint``.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.partitionBy(*by).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    if _written:
        _written[-1].append((table, path))
    return table


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` wrote in the open ``working_tables`` blocks, now that nothing
    will read them any more."""
    for own in _written:
        for entry in [e for e in own if any(e[0] is t for t in tables)]:
            _remove(entry[0].sparkSession, entry[1])
            own.remove(entry)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes within the block when it ends. A result must be
    stored by ``result_of`` to outlive it."""
    own: list[tuple[DataFrame, str]] = []
    _written.append(own)
    try:
        yield
    finally:
        _written.pop()
        for _, folder in own:
            _remove(spark, folder)


def result_of(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` as the result of the innermost ``working_tables`` block."""
    own = _written.pop()
    try:
        return stored(df, label)
    finally:
        _written.append(own)
