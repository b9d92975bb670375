"""Typed reading of delivered CSV files held as text lines.

Deliveries arrive as one row per physical line (``file_name, line_no, line``). Each
file is read as a headed, comma-separated UTF-8 file with a fixed schema: fields bind
by position, not by header name; an empty or unparsable cell is NULL; a trailing
carriage return and a leading byte-order mark are not data; missing trailing fields are
NULL; codes stay text with their leading zeros. Parsing is the native ``from_csv``
expression, so every line is parsed in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.session import fresh_dir

BOM = "\ufeff"  # the byte-order mark some editors write before the header
# Options of every typed read: a malformed cell becomes NULL, an empty cell is NULL.
CSV_OPTIONS = {"mode": "PERMISSIVE", "nullValue": ""}


def ddl(schema: T.StructType) -> str:
    """A schema as a DDL string for ``from_csv``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return or a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), f"^{BOM}", "")


def file_entity(file_name: Column) -> Column:
    """The entity of a delivered file: its base name without the ``.csv`` extension."""
    return F.regexp_extract(file_name, r"([^/]+?)(\.csv)?$", 1)


class HeaderMismatch(ValueError):
    """A strict read found header names that differ from the declared schema."""


def check_headers(lines: DataFrame, schema: T.StructType) -> None:
    """Raise :class:`HeaderMismatch` when any file's header differs from the schema's
    column names. Collects at most one header line per mismatching file."""
    expected = ",".join(schema.fieldNames())
    bad = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", clean_line(F.col("line")).alias("header"))
        .where(F.col("header") != F.lit(expected))
        .collect()
    )
    if bad:
        names = ", ".join(sorted(r["file_name"] for r in bad))
        raise HeaderMismatch(f"header differs from the declared columns in: {names}")


def csv_typed_scan(lines: DataFrame, schema: T.StructType, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the delivered files in ``lines``: ``file_name``, ``line_no`` and
    the schema's columns, one row per non-empty line after the header.

    With ``strict`` the header names must equal the schema's, in order; otherwise a
    file whose header swaps two names still fills the declared columns by position.
    Columns of ``lines`` named in ``keep`` are carried along.
    """
    if strict:
        check_headers(lines, schema)
    text = clean_line(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (text != ""))
    parsed = F.from_csv(text, ddl(schema), CSV_OPTIONS)
    return data.select("file_name", F.col("line_no").cast("int").alias("line_no"), *keep, parsed.alias("_r")).select(
        "file_name", "line_no", *keep, *[F.col(f"_r.`{f.name}`").alias(f.name) for f in schema.fields]
    )


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType, pattern: str | None = None) -> DataFrame:
    """Typed rows of the headed CSV files under ``path`` (subfolders included), with
    ``source_file`` naming each row's file. ``pattern`` keeps only file names that match it.

    Fields bind to the schema by position, whatever the header says; an empty or unparsable
    cell and a missing trailing field are NULL. Large files are split between tasks.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, header="true", enforceSchema="true", recursiveFileLookup="true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(path).select("*", F.col("_metadata.file_path").alias("source_file"))


def unpack_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines (``file_name, line_no, line_id, line``) back as the files they came
    from, each at its ``file_name`` under ``folder``.

    Every file is streamed by one task in line order. The driver only moves finished files to
    their names, so its work is one rename per file.
    """
    spark = lines.sparkSession
    parts = fresh_dir(spark, "unpacked")
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no", "line_id")
        .select("line", "file_name")
        .write.partitionBy("file_name")
        .text(parts)
    )
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in fs.globStatus(path(f"{parts}/file_name=*/part-*")):
        name = unquote(part.getPath().getParent().getName().split("=", 1)[1])
        target = path(f"{folder}/{name}")
        fs.mkdirs(target.getParent())
        if not fs.rename(part.getPath(), target):
            raise FileExistsError(f"cannot write {target}")


def relative_name(file_path: Column, folder: str) -> Column:
    """A file's path below ``folder``, from the URL that ``_metadata.file_path`` holds."""
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    root = folder.split(":", 1)[-1].strip("/") + "/"
    return F.substr(plain, F.locate(root, plain) + F.lit(len(root)))


# What a cell of each type must look like to be read.
READABLE = {
    "int": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$",
}


def read_csv_cells(spark: SparkSession, folder: str, schema: T.StructType, pattern: str) -> DataFrame:
    """Typed rows of the CSV files below ``folder`` whose name matches ``pattern``, with
    ``source_file`` (the path below ``folder``) and ``unreadable``, the number of cells that
    hold text but no value of their column's type. Such cells are NULL."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = read_csv_files(spark, folder, texts, pattern)
    typed, lost = {}, F.lit(0)
    for f in schema.fields:
        cell, kind = F.col(f"`{f.name}`"), f.dataType.simpleString()
        if kind in READABLE:
            typed[f.name] = F.when(cell.rlike(READABLE[kind]), cell.try_cast(f.dataType))
            lost = lost + (cell.isNotNull() & (cell != "") & typed[f.name].isNull()).cast("int")
        else:
            typed[f.name] = cell
    return rows.select(
        *[c.alias(name) for name, c in typed.items()],
        relative_name(F.col("source_file"), folder).alias("source_file"),
        lost.alias("unreadable"),
    )


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per file below ``folder``: ``file_name``, its ``header`` (the first line) and
    ``data_lines``, the number of non-empty lines after it. A file without any line is left out."""
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    numbered = text.select(
        relative_name(F.col("_metadata.file_path"), folder).alias("file_name"),
        clean_line(F.col("value")).alias("line"),
        # Ids grow along a file's first block, whatever else its task reads.
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
    )
    files = numbered.groupBy("file_name").agg(F.min_by("line", "place").alias("header"), F.count_if(F.col("line") != "").alias("n"))
    return files.select("file_name", "header", (F.col("n") - (F.col("header") != "").cast("int")).alias("data_lines"))
