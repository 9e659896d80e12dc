"""The landing folder: text files with one JSON object per line, read with file lineage."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SOURCE_SYSTEM = "agent_runtime"


def read_lines(
    spark: SparkSession,
    path: str,
    uri_prefix: str | None = None,
    as_prefix: str | None = None,
) -> DataFrame:
    """Every line of every file under ``path``, as ``value`` and ``source_file``.

    Files are read whatever their extension (``.gz`` is decompressed); names starting with
    ``_`` or ``.`` are skipped. Lines split on ``\\n`` only; one trailing carriage return is
    removed, and the reader drops a byte-order mark at the start of a file. Blank lines give
    empty strings. ``source_file`` is the file's URI; when ``uri_prefix`` is given, that
    prefix is replaced by ``as_prefix`` so that a mounted copy keeps the original URIs.
    """
    df = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return shape_lines(df, uri_prefix, as_prefix)


def pending_files(
    spark: SparkSession, path: str, loaded: DataFrame | None, uri_prefix: str | None = None, as_prefix: str | None = None
) -> list[str]:
    """Paths of the landed files whose URI ``loaded`` (column source_file) lacks; no file is opened.

    The names come to the driver, which lists the files of every scan in any case.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select("path", map_prefix(F.col("_metadata.file_path"), uri_prefix, as_prefix).alias("source_file"))
    if loaded is not None:
        files = files.join(loaded, "source_file", "left_anti")
    return sorted(r.path for r in files.select("path").collect())


def read_files(spark: SparkSession, files: list[str], uri_prefix: str | None = None, as_prefix: str | None = None) -> DataFrame:
    """``read_lines`` for the named files only, none or more."""
    if not files:
        return spark.createDataFrame([], "value string, source_file string")
    literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", f) for f in files]  # a path is read as a pattern
    return shape_lines(spark.read.option("lineSep", "\n").text(literal), uri_prefix, as_prefix)


def shape_lines(df: DataFrame, uri_prefix: str | None = None, as_prefix: str | None = None) -> DataFrame:
    """Clean the text reader's rows: strip a trailing CR and attach the file URI."""
    return df.select(
        strip_trailing_cr(F.col("value")).alias("value"),
        map_prefix(F.col("_metadata.file_path"), uri_prefix, as_prefix).alias("source_file"),
    )


def strip_trailing_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def map_prefix(c: Column, prefix: str | None, replacement: str | None) -> Column:
    if not prefix or replacement is None:
        return c
    return F.when(
        c.startswith(prefix), F.concat(F.lit(replacement), c.substr(F.lit(len(prefix) + 1), F.length(c)))
    ).otherwise(c)


def with_lineage(
    lines: DataFrame,
    ingested_at: datetime | Column | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Raw-table rows: the line verbatim as ``raw_payload``, its file, the load time and a label."""
    at = ingested_at if isinstance(ingested_at, Column) else (
        F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    )
    return lines.select(
        F.col("value").alias("raw_payload"),
        F.col("source_file"),
        at.alias("ingested_at"),
        F.lit(source_system).alias("source_system"),
    )
