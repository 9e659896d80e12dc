"""Reading and writing Parquet tables by path.

Tables are plain Parquet directories. Appends add files; a replacement that reads the table
it rewrites first stages the new rows under the session's checkpoint directory (a folder the
whole cluster shares), so the overwrite never reads the files it deletes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: How stored tables are compressed. Log lines take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` in the given schema, or an empty frame when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory holding a written table."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table if absent."""
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append rows and return how many were added, as told by the files' footers before and after.

    An observation on the write would wait forever where Spark finds at run time that there is
    nothing to write and drops it from the plan.
    """
    def stored() -> int:
        return df.sparkSession.read.schema(df.schema).parquet(path).count() if table_exists(df.sparkSession, path) else 0

    before = stored()
    append(df, path, partition_by)
    return stored() - before


class SchemaMismatch(ValueError):
    """Rows do not have a table's columns; the three sorted lists name those at fault."""

    def __init__(self, path: str, extra: list[str], missing: list[str], wrong_types: list[str]):
        super().__init__(
            f"nothing appended to {path}: extra columns {extra}, missing columns {missing}, wrong types {wrong_types}"
        )
        self.extra, self.missing, self.wrong_types = extra, missing, wrong_types


def append_matching(df: DataFrame, path: str) -> int:
    """Append rows to an existing table if their columns are the table's, in any order.

    Otherwise nothing is written and ``SchemaMismatch`` is raised. Whether a column may be null does
    not matter. Returns the number of rows added.
    """
    table = df.sparkSession.read.parquet(path).schema
    wanted, offered = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (table, df.schema))
    extra, missing = sorted(offered.keys() - wanted.keys()), sorted(wanted.keys() - offered.keys())
    wrong = sorted(c for c in wanted.keys() & offered.keys() if wanted[c] != offered[c])
    if extra or missing or wrong:
        raise SchemaMismatch(path, extra, missing, wrong)
    return append_counted(df.select(*table.names), path)


class ReplaceError(RuntimeError):
    """A table could not be replaced; ``staged`` names the folder with those of its new rows that the table lacks."""

    def __init__(self, path: str, staged: str):
        super().__init__(f"replacing {path} failed; the new rows that it lacks are kept in {staged}")
        self.staged = staged


def replace(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    layout: Callable[[DataFrame], DataFrame] | None = None,
    only_partitions: bool = False,
) -> None:
    """Replace the table's data and schema with ``df``, which may read the table itself.

    The rows are first stored complete in a staging folder of this run; a failure there leaves the
    table as it was. Their files are then moved into the table, so they are written once. A
    partitioned table, or one in another file system, gets a copy of the staged rows instead, so
    that it has few files. Should that fail, the staging folder stays and ``ReplaceError`` names it,
    so no row is ever lost. It is removed once the table is whole. ``layout`` reshapes the rows
    (e.g. range-partitions them) for the table; it may compute them more than once. With
    ``only_partitions`` only the partitions that ``df`` holds rows for are replaced (dynamic partition overwrite).
    """
    spark = df.sparkSession
    staging = scratch_path(spark, "stage")
    rows = df if layout is None else layout(df)
    rows.write.mode("errorifexists").option("compression", COMPRESSION).parquet(staging)
    try:
        if partition_by or _fs(spark, staging)[0].getUri() != _fs(spark, path)[0].getUri():
            writer = spark.read.schema(df.schema).parquet(staging).write.mode("overwrite").option("compression", COMPRESSION)
            if only_partitions:
                writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*partition_by or []).parquet(path)
        else:
            _move_files(spark, staging, path, df.schema)
    except Exception as error:
        raise ReplaceError(path, staging) from error
    remove_own(spark, staging)


def _move_files(spark: SparkSession, staging: str, path: str, schema: StructType) -> None:
    """Overwrite the table at ``path`` with an empty one and move the staged data files into it."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    fs, table = _fs(spark, path)
    data_files = lambda folder: [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
    empty = data_files(table)
    for file in data_files(_fs(spark, staging)[1]):
        if not fs.rename(file, table):
            raise OSError(f"cannot move {file} to {path}")
    for file in empty:
        remove_own(spark, file.toString())


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the session's checkpoint directory.

    Unlike a checkpoint, which keeps the estimate for the rows it was computed from, the stored table has a
    known size. So a small set taken from a large table is broadcast to it, and the large one is not shuffled.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the session's checkpoint directory."""
    return f"{shared_dir(spark).rstrip('/')}/runlake-{label}-{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(named)
        d = sc.getCheckpointDir()
    return d


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the current run (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass(frozen=True)
class Warehouse:
    """Locations of the pipeline's tables under one root folder.

    With ``clean_buckets`` the clean table is stored in that many partitions by a hash of the
    source file. Every row of a record lies in its file's bucket, so an upsert rewrites only
    the buckets its batch's files hash to instead of the whole table.
    """

    root: str
    clean_buckets: int | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("runlog_raw")

    @property
    def clean(self) -> str:
        return self.path("runlog_clean")

    @property
    def quarantine(self) -> str:
        return self.path("runlog_quarantine")

    @property
    def kpi(self) -> str:
        return self.path("agent_kpi")

    @property
    def retracted(self) -> str:
        return self.path("retracted_loads")
