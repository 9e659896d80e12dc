"""Helpers shared by the corpus operators: tokenisation into words, text digests, checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.sources.tables import shared_dir

#: White space between words: the ASCII space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order, as an array; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def text_digest(text: Column) -> Column:
    """16 bytes that identify a text; null for a null text."""
    return F.unhex(F.md5(text.cast("binary")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, its lineage cut."""
    _shared(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` computed once and stored as a table in the shared checkpoint folder.

    For results that feed a loop: a checkpoint keeps the planner's estimate of its size, and the
    estimates of joins are products, so they would grow without end from round to round.
    """
    path = path or checkpoint_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_folder(spark: SparkSession) -> str:
    """A fresh folder for this run's tables under the session's checkpoint folder."""
    return f"{_shared(spark)}/corpus-{uuid.uuid4().hex}"


def _shared(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Only a local session, whose tasks run on this machine, may go without the setting; it gets a
    new temporary folder.
    """
    try:
        return shared_dir(spark)
    except ValueError:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-checkpoints-"))
        return shared_dir(spark)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Has the session send at most ``rows`` rows at once to Python, as texts can be long.

    A lower setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, the measure of how finely to deal rows out."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
