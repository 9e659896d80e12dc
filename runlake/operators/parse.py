"""Parse raw lines into typed, renamed columns and attach record keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlake.functions.payload import (
    AGENT_LOG_RENAMES,
    AGENT_LOG_SCHEMA,
    DEFAULT_LANDING_ROOT,
    conformed_fields,
    corrupt_record,
    parse_json,
    record_key,
    relative_path,
)

LINEAGE = ("raw_payload", "source_file", "ingested_at")


def parse_payload(
    df: DataFrame,
    schema: StructType = AGENT_LOG_SCHEMA,
    renames: Mapping[str, str] = AGENT_LOG_RENAMES,
    line: str = "raw_payload",
    keep: Sequence[str] = LINEAGE,
) -> DataFrame:
    """One row per input row: the declared payload fields (renamed), then the ``keep`` columns.

    Parsing never fails: unreadable lines and mistyped values give NULL fields. The JSON is
    parsed exactly once per row: the struct comes out of a one-element generator, which
    filters on the parsed fields cannot be pushed below. Without it, Catalyst inlines the
    parse into every predicate that reads a field and the line is parsed once per reference.
    """
    return _parsed_once(df, line, schema, keep).select(
        *conformed_fields(F.col(_PARSED), schema, renames), *[F.col(c) for c in keep]
    )


def parse_with_corrupt_flag(
    df: DataFrame,
    schema: StructType = AGENT_LOG_SCHEMA,
    renames: Mapping[str, str] = AGENT_LOG_RENAMES,
    line: str = "raw_payload",
    keep: Sequence[str] = LINEAGE,
) -> DataFrame:
    """``parse_payload`` plus ``corrupt_record``: the line when it is not well-formed JSON."""
    return _parsed_once(df, line, schema, keep).select(
        *conformed_fields(F.col(_PARSED), schema, renames),
        corrupt_record(line).alias("corrupt_record"),
        *[F.col(c) for c in keep],
    )


_PARSED = "_parsed"


def _parsed_once(df: DataFrame, line: str, schema: StructType, keep: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([*keep, line]))
    return df.select(F.explode(F.array(parse_json(line, schema))).alias(_PARSED), *[F.col(c) for c in cols])


def with_record_key(
    df: DataFrame, source_file: str = "source_file", line: str = "raw_payload", name: str = "record_id"
) -> DataFrame:
    """Add the record key: SHA-256 of the file URI, ``||`` and the raw line."""
    return df.withColumn(name, record_key(source_file, line))


def with_relative_key(
    df: DataFrame, root: str = DEFAULT_LANDING_ROOT, source_file: str = "source_file", line: str = "raw_payload"
) -> DataFrame:
    """Add ``relative_path`` and a record key over it, which stays put when the landing root moves."""
    return df.withColumn("relative_path", relative_path(source_file, root)).withColumn(
        "record_id", record_key("relative_path", line)
    )
