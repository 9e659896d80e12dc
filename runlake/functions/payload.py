"""Payload schemas and column expressions that read the JSON line of a run log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The declared payload of one agent run: the three fields the quality rules check.
AGENT_LOG_SCHEMA = StructType(
    [
        StructField("agent", StringType()),
        StructField("status", StringType()),
        StructField("duration_ms", IntegerType()),
    ]
)

# The wider payload written by current agent runtimes.
EXTENDED_LOG_SCHEMA = StructType(
    [
        StructField("agent", StringType()),
        StructField("status", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("run_id", StringType()),
        StructField("started_at", TimestampType()),
        StructField("model", StringType()),
        StructField("tokens_in", LongType()),
        StructField("tokens_out", LongType()),
        StructField("tool_calls", IntegerType()),
        StructField("error", StringType()),
    ]
)

# Payload field -> stored column name.
AGENT_LOG_RENAMES = {"agent": "agent_id", "status": "execution_status"}

# ISO-8601 instants as runtimes write them, e.g. 2026-10-10T16:39:25.636076Z. The offset is
# part of the pattern, so parsing never depends on the session time zone.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Separator between file URI and line in the record key.
RECORD_KEY_SEPARATOR = "||"

# Landing root that agent runtimes write to; record keys relative to it move with the data.
DEFAULT_LANDING_ROOT = "file:/mnt/landing/agent_runs/"

# Strict JSON: no single quotes and no NaN or Infinity.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(column: str | Column, schema: StructType) -> Column:
    """Parse a JSON line into a struct; unreadable input gives NULL fields, never an error.

    A field is NULL when the line is not one JSON object, the key is absent or null, or the
    value does not fit the declared type. Other fields of the same line are kept. A timestamp is
    read from ISO-8601 text only; a number is not taken for seconds since 1970.
    """
    col = F.col(column) if isinstance(column, str) else column
    times = [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
    if not times:
        return F.from_json(col, schema, _JSON_OPTIONS)
    as_text = StructType([StructField(f.name, StringType()) if f.name in times else f for f in schema.fields])

    def with_times(parsed: Column) -> Column:
        for name in times:
            parsed = parsed.withField(name, F.try_to_timestamp(parsed.getField(name), F.lit(ISO_INSTANT_FORMAT)))
        return parsed

    # Inside transform() the parsed line is a variable, so it is parsed once however often it is used.
    return F.get(F.transform(F.array(F.from_json(col, as_text, _JSON_OPTIONS)), with_times), F.lit(0))


def conformed_fields(
    parsed: Column, schema: StructType, renames: Mapping[str, str] = AGENT_LOG_RENAMES
) -> list[Column]:
    """The struct's fields as top-level columns, renamed as declared."""
    return [parsed.getField(f.name).alias(renames.get(f.name, f.name)) for f in schema.fields]


def record_key(source_file: str | Column = "source_file", line: str | Column = "raw_payload") -> Column:
    """Lower-case hex SHA-256 of ``source_file || line``: the same line in the same file, same key."""
    return F.sha2(F.concat_ws(RECORD_KEY_SEPARATOR, _col(source_file), _col(line)), 256)


def relative_path(source_file: str | Column = "source_file", root: str = DEFAULT_LANDING_ROOT) -> Column:
    """The file URI with the landing root removed; unchanged when it lies outside the root."""
    sf = _col(source_file)
    return F.when(sf.startswith(root), sf.substr(F.lit(len(root) + 1), F.length(sf))).otherwise(sf)


def _strict(json: Column) -> Column:
    """Whether an object is strict JSON throughout: Spark's key and length functions accept single quotes."""
    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    return F.from_json(json, "corrupt string", options).getField("corrupt").isNull()


def is_json_object(line: str | Column = "raw_payload") -> Column:
    """True when the whole line reads as a JSON object."""
    c = _col(line)
    return F.json_object_keys(c).isNotNull() & _strict(c)


def corrupt_record(line: str | Column = "raw_payload") -> Column:
    """The line itself when it is not well-formed JSON text, else NULL.

    Objects, arrays and scalars (including the literal ``null``) are well formed whatever
    their shape; blank and all-space lines are not flagged either.
    """
    c = _col(line)
    readable = (
        F.json_object_keys(c).isNotNull()
        | F.json_array_length(c).isNotNull()
        # A scalar is the only item of the array that brackets around it make.
        | F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1, F.lit(False))
    )
    well_formed = (F.trim(c) == "") | (readable & _strict(F.concat(F.lit('{"value":'), c, F.lit("}"))))
    return F.when(~well_formed, c)


def json_value_kinds(line: str | Column, fields: list[str]) -> dict[str, Column]:
    """JSON kind of each top-level field's value: string, integer, fraction, boolean, object,
    array or null; NULL when the line is not an object or lacks the key.

    Numbers are told apart by how they are written, so ``1.0`` is a fraction. All fields share
    one variant parse, one text parse and one key list, which Spark evaluates once per row.
    """
    c = _col(line)
    variants = F.from_json(c, StructType([StructField(f, _variant_type()) for f in fields]))
    texts = json_value_texts(c, fields)
    keys = F.json_object_keys(c)
    out = {}
    for f in fields:
        kind = F.schema_of_variant(variants.getField(f))
        out[f] = F.when(
            F.array_contains(keys, f),
            F.when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .when(texts.getField(f).rlike(r"^-?[0-9]+$"), "integer")
            .when(kind.isNotNull(), "fraction")
            # No variant holds an object with a repeated key; its text still shows what it is.
            .when(texts.getField(f).startswith("{"), "object")
            .when(texts.getField(f).startswith("["), "array")
            .otherwise("null"),
        )
    return out


def json_value_texts(line: str | Column, fields: list[str]) -> Column:
    """A struct of the fields' values as text: strings decoded, anything else as its JSON text."""
    return F.from_json(_col(line), StructType([StructField(f, StringType()) for f in fields]))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _variant_type():
    from pyspark.sql.types import VariantType

    return VariantType()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
