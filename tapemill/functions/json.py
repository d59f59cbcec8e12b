"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the first value, and
may return partial results for malformed input. These helpers reject such input without leaving the JVM. They
parse the text as the first item of a two-item array whose second item is a sentinel: the sentinel is parsed in
the second position only if the text was exactly one value.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    format_string,
    from_json,
    get,
    instr,
    lit,
    schema_of_variant,
    when,
)

from tapemill.functions.evaluation import with_value

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that input cannot spoof the sentinel.
_SENTINEL = f"seal{secrets.token_hex(5)}"

# Write options that round-trip timestamps losslessly; the default format truncates to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def parse_lenient(text: Column, schema: str) -> Column:
    """Parse standard JSON using ``schema``; fields of the wrong type become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_object(
    text: Column, fields: str, accept_partial: Callable[[Column], Column] | None = None
) -> Column:
    """Parse ``text`` into a struct of ``fields``, or return null if it is not exactly one JSON object.

    Valid input is checked and decoded in a single pass. A field of the wrong type also makes the result null, unless
    ``accept_partial`` is true for the partial result, in which case only that field is null.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, damaged string"
    parsed = from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )

    def unwrap(result: Column) -> Column:
        content = get(result[_SENTINEL], 0)
        has_sentinel = get(result[_SENTINEL], 1)[_SENTINEL]
        is_valid = result["damaged"].isNull()
        if accept_partial is not None:
            is_valid |= accept_partial(content) & is_json_value(text)
        return when(has_sentinel & is_valid, content.dropFields(_SENTINEL))

    return with_value(parsed, unwrap)


def is_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type; false for null input."""
    items = parse_lenient(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')), "array<string>"
    )
    return get(items, 1).eqNullSafe(_SENTINEL)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object."""
    return text.rlike(r"^\s*\{") & is_json_value(text)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date and time, defaulting to UTC if no time zone is given. Invalid input yields null.

    A plain cast would also accept a bare year or time of day, and would default to the session time zone.
    """
    has_date_and_time = (instr(text, "-") == len("2025-")) & (
        instr(text, ":") == len("2025-03-10T04:")
    )
    has_zone = text.endswith("Z") | ~text.rlike(r"^.{11}[\d:.]+\s*$")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(has_date_and_time, text_with_zone.try_cast("timestamp"))


def explode_fields_with_types(
    df: DataFrame, map_column: str, text: Column
) -> DataFrame:
    """Explode JSON objects, given as maps of variants, into one row per field (``member``) with its type (``kind``).

    A number is an ``integer`` if it is written without a fraction or exponent, and a ``decimal`` otherwise. Variants
    lose this distinction beyond 64 bits, and only then is the object's raw ``text`` evaluated.
    """
    value = col("_value")
    variant_type = col("_type")
    raw_value = call_function(
        "get_json_object", text, format_string("$['%s']", "member")
    )
    is_large_integer = (
        F.abs(value.try_cast("double")) >= 2.0**63
    ) & ~raw_value.rlike("[.eE]").eqNullSafe(True)
    json_type = (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type.startswith("ARRAY"), "list")
        .when(variant_type.startswith("OBJECT"), "object")
        .when((variant_type == "BIGINT") | is_large_integer, "integer")
        .otherwise("decimal")
    )
    return (
        df.select("*", explode(map_column).alias("member", "_value"))
        .withColumn("_type", schema_of_variant(value))
        .select(*df.columns, "member", json_type.alias("kind"))
    )
