"""Strict JSON parsing that returns null for invalid input, and accessors for parsed documents.

Declare a field as ``variant`` to distinguish a missing key from an explicit null, or a number
from a numeric string.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    from_json,
    get,
    length,
    lit,
    map_filter,
    map_from_arrays,
    regexp_replace,
    rtrim,
    size,
    substr,
    substring,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

JSON_OBJECT_SCHEMA = "map<string,variant>"

_OPENING_KEY = secrets.token_hex(8)
_CLOSING_KEY = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}
# The first character identifies a JSON value's type; any unlisted character starts a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_parsed_document(df: DataFrame, json_text: Column, schema: str) -> DataFrame:
    """Add the raw ``document_text`` and parsed ``document`` columns.

    ``document`` is null unless the input is exactly one JSON object. A value that does not match
    its type in ``schema`` becomes null without affecting other fields.
    """
    envelope_schema = f"map<string,array<{schema}>>"
    wrapped = _wrap_in_envelope(col("document_text"))
    parsed = from_json(
        wrapped, f"outer {envelope_schema}, unfit string", _STRICT_JSON_OPTIONS
    )
    fallback = try_variant_get(
        try_parse_json("parsed.unfit"), "$.outer", envelope_schema
    )
    envelope = when(col("parsed.unfit").isNull(), col("parsed.outer")).otherwise(
        fallback
    )
    return (
        df.withColumn("document_text", json_text)
        .withColumn("parsed", prevent_inlining(parsed))
        .withColumn("parsed", prevent_inlining(envelope))
        .withColumn("document", prevent_inlining(_unwrap_envelope(col("parsed"))))
        .drop("parsed")
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark does not inline it into every filter."""
    return explode(array(expr))


def is_json_object() -> Column:
    """Return whether the input was exactly one JSON object."""
    return col("document").isNotNull()


def json_error_reason() -> Column:
    """Return ``bad_json`` or ``not_object`` if ``document`` is null, otherwise null."""
    parsed = try_parse_json(_wrap_in_envelope(col("document_text")))
    envelope_array = array(
        try_variant_get(parsed, "$.outer", "map<string,array<variant>>")
    )
    is_valid_json = exists(
        envelope_array, lambda envelope: _unwrap_envelope(envelope).isNotNull()
    )
    return (
        when(is_json_object(), None)
        .when(is_valid_json, "not_object")
        .otherwise("bad_json")
    )


def value(key: str) -> Column:
    """Return a top-level field. A variant field is null only if the key is missing."""
    return col("document")[key]


def extract_field(key: str, data_type: str = "string") -> Column:
    """Cast a top-level field to ``data_type``; null if it is missing, null or cannot be cast."""
    return value(key).try_cast(data_type)


def json_type(variant: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_map = map_from_arrays(
        lit(list(_JSON_TYPES_BY_FIRST_CHAR)),
        lit(list(_JSON_TYPES_BY_FIRST_CHAR.values())),
    )
    type_name = type_map[substring(to_json(variant), 1, 1)]
    return when(variant.isNotNull(), coalesce(type_name, lit("number")))


def extract_string(path: str) -> Column:
    """Return the string at a dotted path in a variant ``document``, or null for other types."""
    field = try_variant_get("document", f"$.{path}", "variant")
    return when(json_type(field) == "string", field.cast("string"))


def to_json_with_field(key: str, field_value: Column) -> Column:
    """Serialize the document as single-line JSON with the top-level ``key`` set to ``field_value``.

    The key must be declared as a variant. It is appended to the original JSON text, which is
    reserialized only if it already contains the key.
    """
    original = col("document_text")
    other_fields = map_filter(
        from_json(original, JSON_OBJECT_SCHEMA), lambda name, _: name != key
    )
    # In valid JSON, line breaks and tabs occur only between tokens.
    single_line = trim(regexp_replace(original, r"[\t\r\n]", ""))
    base_json = coalesce(
        when(value(key).isNotNull(), to_json(other_fields)), single_line
    )
    prefix = rtrim(substr(base_json, lit(1), length(base_json) - 1))
    separator = when(prefix == "{", "").otherwise(",")
    return concat(
        prefix, separator, substr(to_json(create_map(lit(key), field_value)), lit(2))
    )


def _wrap_in_envelope(json_text: Column) -> Column:
    """Wrap ``json_text`` in an envelope to detect trailing content, which Spark's parsers ignore.

    The two surrounding keys are random, so the input cannot close the envelope and forge another.
    """
    prefix = f'{{"outer":{{"{_OPENING_KEY}":['
    suffix = f'],"{_CLOSING_KEY}":[]}}}}'
    return concat(lit(prefix), json_text, lit(suffix))


def _unwrap_envelope(envelope: Column) -> Column:
    """Return the payload of a parsed envelope, or null unless it contains exactly one value."""
    values = envelope[_OPENING_KEY]
    is_intact = (size(envelope) == 2) & envelope[_CLOSING_KEY].isNotNull()
    return when(is_intact & (size(values) == 1), get(values, 0))
