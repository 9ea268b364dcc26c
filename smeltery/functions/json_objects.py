"""Strict parsing of text that should contain exactly one JSON object."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_SENTINEL_FIELD = "_seal"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def _parse_strict(text: Column, object_type: str, sealed_by: Column) -> Column:
    """Parse ``text`` as a single JSON object, returning null for anything else.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array and followed by a sentinel holding the hash of ``sealed_by``, the raw
    line. The sentinel is the second element only if the text was exactly one complete value.
    """
    checksum = F.xxhash64(sealed_by).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
    valid = F.filter(
        F.array(parsed), lambda values: F.get(values, 1)[_SENTINEL_FIELD] == checksum
    )
    return F.get(F.get(valid, 0), 0)


def object_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Extract each field's ``json_type`` and string ``value``; null unless ``text`` is one object.

    This distinguishes ``7`` from ``"7"`` and ``7.0``. A missing field has the type ``null``. Names
    are case-sensitive, duplicate names use the last occurrence, and other fields are only checked
    for syntax. The text is parsed between two sentinels, which keep their positions only if it is
    a single value. An error inside a field would silently null that field, so it is detected
    through the corrupt record column.
    """
    marked_names = {name: _STRING_MARKER + name for name in field_names}
    checksum = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), checksum, F.lit('"}'))
    wrapped = F.format_string(
        '{"values":[%s,%s,%s]}', sentinel, _mark_strings(text), sentinel
    )
    fields_ddl = ", ".join(
        f"`{name}`: string" for name in (*marked_names.values(), _SENTINEL_FIELD)
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    parsed = F.from_json(
        wrapped, f"values array<struct<{fields_ddl}>>, fault string", options
    )

    def to_typed_value(value: Column) -> Column:
        unmarked = F.when(
            value.startswith(_STRING_MARKER), _strip_marker(value)
        ).otherwise(value)
        return F.struct(
            _infer_json_type(value).alias("json_type"), unmarked.alias("value")
        )

    def extract_fields(wrapper: Column) -> Column:
        before, payload, after = (F.get(wrapper["values"], i) for i in range(3))
        is_valid = (
            wrapper["fault"].isNull()
            & (before[_SENTINEL_FIELD] == checksum)
            & (after[_SENTINEL_FIELD] == checksum)
        )
        typed_fields = (
            to_typed_value(payload[key]).alias(name)
            for name, key in marked_names.items()
        )
        return F.when(is_valid & payload.isNotNull(), F.struct(*typed_fields))

    return F.transform(F.array(parsed), extract_fields)[0]


def field_types(text: Column) -> Column:
    """Return an array of top-level ``(field_name, json_type)``; null unless ``text`` is an object.

    Strings are prefixed with a marker and values are read as raw text, so the first character
    identifies each value's type. Duplicate field names are listed once per occurrence.
    """
    return F.transform(
        F.map_entries(
            _parse_strict(_mark_strings(text), "map<string, string>", sealed_by=text)
        ),
        lambda entry: F.struct(
            _strip_marker(entry["key"]).alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_type"),
        ),
    )


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate the output of :func:`field_types` by name, keeping the last occurrence."""
    reversed_fields = F.reverse(fields)
    names = reversed_fields["field_name"]
    return F.filter(
        reversed_fields,
        lambda field, i: F.array_position(names, field["field_name"]) > i,
    )


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')


def _strip_marker(marked_string: Column) -> Column:
    return F.substr(marked_string, F.lit(len(_STRING_MARKER) + 1))


def _infer_json_type(marked_value: Column) -> Column:
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
