"""Strict parsing of the data vendor's JSON response bodies.

Each body contains an array of records, either at the top level or nested under a wrapper key.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
    zip_with,
)

from marketsift.functions.numeric import is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORD = "map<string,string>"
_RECORDS = f"array<{_RECORD}>"

# Matches a JSON string, capturing its content only if it is an object key.
_STRING = r'"(?:((?:[^"\\]++|\\.)*+)"(?=\s*:)|(?:[^"\\]++|\\.)*+")'


def _parse_single_value(
    body: Column,
    schema: str,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse a body into ``[value, sentinel]``, or return null unless it is exactly one JSON value.

    ``from_json`` ignores content after the first value. To detect it, the body's own hash, which
    the body cannot contain, is appended as a sentinel and must parse as the second of two elements.
    ``sentinel_template`` wraps the hash to match the schema, and ``get_sentinel`` extracts it.
    """
    sentinel = xxhash64(body).cast("string")
    prefix, suffix = sentinel_template.split("?")
    json_array = concat(
        lit("["), body, lit(f',{prefix}"'), sentinel, lit(f'"{suffix}]')
    )

    def is_single_value(values: Column) -> Column:
        return (size(values) == 2) & (get_sentinel(get(values, 1)) == sentinel)

    return get(
        F.filter(
            F.array(from_json(json_array, f"array<{schema}>", _STRICT_JSON_OPTIONS)),
            is_single_value,
        ),
        0,
    )


def _is_object(body: Column) -> Column:
    return body.rlike(r"^\s*\{")


def is_json(body: Column) -> Column:
    """Check whether a body is exactly one valid JSON value."""
    return _parse_single_value(
        body, "string", "?", lambda sentinel: sentinel
    ).isNotNull()


def _parse_uniform_records(body: Column, wrapper_key: str | None) -> Column:
    def get_sentinel(array: Column) -> Column:
        return get(array, 0)["mark"]

    top_level = get(
        _parse_single_value(body, _RECORDS, '[{"mark":?}]', get_sentinel), 0
    )
    if wrapper_key is None:
        return top_level
    wrapped = _parse_single_value(
        body,
        f"struct<{wrapper_key}:{_RECORDS},mark:string>",
        '{"mark":?}',
        lambda obj: obj["mark"],
    )
    return when(_is_object(body), get(wrapped, 0)[wrapper_key]).otherwise(top_level)


def _parse_raw_elements(body: Column, wrapper_key: str | None) -> Column:
    top_level = from_json(body, "array<string>")
    if wrapper_key is None:
        return top_level
    wrapped = from_json(body, f"struct<{wrapper_key}:array<string>>")[wrapper_key]
    return when(_is_object(body), wrapped).otherwise(top_level)


def parse_records(body: Column, wrapper_key: str | None = None) -> Column:
    """Parse a body's record array into an array of maps, or null if there is no such array.

    Keys are case-sensitive. Strings are preserved and other values are serialized as JSON.
    Non-object elements become null and keep their position.
    """
    # A single scalar makes from_json reject the whole array, so fall back to per-element parsing.
    # A copy with string values blanked distinguishes objects from strings that look like objects.
    fallback_records = zip_with(
        _parse_raw_elements(body, wrapper_key),
        _parse_raw_elements(regexp_replace(body, _STRING, '"$1"'), wrapper_key),
        lambda raw, masked: when(_is_object(masked), from_json(raw, _RECORD)),
    )
    return coalesce(
        _parse_uniform_records(body, wrapper_key), when(is_json(body), fallback_records)
    )


def is_empty_payload(body: Column, wrapper_key: str) -> Column:
    """Check whether a valid body is JSON null or an object whose wrapper key is missing or null."""
    wrapped = from_json(body, f"struct<{wrapper_key}:string>")[wrapper_key]
    return when(_is_object(body), wrapped.isNull()).otherwise(body.rlike(r"^\s*null"))


def is_object_array(records: Column) -> Column:
    """Check whether ``parse_records`` found an array containing only objects."""
    return is_true(forall(records, isnotnull))
