"""Strict JSON parsing and JSON Schema validation as Spark expressions."""

import json
from collections.abc import Iterator, Mapping
from functools import reduce
from operator import getitem
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    left,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    rint,
    size,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

Schema = Mapping[str, Any]

_ANNOTATIONS = {
    "$comment",
    "$id",
    "$schema",
    "default",
    "deprecated",
    "description",
    "examples",
    "format",
    "title",
}
_DEFINITIONS = {"$defs", "definitions"}
_ASSERTIONS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "exclusiveMinimum",
    "exclusiveMaximum",
    "uniqueItems",
}
# Keywords that take a single subschema, and keywords that take a list of subschemas.
_SUBSCHEMA_KEYWORDS = {"additionalProperties", "items", "not"}
_COMPOSITION_KEYWORDS = {"allOf", "anyOf", "oneOf"}
# Lower- and upper-bound keywords for each JSON type.
_BOUNDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_KEYWORDS = _ANNOTATIONS.union(
    _ASSERTIONS,
    _SUBSCHEMA_KEYWORDS,
    _COMPOSITION_KEYWORDS,
    *_BOUNDS.values(),
    {"$ref", "properties"},
)
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark stops parsing after the first value, so a sentinel is appended to detect trailing content.
    """
    sentinel = xxhash64(text)
    pair = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return when(
        try_variant_get(pair, "$[1]", "long") == sentinel,
        try_variant_get(pair, "$[0]", "variant"),
    )


def violations(value: Column, schema: Schema) -> Column:
    """Return a variant's schema violations as strings like ``$.limit: maximum``. SQL null means absent and has none.

    Unsupported keywords raise ``ValueError`` instead of silently passing, as does a recursive or external ``$ref``.
    ``format`` is treated as an annotation, which is the JSON Schema default.
    """
    return _find_violations(value, _inline_refs(schema, schema), "$")


def _inline_refs(
    schema: Schema, root: Schema, ref_stack: tuple[str, ...] = ()
) -> Schema:
    """Return the schema with each ``$ref`` target inlined as an additional ``allOf`` entry."""
    if unsupported := schema.keys() - _KEYWORDS - _DEFINITIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    inlined = dict(schema)
    for keyword, value in schema.items():
        if keyword == "properties":
            inlined[keyword] = {
                name: _inline_refs(subschema, root, ref_stack)
                for name, subschema in value.items()
            }
        elif keyword in _COMPOSITION_KEYWORDS:
            inlined[keyword] = [
                _inline_refs(subschema, root, ref_stack) for subschema in value
            ]
        elif keyword in _SUBSCHEMA_KEYWORDS and isinstance(value, Mapping):
            inlined[keyword] = _inline_refs(value, root, ref_stack)
    if pointer := schema.get("$ref"):
        if pointer in ref_stack:
            raise ValueError(f"the schema reference {pointer} is recursive")
        inlined["allOf"] = [
            *inlined.get("allOf", ()),
            _inline_refs(_resolve_pointer(root, pointer), root, (*ref_stack, pointer)),
        ]
    return inlined


def _resolve_pointer(root: Schema, pointer: str) -> Schema:
    segments = (
        segment.replace("~1", "/").replace("~0", "~") for segment in pointer.split("/")
    )
    try:
        return reduce(getitem, segments, {"#": root})
    except (KeyError, TypeError):
        raise ValueError(
            f"the schema reference {pointer} names no member of the schema"
        ) from None


def _find_violations(value: Column, schema: Schema, path: str) -> Column:
    errors = [
        when(is_violated, message)
        for is_violated, message in _assertions(value, schema, path)
    ]
    error_arrays = [
        array_compact(F.array(*errors).cast("array<string>")),
        *_nested_violations(value, schema, path),
    ]
    empty = F.array().cast("array<string>")
    return when(value.isNull(), empty).otherwise(
        concat(*(coalesce(array, empty) for array in error_arrays))
    )


def _object_members(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _array_items(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _json_type(value: Column) -> Column:
    type_lookup = create_map(
        *(lit(text) for entry in _TYPE_BY_FIRST_CHARACTER.items() for text in entry)
    )
    return coalesce(
        try_element_at(type_lookup, left(to_json(value), lit(1))), lit("number")
    )


def _to_canonical_json(constant: Any) -> Column:
    return to_json(F.parse_json(lit(json.dumps(constant))))


def _count_satisfied(value: Column, schemas: list[Schema]) -> Column:
    return sum(
        (
            (size(_find_violations(value, schema, "$")) == 0).cast("int")
            for schema in schemas
        ),
        lit(0),
    )


def _additional_properties(value: Column, schema: Schema) -> Column:
    return map_values(
        map_filter(
            _object_members(value),
            lambda name, _: ~name.isin(list(schema.get("properties", ()))),
        )
    )


def _assertions(
    value: Column, schema: Schema, path: str
) -> Iterator[tuple[Column, str]]:
    """Yield a violation condition and error message for each keyword that applies directly to the value."""
    value_type = _json_type(value)
    number = when(value_type == "number", try_variant_get(value, "$", "double"))
    string = when(value_type == "string", try_variant_get(value, "$", "string"))
    if "type" in schema:
        allowed_types = (
            [schema["type"]]
            if isinstance(schema["type"], str)
            else list(schema["type"])
        )
        is_integer = coalesce(rint(number) == number, lit(False))
        yield ~(
            value_type.isin(allowed_types) | is_integer & ("integer" in allowed_types)
        ), f"{path}: type"
    if "enum" in schema:
        yield ~to_json(value).isin(
            [_to_canonical_json(choice) for choice in schema["enum"]]
        ), f"{path}: enum"
    if "const" in schema:
        yield to_json(value) != _to_canonical_json(schema["const"]), f"{path}: const"
    if "exclusiveMinimum" in schema:
        yield number <= schema["exclusiveMinimum"], f"{path}: exclusiveMinimum"
    if "exclusiveMaximum" in schema:
        yield number >= schema["exclusiveMaximum"], f"{path}: exclusiveMaximum"
    if schema.get("uniqueItems"):
        serialized_items = transform(_array_items(value), lambda item: to_json(item))
        yield array_distinct(
            serialized_items
        ) != serialized_items, f"{path}: uniqueItems"
    if "pattern" in schema:
        yield ~string.rlike(schema["pattern"]), f"{path}: pattern"
    measures = {
        "number": number,
        "string": length(string),
        "array": array_size(_array_items(value)),
    }
    for type_name, (min_keyword, max_keyword) in _BOUNDS.items():
        if min_keyword in schema:
            yield measures[type_name] < schema[min_keyword], f"{path}: {min_keyword}"
        if max_keyword in schema:
            yield measures[type_name] > schema[max_keyword], f"{path}: {max_keyword}"
    for name in schema.get("required", ()):
        yield ~map_contains_key(
            _object_members(value), name
        ), f"{path}.{name}: required"
    if schema.get("additionalProperties") is False:
        yield array_size(
            _additional_properties(value, schema)
        ) > 0, f"{path}: additionalProperties"
    if "anyOf" in schema:
        yield _count_satisfied(value, schema["anyOf"]) == 0, f"{path}: anyOf"
    if "oneOf" in schema:
        yield _count_satisfied(value, schema["oneOf"]) != 1, f"{path}: oneOf"
    if "not" in schema:
        yield _count_satisfied(value, [schema["not"]]) > 0, f"{path}: not"


def _nested_violations(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    def validate_items(items: Column, subschema: Schema, item_path: str) -> Column:
        return array_distinct(
            flatten(
                transform(
                    items, lambda item: _find_violations(item, subschema, item_path)
                )
            )
        )

    for subschema in schema.get("allOf", ()):
        yield _find_violations(value, subschema, path)
    for name, subschema in schema.get("properties", {}).items():
        yield _find_violations(
            try_element_at(_object_members(value), lit(name)),
            subschema,
            f"{path}.{name}",
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_items(
            _additional_properties(value, schema),
            schema["additionalProperties"],
            f"{path}.*",
        )
    if "items" in schema:
        yield validate_items(_array_items(value), schema["items"], f"{path}[*]")
