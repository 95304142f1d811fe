import pytest
from pyspark.sql.functions import col, to_json

from tests.comparison import assert_rows_equal
from tests.made_up import table
from wellwarden.llm.json_schema import parse_json, violations

SCHEMA = {
    "type": "object",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {"type": "string", "minLength": 2, "pattern": "^[a-z]+$"},
        "size": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["é", 2, None]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["k"]},
        },
        "notes": {"additionalProperties": {"type": "boolean"}},
    },
}

# Maps sample JSON arguments to their expected schema violations.
VIOLATION_CASES = {
    '{"name": "ab", "size": 9.0, "unit": "é", "tags": [{"k": null}], "notes": {"a": true}}': [],
    '{"name": "ab", "size": null, "unit": null, "notes": 7}': [],
    "[]": ["$: type"],
    "null": ["$: type"],
    '{"Name": "ab"}': ["$.name: required", "$: additionalProperties"],
    '{"name": null}': ["$.name: type"],
    '{"name": "A"}': ["$.name: pattern", "$.name: minLength"],
    '{"name": "ab", "size": "3"}': ["$.size: type"],
    '{"name": "ab", "size": true}': ["$.size: type"],
    '{"name": "ab", "size": 9.5, "unit": "2"}': [
        "$.size: type",
        "$.size: maximum",
        "$.unit: enum",
    ],
    '{"name": "ab", "tags": [{}, {}, 1]}': [
        "$.tags: maxItems",
        "$.tags[*].k: required",
        "$.tags[*]: type",
    ],
    '{"name": "ab", "notes": {"a": 1}}': ["$.notes.*: type"],
}

COMPOSED_SCHEMA = {
    "$defs": {"a/place": {"type": "object", "required": ["city"]}},
    "properties": {
        "from": {"$ref": "#/$defs/a~1place", "required": ["date"]},
        "to": {"anyOf": [{"$ref": "#/$defs/a~1place"}, {"type": "null"}]},
        "fare": {
            "oneOf": [
                {"type": "integer"},
                {"exclusiveMinimum": 0, "exclusiveMaximum": 2},
            ]
        },
        "seat": {
            "allOf": [{"type": "string", "format": "seat"}, {"not": {"const": "roof"}}]
        },
        "stops": {"uniqueItems": True, "items": {"$ref": "#/$defs/a~1place"}},
    },
}

COMPOSED_VIOLATION_CASES = {
    "{}": [],
    '{"from": {"city": 1, "date": 2}, "to": null, "fare": 2, "seat": "4a", "stops": []}': [],
    '{"to": {"city": 1}, "fare": 0, "stops": [{"city": 1}, {"city": "1"}]}': [],
    '{"from": {}}': ["$.from.date: required", "$.from.city: required"],
    '{"to": {}, "fare": 1}': ["$.to: anyOf", "$.fare: oneOf"],
    '{"fare": 2.5, "seat": "roof"}': ["$.fare: oneOf", "$.seat: not"],
    '{"fare": 0.5, "seat": 4}': ["$.seat: type"],
    '{"stops": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]}': [
        "$.stops: uniqueItems",
        "$.stops[*].city: required",
    ],
}

CANONICAL_JSON_CASES = {
    ' { "b" : [1.50, {"z":null, "y":"\\u0041"}],\n"a":1.0 } ': '{"a":1,"b":[1.5,{"y":"A","z":null}]}',
    **dict.fromkeys(
        [
            '{"a":1} x',
            '{"a":1}]',
            '{"a":1},2',
            '{"a":1,"a":2}',
            "{'a':1}",
            "{",
            "",
            None,
        ]
    ),
}


def make_parsed_json_df(spark, values):
    return table(spark, "text string", [[value] for value in values]).withColumn(
        "parsed", parse_json(col("text"))
    )


def test_violations_report_path_and_keyword(spark):
    assert_rows_equal(
        make_parsed_json_df(spark, VIOLATION_CASES).select(
            "text", violations(col("parsed"), SCHEMA)
        ),
        VIOLATION_CASES.items(),
    )


def test_supports_schema_composition_and_refs(spark):
    result_df = make_parsed_json_df(spark, COMPOSED_VIOLATION_CASES).select(
        "text", violations(col("parsed"), COMPOSED_SCHEMA)
    )
    assert_rows_equal(result_df, COMPOSED_VIOLATION_CASES.items())


def test_parse_json_canonicalizes_valid_input_and_returns_null_otherwise(spark):
    assert_rows_equal(
        make_parsed_json_df(spark, CANONICAL_JSON_CASES).select(
            "text", to_json("parsed")
        ),
        CANONICAL_JSON_CASES.items(),
    )


@pytest.mark.parametrize(
    ("inner", "reason"),
    [
        ({"patternProperties": {}}, "patternProperties"),
        ({"anyOf": [{"multipleOf": 2}]}, "multipleOf"),
        ({"$ref": "#"}, "recursive"),
        ({"$ref": "#/$defs/absent"}, "names no member"),
        ({"$ref": "other.json"}, "names no member"),
    ],
)
def test_rejects_unsupported_schemas(spark, inner, reason):
    with pytest.raises(ValueError, match=reason):
        violations(col("parsed"), {"properties": {"a": inner}})
