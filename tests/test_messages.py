"""Tests for payload decoding, encoding and profiling. All payloads are synthetic, many deliberately malformed."""

import json
import math

import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import at, table
from wellwarden import schemas
from wellwarden.analytics import feeds
from wellwarden.operators import cleaning, messages
from wellwarden.queries import ingestion
from wellwarden.sources.dataset import Dataset

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b'"P"',
    b'{"asset_id": "P", "temperature_c": 7',
    b'{"asset_id": "P", "temperature_c": 07}',
    b'{"asset_id": "P", "diag": {"code": 1}',
    b'{"asset_id": "P",}',
    b'{"asset_id": "P" "status": "DOWN"}',
    b'{"asset_id": "P", "status": "DO\nWN"}',
    b'{"asset_id": "P", "status": DOWN}',
    b'{"asset_id": "P", "note": "\\q"}',
    b'{"asset_id": "P"} trailing',
    b'{"asset_id": "P"}{"asset_id": "Q"}',
    b'{"asset_id": "P"},{"seal": 0}',
    b'[{"asset_id": "P"}]',
    b"{'asset_id': 'P'}",
    b'{"asset_id": "\xe9"}',
    '{"asset_id": "P"}'.encode("utf-16"),
]

# Maps each payload to its expected non-null fields.
VALID_PAYLOADS = {
    b"{}": {},
    b' {\n"status" :"DOWN", "asset_id": "P"}\n': {"asset_id": "P", "status": "DOWN"},
    b'{"Asset_ID": "P", "diag": {"asset_id": "inner"}, "pressure_kpa": -4}': {
        "pressure_kpa": -4.0
    },
    b'{"temperature_c": "7.5", "pressure_kpa": [1], "vibration_mm_s": {"x": 1}, "asset_id": "P"}': {
        "asset_id": "P"
    },
    b'{"temperature_c": NaN, "pressure_kpa": "NaN", "vibration_mm_s": "Infinity"}': {
        "temperature_c": math.nan
    },
    b'{"asset_id": 17, "status": true, "event_ts": "soon"}': {
        "asset_id": "17",
        "status": "true",
        "event_ts": "soon",
    },
    b'{"asset_id": "a}\\"\\u00e9"}': {"asset_id": 'a}"é'},
}


def make_topic_df(spark, payloads):
    return table(
        spark,
        schemas.MESSAGES,
        [(seq, at("21"), payload) for seq, payload in enumerate(payloads)],
    )


@pytest.mark.parametrize(
    "fields", [schemas.TELEMETRY.names, ["asset_id"]], ids=["all", "one"]
)
def test_malformed_payload_decodes_to_null_fields(spark, fields):
    decoded = messages.decode_with_validity(
        make_topic_df(spark, MALFORMED_PAYLOADS), fields
    ).select("payload", "readable", *fields)
    assert_rows_equal(
        decoded,
        [(payload, False, *[None] * len(fields)) for payload in MALFORMED_PAYLOADS],
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    fields = schemas.TELEMETRY.names
    decoded = messages.decode_with_validity(
        make_topic_df(spark, VALID_PAYLOADS)
    ).select("payload", "readable", *fields)
    assert_rows_equal(
        decoded,
        [
            (payload, True, *map(values.get, fields))
            for payload, values in VALID_PAYLOADS.items()
        ],
    )


def test_encoding_preserves_readings(spark, awkward):
    encoded = ingestion.encode_telemetry(spark, awkward)
    original = cleaning.null_nan_sensors(Dataset(spark, awkward).raw_readings())
    assert_rows_equal(encoded.drop("payload"), collect_rows(original), tolerance=0)
    for _, payload, *values in collect_rows(encoded):
        assert list(json.loads(payload).items()) == list(
            zip(schemas.TELEMETRY.names, values)
        )


def test_extreme_values_are_encoded_as_standard_json(spark):
    reading = (
        '"pressure_kpa":"Infinity"',
        "\x00 ",
        math.inf,
        5e-324,
        -math.inf,
        0.1 + 0.2,
        "",
        None,
        "😀",
    )
    encoded = messages.encode(table(spark, schemas.TELEMETRY, [reading]))
    assert (
        tuple(json.loads(encoded.first().payload, parse_constant=pytest.fail).values())
        == reading
    )
    assert_rows_equal(messages.decode(encoded), [reading], tolerance=0)


def test_field_profiling_handles_ambiguous_names_and_values(spark):
    payloads = [
        b'{"a": 1, "b1": "1", "c": null, "d": NaN}',
        b'{"a":-2.5e3,"b2":"x","a":"again"}',
        b'{"x\\": 5, \\"y": 5, ": 7": "true", "": {"a": 1}, "c": [1, {"b1": 2}], "d": false}',
    ]
    profile = feeds.profile_payload_fields(
        make_topic_df(spark, payloads + payloads[:1] + MALFORMED_PAYLOADS)
    )
    expected = [
        ("a", "number", 2),
        ("b1", "string", 2),
        ("c", "null", 2),
        ("d", "number", 2),
    ]
    expected += [("a", "string", 1), ("b2", "string", 1)]
    expected += [('x": 5, "y', "number", 1), (": 7", "string", 1), ("", "object", 1)]
    expected += [("c", "array", 1), ("d", "boolean", 1)]
    assert_rows_equal(profile.select("field_name", "json_type", "messages"), expected)
