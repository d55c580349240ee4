"""Tests for decoding raw customer, product and supplier request bodies. All data is synthetic."""

import json
import random

import pytest

from tests.serial_bodies import BODY_FIELDS, decode_body
from tests.support import assert_same_rows, collect_dicts, create_df
from tillbook.operators.request_bodies import decode_request_bodies
from tillbook.plans.changes import AUDIT_LOG

JSON_STRINGS = ['"a"', '" \\u00e9\\n"', '""', '"7"']
JSON_NUMBERS = [
    "0",
    "-0.0",
    "3.0",
    "1e2",
    "12.3455",
    "9223372036854775807",
    "9223372036854775808",
]
OTHER_JSON_VALUES = ["null", "true", "[]", '["a"]', "{}", '{"name": 1}', "1e400"]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "{",
    "{} {}",
    "{'name': 1}",
    '{"name": 1,}',
]


def test_decoded_bodies_match_reference_decoder(spark):
    rng = random.Random(1)

    def generate_body(entity: str) -> str:
        names = [
            name
            for name in [*BODY_FIELDS[entity], "name", "Sku"]
            if rng.random() < 0.85
        ]
        typed_pools = [
            (
                JSON_NUMBERS
                if name in ("city", "categoryId", "unitPrice")
                else JSON_STRINGS
            )
            for name in names
        ]
        values = [
            rng.choice(pool * 12 + JSON_STRINGS + JSON_NUMBERS + OTHER_JSON_VALUES)
            for pool in typed_pools
        ]
        return "{" + ", ".join(map('"{}": {}'.format, names, values)) + "}"

    request_types = [
        (entity, verb)
        for entity in BODY_FIELDS
        for verb in ("create", "update", "delete")
    ]
    rows = [
        (*request_type, body)
        for request_type in request_types
        for body in MALFORMED_BODIES
    ]
    rows += [
        (entity, verb, generate_body(entity)) for entity, verb in request_types * 200
    ]
    schema = "seq long, entity string, verb string, body string"
    raw_df = create_df(spark, schema, [(seq, *row) for seq, row in enumerate(rows)])
    decoded = collect_dicts(decode_request_bodies(raw_df).drop("body"))
    assert_same_rows(decoded, list(map(decode_body, collect_dicts(raw_df))))
