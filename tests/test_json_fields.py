"""Tests comparing strict JSON parsing with Python's parser. All malformed input is synthetic."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal
from tallyhouse.documents.fields import with_fields
from tests.compare import rows

FIELDS = ("viewer_sk", "vote", "cost", "vote_mode")
JSON_VALUES = [
    *"0 -0 7 -7 7.0 7.5 7e0 1E2 1e+2 1e-2 1e999 -1e999 2147483647 2147483648".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808".split(),
    *"0.005 -0.005 1.005 2.675 0.00499999999999999999 0.20000000298023224 1005e-3".split(),
    *"99999999.99 99999999.994 99999999.995 100000000 null true false [] {} [7]".split(),
    *'"7" "0.5" "" "true" "null" "NaN" "Infinity" "[x" "{}" "TV" "\\u0054V" "a\\nb"'.split(),
    '"T\\"V\\\\"',
    '"\\ud83c\\udfb8 é"',
    '{"vote": 3, "vote_mode": "TV"}',
]
INVALID_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"vote": 1}]',
    '{"vote": 1',
    '{"vote": 1,}',
    '{"vote": 1} x',
    '{"vote": 1}}',
    '{"vote": 1}]',
    '{"vote": 1}]}',
    '{"vote": 1}],"x":[',
    '{"vote": 1}],"x":[{}',
    '{"vote": 1}],"values":[{"vote": 2}',
    '{"vote": 1}],"closed":true} junk',
    '{"vote": 1},{"closed":true}]} junk',
    '{"vote": 1},',
    '{"vote": 1},{"vote": 2}',
    '{"vote": 1}{"vote": 2}',
    "{'vote': 1}",
    "{vote: 1}",
    '{"vote": 01}',
    '{"cost": NaN}',
    '{"other": NaN, "vote": 1}',
    '{"other": "\\x", "vote": 1}',
    '{"vote_mode": "a\tb"}',
    '{"vote": 1 /* note */}',
]


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _parse_expected_fields(body: str | None) -> tuple:
    try:
        document = json.loads(
            body, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return (False, None, None, None, None)

    def to_int(value, limit):
        return value if type(value) is int and -limit <= value < limit else None

    def to_price(value):
        if type(value) in (int, Decimal) and abs(value) < Decimal("99999999.995"):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    key, vote, cost, mode = map(document.get, FIELDS)
    text = mode if type(mode) is str else None
    return (True, to_int(key, 2**63), to_int(vote, 2**31), to_price(cost), text)


def _assert_matches_python_parser(spark, bodies):
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id int, body string")
    expected = [
        (doc_id, body, *_parse_expected_fields(body))
        for doc_id, body in enumerate(bodies)
    ]
    assert rows(with_fields(docs, *FIELDS)) == expected


def test_all_value_and_field_type_combinations(spark):
    _assert_matches_python_parser(
        spark, [f'{{"{f}": {value}}}' for f in FIELDS for value in JSON_VALUES]
    )


def test_body_must_be_a_single_valid_json_object(spark):
    _assert_matches_python_parser(spark, [*INVALID_BODIES, "{}", ' {"VOTE": 1}\t'])


def test_invalid_field_does_not_affect_other_fields(spark):
    rng = random.Random(0)
    names = [*FIELDS, "other", "error"]
    bodies = [
        "{"
        + ", ".join(
            f'"{name}": {rng.choice(JSON_VALUES)}' for name in rng.sample(names, 5)
        )
        + "}"
        for _ in range(2000)
    ]
    _assert_matches_python_parser(spark, bodies)


def test_all_truncations_and_single_character_deletions(spark):
    body = '{"viewer_sk": 12, "x": [1, {"y": "z"}], "vote": 7, "cost": 0.5, "vote_mode": "T\\u0056"}'
    truncations = [body[:end] for end in range(len(body) + 1)]
    deletions = [body[:index] + body[index + 1 :] for index in range(len(body))]
    _assert_matches_python_parser(spark, truncations + deletions)
