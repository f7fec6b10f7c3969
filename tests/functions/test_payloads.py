from pyspark.sql.functions import from_json
from pyspark.sql.types import VariantType

from forgelake.functions.payloads import default_if_missing, parse_json_object
from forgelake.sources.schemas import BIGINT, build_struct

RECORD_SCHEMA = build_struct(id=BIGINT)


def test_parsing_tolerates_key_order_whitespace_escapes_and_extra_keys(evaluate):
    payloads = [
        '{"id":7}',
        ' {\n"x": {"id": 1}, "id" : 7 }\n',
        '{"\\u0069d": 7, "damage": "none"}',
    ]
    assert evaluate(
        parse_json_object("a", RECORD_SCHEMA), "a string", payloads
    ) == dict.fromkeys(payloads, (7,))


def test_empty_object_parses_to_struct_with_null_fields(evaluate):
    assert evaluate(parse_json_object("a", RECORD_SCHEMA), "a string", ["{}"]) == {
        "{}": (None,)
    }


def test_malformed_or_non_object_json_parses_to_null(evaluate):
    # Synthetic payloads, intentionally invalid.
    payloads = [
        *[
            '{"id": 7',
            '{"id": 7, "x": [{"y": 1}',
            '{"id": 7} tail',
            '{"id": 7}, {"id": 8}',
        ],
        *["{'id': 7}", '{"id": 7,}', '{"id": 7, "x": NaN}', '[{"id": 7}]'],
        *[
            '{"id": 7}],"x":[1',
            '{"id": 7}],"complete":true} <html>',
            '{"id": 7},{"_seal":0}] x',
        ],
        *["[]", "null", "7", '"text"', "<html></html>", " ", "", None],
    ]
    assert evaluate(
        parse_json_object("a", RECORD_SCHEMA), "a string", payloads
    ) == dict.fromkeys(payloads)


def test_default_applies_to_missing_key_but_not_explicit_null(evaluate):
    field = from_json("a", build_struct(n=VariantType()))["n"]
    expected = {'{"n": 3}': 3, "{}": 0, '{"x": {"n": 3}}': 0, '{"n": null}': None}
    assert (
        evaluate(default_if_missing(field, "int", 0), "a string", expected) == expected
    )
