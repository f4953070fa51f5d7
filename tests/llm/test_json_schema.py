"""Test each JSON Schema keyword against valid and invalid values."""

import json

import pytest
from pyspark.sql.functions import col, parse_json

from shelfrank.llm.json_schema import conforms_to_schema
from shelfrank.storage import create_local_df

INTEGER = {"type": "integer"}
STRING = {"type": "string"}
POINT_SCHEMA = {"type": "object", "properties": {"x": INTEGER}, "required": ["x"]}

CASES = {
    "nothing": (False, [], [None, 0]),
    "integer": (INTEGER, [-3, 2.0, 1e21, 10**30], [0.5, 1e-7, "1", True]),
    "const": (
        {"const": {"b": [1], "a": None}},
        [{"a": None, "b": [1.0]}],
        [{"b": [1]}, None],
    ),
    "open range": ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, [0.5, "7"], [0, 1]),
    "multiple": ({"multipleOf": 0.1}, [0, 0.3, -7, 123456.7, "x"], [0.35, 1e-12]),
    "pattern": ({"pattern": r"^\d{2}-", "format": "date"}, ["12-x", 12], ["x12-", ""]),
    "length": ({"minLength": 2, "maxLength": 2}, ["😀é", [1]], ["😀", "abc"]),
    "item count": ({"minItems": 1, "maxItems": 2}, [[None], {}, ""], [[], [1, 2, 3]]),
    "member count": ({"minProperties": 1, "maxProperties": 1}, [{"a": 1}, []], [{}]),
    "unique": (
        {"uniqueItems": True},
        [[1, "1", True, None], 5],
        [[None, None], [{"a": 1, "b": 2}, {"b": 2, "a": 1}]],
    ),
    "tuple": (
        {"prefixItems": [STRING, INTEGER], "items": False},
        [[], ["a"], ["a", 1], {}],
        [[1], ["a", None], ["a", 1, None]],
    ),
    "contains": ({"contains": INTEGER}, [["a", 1], "a"], [[], ["a", None]]),
    "patterned members": (
        {"patternProperties": {"^n_": INTEGER}, "additionalProperties": STRING},
        [{"n_a": 1, "b": "x"}, 3],
        [{"n_a": "x"}, {"b": 1}],
    ),
    "member names": ({"propertyNames": {"maxLength": 1}}, [{"a": 1}, {}], [{"ab": 1}]),
    "all": ({"allOf": [INTEGER, {"minimum": 3}]}, [3], [2, 3.5]),
    "optional": ({"anyOf": [STRING, {"type": "null"}]}, ["null", None], [0, []]),
    "exactly one": ({"oneOf": [INTEGER, {"minimum": 3}]}, [2, 3.5], [3, 2.5]),
    "absent member": (
        {"properties": {"a": {"not": {}}}},
        [{}, {"b": 1}],
        [{"a": None}],
    ),
    "condition": (
        {"if": INTEGER, "then": {"minimum": 0}, "else": STRING},
        [1, "a"],
        [-1, 0.5],
    ),
    "definitions": (
        {
            "$defs": {"a/b": POINT_SCHEMA},
            "properties": {
                "from": {"$ref": "#/$defs/a~1b"},
                "to": {"$ref": "#/properties/from"},
            },
        },
        [{"from": {"x": 1}, "to": {"x": 2}}, {}],
        [{"from": {}}, {"to": {"x": "1"}}],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_validates_schema_keywords(spark, name):
    schema, valid, invalid = CASES[name]
    expected = {None: True} | {json.dumps(x): True for x in valid}
    expected |= {json.dumps(x): False for x in invalid}
    json_df = create_local_df(spark, zip(expected), "text string")
    assert (
        dict(
            json_df.select(
                "text", conforms_to_schema(parse_json("text"), schema)
            ).collect()
        )
        == expected
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("pointer", ["#", "other.json#/point"])
def test_rejects_recursive_or_external_ref(pointer):
    with pytest.raises(ValueError, match="must stay in its schema"):
        conforms_to_schema(col("value"), {"items": {"$ref": pointer}})
