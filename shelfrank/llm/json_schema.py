"""JSON Schema validation as column expressions over variant values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, ge, gt, le, lt, or_
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    exists,
    forall,
    get,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    rint,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from shelfrank.llm.columns import let

Schema = Mapping[str, Any] | bool

# Regexes that match the start of each type's canonical JSON text.
_TYPE_PATTERNS = {
    "string": '"',
    "number": r"-?\d",
    "boolean": "true|false",
    "null": "null",
    "array": r"\[",
    "object": r"\{",
}
# Keywords that bound a numeric value or a length, mapped to (JSON type, comparison operator).
_BOUND_KEYWORDS = {
    "minimum": ("number", ge),
    "maximum": ("number", le),
    "exclusiveMinimum": ("number", gt),
    "exclusiveMaximum": ("number", lt),
    "minLength": ("string", ge),
    "maxLength": ("string", le),
    "minItems": ("array", ge),
    "maxItems": ("array", le),
    "minProperties": ("object", ge),
    "maxProperties": ("object", le),
}
_ARRAY_KEYWORDS = {"items", "prefixItems", "contains", "uniqueItems"}
_OBJECT_KEYWORDS = {
    *"properties patternProperties additionalProperties propertyNames required".split()
}
_VALUE_KEYWORDS = {"type", "enum", "const", "pattern", "multipleOf"}
_COMPOSITION_KEYWORDS = {"$ref", "allOf", "anyOf", "oneOf", "not", "if", "then", "else"}
_ANNOTATION_KEYWORDS = set(
    """$schema $id $comment $defs definitions title description default examples format deprecated
    readOnly writeOnly""".split()
)
_SUPPORTED_KEYWORDS = (
    _BOUND_KEYWORDS.keys()
    | _ARRAY_KEYWORDS
    | _OBJECT_KEYWORDS
    | _VALUE_KEYWORDS
    | _COMPOSITION_KEYWORDS
    | _ANNOTATION_KEYWORDS
)

# Allows for floating-point rounding error, so that 0.3 is a multiple of 0.1.
_MULTIPLE_OF_TOLERANCE = 2.0**-50


def conforms_to_schema(value: Column, schema: Schema) -> Column:
    """Return whether a variant is valid against the schema. A SQL null is always valid.

    Patterns are Java regular expressions, and ``format`` is treated as an annotation only.
    Unsupported keywords and recursive or external ``$ref`` values raise an error, so that no
    constraint is silently skipped.
    """
    return _Validator(schema).meets(value, schema)


@dataclass(frozen=True)
class _JsonValue:
    """A variant and its canonical JSON text."""

    variant: Column
    text: Column

    def has_type(self, type_name: str) -> Column:
        if type_name == "integer":
            return (self.read_as("number") % 1).eqNullSafe(0)
        return self.text.rlike(rf"\A(?:{_TYPE_PATTERNS[type_name]})")

    def read_as(self, type_name: str) -> Column:
        """Cast the value to the matching Spark type, or return null if its JSON type differs."""
        spark_types = {
            "number": "double",
            "array": "array<variant>",
            "object": "map<string,variant>",
        }
        converted = try_variant_get(
            self.variant, "$", spark_types.get(type_name, type_name)
        )
        return when(self.has_type(type_name), converted)

    def amount(self, type_name: str) -> Column:
        typed_value = self.read_as(type_name)
        if type_name in ("array", "object"):
            return array_size(
                typed_value if type_name == "array" else map_keys(typed_value)
            )
        return length(typed_value) if type_name == "string" else typed_value

    def is_among(self, constants: Iterable[Any]) -> Column:
        return _any_of(
            self.text == to_json(parse_json(lit(json.dumps(x)))) for x in constants
        )


@dataclass(frozen=True)
class _Validator:
    """Builds validation checks. A check for a different JSON type is null, which counts as a pass."""

    root: Schema
    open_references: tuple[str, ...] = ()

    def meets(self, variant: Column, schema: Schema) -> Column:
        if isinstance(schema, bool):
            return variant.isNull() | lit(schema)
        if unsupported := set(schema) - _SUPPORTED_KEYWORDS:
            raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")

        def passes_all_checks(text: Column) -> Column:
            checks = [
                *self._own(_JsonValue(variant, text), schema),
                *self._combined(variant, schema),
            ]
            return text.isNull() | _all_of(checks)

        return let(to_json(variant), passes_all_checks)

    def _own(self, value: _JsonValue, schema: Mapping[str, Any]) -> Iterator[Column]:
        if types := schema.get("type"):
            yield _any_of(
                map(value.has_type, [types] if isinstance(types, str) else types)
            )
        if "enum" in schema:
            yield value.is_among(schema["enum"])
        if "const" in schema:
            yield value.is_among([schema["const"]])
        for keyword, (type_name, compare) in _BOUND_KEYWORDS.items():
            if keyword in schema:
                yield compare(value.amount(type_name), float(schema[keyword]))
        if "pattern" in schema:
            yield value.read_as("string").rlike(schema["pattern"])
        if "multipleOf" in schema:
            quotient = F.abs(value.read_as("number")) / schema["multipleOf"]
            yield F.abs(quotient - rint(quotient)) <= _MULTIPLE_OF_TOLERANCE * quotient
        if schema.keys() & _ARRAY_KEYWORDS:
            yield let(
                value.read_as("array"), lambda arr: _all_of(self._of_items(arr, schema))
            )
        if schema.keys() & _OBJECT_KEYWORDS:
            yield let(
                value.read_as("object"),
                lambda obj: _all_of(self._of_members(obj, schema)),
            )

    def _combined(self, variant: Column, schema: Mapping[str, Any]) -> Iterator[Column]:
        def is_valid(subschema: Schema) -> Column:
            return self.meets(variant, subschema)

        if "$ref" in schema:
            yield self._referenced(variant, schema["$ref"])
        yield from map(is_valid, schema.get("allOf", ()))
        if "anyOf" in schema:
            yield _any_of(map(is_valid, schema["anyOf"]))
        if "oneOf" in schema:
            yield sum(
                (is_valid(subschema).cast("int") for subschema in schema["oneOf"]),
                lit(0),
            ) == 1
        if "not" in schema:
            yield ~is_valid(schema["not"])
        if "if" in schema:
            then_check, else_check = (
                is_valid(schema.get(branch, True)) for branch in ("then", "else")
            )
            yield when(is_valid(schema["if"]), then_check).otherwise(else_check)

    def _referenced(self, variant: Column, pointer: str) -> Column:
        base, *segments = unquote(pointer).split("/")
        if base != "#" or pointer in self.open_references:
            raise ValueError(
                f"$ref must stay in its schema and not lead to itself: {pointer}"
            )
        target = self.root
        for segment in segments:
            key = segment.replace("~1", "/").replace("~0", "~")
            target = target[key if isinstance(target, Mapping) else int(key)]
        nested_validator = replace(
            self, open_references=(*self.open_references, pointer)
        )
        return nested_validator.meets(variant, target)

    def _of_items(self, items: Column, schema: Mapping[str, Any]) -> Iterator[Column]:
        prefix_schemas = schema.get("prefixItems", ())
        for index, subschema in enumerate(prefix_schemas):
            yield self.meets(get(items, index), subschema)
        if "items" in schema:
            remaining = F.slice(items, len(prefix_schemas) + 1, array_size(items))
            yield forall(remaining, lambda item: self.meets(item, schema["items"]))
        if "contains" in schema:
            yield exists(items, lambda item: self.meets(item, schema["contains"]))
        if schema.get("uniqueItems"):
            distinct = array_distinct(transform(items, lambda item: to_json(item)))
            yield array_size(distinct) == array_size(items)

    def _of_members(
        self, members: Column, schema: Mapping[str, Any]
    ) -> Iterator[Column]:
        properties = schema.get("properties", {})
        pattern_properties = schema.get("patternProperties", {})
        for name in schema.get("required", ()):
            yield map_contains_key(members, name)
        for name, subschema in properties.items():
            yield self.meets(try_element_at(members, lit(name)), subschema)

        def iter_property_checks(name: Column) -> Iterator[Column]:
            for pattern, subschema in pattern_properties.items():
                yield ~name.rlike(pattern) | self.meets(members[name], subschema)
            if "additionalProperties" in schema:
                is_declared = _any_of(
                    [name.isin(list(properties)), *map(name.rlike, pattern_properties)]
                )
                yield is_declared | self.meets(
                    members[name], schema["additionalProperties"]
                )
            if "propertyNames" in schema:
                yield self.meets(name.cast("variant"), schema["propertyNames"])

        yield forall(
            map_keys(members), lambda name: _all_of(iter_property_checks(name))
        )


def _all_of(checks: Iterable[Column]) -> Column:
    return coalesce(reduce(and_, checks, lit(True)), lit(True))


def _any_of(checks: Iterable[Column]) -> Column:
    return reduce(or_, checks, lit(False))
