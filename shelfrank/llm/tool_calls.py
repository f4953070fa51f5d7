"""Convert chat logs with tool calls to ordered, validated, canonical JSON without UDFs.

A log has rows of (conv_id, turn, role, text). An assistant's text may contain any number of
``<tool_call>{"id": ..., "name": ..., "arguments": {...}, "depends_on": [...]}</tool_call>``,
and the text of role ``tool`` is ``{"tool_call_id": ..., "content": ...}``. Logs record results in
arrival order; a training example needs each result after its call, and each call after the
results that it depends on.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    inline_outer,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfrank.llm.columns import indices, let, named_struct, text_or_empty_string
from shelfrank.llm.json_schema import Schema, conforms_to_schema
from shelfrank.operators.skew import skew_aware_join
from shelfrank.operators.windows import with_rank
from shelfrank.storage import store

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_EVENT_FIELDS = {
    "kind": "string",
    "call_id": "string",
    "name": "string",
    "body": "string",
    "fault": "string",
    "wave": "int",
    "place": "int",
    "earlier_calls": "array<string>",
}
_JOIN_KEYS = ["link", "rank"]


@dataclass(frozen=True)
class ToolCallFormatter:
    """Parse, validate and order the messages of a chat log.

    ``tools`` maps each tool's name to the JSON Schema of its arguments.
    """

    tools: Mapping[str, Schema]

    def messages(self, log_df: DataFrame) -> DataFrame:
        """Return (conv_id, position, turn, role, kind, call_id, status, message) for each message.

        ``kind`` is text, call or result, and ``position`` is the 0-based index in the conversation.
        A turn's text comes first. Its calls follow by topological level, each level with its
        results, so that a call comes after its dependencies. ``message`` is compact JSON with
        sorted keys and no null fields.

        Invalid messages are kept. ``status`` is ok, or the first that applies of: malformed, cycle,
        unknown_tool, invalid_arguments, unknown_dependency (not called in this or an earlier
        turn), duplicate_id, no_result and no_call. The n-th call of an id matches its n-th result.

        Null text is treated as empty, a null role is omitted from the JSON, null turns sort first,
        and rows with a null ``conv_id`` form one conversation. Duplicate rows produce duplicate
        messages, and ties in ``turn`` are broken by content. Other columns are ignored, and an
        empty log returns no rows.
        """
        events_df = store(self._events(log_df), "chat-events")
        events_df = events_df.withColumn("link", struct("conv_id", "call_id"))
        texts_df = events_df.filter("kind = 'text'").selectExpr("*", "turn AS anchor")
        combined_df = texts_df.unionByName(
            _join_calls_and_results(events_df), allowMissingColumns=True
        )
        messages_df = combined_df.select(
            "conv_id",
            "turn",
            "role",
            "kind",
            "call_id",
            coalesce("fault", lit("ok")).alias("status"),
            _canonical_json().alias("message"),
            struct("anchor", "wave", "kind", "place").alias("order"),
        )
        order_by = ["order", "message", "turn", "status"]
        ranked_df = with_rank(
            store(messages_df, "chat-messages"), ["conv_id"], order_by
        )
        return ranked_df.selectExpr(
            "conv_id",
            "rank - 1 AS position",
            "* EXCEPT (conv_id, order, rank, group_size)",
        )

    def _events(self, log_df: DataFrame) -> DataFrame:
        text, role = text_or_empty_string(), col("role")
        events = (
            when(role == "tool", array(_parse_result_event(text)))
            .when(
                (role == "assistant") & text.contains("<tool_call>"),
                self._call_events(text),
            )
            .otherwise(array(_build_event(kind=lit("text"), body=text)))
        )
        return log_df.select("conv_id", "turn", "role", inline_outer(events))

    def _call_events(self, text: Column) -> Column:
        """Parse an assistant message into an optional text event followed by its call events."""

        def build_call_events(
            calls: Column, dependency_ids: Column, levels: Column
        ) -> Column:
            def build_call_event(call: Column, index: Column) -> Column:
                error = when(call["malformed"], "malformed").when(
                    levels[index].isNull(), "cycle"
                )
                cross_turn_deps = F.filter(
                    call["needs"],
                    lambda dep_id: ~array_contains(dependency_ids, dep_id),
                )
                return _build_event(
                    kind=lit("call"),
                    call_id=call["id"],
                    name=call["name"],
                    body=call["body"],
                    fault=error.otherwise(call["fault"]),
                    wave=coalesce(levels[index], size(calls)),
                    place=index,
                    earlier_calls=cross_turn_deps,
                )

            return transform(calls, build_call_event)

        def resolve_dependencies(calls: Column) -> Column:
            def assign_levels(dependency_ids: Column) -> Column:
                return let(
                    _topological_levels(calls, dependency_ids),
                    lambda levels: build_call_events(calls, dependency_ids, levels),
                )

            return let(
                array_intersect(calls["id"], flatten(calls["needs"])), assign_levels
            )

        plain_text = btrim(regexp_replace(text, _TOOL_CALL_PATTERN, ""), lit(" \t\r\n"))
        text_events = F.filter(
            array(_build_event(kind=lit("text"), body=plain_text)),
            lambda e: e["body"] != "",
        )
        parsed_calls = transform(
            regexp_extract_all(text, lit(_TOOL_CALL_PATTERN), 1),
            lambda x: self._call(x),
        )
        return concat(text_events, let(parsed_calls, resolve_dependencies))

    def _call(self, raw_json: Column) -> Column:
        """Parse and validate a tool call. Arguments may be an object or a JSON-encoded object."""

        def build_call_struct(call: Column, arguments: Column) -> Column:
            call_id = _get_variant_field(call, "id")
            name = _get_variant_field(call, "name")
            is_malformed = call_id.isNull() | name.isNull() | arguments.isNull()
            error = lit("unknown_tool")
            for tool, schema in self.tools.items():
                schema_error = when(
                    ~conforms_to_schema(arguments, schema), "invalid_arguments"
                )
                error = when(name == tool, schema_error).otherwise(error)
            dependencies = array_compact(
                _get_variant_field(call, "depends_on", "array<string>")
            )
            return named_struct(
                id=call_id,
                name=name,
                body=when(is_malformed, raw_json).otherwise(to_json(arguments)),
                needs=coalesce(dependencies, array()),
                malformed=is_malformed,
                fault=error,
            )

        def parse_call(call: Column) -> Column:
            arguments_json = coalesce(_get_variant_field(call, "arguments"), lit("{}"))
            return let(
                try_parse_json(arguments_json),
                lambda arguments: build_call_struct(call, arguments),
            )

        return let(try_parse_json(raw_json), parse_call)


def conversations_to_json(
    messages_df: DataFrame, messages_per_part: int = 1_000
) -> DataFrame:
    """Aggregate messages into JSON arrays, splitting long conversations into parts.

    The output columns are (conv_id, part, is_valid, json).
    """
    sorted_messages = "sort_array(collect_list(struct(position, message))).message"
    return messages_df.groupBy(
        "conv_id", expr(f"position DIV {messages_per_part} AS part")
    ).agg(
        expr("bool_and(status = 'ok') AS is_valid"),
        expr(f"concat('[', array_join({sorted_messages}, ','), ']') AS json"),
    )


def _build_event(**values: Column) -> Column:
    fields = {
        name: values.get(name, lit(None)).cast(dtype)
        for name, dtype in _EVENT_FIELDS.items()
    }
    return named_struct(**fields)


def _get_variant_field(value: Column, name: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{name}", data_type)


def _parse_result_event(text: Column) -> Column:
    def build_result_event(result: Column) -> Column:
        call_id = _get_variant_field(result, "tool_call_id")
        content = to_json(_get_variant_field(result, "content", "variant"))
        return _build_event(
            kind=lit("result"),
            call_id=call_id,
            body=when(call_id.isNull(), text).otherwise(content),
            fault=when(call_id.isNull(), "malformed"),
        )

    return let(try_parse_json(text), build_result_event)


def _topological_levels(calls: Column, dependency_ids: Column) -> Column:
    """Compute the topological level of each call in a turn using Kahn's algorithm.

    The level is null for calls in or downstream of a cycle. ``dependency_ids`` holds the turn's
    call ids that its calls depend on. Each additional level resolves at least one of them, which
    bounds the number of iterations; independent calls need none.
    """

    def build_node(call_id: Column, pending_deps: Column, level: Column) -> Column:
        return let(
            pending_deps,
            lambda deps: named_struct(
                id=call_id, needs=deps, wave=when(size(deps) == 0, level)
            ),
        )

    def process_level(nodes: Column, level: Column) -> Column:
        def remove_resolved_deps(resolved_ids: Column) -> Column:
            def update_node(node: Column) -> Column:
                updated = build_node(
                    node["id"], array_except(node["needs"], resolved_ids), level + 1
                )
                return when(node["wave"].isNull(), updated).otherwise(node)

            return when(
                size(resolved_ids) > 0, transform(nodes, update_node)
            ).otherwise(nodes)

        return let(
            F.filter(nodes, lambda node: node["wave"] == level)["id"],
            remove_resolved_deps,
        )

    def init_node(call: Column) -> Column:
        same_turn_deps = F.filter(
            call["needs"], lambda dep_id: array_contains(dependency_ids, dep_id)
        )
        return build_node(call["id"], same_turn_deps, lit(0))

    return aggregate(
        indices(size(dependency_ids)), transform(calls, init_node), process_level
    )["wave"]


def _join_calls_and_results(events_df: DataFrame) -> DataFrame:
    """Match calls to results, set their final error codes and anchor results to their call's turn.

    Ranking the occurrences of each id keeps the join keys unique even when a log reuses ids.
    """
    order_by = ["turn", "place", "body", "name", "fault", "wave", "earlier_calls"]
    call_events_df = events_df.filter("kind = 'call'")
    calls_df = store(with_rank(call_events_df, ["link"], order_by), "chat-calls")
    results_df = with_rank(events_df.filter("kind = 'result'"), ["link"], order_by)
    calls_df = calls_df.join(
        _find_unmet_dependencies(calls_df).hint("shuffle_hash"), _JOIN_KEYS, "left"
    )

    def prepare_join_side(df: DataFrame, alias: str, sign: int) -> DataFrame:
        # Rows with a null id get ranks of opposite sign on the two sides, so they never match.
        rank = col("rank") * when(isnull("call_id"), sign).otherwise(1)
        return df.select("link", rank.alias("rank"), struct("*").alias(alias))

    build_side_df = prepare_join_side(results_df, "result", -1).hint("shuffle_hash")
    joined_df = prepare_join_side(calls_df, "call", 1).join(
        build_side_df, _JOIN_KEYS, "full"
    )
    call_error_sql = """CASE WHEN call.is_unmet THEN 'unknown_dependency'
                         WHEN rank > 1 THEN 'duplicate_id'
                         WHEN result IS NULL THEN 'no_result' END"""
    format_fields = "{0}.turn, {0}.role, {0}.kind, {0}.body, nvl({0}.fault, {1})".format
    stack_args = f"""{format_fields("call", call_error_sql)}, {format_fields("result", "if(call IS NULL, 'no_call', NULL)")}"""
    return joined_df.selectExpr(
        "link.*",
        "call.name",
        "call.place",
        "nvl(call.wave, 2147483647) AS wave",
        "if(call IS NULL, result.turn, call.turn) AS anchor",
        f"stack(2, {stack_args}) AS (turn, role, kind, body, fault)",
    ).filter("kind IS NOT NULL")


def _find_unmet_dependencies(calls_df: DataFrame) -> DataFrame:
    """Return the calls that depend on an id not called in the same or an earlier turn."""
    first_calls_df = calls_df.filter("rank = 1").selectExpr(
        "link AS needed", "struct(turn) AS first"
    )
    deps_df = calls_df.selectExpr(
        *_JOIN_KEYS, "turn", "conv_id", "explode(earlier_calls) AS call_id"
    )
    deps_df = deps_df.withColumn("needed", struct("conv_id", "call_id"))
    unmet_df = skew_aware_join(deps_df, first_calls_df, ["needed"]).filter(
        "first IS NULL OR first >= struct(turn)"
    )
    return unmet_df.selectExpr(*_JOIN_KEYS, "true AS is_unmet").distinct()


def _canonical_json() -> Column:
    """Serialize an event as canonical JSON, relying on variants to sort object keys.

    Malformed calls and results keep their raw text as content.
    """
    is_raw = expr("kind = 'text' OR fault <=> 'malformed'")
    is_call = ~is_raw & (col("kind") == "call")
    value = when(is_raw, col("body").cast("variant")).otherwise(try_parse_json("body"))
    message = named_struct(
        arguments=when(is_call, value),
        content=when(~is_call, value),
        name=col("name"),
        role=col("role"),
        tool_call_id=col("call_id"),
    )
    return to_json(message, {"ignoreNullFields": "true"})
