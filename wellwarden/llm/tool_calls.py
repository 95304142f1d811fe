"""Convert chat logs with tool calls to canonical JSON transcripts using only native Spark expressions.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls`` and
``tool_call_id``. Each call has an ``id``, a tool ``name``, its ``arguments`` as JSON text, and may list the ids it
``depends_on``. A result is a message with the role ``tool`` or a ``tool_call_id``, and may be logged at any turn.

Invalid calls and results are kept, with their validation errors listed in ``problems``:

- ``missing_id``, ``duplicate_call``, ``no_result``: the call has no id, a duplicate id, or no matching result.
- ``no_call``, ``duplicate_result``: the result matches no call in its conversation, or another result has its call id.
- ``dependency_cycle``: the call is part of, or depends on, a cycle among the calls in its message.
- ``unmet_dependency``: the call depends on an id that is not called in the same message or an earlier turn.
- ``unknown_tool``, ``malformed_arguments``, or a violation of the tool's schema, such as ``$.limit: type``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wellwarden.functions.columns import pushdown_barrier, named_struct
from wellwarden.llm.json_schema import Schema, parse_json, violations
from wellwarden.operators.hot_keys import join_per_key, salted_join, compute_salt_counts
from wellwarden.operators.ranking import with_global_position
from wellwarden.session import get_shuffle_partitions
from wellwarden.sources.scratch import materialize

CALL_FIELDS = {
    "id": "string",
    "name": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}


def link_tool_calls(log: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result: ``conv_id``, ``order``, ``kind``, ``problems`` and ``json``.

    Sorting a conversation by ``order`` gives its messages by turn, each followed by its calls in dependency order,
    and each call by its results. Null turns sort last, and ties within a turn are broken by content hash. Calls in
    a cycle come last in their message; a result without a matching call stays at its own turn.

    The JSON is canonical: sorted keys, no whitespace and no null fields. Malformed arguments are kept as a string.
    A message with calls and null text has no row of its own. Rows with a null ``conv_id`` form one conversation,
    duplicate rows are preserved, other columns are ignored, and an empty log returns an empty result.
    """
    calls = _extract_calls(_normalize_messages(log))
    messages = _normalize_messages(log).withColumn("place", _place(lit(0)))
    results = messages.filter("is_result").withColumn(
        "link", _call_join_key(col("tool_call_id"))
    )
    call_index, salt_counts = _build_call_index(calls, results)

    def join_call_index(df: DataFrame) -> DataFrame:
        return salted_join(
            df, call_index, "link", "left", salt_counts, strategy="shuffle_hash"
        )

    chat_messages = messages.filter("is_spoken")
    chat_messages = _build_entries(
        chat_messages,
        "message",
        col("place"),
        [],
        content=col("text"),
        role=col("role"),
    )
    return chat_messages.unionByName(
        _call_entries(join_call_index(calls), tools)
    ).unionByName(_result_entries(join_call_index(results)))


def format_transcripts(
    log: DataFrame, tools: Mapping[str, Schema], max_entries: int = 2000
) -> DataFrame:
    """Format each conversation from ``link_tool_calls`` as a JSON ``transcript``, ``{"messages":[...]}``.

    Conversations with more than ``max_entries`` entries are split across rows with a zero-based ``part``, so no task
    collects an unbounded conversation. Each row also has entry, call and result counts and their ``problems``.
    """
    entries = link_tool_calls(log, tools).withColumn(
        "conversation", to_json(struct("conv_id"))
    )
    entries_per_message = size("calls") + (col("is_spoken") | col("is_result")).cast(
        "int"
    )
    by_conversation = _normalize_messages(log).groupBy(
        to_json(struct("conv_id")).alias("conversation")
    )
    overlong = by_conversation.agg(
        (F.sum(entries_per_message) > max_entries).alias("overlong")
    ).filter("overlong")
    if overlong.isEmpty():
        entries_with_part = entries.withColumn("part", lit(0).cast("long"))
    else:
        entries_with_part = _assign_part_numbers(
            join_per_key(entries, overlong, "conversation", "left"), max_entries
        )

    sorted_json = sort_array(collect_list(struct("order", "json")))["json"]
    return entries_with_part.groupBy("conv_id", "part").agg(
        count("*").alias("n_entries"),
        count_if(col("kind") == "call").alias("n_calls"),
        count_if(col("kind") == "result").alias("n_results"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "transcript"
        ),
    )


def _normalize_messages(log: DataFrame) -> DataFrame:
    """Normalize the log to a fixed schema and add a ``content`` hash for each message."""
    calls = array().cast("array<struct<id: string>>")
    if "tool_calls" in log.columns:
        calls = coalesce(array_compact("tool_calls"), array())
    input_fields = log.select(calls).schema[0].dataType.elementType.names

    def normalize_call(call: Column) -> Column:
        fields = {
            name: call[name] if name in input_fields else lit(None)
            for name in CALL_FIELDS
        }
        return named_struct(
            **{name: value.cast(CALL_FIELDS[name]) for name, value in fields.items()}
        )

    tool_call_id = (
        col("tool_call_id") if "tool_call_id" in log.columns else lit(None)
    ).cast("string")
    calls = transform(calls, normalize_call)
    normalized = log.select(
        "conv_id",
        "turn",
        "role",
        "text",
        calls.alias("calls"),
        tool_call_id.alias("tool_call_id"),
    )
    is_result = col("role").eqNullSafe("tool") | isnotnull("tool_call_id")
    return normalized.withColumns(
        {
            "is_result": is_result,
            "is_spoken": ~is_result & (isnotnull("text") | (size("calls") == 0)),
            "content": xxhash64("role", "text", "calls", "tool_call_id"),
        }
    )


def _place(step: Column) -> Column:
    """Build the sort key within a conversation. ``step`` is 0 for a message and starts at 1 for its calls."""
    return named_struct(
        unnumbered=isnull("turn"), turn=col("turn"), content=col("content"), step=step
    )


def _call_join_key(call_id: Column) -> Column:
    """Build a join key from the conversation id and call id; null if the call id is null."""
    return when(
        call_id.isNotNull(), to_json(array(col("conv_id").cast("string"), call_id))
    )


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per call, positioned after its dependencies in the same message."""
    exploded_calls = posexplode(_topological_sort("calls")).alias("index", "call")
    calls = messages.select(
        "conv_id", "turn", "content", col("calls.id").alias("ids"), exploded_calls
    )
    return calls.select(
        "conv_id",
        "call.*",
        _call_join_key(col("call.id")).alias("link"),
        _place(col("index") + 1).alias("place"),
        array_except(array_compact("call.depends_on"), "ids").alias("needs_earlier"),
    )


def _topological_sort(calls_col: str) -> Column:
    """Sort calls with Kahn's algorithm, keeping input order per level. Unresolved calls go last, marked ``cyclic``."""

    def schedule_ready_calls(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], acc["waiting"]["id"]), lit(False)
            )

        ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        waiting = F.filter(acc["waiting"], is_blocked)
        updated = named_struct(
            placed=concat(acc["placed"], ready), waiting=waiting, moving=size(ready) > 0
        )
        return when(acc["moving"], updated).otherwise(acc)

    def finish(acc: Column) -> Column:
        all_calls = concat(acc["placed"], acc["waiting"])
        return transform(
            all_calls,
            lambda call, index: call.withField("cyclic", index >= size(acc["placed"])),
        )

    initial_state = named_struct(
        placed=F.slice(calls_col, 1, 0), waiting=col(calls_col), moving=lit(True)
    )
    return aggregate(calls_col, initial_state, schedule_ready_calls, finish)


def _build_call_index(calls: DataFrame, results: DataFrame) -> tuple[DataFrame, dict]:
    """Return an index with one row per call id (no text payloads) and the salt counts for skewed join keys."""
    spark = calls.sparkSession
    dependencies = calls.select(
        "conv_id", "place", "link", explode("needs_earlier").alias("needed")
    )
    dependencies = dependencies.select(
        "place",
        col("link").alias("dependent"),
        _call_join_key(col("needed")).alias("link"),
    )
    references = (
        calls.select("link", struct("place", "name").alias("call"))
        .unionByName(results.select("link", "is_result"), allowMissingColumns=True)
        .unionByName(dependencies.select("link"), allowMissingColumns=True)
    )
    counts = [
        count("call").alias("n_calls"),
        count("is_result").alias("n_results"),
        count("*").alias("rows"),
    ]
    call_index = materialize(
        references.dropna(subset="link")
        .groupBy("link")
        .agg(F.min("call").alias("first_call"), *counts)
    )

    top_keys = (
        call_index.select("link", "rows")
        .orderBy(desc("rows"))
        .limit(get_shuffle_partitions(spark))
        .collect()
    )
    salt_counts = compute_salt_counts(
        spark, top_keys, call_index.agg(F.sum("rows")).first()[0] or 0
    )
    call_position = col("first_call.place")
    is_met = struct(call_position["unnumbered"], call_position["turn"]) < struct(
        "place.unnumbered", "place.turn"
    )
    unmet = salted_join(
        dependencies, call_index, "link", "left", salt_counts, strategy="shuffle_hash"
    ).filter(call_position.isNull() | ~is_met)
    unmet = unmet.select(
        col("dependent").alias("link"), lit(True).alias("unmet")
    ).distinct()
    return call_index.join(unmet, "link", "left"), salt_counts


def _call_entries(calls: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    name, parsed = col("name"), col("parsed")
    flags = _problem_flags(
        missing_id=isnull("id"),
        duplicate_call=col("n_calls") > 1,
        no_result=col("n_results") == 0,
        dependency_cycle=col("cyclic"),
        unmet_dependency=col("unmet"),
        unknown_tool=name.isNull() | ~name.isin(list(tools)),
        malformed_arguments=parsed.isNull(),
    )
    schema_errors = [
        when(name == tool, violations(parsed, schema)).otherwise(array())
        for tool, schema in tools.items()
    ]
    call = named_struct(
        arguments=coalesce(parsed, col("arguments").cast("variant")),
        id=col("id"),
        name=name,
    )
    calls = calls.withColumn("parsed", pushdown_barrier(parse_json(col("arguments"))))
    return _build_entries(
        calls,
        "call",
        col("place"),
        [flags, *schema_errors],
        role=lit("assistant"),
        tool_call=call,
    )


def _result_entries(results: DataFrame) -> DataFrame:
    flags = _problem_flags(
        no_call=isnull("first_call"), duplicate_result=col("n_results") > 1
    )
    fields = {
        "content": col("text"),
        "name": col("first_call.name"),
        "tool_call_id": col("tool_call_id"),
    }
    return _build_entries(
        results,
        "result",
        coalesce("first_call.place", "place"),
        [flags],
        role=lit("tool"),
        **fields
    )


def _problem_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _build_entries(
    df: DataFrame, kind: str, anchor: Column, problems: list[Column], **fields: Column
) -> DataFrame:
    """Build transcript entries that sort at position ``anchor``, or immediately after it for results."""
    return df.select(
        "conv_id",
        named_struct(
            anchor=anchor, follows=lit(kind == "result"), turn=col("place.turn")
        ).alias("order"),
        lit(kind).alias("kind"),
        concat(array().cast("array<string>"), *problems).alias("problems"),
        to_json(
            named_struct(**dict(sorted(fields.items()))), {"ignoreNullFields": "true"}
        ).alias("json"),
    )


def _assign_part_numbers(entries: DataFrame, max_entries: int) -> DataFrame:
    """Assign each entry a ``part``, using a distributed sort to number the entries of ``overlong`` conversations."""
    ranked = with_global_position(
        entries.filter("overlong"),
        [col("conversation"), col("order"), xxhash64("json")],
    )
    start_positions = ranked.groupBy("conversation").agg(
        F.min("position").alias("start")
    )
    part = floor((col("position") - col("start")) / max_entries)
    overlong_entries = join_per_key(ranked, start_positions, "conversation").select(
        *entries.columns, part.alias("part")
    )
    return overlong_entries.unionByName(
        entries.filter(isnull("overlong")).withColumn("part", lit(0))
    )
