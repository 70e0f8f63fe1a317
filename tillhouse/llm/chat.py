"""Render multi-party conversations as ChatML from each participant's perspective, using only native Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    greatest,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.arrays import running_offsets
from tillhouse.llm.documents import text_or_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_totals
from tillhouse.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# ChatML message delimiters.
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"


def render_perspectives(
    turns: DataFrame, max_turns: int = 512, max_chars: int = 1 << 20
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every role except 'system' is a participant.
    The result has ``conv_id``, ``segment``, the participant as ``assistant``, the ChatML ``text``, and:

    - ``messages``: each message's ``turn``, ``role`` and ``name``, the ``start`` and ``end`` of its content
      and closing delimiter in code points, and its loss ``mask``, which is true for assistant messages.
    - ``trained_chars``: the number of characters whose mask is true.

    Conversations that exceed ``max_turns`` or ``max_chars`` are split into segments to avoid collecting them into
    one row. Turns are never split. A segment is rendered only for its speakers, since other participants would
    have no training targets. A segment with no participants is rendered once, with a null ``assistant``.

    Turns are ordered by number with nulls last, then by role and text. Duplicate rows are kept as messages.
    A null role becomes the participant 'unknown', null text becomes empty, and rows with a null ``conv_id`` form
    one conversation. To prevent message injection, pipes are stripped from delimiters inside a text, and rendered
    names have everything except letters, digits, '.' and '-' replaced with '_'. Empty input yields empty output,
    and other columns are ignored.
    """
    speaker = coalesce(col("role").cast("string"), lit(UNKNOWN_SPEAKER)).alias("name")
    normalized = turns.select("conv_id", "turn", speaker, text_or_empty().alias("text"))
    segments = _assign_segments(normalized, max_turns, max_chars)
    content = regexp_replace("text", r"<\|(im_start|im_end)\|>", "<$1>").alias(
        "content"
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "name", content))
    )
    dialogues = segments.groupBy("conv_id", "segment").agg(sorted_turns.alias("said"))

    participants = array_remove(array_distinct("said.name"), SYSTEM)
    perspectives = dialogues.withColumn("assistant", explode_outer(participants))
    with_headers = perspectives.select(
        "conv_id",
        "segment",
        "assistant",
        transform("said", _with_role_and_header).alias("said"),
    )
    message_texts = transform(
        "said", lambda turn: concat(turn.header, turn.content, lit(f"{CLOSING}\n"))
    )
    rendered = with_headers.withColumn("pieces", message_texts)
    messages = zip_with(
        "said",
        running_offsets(transform("pieces", lambda text: length(text))),
        _build_message,
    )
    with_spans = rendered.select(
        "conv_id",
        "segment",
        "assistant",
        array_join("pieces", "").alias("text"),
        messages.alias("messages"),
    )
    return with_spans.withColumn(
        "trained_chars",
        expr(
            "aggregate(messages, 0L, (total, m) -> total + if(m.mask, m.end - m.start, 0))"
        ),
    )


def _assign_segments(turns: DataFrame, max_turns: int, max_chars: int) -> DataFrame:
    """Add each turn's ``segment``. Only oversized conversations are sorted, using range partitioning."""
    # Each turn weighs at least budget / max_turns, so a single budget limits both turns and characters.
    weighted = turns.withColumn(
        "weight", greatest(length("text").cast("long") * max_turns, lit(max_chars))
    )
    budget = max_turns * max_chars
    totals = weighted.groupBy("conv_id").agg(F.sum("weight").alias("weight"))
    oversized_ids = materialize(totals.filter(col("weight") > budget).select("conv_id"))
    first_segment = lit(0).cast("long").alias("segment")
    if oversized_ids.isEmpty():
        return turns.select("*", first_segment)

    within_budget, oversized = (
        lookup_join(weighted, oversized_ids, ["conv_id"], how, ["conv_id"])
        for how in ("left_anti", "left_semi")
    )
    order_by = [col("turn").asc_nulls_last(), "name", "text", "copy"]
    with_totals = running_totals(
        oversized.withColumn("copy", spark_partition_id()),
        ["conv_id"],
        order_by,
        ["weight"],
    )
    segmented = with_totals.select(
        *turns.columns, expr(f"weight_before div {budget}").alias("segment")
    )
    return within_budget.select(*turns.columns, first_segment).unionByName(segmented)


def _with_role_and_header(turn: Column) -> Column:
    """Add a turn's ``role`` relative to the row's assistant, and the matching ChatML ``header`` line."""
    name = turn["name"]
    role = (
        when(name == SYSTEM, SYSTEM)
        .when(name == col("assistant"), "assistant")
        .otherwise("user")
    )
    user_label = concat(
        lit("user name="), regexp_replace(name, r"[^\p{L}\p{N}.-]", "_")
    )
    header = concat(
        lit(OPENING), when(role == "user", user_label).otherwise(role), lit("\n")
    )
    return turn.withField("role", role).withField("header", header)


def _build_message(turn: Column, offset: Column) -> Column:
    start = offset + length(turn.header)
    return struct(
        *(turn[field].alias(field) for field in ("turn", "role", "name")),
        start.alias("start"),
        (start + length(turn.content) + len(CLOSING)).alias("end"),
        (turn.role == "assistant").alias("mask"),
    )
