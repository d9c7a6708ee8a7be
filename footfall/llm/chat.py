r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message, where each keeps its own marker::

    <turn>user<say>Hello<say>Anyone there?</turn>
    <turn>assistant<say>Yes.</turn>

Roles and texts are escaped by doubling backslashes and inserting a backslash into markers, as in
``<\/turn>``. This prevents text from being parsed as a marker and makes the format reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.running_totals import with_cumulative_size
from footfall.operators.skew import join_lookup
from footfall.runtime.scratch import materialize

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
TURNS_PER_SEGMENT = 1024

_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"
_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_MAX_SEGMENT_ID = 2**63 - 1


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` to ``conv_id, segment, part, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text
    from the trained role. Each output row has at most ``turns_per_segment`` turns. Concatenating a
    conversation's rows in ``segment, part`` order gives the same text regardless of that limit. If
    a row continues the previous row's message, the extra ``open_role`` column holds its role.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, duplicate rows are kept, and rows with a null ``conv_id`` form a single
    conversation. Turns are never split, so a row's text must stay below Spark's 2 GB value limit.
    """
    return format_segments(assign_segments(turns_df, turns_per_segment), trained_role)


def assign_segments(
    turns_df: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return ``conv_id, segment, part`` for each turn, with the turn itself in the ``row`` struct.

    A segment is a range of ``turns_per_segment`` turn numbers. It is split into multiple parts only
    if duplicate or null turn numbers push its row count over that limit.
    """
    segment = F.coalesce(
        F.floor(F.col("turn") / turns_per_segment), F.lit(_MAX_SEGMENT_ID)
    )
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_struct = F.struct("turn", role, text).alias("row")
    segmented_df = turns_df.select(
        "conv_id", segment.alias("segment"), F.expr("0L AS part"), turn_struct
    )
    # Use a struct as the join key: unlike plain columns, struct fields are compared null-safely.
    join_key = F.struct("conv_id", "segment").alias("key")
    sizes_df = (
        segmented_df.groupBy("conv_id", "segment").count().select(join_key, "count")
    )
    oversized_df = materialize(
        sizes_df.filter(F.col("count") > turns_per_segment), "chats"
    )
    if oversized_df.isEmpty():
        return segmented_df
    joined_df = join_lookup(
        segmented_df.select("*", join_key), oversized_df, ["key"], ["row"], "left"
    )
    parts_df = _assign_parts(joined_df.filter("count IS NOT NULL"), turns_per_segment)
    return (
        joined_df.filter("count IS NULL")
        .select(*segmented_df.columns)
        .unionByName(parts_df)
    )


def format_segments(
    df: DataFrame, trained_role: str = "assistant", unsplit: bool = False
) -> DataFrame:
    """Format the output of ``assign_segments`` as described in ``format_conversations``.

    Set ``unsplit`` if every conversation is known to have one part, to reuse the input partitioning.
    """
    if unsplit:
        df = df.selectExpr("*", "string(NULL) AS open_role", "false AS stays_open")
    else:
        df = df.unionByName(_compute_part_boundaries(df), allowMissingColumns=True)
    messages = F.col("messages")
    is_open = F.col("open_role").isNotNull()
    return (
        df.groupBy("conv_id", "segment", "part")
        .agg(
            F.sort_array(F.collect_list("row")).alias("turns"),
            F.max("open_role").alias("open_role"),
            F.max("stays_open").alias("stays_open"),
        )
        .withColumn("messages", _group_into_messages(F.col("turns")))
        .select(
            "conv_id",
            "segment",
            "part",
            _render_messages(messages, is_open, F.col("stays_open")).alias("formatted"),
            _compute_loss_spans(messages, is_open, trained_role).alias("loss_spans"),
            "open_role",
        )
    )


def parse_turns(formatted: Column, open_role: Column | str = "open_role") -> Column:
    """Parse formatted text into ``role, text`` structs. Use a null open role for complete texts."""

    def parse_message(fields: Column) -> Column:
        role = _unescape_text(fields[0]).alias("role")
        return F.transform(
            F.slice(fields, 2, F.size(fields)),
            lambda text: F.struct(role, _unescape_text(text).alias("text")),
        )

    prefixed_text = F.concat_ws(
        "", F.concat(F.lit(OPEN), _escape_text(open_role)), formatted
    )
    messages = F.array_remove(F.split(prefixed_text, CLOSE), "")
    fields = F.transform(
        messages, lambda message: F.split(F.substr(message, F.lit(len(OPEN) + 1)), SAY)
    )
    return F.flatten(F.transform(fields, parse_message))


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    texts = F.transform(
        loss_spans, lambda span: F.substr(formatted, span.start + 1, span.length)
    )
    return _unescape_text(F.array_join(texts, ""))


def _assign_parts(df: DataFrame, limit: int) -> DataFrame:
    """Rank each key's turns with a distributed sort and split them into parts of ``limit`` turns.

    Duplicate turns are collapsed into one row for the sort, so they cannot skew a partition.
    """
    counts_df = df.groupBy("key", "row").agg(F.count("*").alias("size"))
    partitioned_df = counts_df.repartitionByRange("key", "row").withColumn(
        "stretch", F.spark_partition_id()
    )
    parts_expr = f"sequence(before DIV {limit}, (before + size - 1) DIV {limit})"
    copies_expr = f"int(least(before + size, (part + 1) * {limit}) - greatest(before, part * {limit}))"
    return (
        with_cumulative_size(materialize(partitioned_df, "chats"), ["key"], ["row"])
        .selectExpr("*", f"explode({parts_expr}) AS part")
        .selectExpr(
            "key.*", "part", f"explode(array_repeat(row, {copies_expr})) AS row"
        )
    )


def _compute_part_boundaries(df: DataFrame) -> DataFrame:
    """Return the role each part continues, if any, and whether its last message carries over."""
    sort_key = F.struct("row.turn", "row.role")
    boundary_roles_df = df.groupBy("conv_id", "segment", "part").agg(
        F.min(sort_key).role.alias("first"), F.max(sort_key).role.alias("last")
    )
    window_spec = Window.partitionBy("conv_id").orderBy("segment", "part")
    return boundary_roles_df.select(
        "conv_id",
        "segment",
        "part",
        F.when(F.lag("last").over(window_spec) == F.col("first"), F.col("first")).alias(
            "open_role"
        ),
        F.lead("first").over(window_spec).eqNullSafe(F.col("last")).alias("stays_open"),
    )


def _escape_text(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\\|<(?=/?turn>|say>)", r"$0\\")


def _unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def _group_into_messages(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into escaped ``role, texts`` structs."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        is_same_role = last.role == turn.role
        preceding = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        new_texts = F.array(turn.text)
        texts = F.when(is_same_role, F.concat(last.texts, new_texts)).otherwise(
            new_texts
        )
        return F.concat(
            preceding, F.array(F.struct(turn.role, texts)).cast(_MESSAGES_TYPE)
        )

    def escape_turn(turn: Column) -> Column:
        return F.struct(
            *(_escape_text(turn[name]).alias(name) for name in ("role", "text"))
        )

    return F.aggregate(
        F.transform(turns, escape_turn), F.array().cast(_MESSAGES_TYPE), append_turn
    )


def _render_messages(messages: Column, is_open: Column, stays_open: Column) -> Column:
    """Render a row's messages as text, omitting the markers that adjacent rows supply."""

    def render_message(message: Column, index: Column) -> Column:
        opening = F.when(~is_open | (index > 0), F.concat(F.lit(OPEN), message.role))
        closing = F.when(~stays_open | (index < F.size(messages) - 1), F.lit(CLOSE))
        return F.concat_ws(
            "", opening, F.lit(SAY), F.array_join(message.texts, SAY), closing
        )

    return F.array_join(F.transform(messages, render_message), "")


def _compute_loss_spans(messages: Column, is_open: Column, trained_role: str) -> Column:
    """Compute the spans of the trained role's texts in the output of ``_render_messages``."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.cast("long").alias("position"), spans.alias("spans"))

    def consume_close_marker(acc: Column) -> Column:
        return make_state(acc.position + len(CLOSE), acc.spans)

    def consume_message(state: Column, message: Column) -> Column:
        is_trained = message.role == _escape_text(F.lit(trained_role))

        def consume_text(acc: Column, text: Column) -> Column:
            start = acc.position + len(SAY)
            length = F.length(text)
            updated_spans = F.concat(
                acc.spans, F.array(F.struct(start, length)).cast(_SPANS_TYPE)
            )
            return make_state(
                start + length, F.when(is_trained, updated_spans).otherwise(acc.spans)
            )

        initial_state = make_state(
            state.position + len(OPEN) + F.length(message.role), state.spans
        )
        return F.aggregate(
            message.texts, initial_state, consume_text, consume_close_marker
        )

    start_offset = F.when(is_open, -len(OPEN) - F.length(messages[0].role)).otherwise(0)
    return F.aggregate(
        messages, make_state(start_offset, F.array().cast(_SPANS_TYPE)), consume_message
    ).spans
