"""Build one training example per participant from multi-party conversations.

Chat models expect a single assistant and its users, so each conversation is rendered in ChatML once
per participant. That participant becomes the assistant, the others become named users, and the loss
mask covers only that participant's messages. The implementation uses only the DataFrame API.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from orderstrata.operators.lookup import join_lookup
from orderstrata.operators.running import RangePartitionedWindow

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"
SYSTEM = "system"

_SPECIAL_TOKEN_PATTERN = r"<\|(im_start|im_end)\|>"
# Template characters that each message adds to a part, excluding its text and speaker name.
_MESSAGE_OVERHEAD_CHARS = len(f"{MESSAGE_START}user name=\n{MESSAGE_END}\n")
_MESSAGES_PER_BLOCK = 256


def render_per_participant(
    turns_df: DataFrame, speaker_column: str = "role", part_chars: int | None = None
) -> DataFrame:
    """Render each conversation once per participant, without truncation.

    The ``system`` speaker keeps its role, and a null speaker becomes an unnamed user. Neither is a
    participant, so an unsplit conversation with no other speakers yields no rows, as does empty
    input. Null text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Messages are deduplicated and sorted by ``turn`` (nulls last), then by speaker and text. To
    prevent message injection, pipes are stripped from special tokens in texts and names, and
    whitespace in names is replaced with ``_``.

    Args:
        turns_df: One row per message, with ``conv_id``, ``turn``, ``text`` and the speaker column.
        part_chars: If set, longer conversations are split at message boundaries into parts of about
            this many characters, each rendered for the participants who speak in it. A part with
            no participants is rendered once, with a null ``participant`` and an empty loss mask.
            Each part after the first starts with the preceding message as context, excluded from
            the loss. No message is split or contributes to the loss twice.

    Returns:
        ``conv_id``, ``part`` (zero-based), ``participant``, ``n_messages``, the rendered ``text``,
        ``loss_spans`` and their total length, ``loss_chars``. Each span is a zero-based character
        range ``[start, end)`` covering one of the participant's messages and its end token.
    """
    messages_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("lacks_turn"),
        "turn",
        col(speaker_column).cast("string").alias("speaker"),
        _escape_special_tokens(coalesce("text", lit(""))).alias("content"),
    )
    message = struct("lacks_turn", "turn", "speaker", "content", "is_context")
    speakers = array_distinct(
        F.filter("messages", lambda msg: ~msg["is_context"])["speaker"]
    )
    spans = col("loss_spans")
    parts_df = (
        _assign_single_part(messages_df)
        if part_chars is None
        else _assign_parts(messages_df, part_chars)
    )
    return (
        parts_df.groupBy("conv_id", "part")
        .agg(
            sort_array(collect_set(message)).alias("messages"),
            F.max("is_long").alias("cut"),
        )
        .filter(F.size(speakers) > 0)
        .withColumn(
            "participant",
            explode_outer(F.filter(speakers, lambda name: name != SYSTEM)),
        )
        .filter(isnotnull("participant") | col("cut"))
        .withColumn("pieces", transform("messages", _render_message))
        .select(
            "conv_id",
            "part",
            "participant",
            F.size("pieces").alias("n_messages"),
            array_join(col("pieces")["text"], "").alias("text"),
            _loss_spans(col("pieces")).alias("loss_spans"),
        )
        .withColumn(
            "loss_chars",
            aggregate(spans, lit(0), lambda acc, s: acc + s["end"] - s["start"]),
        )
    )


def _assign_single_part(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {"is_long": lit(False), "part": lit(0), "is_context": lit(False)}
    )


def _assign_parts(messages_df: DataFrame, part_chars: int) -> DataFrame:
    """Assign each message a ``part`` so that no conversation has to fit in one row or task.

    Only the few long conversations need a running total, which is distributed across tasks. The
    last message of each part is copied into the next part and flagged with ``is_context``.
    """
    size = (
        length(concat_ws("", "speaker", "content")).cast("long")
        + _MESSAGE_OVERHEAD_CHARS
    )
    long_conversations_df = (
        messages_df.distinct()
        .groupBy("conv_id")
        .agg((F.sum(size) > part_chars).alias("is_long"))
        .filter("is_long")
    )
    flagged_df = join_lookup(messages_df, long_conversations_df, ["conv_id"], "left")
    unsplit_df = _assign_single_part(flagged_df.filter(isnull("is_long")))
    window = RangePartitionedWindow.of(
        flagged_df.filter("is_long").distinct(), messages_df.columns[1:], "conv_id"
    )
    current_part = floor((col("size_so_far") - size) / part_chars).cast("int")
    next_part = floor(col("size_so_far") / part_chars).cast("int")
    split_df = (
        window.running(sums={"size_so_far": size})
        .rows.withColumn(
            "part", explode(array_distinct(array(current_part, next_part)))
        )
        .withColumn("is_context", col("part") != current_part)
    )
    return unsplit_df.unionByName(split_df.drop("size_so_far"))


def _render_message(message: Column) -> Column:
    """Render a message for the participant, with its content offset if it is in the loss mask."""
    speaker = message["speaker"]
    is_assistant = speaker == col("participant")
    name = concat(
        lit("name="), regexp_replace(_escape_special_tokens(speaker), r"\s", "_")
    )
    role = (
        when(is_assistant, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(concat_ws(" ", lit("user"), name))
    )
    header = concat(lit(MESSAGE_START), role, lit("\n"))
    return struct(
        concat(header, message["content"], lit(f"{MESSAGE_END}\n")).alias("text"),
        when(is_assistant & ~message["is_context"], length(header)).alias("loss_from"),
    )


def _loss_spans(rendered_messages: Column) -> Column:
    """Compute loss spans in blocks to keep the accumulator small, since each append copies it."""

    def init_state(offset: Column) -> Column:
        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return struct(offset.alias("length"), empty_spans.alias("spans"))

    def add_message(acc: Column, msg: Column) -> Column:
        start = acc["length"] + msg["loss_from"]
        end = acc["length"] + length(msg["text"])
        span = struct(start.alias("start"), (end - 1).alias("end"))
        spans = when(start.isNull(), acc["spans"]).otherwise(
            array_append(acc["spans"], span)
        )
        return struct(end.alias("length"), spans.alias("spans"))

    def add_block(acc: Column, block_start: Column) -> Column:
        def merge_spans(block_acc: Column) -> Column:
            spans = concat(acc["spans"], block_acc["spans"])
            return struct(block_acc["length"].alias("length"), spans.alias("spans"))

        block_messages = F.slice(rendered_messages, block_start, _MESSAGES_PER_BLOCK)
        return aggregate(
            block_messages, init_state(acc["length"]), add_message, merge_spans
        )

    block_starts = sequence(lit(1), F.size(rendered_messages), lit(_MESSAGES_PER_BLOCK))
    return aggregate(
        block_starts, init_state(lit(0)), add_block, lambda acc: acc["spans"]
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, _SPECIAL_TOKEN_PATTERN, "<$1>")
