"""Convert multi-party conversations into one training example per participant.

In each example, one participant is the assistant and everyone else is a named user. The loss mask
covers only the assistant's text and its end marker, so each participant turn is trained on exactly
once across a conversation's examples.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import LookupTable
from spokehouse.operators.running import with_running_totals

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_PART_CHARS = 100_000


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, role, prefixed name (users only), newline, text and `end`."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="
    separator: str = "\n"

    def escape(self, text: Column) -> Column:
        """Escape markers with a zero-width space so that text cannot inject another message."""
        for marker in (self.start, self.end):
            text = F.replace(
                text, F.lit(marker), F.lit(f"{marker[:1]}\u200b{marker[1:]}")
            )
        return text


def render_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render turns (`conv_id`, `turn`, speaker column, `text`) from each participant's perspective.

    Returns `conv_id`, `perspective`, `part`, `n_messages`, the rendered `text` and its `mask`: the
    spans to train on, as zero-based `[start, end)` code point offsets. A conversation longer than
    `part_chars` is split at turn boundaries, and sorting by `part` restores the full conversation.
    No task therefore holds more than `part_chars` plus one turn.

    `system` is not a participant: its turns remain system messages, and a system-only conversation
    produces no rows. A null or blank speaker becomes `unknown`, null text is treated as empty, and
    null ids form one conversation. Null turn numbers sort last, ties are broken by speaker and then
    by the MD5 of the text, and duplicate rows are kept. Other columns are ignored.
    """
    speaker_name = F.trim(
        F.regexp_replace(F.col(speaker_column).cast("string"), r"\s+", " ")
    )
    messages = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    template_chars = len(
        template.start + template.name_prefix + template.end + template.separator
    )
    message_chars = F.length("text") + F.length("speaker") + template_chars
    with_sizes = messages.withColumns({"chars": message_chars, "tie": F.md5("text")})
    return _render(_explode_perspectives(with_sizes, part_chars), template)


def _explode_perspectives(messages: DataFrame, part_chars: int) -> DataFrame:
    """Return one row per conversation part and participant, with the part's sorted `messages`."""
    sort_keys = ["is_unnumbered", "turn", "speaker", "tie"]
    sorted_messages = F.sort_array(F.collect_list(F.struct(*sort_keys, "text"))).alias(
        "messages"
    )
    sizes = messages.groupBy("conversation").agg(F.sum("chars").alias("chars"))
    oversized_ids = LookupTable(
        sizes.filter(F.col("chars") > part_chars).select("conversation")
    )

    unsplit_examples = (
        oversized_ids.join(messages, ["conversation"], "anti", spread_by=sort_keys)
        .groupBy("conversation")
        .agg(F.lit(0).cast("long").alias("part"), sorted_messages)
        .withColumn("perspective", F.explode(F.array_distinct("messages.speaker")))
    )

    messages_to_split = oversized_ids.join(
        messages, ["conversation"], "semi", spread_by=sort_keys
    )
    part = F.floor((F.col("running_weight") - F.col("chars")) / part_chars).alias(
        "part"
    )
    with_totals = with_running_totals(
        messages_to_split, ["conversation"], sort_keys, "chars"
    )
    speakers = LookupTable(
        messages_to_split.select(
            "conversation", F.col("speaker").alias("perspective")
        ).distinct()
    )
    parts = with_totals.groupBy("conversation", part).agg(sorted_messages)
    split_examples = speakers.join(parts, ["conversation"], spread_by=["part"])
    return unsplit_examples.unionByName(split_examples).filter(
        F.col("perspective") != SYSTEM
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_message(message: Column) -> Column:
        is_assistant = message["speaker"] == F.col("perspective")
        user_role = F.concat(
            F.lit(f"user{template.name_prefix}"), template.escape(message["speaker"])
        )
        other_role = F.when(message["speaker"] == SYSTEM, SYSTEM).otherwise(user_role)
        role = F.when(is_assistant, "assistant").otherwise(other_role)
        return F.struct(
            F.concat(F.lit(template.start), role, F.lit("\n")).alias("head"),
            F.concat(template.escape(message["text"]), F.lit(template.end)).alias(
                "body"
            ),
            is_assistant.alias("is_own"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["head"])
        end = start + F.length(message["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_own"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    separator = F.lit(template.separator)
    rendered_messages = F.transform(
        "framed", lambda msg: F.concat(msg["head"], msg["body"], separator)
    )
    return parts.withColumn("framed", F.transform("messages", format_message)).select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.size("framed").alias("n_messages"),
        F.array_join(rendered_messages, "").alias("text"),
        F.aggregate("framed", initial_state, accumulate_spans)["spans"].alias("mask"),
    )
