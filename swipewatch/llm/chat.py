"""Chat formatting with perspective rotation, using built-in functions only.

A dialogue among n participants yields n training texts. In each, one participant is the assistant and carries the
loss, while the others appear as named users.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swipewatch.llm.frames import prefix_scan
from swipewatch.operators.joins import lookup_join
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.skew import find_hot_keys

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start``, its header, a line break, its text, ``end`` and a line break. The default is ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Put a space into any marker that the text holds, so that it cannot forge a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render every conversation once per participant. ``turns`` has ``conv_id``, ``turn``, ``text`` and ``speaker``.

    Returns ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text``, ``turn_mask`` (per turn, whether it is the
    assistant's) and ``loss_spans`` (the code points of those turns' texts and end markers; ends are exclusive).
    A conversation comes in parts of ``turns_per_part`` turns, counted from 0, whose texts join to the whole. So no
    row or task has to hold a very long conversation, and no turn or text is cut off.

    The speaker ``system`` is no participant and is rendered as such; a conversation with no one else appears once,
    with a null perspective and no loss. A null speaker is called ``unknown`` and a null text is empty. Turns sort by
    number, null first, and ties by speaker and a hash of the text. Rows that repeat all four columns count once.
    Rows without ``conv_id`` are in no conversation and are left out. Other columns are not read, and an empty table
    gives an empty result.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    ).filter(col("conv_id").isNotNull())
    rows = rows.withColumn("tie", xxhash64("text"))
    hot = find_hot_keys(rows, ["conv_id"])
    # Unless a conversation has to be divided, one shuffle of the texts serves all the steps.
    unique = (rows if hot.found else rows.repartition("conv_id")).distinct()
    numbered = OrderedGroups(
        unique, ["conv_id"], ["turn", "speaker", "tie"], hot=hot, like=rows
    ).with_row_number("place")
    parts = numbered.groupBy(
        "conv_id", expr(f"(place - 1) div {turns_per_part:d}").alias("part")
    ).agg(
        sort_array(collect_list(struct("place", "speaker", "text"))).alias("messages")
    )
    participants = rows.filter(col("speaker") != SYSTEM_ROLE).select(
        "conv_id", col("speaker").alias("perspective")
    )
    views = lookup_join(parts, participants.distinct(), ["conv_id"], hot=hot)
    return _render(views, template)


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_turn(message: Column) -> Column:
        own = message.speaker.eqNullSafe(col("perspective"))
        name = template.defused(regexp_replace(message.speaker, r"\s+", "_"))
        header = when(own, "assistant").when(
            message.speaker == SYSTEM_ROLE, SYSTEM_ROLE
        )
        return struct(
            own.alias("own"),
            concat(
                lit(template.start), header.otherwise(concat(lit("user name="), name))
            ).alias("head"),
            concat(template.defused(message.text), lit(template.end)).alias("body"),
        )

    def loss_span(turn: Column, end: Column) -> Column:
        return when(
            turn.own,
            struct(
                (end - 1 - length(turn.body)).alias("start"), (end - 1).alias("end")
            ),
        )

    lines = transform(
        "turns", lambda turn: concat(turn.head, lit("\n"), turn.body, lit("\n"))
    )
    formatted = views.withColumn(
        "turns", transform("messages", format_turn)
    ).withColumn("lines", lines)
    ends = prefix_scan(transform("lines", lambda line: length(line)))
    return formatted.select(
        "conv_id",
        "perspective",
        "part",
        size("turns").alias("n_turns"),
        concat_ws("", "lines").alias("text"),
        col("turns.own").alias("turn_mask"),
        F.filter(
            zip_with("turns", ends, loss_span), lambda span: span.isNotNull()
        ).alias("loss_spans"),
    )
