"""Chat formatting: conversations to training text with a loss mask.

A ``ChatTemplate`` declares the turn markers, which roles are learned and which
role may follow which. Everything runs as Spark SQL expressions.

Marker strings start with ``<|``. Inside a text, one backslash is put between
``<`` and ``|`` (and one more where some are there already), so a text can never
open or close a turn, texts without that pair stay as they are, and taking one
backslash out again restores the original.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around a turn, the learned roles, and the allowed turn order."""

    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })


CHAT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the turn-order machine over the roles; NULL is its dead state."""
    moves = [F.lit(f"{state}>{role}") for state, allowed in template.follows.items() for role in allowed]

    def step(state: Column, role: Column) -> Column:
        return F.when(F.concat(state, F.lit(">"), role).isin(moves), role)

    return F.aggregate(roles, F.lit(""), step).isNotNull()


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``valid_order`` (the roles follow the template's order)
    and ``segments``, an array of (text, loss) whose texts joined are the training
    text. A conversation in a wrong order is formatted too and only marked.

    Turns are ordered by number, a missing number first; equal numbers by role,
    then text, and repeated rows are all kept. A missing role or text counts as
    empty. Other columns are ignored.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            part(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.body)), F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            part(F.lit(template.end), F.lit(False)),
        )

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", _order_is_valid(F.col("turns.role"), template).alias("valid_order"),
                    F.flatten(F.transform("turns", segments)).alias("segments")))


def training_text(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(text: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """Read formatted text back into an array of (role, text)."""
    def quoted(marker: str) -> str:
        return marker.replace("|", r"\|")

    def turn(piece: Column) -> Column:
        parts = F.split(piece, f"{quoted(template.body)}|{quoted(template.end)}")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    pieces = F.split(text, quoted(template.turn))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format every conversation and fingerprint what reading the output back gives.

    ``turns_sha256`` covers role and text of each turn, a newline after each;
    ``loss_sha256`` covers the learned text.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id", "valid_order", training_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    read = formatted.withColumn("turns", parse_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "valid_order",
    )
