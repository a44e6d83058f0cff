"""Write conversations as training text with a mask that says what the model learns to write."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common import column

BROKEN = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles may follow each other, and whose texts are learned.

    ``turn_start`` and ``turn_end`` must begin with ``<|``, which texts then never hold: a ``|``
    after ``<`` gets a backslash between them, and one more where there are some already.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    begin: str = "begin"
    #: For each state, the roles that may come next and the state that they lead to.
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "begin": {"system": "told", "user": "asked"},
        "told": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    complete: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role ends at the line's end, so its own line ends are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def follow(turns: Column, template: ChatTemplate) -> Column:
    """Run the template's state machine over the roles: its last ``state`` and the ``place`` of that turn.

    A role without a move leads to ``broken``, where the machine stays, so ``place`` is then the
    place of the first turn out of order.
    """
    moves = F.create_map(*[F.lit(x) for state, roles in template.moves.items() for role, to in roles.items()
                           for x in (f"{state} {role}", to)])

    def step(now: Column, turn: Column) -> Column:
        to = F.coalesce(F.try_element_at(moves, F.concat(now["state"], F.lit(" "), turn["role"])), F.lit(BROKEN))
        return F.when(now["state"] == BROKEN, now).otherwise(
            F.struct(to.alias("state"), (now["place"] + 1).alias("place")))

    return F.aggregate(turns, F.struct(F.lit(template.begin).alias("state"), F.lit(-1).alias("place")), step)


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate(), conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its text in segments, each with whether it is learned.

    Returns ``conv_id``, ``segments`` (``text`` and ``loss``; joined, they are the training text),
    ``in_order`` (the roles follow the template to a complete end) and ``broken_at`` (the place of
    the first turn out of order, else null). Conversations out of order are written all the same.

    Turns are taken by ``turn``, nulls first; ties by role, then text; repeated rows are repeated
    turns. Null texts and roles are empty. Rows without ``conv_id`` are one conversation; an empty
    table gives no rows; other columns are ignored.
    """
    turns = rows.select(column(rows, conv_id).alias("conv_id"), F.struct(
        column(rows, turn).alias("turn"), F.coalesce(column(rows, role), F.lit("")).alias("role"),
        F.coalesce(column(rows, text), F.lit("")).alias("text")).alias("_turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))

    def segment(written: Column, loss: Column) -> Column:
        return F.struct(written.alias("text"), loss.alias("loss"))

    def write(one: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.turn_start), escape_role(one["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(one["text"]), one["role"].isin(*template.learned)),
            segment(F.lit(template.turn_end), F.lit(False)))

    return (whole.select("conv_id", F.flatten(F.transform("turns", write)).alias("segments"),
                         follow(F.col("turns"), template).alias("_end"))
            .select("conv_id", "segments", F.col("_end.state").isin(*template.complete).alias("in_order"),
                    F.when(F.col("_end.state") == BROKEN, F.col("_end.place")).alias("broken_at")))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) of a conversation's training text."""
    parts = F.split(formatted, re.escape(template.turn_start))

    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(template.turn_end))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), read)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Checksums of each conversation's turns and learned text, read back from its training text."""
    written = format_conversations(conversations, template).withColumn("_text", training_text(F.col("segments")))
    turns = read_turns(F.col("_text"), template)
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (written.withColumn("_turns", turns).withColumn("_learned", learned_text(F.col("segments")))
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                    F.length("_text").cast("long").alias("formatted_chars"), "in_order", "broken_at"))
