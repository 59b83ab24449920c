r"""Chat formatting: conversations become training text with per-segment loss flags.

A declarative template names the strings that open and close a turn, the
roles whose text is learned, and a finite-state machine over roles that says
which turn orders are valid. Control strings inside a text are escaped with a
backslash, so no text can forge a turn and every text can be read back:

* backslashes right before a control string, or at the end of a text, are doubled;
* a control string inside a text then gets one more backslash.

An odd number of backslashes before a control string therefore marks text, an
even number a real marker.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, learned roles and turn order of a chat format."""

    #: Text before a turn, by role. Other roles get ``other_header`` with their URL-encoded name.
    headers: dict[str, str] = field(
        default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
    )
    other_header: tuple[str, str] = ("### role=", ": ")
    turn_end: str = "</turn>"
    separator: str = "\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    #: State machine: (state, role) -> next state. Any other step is refused for good.
    start: str = "start"
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "told",
            ("start", "user"): "asked",
            ("told", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def control_pattern(self) -> str:
        strings = [*self.headers.values(), self.other_header[0], self.turn_end]
        return "(" + "|".join(re.escape(s) for s in strings) + ")"

    def header(self, role: Column) -> Column:
        result = F.concat(F.lit(self.other_header[0]), F.url_encode(role), F.lit(self.other_header[1]))
        for name, text in self.headers.items():
            result = F.when(role == name, text).otherwise(result)
        return result

    def escape(self, text: Column) -> Column:
        inside = F.regexp_replace(text, r"(?<!\\)(\\*+)" + self.control_pattern(), r"$1$1\\$2")
        return F.regexp_replace(inside, r"(?<!\\)(\\++)\z", "$1$1")

    def unescape(self, text: Column) -> Column:
        ended = F.regexp_replace(text, r"(?<!\\)(\\+)\1\z", "$1")
        return F.regexp_replace(ended, r"(?<!\\)(\\*)\1\\" + self.control_pattern(), "$1$2")


def format_chats(
    turns: DataFrame, template: ChatTemplate | None = None,
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """(conversation, segments, valid, turns_in_order) for every conversation.

    ``segments`` is an array of (text, loss): joined, the texts are the
    formatted conversation; ``loss`` marks what the model learns to write.
    Turns follow their number, ties their role and text; repeated rows are
    turns of their own. Null roles and texts count as empty. ``valid`` says
    whether the state machine accepts the roles, ``turns_in_order`` how many
    turns it took before the first that it refuses. Conversations out of order
    are formatted too; drop them by ``valid``.
    """
    template = template or ChatTemplate()
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    chats = rows.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segments_of(t: Column) -> Column:
        part = lambda s, loss: F.struct(s.alias("text"), loss.alias("loss"))
        return F.array(
            part(template.header(t["role"]), F.lit(False)),
            part(template.escape(t["text"]), t["role"].isin(*template.learned_roles)),
            part(F.lit(template.turn_end + template.separator), F.lit(False)),
        )

    steps = F.create_map(*[F.lit(x) for (state, name), to in template.transitions.items() for x in (f"{state} {name}", to)])

    def step(at: Column, t: Column) -> Column:
        state = F.coalesce(F.try_element_at(steps, F.concat(at["state"], F.lit(" "), t["role"])), F.lit("refused"))
        return F.struct(state.alias("state"), (at["taken"] + (state != "refused").cast("int")).alias("taken"))

    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("taken"))
    end = F.aggregate("turns", begin, step)
    return chats.select(
        F.col("conversation").alias(conversation),
        F.flatten(F.transform("turns", segments_of)).alias("segments"),
        end.alias("end"),
    ).select(
        conversation, "segments",
        F.col("end.state").isin(*template.final_states).alias("valid"),
        F.col("end.taken").alias("turns_in_order"),
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    template = template or ChatTemplate()
    named = "|".join(re.escape(h) for h in template.headers.values())
    before, after = map(re.escape, template.other_header)
    turn = rf"(?s)({named}|{before}[^ :]*{after})(.*?)(?<!\\)((?:\\\\)*+){re.escape(template.turn_end + template.separator)}"
    raw = F.regexp_extract_all(formatted, F.lit(turn), F.lit(0))

    def parse(t: Column) -> Column:
        header = F.regexp_extract(t, turn, 1)
        n_other = [len(s) for s in template.other_header]
        role = F.url_decode(F.substring(header, F.lit(n_other[0] + 1), F.length(header) - sum(n_other)))
        for name, text in template.headers.items():
            role = F.when(header == text, name).otherwise(role)
        body = F.concat(F.regexp_extract(t, turn, 2), F.regexp_extract(t, turn, 3))
        return F.struct(role.alias("role"), template.unescape(body).alias("text"))

    return F.transform(raw, parse)


def chat_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations and digest what can be read back from the result.

    One row per conversation: turn count and SHA-256 of its turns (role, line
    feed, text, line feed), length and SHA-256 of the learned text, length of
    the formatted text, and the verdict on its turn order.
    """
    template = template or ChatTemplate()
    chats = format_chats(turns, template).select(
        "conv_id", "valid", "turns_in_order",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), ""
        ).alias("learned"),
    )
    back = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid", "turns_in_order",
    )
