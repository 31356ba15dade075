"""Chat formatting from a declarative template, with a loss flag on every text segment.

A template says how a turn is marked, which roles are learned, and which role
may follow which; the last is a finite-state machine whose states are the
roles.  Control strings inside roles and texts are escaped reversibly, so the
formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrangle.llm.text import map_rows

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """``{role}`` and ``{text}`` in the segments stand for the turn's own.

    Control strings start with ``<|``.  ``follows`` maps a role, or the empty
    string for the start of a conversation, to the roles that may come next.
    """
    opening: str = "<|im_start|>{role}\n"
    body: str = "{text}"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: str) -> str:
    """One more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, and on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def format_turn(template: ChatTemplate, role: str, text: str) -> list[tuple[str, bool]]:
    """The turn's text segments, each with its loss flag."""
    def fill(part: str) -> str:
        return part.replace("{role}", escape_role(role)) if "{role}" in part else part

    return [(fill(template.opening), False),
            (template.body.replace("{text}", escape(text)), role in template.learned),
            (fill(template.closing), False)]


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``place``, ``segments`` and ``in_order``.

    ``place`` counts the turns of a conversation from 0, ordered by turn, then
    role and text.  ``in_order`` is false where the template doesn't let the
    role follow the one before.  Such turns are formatted all the same.  Null
    roles and texts count as empty; a null conv_id is a conversation.  A
    conversation is streamed through one task and never held in memory.
    """
    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        current, place, state = object(), 0, START
        for conv_id, _, role, text in rows:
            if conv_id != current:
                current, place, state = conv_id, 0, START
            segments = [{"text": part, "loss": loss} for part, loss in format_turn(template, role, text)]
            yield conv_id, place, segments, role in template.follows.get(state, ())
            place, state = place + 1, role

    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return map_rows(ordered, ["conv_id", "turn", "role", "text"], run,
                    "conv_id long, place long, segments array<struct<text: string, loss: boolean>>, in_order boolean")


def turn_pattern(template: ChatTemplate) -> re.Pattern:
    """Matches one formatted turn and finds its role and text."""
    whole = re.escape(template.opening + template.body + template.closing)
    return re.compile(whole.replace(re.escape("{role}"), "(?P<role>[^\n]*?)")
                      .replace(re.escape("{text}"), "(?P<text>.*?)"), re.DOTALL)


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted text says: turns, learned text and length of every conversation.

    The turns' digest covers role, newline, text and newline of each turn; the
    loss digest covers the unescaped segments under the loss flag.
    """
    pattern = turn_pattern(template)

    def run(rows: Iterable[tuple]) -> Iterator[tuple]:
        current, read = object(), None
        for conv_id, _, segments, in_order in rows:
            if conv_id != current:
                if read:
                    yield read.row(current)
                current, read = conv_id, Reading(pattern)
            read.add([(x["text"], x["loss"]) for x in segments], in_order)
        if read:
            yield read.row(current)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return map_rows(ordered, ["conv_id", "place", "segments", "in_order"], run,
                    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long, in_order boolean")


class Reading:
    """Digests of one conversation, fed turn by turn."""

    def __init__(self, pattern: re.Pattern):
        self.pattern = pattern
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order = True

    def add(self, segments: list[tuple[str, bool]], in_order: bool) -> None:
        formatted = "".join(text for text, _ in segments)
        self.chars += len(formatted)
        self.in_order &= in_order
        for turn in self.pattern.finditer(formatted):
            self.n_turns += 1
            self.turns.update(f"{unescape_role(turn['role'])}\n{unescape(turn['text'])}\n".encode())
        for text, loss in segments:
            if loss:
                learned = unescape(text)
                self.loss_chars += len(learned)
                self.loss.update(learned.encode())

    def row(self, conv_id: int) -> tuple:
        return (conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.in_order)
