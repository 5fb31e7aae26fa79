r"""Formatting conversations for training, with a mask of what to learn from.

The template is a function from a list of turns to text and is used as a black box.
The turns are rendered one more at a time; what the output gained is the new turn's
span.  Rendering that turn with two different one-letter texts shows where its text
begins and ends.  A template that changes earlier output when a turn is added cannot
be trained on by spans, and is reported.

A template may look at all turns, so each is rendered with its whole history, which
takes time with the square of a conversation's length.  One that is declared to work
``turn_by_turn`` finds spans by rendering each turn alone, and the conversation so far once
after every turn.  If that differs from the turns' pieces, the declaration is wrong, and
this is reported as well.  A task holds one conversation at a time.

The default template writes ``### role: text </turn>`` and puts backslashes into
roles and texts wherever they would read as one of its own marks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    return text.replace("###", "\\#\\#\\#")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def turn_by_turn(template: Template) -> Template:
    """Declare that a template's output is that of its single turns, joined."""
    template.turn_by_turn = True
    return template


@turn_by_turn
def marked_turns(turns: list[Turn]) -> str:
    """The default template."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)} </turn>\n" for role, text in turns)


class HistoryRewritten(ValueError):
    """The template changed the text of earlier turns when one was added."""


def locate(template: Template, before: list[Turn], turn: Turn) -> tuple[str, int, int]:
    """The output that a turn adds, and where its text begins and ends in it."""
    role, _ = turn
    history, whole = template(before) if before else "", template([*before, turn])
    if not whole.startswith(history):
        raise HistoryRewritten(f"adding a turn changed the text of the {len(before)} turns before it")
    one, other = template([*before, (role, "a")]), template([*before, (role, "b")])
    begins = next((i for i, (x, y) in enumerate(zip(one, other)) if x != y), len(one))
    ends = len(whole) - (len(one) - begins - 1)
    return whole[len(history):], begins - len(history), ends - len(history)


class Prefixes:
    """Renders a conversation after each of its turns and compares it with the pieces of the turns so far."""

    def __init__(self, template: Template):
        self.template, self.turns, self.text = template, [], ""

    def add(self, turn: Turn, piece: str) -> None:
        self.turns.append(turn)
        self.text += piece
        if self.template(self.turns) != self.text:
            raise HistoryRewritten(f"the text of {len(self.turns)} turns is not that of each turn alone, joined")


def format_turns(turns: DataFrame, template: Template = marked_turns, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per turn in order: its formatted piece, where its text lies in it, and whether to learn from it.

    A conversation's text is its pieces joined by ``turn_no``.  Turns are ordered by
    ``turn``, then role and text; nulls come first and count as empty text.  Repeated
    rows stay turns of their own.  Other columns are left out.
    """
    alone = getattr(template, "turn_by_turn", False)
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, number, prefixes = object(), [], 0, Prefixes(template)
        for batch in batches:
            made = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current, before, number, prefixes = conv_id, [], 0, Prefixes(template)
                turn = (role or "", text or "")
                piece, begins, ends = locate(template, before, turn)
                number += 1
                if alone:
                    prefixes.add(turn, piece)
                else:
                    before.append(turn)
                made.append((conv_id, number, piece, begins, ends, role in learn_from))
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*made), (batch.schema[0].type, pa.int64(), pa.string(),
                                                                 pa.int64(), pa.int64(), pa.bool_()))],
                    ["conv_id", "turn_no", "formatted", "text_begins", "text_ends", "learn"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {id_type}, turn_no long, formatted string, text_begins long, "
                                   "text_ends long, learn boolean")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation what its formatted text says when read back: turns, and all text under the mask."""
    formatted = format_turns(turns)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a conversation arrive together and in order.
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, _, piece, begins, ends, learn in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(_finished(current, state))
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = map(unescape, TURN.fullmatch(piece).groups())
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if learn:
                    learnt = unescape(piece[begins:ends])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(piece)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*done)], names)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in _finished(current, state)], names)

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def _finished(conv_id, state: list) -> tuple:
    n_turns, turns, loss_chars, loss, formatted_chars = state
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars
