"""Formatting chats of text, images, audio and documents as training text.

A turn's content is a list of typed parts. A visitor flattens it to one string in which a placeholder
stands for each attachment, and records what the placeholder refers to and how many tokens the model
will put in its place. Control strings inside texts are escaped, so that no text can forge a turn.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
#: What no text may hold as it is: the beginning of this format's marks, and strings that public
#: tokenizers read as one control token.
CONTROLS = ["<|", "<s>", "</s>", "<pad>", "<unk>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]
_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_OPEN = re.compile(rf"[<\[](?=\\*(?:{_REST}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")
_PLACEHOLDER = re.compile(r"<\|(image|audio|document|file)\|>")


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _OPEN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens a model makes of an attachment; an unknown size counts as one unit."""

    patch_pixels: int = 28
    audio_per_second: float = 12.5
    document_per_page: int = 1024

    def image(self, width: int | None, height: int | None) -> int:
        return math.prod(math.ceil(max(side or 1, 1) / self.patch_pixels) for side in (width, height))

    def audio(self, seconds: float | None) -> int:
        return max(1, math.ceil((seconds if seconds and math.isfinite(seconds) else 1) * self.audio_per_second))

    def document(self, pages: int | None) -> int:
        return max(pages or 1, 1) * self.document_per_page


class PartVisitor:
    """Builds one turn's string from its parts. Neighbouring texts are escaped as one, since a control
    string could be dealt over both."""

    def __init__(self, costs: TokenCosts, role: str):
        self.costs = costs
        self.out = f"{TURN}{escape(role)}{CONTENT}"
        self.attachments: list[dict] = []
        self.texts: list[dict] = []  # where texts lie in the string
        self._text = ""
        self._visits = {"text": self.visit_text, "image": self.visit_image, "audio": self.visit_audio,
                        "document": self.visit_document}

    def visit(self, part: dict | None) -> None:
        if part is not None:
            self._visits.get(part["type"], self.visit_file)(part)

    def visit_text(self, part: dict) -> None:
        self._text += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        self._place("image", part, self.costs.image(part["width"], part["height"]))

    def visit_audio(self, part: dict) -> None:
        self._place("audio", part, self.costs.audio(part["seconds"]))

    def visit_document(self, part: dict) -> None:
        self._place("document", part, self.costs.document(part["pages"]))

    def visit_file(self, part: dict) -> None:
        self._place("file", part, 1)

    def _end_text(self) -> None:
        if self._text:
            start = len(self.out)
            self.out += escape(self._text)
            self.texts.append({"start": start, "end": len(self.out)})
            self._text = ""

    def _place(self, kind: str, part: dict, tokens: int) -> None:
        self._end_text()
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": len(self.out), "tokens": tokens})
        self.out += f"<|{kind}|>"

    def finish(self) -> str:
        self._end_text()
        return self.out + END


def text_part(text: Column) -> Column:
    """A turn's content that is one text."""
    unset = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *unset))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()),
                                  ("tokens", pa.int64())]))


def format_turns(turns: DataFrame, learned_role: str = "assistant", costs: TokenCosts = TokenCosts(),
                 conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``formatted``, ``loss`` (the spans of code points that
    a model learns to write: all texts of ``learned_role``), ``attachments`` (``kind``, ``ref``, where
    the placeholder begins, and the ``tokens`` that take its place). A conversation's training text is
    its turns' strings end to end; turns are formatted one by one, so its length doesn't matter.

    ``parts_col`` is an array of parts (see ``PART``). Parts of an unknown type become files of one
    token; null parts are skipped; null contents, texts and roles count as empty. Repeated rows stay;
    other columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, loss, attached = [], [], []
            for role, parts in zip(batch.column(2), batch.column(3), strict=True):
                role = role.as_py() or ""
                visitor = PartVisitor(costs, role)
                for part in parts.as_py() or []:
                    visitor.visit(part)
                formatted.append(visitor.finish())
                loss.append(visitor.texts if role == learned_role else [])
                attached.append(visitor.attachments)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array(loss, SPANS),
                 pa.array(attached, ATTACHMENTS)], ["conv_id", "turn", "formatted", "loss", "attachments"])

    return turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col), F.col(parts_col).cast(f"array<{PART}>")).mapInArrow(
        run, "conv_id long, turn long, formatted string, loss array<struct<start: long, end: long>>, "
             "attachments array<struct<kind: string, ref: string, at: long, tokens: long>>")


def read_turn(formatted: str) -> tuple[str, list[tuple[str, str]]]:
    """The role and the parts of a formatted turn: ("text", its text) or (kind of attachment, "")."""
    role, content = formatted[len(TURN):-len(END)].split(CONTENT, 1)
    pieces = _PLACEHOLDER.split(content)
    parts = [(("text", unescape(p)) if i % 2 == 0 else (p, "")) for i, p in enumerate(pieces)]
    return unescape(role), [p for p in parts if p != ("text", "")]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What ``format_turns`` made of each conversation, read back from its strings, to compare two runs
    or a run with its source: number of turns, digest of all roles and texts, number and digest of the
    code points to learn, and length of the training text. Turns are taken in order, ties by their
    string. A digest is a chain, so a conversation is read by one task, turn by turn."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, started = None, False
        n_turns = learned = size = 0
        turns, loss = hashlib.sha256(), hashlib.sha256()

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                               columns)
            rows.clear()
            return batch

        for batch in batches:
            for conv, text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         batch.column(2).to_pylist(), strict=True):
                if started and conv != current:
                    rows.append((current, n_turns, turns.hexdigest(), learned, loss.hexdigest(), size))
                    n_turns = learned = size = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                current, started = conv, True
                role, parts = read_turn(text)
                turns.update(f"{role}\n{''.join(t for _, t in parts)}\n".encode())
                for span in spans:
                    said = unescape(text[span["start"]:span["end"]])
                    learned += len(said)
                    loss.update(said.encode())
                n_turns += 1
                size += len(text)
            yield flush()
        if started:
            rows.append((current, n_turns, turns.hexdigest(), learned, loss.hexdigest(), size))
        yield flush()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
