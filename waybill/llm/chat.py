"""Format conversations whose turns consist of typed parts: text, image, audio and document.

A visitor flattens the parts into a single training text. Attachments are replaced by placeholders in their original
order, and their URIs and token costs are recorded alongside the text:

    <|im_start|>user
    What is this? <|image|><|im_end|>

Every control string begins with `<|`. Text is escaped by inserting a backslash between these two characters, even
if backslashes are already there. This prevents injection of turns or placeholders and is fully reversible.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.errors import require
from waybill.functions.columns import record
from waybill.llm.bpe import BpeTokenizer, BpeCodec

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SEGMENT_SCHEMA = """
    conv_id long, block long, piece int, n_turns long, text string,
    loss_spans array<struct<start long, end long>>,
    attachments array<struct<kind string, uri string, start long, end long, tokens long>>,
    text_tokens long, expanded_tokens long
"""
# Each turn has two markers and two newlines, at one token each.
TURN_OVERHEAD_TOKENS = 4
BATCH_CHARS = 2**21


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the roles included in the loss, attachment token costs and splitting of long conversations."""

    learned_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    page_tokens: int = 512
    block_turns: int = 1024
    piece_chars: int = 2**23

    def __post_init__(self) -> None:
        require(
            min(self.patch_pixels, self.block_turns, self.piece_chars) >= 1,
            "sizes must be positive",
        )


def escape_control_strings(text: str) -> str:
    """Escape any sequence in the text that could be parsed as a control string."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape_control_strings`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text, leaving placeholders unchanged."""
    for turn in formatted_text.split(TURN_START)[1:]:
        role, _, content = turn.removesuffix(TURN_END).partition("\n")
        yield unquote(role), unescape(content)


class TextPart(NamedTuple):
    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


class ImagePart(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


class AudioPart(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


class DocumentPart(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def _parse_part(part: dict) -> TextPart | ImagePart | AudioPart | DocumentPart:
    part_cls = PART_TYPES.get(
        part.get("type"), DocumentPart if part.get("uri") else TextPart
    )
    return part_cls(*map(part.get, part_cls._fields))


def _count_units(amount: float | None, unit_size: float = 1) -> int:
    """Round an amount up to whole units, defaulting to 1 if it is missing or out of range."""
    return (
        math.ceil(amount / unit_size)
        if amount is not None and 0 < amount < 2**31
        else 1
    )


@dataclass
class Flattener:
    """Visitor that renders the turns of one segment. Offsets are in code points from the start of the segment."""

    template: ChatTemplate
    chars: int = 0
    turns: int = 0
    written: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    # Text chunks between control strings, each tokenized separately.
    plain: list[str] = field(default_factory=list)
    # Buffer adjacent text parts and escape them together, since a control string could span their boundary.
    _pending: list[str] = field(default_factory=list)
    _learned: bool = False

    def add_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        """Write a turn's role and parts between the start and end markers."""
        self.turns += 1
        self._learned = role in self.template.learned_roles
        self.plain.append(quote(role or ""))
        self._write(f"{TURN_START}{self.plain[-1]}\n")
        for part in filter(None, parts or ()):
            _parse_part(part).accept(self)
        self._write_pending()
        self._write(TURN_END)

    def visit_text(self, part: TextPart) -> None:
        self._pending.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        patch_size = self.template.patch_pixels
        self._attach(
            "image",
            part.uri,
            _count_units(part.width, patch_size)
            * _count_units(part.height, patch_size),
        )

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            _count_units((part.seconds or 0) * self.template.audio_tokens_per_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document", part.uri, _count_units(part.pages) * self.template.page_tokens
        )

    def _attach(self, kind: str, uri: str | None, num_tokens: int) -> None:
        self._write_pending()
        self.attachments.append(
            {
                "kind": kind,
                "uri": uri,
                **self._write(f"<|{kind}|>"),
                "tokens": num_tokens,
            }
        )

    def _write_pending(self) -> None:
        if text := escape_control_strings("".join(self._pending)):
            self.plain.append(text)
            span = self._write(text)
            if self._learned:
                self.loss_spans.append(span)
        self._pending.clear()

    def _write(self, text: str) -> dict:
        self.written.append(text)
        self.chars += len(text)
        return {"start": self.chars - len(text), "end": self.chars}


def text_parts(text: Column | str) -> Column:
    """Build the `parts` array for a text-only turn."""
    return F.array(record(type=F.lit("text"), text=text))


def format_conversations(
    turns_df: DataFrame,
    tokenizer: BpeTokenizer,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` into one row per conversation segment.

    A part is a struct of `type` and any of `text`, `uri`, `width`, `height`, `seconds` and `pages`. Each segment has
    its `text`, the `loss_spans` covering text from `learned_roles`, its `attachments` in placeholder order, its
    `text_tokens` count, and `expanded_tokens`, the total token count including markers and attachments.

    Most conversations fit in one segment. Very long ones are partitioned across tasks by `block`, a range of turn
    numbers. Within a block, a new `piece` starts after the turn that reaches `piece_chars`. Concatenating segments
    ordered by `block` (nulls last) and `piece` gives the full text. Turns are never split.

    Rows are sorted by turn (nulls last), role and parts; duplicate rows produce duplicate turns. Null ids form one
    conversation. A null role, text or parts list is treated as empty, and null parts are skipped. A part of unknown
    type is treated as a document if it has a URI and as text otherwise; a missing size counts as one unit. Other
    columns are ignored, and empty input produces empty output.
    """
    block = F.floor(F.col("turn") / template.block_turns).alias("block")
    sorted_df = (
        turns_df.select(F.col("conv_id").cast("long"), block, "turn", "role", "parts")
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", F.asc_nulls_last("turn"), "role", "parts"
        )
    )
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    return sorted_df.mapInArrow(
        partial(_format_batches, tokenizer, template, to_arrow_schema(schema)), schema
    )


def _format_batches(
    tokenizer: BpeTokenizer,
    template: ChatTemplate,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = tokenizer.codec()
    buffer = []
    buffered_chars = 0
    for key, segment in _build_segments(
        (row for batch in batches for row in batch.to_pylist()), template
    ):
        buffer.append((key, segment))
        buffered_chars += segment.chars
        if buffered_chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(
                list(_with_token_counts(buffer, codec)), schema
            )
            buffer, buffered_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(
            list(_with_token_counts(buffer, codec)), schema
        )


def _build_segments(
    rows: Iterable[dict], template: ChatTemplate
) -> Iterator[tuple[dict, Flattener]]:
    for (conv_id, block), turns in groupby(rows, itemgetter("conv_id", "block")):
        key = {"conv_id": conv_id, "block": block, "piece": 0}
        segment = Flattener(template)
        for turn in turns:
            if segment.chars >= template.piece_chars:
                yield key, segment
                key = {**key, "piece": key["piece"] + 1}
                segment = Flattener(template)
            segment.add_turn(turn["role"], turn["parts"])
        yield key, segment


def _with_token_counts(
    segments: list[tuple[dict, Flattener]], codec: BpeCodec
) -> Iterator[dict]:
    text_chunks = pa.array(
        [text for _, segment in segments for text in segment.plain], pa.string()
    )
    token_counts = codec.encode(text_chunks).value_lengths().to_pylist()
    for (key, segment), end in zip(
        segments, accumulate(len(segment.plain) for _, segment in segments)
    ):
        text_tokens = sum(token_counts[end - len(segment.plain) : end])
        attachment_tokens = sum(
            attachment["tokens"] for attachment in segment.attachments
        )
        yield {
            **key,
            "n_turns": segment.turns,
            "text": "".join(segment.written),
            "loss_spans": segment.loss_spans,
            "attachments": segment.attachments,
            "text_tokens": text_tokens,
            "expanded_tokens": text_tokens
            + TURN_OVERHEAD_TOKENS * segment.turns
            + attachment_tokens,
        }
