"""Formatting conversations for training, with built-in functions only.

A turn's content is a list of typed parts. A visitor flattens them in order: text is escaped, and an image, audio
clip or document becomes a placeholder, with a record of its reference and of the tokens it will expand to.

    <s>[INST]What is this? [IMG][/INST][RESP]A tram.[/RESP]</s>

Only control strings are escaped, by writing their first character as an entity, so other text is left as it is.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from timepoint.llm.words import indices, let
from timepoint.operators.joins import join_lookup

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_SEGMENT = 512

# The template's control strings.
BEGIN, END = "<s>", "</s>"
ROLE_TAGS = {"system": "SYS", "user": "INST", "assistant": "RESP"}
OTHER_ROLE_TAG, OTHER_TURN_TAG = "ROLE", "TURN"
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}

_TAGS = [*ROLE_TAGS.values(), OTHER_ROLE_TAG, OTHER_TURN_TAG]
CONTROL_STRINGS = [
    BEGIN,
    END,
    *PLACEHOLDERS.values(),
    *[f"[{slash}{tag}]" for tag in _TAGS for slash in ("", "/")],
]

_ATTACHMENT_SCHEMA = (
    "struct<type: string, uri: string, tokens: bigint, position: bigint>"
)


def escape(text: Column) -> Column:
    """Hide all control strings, and the start of one at the very end, which the next part could complete."""
    text = regexp_replace(text, r"&(?=#|\z)", _to_html_entity("&"))
    for opener in "<[":
        rests = [control[1:] for control in CONTROL_STRINGS if control[0] == opener]
        unfinished = sorted(
            {re.escape(rest[:end]) for rest in rests for end in range(len(rest))}
        )
        ahead = "|".join([*map(re.escape, rests), rf"(?:{'|'.join(unfinished)})\z"])
        text = regexp_replace(
            text, f"{re.escape(opener)}(?={ahead})", _to_html_entity(opener)
        )
    return text


def unescape(text: Column) -> Column:
    """The inverse of `escape`, also for several escaped texts in a row."""
    return reduce(
        lambda text, character: replace(
            text, lit(_to_html_entity(character)), lit(character)
        ),
        "<[&",
        text,
    )


class PartVisitor(ABC):
    """Builds one expression per type of part, and dispatches on the type row by row."""

    def visit(self, part: Column) -> Column:
        """A part of no known type, or a null one, is visited as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Gives each part its `text` and, unless it is text, an `attachment`. A missing size counts as one unit."""

    patch_pixels: int = 16
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        text = escape(coalesce(part["text"], lit("")))
        return struct(
            text.alias("text"), lit(None).cast(_ATTACHMENT_SCHEMA).alias("attachment")
        )

    def image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self._placeholder("image", part, across * down)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", part, _ceil_units(part["seconds"] * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        return self._placeholder(
            "document", part, _ceil_units(part["pages"]) * self.tokens_per_page
        )

    def _placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        attachment = struct(lit(kind), part["uri"], tokens, lit(0)).cast(
            _ATTACHMENT_SCHEMA
        )
        return struct(
            lit(PLACEHOLDERS[kind]).alias("text"), attachment.alias("attachment")
        )


def text_to_parts(text: Column) -> Column:
    """A plain text as a list of one part."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    flattener: PartFlattener = PartFlattener(),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the template to rows of `conv_id`, `turn` and `role` whose content is `parts`, by default just `text`.

    Returns one row per `conv_id` and `segment`: the formatted `text`, the `loss_spans` that hold the assistant's
    content, the `attachments` with the positions of their placeholders, and their total `attachment_tokens`.
    Positions count code points from 0. A conversation is one segment unless its turn numbers reach
    `turns_per_segment` or it has more rows than that, so that an endless one neither fills a task nor yields a
    sample too long to train on. Segments sort in the order of their turns.

    Every row is a turn, repeated ones too. Turns with the same number are ordered by role and content within a
    segment, and those without one end the first. Null texts and roles are empty, null ids form one conversation,
    and other columns are ignored. Texts of any length are taken whole, and an empty table gives an empty result.
    """
    parts = (
        text_to_parts(col("text"))
        if parts is None
        else coalesce(parts, array().cast(f"array<{PART_SCHEMA}>"))
    )
    role = coalesce("role", lit("")).alias("role")
    content = _flatten_parts(parts, flattener).alias("content")
    flat = _with_segments(
        turns.select("conv_id", "turn", role, content), turns_per_segment
    )
    opening, closing = _get_role_delimiters(col("role"))
    along = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "content"
    )
    so_far = F.sum(length("text")).over(along.rowsBetween(Window.unboundedPreceding, 0))
    start, content = col("start"), col("content")
    span = struct(start, (start + length(content["text"])).alias("end"))
    placed = struct(
        start,
        "text",
        when(col("role") == "assistant", span).alias("loss_span"),
        transform(
            content["attachments"], lambda one: _shift_attachment(one, start)
        ).alias("attachments"),
    )
    in_order = col("turns")
    attachments = flatten("turns.attachments")
    return (
        flat.repartition("conv_id", "segment")
        .withColumn("text", concat(opening, content["text"], closing))
        .withColumn("start", len(BEGIN) + so_far - length("text") + length(opening))
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list(placed)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            concat(lit(BEGIN), array_join(in_order["text"], ""), lit(END)).alias(
                "text"
            ),
            array_compact(in_order["loss_span"]).alias("loss_spans"),
            attachments.alias("attachments"),
            aggregate(
                attachments,
                lit(0).cast("bigint"),
                lambda total, one: total + one["tokens"],
            ).alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and unescaped `text` of each turn of a formatted text. Attachments stay placeholders."""
    tags = "|".join([*ROLE_TAGS.values(), OTHER_TURN_TAG])
    roles = create_map(
        *[lit(name) for role, tag in ROLE_TAGS.items() for name in (tag, role)]
    )
    heading = rf"(?s)\A(?:{BEGIN})?(?:\[{OTHER_ROLE_TAG}\](.*?)\[/{OTHER_ROLE_TAG}\])?\[({tags})\]"

    def turn(chunk: Column) -> Column:
        whole, other_role, tag = (
            regexp_extract(chunk, heading, group) for group in range(3)
        )
        role = coalesce(try_element_at(roles, tag), unescape(other_role))
        return struct(
            role.alias("role"), unescape(substr(chunk, length(whole) + 1)).alias("text")
        )

    closed = let(
        split(formatted, rf"\[/(?:{tags})\]"),
        lambda chunks: F.slice(chunks, 1, F.size(chunks) - 1),
    )
    return transform(closed, turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    pieces = transform(
        loss_spans,
        lambda span: substring(formatted, span.start + 1, span.end - span.start),
    )
    return unescape(array_join(pieces, ""))


def _with_segments(turns: DataFrame, size: int) -> DataFrame:
    """Add the `segment`: a range of turn numbers, or, where ties overfill that, a share of one number's rows."""

    def segment(first_turn: Column, share: Column) -> Column:
        return (
            struct(first_turn, share)
            .cast("struct<first_turn: bigint, share: bigint>")
            .alias("segment")
        )

    number = coalesce("turn", lit(size - 1))
    first = number - pmod(number, lit(size))
    # Inside a struct, null ids are equal in a join.
    ranged = turns.withColumn("range", struct("conv_id", first.alias("first")))
    sizes = [F.sum("count").alias("rows"), ceil(F.max("count") / size).alias("shares")]
    overfull = (
        ranged.groupBy("range", "turn")
        .count()
        .groupBy("range")
        .agg(*sizes)
        .filter(col("rows") > size)
    )
    if overfull.isEmpty():
        return turns.select("*", segment(first, lit(0)))

    ordinary = join_lookup(ranged, overfull, ["range"], "left_anti").select(
        *turns.columns, segment(first, lit(0))
    )
    copies = (
        join_lookup(ranged, overfull, ["range"])
        .groupBy(*turns.columns, "shares")
        .count()
    )
    share = pmod(F.hash("role", "content").cast("bigint") + col("lot"), col("shares"))
    return ordinary.unionByName(
        copies.withColumn(
            "lot", explode(indices(ceil(col("count") / size).cast("int")))
        )
        .withColumn(
            "copy",
            explode(
                indices(least(expr(f"count - lot * {size}L"), lit(size)).cast("int"))
            ),
        )
        .select(*turns.columns, segment(number, share))
    )


def _flatten_parts(parts: Column, flattener: PartFlattener) -> Column:
    """A turn's `text`, and its `attachments` with their positions in it."""

    def append(so_far: Column, piece: Column) -> Column:
        attachment = _shift_attachment(piece["attachment"], length(so_far["text"]))
        attachments = concat(so_far["attachments"], array_compact(array(attachment)))
        return struct(
            concat(so_far["text"], piece["text"]).alias("text"),
            attachments.alias("attachments"),
        )

    nothing = struct(lit(""), array()).cast(
        f"struct<text: string, attachments: array<{_ATTACHMENT_SCHEMA}>>"
    )
    return aggregate(
        transform(parts, lambda part: flattener.visit(part)), nothing, append
    )


def _get_role_delimiters(role: Column) -> tuple[Column, Column]:
    """What opens and closes a turn. A role that has no tag of its own is spelled out."""
    opening = concat(
        lit(f"[{OTHER_ROLE_TAG}]"),
        escape(role),
        lit(f"[/{OTHER_ROLE_TAG}][{OTHER_TURN_TAG}]"),
    )
    closing = lit(f"[/{OTHER_TURN_TAG}]")
    for name, tag in ROLE_TAGS.items():
        opening = when(role == name, f"[{tag}]").otherwise(opening)
        closing = when(role == name, f"[/{tag}]").otherwise(closing)
    return opening, closing


def _shift_attachment(attachment: Column, distance: Column) -> Column:
    return attachment.withField("position", attachment["position"] + distance)


def _ceil_units(amount: Column) -> Column:
    return greatest(ceil(when(amount < 2**31, amount)), lit(1))


def _to_html_entity(character: str) -> str:
    return f"&#{ord(character)};"
