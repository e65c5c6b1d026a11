"""Render turns as training text for a chat model and parse them back, using only built-in functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    col,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from hoopcast.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns

# Compute offsets and extract spans in chunks of this many turns, since doing so turn by turn takes quadratic time.
_TURNS_PER_CHUNK = 128


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end` and `separator`.

    Text is escaped to prevent turn injection: a backslash is inserted after the first character of any marker or
    `reserved` string. Already escaped occurrences get one more, so escaping is reversible. Roles are percent-encoded.

    The loss mask covers the text of `trained_roles` turns, plus their end markers if `train_on_turn_end` is set.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if min(map(len, self._controls)) < 2 or not self.role_end:
            raise ValueError(
                "A control string needs two characters, and a role needs an end"
            )
        first_chars = {token[0] for token in self._controls}
        suffixes = "".join(token[1:] for token in self._controls)
        if first_chars & set(suffixes + self.separator) or "\\" in "".join(
            self._controls
        ):
            raise ValueError(
                "Control strings must open with characters that occur nowhere else, and lack backslashes"
            )
        if any(
            re.match(r"[\w.*+%-]", prefix, re.ASCII)
            for prefix in (*first_chars, self.role_end)
        ):
            raise ValueError(
                "A marker must not open with a character that an encoded role can hold"
            )

    def render(self, turns: Column) -> Column:
        """Render turns as `(formatted, loss_spans)`. Spans are `(start, end)` in code points, with `end` exclusive."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), url_encode(turn.role), lit(self.role_end)
            )
            rendered = concat(
                header, self.escape(turn.text), lit(self.turn_end + self.separator)
            )
            is_trained = turn.role.isin(*self.trained_roles)
            return struct(
                rendered.alias("whole"),
                length(header).alias("head"),
                is_trained.alias("is_trained"),
            )

        def get_span(turn: Column, end: Column) -> Column:
            masked_suffix = (
                self.separator
                if self.train_on_turn_end
                else self.turn_end + self.separator
            )
            start = end - length(turn.whole) + turn["head"]
            return when(
                turn.is_trained,
                struct(start.alias("start"), (end - len(masked_suffix)).alias("end")),
            )

        def concat_turns(parts: Column) -> Column:
            spans = array_compact(
                zip_with(
                    parts, _running_totals(transform(parts.whole, _length)), get_span
                )
            )
            return struct(
                array_join(parts.whole, "").alias("formatted"),
                spans.alias("loss_spans"),
            )

        return _let(transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into turns."""

        def parse_turn(rendered: Column) -> Column:
            role = substring_index(rendered, self.role_end, 1)
            header_len = length(role) + len(self.role_end)
            text = substring(
                rendered,
                header_len + 1,
                length(rendered) - header_len - len(self.turn_end + self.separator),
            )
            return struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0),
            parse_turn,
        )

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span in the loss mask."""

        def slice_text(text: Column, start: Column, end: Column) -> Column:
            return substring(text, (start + 1).cast("int"), (end - start).cast("int"))

        def extract_span_texts(spans: Column) -> Column:
            base = spans[0].start
            return _let(
                slice_text(formatted, base, element_at(spans, -1).end),
                lambda chunk: transform(
                    spans,
                    lambda span: slice_text(chunk, span.start - base, span.end - base),
                ),
            )

        return transform(
            flatten(transform(_chunk_array(loss_spans), extract_span_texts)),
            self.unescape,
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(before=r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openers(before=r"\\++") + r"\\", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def _openers(self, before: str) -> str:
        """Build a regex that captures a control token's first character when followed by `before` and its remainder."""
        return (
            "("
            + "|".join(
                f"{re.escape(token[0])}(?={before}{re.escape(token[1:])})"
                for token in self._controls
            )
            + ")"
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
    key: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Return each row's `key` columns and the `fingerprint`, `layout`, `formatted` and `loss_spans` of its `record`.

    Records are parsed by `normalize_turns`; those matching no layout get null text and null spans. Null or empty text
    renders as an empty turn, with an empty span for trained roles, and long texts are not truncated. Duplicate rows
    and rows with null keys are all formatted, other columns are ignored, and empty input returns an empty result.
    """
    rendered = inline(F.array(template.render(col("turns"))))
    return normalize_turns(records, layouts, key).select(
        *key, "fingerprint", "layout", rendered
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how often `body` references it."""
    return transform(F.array(value), body)[0]


def _length(text: Column) -> Column:
    return length(text).cast("long")


def _chunk_array(values: Column) -> Column:
    starts = F.filter(
        sequence(lit(0), size(values), lit(_TURNS_PER_CHUNK)),
        lambda i: i < size(values),
    )
    return when(
        values.isNotNull(),
        transform(starts, lambda i: F.slice(values, i + 1, _TURNS_PER_CHUNK)),
    )


def _running_totals(values: Column) -> Column:
    def extend_totals(totals: Column, chunk: Column) -> Column:
        initial = F.array(zeroifnull(try_element_at(totals, lit(-1))))
        chunk_totals = aggregate(
            chunk, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return concat(totals, F.slice(chunk_totals, 2, _TURNS_PER_CHUNK))

    return _let(
        values,
        lambda array: aggregate(
            _chunk_array(array), F.array().cast("array<long>"), extend_totals
        ),
    )
