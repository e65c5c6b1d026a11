"""Normalize chat and instruction records in different layouts to a list of turns, using only built-in functions.

A record is a nested object whose schema fingerprint is the hash of its sorted field paths, e.g. `$.messages[].role`.
Each distinct fingerprint is matched once against the declared layouts to select the mapping for its records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    nullif,
    sequence,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hoopcast.llm.staging import materialize_large

MAX_DEPTH = 6
MAX_BROADCAST_SCHEMAS = 100_000
TURNS_PER_RECORD = 1_024
TURNS = "array<struct<role: string, text: string>>"

# Maps role names used by other layouts to "user" and "assistant".
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn read from `path`. Any text at the `addition` path is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    @property
    def required(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _get_text_at_path(record, self.path)
        if self.addition:
            text = concat_ws(
                "\n\n", text, nullif(_get_text_at_path(record, self.addition), lit(""))
            )
        turn_array = array(_make_turn(lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn.text != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """A list of message objects, each with a `role` field and a `text` field."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [f"{self.path}[].{self.role}"]

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            role = _get_text_at_path(message, f"$.{self.role}")
            alias_cases = (
                when(role == alias, name) for alias, name in self.aliases.items()
            )
            return _make_turn(
                coalesce(*alias_cases, role),
                _get_text_at_path(message, f"$.{self.text}"),
            )

        return transform(_get_array_at_path(record, self.path), message_to_turn)


@dataclass(frozen=True)
class History:
    """An optional list of earlier exchanges, each a `[user_text, assistant_text]` pair."""

    path: str

    @property
    def required(self) -> list[str]:
        return []

    def turns(self, record: Column) -> Column:
        def pair_to_turns(pair: Column) -> Column:
            roles = enumerate(("user", "assistant"))
            return array(
                *(
                    _make_turn(lit(role), _get_text_at_path(pair, f"$[{index}]"))
                    for index, role in roles
                )
            )

        return flatten(transform(_get_array_at_path(record, self.path), pair_to_turns))


Layouts = Mapping[str, Sequence[Turn | Messages | History]]

_PREAMBLE_TURNS = (Turn("system", "$.system", optional=True), History("$.history"))

# A record matches the first layout whose required paths are all present.
LAYOUTS: Layouts = {
    "messages": (*_PREAMBLE_TURNS, Messages("$.messages", "role", "content")),
    "conversations": (
        *_PREAMBLE_TURNS,
        Messages("$.conversations", "from", "value", ROLE_ALIASES),
    ),
    "contents": (
        Turn("system", "$.system_instruction.parts", optional=True),
        Messages("$.contents", "role", "parts", ROLE_ALIASES),
    ),
    "instruction": (
        *_PREAMBLE_TURNS,
        Turn("user", "$.instruction", addition="$.input"),
        Turn("assistant", "$.output"),
    ),
    "prompt_completion": (
        *_PREAMBLE_TURNS,
        Turn("user", "$.prompt"),
        Turn("assistant", "$.completion"),
    ),
    "prompt_response": (
        *_PREAMBLE_TURNS,
        Turn("user", "$.prompt"),
        Turn("assistant", "$.response"),
    ),
    "question_answer": (
        *_PREAMBLE_TURNS,
        Turn("user", "$.question", addition="$.context"),
        Turn("assistant", "$.answer"),
    ),
}


def normalize_turns(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    key: Sequence[str] = ("conv_id",),
    max_broadcast: int = MAX_BROADCAST_SCHEMAS,
) -> DataFrame:
    """Return each row's `key` columns and the schema `fingerprint`, `layout` and `turns` of its `record`.

    `record` is a JSON string, struct or variant, and a turn is `(role, text)`. Null roles and texts become empty
    strings, and multipart content is the concatenation of its `text` fields. Null, unmatched and unparseable records
    are kept with a null layout and null turns; Spark cannot parse JSON strings over 20 million characters. Duplicate
    rows and rows with null keys are all converted, other columns are ignored, and empty input returns an empty result.

    Up to `max_broadcast` of the most common schemas use a broadcast join. Only records with rarer schemas, which
    cannot be hot keys, are shuffled for a sort-merge join.
    """
    schemas = profile_schemas(records, layouts)
    fingerprinted = _with_schema_fingerprints(records, key).drop("paths")
    n_schemas, n_records = schemas.agg(count("*"), F.sum("n_records")).first()
    is_common = (
        lit(True)
        if n_schemas <= max_broadcast
        else col("n_records") >= n_records / max_broadcast
    )
    common, rare = (
        schemas.filter(condition).select("fingerprint", "layout")
        for condition in (is_common, ~is_common)
    )
    with_layout = fingerprinted.join(broadcast(common), "fingerprint")
    if n_schemas > max_broadcast:
        rare_records = fingerprinted.join(broadcast(common), "fingerprint", "left_anti")
        with_layout = with_layout.union(
            rare_records.join(rare.hint("merge"), "fingerprint")
        )

    layout_cases = (
        when(
            col("layout") == name,
            concat(*(part.turns(col("record")) for part in parts)),
        )
        for name, parts in layouts.items()
    )
    return with_layout.select(
        *key,
        "fingerprint",
        "layout",
        coalesce(*layout_cases).cast(TURNS).alias("turns"),
    )


def profile_schemas(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return one row per schema `fingerprint` with its field `paths`, `n_records` and matching `layout`.

    Rows with a null layout identify schemas that still need a mapping.
    """
    by_schema = _with_schema_fingerprints(records).groupBy("fingerprint")
    schema_counts = by_schema.agg(
        F.min("paths").alias("paths"), count("*").alias("n_records")
    )

    def has_required_paths(parts: Sequence[Turn | Messages | History]) -> Column:
        path_checks = (
            array_contains("paths", path) for part in parts for path in part.required
        )
        return reduce(and_, path_checks, lit(True))

    matched_layout = coalesce(
        *(when(has_required_paths(parts), name) for name, parts in layouts.items())
    )
    return materialize_large(schema_counts.withColumn("layout", matched_layout))


def build_message_records(
    df: DataFrame, turns_per_record: int | None = TURNS_PER_RECORD
) -> DataFrame:
    """Aggregate `df(conv_id, turn, role, text)` into one `record` in the "messages" layout per `conv_id` and `part`.

    Every row becomes a message, including duplicates. Messages are sorted by turn (nulls last), role and text. Each
    part covers `turns_per_record` turn numbers, which spreads very large conversations across tasks; rows with a null
    turn get a null part. Concatenating the formatted parts gives the full conversation. `None` disables splitting.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    message = struct(role.alias("role"), text.alias("content")).alias("message")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", message)))
    part = (
        floor(col("turn") / turns_per_record)
        if turns_per_record
        else lit(0).cast("long")
    )
    # Repartition first: map-side aggregation would not reduce the amount of text shuffled.
    shuffled = df.select(
        "conv_id", part.alias("part"), "turn", "role", "text"
    ).repartition("conv_id", "part")
    return shuffled.groupBy("conv_id", "part").agg(
        struct(sorted_turns["message"].alias("messages")).alias("record")
    )


def extract_field_paths(record: Column, max_depth: int = MAX_DEPTH) -> Column:
    """Return the sorted, distinct paths of a variant's non-null values, up to `max_depth` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = parent.value.try_cast("map<string, variant>")
        items = parent.value.try_cast("array<variant>")
        field_nodes = transform(
            map_entries(fields),
            lambda f: make_node(concat(parent.path, lit("."), f.key), f.value),
        )
        item_nodes = transform(
            items, lambda item: make_node(concat(parent.path, lit("[]")), item)
        )
        return F.filter(
            coalesce(field_nodes, item_nodes, array()),
            lambda child: ~is_variant_null(child.value),
        )

    def expand_level(state: Column, _depth: Column) -> Column:
        level = flatten(transform(state.level, get_children))
        paths = array_union(state.paths, state.level.path)
        return struct(level.alias("level"), paths.alias("paths"))

    root = struct(array(make_node(lit("$"), record)), array())
    initial = root.cast(
        "struct<level: array<struct<path: string, value: variant>>, paths: array<string>>"
    )
    return aggregate(
        sequence(lit(0), lit(max_depth)),
        initial,
        expand_level,
        lambda state: sort_array(state.paths),
    )


def _with_schema_fingerprints(records: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    to_variant = {"string": try_parse_json, "variant": col}.get(
        dict(records.dtypes)["record"], to_variant_object
    )
    parsed = records.select(*key, to_variant("record").alias("record"))
    with_paths = parsed.withColumn("paths", extract_field_paths(col("record")))
    return with_paths.withColumn("fingerprint", xxhash64("paths"))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _get_array_at_path(value: Column, path: str) -> Column:
    return coalesce(try_variant_get(value, path, "array<variant>"), array())


def _get_text_at_path(value: Column, path: str) -> Column:
    parts = try_variant_get(value, path, "array<variant>")
    joined_text = array_join(
        transform(parts, lambda part: try_variant_get(part, "$.text", "string")), ""
    )
    return coalesce(joined_text, try_variant_get(value, path, "string"), lit(""))
