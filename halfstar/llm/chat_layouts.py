"""Convert chat and instruction records with different layouts to canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Records
with the same fingerprint share a schema, so matching layouts are resolved once per fingerprint.
Layouts are declarative: to support a new format, define a layout and pass it in.

Layouts compose, so a record with a history and a current exchange yields turns from both. Values
are read through a cursor that tracks what was consumed, and unread values are reported by path.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import Any, NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.tasks import make_batch_udf
from halfstar.operators.lookups import Lookup
from halfstar.sources.scratch import materialize

TURNS_TYPE = "array<struct<role: string, text: string>>"
# Joins multiple values within one turn, such as an instruction and its input.
PART_SEPARATOR = "\n\n"
# Maximum number of turns to collect into one row.
MAX_ROW_TURNS = 256
# Values treated as missing.
EMPTY_VALUES = (None, "", [], {})


class RecordCursor(NamedTuple):
    """A value, its location in a record (``place``), and the shared set of locations read so far."""

    value: Any
    place: tuple[str | int, ...]
    read: set[tuple]

    def find(self, path: str) -> list[RecordCursor]:
        """Return cursors matching a path, where ``[]`` selects all list items and ``[0]`` the first."""
        matches = [self]
        for segment in _parse_path(path):
            matches = [child for cursor in matches for child in cursor._within(segment)]
        return matches

    def texts(self, path: str, as_json: bool = False) -> Iterator[str]:
        """Read scalars at a path as text, plus containers if ``as_json``. Lone surrogates become "?"."""
        for value, location, _ in self.find(path):
            if value not in EMPTY_VALUES and (
                as_json or not isinstance(value, dict | list)
            ):
                self.read.add(location)
                text = (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, ensure_ascii=False)
                )
                yield text.encode(errors="replace").decode()

    def unread_paths(self) -> set[str]:
        """Return the paths of all unread, non-empty leaf values under this cursor."""
        unread, stack = set(), [(self.value, self.place)]
        while stack:
            value, location = stack.pop()
            if location in self.read or value in EMPTY_VALUES:
                continue
            if isinstance(value, dict | list):
                items = value.items() if isinstance(value, dict) else enumerate(value)
                stack += [(item, (*location, key)) for key, item in items]
            else:
                path = "".join(
                    "[]" if isinstance(key, int) else f".{key}" for key in location
                )
                unread.add(path.removeprefix(".").encode(errors="replace").decode())
        return unread

    def _within(self, segment: str | slice) -> list[RecordCursor]:
        if isinstance(segment, slice):
            keys = (
                range(len(self.value))[segment] if isinstance(self.value, list) else ()
            )
        else:
            keys = (
                [segment]
                if isinstance(self.value, dict) and segment in self.value
                else ()
            )
        return [
            RecordCursor(self.value[key], (*self.place, key), self.read) for key in keys
        ]


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for one turn: text from ``texts``, and role from ``role_path`` or a constant.

    Values at ``objects``, such as tool calls, are appended to the text as JSON. An ``optional`` turn
    is skipped if it has no text.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    optional: bool = False
    objects: tuple[str, ...] = ()

    def read(self, record: RecordCursor) -> Iterator[tuple[str, str]]:
        """Yield the (role, text) pair, unless the turn is optional and empty."""
        parts = [part for path in self.texts for part in record.texts(path)]
        parts += [
            part for path in self.objects for part in record.texts(path, as_json=True)
        ]
        if parts or not self.optional:
            role = (
                "".join(record.texts(self.role_path)) if self.role_path else self.role
            )
            yield role, PART_SEPARATOR.join(parts)


@dataclass(frozen=True)
class RepeatedTurnSpec:
    """Turn specs applied to every item at ``path``. Their paths are relative to that item."""

    path: str
    turns: tuple[TurnSpec, ...]

    def read(self, record: RecordCursor) -> Iterator[tuple[str, str]]:
        """Yield (role, text) pairs in item order."""
        for item in record.find(self.path):
            for turn in self.turns:
                yield from turn.read(item)


@dataclass(frozen=True)
class ChatLayout:
    """Field mapping for records that contain all ``required`` paths.

    ``roles`` maps lowercase aliases to canonical roles; unknown roles pass through unchanged.
    """

    name: str
    required: tuple[str, ...]
    parts: tuple[TurnSpec | RepeatedTurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)
# Canonical roles and their common aliases.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "gpt", "chatgpt", "bot", "model", "ai"),
    "tool": ("tool", "function", "observation"),
}
ROLE_BY_ALIAS = {name: role for role, names in ROLE_ALIASES.items() for name in names}


def make_dialogue_layout(
    name: str,
    path: str,
    role_field: str,
    text_field: str,
    roles: Mapping = ROLE_BY_ALIAS,
) -> ChatLayout:
    """Build a layout for a list of turns, supporting multipart content and tool calls."""
    text_paths = text_field, f"{text_field}[]", f"{text_field}[].text"
    turn = TurnSpec(
        text_paths, role_path=role_field, objects=("tool_calls[]", "function_call")
    )
    return ChatLayout(
        name,
        (f"{path}.{role_field}", f"{path}.{text_field}"),
        (SYSTEM_TURN, RepeatedTurnSpec(path, (turn,))),
        roles,
    )


def history(
    name: str, required_path: str, prompt_path: str, response_path: str
) -> ChatLayout:
    """Build a layout for a ``history`` list of earlier prompt/response pairs."""
    turns = TurnSpec((prompt_path,), "user"), TurnSpec((response_path,), "assistant")
    return ChatLayout(
        name, (required_path,), (SYSTEM_TURN, RepeatedTurnSpec("history[]", turns))
    )


def make_qa_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    """Build a layout for one prompt/response pair. Prompt paths after the first are optional."""
    specs = (
        SYSTEM_TURN,
        TurnSpec(prompt_paths, "user"),
        TurnSpec((response_path,), "assistant"),
    )
    return ChatLayout(name, (prompt_paths[0], response_path), specs)


# Common layouts, in the order their turns appear in a conversation. "turns" is already canonical.
LAYOUTS = (
    history("history", "history[].response", "prompt", "response"),
    history("history_pairs", "history[][]", "[0]", "[1]"),
    make_dialogue_layout("history_messages", "history[]", "role", "content"),
    make_dialogue_layout("messages", "messages[]", "role", "content"),
    make_dialogue_layout("turns", "turns[]", "role", "text", roles={}),
    make_dialogue_layout("speakers", "conversations[]", "from", "value"),
    make_qa_layout("instruction_output", ("instruction", "input", "context"), "output"),
    make_qa_layout(
        "instruction_response", ("instruction", "input", "context"), "response"
    ),
    make_qa_layout("prompt_completion", ("prompt",), "completion"),
    make_qa_layout("prompt_response", ("prompt",), "response"),
    make_qa_layout("question_answer", ("question", "context"), "answer"),
)


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record``, adding ``fingerprint``, ``layout``, ``turns`` and ``unread``.

    All matching layouts are applied in order, and ``layout`` joins their names with ``+``. Turn specs
    shared between layouts are applied once. Every value ends up in a turn or is reported as unread.

    Null roles and texts become empty strings. No rows are dropped: unmatched records get null turns,
    and null or invalid JSON gets null in all four columns. Duplicate rows are preserved, empty input
    produces empty output, and existing columns with these names are overwritten. Does not shuffle.
    """
    result_type = (
        f"fingerprint string, layout string, turns {TURNS_TYPE}, unread array<string>"
    )
    convert_udf = make_batch_udf(
        records.sparkSession, partial(_convert_records, layouts), result_type
    )
    return with_struct_fields(records, convert_udf(text_or_empty("record")))


def count_records_by_shape(converted_df: DataFrame) -> DataFrame:
    """Count records per schema fingerprint to identify schemas that still need a layout."""
    return converted_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("n_records")
    )


def count_unread_paths(converted_df: DataFrame) -> DataFrame:
    """Count records with an unread value, grouped by ``layout`` and ``path``."""
    paths_df = converted_df.select("layout", F.explode("unread").alias("path"))
    return paths_df.groupBy("layout", "path").agg(F.count("*").alias("n_records"))


def collect_turns(turns_df: DataFrame, max_turns: int = MAX_ROW_TURNS) -> DataFrame:
    """Aggregate (``turn``, ``role``, ``text``) rows into an ordered ``turns`` array per ``conv_id``.

    Conversations of up to ``max_turns`` become one row with a null ``part``. Longer ones go through
    a distributed sort and are chunked into rows of at most ``max_turns``, with increasing ``part``.

    Duplicate rows are kept. Null turn numbers sort last, and ties are broken by role and text.
    Null roles and texts become empty strings, and a null ``conv_id`` forms its own group.
    """
    message = F.struct(
        *(text_or_empty(name).alias(name) for name in ("role", "text"))
    ).alias("said")
    entry = F.struct(F.isnull("turn").alias("unnumbered"), "turn", message).alias(
        "entry"
    )
    entries_df = turns_df.select("conv_id", entry)
    oversized_df = (
        turns_df.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    oversized_lookup = Lookup.of(materialize(oversized_df.select("conv_id")), "conv_id")
    unchunked_df = oversized_lookup.missing(entries_df).withColumn(
        "part", F.lit(None).cast("bigint")
    )
    # Range partition boundaries are resampled in each job, so materialize to keep part ids stable.
    part = F.expr(f"monotonically_increasing_id() DIV {max_turns}")
    chunked_df = materialize(
        oversized_lookup.matching(entries_df)
        .sort("conv_id", "entry")
        .withColumn("part", part)
    )
    sorted_entries = F.sort_array(F.collect_list("entry"))
    return (
        unchunked_df.union(chunked_df)
        .groupBy("conv_id", "part")
        .agg(sorted_entries["said"].alias("turns"))
    )


def get_field_paths(value: Any, prefix: str = "") -> set[str]:
    """Recursively collect all field paths, using ``[]`` for list elements."""
    if isinstance(value, list):
        nested_list_paths = {f"{prefix}[]"} if prefix.endswith("[]") else set()
        return nested_list_paths.union(
            *(get_field_paths(item, f"{prefix}[]") for item in value)
        )
    if not isinstance(value, dict):
        return set()
    paths = {f"{prefix}.{key}" if prefix else key: item for key, item in value.items()}
    return set(paths).union(
        *(get_field_paths(item, path) for path, item in paths.items())
    )


def _convert_records(
    layouts: Sequence[ChatLayout], records: list[str]
) -> Iterator[tuple]:
    layout_cache: dict[str, tuple[str, dict]] = {}
    for raw_json in records:
        try:
            record = RecordCursor(json.loads(raw_json), (), set())
            paths = get_field_paths(record.value)
        except (ValueError, RecursionError):
            yield None, None, None, None
            continue
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = _merge_layouts(
                [layout for layout in layouts if paths >= {*layout.required}]
            )
        name, roles_by_spec = layout_cache[fingerprint]
        turns = [
            (roles.get(role.strip().lower(), role), text)
            for spec, roles in roles_by_spec.items()
            for role, text in spec.read(record)
        ]
        yield fingerprint, name or None, turns if name else None, sorted(
            record.unread_paths()
        )


def _merge_layouts(
    layouts: Sequence[ChatLayout],
) -> tuple[str, dict[TurnSpec | RepeatedTurnSpec, Mapping[str, str]]]:
    """Return the combined name and each distinct spec's role map, preserving each layout's order."""
    specs: list[TurnSpec | RepeatedTurnSpec] = []
    for layout in layouts:
        insert_index = len(specs)
        for spec in reversed(layout.parts):
            if spec in specs:
                insert_index = specs.index(spec)
            else:
                specs.insert(insert_index, spec)
    roles_by_spec = {spec: layout.roles for layout in layouts for spec in layout.parts}
    return "+".join(layout.name for layout in layouts), {
        spec: roles_by_spec[spec] for spec in specs
    }


@cache
def _parse_path(path: str) -> list[str | slice]:
    segments = re.findall(r"([^.\[]+)|\[(\d*)\]", path)
    return [
        key or (slice(int(index), int(index) + 1) if index else slice(None))
        for key, index in segments
    ]
