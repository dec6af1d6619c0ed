r"""Render chat turns as training text with a loss mask, and parse them back.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent special token injection,
``<|`` in the text is escaped as ``<\|``, ``<\|`` as ``<\\|``, and so on. Escaping is reversible and
leaves other backslashes unchanged. Roles are percent-encoded. There is no prefix or separator
between turns, so concatenating a conversation's rendered parts produces its full text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.llm.chat_layouts import TURNS_TYPE
from halfstar.llm.columns import with_struct_fields
from halfstar.llm.tasks import make_batch_udf

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Loss is computed only on this role's messages.
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<(?=\\*\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")


def format_chats(chats_df: DataFrame) -> DataFrame:
    """Render each row's ``turns``, adding ``formatted`` and ``loss_spans`` columns.

    Each span covers one assistant message, in end-exclusive code point offsets. Null ``turns`` yields
    nulls, an empty array yields an empty string, and null roles or texts are treated as empty. Empty
    input produces empty output. Existing columns with these names are overwritten. Does not shuffle.
    """
    result_type = (
        "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    )
    render_udf = make_batch_udf(
        chats_df.sparkSession, partial(map, _render_chat), result_type
    )
    return with_struct_fields(chats_df, render_udf(F.col("turns")))


def parse_chats(formatted_df: DataFrame) -> DataFrame:
    """Add ``turns`` and ``loss_text``, parsed using only ``formatted`` and ``loss_spans``."""
    result_type = f"turns {TURNS_TYPE}, loss_text string"
    parse_udf = make_batch_udf(
        formatted_df.sparkSession, partial(map, _parse_chat), result_type
    )
    return with_struct_fields(
        formatted_df, parse_udf(F.struct("formatted", "loss_spans"))
    )


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse the formatted text and compute its content sizes and SHA-256 digests per ``conv_id``.

    Compare these with digests of the source to verify that no turn was lost, injected or incorrectly
    masked. Rows with a ``part`` number are parsed separately and hashed incrementally in part order,
    so memory use is constant regardless of conversation length.
    """
    if "part" not in formatted_df.columns:
        formatted_df = formatted_df.withColumn("part", F.lit(None).cast("bigint"))
    lines_expr = "transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    parsed_df = parse_chats(formatted_df).selectExpr(
        "conv_id",
        "part",
        "bigint(array_size(turns)) AS n_turns",
        f"array_join({lines_expr}, '') AS turns_text",
        "loss_text",
        "bigint(length(formatted)) AS formatted_chars",
    )
    unchunked_df = parsed_df.where("part IS NULL").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns_text, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    chunked_df = (
        parsed_df.where("part IS NOT NULL AND n_turns IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            partial(_digest_conversations, to_arrow_schema(unchunked_df.schema)),
            unchunked_df.schema,
        )
    )
    return unchunked_df.union(chunked_df)


def escape(text: str) -> str:
    """Escape any sequence that could be mistaken for a special token."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _UNESCAPE_PATTERN.sub("<", text)


def _render_chat(turns: list[dict | None] | None) -> tuple:
    if turns is None:
        return None, None
    parts, spans, offset = [], [], 0
    for turn in filter(None, turns):
        header = f"{TURN_START}{quote(turn['role'] or '')}\n"
        body = escape(turn["text"] or "")
        if turn["role"] == TRAINED_ROLE:
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(header + body + TURN_END)
        offset += len(parts[-1])
    return "".join(parts), spans


def _parse_chat(row: dict) -> tuple:
    if (text := row["formatted"]) is None:
        return None, None
    turns = [
        (unquote(role), unescape(body)) for role, body in _TURN_PATTERN.findall(text)
    ]
    loss_segments = (
        text[span["start"] : span["end"]] for span in row["loss_spans"] or ()
    )
    return turns, "".join(map(unescape, loss_segments))


def _digest_conversations(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one digest row for each group of consecutive parts with the same ``conv_id``."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            turns_hash.update(part["turns_text"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in row], schema=schema)
