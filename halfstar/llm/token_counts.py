"""Exact token counts for a byte-level BPE tokenizer, without building token sequences.

Merges never cross pre-token boundaries, and many pre-tokens encode to a single token. These are
identified once by encoding each vocabulary entry on its own. Vocabulary membership is not enough,
because an entry may be unreachable through the merge rules. Single-token pre-tokens are counted
directly, and BPE runs only on the rest.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import filterfalse
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.tasks import make_batch_udf

# The pre-tokenization regex used by byte-level tokenizers.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits for the per-worker token count cache: number of entries, and characters per pre-token.
MAX_REMEMBERED, MAX_REMEMBERED_CHARS = 500_000, 32

# In the vocabulary, visible Latin-1 bytes map to themselves and the others to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizers library's count for the given tokenizer JSON file.

    No special tokens are added, but one that appears literally in a text counts as one token. There
    is no truncation, padding or shuffle. Null and empty texts have zero tokens. Rows are counted
    independently, empty input gives empty output, and an existing ``n_tokens`` is overwritten.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(Path(tokenizer_path).read_text("utf-8"))
    )
    count_udf = make_batch_udf(
        spark, lambda texts: map(counter.value.count, texts), "bigint"
    )
    return with_struct_fields(
        docs, F.struct(count_udf(text_or_empty()).alias("n_tokens"))
    )


class TokenCounter:
    """Counts tokens using a tokenizer definition and its verified single-token strings.

    Its size is proportional to the vocabulary.
    """

    def __init__(self, definition: str):
        added_tokens = _validate_and_get_added_tokens(json.loads(definition))
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = (
            re.compile("|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        self._definition = definition
        self._merged: dict[str, int] = {}
        self._agreed: set[str] = set()
        self.whole_tokens = frozenset(
            find_single_token_strings(Tokenizer.from_str(definition))
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        segments = self._added.split(text) if self._added else [text]
        return len(segments) - 1 + sum(map(self._count_ordinary, segments))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _count_ordinary(self, text: str) -> int:
        pre_tokens = self._pre_tokens(text)
        to_merge = list(filterfalse(self.whole_tokens.__contains__, pre_tokens))
        get_cached = self._merged.get
        n_merged = sum(
            [get_cached(pre_token) or self._merge(pre_token) for pre_token in to_merge]
        )
        return len(pre_tokens) - len(to_merge) + n_merged

    def _merge(self, pre_token: str) -> int:
        n_tokens = len(self._tokenizer.model.tokenize(_to_byte_level(pre_token)))
        if len(pre_token) <= MAX_REMEMBERED_CHARS:
            if len(self._merged) >= MAX_REMEMBERED:
                self._merged.clear()
            self._merged[pre_token] = n_tokens
        return n_tokens

    def _pre_tokens(self, text: str) -> list[str]:
        """Pre-tokenize with the fast regex, or with the library if they disagree on a character.

        The two may use different Unicode versions, so each new character is checked against both.
        """
        unverified = set(text) - self._agreed
        self._agreed.update(filter(self._is_classed_alike, unverified))
        return (
            PRE_TOKEN_PATTERN.findall(text)
            if unverified <= self._agreed
            else self._library_cut(text)
        )

    def _is_classed_alike(self, char: str) -> bool:
        probe = f"a{char}1{char}!{char}\t{char}"
        return PRE_TOKEN_PATTERN.findall(probe) == self._library_cut(probe)

    def _library_cut(self, text: str) -> list[str]:
        splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in splits]


def find_single_token_strings(tokenizer: Tokenizer) -> Iterator[str]:
    """Yield the vocabulary strings that encode to exactly one token."""
    decoder = decoders.ByteLevel()
    model = tokenizer.model
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        decoded = decoder.decode([entry])
        if _to_byte_level(decoded) == entry and len(model.tokenize(entry)) == 1:
            yield decoded


def _to_byte_level(string: str) -> str:
    return string.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def _validate_and_get_added_tokens(definition: dict) -> list[str]:
    """Validate that the tokenizer supports fast counting, and return its added token strings."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and not definition["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only a byte-level BPE that leaves texts as they are is supported"
        )
    return [token["content"] for token in added_tokens]
