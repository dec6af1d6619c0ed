"""Text normalization with a SentencePiece character map, the first step of tokenization.

The longest matching rule is applied at each position. The tokenizers library can also load these
maps, but it applies the shortest match to a whole grapheme and drops the remainder, which corrupts
decomposed Vietnamese, Hangul and half-width kana. This module parses and applies the rules instead.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# The map is a double-array trie of 32-bit units. These bit flags mark a unit that terminates a
# rule, has an offset in blocks of 256 units, or stores a rule's value rather than a node.
ENDS_RULE = 1 << 8
FAR_OFFSET = 1 << 9
IS_VALUE = 1 << 31
OFFSET_SHIFT, UNIT_BYTES = 10, 4


class CharacterMap:
    """A parsed precompiled character map. ``rules`` maps source strings to their replacements."""

    def __init__(self, precompiled: bytes):
        self.rules = dict(_parse_rules(precompiled)) if precompiled else {}
        self._longest = max(map(len, self.rules), default=0)
        self._singles = {
            ord(source): target
            for source, target in self.rules.items()
            if len(source) == 1
        }
        continuation_chars = re.escape(
            "".join(sorted({char for source in self.rules for char in source[1:]}))
        )
        # No rule crosses a cluster boundary, and only single-character rules match outside clusters.
        self._cluster = re.compile(
            f"(?s).[{continuation_chars}]+" if continuation_chars else "(?!)"
        )

    def apply(self, text: str) -> str:
        """Apply the rules in a single left-to-right pass. Replacements are not rescanned."""
        return "".join(self._parts(text)) if self.rules else text

    def _parts(self, text: str) -> Iterator[str]:
        pos = 0
        for cluster in self._cluster.finditer(text):
            yield text[pos : cluster.start()].translate(self._singles)
            pos, end = cluster.span()
            while pos < end:
                stops = range(min(pos + self._longest, end), pos, -1)
                source = next(
                    (text[pos:stop] for stop in stops if text[pos:stop] in self.rules),
                    text[pos],
                )
                yield self.rules.get(source, source)
                pos += len(source)
        yield text[pos:].translate(self._singles)


def _parse_rules(precompiled: bytes) -> Iterator[tuple[str, str]]:
    """Yield the rules from a buffer holding a size header, the trie and null-terminated targets."""
    trie_end = UNIT_BYTES + int.from_bytes(precompiled[:UNIT_BYTES], "little")
    if trie_end > len(precompiled):
        raise ValueError("the character map is cut off")
    units = np.frombuffer(precompiled[UNIT_BYTES:trie_end], "<u4").tolist()
    # A child's index is its parent's base XOR the input byte, which it stores as a check label.
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if not unit & IS_VALUE and (byte := unit & 0xFF):
            children[index ^ byte].append((index, bytes([byte])))

    stack = [(0, b"")]
    while stack:
        index, prefix = stack.pop()
        base = index ^ (
            units[index] >> OFFSET_SHIFT << (8 if units[index] & FAR_OFFSET else 0)
        )
        if units[index] & ENDS_RULE:
            start = trie_end + units[base] - IS_VALUE
            yield prefix.decode(), precompiled[
                start : precompiled.index(0, start)
            ].decode()
        stack += [(child, prefix + byte) for child, byte in children[base]]
