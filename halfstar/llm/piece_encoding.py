"""SentencePiece encoding and decoding, backed by the tokenizers library.

The model is rebuilt from its file and rejected unless it encodes and decodes a set of probe strings
identically to sentencepiece. :func:`check_parity` runs the encoding comparison on a whole corpus.

The tokenizers library uses about 80x the input size in memory, so long texts are encoded in chunks,
split only at boundaries that no piece can span. Long id sequences are also decoded in chunks.
"""

import os
from collections.abc import Iterable, Iterator, Sequence, Sized
from functools import cached_property, partial
from itertools import chain, filterfalse, pairwise
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.piece_model import BYTE, CONTROL, METASPACE, UNKNOWN, PieceModel
from halfstar.llm.tasks import make_arrow_udf, make_batch_udf

# Threads per task. Set spark.task.cpus to the same value to reserve cores for them.
DEFAULT_THREADS = 2
# A worker clears its word cache once it holds more than this many ids (about 60 MB).
MAX_REMEMBERED_IDS = 800_000
WORDS_PER_LINE = 64
# A chunk ends at the first safe boundary after CHUNK characters or ids. Chunks are then batched.
CHUNK, CHUNKS_PER_STEP = 32_768, 4
# Inputs that often break rebuilt models: unusual whitespace, special tokens and rare characters.
EDGE_CASE_PROBES = (
    "",
    " leading and trailing ",
    "closing marker▁",
    "tab\tnew\nline\r\n\n",
    "<s> </s> <unk> <0x41>",
    "3.14159 1,000,000",
    "\x00 \u00a0 ꙮ \U0001f9ea \U0010ffff",
    *(f"a{' ' * width}b" for width in range(1, 40)),
)
PIECES_PER_PROBE = 16


class PieceCodec:
    """Batch encoder and decoder, serialized to executors as the bytes of its model file."""

    def __init__(self, content: bytes, threads: int = DEFAULT_THREADS):
        self._content = content
        self._threads = threads
        self._model = PieceModel.parse(content)
        # Out-of-vocabulary ids are clipped to the trailing CONTROL sentinel.
        self._kinds = np.array(
            [*(piece.kind for piece in self._model.pieces), CONTROL], np.uint8
        )
        self._by_words = self._model.encodes_words_apart()
        self._starts_word = np.array(
            [text[0] == METASPACE for text, _, _ in self._model.pieces]
        )
        self._word_ids: dict[str, bytes] = {}
        self._n_remembered_ids = 0

    def __reduce__(self):
        return PieceCodec, (self._content, self._threads)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text to piece ids, without BOS or EOS tokens."""
        encoded = self._encode_mapped(list(map(self._model.character_map.apply, texts)))
        return [
            ids if len(ids) or not text else self._emptied
            for text, ids in zip(texts, encoded)
        ]

    def decode(self, sequences: Sequence[Sequence[int]]) -> list[str]:
        """Decode each id sequence to text, skipping control and out-of-vocabulary ids."""
        runs = [
            list(self._known_runs(np.asarray(ids, dtype=np.int32))) for ids in sequences
        ]
        batches = _batch_chunks(
            run.tolist() for seq_runs in runs for run, _ in seq_runs
        )
        decoded = chain.from_iterable(
            self._tokenizer.decode_batch(b, False) for b in batches
        )
        texts = (
            "".join([next(decoded) + suffix for _, suffix in seq_runs])
            for seq_runs in runs
        )
        return [self._without_prefix(text).replace(METASPACE, " ") for text in texts]

    def agrees(self, texts: list[str], sequences: list[Sequence[int]]) -> list[bool]:
        """Return whether each id sequence matches the sentencepiece encoding of its text."""
        expected = self._original.encode(texts, num_threads=self._threads)
        return list(map(np.array_equal, sequences, expected))

    def verify(self) -> None:
        """Raise if the two libraries differ on any edge case, piece or normalisation rule."""
        words = [piece.text.replace(METASPACE, " ") for piece in self._model.pieces]
        words += self._model.character_map.rules
        starts = range(0, len(words), PIECES_PER_PROBE)
        probes = [
            *EDGE_CASE_PROBES,
            *("".join(words[i : i + PIECES_PER_PROBE]) for i in starts),
        ]
        sequences = [ids.tolist() for ids in self.encode(probes)]
        decoded = zip(self.decode(sequences), map(self._original.decode, sequences))
        for probe, same_ids, (actual, expected) in zip(
            probes, self.agrees(probes, sequences), decoded
        ):
            if not same_ids or actual != expected:
                raise ValueError(
                    f"the rebuilt model differs from the original on {probe!r}"
                )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # The library sizes its thread pool from the environment, once per process.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        return self._model.tokenizer()

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _emptied(self) -> np.ndarray:
        """The ids for a text that normalises to an empty string: at most the dummy prefix."""
        prefix = (
            METASPACE
            if self._model.adds_prefix and not self._model.trims_spaces
            else ""
        )
        return np.array(
            [token.id for token in self._tokenizer.model.tokenize(prefix)], np.int32
        )

    def _encode_mapped(self, texts: list[str]) -> list[np.ndarray]:
        splits = list(map(self._text_cuts, texts))
        # Overlap chunks by one character, so the dummy prefix is discarded with the overlap.
        chunks = (
            text[max(a - 1, 0) : b]
            for text, offsets in zip(texts, splits)
            for a, b in pairwise(offsets)
        )
        encoded = chain.from_iterable(map(self._encode_chunks, _batch_chunks(chunks)))

        def next_chunk_ids(text: str, start: int) -> np.ndarray:
            return next(encoded)[
                len(self._encode_whole([text[start - 1]])[0]) if start else 0 :
            ]

        chunk_ids = (
            [next_chunk_ids(text, start) for start in offsets[:-1]]
            for text, offsets in zip(texts, splits)
        )
        return list(map(np.concatenate, chunk_ids))

    def _text_cuts(self, text: str) -> list[int]:
        splits = [0]
        while len(splits) == 1 or splits[-1] < len(text):
            offsets = range(splits[-1] + CHUNK, len(text))
            splits.append(
                next(
                    (i for i in offsets if self._model.is_boundary(text, i)), len(text)
                )
            )
        return splits

    def _encode_chunks(self, texts: list[str]) -> list[np.ndarray]:
        """Encode chunks, using the word cache wherever it produces identical ids."""
        word_lists = list(map(self._words, texts))
        self._remember(chain.from_iterable(word_lists))
        fallback = iter(
            self._encode_whole(
                [text for text, words in zip(texts, word_lists) if not words]
            )
        )
        packed = (
            b"".join(map(self._word_ids.__getitem__, words)) for words in word_lists
        )
        return [
            np.frombuffer(ids, np.int32) if ids else next(fallback) for ids in packed
        ]

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def _words(self, text: str) -> list[str]:
        """Split a text into words, or return ``[]`` if they cannot be encoded independently."""
        words = text.split(" ") if self._by_words and METASPACE not in text else []
        return words if all(words) else []

    def _remember(self, words: Iterable[str]) -> None:
        """Cache new words by encoding them in joined lines and splitting the ids at word starts."""
        if self._n_remembered_ids > MAX_REMEMBERED_IDS:
            self._word_ids, self._n_remembered_ids = {}, 0
        uncached = list(set(filterfalse(self._word_ids.__contains__, words)))
        lines = [
            uncached[i : i + WORDS_PER_LINE]
            for i in range(0, len(uncached), WORDS_PER_LINE)
        ]
        for line, ids in zip(lines, self._encode_whole(list(map(" ".join, lines)))):
            packed, starts = ids.tobytes(), ids.itemsize * np.flatnonzero(
                self._starts_word[ids]
            )
            spans = pairwise([*starts.tolist(), len(packed)])
            self._word_ids.update(
                zip(line, [packed[a:b] for a, b in spans], strict=True)
            )
            self._n_remembered_ids += len(ids)

    def _known_runs(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, str]]:
        """Yield chunks of known ids, each with the unknown-token text if an unknown id follows."""
        ids = ids[self._kinds.take(ids, mode="clip") != CONTROL]
        start = 0
        is_boundary = partial(self._starts_char, ids)
        for end in [*np.flatnonzero(self._kinds[ids] == UNKNOWN).tolist(), len(ids)]:
            while split := next(filter(is_boundary, range(start + CHUNK, end)), 0):
                yield ids[start:split], ""
                start = split
            yield ids[start:end], self._model.unknown_text if end < len(ids) else ""
            start = end + 1

    def _starts_char(self, ids: np.ndarray, index: int) -> bool:
        text, _, kind = self._model.pieces[ids[index]]
        return kind != BYTE or not "<0x80>" <= text <= "<0xBF>"

    def _without_prefix(self, decoded: str) -> str:
        if self._model.trims_spaces:
            return decoded.lstrip(METASPACE)
        return decoded.removeprefix(METASPACE) if self._model.adds_prefix else decoded


def load_codec(
    spark: SparkSession, model_path: str, threads: int = DEFAULT_THREADS
) -> Broadcast:
    """Rebuild, verify and broadcast a model. The broadcast is the size of the model file."""
    codec = PieceCodec(Path(model_path).read_bytes(), threads)
    codec.verify()
    return spark.sparkContext.broadcast(codec)


def encode_pieces(docs: DataFrame, codec: Broadcast) -> DataFrame:
    """Add ``piece_ids`` for each full text, without a shuffle. Null or empty text gives ``[]``.

    Rows are encoded independently, empty input gives empty output, and an existing ``piece_ids``
    column is replaced. Memory use is about 10x the text size, unless the text has long runs with no
    safe chunk boundary, such as one letter repeated a million times.
    """
    spark = docs.sparkSession
    encode_udf = make_batch_udf(
        spark, lambda batch: codec.value.encode(batch), "array<int>"
    )
    return with_struct_fields(
        docs, F.struct(encode_udf(text_or_empty()).alias("piece_ids"))
    )


def decode_pieces(encoded: DataFrame, codec: Broadcast) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column, skipping nulls and negative ids.

    The result equals the original text unless the model normalises it, or it contains a literal
    metaspace (U+2581), which decodes to a space.
    """

    def decode_batch(batch: pa.Array) -> list[str]:
        sequences = batch.fill_null([]).to_numpy(zero_copy_only=False)
        return codec.value.decode([ids[ids >= 0] for ids in sequences])

    decode_udf = make_arrow_udf(encoded.sparkSession, decode_batch, "string")
    return with_struct_fields(
        encoded, F.struct(decode_udf(F.col("piece_ids")).alias("decoded"))
    )


def encode_and_check(docs: DataFrame, codec: Broadcast) -> DataFrame:
    """Add ``piece_ids`` and ``round_trip`` (whether they decode back to the text) in one pass."""

    def check_round_trip(texts: list[str]) -> Iterable[tuple]:
        sequences = codec.value.encode(texts)
        return zip(sequences, map(eq, codec.value.decode(sequences), texts))

    schema = "piece_ids array<int>, round_trip boolean"
    encode_udf = make_batch_udf(docs.sparkSession, check_round_trip, schema)
    return with_struct_fields(docs, encode_udf(text_or_empty()))


def check_parity(encoded: DataFrame, codec: Broadcast) -> DataFrame:
    """Add ``same_ids``: whether ``piece_ids`` matches the sentencepiece encoding of ``text``."""

    def compare(rows: list[dict]) -> list[bool]:
        return codec.value.agrees(
            [row["text"] for row in rows], [row["piece_ids"] for row in rows]
        )

    parity_udf = make_batch_udf(encoded.sparkSession, compare, "boolean")
    same_ids = parity_udf(F.struct(text_or_empty().alias("text"), "piece_ids"))
    return with_struct_fields(encoded, F.struct(same_ids.alias("same_ids")))


def _batch_chunks(chunks: Iterable[Sized]) -> Iterator[list]:
    batch, size = [], 0
    for chunk in chunks:
        batch.append(chunk)
        size += len(chunk)
        if size >= CHUNK * CHUNKS_PER_STEP:
            yield batch
            batch, size = [], 0
    yield batch
