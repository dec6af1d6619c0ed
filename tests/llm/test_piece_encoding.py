import random
import struct
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from halfstar.llm import piece_encoding
from halfstar.llm import piece_model as proto
from halfstar.llm.piece_encoding import (
    PieceCodec,
    check_parity,
    decode_pieces,
    encode_and_check,
    encode_pieces,
    load_codec,
)
from halfstar.llm.queries import piece_round_trip
from halfstar.llm.tables import PIECE_MODEL, read_text_table, get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, make_prose
from tests.support import assert_rows, make_df

TEXT_FRAGMENTS = st.sampled_from(
    [" ", " " * 7, "\n", "▁", "<s>", "<0x41>", "the", "aa", "==", "-", "."]
)
TEXTS = st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def content():
    return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def original(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(spark):
    return load_codec(spark, get_tokenizer_path(PIECE_MODEL))


def encode_protobuf(fields):
    """Encode (field number, value) pairs as protobuf: small ints, floats and short bytes only."""
    message = b""
    for field_number, value in fields:
        if isinstance(value, bytes):
            wire_type, data = 2, bytes([len(value)]) + value
        elif isinstance(value, int):
            wire_type, data = 0, bytes([value])
        else:
            wire_type, data = 5, struct.pack("<f", value)
        tag = 8 * field_number + wire_type
        message += (
            bytes([tag]) if tag < 128 else bytes([tag % 128 + 128, tag // 128])
        ) + data
    return message


def make_unigram_model(byte_fallback, trim_whitespace, first_piece_type=proto.NORMAL):
    """Build a serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(1)
    words = [
        "".join(letters) for n in (1, 2, 3) for letters in product("abc", repeat=n)
    ]
    pieces = [
        ("<unk>", 0.0, proto.UNKNOWN),
        ("<s>", 0.0, proto.CONTROL),
        ("<", -9.0, first_piece_type),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, proto.BYTE) for byte in range(256 * byte_fallback)
    ]
    distinct_letter_words = [word for word in words if len(set(word)) == len(word)]
    for text in [
        "▁",
        "s",
        ">",
        *distinct_letter_words,
        *(f"▁{word}" for word in words),
    ]:
        pieces.append((text, -rng.uniform(2, 9), proto.NORMAL))
    entries = [
        encode_protobuf(enumerate((text.encode(), *rest), 1)) for text, *rest in pieces
    ]
    trainer = {
        proto.TRAINER_ALGORITHM: proto.UNIGRAM,
        proto.TRAINER_BYTE_FALLBACK: byte_fallback,
    }
    spec_fields = [
        (proto.MODEL_TRAINER, encode_protobuf(trainer.items())),
        (
            proto.MODEL_NORMALIZER,
            encode_protobuf([(proto.NORMALIZER_TRIM, trim_whitespace)]),
        ),
    ]
    return encode_protobuf(
        [*((proto.MODEL_PIECES, entry) for entry in entries), *spec_fields]
    )


def test_parsed_model_matches_sentencepiece(content, original):
    model = proto.PieceModel.parse(content)
    expected = [
        (original.id_to_piece(i), original.get_score(i)) for i in range(len(original))
    ]
    assert [piece[:2] for piece in model.pieces] == expected
    assert (model.algorithm, model.byte_fallback) == (proto.BPE, True)


@pytest.mark.parametrize("flags", [None, *product([0, 1], repeat=2)], ids=str)
def test_chunk_size_does_not_affect_encoding_or_decoding(content, flags, monkeypatch):
    codec = PieceCodec(make_unigram_model(*flags) if flags else content)
    rng = random.Random(1)
    parts = [*"abc ▁\n字\U0001f9ea", "  ", "the", "<s>", "<0x41>", "aaaa"]
    texts = [
        make_prose(300, 1),
        *("".join(rng.choices(parts, k=n)) for n in range(150)),
    ]
    expected_ids = [ids.tolist() for ids in codec.encode(texts)]
    decoded = codec.decode(expected_ids)
    monkeypatch.setattr(piece_encoding, "CHUNK", 3)
    assert len(codec._text_cuts(texts[0])) > 200
    assert [ids.tolist() for ids in codec.encode(texts)] == expected_ids
    assert codec.decode(expected_ids) == decoded


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_encoding_and_decoding_match_sentencepiece(codec, original, text):
    ids = codec.value.encode([text])[0].tolist()
    assert ids == original.encode(text)
    assert codec.value.decode([[1, *ids, 0, 2]]) == [original.decode([1, *ids, 0, 2])]


def test_word_cache_eviction_does_not_affect_ids(codec, original, monkeypatch):
    monkeypatch.setattr(piece_encoding, "MAX_REMEMBERED_IDS", 1_000)
    for seed in range(5):
        texts = [
            make_prose(300, seed),
            f"two  spaces {make_prose(50, seed)}",
            make_prose(20, seed + 1),
        ]
        assert [ids.tolist() for ids in codec.value.encode(texts)] == original.encode(
            texts
        )


@pytest.mark.parametrize(
    ("byte_fallback", "trims_spaces"), [(True, False), (False, True)]
)
def test_rebuilds_unigram_model_from_scores(byte_fallback, trims_spaces):
    codec = PieceCodec(make_unigram_model(byte_fallback, trims_spaces))
    codec.verify()
    texts = [
        "".join(random.Random(seed).choices("aabbcc  é", k=40)) for seed in range(200)
    ]
    assert all(codec.agrees(texts, codec.encode(texts)))


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_parses_and_applies_all_character_map_rules(rules):
    normaliser = SentencePieceNormalizer(rule_name=rules)
    model = proto.PieceModel.parse(
        make_unigram_model(1, 1) + normaliser.serialized_model_proto()
    )
    expected = dict(normaliser.decompile())
    assert model.character_map.rules == expected
    assert list(map(model.character_map.apply, expected)) == list(expected.values())


@pytest.mark.parametrize("flags", [None, (0, 1), (1, 0), (1, 1)], ids=str)
def test_encoding_with_character_map_matches_sentencepiece(content, flags, monkeypatch):
    normaliser_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    model_proto = (make_unigram_model(*flags) if flags else content) + normaliser_proto
    codec = PieceCodec(model_proto)
    rng = random.Random(1)
    codec.verify()
    # Combining accents, Hangul jamo and kana marks, plus characters the map replaces or removes.
    parts = [*"\u0301\u0302\u0323\u1100\u1161\u11a8\uff76\uff9eªﬁ¨\u3000\x01"]
    parts += [*"ab ▁\r\n", "  ", " c"]
    texts = ["\x01", *("".join(rng.choices(parts, k=n % 40)) for n in range(2_000))]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert [ids.tolist() for ids in codec.encode(texts)] == expected
    monkeypatch.setattr(piece_encoding, "CHUNK", 3)
    assert [ids.tolist() for ids in codec.encode(texts)] == expected


def test_rejects_models_that_cannot_be_rebuilt(content, monkeypatch):
    with pytest.raises(ValueError, match="user-defined"):
        PieceCodec(make_unigram_model(True, True, proto.USER_DEFINED))
    with pytest.raises(ValueError, match="not a"):
        PieceCodec(b"{}")
    monkeypatch.setattr(proto, "METASPACE", "_")
    with pytest.raises(ValueError, match="differs from the original"):
        PieceCodec(content).verify()


def test_handles_edge_case_rows_and_column_name_collisions(spark, codec, original):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", make_prose(50_000, 1)]
    docs = documents(spark, texts).withColumns(
        {"piece_ids": F.lit(0), "decoded": F.lit(0)}
    )
    result = decode_pieces(encode_pieces(docs, codec), codec).select(
        "piece_ids", "decoded"
    )
    assert_rows(result, [(original.encode(text or ""), text or "") for text in texts])
    assert encode_pieces(docs.limit(0), codec).isEmpty()


def test_round_trip_fails_only_for_literal_metaspace(spark, codec):
    result = encode_and_check(documents(spark, [None, " a  b ", "a▁b"]), codec)
    assert collect_by_doc_id(result, "round_trip") == [True, True, False]


def test_invalid_ids_are_skipped_on_decode_and_fail_parity_check(
    spark, codec, original
):
    ids = original.encode("a")
    rows = [(0, "a", ids), (1, "a", [None, -1, 10**6, *ids]), (2, "a", None)]
    encoded = make_df(spark, rows, "doc_id int, text string, piece_ids array<int>")
    assert collect_by_doc_id(decode_pieces(encoded, codec), "decoded") == ["a", "a", ""]
    assert collect_by_doc_id(check_parity(encoded, codec), "same_ids") == [
        True,
        False,
        False,
    ]


def test_supplied_documents_round_trip(spark, data_dir, original):
    docs = read_text_table(spark, data_dir, "documents").collect()
    encoded = [(doc.doc_id, original.encode(doc.text)) for doc in docs]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_rows(piece_round_trip(spark, data_dir), expected)
