import json
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.llm import token_counts
from halfstar.llm.queries import token_counts as token_counts_query
from halfstar.llm.tables import BYTE_BPE, read_text_table, get_tokenizer_path
from halfstar.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, make_prose
from tests.support import assert_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|end", " ", "  ", "\n", "'s", "'LL", "the", "12"]
)


@pytest.fixture(scope="module")
def definition():
    return Path(get_tokenizer_path(BYTE_BPE)).read_text("utf-8")


@pytest.fixture(scope="module")
def counter(definition):
    return TokenCounter(definition)


@pytest.fixture(scope="module")
def library_count(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_FRAGMENTS | st.text(max_size=3)))
def test_counts_match_tokenizers_library(counter, library_count, parts):
    assert counter.count("".join(parts)) == library_count("".join(parts))


def test_unicode_character_classes_match_tokenizers_library(counter, library_count):
    code_points = [
        code for code in range(0, sys.maxunicode, 97) if not 0xD800 <= code < 0xE000
    ]
    for start in range(0, len(code_points), 50):
        text = "".join(f" {chr(code)}'s" for code in code_points[start : start + 50])
        assert counter.count(text) == library_count(text)


def test_whole_tokens_exclude_vocab_entries_unreachable_by_merges(definition):
    config = json.loads(definition)
    config["model"] |= {
        "vocab": {
            token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
        },
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    counter = TokenCounter(json.dumps(config | {"added_tokens": []}))
    assert counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert counter.count("abc") == 2


def test_cache_eviction_does_not_change_counts(counter, library_count, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 3)
    assert counter.count(make_prose(2_000, 1)) == library_count(make_prose(2_000, 1))


def test_rejects_tokenizer_with_normalizer(definition):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "Lowercase"}})
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark, library_count):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", make_prose(200_000, 1)]
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("old"))
    counts_df = count_tokens(docs, get_tokenizer_path(BYTE_BPE))
    assert collect_by_doc_id(counts_df, "n_tokens") == list(map(library_count, texts))
    assert count_tokens(docs.limit(0), get_tokenizer_path(BYTE_BPE)).isEmpty()


def test_token_counts_query_matches_library_on_sample_data(
    spark, data_dir, library_count
):
    docs = read_text_table(spark, data_dir, "documents").collect()
    counts = [
        (doc.doc_id, len(doc.text.encode()), library_count(doc.text)) for doc in docs
    ]
    assert_rows(
        token_counts_query(spark, data_dir), [(*row, row[2] > 1_024) for row in counts]
    )
