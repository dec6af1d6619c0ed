"""All credentials in this module are fake test values."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.queries import secret_spans
from halfstar.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    RULES,
    find_secrets,
    redact_secrets,
)
from halfstar.llm.tables import read_text_table
from halfstar.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_index,
    find_candidates,
    write_index,
    build_trigram_query,
)
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
)
from tests.support import assert_rows, get_executed_plan, make_df

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADEUP\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 10,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXX",
}
TEXT_FRAGMENTS = (
    "Token PASSWD api_key apiKey ſecret = : ' \" AKIA \U0001f9ea \ufeff xyz".split()
)
TEXT_FRAGMENTS += [" ", "\n", "X" * 8, "0a" * 6, "token="]


def plain_secrets(text):
    matches = [
        (match.start(1), rule_index, kind, match.end(1))
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_redaction(text):
    secret_offsets = {
        i for _, start, end in plain_secrets(text) for i in range(start, end)
    }
    markers = (
        "" if i - 1 in secret_offsets else "[SECRET]" for i in range(len(text or ""))
    )
    return text and "".join(
        marker if i in secret_offsets else text[i] for i, marker in enumerate(markers)
    )


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


@pytest.fixture(scope="module")
def texts():
    random_texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40))
        for seed in range(400)
    ]
    many_secrets = " é ".join(["0a" * 12] * 3_000)
    return [
        *random_texts,
        *EDGE_CASE_TEXTS,
        many_secrets,
        "token=token: abcdefg",
        "token=abcde",
        "AKIA" + "X" * 16,
    ]


def test_builds_trigram_queries_from_patterns():
    def all_of(*terms):
        return AllOf(frozenset(terms))

    assert build_trigram_query("AbCd[0-9]+") == all_of("abc", "bcd")
    alternatives = AnyOf(frozenset([all_of("abc", "bce"), all_of("abd", "bde")]))
    assert build_trigram_query("ab[cd]e") == alternatives
    assert build_trigram_query(r"\bfoo.*(bar|baz)") == all_of(
        "foo", AnyOf(frozenset(["bar", "baz"]))
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\p{L}abc", "[a&&b]cde"]
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [
        ASSIGNMENT_PATTERN,
        "a(bc){2,}d",
        "ab+cd",
        "(ab|c[de]?)f{2}[^g]hij",
        "x[a-c]{1,2}yz(?:é|ab)cd",
    ],
)
@settings(max_examples=40, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert holds(build_trigram_query(pattern), data.draw(st.from_regex(pattern)))


def test_index_prunes_candidates(spark):
    index = build_index(documents(spark, ["ABCD", "abc bcd", "abc", "xyz bcd", None]))
    candidates = find_candidates(
        index, [build_trigram_query("abcd"), build_trigram_query("xyz|ABC")]
    )
    assert_rows(candidates, [(0, 3), (1, 3), (2, 2), (3, 2)])
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_spans_match_reference_scan(spark, texts):
    result_df = find_secrets(documents(spark, texts))
    assert collect_by_doc_id(result_df, "secrets") == list(map(plain_secrets, texts))
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin|ShuffledHashJoin",
        get_executed_plan(result_df),
    )


def test_stored_index_supports_any_rule_set(spark, texts, tmp_path):
    docs = documents(spark, texts)
    result_df = find_secrets(docs, BASE_RULES, write_index(docs, str(tmp_path)))
    assert collect_by_doc_id(result_df, "secrets") == list(map(plain_secrets, texts))
    hex_spans = [
        [span for span in plain_secrets(text) if span[0] == "hex"] for text in texts
    ]
    assert collect_by_doc_id(find_secrets(docs, BASE_RULES[2:]), "secrets") == hex_spans


def test_detects_known_secret_formats(spark):
    texts = [
        *(f"é {secret} end" for secret in SAMPLE_SECRETS.values()),
        "db://me:madeup@host.example/x",
    ]
    expected = [[(kind, 2, 2 + len(secret))] for kind, secret in SAMPLE_SECRETS.items()]
    actual = collect_by_doc_id(
        find_secrets(documents(spark, texts), FORMAT_RULES), "secrets"
    )
    assert actual == [*expected, [("url_password", 8, 14)]]


def test_fully_redacts_encrypted_and_truncated_private_keys(spark):
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    truncated = f"{begin}\n{headers}" + ("MadeUp+/" * 8 + "\n") * 3 + "MadeUp=="
    keys = [
        f"{truncated}\n{end}",
        truncated,
        begin,
        f"{begin}\n" + "MadeUp\n" * 50_000 + "Ma",
    ]
    keys += [
        key.replace("\n", sep)
        for key in keys[:2]
        for sep in ("\r\n", "\\n", "\n> ", " ")
    ]
    texts = [f"é {key}\nPlain words - stay." for key in keys] + [f"{begin}, " * 20_000]
    expected = ["é [SECRET]\nPlain words - stay."] * len(keys) + ["[SECRET], " * 20_000]
    assert (
        collect_by_doc_id(redact_secrets(documents(spark, texts)), "text") == expected
    )


def test_redaction_handles_null_and_duplicate_ids_and_conflicting_columns(spark, texts):
    rows = [(i % 7 or None, text) for i, text in enumerate(texts)]
    conflicting_columns = {
        name: F.lit(name) for name in ("secrets", "cell", "satisfied", "trigram")
    }
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(conflicting_columns)
    expected = [
        (doc_id, reference_redaction(text), *conflicting_columns)
        for doc_id, text in rows
    ]
    assert_rows(redact_secrets(docs, BASE_RULES), expected)


def test_secret_spans_query_matches_reference_on_sample_data(spark, data_dir):
    def build_expected_row(doc):
        secrets = plain_secrets(doc.text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in secrets)
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind, _, _ in REFERENCE_RULES
        ]
        return doc.doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    docs = read_text_table(spark, data_dir, "documents").collect()
    assert_rows(secret_spans(spark, data_dir), map(build_expected_row, docs))


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    spans_by_text = {
        "é Token = 'abcdef'": "assign:2:17",
        "password=abcde": "",
        "api_key:" + "0a" * 12: "assign:0:32,hex:8:32",
        "\U0001f9ea secret=AKIA" + "X" * 16: "assign:2:29,access:9:29",
    }
    documents(spark, list(spans_by_text)).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, spans):
        counts = [spans.count(kind) for kind, _, _ in REFERENCE_RULES]
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    result_df = secret_spans(spark, str(tmp_path))
    assert_rows(
        result_df,
        [build_expected_row(*doc) for doc in enumerate(spans_by_text.values())],
    )
