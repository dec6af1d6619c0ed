"""Detect and redact credentials in text using only built-in DataFrame functions.

Each rule's pattern is converted to a trigram index query and runs only on the documents that
satisfy that query. Rules without required trigrams run on every document.

Text is never shuffled. Instead, candidates are hash-bucketed into a bounded table and broadcast.
Bucket collisions can only add candidates, so a rule with millions of them degrades to a full scan
while selective rules stay cheap. :mod:`halfstar.llm.secret_index` tracks exact candidates for
stored files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import hash_bucket, text_or_empty, unique_column_name
from halfstar.llm.spans import mask_spans, match_spans
from halfstar.llm.trigrams import (
    MATCH_ALL,
    build_index,
    find_candidates,
    build_trigram_query,
    trigrams_in,
)

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that captures a secret in ``group``, which must end where the match ends.

    Secrets shorter than ``min_chars`` are dropped. The reported span covers the capture group, or
    the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Generic secrets: values assigned to credential-like names, access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# A complete key extends to the next dashed delimiter, provided that is its END line. A truncated
# key extends over header lines, long base64 runs and base64-only lines, whose line breaks may be
# escaped. Neither pattern backtracks or scans past the next key, so matching takes linear time.
_PEM_LABEL_PATTERN = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_PATTERN = rf"(?>(?s:.*?)(?:-----|\Z))END {_PEM_LABEL_PATTERN}"
_TRUNCATED_KEY_PATTERN = (
    r"(?:(?:[\s>]|\\[rn])*+(?:(?:Proc-Type|DEK-Info|Version|Comment): *+[^\s\\]++(?: [^\r\n\\]++)?"
    r"|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?! +[A-Za-z])))*+"
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_PEM_LABEL_PATTERN}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    SecretRule("url_password", r"://[^\s:/@]*:([^\s/@]+)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES
# Redaction masks only the assigned value. Reports cover the whole assignment, including the name.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add an array of secret spans (``kind``, ``start``, ``end``), sorted by start and then rule.

    Matches of a single rule are leftmost and non-overlapping; matches of different rules may
    overlap. Null and empty texts have no spans. Null and duplicate ids are supported: each row gets
    the spans of its own text. Empty input returns no rows, and an existing column ``name`` is
    replaced. ``index``, if given, must be built from these same documents; otherwise one is built
    for the rules.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    if index is None:
        index = build_index(docs, set().union(*map(trigrams_in, queries.values())))
    bucket_col = unique_column_name(docs, "cell")
    rule_mask_col = unique_column_name(docs, "satisfied")
    candidates = (
        find_candidates(index, [queries[rule] for rule in indexed_rules])
        .groupBy(hash_bucket("doc_id").alias(bucket_col))
        .agg(F.bit_or("satisfied").alias(rule_mask_col))
    )

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        return F.getbit(rule_mask_col, F.lit(indexed_rules.index(rule))) == 1

    joined = docs.join(
        F.broadcast(candidates), hash_bucket("doc_id") == F.col(bucket_col), "left"
    )
    return joined.withColumn(name, match_secret_rules(rules, is_candidate)).drop(
        bucket_col, rule_mask_col
    )


def match_secret_rules(
    rules: Sequence[SecretRule], is_candidate: Callable[[SecretRule], Column]
) -> Column:
    """Return each row's secret spans, evaluating only the rules for which it is a candidate."""
    rule_spans = [
        F.when(is_candidate(rule), _match_rule(rule, idx))
        for idx, rule in enumerate(rules)
    ]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        sorted_spans,
        lambda s: F.struct(
            kinds[s.rule].alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )
    # Wrap in a generator so Spark does not re-evaluate the patterns for each use of the result.
    return F.explode(F.array(secrets))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows. Null texts stay null."""
    secrets_col = unique_column_name(docs, "secrets")
    masked = mask_spans(F.make_valid_utf8("text"), F.col(secrets_col), mask)
    return (
        find_secrets(docs, rules, name=secrets_col)
        .withColumn("text", masked)
        .drop(secrets_col)
    )


def _match_rule(rule: SecretRule, rule_idx: int) -> Column:
    """Return the rule's spans tagged with ``rule_idx``, or null if the pattern does not match."""
    text = text_or_empty()
    spans = match_spans(text, rule.pattern, rule.group)

    def to_rule_span(span: Column) -> Column:
        start = span.match_start if rule.whole_match else span.start
        return F.struct(
            start.alias("start"), F.lit(rule_idx).alias("rule"), span.end.alias("end")
        )

    valid_spans = F.filter(spans, lambda span: span.end - span.start >= rule.min_chars)
    return F.when(text.rlike(rule.pattern), F.transform(valid_spans, to_rule_span))
