"""Document quality rules and host-level blocking.

A host is blocked entirely if most of its documents fail the rules, because the rest are likely
low-quality content that the rules missed. Failure rates from small samples are unreliable, so each
host's rate is shrunk towards the global mean using a beta prior fitted to the corpus (empirical
Bayes).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import ColumnOrName
from halfstar.llm.columns import text_or_empty, with_struct_fields
from halfstar.llm.tasks import make_arrow_udf
from halfstar.llm.text_statistics import TextCounts, count_texts
from halfstar.operators.lookups import Lookup
from halfstar.sources.scratch import materialize

# Maps each rule name to a SQL predicate over the text counts that is true when a document fails.
QUALITY_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
}
# A host is blocked if its smoothed failure rate exceeds this threshold.
MAX_HOST_RATE = 0.5
# Captures the host after an optional scheme, user info and common prefix (www., m.).
HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?"
    r"(?:(?:www\d*|m)\.(?=[^/?#]*\.))?([^/?#:\s]*)"
)


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates, parameterised by mean and weight (alpha + beta)."""

    mean: float
    weight: float

    @classmethod
    def fit(cls, host_counts_df: DataFrame) -> BetaPrior:
        """Fit to per-host ``n_docs`` and ``n_failed`` by the method of moments (Kleinman, 1973).

        Variance beyond binomial noise (overdispersion) is attributed to real differences between
        hosts. If there is none, or it cannot be estimated, the weight is infinite and every host
        gets the mean. At maximum overdispersion, the weight is 0 and each host keeps its raw rate.
        """
        n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = (
            host_counts_df.selectExpr(
                "count(*)",
                "sum(n_docs)",
                "sum(n_failed)",
                "sum(pow(n_docs, 2))",
                "sum(pow(n_failed, 2) / n_docs)",
            ).first()
        )
        if not n_hosts:
            return cls(0.0, math.inf)
        mean = n_failed / n_docs
        bernoulli_var = mean * (1 - mean)
        excess_var = (
            weighted_sum_sq_rates - n_docs * mean**2 - bernoulli_var * (n_hosts - 1)
        )
        max_excess_var = bernoulli_var * (
            n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        )
        if n_hosts == 1 or excess_var <= 0 or max_excess_var <= 0:
            return cls(mean, math.inf)
        return cls(mean, max(max_excess_var / excess_var - 1, 0.0))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed - n_docs * self.mean) / (n_docs + self.weight) + self.mean


def extract_host(url_col: ColumnOrName) -> Column:
    """Extract the lowercase host, minus ``www.`` or ``m.``, from a URL or hostname; null if absent."""
    return F.nullif(F.regexp_extract(F.lower(url_col), HOST_PATTERN, 1), F.lit(""))


def check_rules(
    docs_df: DataFrame,
    url_col: ColumnOrName = "source",
    rules: dict[str, str] = QUALITY_RULES,
) -> DataFrame:
    """Add the :class:`TextCounts` columns, ``host`` and ``failed_rules`` (an array of rule names).

    Null or empty text has zero counts and therefore fails ``too_short``. Texts are not truncated,
    duplicate rows are processed independently, and empty input produces empty output. Existing
    columns with the same names as the output columns are overwritten.
    """
    schema = ", ".join(f"{name} bigint" for name in TextCounts._fields)
    count_udf = make_arrow_udf(docs_df.sparkSession, count_texts, schema)
    failed_rules = F.array_compact(
        F.array(*[F.when(F.expr(sql), name) for name, sql in rules.items()])
    )
    counts_df = with_struct_fields(
        docs_df.withColumn("host", extract_host(url_col)), count_udf(text_or_empty())
    )
    return counts_df.withColumn("failed_rules", failed_rules)


def compute_host_verdicts(
    checked_df: DataFrame, max_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, the smoothed ``host_rate`` and ``host_blocked`` per host.

    Rows are not deduplicated. A host with a rate of exactly ``max_rate`` is not blocked.
    """
    host_counts_df = materialize(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS n_docs"),
            F.expr("count_if(size(failed_rules) > 0) AS n_failed"),
        )
    )
    rate = BetaPrior.fit(host_counts_df).shrink(F.col("n_failed"), F.col("n_docs"))
    return host_counts_df.withColumns(
        {"host_rate": rate, "host_blocked": rate > max_rate}
    )


def apply_host_verdicts(checked_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Add ``host_rate``, ``host_blocked`` and ``kept`` (true if both the text and its host pass).

    A document with a null or unmatched host gets a null rate and is judged only on its own text.
    The verdicts are broadcast if they are small enough; otherwise skewed host keys are salted.
    """
    lookup = Lookup.of(verdicts_df.select("host", "host_rate", "host_blocked"), "host")
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return lookup.attach(checked_df.drop("host_rate", "host_blocked")).withColumns(
        {
            "host_blocked": is_blocked,
            "kept": (F.size("failed_rules") == 0) & ~is_blocked,
        }
    )
