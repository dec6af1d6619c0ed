"""A quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on the profiles of labelled texts. The path to each tree node becomes a
rule, such as ``symbol_share <= 0.1 AND stutter_share <= 0.4``. Lasso logistic regression selects
a few predictive rules, which are compiled into a single human-readable column expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty, unique_column_name
from halfstar.llm.lasso import fit_lasso_logistic
from halfstar.llm.tasks import make_arrow_udf
from halfstar.llm.text_statistics import TextProfile, profile_texts
from halfstar.session import cached
from halfstar.sources.outputs import load_document, save_document

# Minimum score for a document to be accepted.
THRESHOLD = 0.3

# A condition is (feature, "<=" or ">", threshold). A rule is a conjunction of conditions.
Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for rule generation and weight fitting."""

    # Maximum number of labelled training documents, sampled by a hash of their ids.
    max_examples: int = 20_000
    n_trees: int = 24
    depth: int = 3
    penalty: float = 0.001
    seed: int = 1


DEFAULT_SETTINGS = EnsembleSettings()


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, profile_col: str) -> Column:
        """Build an expression that computes the 0-1 score from the ``profile_col`` struct."""
        terms = [
            f"if({_sql(rule, profile_col)}, {w!r}D, 0D)"
            for rule, w in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a score computed only from the full text, treating null text as empty.

        Duplicate rows get the same score, empty input gives empty output, and an existing
        ``output_col`` is replaced.
        """
        profile_col = unique_column_name(docs, "profile")
        return (
            _with_profile(docs, profile_col)
            .withColumn(output_col, self.compile(profile_col))
            .drop(profile_col)
        )

    def accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, without a shuffle."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as JSON."""
        content = {"intercept": self.intercept, "weights": list(self.weights.items())}
        save_document(spark, content, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RuleEnsemble:
        """Load a saved model."""
        saved = load_document(spark, model_dir)
        return cls(
            saved["intercept"], {tuple(map(tuple, r)): w for r, w in saved["weights"]}
        )


def fit_rule_ensemble(
    docs: DataFrame, labels: DataFrame, settings: EnsembleSettings = DEFAULT_SETTINGS
) -> RuleEnsemble:
    """Fit on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored, rows are deduplicated, and conflicting labels are both
    kept. If a class is missing or the texts are indistinguishable, the model has no rules and
    always predicts the smoothed positive rate (0.5 when there are no labels).
    """
    with cached(_sample_training_examples(docs, labels, settings)) as examples:
        n_pos, n_neg = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        rules = _generate_rules(examples, settings) if n_pos and n_neg else []
        if not rules:
            return RuleEnsemble(math.log((n_pos + 1) / (n_neg + 1)), {})
        return _fit_rule_weights(examples, rules, settings.penalty)


def parse_tree_rules(debug_string: str) -> list[Rule]:
    """Parse the root-to-node paths in a Spark ML tree debug string into deduplicated rules."""
    rules: set[Rule] = set()
    path: dict[int, Condition] = {}
    for indent, feature, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = TextProfile._fields[int(feature)], op, float(threshold)
        # For the same feature and operator, the deepest condition is the strictest.
        strictest = {condition[:2]: condition for condition in path.values()}
        rules.add(tuple(sorted(strictest.values())))
    return sorted(rules)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: EnsembleSettings
) -> DataFrame:
    """Sample labelled documents and return ``profile`` and ``label`` in a deterministic order."""
    sort_keys = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id", "label"]
    sampled_labels = (
        labels.selectExpr("doc_id", "double(quality) AS label")
        .filter("label IN (0, 1)")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(settings.max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = _with_profile(labelled, "profile").drop("text").distinct()
    return examples.orderBy(*sort_keys, "profile").limit(settings.max_examples)


def _generate_rules(examples: DataFrame, settings: EnsembleSettings) -> list[Rule]:
    features = array_to_vector(F.array("profile.*")).alias("features")
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.depth,
        maxBins=256,
        minInstancesPerNode=2,
        seed=settings.seed,
    )
    return parse_tree_rules(
        forest.fit(examples.select(features, "label")).toDebugString
    )


def _fit_rule_weights(
    examples: DataFrame, rules: list[Rule], penalty: float
) -> RuleEnsemble:
    """Fit weights on the driver, collecting at most ``max_examples`` profiles and no text."""
    table = examples.select("profile.*", "label").toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    rules = sorted({_centre_thresholds(rule, columns) for rule in rules})
    rows = np.column_stack(
        [
            columns["label"] == 1,
            *(_evaluate_conditions(rule, columns) for rule in rules),
        ]
    )
    patterns, counts = np.unique(rows, axis=0, return_counts=True)
    intercept, weights = fit_lasso_logistic(
        patterns[:, 1:], patterns[:, 0], counts, penalty
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _centre_thresholds(rule: Rule, columns: dict[str, np.ndarray]) -> Rule:
    """Move each threshold to the midpoint between the nearest values on either side.

    Only examples that meet the other conditions are considered. The rule matches the same
    examples, but gains a margin for values just outside the training range.
    """
    conditions = list(rule)
    for i, (feature, op, threshold) in enumerate(rule):
        values = columns[feature][
            _evaluate_conditions(conditions[:i] + conditions[i + 1 :], columns)
        ]
        below = values[values <= threshold]
        above = values[values > threshold]
        if len(below) and len(above):
            conditions[i] = feature, op, float(below.max() + above.min()) / 2
    return tuple(conditions)


def _evaluate_conditions(
    conditions: Sequence[Condition], columns: dict[str, np.ndarray]
) -> np.ndarray:
    mask = np.ones(len(columns["label"]), dtype=bool)
    for feature, op, threshold in conditions:
        mask &= (columns[feature] > threshold) == (op == ">")
    return mask


def _with_profile(docs: DataFrame, output_col: str) -> DataFrame:
    """Add the text profile through ``explode``, so it is computed once and shared by all rules."""
    schema = ", ".join(f"{field} double" for field in TextProfile._fields)
    profile_udf = make_arrow_udf(docs.sparkSession, profile_texts, schema)
    return docs.withColumn(output_col, F.explode(F.array(profile_udf(text_or_empty()))))


def _sql(rule: Rule, profile_col: str) -> str:
    return " AND ".join(
        f"{profile_col}.{feature} {op} {threshold!r}D"
        for feature, op, threshold in rule
    )
