"""Train candidate models, rank them on a test set, and validate the best one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_year
from halfstar.models.boosting import (
    BOOSTED_METHOD,
    CURVE_SETTINGS,
    FINAL_SETTINGS,
    BoostedModel,
    BoostingCurve,
    BoostingSettings,
    fit_boosted,
    tune_rounds,
)
from halfstar.models.effects import FULL_KEYS, METHODS, EffectsModel, fit_effects
from halfstar.models.evaluation import (
    RMSE_TARGET,
    build_leaderboard,
    evaluate_methods,
    rmse,
)
from halfstar.operators.features import (
    build_feature_encoder,
    prepare_features,
    build_release_year_lookup,
    with_rating_year,
    with_years,
)
from halfstar.operators.lookups import Lookup
from halfstar.operators.relational import union_all
from halfstar.operators.sizing import is_small, settle
from halfstar.operators.summaries import null_counts
from halfstar.operators.tags import Vocabulary
from halfstar.sources.csv_files import read_validation
from halfstar.sources.outputs import write_all, write_stored
from halfstar.sources.scratch import cleaning_up, materialize, short_lived_scratch

ALL_METHODS = (*METHODS, BOOSTED_METHOD)


@dataclass(frozen=True)
class CandidateModels:
    """The six candidate methods: the additive model at five depths, and the boosted trees."""

    effects: EffectsModel
    boosted: BoostedModel

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> CandidateModels:
        """Load the models saved in ``<output_dir>/effects`` and ``<output_dir>/boosted``."""
        return cls(
            EffectsModel.load(spark, f"{output_dir}/effects"),
            BoostedModel.load(spark, f"{output_dir}/boosted"),
        )

    def rank(self, test: DataFrame) -> DataFrame:
        """Return each method's ``rmse`` and rank (``place``) on a feature-encoded test set."""
        effects = self.effects.shuffled_for(test)
        boosted = self.boosted.shuffled_for(test)
        boosted_metrics = evaluate_methods(
            boosted.predict(test), {BOOSTED_METHOD: "prediction"}
        )
        return build_leaderboard(
            effects.errors(test).unionByName(boosted_metrics), ALL_METHODS
        )

    def predict(self, method: str, records: DataFrame) -> DataFrame:
        """Encode records that include title and genres, and add a ``prediction`` using ``method``."""
        features = prepare_features(records, self.boosted.vocabulary)
        if method == BOOSTED_METHOD:
            return (
                self.boosted.shuffled_for(features)
                .predict(features)
                .select(*features.columns, "prediction")
            )
        return (
            self.effects.at_depth(METHODS.index(method))
            .shuffled_for(features)
            .predict(features)
        )


def train_effects(
    train: DataFrame, model_dir: str, attributes: Lookup | None = None
) -> EffectsModel:
    """Fit the full additive model, save it to ``model_dir``, and return the reloaded model."""
    fit_effects(train, FULL_KEYS, attributes).save(train.sparkSession, model_dir)
    return EffectsModel.load(train.sparkSession, model_dir)


def train_trees(
    features: DataFrame,
    vocabulary: Vocabulary,
    model_dir: str,
    settings: BoostingSettings = FINAL_SETTINGS,
) -> BoostedModel:
    """Fit the boosted model, save it to ``model_dir``, and return the reloaded model."""
    fit_boosted(features, vocabulary, settings).save(features.sparkSession, model_dir)
    return BoostedModel.load(features.sparkSession, model_dir)


def tune_trees(
    train: DataFrame,
    test: DataFrame,
    vocabulary: Vocabulary,
    model_dir: str,
    settings: BoostingSettings = CURVE_SETTINGS,
) -> tuple[BoostingCurve, BoostedModel]:
    """Tune boosting rounds on ``test``, save the best model, and return the curve and reloaded model."""
    curve, model = tune_rounds(train, test, vocabulary, settings)
    model.save(train.sparkSession, model_dir)
    return curve, BoostedModel.load(train.sparkSession, model_dir)


def compare_effect_models(
    train: DataFrame, test: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """Save the additive model to ``effects`` and the leaderboard of its five depths to ``results``."""
    release_years = build_release_year_lookup(movies)
    model = train_effects(
        with_rating_year(train), f"{output_dir}/effects", release_years
    )
    metrics = model.shuffled_for(test).errors(
        with_rating_year(test), release_years.shuffled_for(test)
    )
    results = build_leaderboard(metrics, METHODS)
    return write_stored(results, f"{output_dir}/results")


def compare_all_models(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    output_dir: str,
    settings: BoostingSettings = FINAL_SETTINGS,
    choose_rounds: bool = False,
) -> DataFrame:
    """Train both models, saving them to ``effects`` and ``boosted`` and the leaderboard to ``results``.

    If ``choose_rounds`` is set, use the number of boosting rounds with the lowest test error.
    """
    vocabulary = Vocabulary.of_rated(train, movies)
    encode = build_feature_encoder(vocabulary, movies)
    model_dir = f"{output_dir}/boosted"
    # Each fit builds broadcasts of all items and users on the driver, so run them sequentially.
    with cleaning_up(train.sparkSession):
        effects = train_effects(
            with_rating_year(train),
            f"{output_dir}/effects",
            build_release_year_lookup(movies),
        )
    if choose_rounds:
        _, boosted = tune_trees(
            encode(train), encode(test), vocabulary, model_dir, settings
        )
    else:
        boosted = train_trees(encode(train), vocabulary, model_dir, settings)
    results = CandidateModels(effects, boosted).rank(encode(test))
    return write_stored(results, f"{output_dir}/results")


def validate_best_effects(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    validation_files: str,
    output_dir: str,
) -> DataFrame:
    """Select the additive model's depth by test error before reading and scoring the validation set."""
    spark = train.sparkSession
    best_result = (
        compare_effect_models(train, test, movies, output_dir)
        .filter("place = 1")
        .first()
    )
    depth = METHODS.index(best_result.method)
    model = EffectsModel.load(spark, f"{output_dir}/effects").at_depth(depth)
    records = with_years(read_validation(spark, validation_files).rows)
    scored = model.shuffled_for(records).predict(records)
    return _compute_validation_metrics(scored, best_result.rmse).select(
        F.lit(depth).alias("depth"), "*"
    )


def validate_best(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    validation_files: str,
    output_dir: str,
    settings: BoostingSettings = CURVE_SETTINGS,
) -> DataFrame:
    """Select the boosting ``rounds`` and the method by test error, then score the validation set."""
    spark = train.sparkSession
    leaderboard = compare_all_models(
        train, test, movies, output_dir, settings, choose_rounds=True
    )
    best_result = leaderboard.filter("place = 1").first()
    candidates = CandidateModels.load(spark, output_dir)
    scored = candidates.predict(
        best_result.method, read_validation(spark, validation_files).rows
    )
    metrics = _compute_validation_metrics(scored, best_result.rmse).select(
        F.lit(best_result.method).alias("method"), "*"
    )
    return metrics.withColumn("rounds", F.lit(candidates.boosted.trees.getNumTrees))


def audit_unseen_keys(
    train: DataFrame, test: DataFrame, movies: DataFrame, output_dir: str
) -> DataFrame:
    """For each effect, count test keys unseen in training and compute the error on the scored rows.

    Writes the ``unscored`` test rows, each listing the affected key columns in ``unseen_keys``.
    """
    release_years = build_release_year_lookup(movies)
    model = fit_effects(with_rating_year(train), FULL_KEYS, release_years)
    test_with_year = test.withColumn("rating_year", epoch_year("ts"))
    rated = release_years.shuffled_for(test).attach(
        test_with_year.filter("rating IS NOT NULL")
    )
    scored = settle(model.shuffled_for(test).predict_depths(rated, strict=True))
    unscored = scored.filter("size(unseen_keys) > 0").select(
        *rated.columns, "unseen_keys"
    )
    unscored = write_stored(unscored, f"{output_dir}/unscored")

    depth_by_key = {key: depth for depth, key in enumerate(FULL_KEYS, 1)}
    unseen_counts = union_all(
        unscored.filter(F.array_contains("unseen_keys", key)).selectExpr(
            f"{depth} AS depth",
            f"'{key}' AS key_name",
            f"count(DISTINCT struct({key})) AS n_unseen_keys",
            "count(*) AS n_unseen_rows",
        )
        for key, depth in depth_by_key.items()
    )
    metrics = evaluate_methods(
        scored, {key: f"pred_{depth}" for key, depth in depth_by_key.items()}
    )
    return unseen_counts.join(metrics, F.expr("key_name = method")).drop("method")


def validate_trees(
    model: BoostedModel, records: DataFrame, output_dir: str
) -> DataFrame:
    """Score validation records and compare the RMSE with the baseline and the target.

    Writes the ``missing_values`` counts and the ``scored`` records used to compute the metrics.
    Large inputs are shuffle-joined to the per-key means, so no executor has to hold all the means.
    """
    with short_lived_scratch(records.sparkSession):
        parsed = records if is_small(records) else _materialize_with_row_ids(records)
        temp_cols = set(parsed.columns) - set(records.columns)
        features = prepare_features(parsed, model.vocabulary)
        tables = {
            "missing_values": null_counts(parsed.drop(*temp_cols)),
            "scored": model.shuffled_for(features).predict(features).drop(*temp_cols),
        }
        saved_tables = write_all(tables, output_dir)
    return saved_tables["scored"].agg(
        F.count("rating").alias("n_scored"),
        F.count_if(F.isnull("rating")).alias("n_unrated"),
        rmse(F.lit(model.means.overall_mean)).alias("baseline_rmse"),
        rmse().alias("rmse"),
        (rmse() < RMSE_TARGET).alias("meets_target"),
    )


def _materialize_with_row_ids(records: DataFrame) -> DataFrame:
    """Materialize records to avoid reparsing. ``row_id`` lets joins salt hot keys without a sort."""
    if "row_id" not in map(str.lower, records.columns):
        records = records.withColumn("row_id", F.monotonically_increasing_id())
    return materialize(records)


def _compute_validation_metrics(
    scored: DataFrame, test_rmse: float | None
) -> DataFrame:
    return scored.agg(
        F.lit(test_rmse).cast("double").alias("test_rmse"),
        F.count("rating").alias("n_validation"),
        rmse().alias("validation_rmse"),
    )
