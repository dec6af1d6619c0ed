import pytest

from halfstar.operators import tags
from halfstar.operators.features import MeanEncoder, mean_encode, prepare_features
from halfstar.operators.relational import enrich_ratings
from halfstar.operators.tags import Vocabulary, explode_tags, multi_hot
from halfstar.sources.tables import read_tables
from tests.support import assert_rows, make_df

USER_ITEM_RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


def texts(spark, *genres):
    return make_df(spark, enumerate(genres), "id int, genres string")


def test_explode_tags_emits_one_row_per_element(spark):
    exploded_df = explode_tags(texts(spark, "A||A", "", None))
    assert_rows(
        exploded_df, [(0, 1, "A"), (0, 2, ""), (0, 3, "A"), (1, 1, ""), (2, 1, None)]
    )


def test_multi_hot_flags_only_exact_vocabulary_matches(spark):
    df = texts(
        spark,
        "Quest|Heist|Quest",
        "Farce|Noir",
        "Far|farce",
        "(no genres listed)",
        None,
    )
    encoded_df = multi_hot(df, Vocabulary(("Farce", "Heist", "Quest")))
    assert encoded_df.columns == [
        "id",
        "genre_1_farce",
        "genre_2_heist",
        "genre_3_quest",
    ]
    assert_rows(
        encoded_df,
        [(0, 0, 1, 1), (1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)],
    )


@pytest.mark.parametrize("size", [30, 31, 32, 62, 63, 64, 130])
def test_vocabulary_can_span_multiple_bitmasks(spark, size):
    vocabulary = Vocabulary(tuple(f"g{i}" for i in range(size)))
    df = texts(spark, *vocabulary.genres, "|".join(vocabulary.genres))
    flags = [[int(row in (i, size)) for i in range(size)] for row in range(size + 1)]
    encoded_df = multi_hot(df, vocabulary)
    assert_rows(vocabulary.pack(encoded_df), enumerate(flags))
    assert_rows(vocabulary.spread(vocabulary.gather(encoded_df)), encoded_df.collect())


def test_vocabulary_is_sorted_by_code_point_and_round_trips(spark, tmp_path):
    vocabulary = Vocabulary.fit(
        texts(spark, "farce|Épopée|", " Farce|Farce|(no genres listed)")
    )
    assert vocabulary.genres == (" Farce", "Farce", "farce", "Épopée")
    assert len(set(vocabulary.columns)) == 4
    vocabulary.save(spark, str(tmp_path))
    assert Vocabulary.load(spark, str(tmp_path)) == vocabulary


def test_empty_vocabulary_produces_empty_flags(spark):
    df = texts(spark, "", None)
    vocabulary = Vocabulary.fit(df)
    assert_rows(vocabulary.pack(multi_hot(df, vocabulary)), [(0, []), (1, [])])


def test_oversized_vocabulary_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(tags, "MAX_VOCABULARY", 2)
    with pytest.raises(ValueError, match="more than 2 genres"):
        Vocabulary.fit(texts(spark, "A|B|C"))


def test_features_from_movie_lookup_match_features_from_enriched_ratings(
    spark, odd_dir
):
    ratings, movies = read_tables(spark, odd_dir, "ratings", "movies")
    vocabulary = Vocabulary.of_rated(ratings, movies)
    lookup_features = prepare_features(ratings, vocabulary, movies)
    enriched_features = prepare_features(enrich_ratings(ratings, movies), vocabulary)
    assert enriched_features.dtypes == lookup_features.dtypes
    assert_rows(enriched_features, lookup_features.collect())


def test_mean_encoder_uses_training_means(spark, tmp_path, any_size):
    train_df = make_df(
        spark,
        [(1, 10, 5.0), (1, None, 3.0), (None, 10, 1.0), (2, 20, None)],
        USER_ITEM_RATING_SCHEMA,
    )
    test_df = make_df(
        spark, [(1, None, 0.5), (None, 10, 2.0), (2, 30, 4.5)], USER_ITEM_RATING_SCHEMA
    )
    MeanEncoder.fit(train_df).save(spark, str(tmp_path))
    encoded_df = MeanEncoder.load(spark, str(tmp_path)).transform(test_df)
    expected = [
        (1, None, 0.5, 3.0, 4.0),
        (None, 10, 2.0, 3.0, 1.0),
        (2, 30, 4.5, 3.0, 3.0),
    ]
    assert_rows(encoded_df, expected)


def test_mean_encoding_fitted_on_test_data_leaks_target(spark):
    test_df = make_df(spark, [(1, 10, 2.0), (2, 20, 5.0)], USER_ITEM_RATING_SCHEMA)
    assert_rows(
        mean_encode(test_df, fit_on=test_df), [(1, 10, *[2.0] * 3), (2, 20, *[5.0] * 3)]
    )
