"""Test the jointly fitted indicator model against a dense solution and optimality conditions."""

import random

import numpy as np
import pytest

from halfstar.models.indicators import IndicatorModel, IndicatorSettings, fit_indicators
from halfstar.queries.additive import fit_indicator_model
from halfstar.queries.common_sql import VIEWS
from halfstar.sources.tables import RATINGS_SCHEMA, SCHEMAS
from tests.support import assert_rows, make_df, fetch_sql_rows

TERMS_SQL = f"""{VIEWS}
    SELECT rating, item_id::TEXT, user_id::TEXT, release_year::TEXT, rating_year::TEXT, tags
    FROM log WHERE rating IS NOT NULL
"""
SINGLE_VALUED_KINDS = "item", "user", "release_year", "rating_year"


def build_design_matrix(rows):
    """Return the terms, the indicator design matrix, and the mean-centered ratings."""
    terms_by_row = [
        {*zip(SINGLE_VALUED_KINDS, row[1:]), *(("genre", tag) for tag in row[-1])}
        for row in rows
    ]
    terms = list(set().union(*terms_by_row))
    ratings = np.array([row[0] for row in rows])
    design = np.array(
        [[term in row_terms for term in terms] for row_terms in terms_by_row],
        dtype=float,
    )
    return terms, design, ratings - ratings.mean()


def test_weights_and_predictions_match_dense_ridge_solution(spark, tmp_path):
    rng = random.Random(1)
    movies = [(i, f"Film ({1990 + i % 2})", "|".join("ABC"[: i % 4])) for i in range(8)]
    samples = [
        (rng.randrange(9), rng.randrange(8), rng.randrange(2)) for _ in range(60)
    ]
    rows = [
        (row_id, u, i, rng.randint(1, 10) / 2, y * 10**9)
        for row_id, (u, i, y) in enumerate(samples)
    ]
    terms, design, targets = build_design_matrix(
        [
            (
                rating,
                str(i),
                str(u),
                str(1990 + i % 2),
                "2001" if ts else "1970",
                "ABC"[: i % 4],
            )
            for _, u, i, rating, ts in rows
        ]
    )
    weights = np.linalg.solve(
        design.T @ design + 40 * np.eye(len(terms)), design.T @ targets
    )

    ratings_df = make_df(spark, rows, RATINGS_SCHEMA)
    movies_df = make_df(spark, movies, SCHEMAS["movies"])
    fit_indicators(ratings_df, movies_df, IndicatorSettings(40, 1e-5)).save(
        spark, str(tmp_path)
    )
    model = IndicatorModel.load(spark, str(tmp_path))
    fitted_weights = {
        (kind, term): weight for kind, term, _, weight in model.terms().collect()
    }
    assert fitted_weights == pytest.approx(dict(zip(terms, weights)), abs=1e-4)
    predictions = model.mean + design @ [fitted_weights[term] for term in terms]
    unseen_row = 60, 99, 99, None, None
    scored_df = model.predict(
        make_df(spark, [*rows, unseen_row], RATINGS_SCHEMA), movies_df
    )
    assert_rows(
        scored_df.select("row_id", "prediction"), enumerate([*predictions, model.mean])
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_weights_satisfy_optimality_conditions(spark, folder, request):
    folder = request.getfixturevalue(folder)
    terms, design, targets = build_design_matrix(fetch_sql_rows(TERMS_SQL, folder))
    fitted_terms = {
        row[:2]: row[2:] for row in fit_indicator_model(spark, folder).collect()
    }
    assert fitted_terms.keys() == set(terms)
    counts, weights = np.array([fitted_terms[term] for term in terms]).T
    assert (counts == design.sum(axis=0)).all()
    assert (
        abs((targets - design @ weights) @ design - 2 * weights) <= 0.001 * (counts + 2)
    ).all()
