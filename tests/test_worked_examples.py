"""Check queries against hand-computed results on small tables.

The four non-null training ratings have a mean of 3. The item effects are +1 for item 10 and -1 for
item 20, and the user effects are +0.75 for user 1 and -0.75 for user 2. The residuals in each year
are +0.25 and -0.25, so both year effects are zero. The item-and-user model has residuals of +0.25,
-1 and +0.75 on the three non-null holdout ratings.
"""

from functools import partial
from math import sqrt

import pytest

from halfstar.operators.tags import Vocabulary
from halfstar.plans import comparison
from halfstar.queries import get_all_queries
from halfstar.sources.outputs import read_stored_table
from halfstar.sources.tables import read_tables
from tests.support import assert_rows, root_mean_square, started, write_table

IN_2000, IN_2001 = 946_684_800, 978_307_200
SECONDS_PER_DAY = 86_400
RATINGS = [
    (1, 1, 10, 5.0, IN_2000),
    (2, 1, 20, 2.5, IN_2000),
    (3, 2, 10, 3.0, IN_2001),
    (4, 2, 20, 1.5, IN_2001),
    (5, 3, 30, None, None),
]
HOLDOUT = [
    (1, 1, 10, 5.0, IN_2001),
    (2, 3, 10, 3.0, 0),
    (3, 2, 40, 3.0, IN_2000),
    (4, 9, 10, None, 0),
]
MOVIES = [
    (10, "Ten (1990)", "Drama|Farce"),
    (20, "Twenty (1991)", "Drama"),
    (30, "Thirty", "(no genres listed)"),
    (40, "Forty (1991)", "Noir|Noir"),
]
FEED = [
    (i, 1, 10, 4.0, 0, day * SECONDS_PER_DAY)
    for i, day in enumerate([9, 2, 5, 2, 7, 1, 9, 9])
]
TABLES = {
    "ratings": RATINGS,
    "holdout": HOLDOUT,
    "movies": MOVIES,
    "rating_feed": FEED,
    "rating_lines": [(1, "a", "1::2:::3"), (2, "a", None)],
    "validation_lines": [
        (1, "v", "1,20,4,0,Twenty (1991),Drama"),
        (2, "v", "1,20,,0,,"),
    ],
}


def rmse_with_penalty(penalty):
    item_effect = 2 / (2 + penalty)
    user_effect = 1.5 / (2 + penalty)
    return root_mean_square([2 - item_effect - user_effect, -item_effect, user_effect])


EXPECTED_RMSE = root_mean_square([0.25, -1, 0.75])
EXPECTED = {
    "derive_columns": [(*row, row[-1]) for row in FEED],
    "drop_columns": [
        (*row[:4], "Drama|Farce" if row[2] == 10 else "Noir|Noir") for row in HOLDOUT
    ],
    "filter_rows": [MOVIES[0], MOVIES[1], MOVIES[3]],
    "partition_rows": [
        ("active" if row[0] <= 2 else "dormant", *row) for row in RATINGS
    ],
    "enrich_ratings": [
        (*row, *MOVIES[i][1:]) for row, i in zip(RATINGS, (0, 1, 0, 1, 2))
    ],
    "natural_left_join": [(*row, 2, 4.0) for row in FEED],
    "union_all": RATINGS + HOLDOUT,
    "replace_all": [(1, "a", "1\t2\t:3"), (2, "a", None)],
    "table_shape": [
        (name, position, "double" if name == "rating" else "bigint", 8, 6)
        for position, name in enumerate(
            "row_id user_id item_id rating ts arrived_ts".split(), 1
        )
    ],
    "distinct_values": [(None,), (1.5,), (2.5,), (3.0,), (5.0,)],
    "group_means": [(2000, 2, 3.75), (2001, 2, 2.25), (None, 1, None)],
    "threshold_share": [("whole_stars", 4, 2, 0.5), ("three_to_four", 4, 1, 0.25)],
    "value_range": [(1.5, 5.0, 3.5)],
    "entities_per_group": [(2000, 1), (2001, 1), (None, 1)],
    "residuals": [
        (*RATINGS[0], 4.75, 0.25),
        (*RATINGS[1], 2.75, -0.25),
        (*RATINGS[2], 3.25, -0.25),
        (*RATINGS[3], 1.25, 0.25),
        (*RATINGS[4], 3.0, None),
    ],
    "assemble_features": [
        (1, 5.0, [2001, 1990, 1, 1, 4, 3.75]),
        (2, 3.0, [1970, 1990, 1, 1, 4, 3]),
        (3, 3.0, [2000, 1991, 0, 0, 3, 2.25]),
    ],
    "rmse": [(5.0, 1, 1, 0, 0.25), (3.0, 2, 0, 2, None), (None, 1, 0, 0, None)],
    "shrinkage_sweep": [
        (penalty, 3, rmse_with_penalty(penalty), penalty == 1) for penalty in range(11)
    ],
    # Trained on 2000: the mean is 3.75, the item effects are +1.25 and -1.25, and user 2 is unseen.
    "yearly_backtest": [
        (2001, 2, 2, root_mean_square([0.75, 2.25]), sqrt(2.5), sqrt(2.5))
    ],
    "error_by_genre": [
        ("Drama", 2, -0.375, root_mean_square([0.25, -1])),
        ("Farce", 2, -0.375, root_mean_square([0.25, -1])),
        ("Noir", 2, 0.75, 0.75),
    ],
    "error_by_support": [
        ("few", "few", 1, 0.25),
        ("few", "unseen", 1, 1.0),
        ("unseen", "few", 1, 0.75),
    ],
    "encoding_leakage_audit": [
        ("item", 3, 1, sqrt(2 / 3), sqrt(2 / 3)),
        ("user", 3, 3, 0.0, root_mean_square([1.25, 0, 0.75])),
    ],
    "genre_trends_by_year": [
        (2000, "Drama", 2, 3.75, 2 / 3, 1),
        (2000, "Farce", 1, 5.0, 1 / 3, 2),
        (2001, "Drama", 2, 2.25, 2 / 3, 1),
        (2001, "Farce", 1, 3.0, 1 / 3, 2),
    ],
    "user_genre_profiles": [
        (1, [2, 1], [3.75, 5]),
        (2, [2, 1], [2.25, 3]),
        (3, [0, 0], [None, None]),
    ],
    "repair_holdout_coverage": [("ratings", *row, "train") for row in RATINGS]
    + [("holdout", *row, "test" if row[0] <= 2 else "train") for row in HOLDOUT],
    # Both year-effect models tie with depth 2, which predicts 2.75 for the only rated record.
    "validate_best_effect_model": [(2, EXPECTED_RMSE, 1, 1.25)],
    "audit_unseen_keys": [
        (1, "item_id", 1, 1, 2, 1, 1.0),
        (2, "user_id", 1, 1, 1, 2, 0.25),
        (3, "release_year", 0, 0, 1, 2, 0.25),
        (4, "rating_year", 1, 1, 1, 2, 0.25),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(path, name, rows)
    return str(path)


@pytest.fixture(scope="module")
def comparisons(spark, folder):
    def compare(name):
        assert_rows(get_all_queries()[name](spark, folder), EXPECTED[name])

    with started({name: partial(compare, name) for name in EXPECTED}) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(comparisons, name):
    comparisons[name].result()


def test_count_series_is_sorted_by_date(spark, folder):
    series = get_all_queries()["count_series"](spark, folder).collect()
    assert [(day.day, n) for day, n in series] == [
        (2, 1),
        (3, 2),
        (6, 1),
        (8, 1),
        (10, 3),
    ]


def test_unscored_rows_are_saved_with_their_unseen_keys(spark, folder, tmp_path):
    tables = read_tables(spark, folder, "ratings", "holdout", "movies")
    comparison.audit_unseen_keys(*tables, str(tmp_path))
    unscored = read_stored_table(spark, f"{tmp_path}/unscored").select(
        "row_id", "unseen_keys"
    )
    assert_rows(unscored, [(2, ["user_id", "rating_year"]), (3, ["item_id"])])
