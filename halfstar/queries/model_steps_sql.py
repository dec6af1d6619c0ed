"""DuckDB reference SQL for the standalone splitting, encoding and evaluation queries."""

from halfstar.queries.common_sql import GENRE_FLAGS, VIEWS, key_exists_sql

COVERED_HOLDOUT = f"""{VIEWS},
    flagged AS (
        SELECT row_id, user_id, item_id, rating, ts, coalesce(rating_year >= 2008, false) AS drawn
        FROM log),
    undrawn AS (FROM flagged WHERE NOT drawn)
    SELECT *, drawn
        AND {key_exists_sql("undrawn", "user_id")} AND {key_exists_sql("undrawn", "item_id")} AS held_out
    FROM flagged own
"""

PREPARE_FEATURES = f"""{VIEWS}
    SELECT user_id, item_id, rating, rating_year, release_year, {GENRE_FLAGS} AS genre_flags
    FROM records, vocabulary
"""

MEAN_ENCODE = """
    SELECT *, coalesce(avg(rating) OVER (PARTITION BY item_id), avg(rating) OVER ()) AS item_avg,
        coalesce(avg(rating) OVER (PARTITION BY user_id), avg(rating) OVER ()) AS user_avg
    FROM holdout
"""

ASSEMBLE_FEATURES = f"""{VIEWS}
    SELECT row_id, rating AS label,
        [rating_year, release_year]::DOUBLE[] || {GENRE_FLAGS} || [item_avg, user_avg] AS features
    FROM scored_test, vocabulary WHERE rating IS NOT NULL
"""

RESIDUALS = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, ts, p2 AS prediction, rating - p2 AS residual
    FROM scored_log
"""

RMSE = f"""{VIEWS}
    SELECT rating, count(*) AS n,
        count(rating) FILTER (item_n > 0 AND user_n > 0) AS n_scored,
        count(rating) FILTER (item_n = 0 OR user_n = 0) AS n_unscored,
        sqrt(avg((rating - p2) ** 2) FILTER (item_n > 0 AND user_n > 0)) AS rmse
    FROM scored_test GROUP BY rating
"""

LEADERBOARD = f"""{VIEWS}
    SELECT method, count(miss) AS n_scored, sqrt(avg(miss ** 2)) AS rmse,
        (row_number() OVER (ORDER BY round(rmse, 9), method))::INT AS place
    FROM (SELECT 'item_avg' AS method, rating - item_avg AS miss FROM scored_test
        UNION ALL SELECT 'user_avg', rating - user_avg FROM scored_test)
    GROUP BY method
"""
