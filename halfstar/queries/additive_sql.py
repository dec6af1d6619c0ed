"""DuckDB reference SQL for the additive model queries."""

from halfstar.queries.common_sql import VIEWS, key_exists_sql

MEAN_BASELINE = f"""{VIEWS}
    SELECT (SELECT count(rating) FROM ratings) AS n_train,
        (SELECT avg(rating) FROM ratings) AS mean_rating,
        count(rating) AS n_scored, count(*) - count(rating) AS n_unscored,
        sqrt(avg((rating - p0) ** 2)) AS rmse
    FROM scored_test
"""

ITEM_EFFECTS = f"{VIEWS} SELECT item_id, n, effect FROM by_item"

USER_EFFECTS = f"{VIEWS} SELECT user_id, n, effect FROM by_user"

RELEASE_YEAR_EFFECTS = f"{VIEWS} SELECT * FROM by_release"

RATING_YEAR_EFFECTS = f"{VIEWS} SELECT * FROM by_year"

GENRE_COMBINATION_EFFECTS = f"""{VIEWS}
    SELECT genres, count(*) AS n, avg(r2) AS effect FROM left2 GROUP BY ALL
"""

SMOOTH_DATE_EFFECT = f"""{VIEWS},
    daily AS (
        SELECT rating_date, count(*) AS n, avg(r2) AS day_effect
        FROM left2 WHERE ts IS NOT NULL GROUP BY ALL)
    SELECT own.*,
        weighted_avg(near.day_effect, near.n * (183 - abs(own.rating_date - near.rating_date)))
            AS smooth_effect
    FROM daily own
    JOIN daily near ON near.rating_date BETWEEN own.rating_date - 182 AND own.rating_date + 182
    GROUP BY ALL
"""

_SWEEPS = ",".join(f"""
    items{iteration} AS MATERIALIZED (
        SELECT item_id AS id, count(*) AS n, avg(deviation - effect) AS effect
        FROM deviations JOIN users{iteration - 1} ON user_id IS NOT DISTINCT FROM id GROUP BY item_id),
    users{iteration} AS MATERIALIZED (
        SELECT user_id AS id, count(*) AS n, avg(deviation - effect) AS effect
        FROM deviations JOIN items{iteration} ON item_id IS NOT DISTINCT FROM id GROUP BY user_id)
    """ for iteration in range(1, 11))

BACKFIT_EFFECTS = f"""
    WITH deviations AS (
        SELECT user_id, item_id, rating - avg(rating) OVER () AS deviation
        FROM ratings WHERE rating IS NOT NULL),
    users0 AS (SELECT DISTINCT user_id AS id, 0 AS effect FROM deviations),
    {_SWEEPS}
    SELECT 'item' AS entity, id AS entity_id, n, effect FROM items10
    UNION ALL SELECT 'user', id, n, effect FROM users10
"""

PREDICT_EFFECTS = f"""{VIEWS}
    SELECT row_id, rating, p1 AS pred_item, p2 AS pred_user, p3 AS pred_release, p4 AS pred_year,
        rating - p4 AS residual
    FROM scored_test
"""

COMPARE_EFFECT_MODELS = f"""{VIEWS}
    SELECT ['just the avg', 'movie_eff', 'movie_user_eff', 'movie_user_rel_eff',
            'movie_user_year_eff'][depth + 1] AS method,
        n_scored, rmse, (row_number() OVER (ORDER BY round(rmse, 9), depth))::INT AS place
    FROM depth_errors
"""

VALIDATE_BEST_EFFECT_MODEL = f"""{VIEWS},
    best AS (FROM depth_errors ORDER BY round(rmse, 9), depth LIMIT 1)
    SELECT depth, rmse AS test_rmse, count(rating) AS n_validation,
        sqrt(avg((rating - [p0, p1, p2, p3, p4][depth + 1]) ** 2)) AS validation_rmse
    FROM scored_records, best GROUP BY depth, rmse
"""

ERROR_BY_GENRE = f"""{VIEWS}
    SELECT genre, count(*) AS n, avg(miss) AS mean_error, sqrt(avg(miss ** 2)) AS rmse
    FROM (SELECT unnest(tags) AS genre, rating - p2 AS miss FROM scored_test WHERE rating NOTNULL)
    GROUP BY ALL
"""

ERROR_BY_SUPPORT = f"""{VIEWS}
    SELECT if(item_n = 0, 'unseen', if(item_n < 10, 'few', 'many')) AS item_band,
        if(user_n = 0, 'unseen', if(user_n < 20, 'few', 'many')) AS user_band,
        count(*) AS n, sqrt(avg((rating - p2) ** 2)) AS rmse
    FROM scored_test WHERE rating IS NOT NULL GROUP BY ALL
"""

ENCODING_LEAKAGE_AUDIT = f"""{VIEWS},
    both_keys AS (
        SELECT 'item' AS entity, item_id AS id, rating, item_avg AS learned FROM scored_test
        UNION ALL SELECT 'user', user_id, rating, user_avg FROM scored_test),
    leaked AS (
        SELECT *, avg(rating) OVER same_key AS own, count(*) OVER same_key AS peers
        FROM both_keys WHERE rating IS NOT NULL WINDOW same_key AS (PARTITION BY entity, id))
    SELECT entity, count(*) AS n, count(*) FILTER (peers = 1) AS n_alone,
        sqrt(avg((rating - own) ** 2)) AS own_rmse, sqrt(avg((rating - learned) ** 2)) AS train_rmse
    FROM leaked GROUP BY ALL
"""

SHRINKAGE_SWEEP = """
    WITH fitted AS (
        SELECT *, rating - (SELECT avg(rating) FROM ratings) AS deviation
        FROM ratings, range(11) penalties(penalty) WHERE rating IS NOT NULL),
    with_items AS (
        SELECT *, sum(deviation) OVER same / (count(*) OVER same + penalty) AS item_effect
        FROM fitted WINDOW same AS (PARTITION BY penalty, item_id)),
    items AS (SELECT penalty, item_id, min(item_effect) AS effect FROM with_items GROUP BY ALL),
    users AS (
        SELECT penalty, user_id, sum(deviation - item_effect) / (count(*) + penalty) AS effect
        FROM with_items GROUP BY penalty, user_id),
    errors AS (
        SELECT h.penalty::INT AS penalty, count(rating) AS n_scored,
            sqrt(avg((rating - (SELECT avg(rating) FROM ratings)
                - coalesce(i.effect, 0) - coalesce(u.effect, 0)) ** 2)) AS rmse
        FROM (FROM holdout, range(11) penalties(penalty)) h
        LEFT JOIN items i ON h.penalty = i.penalty AND h.item_id IS NOT DISTINCT FROM i.item_id
        LEFT JOIN users u ON h.penalty = u.penalty AND h.user_id IS NOT DISTINCT FROM u.user_id
        GROUP BY h.penalty)
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9), penalty) = 1 AS is_best FROM errors
"""

YEARLY_BACKTEST = f"""{VIEWS},
    dated AS (
        SELECT user_id, item_id, rating, rating_year FROM log WHERE rating NOTNULL AND ts NOTNULL),
    earlier AS (
        SELECT *, avg(rating) OVER (PARTITION BY fold, item_id) AS item_mean
        FROM dated JOIN (SELECT DISTINCT rating_year AS fold FROM dated) ON rating_year < fold),
    folds AS (SELECT fold, count(*) AS n_train, avg(rating) AS mu FROM earlier GROUP BY ALL),
    items AS (SELECT fold, item_id, avg(rating) AS mean FROM earlier GROUP BY ALL),
    users AS (SELECT fold, user_id, avg(rating - item_mean) AS effect FROM earlier GROUP BY ALL)
    SELECT rating_year, n_train, count(*) AS n_test, sqrt(avg((rating - mu) ** 2)) AS rmse_mean,
        sqrt(avg((rating - coalesce(mean, mu)) ** 2)) AS rmse_item,
        sqrt(avg((rating - coalesce(mean, mu) - coalesce(effect, 0)) ** 2)) AS rmse_user
    FROM dated d JOIN folds f ON f.fold = rating_year
    LEFT JOIN items i ON i.fold = rating_year AND d.item_id IS NOT DISTINCT FROM i.item_id
    LEFT JOIN users u ON u.fold = rating_year AND d.user_id IS NOT DISTINCT FROM u.user_id
    GROUP BY ALL
"""

AUDIT_UNSEEN_KEYS = f"""{VIEWS},
    audited AS (
        SELECT rating, [p1, p2, p3, p4] AS predictions,
            [item_id, user_id, release_year, rating_year] AS key_values,
            [item_n > 0, user_n > 0, {key_exists_sql("by_release", "release_year")},
                {key_exists_sql("by_year", "rating_year")}] AS seen
        FROM scored_test own WHERE rating IS NOT NULL)
    SELECT depth::INT AS depth,
        ['item_id', 'user_id', 'release_year', 'rating_year'][depth] AS key_name,
        count(DISTINCT [key_values[depth]]) FILTER (NOT seen[depth]) AS n_unseen_keys,
        count(*) FILTER (NOT seen[depth]) AS n_unseen_rows,
        count(*) FILTER (list_bool_and(seen[:depth])) AS n_scored,
        count(*) FILTER (NOT list_bool_and(seen[:depth])) AS n_unscored,
        sqrt(avg((rating - predictions[depth]) ** 2) FILTER (list_bool_and(seen[:depth]))) AS rmse
    FROM range(1, 5) depths(depth) LEFT JOIN audited ON true GROUP BY depths.depth
"""

AUDIT_RATING_OUTLIERS = f"""{VIEWS},
    fenced AS (
        SELECT user_id, rating - p4 AS residual,
            quantile_cont(residual, [0.25, 0.5, 0.75]) OVER (PARTITION BY user_id) AS q,
            1.5 * (q[3] - q[1]) + 0.000001 AS margin
        FROM scored_log WHERE rating IS NOT NULL)
    SELECT user_id, count(*) AS n, min(residual) AS min_residual,
        min(q[1]) AS q1, min(q[2]) AS median_residual, min(q[3]) AS q3,
        max(residual) AS max_residual,
        count(*) FILTER (residual < q[1] - margin) AS n_low,
        count(*) FILTER (residual > q[3] + margin) AS n_high
    FROM fenced GROUP BY user_id
"""
