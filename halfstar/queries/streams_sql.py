"""DuckDB reference SQL for the streaming jobs' output after all input has been processed."""

from halfstar.queries.common_sql import GENRE_FLAGS, VIEWS

STREAM_LOAD_RATING_FILES = f"""{VIEWS}
    SELECT file_name, user_id, item_id, rating, ts FROM checked_lines WHERE verdict = 'good'
"""

STREAM_PREPARE_FEATURES = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, rating_year, release_year, {GENRE_FLAGS} AS genre_flags
    FROM feed, vocabulary
"""

STREAM_ITEM_EFFECTS = f"""{VIEWS},
    together AS (
        SELECT item_id, rating, false AS is_new FROM ratings
        UNION ALL SELECT item_id, rating, true FROM messages)
    SELECT item_id, count(*) AS n, count(*) FILTER (is_new) AS n_new, avg(rating) AS mean_rating,
        avg(rating) - (SELECT avg(rating) FROM together) AS effect
    FROM together WHERE rating IS NOT NULL GROUP BY item_id
"""

STREAM_DAILY_GENRE_COUNTS = f"""{VIEWS}
    SELECT rating_date, genre, count(*) AS n, avg(rating) AS mean_rating,
        count(*) FILTER (arrived_ts - ts > 86400) AS n_late
    FROM (SELECT *, unnest(tags) AS genre FROM feed WHERE rating IS NOT NULL AND ts IS NOT NULL)
    GROUP BY ALL
"""

STREAM_SCORE_EFFECTS = (
    f"{VIEWS} SELECT row_id, rating, p4 AS prediction FROM scored_feed"
)

STREAM_DAILY_ERROR = f"""{VIEWS},
    misses AS (
        SELECT make_timestamp(arrived_ts * 1000000)::DATE AS arrival_date, rating - p2 AS miss
        FROM scored_feed WHERE rating IS NOT NULL)
    SELECT arrival_date, count(*) AS n, sqrt(avg(miss ** 2)) AS rmse,
        min(to_date) AS rmse_to_date, rmse < 0.8775 AS meets_target
    FROM (SELECT *, sqrt(avg(miss ** 2) OVER (ORDER BY arrival_date)) AS to_date FROM misses)
    GROUP BY arrival_date
"""
