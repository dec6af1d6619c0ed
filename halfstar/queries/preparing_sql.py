"""DuckDB reference SQL for the feature preparation queries."""

from halfstar.queries.common_sql import GENRE_FLAGS, VIEWS

ENRICH_RATINGS = "SELECT * FROM ratings LEFT JOIN movies USING (item_id)"

PARSE_TITLES = f"{VIEWS} SELECT item_id, clean_title, release_year FROM catalogue"

DERIVE_RATING_YEARS = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, clean_title, genres, rating_year, release_year FROM log
"""

EXPLODE_GENRES = f"""{VIEWS}
    SELECT row_id, generate_subscripts(pieces, 1)::INT AS piece_no, user_id, item_id, rating,
        unnest(pieces) AS genre
    FROM (SELECT *, coalesce(string_split(genres, '|'), [NULL]) AS pieces FROM log)
"""

ENCODE_GENRES = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, {GENRE_FLAGS} AS genre_flags
    FROM log, vocabulary WHERE len(tags) > 0
"""

PREVIEW_FEATURE_POSITIONS = f"""{VIEWS},
    first_rows AS (
        SELECT row_id,
            ['user_id', 'item_id', 'rating', 'rating_year', 'release_year'] || names AS headings,
            [user_id, item_id, rating, rating_year, release_year]::DOUBLE[] || {GENRE_FLAGS}
                AS cells
        FROM log, vocabulary WHERE len(tags) > 0 ORDER BY row_id LIMIT 6)
    SELECT row_id, column_no, headings[column_no] AS column_name, cells[column_no] AS cell
    FROM first_rows, unnest([1, 2, 3, 8, 15, 24]) picked(column_no) WHERE column_no <= len(cells)
"""

PREPARE_HOLDOUT_FEATURES = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, rating_year, release_year, {GENRE_FLAGS} AS genre_flags
    FROM test, vocabulary
"""

USER_GENRE_PROFILES = f"""{VIEWS},
    tastes AS (
        SELECT user_id, name, count(rating) FILTER (list_contains(tags, name)) AS n,
            avg(rating) FILTER (list_contains(tags, name)) AS mean
        FROM log, (SELECT unnest(names) AS name FROM vocabulary) GROUP BY ALL)
    SELECT user_id, list(n ORDER BY name) AS genre_counts, list(mean ORDER BY name) AS genre_means
    FROM tastes GROUP BY ALL
"""

MEAN_ENCODE_TRAINING = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, item_avg, user_avg FROM scored_log
"""

MEAN_ENCODE_HOLDOUT = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, item_avg, user_avg FROM scored_test
"""

ASSEMBLE_MODEL_INPUT = f"""{VIEWS}
    SELECT row_id, rating AS label,
        [rating_year, release_year]::DOUBLE[] || {GENRE_FLAGS} || [item_avg, user_avg] AS features
    FROM scored_log, vocabulary WHERE rating IS NOT NULL
"""

BUILD_POINT_IN_TIME_FEATURES = """
    WITH every_row AS (
        SELECT 'ratings' AS source, *, if(ts IS NULL, NULL, rating) AS known FROM ratings
        UNION ALL SELECT 'holdout', *, NULL FROM holdout)
    SELECT source, row_id, rating, avg(known) OVER earlier AS overall_avg,
        count(known) OVER of_item AS item_n,
        coalesce(avg(known) OVER of_item, overall_avg) AS item_avg,
        count(known) OVER of_user AS user_n,
        coalesce(avg(known) OVER of_user, overall_avg) AS user_avg
    FROM (SELECT *, coalesce(ts, -10000000000) AS moment FROM every_row)
    WINDOW earlier AS (ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        of_item AS (
            PARTITION BY item_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        of_user AS (
            PARTITION BY user_id ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
