"""DuckDB reference SQL for the exploratory queries. Approximate queries have no exact equivalent."""

from halfstar.queries.common_sql import VIEWS, rank_by_count_sql


def six_number_summary_sql(column: str) -> str:
    """Build the SQL aggregate expressions for a six-number summary of ``column``."""
    return f"""
        count({column}) AS n_keys, min({column})::DOUBLE AS min_value,
        quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS median_value,
        avg({column}) AS mean_value, quantile_cont({column}, 0.75) AS q3,
        max({column})::DOUBLE AS max_value
    """


def histogram_sql(subquery: str) -> str:
    """Build SQL for a histogram of column ``x`` per ``entity`` in ``subquery``."""
    return f"""
        WITH points AS (SELECT entity, x::DOUBLE AS x FROM ({subquery}) WHERE x IS NOT NULL),
        bins AS (
            SELECT entity, min(x) AS lo, max(x) AS hi,
                unnest(range(1, if(min(x) = max(x), 2, 31)))::INT AS bin
            FROM points GROUP BY entity)
        SELECT entity, bin,
            lo + (hi - lo) * (bin - 1) / 30 AS bin_low, lo + (hi - lo) * bin / 30 AS bin_high,
            count(*) FILTER (
                lo = hi OR least(1 + floor(round(30 * (x - lo) / (hi - lo), 9)), 30) = bin) AS n
        FROM bins JOIN points USING (entity) GROUP BY ALL
    """


EXPLORE_RATINGS_REPORT = f"""{VIEWS},
    items AS (FROM key_stats WHERE entity = 'item'),
    users AS (FROM key_stats WHERE entity = 'user')
    SELECT 'rows' AS figure, count(*)::DOUBLE AS value FROM log
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'items', count(*) FROM items
    UNION ALL SELECT 'genre_combinations', count(*) FROM (SELECT DISTINCT genres FROM log)
    UNION ALL SELECT 'mean_rating', avg(rating) FROM log
    UNION ALL SELECT 'median_rows_per_item', quantile_cont(n, 0.5) FROM items
    UNION ALL SELECT 'median_rows_per_user', quantile_cont(n, 0.5) FROM users
    UNION ALL SELECT 'share_items_10', avg((n >= 10)::INT) FROM items
    UNION ALL SELECT 'share_users_20', avg((n >= 20)::INT) FROM users
    UNION ALL SELECT 'mean_of_item_means', avg(mean) FROM items
    UNION ALL SELECT 'mean_of_user_means', avg(mean) FROM users
    UNION ALL SELECT 'first_rating_year', min(rating_year) FROM log
    UNION ALL SELECT 'last_rating_year', max(rating_year) FROM log
    UNION ALL SELECT 'first_release_year', min(release_year) FROM log
    UNION ALL SELECT 'last_release_year', max(release_year) FROM log
"""

PREVIEW_RATINGS = (
    "SELECT * FROM ratings LEFT JOIN movies USING (item_id) ORDER BY row_id LIMIT 6"
)

FIRST_RATING_PER_ITEM = """
    SELECT item_id, row_id, user_id, rating, ts FROM ratings
    QUALIFY row_id = min(row_id) OVER (PARTITION BY item_id)
"""

RATINGS_SHAPE_AND_MISSING = """
    SELECT unnest(['user_id', 'item_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
        unnest([1, 2, 3, 4, 5, 6]) AS column_no,
        unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string']) AS data_type,
        count(*) AS n_rows, 6 AS n_columns,
        count(*) - unnest([count(user_id), count(item_id), count(rating), count(ts),
            count(title), count(genres)]) AS n_missing
    FROM ratings LEFT JOIN movies USING (item_id)
"""

DISTINCT_COUNTS = f"""{VIEWS},
    pieces AS (SELECT DISTINCT unnest(coalesce(string_split(genres, '|'), [NULL])) FROM log)
    SELECT count(DISTINCT [user_id]) AS n_users, count(DISTINCT [item_id]) AS n_items,
        count(DISTINCT [rating]) AS n_levels, count(DISTINCT [genres]) AS n_combinations,
        (SELECT count(*) FROM pieces) AS n_genres
    FROM log
"""

RATING_LEVEL_COUNTS = rank_by_count_sql(
    "SELECT rating, count(*) AS n FROM ratings GROUP BY ALL", "rating"
)

ITEM_RATING_STATS = """
    SELECT item_id, title, count(*) AS n, avg(rating) AS mean_rating
    FROM ratings LEFT JOIN movies USING (item_id) GROUP BY ALL
"""

USER_RATING_STATS = """
    SELECT user_id, count(*) AS n, count(DISTINCT [item_id]) AS n_items, avg(rating) AS mean_rating
    FROM ratings GROUP BY ALL
"""

MOST_RATED_ITEMS = f"""
    SELECT place, item_id, title, n FROM ({rank_by_count_sql(ITEM_RATING_STATS, "item_id")}) WHERE place <= 6
"""

MOST_ACTIVE_USERS = f"""
    SELECT place, user_id, n FROM ({rank_by_count_sql(USER_RATING_STATS, "user_id")}) WHERE place <= 6
"""

RATING_COUNT_SUMMARY = (
    f"{VIEWS} SELECT entity, {six_number_summary_sql('n')} FROM key_stats GROUP BY ALL"
)

MEAN_RATING_SUMMARY = f"{VIEWS} SELECT entity, {six_number_summary_sql('mean')} FROM key_stats GROUP BY ALL"

THRESHOLD_SHARES = f"""{VIEWS},
    checks AS (
        SELECT 'items_10_ratings' AS measure, n >= 10 AS passes FROM key_stats WHERE entity = 'item'
        UNION ALL SELECT 'users_20_ratings', n >= 20 FROM key_stats WHERE entity = 'user'
        UNION ALL SELECT 'items_mean_above_3', mean > 3 FROM key_stats WHERE entity = 'item'
        UNION ALL SELECT 'users_mean_at_least_3', mean >= 3 FROM key_stats WHERE entity = 'user')
    SELECT measure, count(passes) AS n_keys, count(*) FILTER (passes) AS n_passing,
        avg(passes::INT) AS share
    FROM checks GROUP BY ALL
"""

RATING_COUNT_HISTOGRAMS = f"""{VIEWS}
    SELECT * REPLACE (10 ** bin_low AS bin_low, 10 ** bin_high AS bin_high)
    FROM ({histogram_sql("SELECT entity, log10(n) AS x FROM key_stats")})
"""

MEAN_RATING_HISTOGRAMS = f"""{VIEWS}
    SELECT * FROM ({histogram_sql("SELECT entity, mean AS x FROM key_stats")})
"""

YEAR_RANGES = f"""{VIEWS}
    SELECT axis, min(y) AS first_year, max(y) AS last_year, max(y) - min(y) AS span
    FROM (SELECT 'rating_year' AS axis, rating_year AS y FROM log
        UNION ALL SELECT 'release_year', release_year FROM log)
    GROUP BY ALL
"""

_YEAR_COUNTS = "SELECT rating_year, count(*) AS n FROM log GROUP BY ALL"

RATINGS_PER_YEAR = f"""{VIEWS},
    every_year AS (
        SELECT unnest(generate_series(min(rating_year), max(rating_year)))::INT AS rating_year
        FROM log)
    SELECT rating_year, coalesce(n, 0) AS n
    FROM every_year LEFT JOIN ({_YEAR_COUNTS}) USING (rating_year)
"""

BUSIEST_RATING_YEARS = f"""{VIEWS}
    SELECT place, rating_year, n FROM ({rank_by_count_sql(_YEAR_COUNTS, "rating_year")}) WHERE place <= 10
"""

EARLIEST_RATING_YEARS = f"""{VIEWS}
    SELECT place, rating_year, n
    FROM ({rank_by_count_sql(_YEAR_COUNTS + " ORDER BY rating_year NULLS LAST LIMIT 6", "rating_year")})
"""

RATINGS_PER_RELEASE_YEAR = VIEWS + rank_by_count_sql(
    "SELECT release_year, count(*) AS n FROM log GROUP BY ALL", "release_year"
)

ITEMS_PER_RELEASE_YEAR = VIEWS + rank_by_count_sql(
    "SELECT release_year, count(DISTINCT [item_id]) AS n FROM log GROUP BY ALL",
    "release_year",
)

GENRE_COMBINATION_COUNTS = VIEWS + rank_by_count_sql(
    "SELECT genres, count(*) AS n FROM log GROUP BY ALL", "genres"
)

_EXPLODED_GENRES = "(SELECT unnest(tags) AS genre, rating, rating_year FROM log)"

GENRE_FREQUENCY_LEVELS = VIEWS + rank_by_count_sql(
    f"SELECT genre, count(*) AS n FROM {_EXPLODED_GENRES} GROUP BY ALL",
    "genre",
    "genre_level",
)

GENRE_RATING_STATS = f"""{VIEWS}
    SELECT genre, count(*) AS n, avg(rating) AS mean_rating, median(rating) AS median_rating,
        min(rating) AS min_rating, max(rating) AS max_rating
    FROM {_EXPLODED_GENRES} WHERE rating IS NOT NULL GROUP BY ALL
"""

GENRE_TRENDS_BY_YEAR = f"""{VIEWS}
    SELECT *, n / sum(n) OVER (PARTITION BY rating_year) AS share,
        (row_number() OVER (PARTITION BY rating_year ORDER BY n DESC, genre))::INT AS place
    FROM (SELECT rating_year, genre, count(*) AS n, avg(rating) AS mean_rating
        FROM {_EXPLODED_GENRES} WHERE rating IS NOT NULL GROUP BY ALL)
"""
