"""DuckDB reference SQL for the standalone summary, chart data and ranking queries."""

from halfstar.queries.common_sql import VIEWS, rank_by_count_sql
from halfstar.queries.exploring_sql import six_number_summary_sql, histogram_sql
from halfstar.queries.table_steps_sql import EXPLODE_TAGS

TABLE_SHAPE = """
    SELECT unnest(['row_id', 'user_id', 'item_id', 'rating', 'ts', 'arrived_ts']) AS column_name,
        unnest([1, 2, 3, 4, 5, 6]) AS column_no,
        unnest(['bigint', 'bigint', 'bigint', 'double', 'bigint', 'bigint']) AS data_type,
        count(*) AS n_rows, 6 AS n_columns
    FROM rating_feed
"""

NULL_COUNTS = f"""{VIEWS}
    SELECT unnest(['user_id', 'item_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
        count(*) - unnest([count(user_id), count(item_id), count(rating), count(ts),
            count(title), count(genres)]) AS n_missing
    FROM validation
"""

DISTINCT_VALUES = "SELECT DISTINCT rating FROM ratings"

GROUP_COUNTS = (
    f"{VIEWS} SELECT rating_year, rating, count(*) AS n FROM log GROUP BY ALL"
)

GROUP_MEANS = f"""{VIEWS}
    SELECT rating_year, count(*) AS n, avg(rating) AS mean_rating FROM log GROUP BY ALL
"""

GLOBAL_MEAN = "SELECT count(rating) AS n, avg(rating) AS mean_rating FROM ratings"

GROUP_STATS = """
    SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, median(rating) AS median_rating,
        min(rating) AS min_rating, max(rating) AS max_rating
    FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
"""

SIX_NUMBER_SUMMARY = f"SELECT {six_number_summary_sql('rating')} FROM ratings"

THRESHOLD_SHARE = """
    SELECT measure, count(passes) AS n_keys, count(*) FILTER (passes) AS n_passing,
        avg(passes::INT) AS share
    FROM (SELECT 'whole_stars' AS measure, rating IN (1, 2, 3, 4, 5) AS passes FROM ratings
        UNION ALL SELECT 'three_to_four', rating IN (3, 3.5, 4) FROM ratings)
    GROUP BY ALL
"""

VALUE_RANGE = """
    SELECT min(rating) AS first, max(rating) AS last, max(rating) - min(rating) AS span FROM ratings
"""

ENTITIES_PER_GROUP = f"""{VIEWS}
    SELECT rating_year, count(*) AS n
    FROM (FROM log QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id)) GROUP BY ALL
"""

HISTOGRAM = f"""{VIEWS}
    SELECT * EXCLUDE (entity) FROM ({histogram_sql("SELECT 0 AS entity, rating_year AS x FROM log")})
"""

HISTOGRAM_BY_WIDTH = """
    WITH users AS (SELECT avg(rating) AS mean FROM ratings GROUP BY user_id)
    SELECT step / 2 AS bin_centre,
        count(*) FILTER (mean > step / 2 - 0.25 AND mean <= step / 2 + 0.25) AS n
    FROM users, range(1, 11) steps(step) GROUP BY step
    HAVING min(mean) <= step / 2 + 0.25 AND max(mean) > step / 2 - 0.25
"""

_LOG_DELAYS = """
    SELECT 0 AS entity, log10(arrived_ts - ts) AS x FROM rating_feed WHERE arrived_ts > ts
"""

LOG_HISTOGRAM = f"""
    SELECT bin, 10 ** bin_low AS bin_low, 10 ** bin_high AS bin_high, n
    FROM ({histogram_sql(_LOG_DELAYS)})
"""

COUNT_SERIES = """
    SELECT make_timestamp(arrived_ts * 1000000)::DATE AS day, count(*) AS n
    FROM rating_feed GROUP BY ALL
"""

FREQUENCY_LEVELS = rank_by_count_sql(
    "SELECT item_id, count(*) AS n FROM ratings GROUP BY ALL", "item_id"
)

SORTED_COUNTS = f"SELECT genre, count(*) AS n FROM ({EXPLODE_TAGS}) GROUP BY ALL"

PREVIEW = f"""{VIEWS}
    SELECT row_id, user_id, item_id, rating, rating_year, genres, clean_title, release_year
    FROM test ORDER BY row_id LIMIT 6
"""

_FEED_PAIRS = "SELECT item_id, rating, count(*) AS n FROM rating_feed GROUP BY ALL"

TOP_K = f"""
    SELECT place, item_id, rating, n FROM ({rank_by_count_sql(_FEED_PAIRS, "item_id NULLS LAST, rating")})
    WHERE place <= 6
"""

_FIRST_YEARS = (
    "SELECT rating_year, count(*) AS n FROM log GROUP BY ALL ORDER BY 1 LIMIT 10"
)

FIRST_K_GROUPS = f"""{VIEWS}
    SELECT place, rating_year, n FROM ({rank_by_count_sql(_FIRST_YEARS, "rating_year")})
"""
