"""DuckDB SQL equivalents of the single-step read, transform and join queries."""

from halfstar.queries.common_sql import GENRE_FLAGS, VIEWS, key_exists_sql

READ_RATINGS = f"""{VIEWS}
    SELECT user_id, item_id, rating, ts FROM checked_lines WHERE verdict = 'good'
    UNION ALL BY NAME
    SELECT coalesce(line, '') AS line, verdict AS reason FROM checked_lines WHERE verdict <> 'good'
"""

READ_ITEMS = f"{VIEWS} SELECT * FROM catalogue_entries"

WRITE_CSV = "SELECT * FROM movies"

READ_CSV = "SELECT * FROM rating_feed"

CONFORM_SCHEMA = rf"""{VIEWS}
    SELECT user_id, item_id,
        if(regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL)
            AS rating,
        ts
    FROM rating_values
"""

REPLACE_ALL = "SELECT * REPLACE (replace(line, '::', chr(9)) AS line) FROM rating_lines"

DERIVE_COLUMNS = "SELECT *, arrived_ts - ts AS delay FROM rating_feed"

DROP_COLUMNS = (
    "SELECT * EXCLUDE (ts, title) FROM holdout LEFT JOIN movies USING (item_id)"
)

SELECT_POSITIONS = "SELECT row_id, rating, ts FROM holdout"

FILTER_ROWS = "SELECT * FROM movies WHERE genres <> '(no genres listed)'"

PARTITION_ROWS = f"""
    SELECT if({key_exists_sql("rating_feed", "user_id")}, 'active', 'dormant') AS part, *
    FROM ratings own
"""

FIRST_PER_KEY = """
    SELECT user_id, row_id, item_id, rating, ts FROM ratings
    QUALIFY row_id = min(row_id) OVER (PARTITION BY user_id)
"""

ATTACH_LOOKUPS = """
    SELECT *,
        (SELECT nullif(count(*), 0) FROM ratings WHERE item_id IS NOT DISTINCT FROM h.item_id)
            AS item_rows,
        (SELECT nullif(count(*), 0) FROM ratings WHERE user_id IS NOT DISTINCT FROM h.user_id)
            AS user_rows
    FROM holdout h
"""

NATURAL_LEFT_JOIN = f"""{VIEWS}
    SELECT rating_feed.*, n, mean AS mean_rating
    FROM rating_feed LEFT JOIN key_stats ON entity = 'item' AND item_id IS NOT DISTINCT FROM id
"""

KEEP_KNOWN_KEYS = f"""
    SELECT * FROM rating_feed own
    WHERE {key_exists_sql("ratings", "user_id")} AND {key_exists_sql("ratings", "item_id")}
"""

ROWS_NOT_IN = f"""
    SELECT * FROM rating_feed own WHERE NOT {key_exists_sql("ratings", "user_id", "item_id")}
"""

UNION_ALL = "SELECT * FROM ratings UNION ALL SELECT * FROM holdout"

EPOCH_YEAR = f"{VIEWS} SELECT row_id, rating_year FROM log"

TRIM_WHITESPACE = f"{VIEWS} SELECT item_id, trimmed AS title, genres FROM catalogue"

SPLIT_TITLE = f"""{VIEWS}
    SELECT item_id, nullif(clean_title, trimmed) AS name,
        if(clean_title <> trimmed, years, NULL) AS years
    FROM catalogue
"""

RELEASE_YEAR = f"{VIEWS} SELECT item_id, title, genres, release_year FROM catalogue"

CLEAN_TITLE = f"{VIEWS} SELECT item_id, clean_title AS title, genres FROM catalogue"

EXPLODE_TAGS = """
    SELECT item_id, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS genre
    FROM (SELECT item_id, coalesce(string_split(genres, '|'), [NULL]) AS pieces FROM movies)
"""

MULTI_HOT = f"""{VIEWS}
    SELECT item_id, {GENRE_FLAGS} AS genre_flags
    FROM catalogue, (SELECT list_sort(list_distinct(flatten(list(tags)))) AS names FROM catalogue)
"""
