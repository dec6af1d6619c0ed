"""DuckDB reference SQL for the loading queries."""

from halfstar.queries.common_sql import VIEWS

LOAD_RATING_FILES = f"""{VIEWS}
    SELECT user_id, item_id, rating, ts FROM checked_lines WHERE verdict = 'good'
"""

LOAD_CATALOGUE_FILE = f"""{VIEWS}
    SELECT * FROM (SELECT DISTINCT * FROM catalogue_entries WHERE item_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY item_id) = 1
"""

AUDIT_RATING_FILES = f"""{VIEWS}
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
        count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
        count(*) FILTER (verdict = 'off_scale') AS n_off_scale,
        count(*) FILTER (verdict = 'good') AS n_good
    FROM checked_lines GROUP BY ALL
"""

LOAD_VALIDATION_CSV = f"{VIEWS} SELECT * FROM validation"

PROFILE_VALIDATION_CSV = rf"""{VIEWS},
    cells AS (
        SELECT unnest(['user_id', 'item_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
            unnest([1, 2, 3, 4, 5, 6]) AS column_no, nullif(unnest(f), 'NA') AS cell
        FROM csv_texts)
    SELECT column_name, column_no,
        CASE
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) NOTNULL)
                FILTER (cell IS NOT NULL) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS kind,
        count(*) AS n_records, count(*) - count(cell) AS n_missing
    FROM cells GROUP BY column_name, column_no
"""

HOLDOUT_CSV_ROUND_TRIP = "SELECT * FROM holdout LEFT JOIN movies USING (item_id)"

APPEND_FEED_RATINGS = """
    SELECT 'ratings' AS source, * FROM ratings
    UNION ALL SELECT DISTINCT 'feed', row_id, user_id, item_id, rating, ts FROM rating_feed
"""

UPSERT_LATEST_RATINGS = f"""
    SELECT user_id, item_id, rating, ts, row_id, source FROM ({APPEND_FEED_RATINGS})
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, row_id DESC) = 1
"""
