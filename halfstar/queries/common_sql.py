"""Shared CTEs for the DuckDB reference queries.

The SQL is deliberately simple and shares no code with the Spark implementation, so the tests
compare two independent implementations. DuckDB ignores CTEs that a query does not reference.
"""

TEXT_VIEWS = r"""
    rating_fields AS (
        SELECT *, list_transform(string_split(line, '::'), lambda x: trim(x, ' ')) AS f
        FROM rating_lines),
    rating_values AS (
        SELECT *, len(f) AS n_fields,
            if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
            if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
            if(regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL)
                AS rating,
            if(regexp_full_match(f[4], '-?[0-9]+'), try_cast(f[4] AS BIGINT), NULL) AS ts
        FROM rating_fields),
    checked_lines AS (
        SELECT *, CASE
            WHEN n_fields IS DISTINCT FROM 4 THEN 'bad_shape'
            WHEN user_id ISNULL OR item_id ISNULL OR rating ISNULL OR ts ISNULL THEN 'bad_number'
            WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
            ELSE 'good' END AS verdict
        FROM rating_values),
    catalogue_fields AS (SELECT line, string_split(line, '::') AS f FROM movie_lines),
    catalogue_entries AS (
        SELECT
            if(regexp_full_match(f[1], ' *-?[0-9]+ *'), try_cast(f[1] AS BIGINT), NULL) AS item_id,
            coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
        FROM catalogue_fields),
    csv_fields AS (
        SELECT regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
        FROM validation_lines
        WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}')
            AND line <> 'user_id,item_id,rating,ts,title,genres'),
    csv_texts AS (
        SELECT list_transform(written, lambda x: CASE
            WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE nullif(x, '') END) AS f
        FROM csv_fields),
    validation AS (
        SELECT
            if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
            if(regexp_full_match(f[2], '-?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
            if(regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL)
                AS rating,
            if(regexp_full_match(f[4], '-?[0-9]+'), try_cast(f[4] AS BIGINT), NULL) AS ts,
            f[5] AS title, f[6] AS genres
        FROM csv_texts)
"""


def build_feature_view(name: str, source: str) -> str:
    """Build a CTE that adds features derived from ``ts``, ``title`` and ``genres``."""
    return rf"""
    {name} AS (
        SELECT *,
            make_timestamp(ts * 1000000)::DATE AS rating_date,
            year(rating_date)::INT AS rating_year,
            regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed,
            regexp_extract(trimmed, '^(.*) \(([0-9 -]*)\)$', 2) AS years,
            regexp_replace(trimmed, '^(.*) \(([0-9 -]*)\)$', '\1') AS clean_title,
            trim(if(length(years) > 4, split_part(years, '-', 1), years)) AS first_year,
            if(regexp_full_match(first_year, '-?[0-9]+'), try_cast(first_year AS INT), NULL)
                AS release_year,
            list_filter(coalesce(string_split(genres, '|'), []),
                lambda g: g NOT IN ('', '(no genres listed)')) AS tags
        FROM {source})
    """


FEATURE_VIEWS = f"""
    messages AS (SELECT DISTINCT * FROM rating_feed),
    {build_feature_view("log", "ratings LEFT JOIN movies USING (item_id)")},
    {build_feature_view("test", "holdout LEFT JOIN movies USING (item_id)")},
    {build_feature_view("feed", "messages LEFT JOIN movies USING (item_id)")},
    {build_feature_view("records", "validation")},
    {build_feature_view("catalogue", "(SELECT *, NULL::BIGINT AS ts FROM movies)")},
    vocabulary AS (
        SELECT coalesce(list(DISTINCT tag ORDER BY tag), []) AS names
        FROM (SELECT unnest(tags) AS tag FROM log)),
    keyed AS (
        SELECT 'item' AS entity, item_id AS id, rating FROM ratings
        UNION ALL SELECT 'user', user_id, rating FROM ratings),
    key_stats AS (SELECT entity, id, count(*) AS n, avg(rating) AS mean FROM keyed GROUP BY ALL)
"""
GENRE_FLAGS = "list_transform(names, lambda name: list_contains(tags, name)::INT)"


def scored(name: str, source: str) -> str:
    """Build a CTE that adds training means and additive model predictions to a feature view."""
    return f"""
    {name} AS (
        SELECT s.*, coalesce(i.n, 0) AS item_n, coalesce(u.n, 0) AS user_n,
            coalesce(i.mean, p0) AS item_avg, coalesce(u.mean, p0) AS user_avg,
            p0 + coalesce(i.effect, 0) AS p1, p1 + coalesce(u.effect, 0) AS p2,
            p2 + coalesce(l.effect, 0) AS p3, p3 + coalesce(y.effect, 0) AS p4
        FROM (SELECT *, (SELECT avg(rating) FROM ratings) AS p0 FROM {source}) s
        LEFT JOIN by_item i ON s.item_id IS NOT DISTINCT FROM i.item_id
        LEFT JOIN by_user u ON s.user_id IS NOT DISTINCT FROM u.user_id
        LEFT JOIN by_release l ON s.release_year IS NOT DISTINCT FROM l.release_year
        LEFT JOIN by_year y ON s.rating_year IS NOT DISTINCT FROM y.rating_year)
    """


MODEL_VIEWS = f"""
    left0 AS (SELECT *, rating - avg(rating) OVER () AS r0 FROM log WHERE rating IS NOT NULL),
    left1 AS (SELECT *, r0 - avg(r0) OVER (PARTITION BY item_id) AS r1 FROM left0),
    left2 AS (SELECT *, r1 - avg(r1) OVER (PARTITION BY user_id) AS r2 FROM left1),
    left3 AS (SELECT *, r2 - avg(r2) OVER (PARTITION BY release_year) AS r3 FROM left2),
    by_item AS (
        SELECT item_id, count(*) AS n, avg(r0) AS effect, avg(rating) AS mean
        FROM left0 GROUP BY ALL),
    by_user AS (
        SELECT user_id, count(*) AS n, avg(r1) AS effect, avg(rating) AS mean
        FROM left1 GROUP BY ALL),
    by_release AS (SELECT release_year, count(*) AS n, avg(r2) AS effect FROM left2 GROUP BY ALL),
    by_year AS (SELECT rating_year, count(*) AS n, avg(r3) AS effect FROM left3 GROUP BY ALL),
    {scored("scored_log", "log")},
    {scored("scored_test", "test")},
    {scored("scored_feed", "feed")},
    {scored("scored_records", "records")},
    depth_errors AS (
        SELECT depth::INT AS depth, count(rating) AS n_scored,
            sqrt(avg((rating - [p0, p1, p2, p3, p4][depth + 1]) ** 2)) AS rmse
        FROM scored_test, range(5) depths(depth) GROUP BY ALL)
"""

VIEWS = f"WITH {TEXT_VIEWS}, {FEATURE_VIEWS}, {MODEL_VIEWS}"


def key_exists_sql(table: str, *keys: str) -> str:
    """Build a null-safe EXISTS predicate matching ``table`` to outer alias ``own`` on ``keys``."""
    join_condition = " AND ".join(
        f"{key} IS NOT DISTINCT FROM own.{key}" for key in keys
    )
    return f"EXISTS (FROM {table} WHERE {join_condition})"


def rank_by_count_sql(counts_sql: str, key: str, rank_col: str = "place") -> str:
    """Build a query that ranks ``counts_sql`` by descending ``n``, breaking ties by ``key``."""
    order_by = f"ORDER BY n DESC, {key} NULLS LAST"
    return f"SELECT *, (row_number() OVER ({order_by}))::INT AS {rank_col} FROM ({counts_sql})"
