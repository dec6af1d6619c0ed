"""DuckDB reference SQL for the top-N recommendations, using brute-force pairwise scoring."""

from halfstar.queries.common_sql import VIEWS

RECOMMEND_TOP_ITEMS = f"""{VIEWS},
    candidates AS (FROM by_item SEMI JOIN movies USING (item_id) WHERE n >= 10),
    offers AS (
        SELECT u.user_id, c.item_id, c.mean, c.mean + u.effect AS prediction
        FROM by_user u, candidates c WHERE u.user_id IS NOT NULL)
    SELECT user_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY mean DESC, item_id))::INT AS place,
        item_id, prediction
    FROM offers ANTI JOIN ratings USING (user_id, item_id) QUALIFY place <= 10
"""

RECOMMEND_BY_CONTENT = f"""{VIEWS},
    pairs AS (
        SELECT a.item_id, b.item_id AS neighbour_id,
            len(list_intersect(a.tags, b.tags)) / len(list_distinct(a.tags || b.tags))
                AS similarity,
            abs(a.release_year::BIGINT - b.release_year) AS year_gap
        FROM catalogue a, catalogue b WHERE a.item_id <> b.item_id AND list_has_any(a.tags, b.tags))
    SELECT item_id, (row_number() OVER closest)::INT AS place, neighbour_id, similarity, year_gap
    FROM pairs
    WINDOW closest AS (
        PARTITION BY item_id ORDER BY similarity DESC, year_gap NULLS LAST, neighbour_id)
    QUALIFY place <= 10
"""

LATEST_RATINGS_CTE = """latest AS (
        FROM ratings WHERE rating IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, row_id DESC) = 1)"""

SIMILAR_ITEMS_BY_RATINGS = f"""WITH {LATEST_RATINGS_CTE},
    centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS gap FROM latest),
    vectors AS (
        SELECT *, sqrt(sum(gap * gap) OVER (PARTITION BY item_id)) AS length
        FROM centred QUALIFY length > 0),
    pairs AS (
        SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
            sum(a.gap * b.gap) / max(a.length * b.length) AS similarity
        FROM vectors a JOIN vectors b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL)
    SELECT item_id, (row_number() OVER closest)::INT AS place, neighbour_id, n_common, similarity
    FROM pairs WHERE n_common >= 5 AND round(similarity, 9) > 0
    WINDOW closest AS (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id)
    QUALIFY place <= 10
"""

RECOMMEND_HYBRID = f"""WITH {LATEST_RATINGS_CTE},
    votes AS (
        SELECT item_id, neighbour_id, 11 - place AS by_ratings, 0 AS by_content
        FROM ({SIMILAR_ITEMS_BY_RATINGS})
        UNION ALL SELECT item_id, neighbour_id, 0, 11 - place FROM ({RECOMMEND_BY_CONTENT})),
    given AS (
        SELECT user_id, latest.item_id AS liked, neighbour_id AS item_id,
            sum(by_ratings) AS r, sum(by_content) AS c
        FROM latest JOIN votes USING (item_id) WHERE rating >= 4 GROUP BY 1, 2, 3),
    offers AS (
        SELECT user_id, item_id, sum(r)::BIGINT AS rating_points, sum(c)::BIGINT AS content_points,
            first(liked ORDER BY r + c DESC, liked) AS because_item_id
        FROM given SEMI JOIN movies USING (item_id) ANTI JOIN ratings USING (user_id, item_id)
        GROUP BY ALL)
    SELECT user_id, (row_number() OVER best)::INT AS place, * EXCLUDE (user_id) FROM offers
    WINDOW best AS (PARTITION BY user_id ORDER BY rating_points + content_points DESC, item_id)
    QUALIFY place <= 10
"""
