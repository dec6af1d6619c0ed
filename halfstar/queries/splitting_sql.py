"""DuckDB reference SQL for the splitting queries. Random splits have no exact equivalent."""

from halfstar.queries.common_sql import key_exists_sql

_IS_KNOWN = (
    f"{key_exists_sql('ratings', 'user_id')} AND {key_exists_sql('ratings', 'item_id')}"
)

KEEP_KNOWN_HOLDOUT = f"SELECT * FROM holdout own WHERE {_IS_KNOWN}"

HOLDOUT_NOT_IN_RATINGS = f"""
    SELECT * FROM holdout own WHERE NOT {key_exists_sql("ratings", "user_id", "item_id", "rating", "ts")}
"""

REPAIR_HOLDOUT_COVERAGE = f"""
    SELECT 'ratings' AS source, *, 'train' AS side FROM ratings
    UNION ALL SELECT 'holdout', *, if({_IS_KNOWN}, 'test', 'train') FROM holdout own
"""
