"""DuckDB SQL for scoring with the saved trees by recursively traversing the node table."""

from tickloom.plans.context_sql import listed, with_context
from tickloom.plans.profiles_sql import unpivot_features
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL


def tree_traversal_cte(requests_with_features: str) -> str:
    """Build a WITH clause whose recursive CTE `walk` has one row per request and visited node."""
    return f"""WITH RECURSIVE numbers AS MATERIALIZED
        {unpivot_features(requests_with_features, f"{BUCKET_KEY_SQL}, row_id")},
    inputs AS MATERIALIZED (
        SELECT {BUCKET_KEY_SQL}, feature, x FROM numbers
        UNION ALL SELECT {BUCKET_KEY_SQL}, 'stock_id_idx', stock_id_idx
        FROM numbers LEFT JOIN stock_dictionary USING (stock_id) WHERE place = 1
    ), walk AS (
        SELECT {BUCKET_KEY_SQL}, row_id,
            unnest((SELECT list({{fold: fold, tree: tree, node: node}})
                FROM saved_trees WHERE node = 0), recursive := true)
        FROM numbers WHERE place = 1
        UNION ALL
        SELECT {BUCKET_KEY_SQL}, row_id, fold, tree, if(
            CASE WHEN x IS NULL THEN missing_left WHEN kind = 'numeric' THEN x <= threshold
                ELSE list_contains(left_categories, x) END, left_node, right_node)
        FROM walk JOIN saved_trees USING (fold, tree, node) JOIN inputs USING ({BUCKET_KEY_SQL}, feature))"""


def tree_forecasts_sql(requests_with_features: str) -> str:
    return f"""{tree_traversal_cte(requests_with_features)}
    SELECT {BUCKET_KEY_SQL}, row_id, sum(leaf_value) / 5 AS target
    FROM walk JOIN saved_trees USING (fold, tree, node) WHERE kind = 'leaf' GROUP BY ALL"""


SCORE_BOOSTED_TREES = tree_forecasts_sql(with_context(listed("test")))
