"""DuckDB reference query for saved-tree feature contributions along each request's decision paths."""

from tickloom.plans.context_sql import TREE_NAMES, listed, with_context
from tickloom.plans.scoring_sql import tree_traversal_cte
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL

_TREE_INPUT_NAMES = ["stock_id_idx", *TREE_NAMES]

EXPLAIN_TREE_FORECASTS = f"""{tree_traversal_cte(with_context(listed("test")))},
    reached AS MATERIALIZED (
        SELECT {BUCKET_KEY_SQL}, row_id, fold, tree, leaf_value
        FROM walk JOIN saved_trees USING (fold, tree, node) WHERE kind = 'leaf'
    ), worth AS MATERIALIZED (
        SELECT fold, tree, node, avg(leaf_value) AS mean
        FROM walk JOIN reached USING ({BUCKET_KEY_SQL}, fold, tree) GROUP BY ALL
    ), steps AS (
        SELECT child.fold, child.tree, child.node, feature, child.mean - parent.mean AS credit
        FROM saved_trees JOIN worth parent USING (fold, tree, node)
        JOIN worth child USING (fold, tree) WHERE child.node IN (left_node, right_node)
    ), credits AS (
        SELECT {BUCKET_KEY_SQL}, feature, sum(credit) / 5 AS contribution
        FROM walk JOIN steps USING (fold, tree, node) GROUP BY ALL
    ), forecasts AS (SELECT {BUCKET_KEY_SQL}, row_id, sum(leaf_value) / 5 AS target FROM reached GROUP BY ALL)
    SELECT {BUCKET_KEY_SQL}, row_id, target, (SELECT avg(target) FROM forecasts) AS baseline,
        list(coalesce(contribution, 0) ORDER BY list_position({_TREE_INPUT_NAMES}, feature)) AS contributions
    FROM (SELECT *, unnest({_TREE_INPUT_NAMES}) AS feature FROM forecasts)
    LEFT JOIN credits USING ({BUCKET_KEY_SQL}, feature) GROUP BY {BUCKET_KEY_SQL}, row_id, target"""
