"""DuckDB SQL for stock encoding, quantile knots, scaling, the training matrix and hashed folds."""

from tickloom.plans.context_sql import SPINES, USABLE_LABELS, dense_features_sql
from tickloom.plans.profiles_sql import unpivot_features
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL


def hashed_fold(key_expr: str) -> str:
    return f"(('0x' || left(md5('1024:' || {key_expr}), 8))::BIGINT % 5 + 1)::INT"


FIT_STOCK_DICTIONARY = """SELECT stock_id,
    (row_number() OVER (ORDER BY stock_id) - 1)::INT AS stock_id_idx,
    known.stock_id_idx AS old_idx, n_buckets
    FROM (SELECT stock_id, count(DISTINCT time_id) AS n_buckets FROM train_targets GROUP BY ALL)
    LEFT JOIN stock_dictionary known USING (stock_id)"""
ENCODE_STOCKS = f"""WITH indexed AS (
        SELECT * FROM {SPINES["train"]} LEFT JOIN stock_dictionary USING (stock_id))
    SELECT {BUCKET_KEY_SQL}, stock_id_idx,
        [(idx IS NOT DISTINCT FROM stock_id_idx)::DOUBLE FOR idx IN used] AS one_hot
    FROM (SELECT *, (SELECT list_sort(list_distinct(list(stock_id_idx))) FROM indexed) AS used
        FROM indexed)"""
QUANTILE_KNOTS = f"""WITH ranked AS MATERIALIZED (
        SELECT feature, x, lead(x, 1, x) OVER ascending AS next,
            row_number() OVER ascending - 1 AS place, count(*) OVER (PARTITION BY feature) AS n
        FROM {unpivot_features(dense_features_sql("train"))} WINDOW ascending AS (PARTITION BY feature ORDER BY x)
    ), wanted AS (
        SELECT feature, unnest(range(least(2000, n))) AS knot_no,
            greatest(least(2000, n) - 1, 1) AS steps, n - 1 AS top
        FROM ranked WHERE place = 0)
    SELECT wanted.feature, knot_no::INT AS knot_no, knot_no / steps AS level,
        x + (next - x) * (knot_no * top % steps / steps) AS knot
    FROM wanted JOIN ranked ON ranked.feature = wanted.feature AND place = knot_no * top // steps"""
MINMAX_SCALE = f"""WITH cells AS MATERIALIZED (
        SELECT 'train' AS split, * FROM {unpivot_features(dense_features_sql("train"))}
        UNION ALL SELECT 'test', * FROM {unpivot_features(dense_features_sql("test"))})
    SELECT split, {BUCKET_KEY_SQL},
        list(2 * (x - lo) / coalesce(nullif(hi - lo, 0), 1) - 1 ORDER BY place) AS features
    FROM cells JOIN (SELECT place, min(x) AS lo, max(x) AS hi FROM cells
        WHERE split = 'train' GROUP BY ALL) USING (place)
    GROUP BY ALL"""
ASSEMBLE_TRAINING_MATRIX = f"""SELECT {BUCKET_KEY_SQL}, coalesce(stock_id_idx, 0) AS stock_id_idx,
        list(x ORDER BY feature_no) AS features, target, 1 / (target * target) AS weight
    FROM {unpivot_features(dense_features_sql("train"), f"{BUCKET_KEY_SQL}, target")}
    JOIN (SELECT feature, feature_no FROM saved_normalizers) USING (feature)
    LEFT JOIN stock_dictionary USING (stock_id)
    WHERE target > 0 GROUP BY ALL"""
ASSIGN_TIME_FOLDS = (
    f"SELECT {BUCKET_KEY_SQL}, {hashed_fold('time_id')} AS fold FROM {USABLE_LABELS}"
)
