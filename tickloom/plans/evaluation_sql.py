"""DuckDB reference queries for baseline error metrics and saved-tree feature importance."""

from tickloom.plans.context_sql import TREE_NAMES, USABLE_LABELS
from tickloom.plans.preparation_sql import hashed_fold
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL, volatility

LABELLED_VOLATILITY = f"(SELECT * FROM {USABLE_LABELS} JOIN {volatility('book_train')} USING ({BUCKET_KEY_SQL}))"


def errors(forecast: str) -> str:
    return f"""count(*) AS n_rows, sqrt(avg(((target - {forecast}) / target) ** 2)) AS rmspe,
        sqrt(avg((target - {forecast}) ** 2)) AS rmse"""


NAIVE_FORECAST_ERROR = f"""WITH labelled AS MATERIALIZED (
        SELECT *, sum(1 / target) OVER () / sum(1 / target ** 2) OVER () AS best
        FROM {LABELLED_VOLATILITY})
    SELECT 'current_rv' AS model, {errors("rv")} FROM labelled
    UNION ALL SELECT 'best_constant', {errors("best")} FROM labelled"""
CROSS_VALIDATION_REPORT = f"""WITH labelled AS MATERIALIZED (
        SELECT *, {hashed_fold("stock_id || '-' || time_id")} AS fold FROM {LABELLED_VOLATILITY}
    ), factors AS (
        SELECT fold, (SELECT sum(rv / target) / nullif(sum((rv / target) ** 2), 0)
            FROM labelled WHERE fold <> own.fold) AS factor
        FROM (SELECT DISTINCT fold FROM labelled) own)
    SELECT fold, n_rows, factor, rmspe, avg(rmspe) OVER () AS mean_rmspe
    FROM (SELECT fold, factor, {errors("factor * rv")}
        FROM labelled JOIN factors USING (fold) GROUP BY ALL)"""
SAVED_TREE_IMPORTANCE = f"""SELECT *, row_number() OVER (ORDER BY score DESC, feat)::INT AS rank_no
    FROM (SELECT feat, coalesce(sum(gain), 0) / 25 AS score
        FROM (SELECT unnest({["stock_id_idx", *TREE_NAMES]}) AS feat)
        LEFT JOIN saved_trees ON feature = feat GROUP BY feat)"""
