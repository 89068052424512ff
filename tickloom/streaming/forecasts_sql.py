"""DuckDB reference queries for the expected final output of the request and label streams."""

from tickloom.plans.context_sql import SPINES, group_statistics
from tickloom.plans.evaluation_sql import LABELLED_VOLATILITY, errors
from tickloom.plans.scoring_sql import tree_forecasts_sql
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL, market_features

STREAM_SCORING = tree_forecasts_sql(
    f"""(WITH market AS MATERIALIZED {market_features("test")}
    SELECT * FROM {SPINES["test"]} LEFT JOIN market USING ({BUCKET_KEY_SQL})
    LEFT JOIN {group_statistics("market", "time_id")} USING (time_id)
    LEFT JOIN {group_statistics("market", "stock_id")} USING (stock_id))"""
)
STREAM_FORECAST_ERROR = (
    f"SELECT stock_id, {errors('rv')} FROM {LABELLED_VOLATILITY} GROUP BY ALL"
)
