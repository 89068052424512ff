"""DuckDB reference queries for the co-location jobs, run against the original tables."""

from tickloom.plans.context_sql import SPINES
from tickloom.plans.tick_features_sql import FEATURE_TABLE, BUCKET_KEY_SQL

_TICK_TABLES = [f"{feed}_{split}" for feed in ("book", "trade") for split in SPINES]

COLOCATE_MARKET = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, count(*) AS n_rows, count(DISTINCT ({BUCKET_KEY_SQL})) AS n_buckets
    FROM (SELECT DISTINCT * FROM {table})"""
    for table in (*_TICK_TABLES, "book_late", "train_targets", "test_requests")
)
COLOCATED_FEATURE_TABLE = FEATURE_TABLE
