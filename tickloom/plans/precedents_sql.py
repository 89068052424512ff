"""DuckDB SQL for the nearest-neighbour forecast, using a brute-force search over time ids."""

from tickloom.plans.context_sql import SPINES, USABLE_LABELS
from tickloom.plans.tick_features_sql import BUCKET_KEY_SQL, volatility

SIMILAR_MOMENT_FORECAST = f"""WITH distances AS (
        SELECT present.time_id, past.time_id AS past_id,
            round(sqrt(avg((present.rv - past.rv) ** 2)), 12) AS distance
        FROM {volatility("book_test")} present JOIN {volatility("book_train")} past USING (stock_id)
        GROUP BY ALL
    ), nearest AS (
        SELECT time_id, list(past_id ORDER BY distance, past_id)[1:5] AS ids
        FROM distances GROUP BY ALL
    ), labels AS (SELECT stock_id AS stock, time_id AS past_id, target AS y FROM {USABLE_LABELS})
    SELECT {BUCKET_KEY_SQL}, row_id, coalesce(ids, []) AS neighbours, count(y)::INT AS n_labels,
        sum(1 / y) / sum(1 / y ** 2) AS target
    FROM {SPINES["test"]} LEFT JOIN nearest USING (time_id)
    LEFT JOIN labels ON stock = stock_id AND list_contains(ids, past_id) GROUP BY ALL"""
