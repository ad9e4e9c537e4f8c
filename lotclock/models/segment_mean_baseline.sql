WITH candidates AS (
    SELECT line_id, days, 1 AS preference, 'market_model_year' AS level_name, n, mean_days
    FROM sales JOIN (
        SELECT dma_code, make_model_id, model_year, count(*) AS n, avg(days) AS mean_days
        FROM train_sales GROUP BY ALL
    ) USING (dma_code, make_model_id, model_year)
    UNION ALL
    SELECT line_id, days, 2, 'model_year', n, mean_days
    FROM sales JOIN (
        SELECT make_model_id, model_year, count(*) AS n, avg(days) AS mean_days
        FROM train_sales GROUP BY ALL
    ) USING (make_model_id, model_year)
    UNION ALL
    SELECT line_id, days, 3, 'make', n, mean_days
    FROM sales JOIN (
        SELECT make_id, count(*) AS n, avg(days) AS mean_days FROM train_sales GROUP BY ALL
    ) USING (make_id)
    UNION ALL
    SELECT
        line_id, days, 4, 'all',
        (SELECT count(*) FROM train_sales), (SELECT avg(days) FROM train_sales)
    FROM sales
)
SELECT line_id, days, level_name, n AS n_support, mean_days AS prediction
FROM candidates
WHERE (n >= 5 OR level_name = 'all') AND line_id NOT IN (SELECT line_id FROM train_sales)
QUALIFY preference = min(preference) OVER (PARTITION BY line_id)
