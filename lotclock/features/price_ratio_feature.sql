WITH market AS (
    SELECT dma_code, make_model_id, model_year, count(*) AS n, median(price) AS middle
    FROM train_sales
    WHERE price > 0
    GROUP BY ALL
    HAVING count(*) >= 5
),
nation AS (
    SELECT make_model_id, model_year, count(*) AS n, median(price) AS middle
    FROM train_sales
    WHERE price > 0
    GROUP BY ALL
)
SELECT
    line_id,
    if(market.n IS NULL, 'national', 'market') AS scope_name,
    coalesce(market.n, nation.n, 0) AS n_comparables,
    coalesce(market.middle, nation.middle) AS comparable_price,
    if(price > 0, price / comparable_price, NULL) AS price_ratio
FROM sales
LEFT JOIN market USING (dma_code, make_model_id, model_year)
LEFT JOIN nation USING (make_model_id, model_year)
