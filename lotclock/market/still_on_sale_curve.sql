WITH kept AS (
    SELECT dma_code, floor(days)::INT AS age_days, feed_date = last_seen AS sold
    FROM (SELECT *, max(feed_date) OVER (PARTITION BY vehicle_id) AS last_seen FROM daily_records)
    WHERE days BETWEEN 0 AND 180 AND make_id IN (FROM makes)
        AND feed_date <= (SELECT max(feed_date) - 3 FROM daily_feed)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY vehicle_id, feed_date)
)
SELECT
    *,
    product(1 - n_sold / n_at_risk) OVER (PARTITION BY dma_code ORDER BY age_days) AS still_on_sale
FROM (
    SELECT dma_code, age_days, count(*) AS n_at_risk, count(*) FILTER (sold) AS n_sold
    FROM kept
    GROUP BY ALL
)
