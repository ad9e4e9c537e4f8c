SELECT
    vehicle_id, dma_code, days, predicted_days, days - predicted_days AS days_overdue,
    rank() OVER (PARTITION BY dma_code ORDER BY days - predicted_days DESC) AS market_rank
FROM (
    SELECT *
    FROM scored
    WHERE source = 'daily' AND model_name = 'gbt'
        AND feed_date = (SELECT max(feed_date) FROM daily_feed)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY vehicle_id)
)
WHERE days > predicted_days
