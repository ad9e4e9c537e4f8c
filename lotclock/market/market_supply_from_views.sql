SELECT
    dma_code, make_id, count(days) AS n_sold, avg(days) AS mean_days,
    count(DISTINCT vehicle_id) AS n_on_sale, n_on_sale / nullif(n_sold, 0) AS stock_per_sale
FROM (
    SELECT dma_code, make_id, days, NULL AS vehicle_id FROM sales
    UNION ALL
    SELECT dma_code, make_id, NULL, vehicle_id
    FROM active_listings
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM active_listings)
        AND make_id IN (FROM makes) AND model_year IN (FROM years)
        AND vehicle_id IS NOT NULL AND dma_code IS NOT NULL
)
GROUP BY dma_code, make_id
